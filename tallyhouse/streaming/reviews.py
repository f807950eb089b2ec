"""Streaming review tables: the latest review per order, and an interval join of orders to reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.times import MICROS_PER_DAY, elapsed_days, elapsed_micros
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.plans import facts
from tallyhouse.streaming.runner import (
    STATE_BUCKETS,
    StreamingAggregateTable,
    BucketedStateTable,
)


class LatestReviews(StreamingAggregateTable):
    """The latest review per order by answer timestamp. Older reviews that arrive late are ignored."""

    key = ("order_id",)

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        return facts.get_latest_reviews(stream_df, "review_comment_message").select(
            "order_id",
            "review_id",
            "review_score",
            "review_comment_message",
            "review_answer_timestamp",
        )


def union_orders_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union both inputs of :class:`ReviewMatches` into one stream. Order rows have a null ``review_id``."""
    return orders.select(
        "order_id", col("order_purchase_timestamp").alias("time")
    ).unionByName(
        reviews.select(
            "order_id",
            col("review_answer_timestamp").alias("time"),
            "review_id",
            "review_score",
        ),
        allowMissingColumns=True,
    )


class ReviewMatches(BucketedStateTable):
    """A left join of orders to the reviews answered within ``window_days`` of purchase.

    Either side may arrive first. An unmatched order has one row with null review columns. A late matching review
    retracts that row, which a watermarked stream-stream outer join cannot do.
    """

    key = ("order_id",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_days: int = 60,
        buckets: int = STATE_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self.window_days = window_days

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        events = self.remember("events", batch_df.distinct(), version)
        is_order = col("review_id").isNull()
        orders = reuse_shuffles(
            events.filter(is_order)
            .groupBy("order_id")
            .agg(F.min("time").alias("purchased_at"))
        )
        days_to_answer = elapsed_days("purchased_at", "time").alias("days_to_answer")
        matched_df = reuse_shuffles(
            lookup_join(
                events.filter(~is_order).distinct(), orders, "order_id", "inner"
            )
            .filter(
                elapsed_micros("purchased_at", "time").between(
                    0, self.window_days * MICROS_PER_DAY
                )
            )
            .select("order_id", "review_id", "review_score", days_to_answer)
        )
        unmatched_df = orders.select("order_id").join(
            matched_df.select("order_id").distinct(), "order_id", "anti"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
