"""Daily category revenue from a stream of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tallyhouse.functions.money import to_decimal
from tallyhouse.operators.joins import mark_hot_keys
from tallyhouse.plans import facts
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.streaming.runner import STATE_BUCKETS, BucketedStateTable


class DailyCategoryRevenue(BucketedStateTable):
    """Delivered line count and revenue per purchase date and category. Lines are deduplicated across batches."""

    key = ("purchase_date", "category")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        delivered: DataFrame,
        catalogue: DataFrame,
        buckets: int = STATE_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self.orders = delivered.select(
            "order_id", to_date("order_purchase_timestamp").alias("purchase_date")
        )
        self.catalogue = catalogue

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*facts.LINE_KEY, "product_id", "price").dropDuplicates(
            list(facts.LINE_KEY)
        )

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        # Join per micro-batch, because Spark cannot salt or split hot keys in a streaming join.
        lines = mark_hot_keys(checkpoint(batch_df), "order_id", "product_id")
        orders = self.needed_part(self.orders, lines, "order_id", version)
        catalogue = self.needed_part(self.catalogue, lines, "product_id", version)
        batch_totals = (
            facts.with_category(facts.join_orders(lines, orders), catalogue)
            .groupBy(*self.key)
            .agg(
                count("*").alias("line_count"),
                F.sum(to_decimal("price")).alias("revenue"),
            )
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("line_count", "revenue"))
        return self.with_stored(batch_totals).groupBy(*self.key).agg(*agg_exprs)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("revenue", col("revenue").cast("double"))
