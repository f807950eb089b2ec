"""Streaming repeat-buyer metrics and order sessionization. Assumes each order arrives exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lag,
    sort_array,
    struct,
    to_date,
)

from tallyhouse.functions.times import elapsed_days
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.plans import facts
from tallyhouse.streaming.runner import STATE_BUCKETS, BucketedStateTable


class _CustomerStateTable(BucketedStateTable):
    key = ("customer_unique_id",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        buckets: int = STATE_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self.customers = customers

    def with_buyer(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Join the batch's orders to their buyers, dropping orders with no matching customer."""
        return facts.with_buyer(
            batch_df, self.needed_part(self.customers, batch_df, "customer_id", version)
        )


class RepeatBuyers(_CustomerStateTable):
    """Order count and first two orders per buyer, updated when an earlier order arrives late.

    State per buyer is limited to those two orders and the count, regardless of order volume.
    """

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        orders = reuse_shuffles(
            self.with_buyer(batch_df, version).select(
                *self.key, *facts.PURCHASE_SORT_COLUMNS, "customer_state"
            )
        )
        first_orders = (
            facts.get_first_orders(orders, 2)
            .groupBy(*self.key)
            .agg(
                collect_list(
                    struct(*facts.PURCHASE_SORT_COLUMNS, "customer_state")
                ).alias("earliest")
            )
        )
        batch_totals = (
            orders.groupBy(*self.key)
            .agg(count("*").alias("total_orders"))
            .join(first_orders, list(self.key))
        )
        first_two_orders = F.slice(sort_array(flatten(collect_list("earliest"))), 1, 2)
        return (
            self.with_stored(batch_totals)
            .groupBy(*self.key)
            .agg(
                F.sum("total_orders").alias("total_orders"),
                first_two_orders.alias("earliest"),
            )
        )

    def read(self) -> DataFrame:
        first = get("earliest", 0)
        second = get("earliest", 1)
        return self.table.read().select(
            "customer_unique_id",
            first.order_id.alias("first_order_id"),
            first.customer_state.alias("first_order_state"),
            "total_orders",
            (col("total_orders") > 1).alias("reordered"),
            elapsed_days(
                first.order_purchase_timestamp, second.order_purchase_timestamp
            ).alias("days_between_orders"),
        )


def aggregate_daily_orders(buyer_orders: DataFrame) -> DataFrame:
    """Aggregate orders per buyer and UTC day. Same-day orders always share a session, so daily grain is sufficient."""
    purchase_ts = col("order_purchase_timestamp")
    return buyer_orders.groupBy(
        "customer_unique_id", to_date(purchase_ts).alias("day")
    ).agg(
        F.min(purchase_ts).alias("burst_start"),
        F.max(purchase_ts).alias("burst_end"),
        count("*").alias("order_count"),
    )


def sessionize_orders(daily_orders: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_daily_orders` output from any number of batches into sessions of at least two orders.

    Each window partition has at most one row per day, so its size is bounded by the date range even for hot keys.
    """
    agg_exprs = (
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("order_count").alias("order_count"),
    )
    buyer_window = Window.partitionBy("customer_unique_id").orderBy("day")
    return (
        daily_orders.groupBy("customer_unique_id", "day")
        .agg(*agg_exprs)
        .withColumn(
            "follows_pause",
            elapsed_days(lag("burst_end").over(buyer_window), "burst_start") > 0,
        )
        .withColumn("burst", count_if("follows_pause").over(buyer_window))
        .groupBy("customer_unique_id", "burst")
        .agg(*agg_exprs)
        .filter(col("order_count") > 1)
        .drop("burst")
    )


class OrderSessions(_CustomerStateTable):
    """Order sessions per buyer, with consecutive orders under 24 hours apart. A late order can merge two sessions."""

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        return sessionize_orders(
            self.remember(
                "order_days",
                aggregate_daily_orders(self.with_buyer(batch_df, version)),
                version,
            )
        )
