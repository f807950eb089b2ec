"""Incrementally update stored tables from order extracts, without a full reload or rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.plans import facts, marts
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Table

_ORDER_COLUMNS = list(SOURCE_TABLES["orders"])
_ORDER_VALUES = [name for name in _ORDER_COLUMNS if name != "order_id"]


class OrdersTable:
    """A table holding the latest known version of each order."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, root, key=["order_id"])

    def seed(self, orders: DataFrame) -> None:
        """Write the initial full load. Has no effect if the table is already seeded."""
        null_extracted_at = lit(None).cast("timestamp").alias("extracted_at")
        null_seeded_values = when(lit(False), struct(*_ORDER_VALUES)).alias("seeded")
        self.table.add(
            orders.select(*_ORDER_COLUMNS, null_extracted_at, null_seeded_values),
            version=0,
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert records newer than the stored ones. Idempotent and independent of arrival order and batching.

        Updated rows retain their seeded values alongside the new ones so that :meth:`read` can detect changes.
        """
        latest_updates = updates.groupBy("order_id").agg(
            F.max(struct("extracted_at", *_ORDER_VALUES)).alias("update")
        )
        is_seeded = col("extracted_at").isNull()
        stored_orders = self.table.read().select(
            "order_id",
            "extracted_at",
            when(is_seeded, struct(*_ORDER_VALUES))
            .otherwise(col("seeded"))
            .alias("seeded"),
        )
        matched_orders = filter_by_keys(stored_orders, updates, ["order_id"])
        upserts = latest_updates.join(matched_orders, "order_id", "left").filter(
            is_seeded | (col("update.extracted_at") > col("extracted_at"))
        )
        self.table.add(upserts.select("order_id", "update.*", "seeded"))

    def read(self) -> DataFrame:
        """Return all orders, with ``change`` set to ``inserted``, ``updated`` or ``unchanged`` relative to the seed."""
        change_type = (
            when(col("extracted_at").isNull(), "unchanged")
            .when(col("seeded").isNull(), "inserted")
            .when(col("seeded").eqNullSafe(struct(*_ORDER_VALUES)), "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(
            *_ORDER_COLUMNS, "extracted_at", change_type.alias("change")
        )


class CategoryRevenueTable:
    """Delivered order count and revenue per category, maintained incrementally from an :class:`OrdersTable`.

    Each version of the totals uses the version number of its source orders. A refresh can therefore identify the
    pending changes and apply them exactly once, regardless of where an earlier run stopped.
    """

    def __init__(
        self, root: str, orders: OrdersTable, items: DataFrame, catalogue: DataFrame
    ):
        self.table = Table(items.sparkSession, root)
        self.orders = orders.table
        self.items = items.select(*facts.LINE_KEY, "product_id", "price")
        self.catalogue = catalogue

    def refresh(self) -> None:
        """Build the totals if none exist; otherwise apply the order changes since the last refresh."""
        applied_version = self.table.version()
        latest_version = self.orders.version()
        if applied_version < latest_version:
            self.table.replace(
                (
                    self._built()
                    if applied_version < 0
                    else self._adjusted(applied_version)
                ),
                latest_version,
            )

    def read(self) -> DataFrame:
        """Return the totals and their deltas since the initial build, for categories with initial or current sales."""
        return (
            self.table.read()
            .filter((col("order_count") > 0) | (col("seeded_order_count") > 0))
            .select(
                "category",
                "order_count",
                col("revenue").cast("double").alias("total_revenue"),
                (col("order_count") - col("seeded_order_count")).alias(
                    "order_count_change"
                ),
                (col("revenue") - col("seeded_revenue"))
                .cast("double")
                .alias("revenue_change"),
            )
        )

    def _built(self) -> DataFrame:
        order_categories = facts.aggregate_order_lines(
            facts.with_category(self.items, self.catalogue), "category"
        )
        totals = marts.compute_category_totals(
            order_categories.join(
                facts.delivered_orders(self.orders.read()), "order_id"
            )
        )
        return totals.withColumns(
            {"seeded_order_count": col("order_count"), "seeded_revenue": col("revenue")}
        )

    def _adjusted(self, applied_version: int) -> DataFrame:
        """Return the stored totals adjusted for orders whose status changed to or from ``delivered``."""
        changed_orders = self.orders.changed_since(applied_version)
        previous_orders = filter_by_keys(
            self.orders.read(as_of=applied_version), changed_orders, ["order_id"]
        )
        status_changes = checkpoint(
            _get_signed_delivered_orders(changed_orders, 1)
            .unionByName(_get_signed_delivered_orders(previous_orders, -1))
            .groupBy("order_id")
            .agg(F.sum("sign").alias("sign"))
            .filter(col("sign") != 0)
        )
        lines = checkpoint(
            facts.join_orders(
                filter_by_keys(self.items, status_changes, ["order_id"]), status_changes
            )
        )
        categorized = facts.with_category(
            lines, filter_by_keys(self.catalogue, lines, ["product_id"])
        )
        signed_revenue = when(col("sign") > 0, col("revenue")).otherwise(
            -col("revenue")
        )
        deltas = facts.aggregate_order_lines(categorized, "category", "sign").select(
            "category",
            col("sign").alias("order_count"),
            signed_revenue.alias("revenue"),
        )
        stored_totals = self.table.read()
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name)
            for name in stored_totals.columns
            if name != "category"
        ]
        return (
            stored_totals.unionByName(deltas, allowMissingColumns=True)
            .groupBy("category")
            .agg(*sum_exprs)
        )


def _get_signed_delivered_orders(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(facts.is_delivered()).select(
        "order_id", lit(sign).alias("sign")
    )
