"""Preview how a newer extract would change the marts, before anything is stored or published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.models import MART_NAMES, Models
from tallyhouse.quality.declarations import MART_KEYS


def upsert_orders(orders_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest record per order from ``updates_df``, by ``extracted_at``, into ``orders_df``."""
    latest_df = updates_df.groupBy("order_id").agg(
        F.max(struct("extracted_at", *orders_df.columns)).alias("newest")
    )
    return orders_df.join(latest_df, "order_id", "anti").unionByName(
        latest_df.select("newest.*").drop("extracted_at")
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each differing row's key, its ``change`` type and, if it exists on both sides, its ``changed_columns``.

    Keys must be unique on each side. All comparisons are null-safe, including those on key columns.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]
    before_df = old_df.select(
        struct(*key_cols).alias("key"), struct(*value_cols).alias("old")
    )
    after_df = new_df.select(
        struct(*key_cols).alias("key"), struct(*value_cols).alias("new")
    )
    old_row, new_row = col("old"), col("new")
    change_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    diff_names = concat_ws(
        ",",
        *(when(~old_row[name].eqNullSafe(new_row[name]), name) for name in value_cols)
    )
    diff_df = before_df.join(after_df, "key", "full").filter(
        ~old_row.eqNullSafe(new_row)
    )
    changed_columns = when(change_type == "changed", diff_names)
    return diff_df.select(
        "key.*", change_type.alias("change"), changed_columns.alias("changed_columns")
    )


def diff_marts(models: Models, orders_df: DataFrame) -> DataFrame:
    """Return the mart rows that would be added, removed or changed if ``orders_df`` replaced the load's orders."""
    updated_models = Models(
        lambda table: orders_df if table == "orders" else models.raw(table),
        share_facts=True,
    )

    def diff_mart(name: str) -> DataFrame:
        first_key, *other_keys = MART_KEYS[name]
        return diff_rows(
            models.mart(name), updated_models.mart(name), MART_KEYS[name]
        ).select(
            lit(name).alias("mart"),
            col(first_key).alias("row_key"),
            (col(*other_keys) if other_keys else lit(None).cast("string")).alias(
                "category"
            ),
            "change",
            "changed_columns",
        )

    return union_all(map(diff_mart, MART_NAMES))
