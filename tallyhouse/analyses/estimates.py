"""Approximate aggregations using fixed-size mergeable sketches, for when exact results aren't worth the shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tallyhouse.functions.times import month_start

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14

# Number of tasks that merge frequent-item sketches before the final merge, regardless of the input partition count.
_SKETCH_FAN_IN = 64


def _approx_quantile_columns(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    estimates = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def reorder_gap_quantiles(
    first_orders: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles of the days between first and second orders, per first-order state and overall."""
    quartiles = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75}
    scope = when(grouping("first_order_state") == 1, "all").otherwise("state")
    return (
        first_orders.filter("reordered")
        .withColumnRenamed("customer_state", "first_order_state")
        .rollup("first_order_state")
        .agg(
            scope.alias("scope"),
            count("*").alias("repeat_customers"),
            *_approx_quantile_columns("days_between_orders", quartiles, rank_error),
        )
        .select("scope", "first_order_state", "repeat_customers", *quartiles)
    )


def delivery_time_quantiles(
    deliveries: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median, p90 and p99 delivery time per category."""
    quantiles = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return deliveries.groupBy("category").agg(
        count("*").alias("order_count"),
        *_approx_quantile_columns("delivery_time_days", quantiles, rank_error),
    )


def monthly_reach_sketches(buyer_sales: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of orders and buyers per category and month, along with the exact line count."""
    return buyer_sales.groupBy(
        "category", month_start("order_purchase_timestamp").alias("purchase_month")
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg("customer_unique_id", _HLL_LG_CONFIG_K).alias("buyers"),
    )


def reach_estimates(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct orders and buyers per category and month, per category and overall."""
    level = when(grouping("category") == 1, "all").when(
        grouping("purchase_month") == 1, "category"
    )
    return (
        sketches.rollup("category", "purchase_month")
        .agg(
            level.otherwise("category_month").alias("level"),
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("orders", "buyers")
            ),
        )
        .select(
            "level",
            "category",
            "purchase_month",
            "line_count",
            "approx_orders",
            "approx_buyers",
        )
    )


def heavy_hitters(
    lines: DataFrame, dimensions: Mapping[str, str], min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent ids in each dimension column in a single scan.

    Regardless of row order, every id with at least ``min_share`` of the lines is reported, and none with less than half
    that. A frequent-items sketch tracking ``12 / min_share`` ids has an error below ``min_share / 4``, and the cutoff
    is midway between the two bounds.
    """
    capacity = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = lines.groupBy(spark_partition_id() % _SKETCH_FAN_IN).agg(
        count("*").alias("lines"),
        *(
            expr(f"approx_top_k_accumulate({column}, {capacity})").alias(name)
            for name, column in dimensions.items()
        ),
    )
    # Group by a constant so that empty input yields no groups; combining zero sketches would fail.
    top_items = partial_sketches.groupBy(lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        *(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {capacity}), {top_k})"
            ).alias(name)
            for name in dimensions
        ),
    )
    return (
        top_items.unpivot("total_lines", list(dimensions), "dimension", "top")
        .select(
            "dimension", inline("top").alias("entity_id", "approx_lines"), "total_lines"
        )
        .filter(col("approx_lines") >= 0.75 * min_share * col("total_lines"))
    )
