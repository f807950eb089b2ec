"""Delivery time vs. review score: overall, per category, controlling for confounders, and by shipping distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping_id,
    lit,
    regr_avgx,
    signum,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.stats import (
    BivariateStats,
    correlation,
    safe_divide,
    bivariate_stats,
)
from tallyhouse.operators.ordering import total_over_labels
from tallyhouse.operators.summaries import aggregate_to_rows, threshold_coverage

# With fewer orders than this, a category's correlation is mostly noise.
MIN_CATEGORY_ORDERS = 30


def _delivery_review_stats() -> BivariateStats:
    return bivariate_stats("delivery_time_days", "review_score")


def _aggregate_by_category(mart: DataFrame, *measures: Column) -> DataFrame:
    return mart.groupBy(col("product_category").alias("category")).agg(
        count("*").alias("order_count"),
        count("review_score").alias("scored_orders"),
        *measures,
    )


def _category_correlations(mart: DataFrame) -> DataFrame:
    return _aggregate_by_category(
        mart, _delivery_review_stats().correlation().alias("correlation")
    )


def delivery_review_corr(mart: DataFrame) -> DataFrame:
    """Compute the overall correlation across the delivery mart, counting each order once per category."""
    return mart.agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        count("review_score").alias("scored_rows"),
        _delivery_review_stats().correlation().alias("correlation"),
    )


def delivery_review_corr_by_category(
    mart: DataFrame, min_orders: int = MIN_CATEGORY_ORDERS
) -> DataFrame:
    """Compute the correlation for each category with at least ``min_orders`` orders, reviewed or not."""
    return _category_correlations(mart).filter(col("order_count") >= min_orders)


def category_corr_summary(category_correlations: DataFrame) -> DataFrame:
    """Summarise the signs and range of per-category correlations, and correlate their strength with category size."""
    # Round first: floating-point error can turn a zero correlation into a tiny positive or negative value.
    sign = signum(F.round("correlation", 13))
    return category_correlations.agg(
        count("*").alias("categories"),
        count_if(sign < 0).alias("negative_categories"),
        count_if(sign > 0).alias("positive_categories"),
        F.min("correlation").alias("min_correlation"),
        F.max("correlation").alias("max_correlation"),
        correlation("order_count", F.abs(F.round("correlation", 13))).alias(
            "size_strength_corr"
        ),
    )


def largest_category_corr(mart: DataFrame, k: int = 4) -> DataFrame:
    """Return the correlation and share of mart rows for each of the top ``k`` categories by order count."""
    row_share = safe_divide("order_count", total_over_labels("order_count"))
    return (
        _category_correlations(mart)
        .select("category", "order_count", row_share.alias("row_share"), "correlation")
        .orderBy(desc("order_count"), "category")
        .limit(k)
    )


def category_threshold_coverage(
    deliveries: DataFrame, thresholds: Sequence[int] = (10, 20, 30, 50, 100)
) -> DataFrame:
    """Report the categories and delivery volume retained at each minimum order threshold."""
    coverage = threshold_coverage(
        deliveries.groupBy("category").count(), "count", "count", thresholds
    )
    return coverage.toDF(
        "min_orders", "categories_kept", "category_share", "volume_share"
    )


def multi_category_order_share(deliveries: DataFrame) -> DataFrame:
    """Compute the count and share of multi-category orders, whose delivery time and score repeat in the mart."""
    order_count = count("*")
    multi_category_count = count_if(col("count") > 1)
    return (
        deliveries.groupBy("order_id")
        .count()
        .agg(
            order_count.alias("order_count"),
            multi_category_count.alias("multi_category_orders"),
            safe_divide(multi_category_count, order_count).alias(
                "multi_category_share"
            ),
        )
    )


def review_score_regression(
    mart: DataFrame, min_orders: int = MIN_CATEGORY_ORDERS
) -> DataFrame:
    """Fit an OLS regression of review score on delivery time per category. The slope is in review points per day."""
    stats = _delivery_review_stats()
    mean_delivery_days = regr_avgx("review_score", "delivery_time_days")
    regressions = _aggregate_by_category(
        mart,
        (avg("review_score") - stats.slope() * mean_delivery_days).alias("intercept"),
        stats.slope().alias("points_per_day"),
        (stats.correlation() ** 2).alias("r_squared"),
    )
    return regressions.filter(col("order_count") >= min_orders).drop("order_count")


def delivery_review_corr_controlled(
    buyer_deliveries: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the correlation controlling for seller, customer state, both and neither.

    A poor seller or a remote region could cause both slow deliveries and low scores. Demeaning within each group
    removes that confounding. Only reviewed orders with a single seller and a non-null state are included.
    """
    sellers = items.groupBy("order_id").agg(
        F.min("seller_id").alias("seller_id"), F.max("seller_id").alias("other")
    )
    orders = buyer_deliveries.dropna(subset=["review_score", "customer_state"]).join(
        sellers.filter(col("seller_id") == col("other")), "order_id"
    )
    sums = _delivery_review_stats()._asdict()
    group_stats = orders.cube("seller_id", "customer_state").agg(
        grouping_id().alias("level"),
        count("*").alias("orders"),
        *(value.alias(name) for name, value in sums.items()),
    )

    def pool_stats(level: int, control: str) -> Column:
        in_level = col("level") == level
        within_group_stats = BivariateStats(
            *(F.sum(when(in_level, col(name))) for name in sums)
        )
        return struct(
            lit(control).alias("control"),
            zeroifnull(F.sum(when(in_level, col("orders")))).alias("order_count"),
            count_if(in_level).alias("group_count"),
            within_group_stats.correlation().alias("correlation"),
        )

    controls = [
        pool_stats(level, control)
        for level, control in enumerate(["seller_state", "seller", "state", "none"])
    ]
    return aggregate_to_rows(group_stats, controls)


def shipping_distance_profile(shipments: DataFrame, band_km: int = 250) -> DataFrame:
    """Summarise delivery time, on-time rate and review score by distance band. Unknown distances get a null band."""
    return shipments.groupBy(
        (floor(col("distance_km") / band_km) * band_km).alias("band_km")
    ).agg(
        count("*").alias("shipments"),
        avg("delivery_time_days").alias("mean_delivery_days"),
        avg("on_time_flag").alias("on_time_rate"),
        avg("review_score").alias("mean_review_score"),
    )
