"""Job entry points that run the business analyses on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.analyses import (
    bootstrap,
    categories,
    customers,
    delivery,
    estimates,
    findings,
    sellers,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import facts
from tallyhouse.plans.models import Models
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Table


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key metrics for all six business questions."""
    return findings.findings_report(Models.for_all_marts(spark, data_dir))


def repeat_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers with more than one order."""
    return customers.repeat_rates(Models.open(spark, data_dir).customer_repeat_rate)


def repeat_rate_by_state(
    spark: SparkSession,
    data_dir: str,
    min_customers: int = customers.MIN_STATE_CUSTOMERS,
) -> DataFrame:
    """Compute the repeat rate per first-order state, ranking states with at least ``min_customers``."""
    return customers.repeat_rate_by_state(
        Models.open(spark, data_dir).customer_repeat_rate, min_customers
    )


def state_repeat_significance(
    spark: SparkSession,
    data_dir: str,
    min_customers: int = customers.MIN_STATE_CUSTOMERS,
) -> DataFrame:
    """Test whether each state's repeat rate differs significantly from that of all other states."""
    return customers.state_repeat_significance(
        Models.open(spark, data_dir).customer_repeat_rate, min_customers
    )


def reorder_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of days between first and second orders."""
    return customers.reorder_gap_distribution(
        Models.open(spark, data_dir).time_between_orders
    )


def same_day_reorder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of second orders placed within a day of the first."""
    return customers.same_day_reorder_share(
        Models.open(spark, data_dir).time_between_orders
    )


def same_day_reorder_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each same-day reorder as a duplicate submission, a split cart or a repeat purchase."""
    models = Models.open(spark, data_dir)
    return customers.same_day_reorder_causes(
        models.time_between_orders, models.keyed("order_items", "order_id")
    )


def retention_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate per first-order review score."""
    return customers.retention_by_review_score(
        Models.open(spark, data_dir).first_order_retention
    )


def retention_score_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between first-order review score and reordering."""
    return customers.retention_score_chi_square(
        Models.open(spark, data_dir).first_order_retention
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Models.open(spark, data_dir).buyer_orders)


def revenue_share_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of item revenue per order status."""
    models = Models.open(spark, data_dir)
    return categories.revenue_share_by_status(
        models.staged("order_items"), models.staged("orders")
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Return the top ``k`` categories by revenue, with their revenue and volume ranks."""
    return categories.top_categories(Models.open(spark, data_dir).ranked_categories, k)


def category_rank_divergence(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` categories with the largest gap between revenue rank and volume rank in each direction."""
    return categories.category_rank_divergence(
        Models.open(spark, data_dir).ranked_categories, k
    )


def category_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product counts and revenue for missing or untranslated categories."""
    models = Models.open(spark, data_dir)
    return categories.category_coverage_gaps(models.delivered_lines, models.catalogue)


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order volume and rank per category."""
    return categories.category_monthly_revenue(
        Models.open(spark, data_dir).category_sales
    )


def seller_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of delivered orders per seller."""
    return sellers.seller_order_distribution(
        Models.open(spark, data_dir).seller_scorecards
    )


def seller_threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sellers and revenue retained at each minimum order threshold."""
    return sellers.seller_threshold_coverage(
        Models.open(spark, data_dir).seller_deliveries
    )


def seller_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise on-time rate and review score by revenue quartile for sellers meeting the minimum order threshold."""
    return sellers.seller_revenue_quartiles(
        Models.open(spark, data_dir).seller_scorecards
    )


def seller_revenue_quality_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate revenue with quality metrics for sellers meeting the minimum order threshold."""
    return sellers.seller_revenue_quality_corr(
        Models.open(spark, data_dir).seller_scorecards
    )


def seller_shared_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's metrics on single-seller and multi-seller orders."""
    models = Models.open(spark, data_dir)
    return sellers.seller_shared_order_impact(
        models.order_sellers, models.order_outcomes
    )


def shared_order_seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sellers linked by shared orders."""
    return sellers.shared_order_seller_groups(
        Models.open(spark, data_dir).order_sellers
    )


def delivery_review_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delivery time with review score."""
    return delivery.delivery_review_corr(
        Models.open(spark, data_dir).delivery_time_review_score
    )


def delivery_review_corr_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the delivery time vs. score correlation, counting each order once."""
    orders = Models.open(spark, data_dir).scored_deliveries
    interval = bootstrap.bootstrap_correlation_interval(
        orders, "delivery_time_days", "review_score"
    )
    return interval.withColumnRenamed("rows", "order_count")


def delivery_review_corr_by_category(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_CATEGORY_ORDERS
) -> DataFrame:
    """Correlate delivery time with review score for each category with at least ``min_orders`` orders."""
    mart = Models.open(spark, data_dir).delivery_time_review_score
    return delivery.delivery_review_corr_by_category(mart, min_orders)


def category_corr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the signs and range of per-category correlations, and correlate their strength with category size."""
    return delivery.category_corr_summary(
        delivery_review_corr_by_category(spark, data_dir)
    )


def largest_category_corr(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Correlate delivery time with review score for each of the top ``k`` categories by order count."""
    return delivery.largest_category_corr(
        Models.open(spark, data_dir).delivery_time_review_score, k
    )


def category_threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories and delivery volume retained at each minimum order threshold."""
    return delivery.category_threshold_coverage(
        Models.open(spark, data_dir).category_deliveries
    )


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller and category coverage at the same minimum order thresholds."""
    models = Models.open(spark, data_dir)
    thresholds = (1, 5, 10, 20, 30, 50, 100)
    coverage = {
        "seller": sellers.seller_threshold_coverage(
            models.seller_deliveries, thresholds
        ),
        "category": delivery.category_threshold_coverage(
            models.category_deliveries, thresholds
        ),
    }
    return union_all(
        df.select(lit(name), "*").toDF(
            "dimension", "min_orders", "groups_kept", "group_share", "weight_share"
        )
        for name, df in coverage.items()
    )


def multi_category_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delivered orders that span multiple categories."""
    return delivery.multi_category_order_share(
        Models.open(spark, data_dir).category_deliveries
    )


def review_score_regression(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_CATEGORY_ORDERS
) -> DataFrame:
    """Estimate the change in review score per additional delivery day for each category."""
    return delivery.review_score_regression(
        Models.open(spark, data_dir).delivery_time_review_score, min_orders
    )


def delivery_review_corr_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delivery time with review score, controlling for seller, state or both."""
    models = Models.open(spark, data_dir)
    return delivery.delivery_review_corr_controlled(
        models.buyer_deliveries, models.staged("order_items")
    )


def shipping_distance_profile(
    spark: SparkSession, data_dir: str, band_km: int = 250
) -> DataFrame:
    """Summarise delivery time, on-time rate and review score by shipping distance."""
    return delivery.shipping_distance_profile(
        Models.open(spark, data_dir).shipments, band_km
    )


def approx_reorder_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the reorder gap, per first-order state and overall."""
    return estimates.reorder_gap_quantiles(Models.open(spark, data_dir).opening_orders)


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 delivery time per category."""
    return estimates.delivery_time_quantiles(
        Models.open(spark, data_dir).category_deliveries
    )


def approx_distinct_orders_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write order and buyer sketches per category and month, then roll up the stored sketches into distinct counts."""
    models = Models.open(spark, data_dir)
    orders = facts.with_buyer(
        models.delivered_orders, models.staged("customers"), "left"
    )
    sketches = estimates.monthly_reach_sketches(
        models.order_categories.join(orders, "order_id")
    )
    sketch_table = Table(
        spark, target or new_scratch_path(spark, "reach_sketches")
    ).replace(sketches)
    return estimates.reach_estimates(sketch_table.read())


def approx_heavy_sellers_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers and products that account for roughly 0.2% or more of all order lines."""
    lines = Models.open(spark, data_dir).staged("order_items")
    return estimates.heavy_hitters(
        lines, {"seller": "seller_id", "product": "product_id"}
    )
