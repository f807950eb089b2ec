"""Repeat purchase analyses: overall and per-state rates, time to reorder, and retention by first-order review score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    months_between,
    posexplode,
    sqrt,
    to_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.stats import safe_divide
from tallyhouse.functions.times import elapsed_seconds, month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import rank_labels, total_over_labels
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.operators.summaries import summarise_integer_distribution
from tallyhouse.quality.declarations import REVIEW_SCORES

# Repeat rates of states with fewer customers than this are too volatile to compare.
MIN_STATE_CUSTOMERS = 1000

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96


def repeat_rates(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Compute customer count, repeat count and repeat rate from the ``reordered`` flag, overall or per group."""
    customer_count = count("*")
    repeat_count = count_if("reordered")
    return customers.groupBy(*group_cols).agg(
        customer_count.alias("customers"),
        repeat_count.alias("repeat_customers"),
        safe_divide(repeat_count, customer_count).alias("repeat_rate"),
    )


def repeat_rate_by_state(
    customer_repeat_rate: DataFrame, min_customers: int = MIN_STATE_CUSTOMERS
) -> DataFrame:
    """Compute the repeat rate per first-order state, ranking only non-null states with at least ``min_customers``."""
    is_eligible = col("first_order_state").isNotNull() & (
        col("customers") >= min_customers
    )
    return repeat_rates(customer_repeat_rate, "first_order_state").withColumn(
        "rate_rank", when(is_eligible, rank_labels("repeat_rate", is_eligible))
    )


def state_repeat_significance(
    customer_repeat_rate: DataFrame, min_customers: int = MIN_STATE_CUSTOMERS
) -> DataFrame:
    """Run a pooled two-proportion z-test of each non-null state's repeat rate against all other states combined."""
    state_rates = repeat_rates(
        customer_repeat_rate.filter(col("first_order_state").isNotNull()),
        "first_order_state",
    )
    total_customers = total_over_labels("customers")
    total_repeat_customers = total_over_labels("repeat_customers")
    other_customers = total_customers - col("customers")
    pooled_rate = total_repeat_customers / total_customers
    other_rate = safe_divide(
        total_repeat_customers - col("repeat_customers"), other_customers
    )
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / col("customers") + safe_divide(lit(1), other_customers))
    )
    is_significant = (col("customers") >= min_customers) & (
        F.abs("z_score") > CRITICAL_Z
    )
    return state_rates.select(
        "first_order_state",
        "customers",
        "repeat_rate",
        other_rate.alias("other_rate"),
        safe_divide(col("repeat_rate") - other_rate, std_error).alias("z_score"),
    ).withColumn("significant", is_significant.eqNullSafe(True))


def reorder_gap_distribution(time_between_orders: DataFrame) -> DataFrame:
    """Compute the min, max, exact quartiles and mean of the days between first and second orders."""
    return summarise_integer_distribution(
        time_between_orders, "days_between_orders"
    ).select(
        col("rows").alias("repeat_customers"),
        *(
            col(name).alias(f"{name}_days")
            for name in ("min", "p25", "median", "p75", "max", "mean")
        ),
    )


def same_day_reorder_share(time_between_orders: DataFrame) -> DataFrame:
    """Compute the count and share of second orders within 24 hours of the first, and of those on the same UTC date."""
    zero_gap_count = count_if(col("days_between_orders") == 0)
    same_date_count = count_if(
        to_date("first_order_timestamp") == to_date("second_order_timestamp")
    )
    return time_between_orders.agg(
        count("*").alias("repeat_customers"),
        zero_gap_count.alias("zero_gap_customers"),
        safe_divide(zero_gap_count, count("*")).alias("zero_gap_share"),
        same_date_count.alias("same_date_customers"),
        safe_divide(same_date_count, count("*")).alias("same_date_share"),
    )


def same_day_reorder_causes(
    time_between_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Classify second orders placed within 24 hours of the first by comparing the line items of both orders.

    The cause is ``duplicate_submission`` for the same products from the same sellers, ``split_cart`` if no seller is
    shared, and ``rebuy`` otherwise. If either order has no line items, it is ``no_lines``. The sets are compared with
    successive aggregations, so there is no limit on the number of lines per order.
    """
    order_pairs = reuse_shuffles(
        time_between_orders.filter(col("days_between_orders") == 0)
    )
    order_ids = array("first_order_id", "second_order_id")
    exploded_orders = order_pairs.select(
        "customer_unique_id", posexplode(order_ids).alias("side", "order_id")
    )
    presence_aggs = [bool_or(name).alias(name) for name in ("in_first", "in_second")]
    in_both = col("in_first") & col("in_second")
    order_overlap = (
        lookup_join(items, exploded_orders, "order_id", "inner")
        .groupBy("customer_unique_id", "seller_id", "product_id")
        .agg(
            bool_or(col("side") == 0).alias("in_first"),
            bool_or(col("side") == 1).alias("in_second"),
        )
        .groupBy("customer_unique_id", "seller_id")
        .agg(*presence_aggs, bool_and(in_both).alias("same_offers"))
        .groupBy("customer_unique_id")
        .agg(
            *presence_aggs,
            bool_and("same_offers").alias("same_offers"),
            bool_or(in_both).alias("shares_seller"),
        )
    )
    cause = (
        when(~in_both.eqNullSafe(True), "no_lines")
        .when(col("same_offers"), "duplicate_submission")
        .when(~col("shares_seller"), "split_cart")
        .otherwise("rebuy")
    )
    return order_pairs.join(order_overlap, "customer_unique_id", "left").select(
        "customer_unique_id",
        "first_order_id",
        "second_order_id",
        elapsed_seconds("first_order_timestamp", "second_order_timestamp").alias(
            "gap_seconds"
        ),
        cause.alias("cause"),
    )


def retention_by_review_score(first_order_retention: DataFrame) -> DataFrame:
    """Compute the reorder rate per first-order review score. Unreviewed first orders are grouped under null."""
    score_rates = repeat_rates(first_order_retention, "first_order_review_score")
    return score_rates.withColumnRenamed("repeat_rate", "reorder_rate")


def retention_score_chi_square(first_order_retention: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of first-order score vs. reordering, skipping invalid scores and null customers."""
    is_valid = col("customer_unique_id").isNotNull() & col(
        "first_order_review_score"
    ).isin(*REVIEW_SCORES)
    score_rates = repeat_rates(
        first_order_retention.filter(is_valid), "first_order_review_score"
    ).withColumn(
        "pooled", total_over_labels("repeat_customers") / total_over_labels("customers")
    )
    pooled_rate = col("pooled")
    # With a binary outcome, a score's two contingency cells reduce to this term. It is null if only one outcome occurs.
    term = safe_divide(
        col("customers") * (col("repeat_rate") - pooled_rate) ** 2,
        pooled_rate * (1 - pooled_rate),
    )
    chi_square = when(count("*") > 1, F.sum(term))
    return score_rates.agg(
        zeroifnull(F.sum("customers")).alias("customers"),
        chi_square.alias("chi_square"),
        when(chi_square.isNotNull(), count("*") - 1).alias("degrees_of_freedom"),
        sqrt(safe_divide(chi_square, F.sum("customers"))).alias("cramers_v"),
    )


def cohort_retention(buyer_orders: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    # Deduplicate to one row per customer and month first to bound the size of each window partition.
    customer_months = buyer_orders.select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("month")
    )
    cohort_counts = (
        customer_months.distinct()
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month")
            .cast("bigint")
            .alias("month_offset"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_counts.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention_rate"),
    )
