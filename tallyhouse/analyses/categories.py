"""Category revenue analyses: top categories, revenue vs. volume rank divergence, and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import to_decimal, round_to_cents
from tallyhouse.functions.stats import safe_divide
from tallyhouse.functions.times import month_start
from tallyhouse.operators.ordering import rank_labels, total_over_labels
from tallyhouse.plans import facts
from tallyhouse.session import create_literal_df


def _with_revenue_share(totals: DataFrame) -> DataFrame:
    share = safe_divide("revenue", total_over_labels("revenue"))
    return totals.withColumns(
        {"revenue": col("revenue").cast("double"), "revenue_share": share}
    )


def revenue_share_by_status(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate item revenue by order status to show how much the delivered-only marts exclude."""
    return (
        facts.aggregate_order_lines(items)
        .join(orders, "order_id")
        .groupBy("order_status")
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
        .transform(_with_revenue_share)
    )


def top_categories(ranked_categories: DataFrame, k: int = 7) -> DataFrame:
    """Return the top ``k`` categories by revenue, with the distance between their volume and revenue ranks."""
    return (
        ranked_categories.orderBy("revenue_rank", "category")
        .limit(k)
        .select(
            "category",
            round_to_cents("revenue").alias("total_revenue"),
            "order_count",
            "revenue_rank",
            "order_count_rank",
            F.abs(col("order_count_rank") - col("revenue_rank")).alias("rank_distance"),
        )
    )


def category_rank_divergence(ranked_categories: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` categories with the largest gap between revenue rank and volume rank in each direction."""
    rank_shift = col("order_count_rank") - col("revenue_rank")
    divergent_categories = ranked_categories.filter(rank_shift != 0).select(
        "category",
        when(rank_shift > 0, "revenue_led").otherwise("volume_led").alias("direction"),
        rank_shift.alias("rank_shift"),
        "revenue_rank",
        "order_count_rank",
        "order_count",
        safe_divide("revenue", "order_count").alias("revenue_per_order"),
    )
    window = Window.partitionBy("direction").orderBy(
        F.abs("rank_shift").desc(), "category"
    )
    return (
        divergent_categories.withColumn("place", row_number().over(window))
        .filter(col("place") <= k)
        .drop("place")
    )


def category_coverage_gaps(
    delivered_lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return product counts and delivered revenue for each untranslated category and for uncategorized products."""
    product_revenue = delivered_lines.groupBy("product_id").agg(
        F.sum(to_decimal("price")).alias("revenue")
    )
    products = catalogue.withColumn("listed", lit(True)).join(
        product_revenue, "product_id", "full"
    )
    # The placeholder ensures the report has an uncategorized row even when every product has a category.
    placeholder = create_literal_df(
        catalogue.sparkSession, [(False,)], "listed boolean"
    )
    category = col("product_category_name")
    gap = when(category.isNull(), "no_category").when(
        col("product_category_name_english").isNull(), "untranslated"
    )
    return (
        products.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(
            gap.alias("gap"),
            coalesce(category, lit(facts.UNCATEGORIZED)).alias("category"),
        )
        .agg(
            count_if("listed").alias("product_count"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
        .transform(_with_revenue_share)
        .filter(col("gap").isNotNull())
    )


def category_monthly_revenue(category_sales: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by category and purchase month, with monthly rank and month-over-month change."""
    monthly_sales = category_sales.groupBy(
        "category", month_start("order_purchase_timestamp").alias("purchase_month")
    ).agg(F.sum("revenue").alias("revenue"), count("*").alias("order_count"))
    window = Window.partitionBy("category").orderBy("purchase_month")
    is_consecutive_month = lag("purchase_month").over(window) == add_months(
        "purchase_month", -1
    )
    prev_month_revenue = when(
        is_consecutive_month, lag("revenue").over(window)
    ).otherwise(0)
    return monthly_sales.withColumns(
        {
            "revenue": col("revenue").cast("double"),
            "revenue_rank": rank_labels("revenue", "purchase_month"),
            "revenue_change": (col("revenue") - prev_month_revenue).cast("double"),
        }
    )
