"""Jobs that expose intermediate mart results, for tracing an unexpected value to the step that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct

from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.summaries import aggregate_to_rows
from tallyhouse.plans import facts, marts, staging
from tallyhouse.plans.models import Models
from tallyhouse.schemas import COMPOSITE_KEYS, SOURCE_TABLES

_BUYER_ORDER_COLUMNS = (
    "customer_unique_id",
    "order_id",
    "order_purchase_timestamp",
    "customer_state",
)


def source_scan(spark: SparkSession, data_dir: str, table: str = "orders") -> DataFrame:
    """Read a raw table by its logical name, exactly as it was loaded."""
    return Models.open(spark, data_dir).raw(table)


def cast_columns(
    spark: SparkSession, data_dir: str, table: str = "order_reviews"
) -> DataFrame:
    """Return a raw table after strict casting, before any renaming or cleaning."""
    return staging.cast_columns(Models.open(spark, data_dir).raw(table), table)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and staged values of review comments changed by cleaning."""
    reviews = Models.open(spark, data_dir).raw("order_reviews")
    comments = reviews.unpivot(
        ["review_id", "order_id"],
        list(staging.COMMENT_COLUMNS),
        "column_name",
        "raw_value",
    )
    cleaned = comments.withColumn(
        "staged_value", expr(staging.blank_to_null("raw_value"))
    )
    return cleaned.filter(~col("raw_value").eqNullSafe(col("staged_value")))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each surrogate key to its two natural key values, for looking up keys reported by a rule."""
    models = Models.open(spark, data_dir)
    keys = union_all(
        models.staged(table)
        .select(
            lit(table),
            "surrogate_key",
            *(col(column).cast("string") for column in key_columns)
        )
        .toDF("model", "surrogate_key", "first_part", "second_part")
        for table, key_columns in COMPOSITE_KEYS.items()
    )
    return keys.distinct()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalogue columns used by the marts: each product's source category and its translation."""
    return Models.open(spark, data_dir).catalogue.select(
        "product_id",
        col("product_category_name").alias("source_category"),
        col("product_category_name_english").alias("english_category"),
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in revenue: those whose status is exactly ``delivered``."""
    return Models.open(spark, data_dir).delivered_orders.select(
        *SOURCE_TABLES["orders"]
    )


def filter_dated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in delivery time metrics: delivered orders with a delivery date."""
    return Models.open(spark, data_dir).dated_deliveries.select(
        *SOURCE_TABLES["orders"]
    )


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's on-time flag with its actual and estimated delivery timestamps."""
    timestamp_columns = (
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    return Models.open(spark, data_dir).delivered_orders.select(
        "order_id", *timestamp_columns, "on_time_flag"
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's delivery time and time ahead of the estimate, in whole days."""
    return Models.open(spark, data_dir).delivered_orders.select(
        "order_id", "delivery_time_days", "days_early"
    )


def join_customer_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customers, adding the unique customer ID and state."""
    return Models.open(spark, data_dir).buyer_orders.select(*_BUYER_ORDER_COLUMNS)


def join_customer_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customers, leaving customer columns null for unmatched orders."""
    models = Models.open(spark, data_dir)
    return facts.with_buyer(
        models.staged("orders"), models.staged("customers"), "left"
    ).select(*_BUYER_ORDER_COLUMNS)


def join_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines included in delivered revenue."""
    return Models.open(spark, data_dir).delivered_lines.select(
        *SOURCE_TABLES["order_items"]
    )


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its reporting category."""
    lines = Models.open(spark, data_dir).categorized_lines
    return lines.select("order_id", "order_item_id", "product_id", "price", "category")


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting category and product count for each source category name."""
    catalogue = Models.open(spark, data_dir).catalogue
    return catalogue.groupBy(
        "product_category_name", facts.resolve_category_name().alias("category")
    ).agg(count("*").alias("product_count"))


def join_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its latest review score, or null if it has no review."""
    models = Models.open(spark, data_dir)
    scored_orders = facts.with_review_score(
        models.staged("orders"), models.review_scores
    )
    return scored_orders.select("order_id", "order_status", "review_score")


def lifetime_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's lifetime order count."""
    models = Models.open(spark, data_dir)
    orders = facts.with_buyer(
        models.staged("orders"), models.keyed("customers", "customer_unique_id")
    )
    totals = orders.groupBy("customer_unique_id").agg(count("*").alias("total_orders"))
    return lookup_join(orders, totals, "customer_unique_id").select(
        "order_id", "customer_unique_id", "total_orders"
    )


def nth_order(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the ``n``-th order of each customer with at least ``n`` orders."""
    first_orders = facts.get_first_orders(Models.open(spark, data_dir).buyer_orders, n)
    return first_orders.filter(col("order_sequence") == n).select(*_BUYER_ORDER_COLUMNS)


def pair_first_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's first and second orders, with the customer state from the first."""
    pairs = Models.open(spark, data_dir).opening_orders.filter("reordered")
    return pairs.select(
        *_BUYER_ORDER_COLUMNS, "second_order_id", "second_order_timestamp"
    )


def order_seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and revenue per order and seller, regardless of order status."""
    return Models.open(spark, data_dir).order_sellers.withColumn(
        "revenue", col("revenue").cast("double")
    )


def distinct_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order and category pairs, regardless of order status."""
    return Models.open(spark, data_dir).order_categories.select("order_id", "category")


def distinct_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct delivered orders per category with the line count, which would overcount orders."""
    per_category = Models.open(spark, data_dir).category_sales.groupBy("category")
    return per_category.agg(
        count("*").alias("order_count"), F.sum("line_count").alias("line_count")
    )


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue per category, rounded to cents."""
    totals = marts.compute_category_totals(Models.open(spark, data_dir).category_sales)
    return totals.select("category", round_to_cents("revenue").alias("total_revenue"))


def rank_by_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category ranks by revenue and order count, with the unrounded totals used for ranking."""
    return Models.open(spark, data_dir).ranked_categories.withColumn(
        "revenue", col("revenue").cast("double")
    )


def rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's three averages, rounded as published."""
    scorecards = Models.open(spark, data_dir).seller_scorecards
    return scorecards.select(
        "seller_id", "on_time_rate", "avg_days_early", "avg_review_score"
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's averages before and after rounding, one row per measure."""
    sales = Models.open(spark, data_dir).seller_sales
    measures = (
        struct(
            lit(name).alias("measure"),
            avg(column).alias("exact"),
            F.round(avg(column), scale).alias("rounded"),
        )
        for name, (column, scale) in marts.SELLER_AVERAGES.items()
    )
    return aggregate_to_rows(sales, measures, by=["seller_id"])


def non_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's delivered orders and the non-null values that contribute to their averages."""
    per_seller = Models.open(spark, data_dir).seller_sales.groupBy("seller_id")
    return per_seller.agg(
        count("*").alias("delivered_order_count"),
        count("days_early").alias("dated_order_count"),
        count("review_score").alias("reviewed_order_count"),
    )


def threshold_flag(
    spark: SparkSession, data_dir: str, min_orders: int = marts.MIN_SELLER_ORDERS
) -> DataFrame:
    """Flag sellers with at least ``min_orders`` delivered orders."""
    scorecards = marts.seller_scorecards(
        Models.open(spark, data_dir).seller_sales, min_orders
    )
    return scorecards.select(
        "seller_id", "delivered_order_count", "meets_min_order_threshold"
    )


def rank_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller ranks with the rounded revenue used for ranking."""
    return Models.open(spark, data_dir).seller_performance.select(
        "seller_id", "total_revenue", "revenue_rank"
    )


def sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort sellers by revenue in descending order."""
    scorecards = Models.open(spark, data_dir).seller_scorecards
    return marts.sort_by_revenue(
        scorecards.select("seller_id", "total_revenue"), "seller_id"
    )
