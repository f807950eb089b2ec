"""Mart definitions: one relation per business question, plus a wide order fact table for ad hoc analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, to_date, zeroifnull

from tallyhouse.functions.money import to_decimal, round_to_cents
from tallyhouse.operators.ordering import rank_descending, rank_labels
from tallyhouse.plans import facts

# With fewer delivered orders than this, a seller's rates are mostly noise.
MIN_SELLER_ORDERS = 10

# Published seller averages: output column -> (source column, decimal places).
SELLER_AVERAGES = {
    "on_time_rate": ("on_time_flag", 4),
    "avg_days_early": ("days_early", 1),
    "avg_review_score": ("review_score", 2),
}


def customer_repeat_rate(first_orders: DataFrame) -> DataFrame:
    """Return one row per customer with their state and whether they reordered.

    The state comes from the first order, so it does not depend on whether the customer reordered.
    """
    return first_orders.select(
        "customer_unique_id",
        col("customer_state").alias("first_order_state"),
        "reordered",
    )


def time_between_orders(first_orders: DataFrame) -> DataFrame:
    """Return one row per repeat customer with their first two orders and the days between them."""
    return first_orders.filter("reordered").select(
        "customer_unique_id",
        col("order_id").alias("first_order_id"),
        col("order_purchase_timestamp").alias("first_order_timestamp"),
        "second_order_id",
        "second_order_timestamp",
        "days_between_orders",
    )


def first_order_retention(first_orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each customer's first-order review score (null if unreviewed) and whether they reordered."""
    return facts.with_review_score(first_orders, scores).select(
        "customer_unique_id",
        "reordered",
        col("review_score").alias("first_order_review_score"),
    )


def compute_category_totals(category_sales: DataFrame) -> DataFrame:
    """Compute the distinct order count and exact revenue per category. An order counts in each of its categories."""
    return category_sales.groupBy("category").agg(
        count("*").alias("order_count"), F.sum("revenue").alias("revenue")
    )


def ranked_categories(category_sales: DataFrame) -> DataFrame:
    """Return category totals ranked independently by unrounded revenue and by order count."""
    return compute_category_totals(category_sales).withColumns(
        {
            "revenue_rank": rank_labels("revenue"),
            "order_count_rank": rank_labels("order_count"),
        }
    )


def category_revenue_and_volume(ranked_totals: DataFrame) -> DataFrame:
    """Return the revenue, order count and both ranks per category, sorted by descending revenue."""
    rounded_totals = ranked_totals.select(
        col("category").alias("product_category_name_english"),
        "order_count",
        round_to_cents("revenue").alias("total_revenue"),
        "revenue_rank",
        "order_count_rank",
    )
    return sort_by_revenue(rounded_totals, "product_category_name_english")


def sort_by_revenue(df: DataFrame, key: str) -> DataFrame:
    """Sort by descending ``total_revenue``, breaking ties by ``key`` for a deterministic order."""
    return df.orderBy(desc("total_revenue"), key)


def seller_scorecards(
    seller_sales: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Aggregate revenue, delivery performance and review score per seller.

    Order-level metrics are attributed to every seller on the order.
    """
    return seller_sales.groupBy("seller_id").agg(
        count("*").alias("delivered_order_count"),
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        *(
            F.round(avg(column), scale).alias(name)
            for name, (column, scale) in SELLER_AVERAGES.items()
        ),
        count("review_score").alias("reviewed_order_count"),
        (count("*") >= min_orders).alias("meets_min_order_threshold"),
    )


def seller_performance(scorecards: DataFrame) -> DataFrame:
    """Rank all seller scorecards by rounded revenue, returning one row per seller."""
    return rank_descending(scorecards, "total_revenue", "revenue_rank")


def delivery_time_review_score(
    order_categories: DataFrame, scored_deliveries: DataFrame
) -> DataFrame:
    """Return delivery time and review score per order and category, for delivered orders with a delivery date."""
    return scored_deliveries.join(order_categories, "order_id").select(
        "order_id",
        col("category").alias("product_category"),
        "delivery_time_days",
        "review_score",
    )


def build_order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Build one wide row per order. ``balance`` is payments minus item and freight totals, so 0 means settled."""
    charge_totals = (
        items.groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(to_decimal("price")).alias("item_total"),
            F.sum(to_decimal("freight_value")).alias("freight_total"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("seller_count"),
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "item_total", "freight_total")
            ),
        )
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(to_decimal("payment_value")).alias("paid_total")
    )
    totals = {
        name: zeroifnull(name) for name in ("item_total", "freight_total", "paid_total")
    }
    enriched_orders = (
        facts.with_buyer(orders, customers, "left")
        .join(charge_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
    )
    return facts.with_review_score(enriched_orders, scores).select(
        "order_id",
        "order_status",
        to_date("order_purchase_timestamp").alias("purchase_date"),
        "customer_unique_id",
        "customer_state",
        *(zeroifnull(name).alias(name) for name in ("line_count", "seller_count")),
        *(total.cast("double").alias(name) for name, total in totals.items()),
        (totals["paid_total"] - totals["item_total"] - totals["freight_total"])
        .cast("double")
        .alias("balance"),
        "review_score",
    )
