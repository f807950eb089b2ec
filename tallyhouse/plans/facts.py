"""Facts derived from the staging models and shared across marts and analyses.

Inputs that can have many rows per key are reduced before a shuffle or join: reviews to one per order, order lines to
one per order and seller or category, and a customer's orders to their first two.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.money import to_decimal
from tallyhouse.functions.times import elapsed_days
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.schemas import COMPOSITE_KEYS

DELIVERED = "delivered"
UNCATEGORIZED = "uncategorized"

# Oldest purchase first. The order ID breaks ties between identical timestamps.
PURCHASE_SORT_COLUMNS = ("order_purchase_timestamp", "order_id")

DELIVERY_METRIC_COLUMNS = ("on_time_flag", "days_early", "delivery_time_days")
LINE_KEY = COMPOSITE_KEYS["order_items"]


def is_delivered() -> Column:
    """Check whether the order status is exactly ``delivered``."""
    return col("order_status") == DELIVERED


def has_delivery_date() -> Column:
    """Check whether the order has a non-null delivery date."""
    return col("order_delivered_customer_date").isNotNull()


def on_time_flag() -> Column:
    """Return 1 if delivered at or before the estimated timestamp, else 0. A null in either column counts as late."""
    is_on_time = col("order_delivered_customer_date") <= col(
        "order_estimated_delivery_date"
    )
    return when(is_on_time, 1).otherwise(0).cast("bigint")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with ``on_time_flag``, ``days_early`` and ``delivery_time_days``, even if they lack a date."""
    return orders.filter(is_delivered()).withColumns(
        {
            "on_time_flag": on_time_flag(),
            "days_early": elapsed_days(
                "order_delivered_customer_date", "order_estimated_delivery_date"
            ),
            "delivery_time_days": elapsed_days(
                "order_purchase_timestamp", "order_delivered_customer_date"
            ),
        }
    )


def dated_deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a non-null delivery date."""
    return delivered_orders(orders).filter(has_delivery_date())


def get_latest_reviews(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each order's latest review with its score and any ``extra_columns``.

    Reviews are ordered by answer timestamp, with ties broken by the highest review ID.
    """
    latest = F.max(
        struct("review_answer_timestamp", "review_id", "review_score", *extra_columns)
    )
    return (
        reviews.groupBy("order_id")
        .agg(latest.alias("latest"))
        .select("order_id", "latest.*")
    )


def get_latest_reviews_with_counts(reviews: DataFrame) -> DataFrame:
    """Return each order's latest review, with its distinct review count in ``submissions``."""
    deduplicated = reviews.select(
        "order_id", "review_answer_timestamp", "review_id", "review_score"
    ).distinct()
    latest = F.max(struct("review_answer_timestamp", "review_id", "review_score"))
    return (
        deduplicated.groupBy("order_id")
        .agg(latest.alias("latest"), count("*").alias("submissions"))
        .select(
            "order_id",
            "latest.review_id",
            "latest.review_score",
            "latest.review_answer_timestamp",
            "submissions",
        )
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return the latest ``review_score`` for each reviewed order."""
    return get_latest_reviews(reviews).select("order_id", "review_score")


def with_review_score(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join the output of :func:`review_scores` onto a DataFrame with one row per order."""
    return orders.join(scores, "order_id", "left")


def with_buyer(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add customer and address columns. ``customer_id`` is per order; ``customer_unique_id`` identifies a customer."""
    return lookup_join(orders, customers, "customer_id", how, salt_by=["order_id"])


def _customer_order_window() -> WindowSpec:
    return Window.partitionBy("customer_unique_id").orderBy(*PURCHASE_SORT_COLUMNS)


def get_first_orders(buyer_orders: DataFrame, limit: int) -> DataFrame:
    """Return each customer's first ``limit`` orders, numbered in ``order_sequence``. Null customer IDs form one group.

    Spark also applies window limits of up to 1,000 before the shuffle, so each task shuffles at most ``limit`` rows
    per customer, regardless of skew.
    """
    numbered = buyer_orders.withColumn(
        "order_sequence", row_number().over(_customer_order_window())
    )
    return numbered.filter(col("order_sequence") <= limit)


def opening_orders(buyer_orders: DataFrame) -> DataFrame:
    """Return each customer's first order with a ``reordered`` flag.

    Also includes the second order's ID and timestamp, and the days between the two orders.
    """
    lead_columns = {
        "second_order_id": "order_id",
        "second_order_timestamp": "order_purchase_timestamp",
    }
    return (
        get_first_orders(buyer_orders, 2)
        .withColumns(
            {
                name: lead(column).over(_customer_order_window())
                for name, column in lead_columns.items()
            }
        )
        .filter(col("order_sequence") == 1)
        .drop("order_sequence")
        .withColumns(
            {
                "reordered": col("second_order_id").isNotNull(),
                "days_between_orders": elapsed_days(
                    "order_purchase_timestamp", "second_order_timestamp"
                ),
            }
        )
    )


def order_sequence(buyer_orders: DataFrame) -> DataFrame:
    """Number each customer's orders, adding their lifetime order count and the days since their previous order."""
    history = buyer_orders.select("customer_unique_id", *PURCHASE_SORT_COLUMNS)
    return with_row_numbers(
        history,
        ["customer_unique_id"],
        PURCHASE_SORT_COLUMNS,
        previous=["order_purchase_timestamp"],
    ).select(
        "order_id",
        "customer_unique_id",
        col("position").alias("order_sequence"),
        col("group_size").alias("total_orders"),
        elapsed_days(
            "previous_order_purchase_timestamp", "order_purchase_timestamp"
        ).alias("days_since_previous"),
    )


def build_product_catalogue(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return each product's category name and its English translation. Either may be null."""
    return products.select("product_id", "product_category_name").join(
        translation, "product_category_name", "left"
    )


def resolve_category_name() -> Column:
    """Return the English category name, falling back to the source name and then ``uncategorized``."""
    return coalesce(
        "product_category_name_english", "product_category_name", lit(UNCATEGORIZED)
    )


def with_category(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``category`` to each order line. Unmatched products default to ``uncategorized`` so no revenue is dropped."""
    product_categories = catalogue.select(
        "product_id", resolve_category_name().alias("category")
    )
    joined = lookup_join(lines, product_categories, "product_id", salt_by=LINE_KEY)
    return joined.withColumn("category", coalesce("category", lit(UNCATEGORIZED)))


def aggregate_order_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Compute ``line_count`` and exact ``revenue`` (excluding freight), grouped by order and the ``by`` columns.

    Each order appears once per group regardless of its line count, so a group's row count is its distinct order count.
    """
    return lines.groupBy("order_id", *by).agg(
        count("*").alias("line_count"), F.sum(to_decimal("price")).alias("revenue")
    )


def join_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join order lines to ``orders`` on ``order_id``, adding the order columns unless ``how`` is ``semi``."""
    return lookup_join(lines, orders, "order_id", how, salt_by=LINE_KEY)
