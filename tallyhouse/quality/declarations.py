"""Data quality rules and key definitions for the staging models and marts."""

from tallyhouse.quality.rules import AcceptedValues, Expression, NotNull, Rule, Unique
from tallyhouse.schemas import SOURCE_TABLES

REVIEW_SCORES = (1, 2, 3, 4, 5)
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "approved",
)

# Timestamps that are null until the order reaches the corresponding fulfillment step.
FULFILLMENT_TIMESTAMP_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def _not_null_rules(*columns: str) -> list[Rule]:
    return [NotNull(column) for column in columns]


def _not_null_rules_for_table(table: str, but: tuple[str, ...] = ()) -> list[Rule]:
    return _not_null_rules(
        *(column for column in SOURCE_TABLES[table] if column not in but)
    )


def _at_least(column: str, min_value: int) -> Rule:
    return Expression(column, f"{column} >= {min_value}")


def _between(
    column: str, min_value: int, max_value: int, where: str | None = None
) -> Rule:
    return Expression(
        column, f"{column} BETWEEN {min_value} AND {max_value}", where=where
    )


STAGING_RULES = {
    "customers": [Unique("customer_id"), *_not_null_rules_for_table("customers")],
    "geolocation": _not_null_rules_for_table("geolocation"),
    "order_items": [Unique("surrogate_key"), *_not_null_rules_for_table("order_items")],
    "order_payments": [
        Unique("surrogate_key"),
        *_not_null_rules_for_table("order_payments"),
    ],
    "order_reviews": [
        Unique("surrogate_key"),
        *_not_null_rules_for_table(
            "order_reviews", but=("review_comment_title", "review_comment_message")
        ),
    ],
    "orders": [
        Unique("order_id"),
        *_not_null_rules_for_table("orders", but=FULFILLMENT_TIMESTAMP_COLUMNS),
    ],
    "products": [Unique("product_id"), NotNull("product_id")],
    "sellers": [Unique("seller_id"), *_not_null_rules_for_table("sellers")],
    "category_translation": [
        Unique("product_category_name"),
        *_not_null_rules_for_table("category_translation"),
    ],
}

MART_RULES = {
    "customer_repeat_rate": [
        Unique("customer_unique_id"),
        *_not_null_rules("customer_unique_id", "first_order_state", "reordered"),
    ],
    "time_between_orders": [
        Unique("customer_unique_id"),
        *_not_null_rules(
            "customer_unique_id", "first_order_id", "first_order_timestamp"
        ),
        *_not_null_rules(
            "second_order_id", "second_order_timestamp", "days_between_orders"
        ),
        _at_least("days_between_orders", 0),
    ],
    "first_order_retention": [
        Unique("customer_unique_id"),
        *_not_null_rules("customer_unique_id", "reordered"),
        AcceptedValues("first_order_review_score", REVIEW_SCORES),
    ],
    "category_revenue_and_volume": [
        Unique("product_category_name_english"),
        *_not_null_rules(
            "product_category_name_english", "order_count", "total_revenue"
        ),
        _at_least("order_count", 0),
        _at_least("total_revenue", 0),
    ],
    "seller_performance": [
        Unique("seller_id"),
        *_not_null_rules(
            "seller_id", "delivered_order_count", "total_revenue", "on_time_rate"
        ),
        *_not_null_rules(
            "reviewed_order_count", "meets_min_order_threshold", "revenue_rank"
        ),
        _at_least("delivered_order_count", 1),
        _at_least("total_revenue", 0),
        _between("on_time_rate", 0, 1),
        _between("avg_review_score", 1, 5, where="avg_review_score IS NOT NULL"),
        _at_least("reviewed_order_count", 0),
        _at_least("revenue_rank", 1),
    ],
    "delivery_time_review_score": [
        *_not_null_rules("order_id", "product_category", "delivery_time_days"),
        _at_least("delivery_time_days", 0),
        AcceptedValues("review_score", REVIEW_SCORES, where="review_score IS NOT NULL"),
    ],
}

# The primary key columns of each mart.
MART_KEYS = {
    "customer_repeat_rate": ("customer_unique_id",),
    "time_between_orders": ("customer_unique_id",),
    "first_order_retention": ("customer_unique_id",),
    "category_revenue_and_volume": ("product_category_name_english",),
    "seller_performance": ("seller_id",),
    "delivery_time_review_score": ("order_id", "product_category"),
}

ALL_RULES = {**STAGING_RULES, **MART_RULES}

# Accepted source values. Checked outside the suites because a new status is worth reporting but is not a defect.
ACCEPTED_VALUES_RULES = {
    "order_reviews": [AcceptedValues("review_score", REVIEW_SCORES)],
    "orders": [AcceptedValues("order_status", ORDER_STATUSES)],
}

_IS_DELIVERED = "order_status = 'delivered'"

# Chronology checks on an order's lifecycle timestamps, keyed by rule name.
TIMELINE_RULES = {
    "approved_after_purchase": Expression(
        "order_approved_at", "order_approved_at >= order_purchase_timestamp"
    ),
    "carrier_after_approval": Expression(
        "order_delivered_carrier_date",
        "order_delivered_carrier_date >= order_approved_at",
    ),
    "delivery_after_carrier": Expression(
        "order_delivered_customer_date",
        "order_delivered_customer_date >= order_delivered_carrier_date",
    ),
    "delivery_days_not_negative": Expression(
        "order_delivered_customer_date",
        "order_delivered_customer_date - order_purchase_timestamp > INTERVAL '-24' HOUR",
        where=_IS_DELIVERED,
    ),
    "delivered_has_date": NotNull("order_delivered_customer_date", where=_IS_DELIVERED),
}

# Candidate keys to test for uniqueness in each table.
CANDIDATE_KEYS = {
    "orders": [("order_id",)],
    "customers": [("customer_id",), ("customer_unique_id",)],
    "order_items": [("order_id",), ("order_id", "order_item_id")],
    "order_payments": [("order_id",), ("order_id", "payment_sequential")],
    "order_reviews": [("review_id",), ("review_id", "order_id")],
}

# Likely join keys that are not unique and can cause fan-out.
NON_UNIQUE_KEYS = {
    "order_reviews": ("order_id", "review_id"),
    "geolocation": ("geolocation_zip_code_prefix",),
}

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_payments", "order_id", "orders"),
    ("order_reviews", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
)
