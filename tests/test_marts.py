"""Edge case tests for the marts, with hand-computed expected results."""

import pytest

from tallyhouse.plans.models import Models
from tests.support import (
    make_timestamp,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    review,
    collect_sorted_rows,
    make_translation,
    write_tables,
)


@pytest.fixture
def market(spark, tmp_path):
    return lambda **tables: Models.open(spark, write_tables(tmp_path, **tables))


def test_time_between_orders_uses_24_hour_days_and_includes_all_statuses(market):
    models = market(
        orders=[
            make_order("a", make_timestamp(hours=23)),
            make_order("b", make_timestamp(1, hours=1), status="canceled"),
            make_order("c", make_timestamp(9)),
        ],
        customers=[make_customer(customer_id, "u") for customer_id in "abc"],
    )
    assert collect_sorted_rows(models.time_between_orders) == [
        ("u", "a", make_timestamp(hours=23), "b", make_timestamp(1, hours=1), 0)
    ]


def test_ties_are_broken_by_lowest_order_id_and_highest_review_id(market):
    models = market(
        orders=[make_order("b"), make_order("a")],
        customers=[
            make_customer("a", "u", state=None),
            make_customer("b", "u", state="BB"),
        ],
        order_reviews=[
            review("a", 1, "r1"),
            review("a", 5, "r2"),
            review("a", 3, "r3", make_timestamp(19)),
            review("b", 2),
        ],
    )
    assert collect_sorted_rows(models.customer_repeat_rate) == [("u", None, True)]
    assert collect_sorted_rows(models.first_order_retention) == [("u", True, 5)]


def test_orphan_orders_are_grouped_under_null_customer_only_in_retention_mart(market):
    models = market(
        orders=[make_order("a"), make_order("b")],
        customers=[make_customer("no order", "u")],
    )
    assert (
        collect_sorted_rows(models.customer_repeat_rate)
        == collect_sorted_rows(models.time_between_orders)
        == []
    )
    assert collect_sorted_rows(models.first_order_retention) == [(None, True, None)]


def test_order_with_null_delivery_date_counts_toward_revenue_but_is_late(market):
    models = market(
        orders=[make_order("a", delivered=None)], order_items=[make_order_item("a")]
    )
    assert collect_sorted_rows(models.seller_performance) == [
        ("s", 1, 10.0, 0.0, None, None, 0, False, 1)
    ]
    assert collect_sorted_rows(models.category_revenue_and_volume) == [
        ("uncategorized", 1, 10.0, 1, 1)
    ]
    assert collect_sorted_rows(models.delivery_time_review_score) == []


def test_on_time_flag_uses_exact_timestamps_and_days_early_is_truncated(market):
    models = market(
        orders=[
            make_order(str(hours), delivered=make_timestamp(10, hours=hours))
            for hours in (0, 10, 36)
        ]
    )
    assert collect_sorted_rows(
        models.delivered_orders, "order_id", "on_time_flag", "days_early"
    ) == [
        ("0", 1, 0),
        ("10", 0, 0),
        ("36", 0, -1),
    ]


def test_multi_item_order_counts_once_per_seller(market):
    models = market(
        orders=[make_order("a"), make_order("b")],
        order_items=[
            make_order_item("a", 1),
            make_order_item("a", 1),
            make_order_item("a", 2),
            make_order_item("a", 3, seller="t"),
            make_order_item("b"),
        ],
        order_reviews=[review("a", 5), review("a", 5), review("b", 1)],
    )
    columns = (
        "seller_id",
        "delivered_order_count",
        "total_revenue",
        "avg_review_score",
    )
    assert collect_sorted_rows(models.seller_performance, *columns) == [
        ("s", 2, 40.0, 3.0),
        ("t", 1, 10.0, 5.0),
    ]


def test_min_order_threshold_and_half_up_rounding(market):
    order_counts = {"nine": 9, "ten": 10, "many": 200}
    sales = [
        (f"{seller}{i}", seller, i)
        for seller, count in order_counts.items()
        for i in range(count)
    ]
    models = market(
        orders=[
            make_order(order_id, delivered=make_timestamp(11 if i < 50 else 10))
            for order_id, _, i in sales
        ],
        order_items=[
            make_order_item(order_id, seller=seller) for order_id, seller, _ in sales
        ],
        order_reviews=[review(order_id, 5 if i < 3 else 4) for order_id, _, i in sales],
    )
    columns = (
        "seller_id",
        "meets_min_order_threshold",
        "avg_review_score",
        "avg_days_early",
    )
    assert collect_sorted_rows(models.seller_performance, *columns) == [
        ("many", True, 4.02, -0.3),
        ("nine", False, 4.33, -1.0),
        ("ten", True, 4.3, -1.0),
    ]


def test_category_names_fall_back_and_rows_are_sorted_by_revenue(market):
    prices = {
        "translated": 1.0,
        "merged": 2.0,
        "untranslated": 30.0,
        "blank": 4.0,
        "unknown": 5.0,
    }
    models = market(
        orders=[make_order("a")],
        order_items=[
            make_order_item("a", position, product_id, price=price)
            for position, (product_id, price) in enumerate(prices.items())
        ],
        products=[
            make_product(product_id, category)
            for product_id, category in zip(prices, ["x", "y", "X", None])
        ],
        category_translation=[make_translation(category, "toys") for category in "xy"],
    )
    assert list(map(tuple, models.category_revenue_and_volume.collect())) == [
        ("X", 1, 30.0, 1, 1),
        ("uncategorized", 1, 9.0, 2, 1),
        ("toys", 1, 3.0, 3, 1),
    ]


def test_categories_rank_on_exact_revenue_and_sellers_on_rounded_revenue(market):
    sales = [
        ("a", 10.004),
        ("b", 10.001),
        ("c", 0.1),
        ("c", 0.2),
        ("d", 0.3),
        ("e", 0.0),
    ]
    models = market(
        orders=[make_order("o")],
        order_items=[
            make_order_item("o", position, name, name, price)
            for position, (name, price) in enumerate(sales)
        ],
        products=[make_product(name, name) for name in "abcde"],
    )
    category_ranks = collect_sorted_rows(
        models.category_revenue_and_volume,
        "product_category_name_english",
        "revenue_rank",
    )
    assert category_ranks == list(zip("abcde", [1, 2, 3, 3, 5]))
    assert collect_sorted_rows(
        models.seller_performance, "seller_id", "revenue_rank"
    ) == list(zip("abcde", [1, 1, 3, 3, 5]))
