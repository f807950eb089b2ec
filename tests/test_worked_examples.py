"""Test analysis and profiling jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from itertools import count
from math import sqrt

import pytest

from tallyhouse import catalog
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_customer,
    make_order_item,
    make_order,
    make_geolocation,
    make_product,
    review,
    make_translation,
    write_tables,
)


@pytest.fixture
def market(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to assert a job's output rows."""

    def setup_tables(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return lambda job_name, *expected_rows: assert_same_rows(
            catalog.get_jobs()[job_name](spark, data_dir).collect(), expected_rows
        )

    return setup_tables


class SalesBuilder:
    """Build test tables of delivered single-item orders. Each product uses its category name as its ID."""

    def __init__(self):
        self.numbers = count()
        self.tables = {
            "orders": [],
            "order_items": [],
            "order_reviews": [],
            "products": [],
            "customers": [],
        }

    def add(
        self,
        order_count=1,
        category="c",
        seller="s",
        price=1.0,
        days=5,
        score=None,
        state="AA",
    ):
        if make_product(category, category) not in self.tables["products"]:
            self.tables["products"].append(make_product(category, category))
        for _ in range(order_count):
            order_id = f"o{next(self.numbers)}"
            self.tables["orders"].append(
                make_order(order_id, delivered=make_timestamp(days))
            )
            self.tables["customers"].append(make_customer(order_id, order_id, state))
            self.tables["order_items"].append(
                make_order_item(order_id, 1, category, seller, price)
            )
            self.tables["order_reviews"] += [review(order_id, score)] * (
                score is not None
            )
        return self


def test_repeat_purchase_metrics(market):
    purchase_hours = {
        "a1": 23,
        "a2": 25,
        "b1": 0,
        "b2": 0,
        "c1": 0,
        "c2": 119,
        "c3": 999,
        "d1": 0,
        "d2": 240,
        "e1": 0,
    }
    states = {"a1": "AA", "b1": "AA", "c1": "BB", "d1": None, "e1": "AA"}
    assert_job_rows = market(
        orders=[
            make_order(order_id, make_timestamp(hours=hour), status="canceled")
            for order_id, hour in {**purchase_hours, "x": 0, "y": 1}.items()
        ],
        customers=[
            make_customer(order_id, order_id[0], states.get(order_id, "ZZ"))
            for order_id in purchase_hours
        ],
        order_reviews=[
            review("a1", 1, "old", make_timestamp(9)),
            *map(review, ("a1", "e1", "b1", "c2"), (5, 5, 6, 2)),
        ],
    )
    assert_job_rows("repeat_rate_overall", (5, 4, 0.8))
    assert_job_rows(
        "repeat_rate_by_state",
        ("AA", 3, 2, 2 / 3, None),
        ("BB", 1, 1, 1.0, None),
        (None, 1, 1, 1.0, None),
    )
    # The reorder gaps are 0, 0, 4 and 10 days; the first gap crosses midnight.
    assert_job_rows("reorder_gap_distribution", (4, 0, 0.0, 2.0, 5.5, 10, 3.5))
    assert_job_rows("same_day_reorder_share", (4, 2, 0.5, 1, 0.25))
    assert_job_rows(
        "retention_by_review_score", (5, 2, 1, 0.5), (6, 1, 1, 1.0), (None, 3, 3, 1.0)
    )
    assert_job_rows(
        "findings_report",
        *[
            (1, "repeat_rate", 0.8),
            (2, "median_gap_days", 2.0),
            (2, "mean_gap_days", 3.5),
            (2, "same_day_share", 0.5),
        ],
        *[
            (3, "reorder_rate_spread", 0.0),
            (4, "largest_rank_shift", None),
            (6, "delivery_score_corr", None),
        ],
        *[(5, "revenue_on_time_corr", None), (5, "revenue_score_corr", None)],
    )


def test_monthly_metrics_handle_month_without_orders(market):
    purchase_times = {"a1": datetime(2023, 1, 31, 23), "a2": datetime(2023, 3, 1)}
    purchase_times |= {"b1": datetime(2023, 1, 1), "c1": datetime(2023, 4, 2)}
    assert_job_rows = market(
        orders=[
            make_order(order_id, timestamp)
            for order_id, timestamp in purchase_times.items()
        ],
        customers=[make_customer(order_id, order_id[0]) for order_id in purchase_times],
        order_items=[
            *(
                make_order_item(order_id, price=price)
                for order_id, price in {
                    "a1": 1.0,
                    "b1": 2.0,
                    "a2": 7.0,
                    "c1": 5.0,
                }.items()
            ),
            make_order_item("c1", 2, "q", price=5.0),
        ],
        products=[make_product("p", "toys")],
    )
    january, march, april = (date(2023, month, 1) for month in (1, 3, 4))
    assert_job_rows(
        "cohort_retention",
        (january, 0, 2, 2, 1.0),
        (january, 2, 2, 1, 0.5),
        (april, 0, 1, 1, 1.0),
    )
    assert_job_rows(
        "category_monthly_revenue",
        ("toys", january, 3.0, 2, 1, 3.0),
        ("toys", march, 7.0, 1, 1, 7.0),
        ("toys", april, 5.0, 1, 1, -2.0),
        ("uncategorized", april, 5.0, 1, 1, 5.0),
    )


def test_classifies_all_four_same_day_reorder_causes(market):
    carts = {
        "no_lines": (["ps"], []),
        "duplicate_submission": (["ps", "qt", "ps"], ["qt", "ps"]),
        "split_cart": (["ps"], ["pt"]),
        "rebuy": (["ps", "qt"], ["ps"]),
        "a day later": (["ps"], ["ps"]),
    }
    gap_seconds = {
        customer: 86_400 if customer == "a day later" else 86_399 for customer in carts
    }
    assert_job_rows = market(
        orders=[
            make_order(
                f"{customer}{n}", make_timestamp(seconds=n * gap_seconds[customer])
            )
            for customer in carts
            for n in (0, 1)
        ],
        customers=[
            make_customer(f"{customer}{n}", customer)
            for customer in carts
            for n in (0, 1)
        ],
        order_items=[
            make_order_item(f"{customer}{n}", position, *item)
            for customer in carts
            for n in (0, 1)
            for position, item in enumerate(carts[customer][n])
        ],
    )
    assert_job_rows(
        "same_day_reorder_causes",
        *(
            (cause, f"{cause}0", f"{cause}1", 86_399, cause)
            for cause in list(carts)[:4]
        ),
    )


def test_top_n_breaks_cutoff_ties_by_name_ascending(market):
    sales = SalesBuilder()
    # Values are (order count, price). The last three tie at a revenue of 12; uppercase sorts before lowercase.
    category_sales = {
        "a": (1, 60),
        "b": (1, 50),
        "c": (1, 40),
        "d": (1, 30),
        "e": (1, 20),
        "f": (1, 15),
    }
    category_sales |= {"g": (2, 6), "Z": (3, 4), "h": (4, 3)}
    for category, (order_count, price) in category_sales.items():
        sales.add(order_count, category, price=float(price))
    assert_job_rows = market(**sales.tables)
    assert_job_rows(
        "top_categories",
        *[
            ("a", 60.0, 1, 1, 4, 3),
            ("b", 50.0, 1, 2, 4, 2),
            ("c", 40.0, 1, 3, 4, 1),
            ("d", 30.0, 1, 4, 4, 0),
        ],
        *[("e", 20.0, 1, 5, 4, 1), ("f", 15.0, 1, 6, 4, 2), ("Z", 12.0, 3, 7, 2, 5)],
    )
    assert_job_rows(
        "category_rank_divergence",
        *[
            ("a", "revenue_led", 3, 1, 4, 1, 60.0),
            ("b", "revenue_led", 2, 2, 4, 1, 50.0),
        ],
        *[
            ("c", "revenue_led", 1, 3, 4, 1, 40.0),
            ("e", "volume_led", -1, 5, 4, 1, 20.0),
        ],
        *[
            ("f", "volume_led", -2, 6, 4, 1, 15.0),
            ("g", "volume_led", -4, 7, 3, 2, 6.0),
        ],
        *[("Z", "volume_led", -5, 7, 2, 3, 4.0), ("h", "volume_led", -6, 7, 1, 4, 3.0)],
    )
    assert_job_rows(
        "largest_category_corr",
        *(
            (category, size, size / 15, None)
            for category, size in zip("hZga", (4, 3, 2, 1))
        ),
    )


def test_revenue_coverage_with_excluded_orders_and_unmapped_categories(market):
    assert_job_rows = market(
        orders=[
            make_order("a"),
            make_order("b"),
            make_order("c", status="Delivered"),
            make_order("without lines"),
        ],
        order_items=[
            *[make_order_item("a", 1, "toy", price=10.0)] * 2,
            *[
                make_order_item("a", 2, "game", price=10.0),
                make_order_item("b", 1, "unknown", price=20.0),
                make_order_item("b", 2, "rare", price=30.0),
            ],
            *[
                make_order_item("c", 1, "rare", price=20.0),
                make_order_item("unknown order", price=99.0),
            ],
        ],
        products=[
            *(
                make_product(product_id, f"{product_id}s")
                for product_id in ("toy", "game", "rare", "unsold")
            ),
            make_product("blank", None),
        ],
        category_translation=[
            make_translation("toys", "play"),
            make_translation("games", "play"),
        ],
    )
    assert_job_rows(
        "revenue_share_by_status",
        ("delivered", 2, 80.0, 0.8),
        ("Delivered", 1, 20.0, 0.2),
    )
    assert_job_rows(
        "category_coverage_gaps",
        ("untranslated", "rares", 1, 30.0, 0.375),
        ("untranslated", "unsolds", 1, 0.0, 0.0),
        ("no_category", "uncategorized", 1, 20.0, 0.25),
    )
    assert_job_rows("multi_category_order_share", (2, 1, 0.5))
    marts = "category_revenue_and_volume", "seller_performance"
    assert_job_rows(
        "revenue_reconcile", *((mart, 80.0, 80.0, 0.0, True) for mart in marts)
    )


def test_quartiles_assign_remainder_rows_to_first_buckets(market):
    orders = [make_order(f"o{order_index}") for order_index in range(10)]
    order_items = [
        make_order_item(f"o{order_index}", n, seller=f"s{n}", price=float(n))
        for n in range(1, 1239)
        for order_index in range(10)
    ]
    below_threshold_items = [
        make_order_item(f"o{order_index}", 0, seller="nine orders", price=1e6)
        for order_index in range(9)
    ]
    assert_job_rows = market(
        orders=orders,
        order_items=order_items + below_threshold_items,
        order_reviews=[review("o0", 4)],
    )
    expected_quartiles = [
        (1, 310, 9290.0, 12380.0),
        (2, 310, 6190.0, 9280.0),
        (3, 309, 3100.0, 6180.0),
        (4, 309, 10.0, 3090.0),
    ]
    assert_job_rows(
        "seller_revenue_quartiles",
        *((*quartile, 1.0, 4.0, 5.0) for quartile in expected_quartiles),
    )


def test_seller_order_volume_and_quality_metrics(market):
    sales = (
        SalesBuilder()
        .add(10, seller="a", price=1.0, score=1)
        .add(10, seller="c", price=3.0, days=11)
    )
    sales.add(5, seller="b", price=2.0, score=5).add(
        5, seller="b", price=2.0, days=11
    ).add(1, seller="d", price=40.0)
    assert_job_rows = market(**sales.tables)
    assert_job_rows("seller_order_distribution", (4, 10.0, 7.75, 0.25, 2))
    # Revenues of 10, 20 and 30 correspond to on-time rates of 1, 0.5 and 0.
    assert_job_rows("seller_revenue_quality_corr", (3, 2, -1.0, 1.0))
    expected_coverage = [
        (1, 4, 1.0, 1.0),
        (5, 3, 0.75, 0.6),
        (10, 3, 0.75, 0.6),
        (20, 0, 0.0, 0.0),
        (50, 0, 0.0, 0.0),
    ]
    assert_job_rows("seller_threshold_coverage", *expected_coverage)


def test_category_correlation_requires_thirty_orders_including_unreviewed(market):
    sales = SalesBuilder().add(26, "29").add(27, "30").add(28, "31")
    for category, scores in {"29": (3, 3, 3), "30": (5, 3, 1), "31": (2, 4, 3)}.items():
        for days, score in enumerate(scores, start=1):
            sales.add(1, category, days=days, score=score)
    assert_job_rows = market(**sales.tables)
    assert_job_rows(
        "delivery_review_corr_by_category", ("30", 30, 3, -1.0), ("31", 31, 3, 0.5)
    )
    assert_job_rows("category_corr_summary", (2, 1, 1, -1.0, 0.5, -1.0))
    assert_job_rows("delivery_review_corr", (90, 90, 9, -3 / sqrt(6 * 10)))
    expected_coverage = [
        (10, 3, 1.0, 1.0),
        (20, 3, 1.0, 1.0),
        (30, 2, 2 / 3, 61 / 90),
        (50, 0, 0.0, 0.0),
        (100, 0, 0.0, 0.0),
    ]
    assert_job_rows("category_threshold_coverage", *expected_coverage)


def test_controlling_for_seller_can_reverse_correlation(market):
    sales = SalesBuilder()
    for seller, days, score in [
        ("quick", 1, 2),
        ("quick", 3, 1),
        ("slow", 7, 5),
        ("slow", 9, 4),
    ]:
        sales.add(seller=seller, days=days, score=score)
    assert_job_rows = market(
        **sales.add(days=50, score=1, state=None).add(days=50).tables
    )
    overall_corr = 16 / sqrt(40 * 10)
    expected_rows = [
        ("none", 4, 1, overall_corr),
        ("state", 4, 1, overall_corr),
        ("seller", 4, 2, -1.0),
        ("seller_state", 4, 2, -1.0),
    ]
    assert_job_rows("delivery_review_corr_controlled", *expected_rows)


def test_order_facts_shared_order_impact_and_shipping_distance(market):
    payment = {"order_id": "shared", "payment_sequential": 1, "payment_value": 15.1}
    assert_job_rows = market(
        orders=[
            make_order("sole"),
            make_order("shared", delivered=make_timestamp(12)),
            make_order("bare", status="created"),
        ],
        customers=[
            make_customer("sole", "u", prefix=1),
            make_customer("shared", "v", "BB", prefix=2),
        ],
        order_items=[
            make_order_item("sole"),
            *[make_order_item("shared", freight_value=0.1)] * 2,
            make_order_item("shared", 2, seller="t"),
        ],
        order_payments=[payment, payment],
        order_reviews=[review("shared", 2)],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": 1}],
        # Five degrees of longitude at the equator is about 556 km.
        geolocation=[make_geolocation(1, 0.0, 0.0), make_geolocation(2, 0.0, 5.0)],
    )
    purchase_date = make_timestamp().date()
    assert_job_rows(
        "order_fact_table",
        (
            "sole",
            "delivered",
            purchase_date,
            "u",
            "AA",
            1,
            1,
            10.0,
            0.0,
            0.0,
            -10.0,
            None,
        ),
        (
            "shared",
            "delivered",
            purchase_date,
            "v",
            "BB",
            3,
            2,
            30.0,
            0.2,
            30.2,
            0.0,
            2,
        ),
        ("bare", "created", purchase_date, None, None, 0, 0, 0.0, 0.0, 0.0, 0.0, None),
    )
    assert_job_rows(
        "seller_shared_order_impact",
        ("s", 1, 1, 1.0, 0.0, None, 2.0),
        ("t", 0, 1, None, 0.0, None, 2.0),
    )
    assert_job_rows(
        "shipping_distance_profile",
        (0, 1, 5.0, 1.0, None),
        (500, 1, 12.0, 0.0, 2.0),
        (None, 1, 12.0, 0.0, 2.0),
    )


def test_duplicate_geolocations_count_toward_city_mode_but_not_median_coordinates(
    market,
):
    points = [
        *[make_geolocation(1, 9.0, 90.0, "far")] * 3,
        make_geolocation(1, 1.0, 40.0, "a", "b"),
        make_geolocation(1, 2.0, 10.0, "a", "B"),
    ]
    assert_job_rows = market(
        geolocation=[
            *points,
            make_geolocation(1, 3.0, 20.0),
            make_geolocation(2, None, 1.0),
        ],
        order_reviews=[*[review("a", 5)] * 2, review("b", 5), review("b", 1, "other")],
    )
    assert_job_rows(
        "geolocation_zip_collapse",
        (1, 6, 4, 2.5, 30.0, "far", "B"),
        (2, 1, 0, None, None, None, None),
    )
    assert_job_rows(
        "key_fanout_profile",
        ("geolocation", "geolocation_zip_code_prefix", 7, 2, 2, 1, 1, 6, 2.5),
        ("order_reviews", "order_id", 4, 1, 2, 2, 1, 2, 1.5),
        ("order_reviews", "review_id", 4, 1, 2, 1, 1, 3, 1.5),
    )


def test_profiles_orphan_keys_grain_and_nulls(market):
    assert_job_rows = market(
        orders=[make_order("a"), make_order("b", delivered=None)],
        customers=[make_customer("a", "u"), make_customer("unused", "u")],
        order_items=[
            make_order_item("a"),
            make_order_item("a", 2, "q"),
            *[make_order_item("A")] * 2,
        ],
        products=[make_product("p", None)],
    )
    assert_job_rows(
        "orphan_key_report",
        *[
            ("orders", "customer_id", "customers", 2, 1, 1),
            ("order_items", "order_id", "orders", 4, 2, 1),
        ],
        *[
            ("order_items", "product_id", "products", 4, 1, 1),
            ("order_items", "seller_id", "sellers", 4, 4, 1),
        ],
        *[
            ("order_payments", "order_id", "orders", 0, 0, 0),
            ("order_reviews", "order_id", "orders", 0, 0, 0),
        ],
    )
    assert_job_rows(
        "grain_profile",
        *[("orders", "order_id", 2, 2, True), ("customers", "customer_id", 2, 2, True)],
        *[
            ("customers", "customer_unique_id", 2, 1, False),
            ("order_items", "order_id", 4, 2, False),
        ],
        ("order_items", "order_id,order_item_id", 4, 3, False),
        *(
            ("order_payments", key, 0, 0, True)
            for key in ("order_id", "order_id,payment_sequential")
        ),
        *(
            ("order_reviews", key, 0, 0, True)
            for key in ("review_id", "review_id,order_id")
        ),
    )
    null_counts = {
        "approved_at": 2,
        "delivered_carrier_date": 2,
        "delivered_customer_date": 1,
        "estimated_delivery_date": 0,
    }
    assert_job_rows(
        "null_profile_by_status",
        *(
            ("delivered", f"order_{name}", 2, n, n / 2)
            for name, n in null_counts.items()
        ),
    )


def test_reports_violations_for_each_timeline_rule(market):
    just_before_purchase = make_timestamp(microseconds=-1)
    assert_job_rows = market(
        orders=[
            make_order(
                "sound",
                delivered=make_timestamp(),
                order_approved_at=make_timestamp(),
                order_delivered_carrier_date=make_timestamp(),
            ),
            make_order("within a day", delivered=make_timestamp(hours=-23)),
            make_order("out of scope", delivered=make_timestamp(-3), status="canceled"),
            make_order("a", order_approved_at=just_before_purchase),
            make_order(
                "b",
                order_approved_at=make_timestamp(),
                order_delivered_carrier_date=just_before_purchase,
            ),
            make_order(
                "c",
                delivered=make_timestamp(-1),
                order_delivered_carrier_date=make_timestamp(),
            ),
            make_order("d", delivered=None),
        ]
    )
    rules = [
        "approved_after_purchase",
        "carrier_after_approval",
        "delivery_after_carrier",
    ]
    rules += ["delivery_days_not_negative", "delivered_has_date"]
    assert_job_rows(
        "order_timeline_violations",
        *((order_id, rule, "delivered") for order_id, rule in zip("abccd", rules)),
    )
