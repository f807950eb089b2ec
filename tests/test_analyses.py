"""Tests for approximate analyses and for thresholds that the sample tables are too small to reach."""

import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.analyses import customers, delivery, estimates, jobs
from tallyhouse.analyses.bootstrap import bootstrap_correlation_interval
from tallyhouse.catalog import get_reference_sql
from tallyhouse.session import create_literal_df
from tests.support import (
    reference_connected_components,
    query_duckdb,
    collect_sorted_rows,
)


def assert_approx_quantiles(actual, values, quantiles, rank_error):
    values = sorted(values)
    assert list(actual) == sorted(actual)
    for estimate, quantile in zip(actual, quantiles, strict=True):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_reorder_gap_quantiles_are_within_rank_error(spark, any_dir):
    sql = f"""
        SELECT if(grouping(first_order_state), 'all', 'state'), first_order_state, list(days_between_orders)
        FROM ({get_reference_sql("stream_customer_repeat_rate")}) WHERE reordered GROUP BY ROLLUP (first_order_state)
    """
    gaps = {row[:2]: row[2] for row in query_duckdb(any_dir, sql)[1]}
    rows = collect_sorted_rows(jobs.approx_reorder_gap_quantiles(spark, any_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in gaps.items()
    }
    for row in rows:
        assert_approx_quantiles(row[3:], gaps[row[:2]], (0.25, 0.5, 0.75), 0.01)


def test_delivery_time_quantiles_are_within_rank_error(spark, any_dir):
    mart_sql = get_reference_sql("delivery_time_review_score")
    sql = f"SELECT product_category, list(delivery_time_days) FROM ({mart_sql}) GROUP BY 1"
    days_by_category = dict(query_duckdb(any_dir, sql)[1])
    rows = collect_sorted_rows(jobs.approx_delivery_time_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in rows} == {
        category: len(values) for category, values in days_by_category.items()
    }
    for row in rows:
        assert_approx_quantiles(
            row[2:], days_by_category[row[0]], (0.5, 0.9, 0.99), 0.001
        )


def test_quantile_sketches_stay_accurate_when_merged_across_partitions(spark):
    range_df = spark.range(0, 300_007, 1, 40)
    deliveries_df = range_df.selectExpr(
        "'c' AS category", "id * 7919 % 300007 AS delivery_time_days"
    )
    (row,) = collect_sorted_rows(estimates.delivery_time_quantiles(deliveries_df))
    assert_approx_quantiles(row[2:], range(300_007), (0.5, 0.9, 0.99), 0.001)


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    sql = f"""
        SELECT category, month, count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM ({get_reference_sql("join_category")})
        JOIN (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM raw_orders) USING (order_id)
        LEFT JOIN raw_customers USING (customer_id)
        WHERE order_status = 'delivered' GROUP BY ROLLUP (category, month)
    """
    exact_counts = {row[:2]: row[2:] for row in query_duckdb(any_dir, sql)[1]}
    rows = collect_sorted_rows(jobs.approx_distinct_orders_buyers(spark, any_dir))
    assert len(rows) == len(exact_counts)
    for level, category, month, line_count, *distinct_counts in rows:
        assert level == (
            "all" if category is None else "category_month" if month else "category"
        )
        assert line_count == exact_counts[category, month][0]
        assert distinct_counts == pytest.approx(
            exact_counts[category, month][1:], rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, lines, dimensions):
    lines = lines.toArrow()
    for dimension, column in dimensions.items():
        exact_counts = Counter(lines[column].to_pylist())
        reported = {row.entity_id: row for row in actual if row.dimension == dimension}
        assert {
            key for key, count in exact_counts.items() if count >= 0.002 * len(lines)
        } <= set(reported)
        for key, row in reported.items():
            assert (
                exact_counts[key]
                >= 0.001 * len(lines)
                >= abs(row.approx_lines - exact_counts[key])
            )
            assert row.total_lines == len(lines)


def test_finds_heavy_hitter_sellers_and_products(spark, any_dir):
    lines_df = spark.read.parquet(f"{any_dir}/raw_order_items.parquet")
    actual = jobs.approx_heavy_sellers_products(spark, any_dir).collect()
    assert_heavy_hitters(
        actual, lines_df, {"seller": "seller_id", "product": "product_id"}
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE
        WHEN id % 500 = 0 THEN 'spread at the bound' WHEN id < 1203 THEN 'early at the bound'
        WHEN id > 599401 THEN 'late and too rare' WHEN id % 3 = 0 THEN 'dominant' ELSE string(id) END AS key"""
    lines_df = spark.range(0, 600_000, 1, 5).selectExpr(key_expr)
    assert_heavy_hitters(
        estimates.heavy_hitters(lines_df, {"any": "key"}).collect(),
        lines_df,
        {"any": "key"},
    )


def test_bootstrap_interval_matches_numpy_resampling(spark, any_dir):
    sql = f"SELECT delivery_time_days, review_score FROM ({get_reference_sql('order_outcomes')})"
    orders = np.array([row for row in query_duckdb(any_dir, sql)[1] if None not in row])
    rng = np.random.default_rng(0)
    correlations = [
        np.corrcoef(rng.choice(orders, len(orders)).T)[0, 1] for _ in range(4000)
    ]
    low, high = np.quantile(correlations, [0.025, 0.975])

    (row,) = jobs.delivery_review_corr_interval(spark, any_dir).collect()
    assert (row.order_count, row.correlation) == (
        len(orders),
        pytest.approx(np.corrcoef(orders.T)[0, 1]),
    )
    assert (row.ci_low, row.ci_high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


def test_bootstrap_interval_ignores_row_order_and_is_null_for_constant_column(
    spark, spread_out
):
    df = spark.range(500).selectExpr(
        "id % 23 - 3 AS x", "id % 23 div 5 + id % 2 AS y", "3L AS constant"
    )
    assert collect_sorted_rows(
        bootstrap_correlation_interval(df, "x", "y")
    ) == collect_sorted_rows(
        bootstrap_correlation_interval(df.repartition(3), "x", "y")
    )
    assert collect_sorted_rows(bootstrap_correlation_interval(df, "x", "constant")) == [
        (500, None, None, None)
    ]


def test_seller_groups_are_connected_components_of_shared_orders(spark, any_dir):
    order_sellers = query_duckdb(
        any_dir, "SELECT list(seller_id) FROM raw_order_items GROUP BY order_id"
    )[1]
    assert collect_sorted_rows(
        jobs.shared_order_seller_groups(spark, any_dir)
    ) == reference_connected_components(row[0] for row in order_sellers)


def test_rank_and_significance_require_non_null_state_and_min_sample_size(spark):
    counts_by_state = {
        "A": (1000, 100),
        "B": (2000, 200),
        "C": (1000, 30),
        "D": (999, 500),
        None: (1500, 900),
    }
    rows = [
        (state, index < repeat_count)
        for state, (size, repeat_count) in counts_by_state.items()
        for index in range(size)
    ]
    customers_df = create_literal_df(
        spark, rows, "first_order_state string, reordered boolean"
    )

    ranks = collect_sorted_rows(
        customers.repeat_rate_by_state(customers_df), "first_order_state", "rate_rank"
    )
    assert ranks == [(None, None), ("A", 1), ("B", 1), ("C", 3), ("D", None)]
    significance = collect_sorted_rows(
        customers.state_repeat_significance(customers_df),
        "first_order_state",
        "significant",
    )
    assert significance == [("A", True), ("B", True), ("C", True), ("D", False)]
    single_state_df = customers.state_repeat_significance(
        customers_df.filter(col("first_order_state") == "A")
    )
    assert collect_sorted_rows(single_state_df) == [("A", 1000, 0.1, None, None, False)]


@pytest.mark.parametrize(
    "cells, expected",
    [
        ([(1, True), (5, False)], (2, 2.0, 1, 1.0)),
        ([(1, True), (1, False), (6, True)], (2, None, None, None)),
        ([(1, True), (5, True)], (2, None, None, None)),
    ],
)
def test_chi_square_requires_two_scores_and_both_outcomes(spark, cells, expected):
    customers_df = create_literal_df(
        spark, cells, "first_order_review_score bigint, reordered boolean"
    )
    customers_df = customers_df.withColumn("customer_unique_id", lit("known"))
    assert collect_sorted_rows(customers.retention_score_chi_square(customers_df)) == [
        expected
    ]


def test_regression_returns_null_coefficients_or_r_squared_for_degenerate_categories(
    spark,
):
    rows = [
        ("flat", 1, 4),
        ("flat", 3, 4),
        ("one wait", 2, 1),
        ("one wait", 2, 5),
        ("one wait", 9, None),
    ]
    rows += [("line", 0, 5), ("line", 8, 1), ("unscored", 1, None)]
    mart_df = create_literal_df(
        spark,
        rows,
        "product_category string, delivery_time_days bigint, review_score bigint",
    )
    assert collect_sorted_rows(
        delivery.review_score_regression(mart_df, min_orders=1)
    ) == [
        ("flat", 2, 4.0, 0.0, None),
        ("line", 2, 5.0, -0.5, 1.0),
        ("one wait", 2, None, None, None),
        ("unscored", 0, None, None, None),
    ]
