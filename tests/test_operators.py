"""Test that the skew-safe operators match naive, single-task reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, ntile, row_number, when

from tallyhouse.functions.geo import haversine_km
from tallyhouse.functions.stats import correlation
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.geometric_median import geometric_medians
from tallyhouse.operators.ordering import (
    assign_ntiles,
    with_row_numbers,
    rank_descending,
)
from tallyhouse.operators.summaries import group_medians
from tallyhouse.session import create_literal_df
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Half of the rows share one key, a quarter have a null key, and a third tie on one value."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            row_id,
            rng.choice([7.0, None, rng.gauss(0, 1e3)]),
        )
        for row_id in range(1001)
    ]
    return create_literal_df(spark, rows, "key string, id bigint, value double")


@pytest.mark.parametrize("group", [["key"], []])
def test_with_row_numbers_matches_window_functions(skewed, group):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected = skewed.select(
        "*",
        row_number().over(window),
        F.count("*").over(Window.partitionBy(*group)),
        lag("value").over(window),
    )
    assert collect_sorted_rows(
        with_row_numbers(skewed, group, order_by, previous=["value"])
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("rows", [1, 3, 8, 999])
def test_assign_ntiles_matches_window_ntile(skewed, rows):
    df = skewed.filter(col("id") < rows)
    expected = df.withColumn("tile", ntile(4).over(Window.orderBy("value", "id")))
    assert collect_sorted_rows(
        assign_ntiles(df, ["value", "id"], 4, "tile")
    ) == collect_sorted_rows(expected)


def test_rank_descending_matches_window_rank(skewed):
    rank = when(col("value").isNotNull(), F.rank().over(Window.orderBy(desc("value"))))
    assert collect_sorted_rows(
        rank_descending(skewed, "value", "rank")
    ) == collect_sorted_rows(skewed.withColumn("rank", rank))


def test_group_medians_are_exact(skewed):
    groups = defaultdict(list)
    for row in skewed.dropna().collect():
        groups[row.key].append((row.id, row.value))
    expected = [
        (key, len(rows), *map(float, map(statistics.median, zip(*rows))))
        for key, rows in groups.items()
    ]
    assert_same_rows(
        group_medians(skewed.dropna(), "key", ["id", "value"]).collect(), expected
    )


def test_correlation_is_null_where_undefined(spark):
    range_df = spark.range(0, 1000, 1, 7)
    df = range_df.selectExpr(
        "id", "0.1D AS constant", "IF(id = 0, 1, NULL) AS once", "-id AS minus"
    )
    assert collect_sorted_rows(
        df.agg(*(correlation("id", column) for column in ("constant", "once")))
    ) == [(None, None)]
    assert df.agg(correlation("id", "minus")).first()[0] == pytest.approx(-1)


def test_great_circle_distances(spark):
    rows = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 90.0),
        (12.0, 0.0, -12.0, 180.0),
        (0.0, None, 1.0, 1.0),
    ]
    points = create_literal_df(spark, rows, "a double, b double, c double, d double")
    distances = [row[0] for row in points.select(haversine_km(*"abcd")).collect()]
    assert distances == [
        0.0,
        pytest.approx(6371 * np.pi / 2),
        pytest.approx(6371 * np.pi),
        None,
    ]


def test_connected_components_on_graph_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(1500)]
    star_edges = [(2000, 2001 + leaf) for leaf in range(1000)]
    random_edges = [
        (rng.randrange(4000, 5000), rng.randrange(5000, 5600)) for _ in range(500)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:10]
    graph = create_literal_df(
        spark, [*edges, (9999, 9999)], "source bigint, target bigint"
    )
    assert collect_sorted_rows(
        connected_components(graph, "source", "target", edges_per_task=300)
    ) == reference_connected_components(edges)


def reference_min_total_distance(points):
    """Compute the minimum total distance to the points by nested ternary search, which only assumes convexity."""

    def ternary_search(objective, values):
        low, high = values.min(), values.max()
        for _ in range(50):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    x, y = points.T
    return ternary_search(
        lambda a: ternary_search(lambda b: np.hypot(x - a, y - b).sum(), y), x
    )


def test_geometric_medians_are_within_tolerance_of_optimum(spark):
    rng = np.random.default_rng(0)

    def make_cluster(count, mean, stddev):
        return rng.normal(mean, stddev, (count, 2))

    groups = [
        np.array([[-23.1, -46.7]]),
        np.array([[0.0, 0.0], [3.0, 4.0]]),
        np.array([[0.0, 0.0], [1.0, 0.0], [1.1, 0.0], [1.2, 0.0], [-3.3, 0.0]]),
        np.array([[0.0, 0.0], [1.0, 0.0], [-0.5, 0.8661]]),
        np.vstack([make_cluster(2, -23, 1e-6), [[23.0, 46.0]]]),
        np.vstack([make_cluster(3000, -23, 0.01), make_cluster(30, 23, 10)]),
        np.vstack([make_cluster(501, 0, 1e-4), make_cluster(500, 50, 1e-4)]),
        np.vstack([make_cluster(500, 0, 0.2), make_cluster(500, 50, 0.2)]),
        np.vstack([make_cluster(900, 0, 0.05), make_cluster(100, 90, 0.05)]),
        make_cluster(50, -45, 1e-7),
        *(make_cluster(count, -20, 0.02) for count in range(3, 12)),
    ]
    rows = [
        (key, x, y) for key, points in enumerate(groups) for x, y in points.tolist()
    ]
    result = geometric_medians(
        create_literal_df(spark, rows, "key bigint, lat double, lng double"),
        "key",
        "lat",
        "lng",
    )

    for (_, count, lat, lng, total_distance), points in zip(
        collect_sorted_rows(result), groups, strict=True
    ):
        assert count == len(points)
        assert total_distance == pytest.approx(
            np.hypot(*(points - [lat, lng]).T).sum(), rel=1e-7, abs=1e-15
        )
        assert total_distance <= 1.001 * reference_min_total_distance(points)
