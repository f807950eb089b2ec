"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tallyhouse.analyses.jobs import findings_report
from tallyhouse.learning.seller_scores import attribute_scores
from tallyhouse.operators import joins
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import filter_by_keys, lookup_join, mark_hot_keys
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.plans.models import MART_NAMES, Models
from tests.support import (
    get_scan_row_counts,
    make_order_item,
    make_order,
    make_product,
    review,
    collect_sorted_rows,
    force_large_table_joins,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spread_out")

ROWS = 24_000


@pytest.fixture
def executed_plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def everything_is_large(monkeypatch):
    force_large_table_joins(monkeypatch, hot_key_rows=1000)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows are identical and some keys are null."""
    value_expr = "IF(id % 2 = 0, 0, id)"
    return spark.range(0, ROWS, 1, 32).selectExpr(
        f"string(nullif({value_expr} % 499, 7)) AS key", f"{value_expr} AS value"
    )


@pytest.fixture
def table(spark):
    """Return a lookup table with one row for most join keys, already partitioned by key."""
    return (
        spark.range(900)
        .groupBy((col("id") % 450).cast("string").alias("key"))
        .agg(F.sum("id").alias("total"))
    )


def get_max_partition_rows(df):
    return (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("total"))
        .toPandas()["rows"]
        .max()
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(everything_is_large, facts, table, how):
    assert collect_sorted_rows(
        lookup_join(mark_hot_keys(facts, "key"), table, "key", how)
    ) == collect_sorted_rows(facts.join(table, "key", how))


@pytest.mark.parametrize("hot", ["'0'", "NULL"])
def test_marked_hot_key_is_salted_after_downstream_transformations(
    spark, everything_is_large, table, hot
):
    facts = spark.range(0, ROWS, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot}, string(id % 499)) AS key", "id AS value"
    )
    renamed = reuse_shuffles(
        mark_hot_keys(facts, "key").select(col("key").alias("other"), "value")
    )
    assert get_max_partition_rows(lookup_join(facts, table, "key")) > ROWS / 2
    assert (
        get_max_partition_rows(
            lookup_join(renamed, table.withColumnRenamed("key", "other"), "other")
        )
        < ROWS / 4
    )


def test_detects_hot_key_confined_to_one_file(spark, everything_is_large, tmp_path):
    df = spark.range(0, ROWS, 1, 4).selectExpr(
        f"IF(id div {ROWS // 4} = 2, -1, id) AS key"
    )
    df.write.parquet(str(tmp_path / "facts"))
    marked = mark_hot_keys(spark.read.parquet(str(tmp_path / "facts")), "key")
    assert marked.schema["key"].metadata == {
        "hot_keys": [spark.sql("SELECT xxhash64(-1L)").first()[0]]
    }


def test_hot_key_limit_scales_with_shuffle_partitions(spark, settings, monkeypatch):
    force_large_table_joins(monkeypatch)
    settings(
        {
            "spark.sql.shuffle.partitions": "700",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    marked = mark_hot_keys(
        spark.range(0, 60_000, 1, 2).selectExpr("id % 600 AS key"), "key"
    )
    assert len(marked.schema["key"].metadata["hot_keys"]) == 600


@pytest.mark.parametrize(
    "marked", [False, True], ids=["unmarked key", "rows that share their salt"]
)
def test_aqe_splits_skewed_partitions_not_handled_by_salting(
    settings, everything_is_large, executed_plan, spark, table, marked
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, ROWS, 1, 8).selectExpr(
        "string(IF(id % 4 > 0, 0, id)) AS key", "md5(string(id)) AS value"
    )
    facts = mark_hot_keys(facts, "key") if marked else facts
    assert "skew=true" in executed_plan(
        lookup_join(facts, table, "key", salt_by=["key"])
    )


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("relation", ["delivery_time_review_score", "seller_sales"])
def test_order_id_filter_is_pushed_down_to_every_scan(
    spark, tmp_path, monkeypatch, executed_plan, relation, salted
):
    force_large_table_joins(monkeypatch, hot_key_rows=100 if salted else 10**6)
    items = [make_order_item("wanted", position) for position in range(300)]
    tables = {
        "orders": [make_order("wanted")],
        "order_reviews": [review("wanted", 5)],
        "products": [make_product("p", "toys")],
    }
    df = getattr(
        Models.open(spark, write_tables(tmp_path, order_items=items, **tables)),
        relation,
    )
    plan = executed_plan(df.where("order_id = 'wanted'"))
    filtered_tables = re.findall(
        r"(raw_\w+)\.parquet.*PushedFilters: [^\]]*EqualTo\(order_id,wanted\)", plan
    )
    assert sorted(filtered_tables) == [
        "raw_order_items",
        "raw_order_reviews",
        "raw_orders",
    ]
    assert ("explode(sequence" in plan) == (
        salted and relation == "delivery_time_review_score"
    )


def test_seller_mart_shuffles_each_table_by_order_id_once(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(Models.open(spark, sample_dir).seller_scorecards)
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)) == 3


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_findings_report_scans_orders_at_most_twice(
    spark, sample_dir, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    report = findings_report(spark, sample_dir)
    report.collect()
    assert 0 < len(get_scan_row_counts(report, "raw_orders")) <= 2


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (1000, False)])
def test_keys_are_broadcast_only_within_size_limit(
    monkeypatch, executed_plan, facts, table, how, limit, is_broadcast
):
    force_large_table_joins(monkeypatch)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    filtered = filter_by_keys(facts, table, ["key"], how)
    assert ("BroadcastHashJoin" in executed_plan(filtered)) == is_broadcast
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        facts.join(table, "key", how)
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    order_sellers = spark.range(300).selectExpr(
        "id AS order_id", "explode(array(id % 6, id % 6 + 1)) AS seller_id"
    )
    scores = attribute_scores(
        order_sellers,
        spark.range(300).selectExpr(
            "id AS order_id", "id % 6 div 2 + 1 AS review_score"
        ),
    )
    components = connected_components(
        spark.range(300).selectExpr("id", "id + 1 AS next"),
        "id",
        "next",
        edges_per_task=50,
    )
    assert max(map(joins.estimated_bytes, (scores, components))) < 2**40


@pytest.mark.parametrize("name", MART_NAMES)
def test_mart_scans_each_table_once_and_runs_entirely_in_jvm(
    spark, sample_dir, executed_plan, name
):
    plan = executed_plan(Models.open(spark, sample_dir).mart(name))
    scanned_tables = re.findall(r"FileScan .*?(raw_\w+)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|md5", plan)


def test_staging_preserves_predicate_pushdown_and_column_pruning(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(Models.open(spark, sample_dir).category_revenue_and_volume)
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,price:double>" in plan


def test_window_group_limit_keeps_two_orders_per_customer_before_shuffle(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(Models.open(spark, sample_dir).time_between_orders)
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)
