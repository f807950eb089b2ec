"""Tests for building marts independently of loading and keeping published tables up to date."""

from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.plans import builds, jobs
from tallyhouse.plans.models import MART_NAMES, Models
from tallyhouse.plans.raw_tables import RawTable
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.declarations import MART_KEYS
from tallyhouse.quality.jobs import check_unique, revenue_reconcile
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources.raw import get_builds_folder, read_raw
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_order_item,
    make_order,
    query_duckdb,
    read_tables,
    collect_sorted_rows,
    write_tables,
)


def create_loaded_warehouse(spark, data_dir, root):
    warehouse = Warehouse(spark, str(root))
    warehouse.store(
        {table: read_raw(spark, data_dir, table) for table in SOURCE_TABLES}
    )
    return warehouse


def test_reloading_raw_table_refreshes_all_marts(spark, messy_dir, tmp_path):
    create_loaded_warehouse(spark, messy_dir, tmp_path / "warehouse").rebuild()
    rows_before = {name: collect_sorted_rows(spark.table(name)) for name in MART_NAMES}
    new_orders = generate_messy_tables(seed=5)["orders"]
    reloaded_dir = write_tables(
        tmp_path / "reloaded", **read_tables(messy_dir) | {"orders": new_orders}
    )

    RawTable(spark, str(tmp_path / "orders"), "orders").load(
        read_raw(spark, reloaded_dir, "orders")
    )

    for name in MART_NAMES:
        assert_matches_sql(spark.table(name), reloaded_dir, get_reference_sql(name))
        assert sorted(
            query_duckdb(reloaded_dir, get_reference_sql(name))[1], key=str
        ) != sorted(rows_before[name], key=str)


def test_rebuild_profiles_stored_marts(spark, messy_dir):
    failure_counts = Counter(
        row[:2]
        for row in query_duckdb(messy_dir, get_reference_sql("mart_quality_suite"))[1]
        if not row[-1]
    )
    expected = []
    for mart in MART_NAMES:
        columns, rows = query_duckdb(messy_dir, get_reference_sql(mart))
        for (name, dtype), values in zip(columns, zip(*rows)):
            non_nulls = [value for value in values if value is not None]
            is_summable = dtype in ("BIGINT", "DOUBLE", "BOOLEAN")
            total = (
                float(sum(Decimal(str(+value)) for value in non_nulls))
                if is_summable
                else None
            )
            expected.append(
                (
                    mart,
                    name,
                    len(rows),
                    len(non_nulls),
                    len(set(non_nulls)),
                    total,
                    failure_counts[mart, name],
                )
            )

    profile_df = jobs.marts_rebuild(spark, messy_dir)

    assert len(expected) == 30 and not any(
        "raw_" in path for path in profile_df.inputFiles()
    )
    assert_same_rows(profile_df.collect(), expected)


def test_failed_rebuild_preserves_previous_marts(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, orders=[make_order("a")], order_items=[make_order_item("a")]
    )
    with get_builds_folder(spark, data_dir).new_version() as previous_build_dir:
        spark.sql("SELECT 'earlier' AS seller_id").write.parquet(
            f"{previous_build_dir}/seller_performance"
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(builds, "evaluate", lambda *_: 1 / 0)
        builds.build_marts(spark, data_dir)
    assert collect_sorted_rows(
        Models.open(spark, data_dir).seller_performance, "seller_id"
    ) == [("earlier",)]

    builds.build_marts(spark, data_dir)
    assert collect_sorted_rows(
        Models.open(spark, data_dir).seller_performance, "seller_id"
    ) == [("s",)]


@pytest.mark.parametrize("mart", ["category_revenue_and_volume", "seller_performance"])
@pytest.mark.parametrize("copies", [0, 2])
def test_corrupt_stored_mart_fails_reconciliation(spark, tmp_path, mart, copies):
    data_dir = write_tables(
        tmp_path, orders=[make_order("a")], order_items=[make_order_item("a")]
    )
    valid_df = Models.open(spark, data_dir).mart(mart)
    with get_builds_folder(spark, data_dir).new_version() as build_dir:
        (valid_df.union(valid_df) if copies else valid_df.limit(0)).write.parquet(
            f"{build_dir}/{mart}"
        )

    unreconciled_df = revenue_reconcile(spark, data_dir).filter("NOT reconciled")
    assert collect_sorted_rows(unreconciled_df) == [
        (mart, 10.0, 10.0 * copies, 10.0 * copies - 10, False)
    ]
    assert collect_sorted_rows(check_unique(spark, data_dir), "model", "row_count") == [
        (mart, 2)
    ] * (copies == 2)


def test_new_session_sees_only_latest_committed_load(spark, messy_dir, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    warehouse = create_loaded_warehouse(
        spark,
        write_tables(tmp_path / "earlier", orders=[make_order("earlier")]),
        warehouse_dir,
    )
    expected = []
    for table, columns in SOURCE_TABLES.items():
        rows = [tuple(row.values()) for row in read_tables(messy_dir)[table]]
        expected.append(
            (
                table,
                ",".join(columns),
                len(rows),
                len(set(rows)),
                sum(row.count(None) for row in rows),
            )
        )
    assert_same_rows(
        jobs.raw_tables_publish(spark, messy_dir, str(warehouse_dir)).collect(),
        expected,
    )

    committed_dir = warehouse.data_dir()
    with pytest.raises(KeyError):
        warehouse.store({"orders": read_raw(spark, messy_dir, "orders")})
    assert Warehouse(spark.newSession(), str(warehouse_dir)).data_dir() == committed_dir


def test_reload_diff_matches_diff_of_two_full_builds(spark, any_dir, tmp_path):
    merged_orders = [
        dict(zip(SOURCE_TABLES["orders"], row))
        for row in query_duckdb(any_dir, get_reference_sql("order_updates_merge"))[1]
    ]
    after_dir = write_tables(
        tmp_path, **read_tables(any_dir) | {"orders": merged_orders}
    )
    expected = []
    for mart, key_columns in MART_KEYS.items():
        (columns, old_rows), (_, new_rows) = (
            query_duckdb(data_dir, get_reference_sql(mart))
            for data_dir in (any_dir, after_dir)
        )
        old_rows, new_rows = (
            {(*row[: len(key_columns)], None)[:2]: row for row in rows}
            for rows in (old_rows, new_rows)
        )
        expected += [
            (mart, *row_key, "removed", None)
            for row_key in old_rows.keys() - new_rows.keys()
        ]
        expected += [
            (mart, *row_key, "added", None)
            for row_key in new_rows.keys() - old_rows.keys()
        ]
        for row_key in old_rows.keys() & new_rows.keys():
            if changed_columns := [
                name
                for (name, _), old, new in zip(
                    columns, old_rows[row_key], new_rows[row_key]
                )
                if old != new
            ]:
                expected.append((mart, *row_key, "changed", ",".join(changed_columns)))

    assert {row[3] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(jobs.mart_reload_diff(spark, any_dir).collect(), expected)
