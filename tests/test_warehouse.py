import csv
import json

import pytest

from tallyhouse import catalog, cli
from tallyhouse.landing.ingest import DeliveryError
from tallyhouse.plans import builds
from tallyhouse.plans.models import MART_NAMES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources.raw import get_latest_build_path
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    make_customer,
    sort_rows,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_tables,
)


def write_delivery_files(folder, **rows):
    """Write a CSV file for each of the nine source tables. Omitted tables get a header-only file."""
    folder.mkdir()
    for table, columns in SOURCE_TABLES.items():
        with open(folder / f"{table}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(rows.get(table, []))
    return folder


def nullify_empty_strings(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_builds_and_validates_marts_from_csv(spark, tmp_path, warehouse):
    tables = generate_messy_tables(seed=4)
    result = warehouse.refresh(
        str(write_delivery_files(tmp_path / "landing", **tables))
    )

    tables = {table: nullify_empty_strings(tables[table]) for table in SOURCE_TABLES}
    for table, columns in SOURCE_TABLES.items():
        assert collect_sorted_rows(spark.table(f"raw_{table}")) == sort_rows(
            map(row.get, columns) for row in tables[table]
        )
    reference_dir = write_tables(tmp_path / "parquet", **tables)
    for name in MART_NAMES:
        assert_matches_sql(
            spark.table(name), reference_dir, catalog.get_reference_sql(name)
        )
    rule_outcomes_df = spark.read.parquet(
        f"{get_latest_build_path(spark, warehouse.data_dir())}/rule_outcomes"
    )
    assert_matches_sql(
        rule_outcomes_df, reference_dir, catalog.get_reference_sql("quality_suite")
    )

    for name in ("findings_report", "top_categories", "seller_revenue_quality_corr"):
        analysis_df = catalog.get_jobs()[name](spark, warehouse.data_dir())
        assert all("/derived/" in path for path in analysis_df.inputFiles())
        assert_matches_sql(analysis_df, reference_dir, catalog.get_reference_sql(name))

    relations = result.relations.collect()
    assert (len(relations), result.verdict.rule_count) == (24, 88)
    assert (
        sum(relation.failed_rules for relation in relations)
        == len(result.verdict.failed)
        > 0
    )


def test_invalid_delivery_is_rejected_before_any_write(tmp_path, warehouse):
    landing_dir = write_delivery_files(tmp_path / "landing")
    (landing_dir / "sellers.csv").rename(landing_dir / "Sellers.csv")
    (landing_dir / "orders.csv").write_text("")
    (landing_dir / "extra.csv").mkdir()
    (landing_dir / "notes.txt").write_text("ignored")
    (tmp_path / "pieces").mkdir()
    (tmp_path / "pieces" / "lost part.csv").touch()
    (landing_dir / "products.csv").rename(tmp_path / "pieces" / "sound.csv")
    (tmp_path / "pieces").rename(landing_dir / "products.csv")

    with pytest.raises(DeliveryError) as exc_info:
        warehouse.ingest(str(landing_dir))

    assert set(exc_info.value.problems) == {
        "expected 9 CSV inputs, found 10",
        "sellers.csv is missing",
        "Sellers.csv belongs to no table",
        "extra.csv belongs to no table",
        "extra.csv is empty",
        "orders.csv is empty",
        "products.csv has an empty piece",
    }
    assert not (tmp_path / "warehouse").exists()


def test_failed_loads_preserve_last_successful_load(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    def write_customer_delivery(name, customer_unique_id):
        return write_delivery_files(
            tmp_path / name,
            orders=[make_order("a")],
            customers=[make_customer("a", customer_unique_id)],
            order_items=[make_order_item("a")],
        )

    def get_published_customer_ids():
        views = ("staged_customers", "customer_repeat_rate")
        return [
            collect_sorted_rows(spark.table(view), "customer_unique_id")
            for view in views
        ]

    warehouse.ingest(str(write_customer_delivery("first", "old")))
    assert get_published_customer_ids() == [[("old",)]] * 2

    blank_lines_dir = write_customer_delivery("second", "new")
    for name in ("orders.csv", "sellers.csv"):
        (blank_lines_dir / name).write_bytes(
            (blank_lines_dir / name).read_bytes() + b"\r\n"
        )
    with pytest.raises(DeliveryError) as exc_info:
        warehouse.refresh(str(blank_lines_dir))
    assert [problem.split(":")[0] for problem in exc_info.value.problems] == [
        "orders",
        "sellers",
    ]

    missing_column_dir = write_customer_delivery("third", "new")
    (missing_column_dir / "sellers.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city\n"
    )
    with pytest.raises(Exception, match="seller_state"):
        warehouse.ingest(str(missing_column_dir))

    valid_dir = str(write_customer_delivery("fourth", "new"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(builds, "evaluate", lambda *_: 1 / 0)
        warehouse.refresh(valid_dir)
    warehouse.models().publish()
    assert get_published_customer_ids() == [[("old",)]] * 2

    superseded_dir = warehouse.data_dir()
    warehouse.refresh(valid_dir)
    assert get_published_customer_ids() == [[("new",)]] * 2
    assert cli.main(["superseded", warehouse.folder.root]) == 0
    assert capsys.readouterr().out.splitlines() == [superseded_dir]


@pytest.mark.parametrize("step", ["ingest", "refresh"])
def test_reports_all_malformed_values_and_preserves_existing_data(
    spark, tmp_path, warehouse, step
):
    warehouse.ingest(
        str(write_delivery_files(tmp_path / "sound", orders=[make_order("sound")]))
    )
    # These malformed values are synthetic.
    landing_dir = write_delivery_files(
        tmp_path / "damaged",
        orders=[make_order("a", estimate="2023-03-2")],
        order_items=[make_order_item("a", price="12d", shipping_limit_date="09:30")],
        products=[make_product("p", "two\nlines", product_weight_g="heavy")],
    )
    (landing_dir / "sellers.csv").write_text('seller_id\n"cut off')

    with pytest.raises(DeliveryError) as exc_info:
        getattr(warehouse, step)(str(landing_dir))

    assert {problem.split(":")[0] for problem in exc_info.value.problems} == {
        "orders.order_estimated_delivery_date",
        "order_items.shipping_limit_date",
        "order_items.price",
        "products.product_weight_g",
        "sellers",
    }
    assert "1 value(s) are not of type double, such as '12d'" in str(exc_info.value)
    for orders_df in (
        spark.table("staged_orders"),
        warehouse.models().staged("orders"),
    ):
        assert collect_sorted_rows(orders_df, "order_id") == [("sound",)]


def test_extra_column_is_preserved_with_inferred_type(spark, tmp_path, warehouse):
    landing_dir = write_delivery_files(tmp_path / "landing")
    (landing_dir / "sellers.csv").write_text(
        ",".join([*SOURCE_TABLES["sellers"], "avg. stars"]) + "\n007,01037,,,4.5\n"
    )
    warehouse.ingest(str(landing_dir))
    assert collect_sorted_rows(spark.table("raw_sellers")) == [
        ("007", 1037, None, None, 4.5)
    ]


def test_ingest_and_rebuild_run_independently(spark, tmp_path):
    def get_registered_views():
        return {
            row.viewName
            for row in spark.newSession().sql("SHOW VIEWS IN steps").collect()
        }

    landing_dir = write_delivery_files(
        tmp_path / "landing",
        orders=[make_order("a")],
        order_items=[make_order_item("a")],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    database_args = ["--database", "steps"]
    assert cli.main(["ingest", str(landing_dir), warehouse_dir, *database_args]) == 0
    assert collect_sorted_rows(
        spark.newSession().table("steps.raw_orders"), "order_id"
    ) == [("a",)]

    (landing_dir / "orders.csv").write_text("no longer needed")
    assert cli.main(["rebuild", warehouse_dir, *database_args]) == 0
    assert collect_sorted_rows(
        spark.newSession().table("steps.seller_performance"), "total_revenue"
    ) == [(10.0,)]

    assert (
        cli.main(
            [
                "ingest",
                str(write_delivery_files(tmp_path / "later")),
                warehouse_dir,
                *database_args,
            ]
        )
        == 0
    )
    assert "raw_orders" in get_registered_views() and not get_registered_views() & set(
        MART_NAMES
    )


def test_refresh_with_custom_manifest_registers_catalog_views(spark, tmp_path):
    landing_dir = write_delivery_files(
        tmp_path / "landing",
        orders=[make_order("a")],
        order_items=[make_order_item("a")],
    )
    manifest = {f"shop_{table}.csv": table for table in SOURCE_TABLES}
    for name, table in manifest.items():
        (landing_dir / f"{table}.csv").rename(landing_dir / name)
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))

    options = ["--manifest", str(tmp_path / "manifest.json"), "--database", "shop"]
    assert (
        cli.main(["refresh", str(landing_dir), str(tmp_path / "a warehouse"), *options])
        == 0
    )

    other_session = spark.newSession()
    assert collect_sorted_rows(
        other_session.table("shop.seller_performance"), "seller_id", "total_revenue"
    ) == [("s", 10.0)]
    assert collect_sorted_rows(
        other_session.table("shop.staged_orders"), "order_id"
    ) == [("a",)]


def test_cli_exit_codes_and_output(spark, tmp_path, capsys):
    landing_dir = write_delivery_files(
        tmp_path / "landing",
        orders=[make_order("a")],
        order_items=[make_order_item("a", price=12.5)],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")

    assert cli.main(["ingest", str(tmp_path), warehouse_dir]) == 1
    assert "orders.csv is missing" in capsys.readouterr().err
    assert cli.main(["ingest", str(landing_dir), warehouse_dir, "--profile"]) == 0
    assert "product_name_lenght" in capsys.readouterr().out
    assert (
        cli.main(["run", "revenue_total", warehouse_dir, "--output", output_dir]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("uncategorized", 12.5)
    ]
    assert cli.main(["run", "staging_quality_suite", warehouse_dir, "strict=true"]) == 1
    assert "order_items.freight_value, not_null" in capsys.readouterr().err
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.get_jobs())
    with pytest.raises(SystemExit):
        cli.main(["run", "nth_order", warehouse_dir, "unknown=1"])
