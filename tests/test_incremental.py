import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.plans import jobs
from tallyhouse.plans.incremental import CategoryRevenueTable, OrdersTable
from tallyhouse.plans.models import Models
from tallyhouse.plans.staging import stage
from tests.messy import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_timestamp,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_tables,
)


def test_out_of_order_and_replayed_batches_match_reference_sql(spark, tmp_path):
    tables = generate_messy_tables(seed=6)
    data_dir = write_tables(tmp_path / "data", **tables)
    models = Models.open(spark, data_dir)
    updates = tables["order_updates"]
    orders = OrdersTable(spark, str(tmp_path / "orders"))
    orders.table.merge_every = 2
    category_revenue = CategoryRevenueTable(
        str(tmp_path / "totals"), orders, models.staged("order_items"), models.catalogue
    )
    orders.seed(models.staged("orders"))
    category_revenue.refresh()

    # For two batches, simulate the job failing after the merge but before the revenue refresh.
    for batch, should_refresh in [
        (updates[2::3], True),
        (updates[::3], False),
        (updates[1::3], False),
        (updates, True),
    ]:
        orders.merge(
            stage(
                spark.createDataFrame(make_arrow_table("order_updates", batch)),
                "order_updates",
            )
        )
        if should_refresh:
            category_revenue.refresh()

    assert_matches_sql(
        orders.read(), data_dir, get_reference_sql("order_updates_merge")
    )
    assert_matches_sql(
        category_revenue.read(),
        data_dir,
        get_reference_sql("category_revenue_incremental_refresh"),
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        orders=[
            make_order("withdrawn"),
            make_order("restored"),
            make_order("untouched"),
        ],
        order_updates=[
            make_order(
                "withdrawn",
                status="canceled",
                delivered=None,
                extracted_at=make_timestamp(30),
            ),
            make_order("restored", extracted_at=make_timestamp(31)),
            make_order("restored", status="canceled", extracted_at=make_timestamp(30)),
            make_order("new", extracted_at=make_timestamp(30)),
        ],
        order_items=[
            make_order_item("withdrawn", product="p1"),
            make_order_item("new", product="p2"),
            make_order_item("restored"),
            make_order_item("untouched"),
        ],
        products=[make_product("p1", "gone"), make_product("p2", "fresh")],
    )


def test_merge_classifies_changes_and_is_idempotent(spark, tmp_path, data_dir):
    for _ in range(2):
        merged_df = jobs.order_updates_merge(spark, data_dir, str(tmp_path / "orders"))
        assert collect_sorted_rows(
            merged_df,
            "order_id",
            "order_delivered_customer_date",
            "extracted_at",
            "change",
        ) == [
            ("new", make_timestamp(5), make_timestamp(30), "inserted"),
            ("restored", make_timestamp(5), make_timestamp(31), "unchanged"),
            ("untouched", make_timestamp(5), None, "unchanged"),
            ("withdrawn", None, make_timestamp(30), "updated"),
        ]


def test_incremental_refresh_is_idempotent(spark, tmp_path, data_dir):
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.category_revenue_incremental_refresh(
                spark, data_dir, str(tmp_path / "revenue")
            )
        ) == [
            ("fresh", 1, 10.0, 1, 10.0),
            ("gone", 0, 0.0, -1, -10.0),
            ("uncategorized", 2, 20.0, 0, 0.0),
        ]
