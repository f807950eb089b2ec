import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.sources.raw import get_raw_path
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.runner import StreamingUpsertTable
from tests.messy import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_timestamp,
    make_customer,
    get_scan_row_counts,
    make_order_item,
    make_order,
    review,
    collect_sorted_rows,
    force_large_table_joins,
    write_tables,
)

STREAMED_TABLES = {
    "stream_landing_deliveries": ["landing_files"],
    "stream_latest_review": ["order_reviews"],
    "stream_order_review_matches": ["orders", "order_reviews"],
    "stream_customer_repeat_rate": ["orders"],
    "stream_same_day_order_bursts": ["orders"],
    "stream_daily_category_revenue": ["order_items"],
    "stream_order_status_history": ["order_updates"],
}


class StreamingSourceFolder:
    """A streaming file source with one folder per table, to which Parquet files are added incrementally."""

    def __init__(self, spark, folder, job):
        self.data_dir = str(folder / "feed")
        self.run = lambda: job(
            spark, self.data_dir, str(folder / "target"), files_per_batch=1
        )

    def deliver(self, **tables):
        for table, rows in tables.items():
            folder = Path(get_raw_path(self.data_dir, table))
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )
        return self


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    force_large_table_joins(monkeypatch)
    tables = generate_messy_tables(seed=8)
    rng = random.Random(8)
    streamed_tables = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[name]
    }
    source = StreamingSourceFolder(spark, tmp_path, getattr(jobs, name))
    source.deliver(
        **{
            table: rows
            for table, rows in tables.items()
            if table not in streamed_tables
        }
    )
    for batch_index in range(3):
        source.deliver(
            **{table: rows[batch_index::3] for table, rows in streamed_tables.items()}
        )

    original_add = Table.add
    pending_failures = {(1, "before"), (2, "after")}

    def fail_once(table, *failure_point):
        if table.folder.root.endswith("/table") and failure_point in pending_failures:
            pending_failures.remove(failure_point)
            raise OSError("stopped by the test")

    def add_with_injected_failures(table, rows, version):
        fail_once(table, version, "before")
        original_add(table, rows, version)
        fail_once(table, version, "after")
        return table

    monkeypatch.setattr(Table, "add", add_with_injected_failures)
    while pending_failures:
        with pytest.raises(Exception, match="stopped by the test"):
            source.run()

    assert_matches_sql(
        source.run(),
        write_tables(tmp_path / "whole", **tables),
        get_reference_sql(name),
    )


@pytest.mark.parametrize("name", list(STREAMED_TABLES)[2:])
def test_single_row_batch_scans_small_fraction_of_state(
    spark, tmp_path, monkeypatch, name
):
    def make_tables(ids):
        return {
            "orders": [make_order(f"o{i}", make_timestamp(i)) for i in ids],
            "customers": [make_customer(f"o{i}", f"u{i}") for i in ids],
            "order_items": [make_order_item(f"o{i}") for i in ids],
            "order_updates": [
                make_order(f"o{i}", extracted_at=make_timestamp()) for i in ids
            ],
        } | dict.fromkeys(["order_reviews", "products", "category_translation"], [])

    backlog, last_batch = (
        {table: make_tables(ids)[table] for table in STREAMED_TABLES[name]}
        for ids in (range(2000), [2000])
    )
    source = StreamingSourceFolder(spark, tmp_path, getattr(jobs, name)).deliver(
        **make_tables(range(2001)) | backlog
    )
    source.run()

    original_scan, scans = Table._scan, []
    monkeypatch.setattr(
        Table, "_scan", lambda *args: scans.append(original_scan(*args)) or scans[-1]
    )
    monkeypatch.setattr(
        StreamingUpsertTable,
        "catch_up",
        lambda table, stream: table.start(stream, availableNow=True),
    )
    source.deliver(**last_batch).run().awaitTermination()

    for scan_df in scans:
        scan_df.collect()
    assert (
        0 < sum(sum(get_scan_row_counts(scan_df, "target")) for scan_df in scans) < 100
    )


def test_late_arriving_order_merges_two_bursts(spark, tmp_path):
    purchase_hours = {"a": 0, "b": 0, "c": 40, "d": 41, "e": 65, "late": 20}
    orders = [
        make_order(order_id, make_timestamp(hours=hour))
        for order_id, hour in purchase_hours.items()
    ]
    source = StreamingSourceFolder(spark, tmp_path, jobs.stream_same_day_order_bursts)

    source.deliver(
        orders=orders[:-1],
        customers=[make_customer(customer_id, "u") for customer_id in purchase_hours],
    )
    assert collect_sorted_rows(source.run()) == [
        ("u", make_timestamp(), make_timestamp(), 2),
        ("u", make_timestamp(hours=40), make_timestamp(hours=41), 2),
    ]
    assert collect_sorted_rows(source.deliver(orders=orders[-1:]).run()) == [
        ("u", make_timestamp(), make_timestamp(hours=41), 5)
    ]


def test_order_review_join_handles_either_side_arriving_first(spark, tmp_path):
    source = StreamingSourceFolder(spark, tmp_path, jobs.stream_order_review_matches)
    out_of_window_reviews = [
        review("a", 1, "early", make_timestamp(microseconds=-1)),
        review("a", 1, "late", make_timestamp(60, microseconds=1)),
    ]

    source.deliver(
        orders=[make_order("a")],
        order_reviews=[
            *out_of_window_reviews,
            review("b", 4, answered=make_timestamp()),
        ],
    )
    assert collect_sorted_rows(source.run()) == [("a", None, None, None)]
    source.deliver(
        orders=[make_order("b")],
        order_reviews=[review("a", 5, answered=make_timestamp(60))] * 2,
    )
    assert collect_sorted_rows(source.run()) == [("a", "r", 5, 60), ("b", "r", 4, 0)]


def test_late_arriving_update_splits_status_period(spark, tmp_path):
    source = StreamingSourceFolder(spark, tmp_path, jobs.stream_order_status_history)

    source.deliver(
        order_updates=[
            make_order("a", status="shipped", extracted_at=make_timestamp(day))
            for day in (1, 3, 3, 4)
        ]
    )
    assert collect_sorted_rows(source.run()) == [
        ("a", make_timestamp(1), None, "shipped", 3)
    ]
    source.deliver(
        order_updates=[
            make_order("a", status="canceled", extracted_at=make_timestamp(2))
        ]
    )
    assert collect_sorted_rows(source.run()) == [
        ("a", make_timestamp(1), make_timestamp(2), "shipped", 1),
        ("a", make_timestamp(2), make_timestamp(3), "canceled", 1),
        ("a", make_timestamp(3), None, "shipped", 2),
    ]


def test_rejects_table_out_of_sync_with_stream_checkpoint(spark, tmp_path):
    source = StreamingSourceFolder(spark, tmp_path, jobs.stream_latest_review).deliver(
        order_reviews=[review("a", 5)]
    )
    Table(spark, str(tmp_path / "target" / "table")).replace(spark.range(1), version=4)
    with pytest.raises(Exception, match="is at batch 4, but its stream is at batch 0"):
        source.run()
