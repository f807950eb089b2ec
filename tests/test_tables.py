import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.plans.raw_tables import RawTable, summarize_order_load
from tallyhouse.session import create_literal_df
from tallyhouse.sources.scratch import new_scratch_path, get_shared_folder
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import VersionedFolder
from tests.support import START, make_arrow_table, make_order, collect_sorted_rows


def make_key_value_df(spark, rows):
    return create_literal_df(spark, rows, "value bigint, key bigint")


@pytest.mark.parametrize("bucket_by", [[], ["key"]])
def test_upserts_replace_all_rows_for_key_across_compactions(
    spark, tmp_path, bucket_by
):
    table = Table(
        spark, str(tmp_path), ["key"], merge_every=2, bucket_by=bucket_by, buckets=3
    )
    rng, snapshots = random.Random(0), [[]]
    for version in range(6):
        rows = [(version, rng.randrange(8)) for _ in range(5)]
        table.add(make_key_value_df(spark, rows))
        snapshots.append(
            sorted(
                rows
                + [
                    row
                    for row in snapshots[-1]
                    if row[1] not in {key for _, key in rows}
                ]
            )
        )
        assert collect_sorted_rows(table.read()) == snapshots[-1]

    assert collect_sorted_rows(table.read(as_of=1)) == snapshots[2]
    assert collect_sorted_rows(table.changed_since(1), "value", "key") == [
        row for row in snapshots[-1] if row[0] > 1
    ]
    assert [version.number for version in table.folder.superseded()] == [1, 2, 3]
    assert [(version.since, version.number) for version in table.folder.current()] == [
        (0, 0),
        (1, 4),
        (5, 5),
    ]


def test_key_lookup_works_across_bucket_count_changes(spark, tmp_path):
    for num_buckets, rows in [
        (4, []),
        (4, [(1, 1), (1, 2), (1, 3)]),
        (7, [(2, 1), (2, 3)]),
        (11, [(3, 3), (3, 4)]),
    ]:
        table = Table(
            spark, str(tmp_path), ["key"], bucket_by=["key"], buckets=num_buckets
        ).add(make_key_value_df(spark, rows))
    lookup_keys = make_key_value_df(spark, [(0, 1), (0, 2), (0, 3), (0, 9)])
    assert collect_sorted_rows(table.rows_for(lookup_keys), "value", "key") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert (
        collect_sorted_rows(table.rows_for(make_key_value_df(spark, [])))
        == collect_sorted_rows(table.read(as_of=0))
        == []
    )


def test_version_replay_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1, 0):
        table.add(make_key_value_df(spark, [(version, 0)]), version)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]


def test_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), VersionedFolder(
        spark, str(tmp_path)
    ).new_version():
        Table(spark, str(tmp_path)).replace(make_key_value_df(spark, [(1, 1)]))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(1, 1)]


def test_staging_view_reflects_only_committed_loads(spark, tmp_path):
    def make_orders_df(*rows):
        return spark.createDataFrame(make_arrow_table("orders", rows))

    table = RawTable(spark, str(tmp_path), "orders")
    table.load(make_orders_df(make_order("old", status="shipped")))
    view = table.publish_staging()

    with pytest.raises(Exception, match="stopped"):
        table.load(
            make_orders_df(make_order("a"))
            .repartition(2)
            .withColumn("order_id", raise_error("stopped").cast("string"))
        )
    table.publish()
    assert collect_sorted_rows(spark.table(view), "order_id") == [("old",)]

    for _ in range(2):
        table.load(make_orders_df(make_order("a"), make_order("b")))
        assert collect_sorted_rows(summarize_order_load(spark.table(view))) == [
            ("delivered", 2, 2, START, START)
        ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and second_path.startswith(shared_folder)


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
