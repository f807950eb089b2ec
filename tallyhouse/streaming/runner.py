"""Base classes for upserting a stream into a table with ``foreachBatch``."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import filter_by_keys, mark_hot_keys
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Table

# Number of hash buckets for stored state. A micro-batch reads one bucket per key, so increase this as state grows.
STATE_BUCKETS = 32


class StreamingUpsertTable(ABC):
    """A streaming sink that upserts by ``key``. Its root directory also holds the stream's checkpoint and state."""

    key: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = Table(spark, f"{root}/table", self.key)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.with_state(stream_df).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", f"{self.root}/position")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self._apply_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations backed by Spark's state store, where a micro-batch accesses only its own keys."""
        return stream_df

    @abstractmethod
    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return all output rows, as of ``version``, for the keys affected by ``batch_df``."""

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as table version ``batch_id``. On restart, Spark replays only the last batch."""
        committed_version = self.table.version()
        if batch_id == committed_version + 1:
            self.table.add(self.changed_rows(batch_df, batch_id), batch_id)
        elif batch_id == committed_version:
            # Force evaluation of the replayed batch, because Spark only commits state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The table in {self.root} is at batch {committed_version}, but its stream is at batch {batch_id}."
            )


class StreamingAggregateTable(StreamingUpsertTable):
    """A table that materializes the streaming aggregation defined by :meth:`with_state`."""

    def changed_rows(self, batch_df: DataFrame, version: int) -> DataFrame:
        return batch_df


class BucketedStateTable(StreamingUpsertTable):
    """A table that keeps its state in its own rows or in a separate append-only log.

    Both are hash-partitioned by key into ``buckets`` partitions, and a micro-batch scans only the buckets of its own
    keys. The bucket count can be changed between runs and applies only to subsequent writes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = STATE_BUCKETS):
        super().__init__(spark, root)
        self.table = Table(
            spark, f"{root}/table", self.key, bucket_by=self.key, buckets=buckets
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the table's existing rows for the same keys."""
        if self.table.version() < 0:
            return df
        df = checkpoint(df)
        return df.unionByName(self.table.rows_for(df))

    @staticmethod
    def needed_part(
        static_df: DataFrame, batch_df: DataFrame, join_key: str, version: int
    ) -> DataFrame:
        """Filter ``static_df`` to the batch's join keys. Skipped for batch 0, the backfill, which needs most rows."""
        return filter_by_keys(static_df, batch_df, [join_key]) if version else static_df

    def remember(self, log_name: str, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` to the named state log and return the full history for its keys."""
        state_log = Table(
            self.spark,
            f"{self.root}/{log_name}",
            bucket_by=self.key,
            buckets=self.table.buckets,
        )
        df = checkpoint(df)
        state_log.add(df, version)
        return mark_hot_keys(
            checkpoint(state_log.rows_for(df)) if version else df, *self.key
        )
