"""Parquet tables that support overwrite, append and upsert without a table format on the classpath."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.operators.joins import filter_by_keys, lookup_join
from tallyhouse.sources.versions import Version, VersionedFolder

_VERSION_COLUMN = "_version"


class Table:
    """A versioned Parquet table with atomic writes.

    With a ``key``, :meth:`add` is an upsert: the new rows for a key replace all its existing rows. Key columns must not
    be null. Without a key it appends. In both cases only the new rows are written, and versions are merged on read.

    Every ``merge_every``-th write compacts the versions since the last compaction, with a further tier at each power of
    that number. Write amplification and the number of directories scanned per read are therefore both logarithmic.

    With ``bucket_by`` columns, each write is hash-partitioned into ``buckets`` partitions, and :meth:`rows_for` scans
    only the buckets of the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        merge_every: int = 8,
        bucket_by: Sequence[str] = (),
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.key = list(key)
        self.merge_every = merge_every
        self.bucket_by = list(bucket_by)
        self.buckets = buckets

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self.folder.last_number()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        return self._rows(self.folder.current(as_of)).drop(_VERSION_COLUMN)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on ``bucket_by``. Files with a different bucket count are never pruned."""
        bucket_pattern = "|".join(
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        )
        file_filter = ~col("_metadata.file_path").rlike(
            f"/{self._bucket_name()}=(?!({bucket_pattern})/)"
        )
        return filter_by_keys(
            self._rows(self.folder.current(), file_filter), keys_df, self.bucket_by
        ).drop(_VERSION_COLUMN)

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after ``version``."""
        active_versions = self.folder.current()
        newer_versions = [v for v in active_versions if v.number > version]
        changes_df = self._scan(newer_versions or active_versions[-1:]).filter(
            col(_VERSION_COLUMN) > version
        )
        return (self._newest(changes_df) if self.key else changes_df).drop(
            _VERSION_COLUMN
        )

    def replace(self, df: DataFrame, version: int | None = None) -> "Table":
        """Overwrite the table with ``df``."""
        version = self.version() + 1 if version is None else version
        return self._write(_with_version(df, version), version, since=0)

    def add(self, df: DataFrame, version: int | None = None) -> "Table":
        """Upsert or append ``df``. An already committed ``version`` is skipped, so replays are idempotent."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return self
        if latest_version < 0:
            return self.replace(df, version)
        compaction_span = 1
        while version % (compaction_span * self.merge_every) == 0:
            compaction_span *= self.merge_every
        # Never compact the base version, which is usually the initial backfill.
        versions_to_compact = [
            v for v in self.folder.current()[1:] if v.number > version - compaction_span
        ]
        df = _with_version(df, version)
        if not versions_to_compact:
            return self._write(df, version, since=version)
        df = self._scan(versions_to_compact).unionByName(df)
        return self._write(
            self._newest(df) if self.key else df,
            version,
            since=versions_to_compact[0].since,
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(self.buckets))

    def _bucket_name(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _write(self, df: DataFrame, version: int, since: int) -> "Table":
        with self.folder.new_version(version, since) as path:
            if self.bucket_by:
                bucket_col = self._bucket_name()
                df.withColumn(bucket_col, self._bucket()).hint(
                    "rebalance", bucket_col
                ).write.partitionBy(bucket_col).parquet(path)
                # A partitioned write of no rows creates no data files, so add an empty file to preserve the schema.
                df = df.limit(0)
            df.write.mode("append").parquet(path)
        return self

    def _scan(
        self, versions: Sequence[Version], file_filter: Column | None = None
    ) -> DataFrame:
        df = self.spark.read.option("recursiveFileLookup", True).parquet(
            *(version.path for version in versions)
        )
        return df if file_filter is None else df.filter(file_filter)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_versions_df = df.groupBy(*self.key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        return lookup_join(
            df, latest_versions_df, [*self.key, _VERSION_COLUMN], "semi"
        ).select(*df.columns)

    def _rows(
        self, versions: Sequence[Version], file_filter: Column | None = None
    ) -> DataFrame:
        base_df = self._scan(versions[:1], file_filter)
        if not versions[1:]:
            return base_df
        changes_df = self._scan(versions[1:], file_filter)
        if not self.key:
            return base_df.unionByName(changes_df)
        unchanged_df = filter_by_keys(base_df, changes_df, self.key, "anti")
        return unchanged_df.unionByName(self._newest(changes_df)).select(
            *base_df.columns
        )


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
