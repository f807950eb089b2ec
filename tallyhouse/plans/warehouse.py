"""Manage a warehouse directory: ingest deliveries, build marts, and publish both as views."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.landing.ingest import TableLoadResult, validate_delivery, load_delivery
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.builds import RULE_OUTCOMES, BuildResult, build_marts
from tallyhouse.plans.models import MART_NAMES, Models
from tallyhouse.plans.staging import staging_name, build_staging_query
from tallyhouse.quality.profiles import profile_columns
from tallyhouse.schemas import MANIFEST, SOURCE_TABLES
from tallyhouse.session import configure, run_concurrently
from tallyhouse.sources.raw import get_latest_build_path, raw_name, get_raw_path
from tallyhouse.sources.versions import VersionedFolder


class Warehouse:
    """Raw tables and marts that are versioned together.

    Each load is a version of the directory containing all nine raw tables and anything built from them. A version is
    published only when complete, so readers never see a mix of old and new tables and interrupted runs can be retried.
    ``manifest`` maps a delivery's file names to table names.
    """

    def __init__(
        self, spark: SparkSession, root: str, manifest: Mapping[str, str] = MANIFEST
    ):
        if sorted(manifest.values()) != sorted(SOURCE_TABLES):
            raise ValueError(
                f"A manifest must map exactly one file to each of: {', '.join(SOURCE_TABLES)}"
            )
        self.spark = configure(spark)
        self.folder = VersionedFolder(spark, root)
        self.manifest = manifest

    def data_dir(self) -> str:
        """Return the directory of the latest load, which jobs accept as their input."""
        return self.folder.current()[-1].path

    def models(self) -> Models:
        """Return the models for the latest load."""
        return Models.open(self.spark, self.data_dir())

    def ingest(self, landing_dir: str) -> list[TableLoadResult]:
        """Validate a delivery, replace the raw tables with it, reconcile their row counts, and publish the load.

        The marts are published as views that are recomputed on every read. Use :meth:`rebuild` to materialize them.
        """
        validate_delivery(self.spark, landing_dir, self.manifest)
        with self.folder.new_version() as data_dir:
            load_results = load_delivery(
                self.spark, landing_dir, data_dir, self.manifest
            )
        self.models().publish()
        return load_results

    def store(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the nine source DataFrames unchanged as a new load. Intended for sources that are already typed."""
        with self.folder.new_version() as data_dir:
            run_concurrently(
                self.spark,
                SOURCE_TABLES,
                lambda name: tables[name].write.parquet(get_raw_path(data_dir, name)),
            )
        self.attach()

    def attach(self) -> None:
        """Publish the latest completed load's raw tables and staging models in this session, without copying them."""
        self.models().publish(marts=())

    def rebuild(self) -> BuildResult:
        """Rematerialize and test the latest load's marts without reading any CSV, then publish all views."""
        build_result = build_marts(self.spark, self.data_dir())
        build_result.models.publish()
        return build_result

    def refresh(self, landing_dir: str) -> BuildResult:
        """Combine :meth:`ingest` and :meth:`rebuild`, so that the new load and its marts are committed together."""
        validate_delivery(self.spark, landing_dir, self.manifest)
        with self.folder.new_version() as data_dir:
            load_delivery(self.spark, landing_dir, data_dir, self.manifest)
            build_result = build_marts(self.spark, data_dir)
        build_result.models.publish()
        return build_result

    def register(self, database: str) -> None:
        """Register the latest load as views in a Spark catalog database, for use by other sessions and tools.

        If the load has no materialized marts yet, earlier mart views are dropped. The catalog replaces views one at
        a time, so readers that need a consistent snapshot should use :meth:`attach` instead.
        """
        data_dir = self.data_dir()
        build_dir = get_latest_build_path(self.spark, data_dir)
        build_outputs = (*MART_NAMES, RULE_OUTCOMES)
        paths = {
            raw_name(table): get_raw_path(data_dir, table) for table in SOURCE_TABLES
        }
        paths |= {name: f"{build_dir}/{name}" for name in build_outputs if build_dir}
        views = {
            name: f"SELECT * FROM parquet.`{path}`" for name, path in paths.items()
        }
        views |= {
            staging_name(table): build_staging_query(
                table, f"{database}.{raw_name(table)}"
            )
            for table in SOURCE_TABLES
        }
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in set(build_outputs) - set(views):
            self.spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
        for name, query in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def profile_loaded_tables(
    models: Models, load_results: Iterable[TableLoadResult]
) -> DataFrame:
    """Return source record, loaded row, non-null and distinct counts for each column of the loaded raw tables."""
    return union_all(
        profile_columns(models.raw(result.table)).select(
            lit(result.table).alias("table_name"),
            "column_name",
            lit(result.source_records).cast("bigint").alias("source_records"),
            col("row_count").alias("loaded_rows"),
            "non_null",
            "distinct_values",
        )
        for result in load_results
    )
