"""Backfill landed deliveries in bulk into nine typed tables. An invalid delivery is rejected in full."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    expr,
    forall,
    get,
    greatest,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions import csv_text
from tallyhouse.landing import deliveries
from tallyhouse.landing.ingest import DeliveryError
from tallyhouse.operators.joins import prepend_literals, lookup_join, union_all
from tallyhouse.operators.reuse import with_columns_no_pushdown
from tallyhouse.schemas import DECLARED_TABLES, MANIFEST, SOURCE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize_to_parquet
from tallyhouse.sources.versions import VersionedFolder

_FILE_KEY = ["delivery_id", "table_name"]


def validate_files(files: DataFrame) -> DataFrame:
    """Return a validation report with one row per landed or expected CSV file in each delivery.

    ``fault`` is the first failed check, in this order: ``unmapped``, ``absent`` (missing or empty), ``records`` (a
    blank line, an unclosed quote or a field count that differs from the header's), ``columns`` and ``types``.
    ``bad_columns`` lists the columns that are missing or contain a value of the wrong type. ``delivery_loaded`` is true
    if every file in the delivery is valid.
    """
    table = col("table_name")
    landed = files.filter(deliveries.is_csv()).select(
        "delivery_id", "file_name", "content"
    )
    inputs = landed.unionByName(
        deliveries.missing_files(files), allowMissingColumns=True
    )
    inputs = with_columns_no_pushdown(
        inputs.withColumn("table_name", deliveries.table_name()),
        records=csv_text.records("content"),
    )
    inputs = with_columns_no_pushdown(
        inputs,
        rows=transform("records", csv_text.fields),
        expected=_expected_columns()[table],
    )
    header = get("rows", 0)
    data_rows = F.slice("rows", 2, size("rows"))

    def get_header_position(column: Column) -> Column:
        return array_position(header, column["name"]).cast("int")

    def has_type_mismatch(column: Column) -> Column:
        values = transform(data_rows, lambda row: get(row, column["position"] - 1))
        mismatch_checks = (
            (column["type"] == dtype)
            & ~forall(values, lambda value: csv_text.fits(value, dtype))
            for dtype in csv_text.STRICT_NOTATION
        )
        return greatest(*mismatch_checks)

    indexed_columns = transform(
        "expected",
        lambda column: column.withField("position", get_header_position(column)),
    )
    is_declared = table.isin(*DECLARED_TABLES)
    count_mismatch = when(is_declared, size(header) != size("expected"))
    inputs = with_columns_no_pushdown(
        inputs,
        missing=F.filter(
            indexed_columns,
            lambda column: coalesce(count_mismatch, column["position"] == 0),
        )["name"],
        mistyped=F.filter(indexed_columns, has_type_mismatch)["name"],
    )
    is_malformed = (
        array_contains("records", "")
        | csv_text.has_unclosed_quote(element_at("records", -1))
        | exists("rows", lambda row: size(row) != size(header))
    )
    failure_reason = (
        when(table.isNull(), "unmapped")
        .when(coalesce("content", lit("")).isin("", "\N{BYTE ORDER MARK}"), "absent")
        .when(is_malformed, "records")
        .when(size("missing") > 0, "columns")
        .when(size("mistyped") > 0, "types")
    )
    report = inputs.select(
        *_FILE_KEY,
        "file_name",
        failure_reason.alias("fault"),
        concat("missing", "mistyped").alias("bad_columns"),
        size(data_rows).cast("bigint").alias("source_records"),
    )
    return report.withColumn(
        "delivery_loaded", F.count("fault").over(Window.partitionBy("delivery_id")) == 0
    )


def parse_typed_rows(files: DataFrame, table: str) -> DataFrame:
    """Parse the files for ``table`` into rows of ``delivery_id`` and typed columns. The files must be valid."""
    column_types = SOURCE_TABLES[table]
    header = (
        lit(list(column_types))
        if table in DECLARED_TABLES
        else csv_text.header("content")
    )
    table_files = files.filter(
        col("file_name").isin([name for name in MANIFEST if MANIFEST[name] == table])
    )
    records = with_columns_no_pushdown(table_files, header=header).select(
        "delivery_id", "header", posexplode(csv_text.records("content"))
    )
    parsed = with_columns_no_pushdown(
        records.filter("pos > 0"), fields=csv_text.fields("col")
    )
    raw_values = {
        name: get("fields", array_position("header", name).cast("int") - 1)
        for name in column_types
    }
    typed_columns = (
        csv_text.typed(raw_values[name], dtype).alias(name)
        for name, dtype in column_types.items()
    )
    return parsed.select("delivery_id", *typed_columns)


class DeliveryArchive:
    """Nine tables containing the latest valid load of each delivery.

    Each run commits its tables and validation report atomically as a single version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def load(self, files: DataFrame) -> "DeliveryArchive":
        """Load the valid deliveries in ``files``, replacing their earlier loads. Other deliveries are unchanged."""
        with self.folder.new_version(since=self.folder.last_number() + 1) as path:
            report = materialize_to_parquet(validate_files(files), f"{path}/report")
            accepted = report.filter("delivery_loaded")
            valid_files = files.join(
                accepted.select("delivery_id").distinct(), "delivery_id", "semi"
            )
            parsed = {
                name: parse_typed_rows(valid_files, name) for name in SOURCE_TABLES
            }
            tables = run_concurrently(
                self.spark,
                parsed,
                lambda name: materialize_to_parquet(parsed[name], f"{path}/{name}"),
            )
            counts = accepted.join(
                _count_rows_and_nulls(tables), _FILE_KEY, "left"
            ).fillna(0, "loaded_rows")
            mismatches = materialize_to_parquet(
                counts.filter("source_records != loaded_rows"), f"{path}/mismatches"
            )
            if mismatch_counts := mismatches.groupBy("table_name").count().collect():
                problems = [
                    f"{table}: {count} deliveries" for table, count in mismatch_counts
                ]
                raise DeliveryError(
                    f"Row counts do not reconcile; {path}/mismatches lists each case:",
                    problems,
                )
        return self

    def table(self, name: str) -> DataFrame:
        """Read the named table, keeping only the latest valid load of each delivery."""
        versions = self.folder.current()

        def read_versions(dataset: str) -> DataFrame:
            df = self.spark.read.parquet(
                *(f"{version.path}/{dataset}" for version in versions)
            )
            return df.withColumn(
                "version", element_at(split("_metadata.file_path", "/"), -3)
            )

        latest_loads = (
            read_versions("report")
            .filter("delivery_loaded")
            .groupBy("delivery_id")
            .agg(F.max("version").alias("version"))
        )
        df = read_versions(name)
        return (
            lookup_join(df, latest_loads, ["delivery_id", "version"], "semi")
            if versions[1:]
            else df
        ).drop("version")

    def report(self) -> DataFrame:
        """Return the :func:`validate_files` report from the latest run."""
        return self.spark.read.parquet(f"{self.folder.current()[-1].path}/report")

    def summary(self) -> DataFrame:
        """Return the latest run's validation result, loaded row count and null count per delivery and table."""
        counts = _count_rows_and_nulls(
            {name: self.table(name) for name in SOURCE_TABLES}
        ).withColumn("delivery_loaded", lit(True))
        results = (
            self.report()
            .dropna(subset="table_name")
            .join(counts, [*_FILE_KEY, "delivery_loaded"], "left")
        )
        metrics = (
            zeroifnull(name).alias(name) for name in ("loaded_rows", "null_values")
        )
        return results.select(*_FILE_KEY, "fault", "delivery_loaded", *metrics)


def _expected_columns() -> Column:
    """Build a map from each table name to the ``name`` and ``type`` of its columns."""

    def build_map_entry(table: str) -> str:
        columns = (
            f"struct('{name}' AS name, '{dtype}' AS type)"
            for name, dtype in SOURCE_TABLES[table].items()
        )
        return f"'{table}', array({', '.join(columns)})"

    return expr(f"map({', '.join(map(build_map_entry, SOURCE_TABLES))})")


def _count_rows_and_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    def count_nulls_per_row(name: str) -> DataFrame:
        null_count = sum(
            col(column).isNull().cast("int") for column in SOURCE_TABLES[name]
        )
        return prepend_literals(
            tables[name].select("delivery_id", null_count.alias("nulls")),
            table_name=name,
        )

    null_counts = union_all(map(count_nulls_per_row, tables))
    return null_counts.groupBy(_FILE_KEY).agg(
        F.count("*").alias("loaded_rows"), F.sum("nulls").alias("null_values")
    )
