"""Load a single delivery from a landing directory into raw tables."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.schemas import DECLARED_TABLES, MANIFEST, SOURCE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import (
    CsvError,
    read_csv_text,
    reporting_faults,
    write_typed,
)
from tallyhouse.sources.files import find_empty_files, list_entries
from tallyhouse.sources.raw import get_raw_path

log = logging.getLogger(__name__)


class DeliveryError(ValueError):
    """Raised when a delivery is rejected. ``problems`` lists every failure so that one redelivery can fix them all."""

    def __init__(self, summary: str, problems: list[str]):
        super().__init__("\n  - ".join([summary, *problems]))
        self.problems = problems


class TableLoadResult(NamedTuple):
    """The source CSV record count and loaded row count for one table."""

    table: str
    source_records: int
    loaded_rows: int


def validate_delivery(
    spark: SparkSession, landing_dir: str, manifest: Mapping[str, str] = MANIFEST
) -> None:
    """Raise ``DeliveryError`` unless the CSV inputs match the manifest exactly and none is empty.

    An input is a file or a directory of part files whose name ends in ``.csv``. Only names and sizes are checked.
    """
    inputs = {
        entry.name: entry.path
        for entry in list_entries(spark, landing_dir)
        if entry.name.endswith(".csv")
    }
    problems = (
        []
        if len(inputs) == len(manifest)
        else [f"expected {len(manifest)} CSV inputs, found {len(inputs)}"]
    )
    problems += [f"{name} is missing" for name in manifest if name not in inputs]
    problems += [
        f"{name} belongs to no table" for name in inputs if name not in manifest
    ]
    mapped_paths = [inputs[name] for name in manifest if name in inputs]
    empty_files = (
        set(find_empty_files(spark.read.format("binaryFile").load(mapped_paths)))
        if mapped_paths
        else set()
    )
    for name, path in inputs.items():
        part_files = {
            entry.path
            for entry in list_entries(spark, path)
            if not entry.name.startswith(("_", "."))
        }
        if part_files <= empty_files or part_files & empty_files:
            problems.append(
                f"{name} is empty"
                if part_files <= empty_files
                else f"{name} has an empty piece"
            )
    if problems:
        raise DeliveryError(f"The delivery in {landing_dir} was refused:", problems)


def load_table(
    spark: SparkSession, path: str, table: str, data_dir: str
) -> TableLoadResult:
    """Load one CSV input into a raw Parquet table, raising ``DeliveryError`` on parse, schema or row count errors.

    Columns required by staging must match the format of their declared types. Types of other columns are inferred.
    """
    column_types = SOURCE_TABLES[table]
    target_path = get_raw_path(data_dir, table)
    try:
        with reporting_faults():
            raw_df, record_count = read_csv_text(
                spark, path, list(column_types) if table in DECLARED_TABLES else None
            )
            type_errors = write_typed(
                raw_df,
                {
                    name: dtype
                    for name, dtype in column_types.items()
                    if name in raw_df.columns
                },
                target_path,
            )
    except CsvError as error:
        raise DeliveryError(f"{path} was refused:", [f"{table}: {error}"]) from error
    result = TableLoadResult(
        table, record_count, spark.read.parquet(target_path).count()
    )
    log.info("%s: %d records, %d rows", *result)

    problems = [
        f"{table}.{name}: the column is missing"
        for name in column_types
        if name not in raw_df.columns
    ]
    problems += [
        f"{table}.{name}: {count} value(s) are not of type {column_types[name]}, such as {example!r}"
        for name, (count, example) in type_errors.items()
    ]
    if result.source_records != result.loaded_rows:
        problems.append(
            f"{table}: {result.source_records} records in the source, {result.loaded_rows} rows loaded"
        )
    if problems:
        raise DeliveryError(f"{path} was refused:", problems)
    return result


def load_delivery(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    manifest: Mapping[str, str] = MANIFEST,
) -> list[TableLoadResult]:
    """Load all inputs of a validated delivery concurrently into a new data directory.

    Failures from all tables are collected into a single ``DeliveryError`` that lists missing columns, type mismatches,
    malformed records and row count mismatches.
    """
    paths = {table: f"{landing_dir}/{name}" for name, table in manifest.items()}

    def try_load_table(table: str) -> TableLoadResult | DeliveryError:
        try:
            return load_table(spark, paths[table], table, data_dir)
        except DeliveryError as error:
            return error

    results = list(run_concurrently(spark, paths, try_load_table).values())
    if problems := [
        problem
        for result in results
        if isinstance(result, DeliveryError)
        for problem in result.problems
    ]:
        raise DeliveryError(f"The delivery in {landing_dir} was refused:", problems)
    return results
