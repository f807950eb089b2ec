"""Strict, splittable CSV reader for a single file or multiple part files, each with a header.

Spark's ``multiLine`` mode reads a whole file in one task and normalizes line breaks inside values, so this module uses
two passes instead. The first counts and validates the physical lines. In the second, files with one record per line
go through Spark's native CSV reader without a shuffle. Only the remaining files have their lines merged into records
by tracking quote parity, which works block by block and scales to any file size.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    repeat,
    replace,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import csv_text
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.sources.scratch import new_scratch_path, materialize_to_parquet

_NOTATION = csv_text.FULL_PRECISION_NOTATION

# Matches malformed-input error messages from this module and from Spark's CSV reader.
_INPUT_ERROR_PATTERN = re.compile(
    r"((?:Malformed record in|Malformed CSV record|CSV header does not conform|Number of column in CSV header).*?)"
    r"(?: SQLSTATE: \w+)?$",
    re.MULTILINE,
)


class CsvInput(NamedTuple):
    """Parsed rows and the record count from the raw text, excluding headers but including empty lines."""

    rows: DataFrame
    record_count: int


class CsvError(ValueError):
    """Raised when an input cannot be parsed as CSV."""


@contextmanager
def reporting_faults() -> Iterator[None]:
    """Re-raise malformed record or header errors as :class:`CsvError`. Other exceptions propagate unchanged."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if error_match := _INPUT_ERROR_PATTERN.search(str(error)):
            raise CsvError(error_match[1]) from error
        raise


def read_csv_declared(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> CsvInput:
    """Read a CSV with an explicit schema, mapping fields by position and skipping the header without validating it."""
    csv_input = read_csv_text(spark, path, list(column_types))
    return csv_input._replace(rows=_cast(csv_input.rows, column_types))


def read_csv_inferred(
    spark: SparkSession, path: str, preferred_types: Mapping[str, str] | None = None
) -> CsvInput:
    """Read a CSV, taking column names from the header and inferring types from all records."""
    csv_input = read_csv_text(spark, path)
    text_df = materialize_to_parquet(
        csv_input.rows, new_scratch_path(spark, "csv_fields")
    )
    return csv_input._replace(
        rows=_cast(text_df, detect_types(text_df, preferred_types or {}))
    )


def read_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> CsvInput:
    """Read all fields as strings, and empty fields as null. Malformed records raise when the rows are evaluated."""
    lines = _read_lines(spark, path)
    record_count, fallback_files = _prescan_lines(lines, path)

    check_headers = columns is None
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": not check_headers,
    }
    columns = columns or spark.read.options(multiLine=True, **options).csv(path).columns
    df = spark.read.options(**options).csv(
        path, schema=", ".join(f"{_quote_identifier(name)} string" for name in columns)
    )
    if fallback_files:
        records = _merge_multiline_records(_read_lines(spark, path, fallback_files))
        native_df = df.filter(~col("_metadata.file_path").isin(fallback_files))
        df = native_df.union(_split_records(records, columns, check_headers))
    return CsvInput(df, record_count)


def detect_types(
    text_df: DataFrame, preferred_types: Mapping[str, str]
) -> dict[str, str]:
    """Infer each string column's type: the preferred type if all values fit it, otherwise the narrowest that fits.

    ``preferred_types`` keeps an ID such as ``007`` from becoming a number, and gives all-null columns their usual type.
    """

    def infer_type(name: str) -> Column:
        value = col(_quote_identifier(name))
        narrowest_type = csv_text.narrowest_type(value, _NOTATION)
        if name not in preferred_types:
            return narrowest_type
        invalid_count = count_if(
            ~csv_text.fits(value, preferred_types[name], _NOTATION)
        )
        return when(invalid_count == 0, preferred_types[name]).otherwise(narrowest_type)

    return (
        dict(
            zip(text_df.columns, text_df.agg(*map(infer_type, text_df.columns)).first())
        )
        if text_df.columns
        else {}
    )


def write_typed(
    text_df: DataFrame, known_types: Mapping[str, str], path: str
) -> dict[str, tuple[int, str]]:
    """Cast string columns to their ``known_types``, inferring the rest, and write the result as Parquet.

    Returns the failure count and an example value for each column with cast failures. Invalid values are counted
    during the write and stored as nulls, so the output must not be used if there are any.
    """
    column_types = {**detect_types(text_df.drop(*known_types), {}), **known_types}
    columns = {name: col(_quote_identifier(name)) for name in text_df.columns}
    typed = struct(
        *(
            csv_text.try_typed(value, column_types[name], _NOTATION).alias(name)
            for name, value in columns.items()
        )
    )
    combined_df = text_df.select(struct("*").alias("text"), typed.alias("typed"))
    invalid_values = {
        name: when(combined_df.typed[name].isNull(), combined_df.text[name])
        for name in columns
    }
    observation = Observation()
    metrics = (
        struct(F.count(value), F.min(value)).alias(name)
        for name, value in invalid_values.items()
    )
    combined_df.observe(observation, *metrics).select("typed.*").write.parquet(path)
    return {
        name: (count, example)
        for name, (count, example) in observation.get.items()
        if count
    }


def _read_lines(
    spark: SparkSession, path: str, part_files: Sequence[str] = ()
) -> DataFrame:
    """Read physical lines with their file positions. ``flips`` is 1 if a line has an odd number of quotes."""
    lines = spark.read.text(path, lineSep="\n")
    file_path = col("_metadata.file_path")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return (lines.filter(file_path.isin(part_files)) if part_files else lines).select(
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        (quote_count % 2).alias("flips"),
    )


def _prescan_lines(lines: DataFrame, path: str) -> tuple[int, list[str]]:
    """Return the record count excluding headers, and the files that Spark's line-based reader would misparse.

    A line ends a record unless it ends inside a quoted field, so records can be counted from the positions of the
    lines that toggle the quote state. All other lines are aggregated to one row per block before the shuffle.
    """
    text = _strip_carriage_return(col("text"))
    # Spark's reader would split a line at a carriage return, and drop NUL and BOM characters.
    has_unsafe_chars = (
        text.contains("\r")
        | text.contains("\0")
        | text.startswith("\N{BYTE ORDER MARK}")
    )
    line_groups = lines.groupBy(
        "file", "block", when(col("flips") == 1, col("line")).alias("flip")
    ).agg(
        F.count("*").alias("lines"),
        F.max("line").alias("last_line"),
        bool_and(csv_text.is_soundly_quoted(text) & ~has_unsafe_chars).alias(
            "is_plain"
        ),
        bool_and(is_valid_utf8("text")).alias("is_utf8"),
    )
    checks = bool_and("is_plain").alias("is_plain"), bool_and("is_utf8").alias(
        "is_utf8"
    )

    # If a block starts outside quotes, odd-numbered toggles mark all later lines as quoted and even ones cancel that.
    block_window = Window.partitionBy("file", "block")
    sign = 2 * (F.count("flip").over(block_window.orderBy("flip")) % 2) - 1
    line_groups = line_groups.withColumn(
        "open_lines", sign * (F.max("last_line").over(block_window) + 1 - col("flip"))
    )
    block_stats = line_groups.groupBy("file", "block").agg(
        F.sum("lines").alias("lines"),
        F.count("flip").alias("flips"),
        zeroifnull(F.sum("open_lines")).alias("open_lines"),
        *checks,
    )
    starts_in_quotes = (
        F.sum("flips").over(Window.partitionBy("file").orderBy("block")) - col("flips")
    ) % 2 == 1
    records_per_block = when(starts_in_quotes, col("open_lines")).otherwise(
        col("lines") - col("open_lines")
    )
    file_stats = block_stats.withColumn("records", records_per_block).groupBy("file")
    file_stats = file_stats.agg(
        (F.sum("records") - 1).alias("records"),
        (F.sum("flips") % 2 == 1).alias("is_cut"),
        *checks,
    )

    record_count, unclosed_quote_file, all_utf8, fallback_files = file_stats.agg(
        F.sum("records"),
        F.min(when(col("is_cut"), col("file"))),
        bool_and("is_utf8"),
        # Safe to collect: the driver already holds every file path in memory to plan the scan.
        collect_list(when(~col("is_plain"), col("file"))),
    ).first()
    if record_count is None:
        raise CsvError(f"{path} is empty: it does not even have a header.")
    if not all_utf8:
        raise CsvError(f"{path} is not valid UTF-8.")
    if unclosed_quote_file:
        raise CsvError(
            f"Malformed record in {unclosed_quote_file}, with a stray or unclosed quote."
        )
    return record_count, fallback_files


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line is a continuation if an odd number of earlier lines toggled the quote state."""
    file_window = Window.partitionBy("file").orderBy("block")
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines = reuse_shuffles(
        lines.withColumns(
            {
                "within_block": F.sum("flips").over(block_window) - col("flips"),
                "is_header": (col("block") == 0)
                & (row_number().over(block_window) == 1),
            }
        )
    )
    block_offsets = (
        lines.groupBy("file", "block")
        .agg(F.sum("flips").alias("flips"))
        .select(
            "file",
            "block",
            (F.sum("flips").over(file_window) - col("flips")).alias("carried"),
        )
    )
    # Safe to broadcast: one row per block is less than the split metadata Spark already held to plan the scan.
    lines_with_offsets = lines.join(broadcast(block_offsets), ["file", "block"])

    prior_toggles = col("carried") + col("within_block")
    starts_in_quotes = prior_toggles % 2
    ends_in_quotes = (prior_toggles + col("flips")) % 2
    is_single_line = starts_in_quotes + ends_in_quotes == 0
    # Validate each line separately so a stray quote cannot merge the rest of the file into one record.
    balanced_text = concat(
        repeat(lit('"'), starts_in_quotes), "text", repeat(lit('"'), ends_in_quotes)
    )
    validated_text = _value_or_raise(
        csv_text.is_soundly_quoted(_strip_carriage_return(balanced_text)),
        col("text"),
        "a stray quote",
    )
    sorted_lines = sort_array(
        collect_list(struct("block", "line", validated_text.alias("text")))
    )
    multiline_records = (
        lines_with_offsets.filter(~is_single_line)
        .groupBy("file", shiftright(prior_toggles, 1))
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    columns = ["file", "is_header", _strip_carriage_return(col("text")).alias("text")]
    return (
        lines_with_offsets.filter(is_single_line)
        .select(*columns)
        .unionByName(multiline_records.select(*columns))
    )


def _split_records(
    records: DataFrame, columns: Sequence[str], check_headers: bool
) -> DataFrame:
    fields = _value_or_raise(
        csv_text.is_soundly_quoted(col("text")),
        csv_text.fields("text"),
        "a stray or unclosed quote",
    )
    header_filter = (
        _value_or_raise(fields == lit(list(columns)), lit(False), "a different header")
        if check_headers
        else lit(False)
    )
    return (
        records.filter(
            when(col("is_header"), header_filter).otherwise(col("text") != "")
        )
        .withColumn("fields", fields)
        .withColumn(
            "fields",
            _value_or_raise(
                size("fields") == len(columns),
                col("fields"),
                "too few or too many fields",
            ),
        )
        .select(
            *(
                csv_text.typed(col("fields")[index], "string").alias(name)
                for index, name in enumerate(columns)
            )
        )
    )


def _value_or_raise(is_valid: Column, value: Column, reason: str) -> Column:
    message = format_string(
        f"Malformed record in %s, with {reason}: %s", "file", "text"
    )
    return when(is_valid, value).otherwise(raise_error(message))


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _cast(text_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``column_types``. Invalid values raise when the result is evaluated."""

    def cast_or_raise(name: str, data_type: str) -> Column:
        value = col(_quote_identifier(name))
        cast_error = raise_error(
            concat(lit(f"Malformed {data_type} in column {name}: "), value)
        )
        return when(
            value.isNotNull(),
            coalesce(csv_text.try_typed(value, data_type, _NOTATION), cast_error),
        )

    return text_df.select(
        *(
            cast_or_raise(name, data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
