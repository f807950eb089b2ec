"""Staging models: one typed, row-preserving projection per raw table.

Models select their columns explicitly, so extra raw columns are dropped and missing ones raise an error. Projections
are SQL strings because a view defined in SQL resolves its raw table on every read and so reflects the latest load.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import COMPOSITE_KEYS, RAW_COLUMNS
from tallyhouse.sources.raw import raw_name

# Corrections for column names that are misspelled in the source.
COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Free-text columns in which leading and trailing whitespace is insignificant.
COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")

# Columns that arrive as timestamps but represent dates.
DATE_COLUMNS = ("review_creation_date",)

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

# Replaces nulls in a surrogate key, so that a null and an empty string hash differently.
NULL_KEY_PLACEHOLDER = "<null>"


def strict_cast(column: str, data_type: str) -> str:
    """Return SQL that casts a raw column and fails on values that are invalid for ``data_type``.

    ANSI mode alone would truncate 2.5 to 2 and interpret a number as epoch seconds. Spark constant-folds ``typeof``
    during planning, so a column that already has the target type is left unchanged and predicate pushdown still works.
    """
    cast = f"CAST({column} AS {data_type})"
    cast_via_string = f"CAST(CAST({column} AS string) AS {data_type})"
    if data_type == "bigint":
        return f"IF(typeof({column}) IN ('bigint', 'string') OR {column} = {cast}, {cast}, {cast_via_string})"
    if data_type == "timestamp":
        return f"IF(typeof({column}) IN ('timestamp', 'timestamp_ntz'), {cast}, {cast_via_string})"
    return cast


def blank_to_null(expr: str) -> str:
    """Return SQL that trims Unicode whitespace (``trim`` only strips spaces) and converts empty strings to null."""
    whitespace = "".join(
        f"\\u{code_point:04X}" for code_point in WHITESPACE_CODE_POINTS
    )
    return f"nullif(btrim({expr}, '{whitespace}'), '')"


def surrogate_key(*exprs: str) -> str:
    """Return SQL for the MD5 hex digest of ``exprs``, cast to strings and joined with dashes."""
    string_exprs = ", ".join(
        f"coalesce(CAST({expr} AS string), '{NULL_KEY_PLACEHOLDER}')" for expr in exprs
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def build_staging_select_list(table: str) -> list[str]:
    """Return the SELECT expressions for a table's staging model."""
    columns = {}
    for name, data_type in RAW_COLUMNS[table].items():
        expr = strict_cast(name, data_type)
        if name in COMMENT_COLUMNS:
            expr = blank_to_null(expr)
        if name in DATE_COLUMNS:
            expr = f"to_date({expr})"
        columns[COLUMN_RENAMES.get(name, name)] = expr
    if table in COMPOSITE_KEYS:
        columns = {
            "surrogate_key": surrogate_key(
                *(columns[name] for name in COMPOSITE_KEYS[table])
            ),
            **columns,
        }
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def cast_columns(raw_df: DataFrame, table: str) -> DataFrame:
    """Select a raw table's declared columns and cast them to their types, without renaming or cleaning."""
    return raw_df.selectExpr(
        *(
            f"{strict_cast(name, dtype)} AS {name}"
            for name, dtype in RAW_COLUMNS[table].items()
        )
    )


def stage(raw_df: DataFrame, table: str) -> DataFrame:
    """Apply the staging projection for ``table`` to a batch or streaming DataFrame."""
    return raw_df.selectExpr(*build_staging_select_list(table))


def staging_name(table: str) -> str:
    """Return the name of a table's staging view."""
    return f"staged_{table}"


def build_staging_query(table: str, source: str) -> str:
    """Return the SQL query for a table's staging model, reading from the table or view ``source``."""
    return f"SELECT {', '.join(build_staging_select_list(table))} FROM {source}"


def publish_staging_view(spark: SparkSession, table: str) -> None:
    """Publish a staging model as a temp view that resolves ``raw_<table>`` at query time. No data is copied."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {staging_name(table)} AS {build_staging_query(table, raw_name(table))}"
    )
