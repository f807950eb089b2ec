"""Exact data profiling for any table. Each profile pre-aggregates before the shuffle, so skew adds no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from tallyhouse.functions.money import to_decimal
from tallyhouse.functions.stats import safe_divide
from tallyhouse.operators.joins import prepend_literals, union_all
from tallyhouse.operators.ordering import total_over_labels
from tallyhouse.operators.summaries import aggregate_to_rows


def _sum_or_zero(value: Column | str) -> Column:
    return zeroifnull(F.sum(value))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count, non-null count, distinct count and sum.

    ``value_sum`` is the exact sum for numeric columns, the number of true values for booleans, and null otherwise.
    Values are unpivoted into narrow rows with one slot column per data type, then pre-aggregated before the shuffle.
    """
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    field_types = (field.dataType for field in df.schema)
    summable_types = [
        dtype.simpleString()
        for dtype in field_types
        if isinstance(dtype, NumericType | BooleanType)
    ]

    def build_cell_sql(name: str, column_type: str) -> str:
        fields = (
            f"{f'`{name}`' if dtype == column_type else 'NULL'} AS {slot}"
            for dtype, slot in slots.items()
        )
        return f"struct({', '.join(fields)})"

    cells = df.selectExpr(
        f"posexplode(array({', '.join(build_cell_sql(*column) for column in df.dtypes)})) AS (index, cell)"
    )
    value_counts = (
        cells.select("index", "cell.*").groupBy("index", *slots.values()).count()
    )
    is_not_null = expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
    numeric_value = coalesce(
        *(to_decimal(slots[dtype]) for dtype in dict.fromkeys(summable_types)), lit(0)
    )
    # Placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS index")
    column_name, data_type = (
        get(lit(list(values)), "index") for values in zip(*df.dtypes)
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            column_name.alias("column_name"),
            (col("index") + 1).cast("bigint").alias("position"),
            data_type.alias("data_type"),
            _sum_or_zero("count").alias("row_count"),
            _sum_or_zero(when(is_not_null, col("count"))).alias("non_null"),
            count_if(is_not_null).alias("distinct_values"),
            when(
                data_type.isin(summable_types),
                _sum_or_zero(numeric_value * col("count")),
            )
            .cast("double")
            .alias("value_sum"),
        )
        .drop("index")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's column names, row count, distinct row count and null count."""
    nulls_per_row = sum(col(name).isNull().cast("int") for name in df.columns)
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .agg(
            lit(",".join(df.columns)).alias("column_names"),
            _sum_or_zero("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            _sum_or_zero(nulls_per_row * col("_copies")).alias("null_values"),
        )
    )


def grain_profile(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``key_columns`` uniquely identify the rows of ``df``."""
    row_count = _sum_or_zero("count")
    key_count = count("*")
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            lit(",".join(key_columns)).alias("key_columns"),
            row_count.alias("row_count"),
            key_count.alias("distinct_keys"),
            (row_count == key_count).alias("is_grain"),
        )
    )


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and share of nulls in each of ``columns``, overall or per group."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            safe_divide(row_count - count(name), row_count).alias("null_share"),
        )
        for name in columns
    ]
    return aggregate_to_rows(df, column_stats, by)


def profile_null_patterns(df: DataFrame) -> DataFrame:
    """Return each combination of null columns as ``null_columns``, with its row count and share of all rows."""
    null_pattern = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in df.columns)
    )
    return (
        df.groupBy(null_pattern.alias("names"))
        .count()
        .select(
            when(col("names") == "", "none")
            .otherwise(col("names"))
            .alias("null_columns"),
            col("count").alias("row_count"),
            safe_divide("count", total_over_labels("count")).alias("row_share"),
        )
    )


def key_fanout_profile(df: DataFrame, join_key: str) -> DataFrame:
    """Summarize the fan-out of ``join_key`` in one row, distinguishing exact duplicates from conflicting rows."""
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_stats = distinct_rows.groupBy(join_key).agg(
        F.sum("_copies").alias("rows"), count("*").alias("variants")
    )
    return key_stats.agg(
        lit(join_key).alias("key_column"),
        _sum_or_zero("rows").alias("row_count"),
        (_sum_or_zero("rows") - _sum_or_zero("variants")).alias("duplicate_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
        F.max("rows").alias("max_rows_per_key"),
        avg("variants").alias("mean_variants_per_key"),
    )


def profile_orphans(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return one row with the row count of ``child`` and the number of its rows and keys with no match in ``parent``."""
    all_keys = child.select(join_key, lit(True).alias("is_child")).union(
        parent.select(join_key, lit(False))
    )
    is_orphan = bool_and("is_child") & col(join_key).isNotNull()
    key_stats = all_keys.groupBy(join_key).agg(
        count_if("is_child").alias("rows"), is_orphan.alias("is_orphan")
    )
    return key_stats.agg(
        _sum_or_zero("rows").alias("child_rows"),
        _sum_or_zero(when(col("is_orphan"), col("rows"))).alias("orphan_rows"),
        count_if("is_orphan").alias("orphan_keys"),
    )


def reconcile_revenue(orders: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Report whether each mart's ``total_revenue`` sums to the exact ``revenue`` of ``orders``, to the cent."""
    source_amounts = orders.select(
        lit(None).cast("string").alias("mart"), col("revenue").alias("amount")
    )
    mart_amounts = [
        prepend_literals(
            df.select(to_decimal("total_revenue").alias("amount")), mart=name
        )
        for name, df in marts.items()
    ]
    expected = F.round(_sum_or_zero(when(col("mart").isNull(), col("amount"))), 2)

    def compare_to_source(name: str) -> Column:
        actual = _sum_or_zero(when(col("mart") == name, col("amount")))
        return struct(
            lit(name).alias("mart"),
            expected.cast("double").alias("source_revenue"),
            actual.cast("double").alias("mart_revenue"),
            (actual - expected).cast("double").alias("difference"),
            (actual == expected).alias("reconciled"),
        )

    return aggregate_to_rows(
        union_all([source_amounts, *mart_amounts]), map(compare_to_source, marts)
    )
