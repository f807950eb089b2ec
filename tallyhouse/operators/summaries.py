"""Exact aggregations that avoid collecting all rows of a group in a single task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.stats import safe_divide
from tallyhouse.operators.ordering import select_median_rows


def aggregate_to_rows(
    df: DataFrame, row_structs: Iterable[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in one pass, returning one row per group for each struct of aggregates in ``row_structs``."""
    return (
        df.groupBy(*by)
        .agg(array(*row_structs).alias("_rows"))
        .select(*by, inline("_rows"))
    )


def group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the row count (``rows``) and exact medians per key. ``columns`` must be numeric and non-null.

    Spark's ``median`` holds all distinct values of a group in memory. This uses a distributed sort instead and keeps
    only the middle one or two values.
    """
    with_tiebreak = df.withColumn("_tiebreak", F.hash(*columns))
    unpivoted = with_tiebreak.unpivot(
        [key, "_tiebreak"], list(columns), "_column", "_value"
    )
    median_rows = select_median_rows(
        unpivoted, [key, "_column"], ["_value", "_tiebreak"]
    )
    return median_rows.groupBy(key).agg(
        F.max("group_size").alias("rows"),
        *(
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        ),
    )


def group_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the row count (``rows``) and each string column's non-null mode per key. Ties use the smallest value."""
    counts = (
        df.unpivot(key, list(columns), "_column", "_value")
        .groupBy(key, "_column", "_value")
        .count()
    )
    sort_key = when(col("_value").isNotNull(), struct(-col("count"), "_value"))
    return counts.groupBy(key).agg(
        F.sum(when(col("_column") == columns[0], col("count"))).alias("rows"),
        *(
            F.min(when(col("_column") == name, sort_key))["_value"].alias(name)
            for name in columns
        ),
    )


def summarise_integer_distribution(
    df: DataFrame, column: str, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with ``rows``, ``min``, ``p25``, ``median``, ``p75``, ``max`` and ``mean`` for ``column``.

    Intended for counts and durations in days. Quartiles are exact and interpolated. They are computed from a
    histogram, which stays small: durations are bounded by the date range, and counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values. ``conditions`` maps extra output columns to predicates counted in the same pass.
    """
    conditions = conditions or {}
    histogram = df.groupBy(column).agg(
        count(column).alias("rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    quartiles = percentile(column, [0.25, 0.5, 0.75], col("rows"))
    return histogram.agg(
        zeroifnull(F.sum("rows")).alias("rows"),
        F.min(column).alias("min"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["p25", "median", "p75"])
        ),
        F.max(column).alias("max"),
        safe_divide(F.sum(col(column) * col("rows")), F.sum("rows")).alias("mean"),
        *(zeroifnull(F.sum(name)).alias(name) for name in conditions),
    )


def threshold_coverage(
    groups: DataFrame, size_col: str, weight_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``groups_kept``, ``group_share`` and ``weight_share`` for each minimum (``floor``) on ``size_col``."""

    def build_coverage_struct(threshold: int) -> Column:
        meets_threshold = col(size_col) >= threshold
        return struct(
            lit(threshold).cast("bigint").alias("floor"),
            count_if(meets_threshold).alias("groups_kept"),
            safe_divide(count_if(meets_threshold), count("*")).alias("group_share"),
            safe_divide(
                zeroifnull(F.sum(when(meets_threshold, col(weight_col)))),
                F.sum(weight_col),
            ).alias("weight_share"),
        )

    return aggregate_to_rows(groups, map(build_coverage_struct, thresholds))
