"""Avoid recomputation within a query, lazily and without caching.

Both helpers use a single-row generator as an optimiser barrier that blocks predicate pushdown and column pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def reuse_shuffles(df: DataFrame) -> DataFrame:
    """Return the same data as ``df``, with its shuffles run only once across all query branches that read it.

    Spark reuses a shuffle only between identical subplans, and per-branch optimisation normally makes them differ.
    Select the required columns first, because every remaining column is computed.
    """
    rows = df.select(inline(array(struct("*"))))
    return rows.select(
        *(
            col(field.name).alias(field.name, metadata=field.metadata)
            for field in df.schema
        )
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns while preventing Spark from inlining their expressions into downstream filters."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
