"""Skew-resistant joins and other helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import estimated_bytes
from tallyhouse.sources.scratch import checkpoint

# Minimum row count for a hot key. One task can easily handle fewer rows, whatever their share of the table.
HOT_KEY_ROWS = 100_000

# Below this table size, a shuffle is cheaper than checking whether it can be avoided.
CHEAP_SHUFFLE_BYTES = 128 * 2**20

# Memory limit for a broadcast key set, and the estimated overhead per key on top of its string length.
MAX_BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_KEY = 64

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4
_HOT_KEYS_METADATA_KEY = "hot_keys"


def mark_hot_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Detect hot keys in ``columns``, including null, and record them in column metadata for :func:`lookup_join`.

    A key is hot if it alone would fill an average-sized shuffle partition, so there cannot be more hot keys than
    partitions. Detection uses a uniform sample of the whole table, which affects how a join executes but never its
    result. The metadata propagates through projections, aggregations and joins, so call this where the table is read,
    when detection only has to scan the key columns.
    """
    row_count = df.count()
    hot_threshold = max(
        HOT_KEY_ROWS, row_count / get_shuffle_partitions(df.sparkSession)
    )
    if row_count < hot_threshold:
        return df
    sample = df.select(*columns).sample(
        min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold), seed=0
    )
    hashes = sample.select(*(xxhash64(name).alias(name) for name in columns)).unpivot(
        [], None, "column", "hash"
    )
    hot_keys = (
        hashes.groupBy("column", "hash")
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
        .collect()
    )
    for name in {row.column for row in hot_keys}:
        df = df.withMetadata(
            name,
            {
                _HOT_KEYS_METADATA_KEY: sorted(
                    row.hash for row in hot_keys if row.column == name
                )
            },
        )
    return df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with one row per key. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    No broadcast is forced: Spark broadcasts ``lookup`` if its measured size allows. Otherwise, skew is handled in two
    ways, both of which preserve predicate pushdown on the join key to both sides.

    Keys recorded by :func:`mark_hot_keys` are salted. Their fact rows are distributed by a hash of the ``salt_by``
    columns (all columns by default), and their ``lookup`` row is replicated once per salt.

    Any other skewed partition, such as one of identical rows, is split by adaptive query execution (AQE). This requires
    both sides to come directly from a shuffle, which Spark would skip for a table just grouped by the join key. To
    force that shuffle, unmarked keys are also joined on a salt, which is always zero.
    """
    keys = [on] if isinstance(on, str) else list(on)
    first_key = facts.schema[keys[0]]
    fact_salt = lookup_salt = xxhash64(first_key.name) % 1
    if hot_keys := first_key.metadata.get(_HOT_KEYS_METADATA_KEY):
        is_hot = xxhash64(
            col(first_key.name).try_cast(first_key.dataType.simpleString())
        ).isin(hot_keys)
        salts_per_hot_key = _SALTS_PER_PARTITION * get_shuffle_partitions(
            facts.sparkSession
        )
        num_salts = when(is_hot, salts_per_hot_key).otherwise(1).cast("bigint")
        fact_salt = pmod(xxhash64(*(salt_by or facts.columns)), num_salts)
        lookup_salt = explode(sequence(lit(0), num_salts - 1))
    joined = facts.withColumn("_salt", fact_salt).join(
        lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def filter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the ``rows`` whose key is in ``filter_keys``, or those whose key is not if ``how="anti"``.

    Intended for a large table and a typically small key set, such as daily changes. Spark would start shuffling the
    table before knowing the size of the key set, so the keys are measured first and broadcast if they fit, in which
    case the table is scanned without a shuffle.
    """
    keys = filter_keys.select(*on).distinct()
    if estimated_bytes(rows) > CHEAP_SHUFFLE_BYTES:
        keys = checkpoint(keys)
        key_bytes = octet_length(concat_ws("", *on)) + _BYTES_PER_KEY
        if keys.agg(zeroifnull(F.sum(key_bytes))).first()[0] <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(keys), list(on), how)
    return lookup_join(rows, keys, on, how)


def prepend_literals(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns, used to identify the inputs of a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
