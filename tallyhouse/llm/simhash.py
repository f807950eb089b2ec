"""128-bit SimHash fingerprints and near-duplicate search, using only built-in Spark functions."""

import struct
from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.corpus import stored, normalise_text
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.reuse import with_columns_no_pushdown

BITS = 128
_HALVES = "high", "low"

# Frequent words are short, so length is a proxy for rarity and fingerprints need no corpus statistics.
_MAX_WEIGHT = 12

# Mask for bits 0 and 32, so that one 64-bit sum accumulates the weights for two fingerprint bits.
_TWO_BITS = 1 << 32 | 1

# Number of block tables searched per pass, which bounds the disk space used by shuffle files.
_TABLES_PER_PASS = 32


class HammingSearch(NamedTuple):
    """Settings for finding all fingerprints within ``radius`` bits using permuted block tables (Manku et al., 2007).

    The bits are split into ``radius + key_blocks`` blocks, so a pair within the radius matches on at least
    ``key_blocks`` of them. Each combination of that many blocks is the key of one table. The default radius covers most
    near-duplicates, but not all. It gives 91 tables with 18-bit keys; increase ``key_blocks`` beyond a few million
    documents. Skewed buckets are split into parts of about ``part_rows`` rows, which are searched by different tasks.
    """

    radius: int = 12
    key_blocks: int = 2
    part_rows: int = 200


def compute_fingerprints(
    documents: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a ``fingerprint`` of 32 hexadecimal digits for each document.

    Each distinct lower-cased word is weighted by its length, capped at twelve. A fingerprint bit is set if the words
    whose hash has that bit set account for more than half the total weight. Ties give 0, and a text without words has
    an all-zero fingerprint. Rows are deduplicated on ``keep_cols`` and text. Weights are aggregated map-side, so only
    one row of sums per document is shuffled.
    """
    keys = [f"key_{i}" for i in range(len(keep_cols))]
    words = array_distinct(split(lower(normalise_text()), r"[\s\p{Punct}]+"))
    weighted_terms = (
        documents.select(*keep_cols, xxhash64("text"), words)
        .toDF(*keys, "text_hash", "words")
        .withColumn("term", explode_outer("words"))
        .withColumns(
            {
                "weight": least(length("term"), lit(_MAX_WEIGHT)),
                "high": xxhash64("term"),
            }
        )
        .withColumn("low", xxhash64("high"))
    )
    bit_aggs = [
        expr(
            f"sum((shiftrightunsigned({half}, {bit}) & {_TWO_BITS}) * weight) AS {half}_{bit}"
        )
        for half in _HALVES
        for bit in range(32)
    ]
    weight_sums = weighted_terms.groupBy(*keys, "text_hash").agg(
        F.sum("weight").alias("total"), *bit_aggs
    )

    def build_hex_digits(half: str, shift: int) -> Column:
        bit_weights = (
            f"(shiftright({half}_{bit}, {shift}) & {2**32 - 1})" for bit in range(32)
        )
        bit_exprs = (
            f"IF(2 * {weight} > total, {1 << bit}L, 0)"
            for bit, weight in enumerate(bit_weights)
        )
        return lpad(lower(F.hex(expr(" | ".join(bit_exprs)))), 8, "0")

    fingerprint = concat(
        *(build_hex_digits(half, shift) for half in _HALVES for shift in (32, 0))
    )
    return weight_sums.select(*keys, fingerprint).toDF(*keep_cols, "fingerprint")


def hamming_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, and about 0.5 for unrelated ones."""
    return 1 - _hamming_distance(_hex_to_halves(a), _hex_to_halves(b)) / BITS


def find_similar_pairs(
    fingerprinted: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return every pair ``a < b`` of distinct ``fingerprint`` values within the radius, with its ``distance``.

    The output grows quadratically with the size of a near-duplicate cluster. Use :func:`with_neighbours` if only counts
    are needed.
    """
    passes = _find_neighbours(_group_by_fingerprint(fingerprinted), search)
    pairs = union_all(
        stored(neighbours.select("own", explode("close").alias("other")), "pairs")
        for neighbours in passes
    )
    query, neighbour = col("own"), col("other")
    hex_pairs = pairs.select(
        _halves_to_hex(query).alias("a"),
        _halves_to_hex(neighbour).alias("b"),
        _hamming_distance(query, neighbour).alias("distance"),
    )
    return hex_pairs.filter("a < b")


def with_neighbours(
    fingerprinted: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Add ``n_near``, the number of other rows within the radius, and ``first_near_id``, the smallest id within it.

    ``first_near_id`` may be the row's own id. Identical fingerprints are counted rather than compared, and pairs are
    never exploded into rows. The input needs ``doc_id`` and ``fingerprint``, and is read twice. Both added columns are
    null for a null fingerprint.
    """
    groups = _group_by_fingerprint(fingerprinted)
    neighbour_count = aggregate(
        "close.rows", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    aggs = F.sum("rows").alias("rows"), F.min("first").alias("first")
    count_cols = (
        "own.high",
        "own.low",
        neighbour_count.alias("rows"),
        array_min("close.first").alias("first"),
    )
    passes = (
        neighbours.select(*count_cols).groupBy(*_HALVES).agg(*aggs)
        for neighbours in _find_neighbours(groups, search)
    )
    partial_counts = union_all(
        stored(pass_counts.filter("rows > 0"), "neighbours") for pass_counts in passes
    )
    totals = groups.union(partial_counts).groupBy(*_HALVES).agg(*aggs)
    totals = totals.select(
        _halves_to_hex(F.struct("high", "low")), col("rows") - 1, "first"
    )
    base_df = fingerprinted.drop("n_near", "first_near_id")
    joined = lookup_join(
        base_df, totals.toDF("fingerprint", "n_near", "first_near_id"), "fingerprint"
    )
    return joined.select(base_df["*"], "n_near", "first_near_id")


def _group_by_fingerprint(fingerprinted: DataFrame) -> DataFrame:
    """Return each distinct fingerprint as ``high`` and ``low``, with its count (``rows``) and min id (``first``)."""
    grouped = fingerprinted.filter(col("fingerprint").isNotNull()).groupBy(
        _hex_to_halves("fingerprint").alias("bits")
    )
    groups = grouped.agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"))
    return stored(groups.select("bits.*", "rows", "first"), "fingerprints")


def _find_neighbours(groups: DataFrame, search: HammingSearch) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, pairing fingerprint groups (``own``) with arrays of their neighbours (``close``).

    A group may have several rows, but each of its neighbours appears in exactly one of them.
    """
    block_count = search.radius + search.key_blocks
    boundaries = [BITS * i // block_count for i in range(block_count + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    tables = [
        F.struct(
            _halves_literal(sum(block_masks[block] for block in key_block_ids)).alias(
                "mask"
            ),
            lit(
                sum(
                    1 << block
                    for block in set(range(key_block_ids[-1])) - set(key_block_ids)
                )
            )
            .cast("bigint")
            .alias("skipped"),
        )
        for key_block_ids in combinations(range(block_count), search.key_blocks)
    ]
    query = col("own")

    def is_new_neighbour(candidate: Column) -> Column:
        # Avoid duplicates: a pair that also matches on a block this table skips is emitted by an earlier table.
        block_matches = (
            _apply_mask(query, mask) == _apply_mask(candidate, mask)
            for mask in map(_halves_literal, block_masks)
        )
        match_flags = (
            when(is_match, 1 << block).otherwise(0)
            for block, is_match in enumerate(block_matches)
        )
        return _hamming_distance(query, candidate).between(1, search.radius) & (
            sum(match_flags).bitwiseAND(col("skipped")) == 0
        )

    for start in range(0, len(tables), _TABLES_PER_PASS):
        entries = groups.select(
            F.struct("*").alias("own"), inline(array(tables[start:][:_TABLES_PER_PASS]))
        )
        entries = entries.select(
            "own",
            "skipped",
            xxhash64("mask", _apply_mask(query, col("mask"))).alias("key"),
        )
        candidates = _with_bucket_members(entries, search.part_rows)
        yield with_columns_no_pushdown(
            candidates, close=F.filter("members", is_new_neighbour)
        ).select("own", "close")


def _with_bucket_members(entries: DataFrame, part_rows: int) -> DataFrame:
    """Pair each entry with the ``members`` of each part of its bucket.

    Skewed buckets are salted into parts, and each pair of parts is aggregated separately as one tile.
    """
    skewed_keys = entries.groupBy("key").count().filter(col("count") > part_rows)
    skewed_keys = stored(
        skewed_keys.select("key", ceil(col("count") / part_rows).alias("parts")),
        "crowded-buckets",
    )
    num_parts = coalesce("parts", lit(1))
    salted = lookup_join(entries, skewed_keys, "key").withColumn(
        "part", pmod(xxhash64("own"), num_parts)
    )
    salted = salted.withColumn("facing", explode(sequence(lit(0), num_parts - 1)))
    salted = salted.withColumn(
        "pair", least("part", "facing") * num_parts + greatest("part", "facing")
    )
    # Repartition first: map-side aggregation would not shrink the shuffle and would add a sort.
    tiles = salted.repartition("key", "pair").groupBy("key", "pair", "skipped")
    tiles = tiles.agg(
        collect_list(F.struct("own", "part", "facing")).alias("tile")
    ).filter(size("tile") > 1)
    members = F.filter("tile", lambda entry: entry["part"] == col("facing"))["own"]
    return tiles.select("skipped", "tile", inline("tile")).select(
        "own", "skipped", members.alias("members")
    )


def _hex_to_halves(fingerprint: ColumnOrName) -> Column:
    high, low = (
        conv(substring(fingerprint, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    )
    return F.struct(high.alias("high"), low.alias("low"))


def _halves_to_hex(halves: Column) -> Column:
    return lower(concat(*(lpad(F.hex(halves[half]), 16, "0") for half in _HALVES)))


def _halves_literal(bits: int) -> Column:
    high, low = struct.unpack(">qq", bits.to_bytes(16))
    return expr(f"struct({high}L AS high, {low}L AS low)")


def _apply_mask(halves: Column, mask: Column) -> Column:
    return F.struct(
        *(halves[half].bitwiseAND(mask[half]).alias(half) for half in _HALVES)
    )


def _hamming_distance(a: Column, b: Column) -> Column:
    return sum(bit_count(a[half].bitwiseXOR(b[half])) for half in _HALVES)
