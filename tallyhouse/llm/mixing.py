"""Interleave sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is a stream of fixed-size blocks of documents. With a share ``w`` of the mix, its block ``j`` is released at
slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline. All deadlines are met, so after any number of slots every source deviates from its share by less than
one block.

With integer weights the schedule is periodic, and the period is their sum. Only one period is computed sequentially,
and its size does not depend on the corpus. Each document's slot is then derived arithmetically.

Sources of equal weight can share a stream and take its blocks round-robin, which also keeps each of them within one
block of its share. This lets any number of small sources fit into one period.
"""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import create_literal_df, get_shuffle_partitions

# Maximum period (the sum of the weights). It bounds the size of the broadcast schedule.
MAX_PERIOD = 1_000_000

_SLICES_PER_PARTITION = 16

# A weight of at least this many parts has a rounding error of at most 5%.
_MIN_PARTS = 10


class SourceSizeKey(NamedTuple):
    """Weight key for the unnamed sources with exactly this many documents, which split its weight equally."""

    documents: int


WeightKey = str | SourceSizeKey | None


def pfair_period(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source's blocks in one period of ``sum(weights)`` slots."""
    period = sum(weights)
    slots = [[] for _ in weights]
    unreleased = [(0, source) for source in range(len(weights))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5, parts: int = 10_000
) -> dict[WeightKey, int]:
    """Return weights summing to about ``parts``, proportional to each source's document count raised to ``exponent``.

    An exponent below 1 upweights small sources. Documents with a null source count as one source, ``None``. Sources
    with less than ``1 / parts`` of the documents are grouped by :class:`SourceSizeKey` with their weights summed;
    ``n`` documents allow fewer than ``sqrt(2 * n)`` distinct sizes. If any weight would be below ten, all are scaled up
    as far as ``MAX_PERIOD`` allows.
    """
    is_small = (col("count") * parts < documents.count()) & col("source").isNotNull()
    keys = (
        when(~is_small, col("source")).alias("name"),
        is_small.alias("is_small"),
        col("count").alias("size"),
    )
    groups = _count_by_source(documents).groupBy(*keys).count().collect()
    weights = {
        SourceSizeKey(size) if small else name: count * size**exponent
        for name, small, size, count in groups
    }
    total = math.fsum(weights.values())
    parts = max(
        parts,
        min(
            _MIN_PARTS * total / min(weights.values(), default=1),
            MAX_PERIOD - len(weights),
        ),
    )
    return {
        key: max(1, round(parts * weight / total)) for key, weight in weights.items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Mapping[WeightKey, int],
    block_size: int = 8,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave ``documents`` by source, adding each row's ``position``, ``slot`` and ``epoch`` in the mixed stream.

    ``weights`` gives each ``source`` an integer weight, by name or by :class:`SourceSizeKey`. The key ``None`` treats
    all other sources, including null, as one; without it they are excluded, as is a source of weight 0. The share of a
    source without documents is redistributed to the others.

    A source is read in an order shuffled by ``seed``, and starts its next ``epoch`` when exhausted. The stream has
    ``total_blocks`` slots of ``block_size`` documents, or by default just enough for every document to appear once.
    Positions are contiguous from 0. Text content is ignored, duplicate rows each get their own position, and the three
    new columns overwrite any of the same name.
    """
    if block_size < 1 or any(weight < 0 or weight % 1 for weight in weights.values()):
        raise ValueError(
            "The block size must be positive, and weights must be whole numbers of at least 0."
        )
    if sum(weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"The weights may add up to {MAX_PERIOD:,} at most; round them."
        )

    spark = documents.sparkSession
    keys = sorted(
        weights, key=lambda key: (key is None, isinstance(key, SourceSizeKey), key)
    )
    df = _with_streams(documents, keys, seed)
    counts = dict(df.groupBy("stream").count().collect())
    streams = [
        stream for stream, key in enumerate(keys) if weights[key] and stream in counts
    ]
    slots = dict(
        zip(streams, pfair_period([int(weights[keys[stream]]) for stream in streams]))
    )
    period = sum(map(len, slots.values()))
    sizes = counts | {
        stream: key.documents
        for stream, key in enumerate(keys)
        if isinstance(key, SourceSizeKey)
    }
    num_members = {stream: counts[stream] // sizes[stream] for stream in streams}

    def get_slot(stream: int, block: int) -> int:
        periods, turn = divmod(block, len(slots[stream]))
        return periods * period + slots[stream][turn]

    def count_blocks(stream: int) -> int:
        periods, remainder = divmod(total_blocks, period)
        return periods * len(slots[stream]) + bisect_left(slots[stream], remainder)

    if total_blocks is None:
        min_blocks = {
            stream: num_members[stream] * -(-sizes[stream] // block_size)
            for stream in streams
        }
        total_blocks = max(
            (get_slot(stream, min_blocks[stream] - 1) + 1 for stream in streams),
            default=0,
        )
    plan = [
        (
            stream,
            sizes[stream],
            num_members[stream],
            count_blocks(stream),
            len(slots[stream]),
        )
        for stream in streams
    ]
    plan = create_literal_df(
        spark,
        plan,
        "stream int, size bigint, members bigint, blocks bigint, weight bigint",
    )
    schedule = [
        (stream, turn, slot)
        for stream in streams
        for turn, slot in enumerate(slots[stream])
    ]
    schedule = create_literal_df(
        spark, schedule, "stream int, turn bigint, slot_in_period bigint"
    )

    ranked = _with_shuffled_ranks(
        df.join(broadcast(plan), "stream"),
        "document.doc_id",
        sum(counts.values()),
        seed,
    )
    ranked = ranked.withColumn(
        "wanted", expr("(blocks - member + members - 1) div members") * block_size
    )
    sampled = ranked.filter("rank < wanted").withColumn(
        "draw", expr("explode(sequence(rank, wanted - 1, size))")
    )
    blocks = sampled.withColumn(
        "block", expr(f"(draw div {block_size}) * members + member")
    )
    blocks = blocks.withColumn("turn", expr("block % weight"))
    slot = expr("block div weight") * period + col("slot_in_period")
    document = (
        col("document")
        .withField("position", slot * block_size + col("draw") % block_size)
        .withField("slot", slot)
        .withField("epoch", expr("draw div size"))
    )
    return (
        blocks.join(broadcast(schedule), ["stream", "turn"])
        .select(document.alias("document"))
        .select("document.*")
    )


def _count_by_source(documents: DataFrame) -> DataFrame:
    return documents.groupBy(col("source").cast("string").alias("source")).count()


def _with_streams(
    documents: DataFrame, keys: Sequence[WeightKey], seed: int
) -> DataFrame:
    """Wrap each row in a ``document`` struct, with its ``stream`` (index in ``keys``) and ``member`` (source rank)."""
    spark = documents.sparkSession
    by_name = [(key, stream) for stream, key in enumerate(keys) if isinstance(key, str)]
    by_name = create_literal_df(spark, by_name, "source string, stream int")
    default_stream = lit(keys.index(None) if None in keys else None)
    df = documents.select(
        struct("*").alias("document"), col("source").cast("string").alias("source")
    )
    df = df.join(broadcast(by_name), "source", "left")
    by_size = [
        (key.documents, stream)
        for stream, key in enumerate(keys)
        if isinstance(key, SourceSizeKey)
    ]
    if not by_size:
        return df.select(
            "document",
            coalesce("stream", default_stream).alias("stream"),
            lit(0).alias("member"),
        )

    unnamed = (
        _count_by_source(documents)
        .dropna(subset="source")
        .join(broadcast(by_name), "source", "anti")
    )
    pooled_sources = unnamed.join(
        broadcast(create_literal_df(spark, by_size, "count bigint, stream int")),
        "count",
    )
    df = lookup_join(
        df,
        _rank_stream_sources(pooled_sources, seed).toDF("source", "shared", "member"),
        "source",
    )
    stream = coalesce("stream", "shared", default_stream)
    return df.select(
        "document", stream.alias("stream"), zeroifnull("member").alias("member")
    )


def _rank_stream_sources(sources: DataFrame, seed: int) -> DataFrame:
    """Return each ``source`` with its ``stream`` and its ``rank`` among that stream's sources."""
    sources = stored(sources.select("source", "stream"), "sources")
    counts = dict(sources.groupBy("stream").count().collect())
    sizes = create_literal_df(
        sources.sparkSession, counts.items(), "stream int, size bigint"
    )
    sources = sources.join(broadcast(sizes), "stream").withColumns(
        {"member": lit(0), "members": lit(1)}
    )
    ranked = _with_shuffled_ranks(sources, "source", sum(counts.values()), seed)
    return stored(ranked.select("source", "stream", "rank"), "members")


def _with_shuffled_ranks(
    df: DataFrame, key_col: str, total_rows: int, seed: int
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its ``stream`` and ``member``, ordered by a hash of ``key_col``.

    Hashes are uniform, so equal hash ranges partition even a dominant stream into equal slices. The number of slices is
    at most a fixed number per shuffle partition plus one per stream, which bounds the size of the offsets table.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_hash = shiftrightunsigned(xxhash64(key_col, lit(seed)), 11)
    # A shared stream is already partitioned by member.
    stream_slices = when(col("members") > 1, 1).otherwise(
        ceil(col("size") / max(total_rows, 1) * num_slices)
    )
    df = df.withColumns(
        {"lot": key_hash, "slice": floor(key_hash / 2**53 * stream_slices)}
    )

    offsets, running_counts = [], Counter()
    for stream, slice_id, count in sorted(
        df.groupBy("stream", "slice").count().collect()
    ):
        offsets.append((stream, slice_id, running_counts[stream]))
        running_counts[stream] += count
    offsets = create_literal_df(
        df.sparkSession, offsets, "stream int, slice bigint, before bigint"
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("stream", "member", "slice").orderBy("lot", key_col)
    )
    ranked = df.withColumn("in_slice", rank_in_slice).join(
        broadcast(offsets), ["stream", "slice"]
    )
    return ranked.withColumn("rank", col("before") + col("in_slice") - 1)
