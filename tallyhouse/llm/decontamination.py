"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item in a long document has near-zero Jaccard similarity, so plain MinHash misses it. Instead, items are
partitioned by size, and documents are split into windows sized to match each partition. If a document contains a
fraction ``t`` of an item with ``q`` shingles, then for a single hash function the item's MinHash equals that of some
window of ``w`` shingles with probability at least ``t * q / (q + w)``, regardless of document length or shingle
positions. This bound determines the number of hash functions. Every candidate is verified against the full sets.

Items shorter than one shingle are matched exactly against the document's word n-grams of the same length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import apply_text_udf, row_key, stored, normalise_text
from tallyhouse.llm.minhash import permute_hashes, trials_needed
from tallyhouse.llm.words import (
    Sets,
    TokenisedTexts,
    offsets_to_segment_ids,
    concat_ranges,
    split_terms,
)
from tallyhouse.operators.joins import lookup_join, union_all

# Size limit for the benchmark text in one index. Larger benchmarks are split into blocks, with one scan per block.
INDEX_BYTES = 8 * 2**20

# A partition's window size as a multiple of its minimum item size.
_WINDOW_FACTOR = 2
_FILTER_BITS = 22
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


class ContainmentIndex:
    """An in-memory index of shingle sets and MinHash signatures for a bounded number of benchmark items."""

    def __init__(
        self, items: pa.Table, shingle_words: int, percent: int, max_miss: float
    ):
        self.shingle_words = shingle_words
        self.percent = percent
        self.item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        lengths = np.diff(split_terms(texts).offsets)

        # For items shorter than one shingle, map word count to sorted hashes and their item indices.
        self.short = {}
        for length in np.unique(
            lengths[(lengths > 0) & (lengths < shingle_words)]
        ).tolist():
            item_indices = np.flatnonzero(lengths == length)
            hashes = split_terms(texts.take(item_indices)).shingles(length).hashes
            self.short[length] = np.sort(hashes), item_indices[np.argsort(hashes)]

        self.sets = (
            split_terms(pc.if_else(lengths >= shingle_words, texts, ""))
            .shingles(shingle_words)
            .distinct()
        )
        non_empty = np.flatnonzero(self.sets.sizes)
        self.windows = np.zeros(len(items), dtype=np.int64)
        self.windows[non_empty] = _WINDOW_FACTOR << np.log2(
            self.sets.sizes[non_empty]
        ).astype(np.int64)

        # One table per hash function holds the sorted MinHash values and their item indices. A prefilter on the low
        # bits rejects most document windows before the table lookup.
        self.tables = []
        self.low_bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
        for permuted in permute_hashes(
            self.sets.hashes,
            trials_needed(percent / 100 / (1 + _WINDOW_FACTOR), max_miss),
        ):
            minhashes = np.minimum.reduceat(permuted, self.sets.offsets[non_empty])
            order = np.argsort(minhashes)
            self.tables.append((minhashes[order], non_empty[order].astype(np.int32)))
            self.low_bits[_low_bits(minhashes)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the id and containment of items with at least ``percent`` of their shingles in it."""
        words = split_terms(texts)
        shingles = words.shingles(self.shingle_words)
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx in self._short_items(words):
            leaks[text_idx].append((self.item_ids[item_idx], 1.0))
        for text_idx, item_indices in self._candidates(shingles).items():
            text_hashes = np.unique(shingles.of(text_idx))
            for item_idx in item_indices:
                item_hashes = self.sets.of(item_idx)
                overlap = np.count_nonzero(
                    text_hashes.take(
                        np.searchsorted(text_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if 100 * overlap >= self.percent * len(item_hashes):
                    leaks[text_idx].append(
                        (self.item_ids[item_idx], overlap / len(item_hashes))
                    )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _short_items(self, words: TokenisedTexts) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs for exact matches of items shorter than one shingle."""
        for length, (hashes, item_indices) in self.short.items():
            ngrams = words.shingles(length).distinct()
            left, right = (
                np.searchsorted(hashes, ngrams.hashes, side)
                for side in ("left", "right")
            )
            yield from zip(
                np.repeat(offsets_to_segment_ids(ngrams.offsets), right - left),
                item_indices[concat_ranges(left, right - left)],
            )

    def _candidates(self, shingles: Sets) -> dict[int, set[int]]:
        """Map each text index to the items that share a MinHash value with a window of their partition's size."""
        starts_by_size = {}
        for window_size in np.unique(self.windows[self.windows > 0]):
            counts = -(-shingles.sizes // window_size)
            starts_by_size[window_size] = np.repeat(
                shingles.offsets[:-1], counts
            ) + window_size * concat_ranges(np.zeros_like(counts), counts)

        candidates = defaultdict(set)
        for (item_minhashes, item_indices), permuted in zip(
            self.tables, permute_hashes(shingles.hashes, len(self.tables))
        ):
            for window_size, window_starts in starts_by_size.items():
                minhashes = np.minimum.reduceat(permuted, window_starts)
                prefiltered = np.flatnonzero(self.low_bits[_low_bits(minhashes)])
                left, right = (
                    np.searchsorted(item_minhashes, minhashes[prefiltered], side)
                    for side in ("left", "right")
                )
                for hit in np.flatnonzero(left < right):
                    matched = item_indices[left[hit] : right[hit]]
                    text_idx = (
                        np.searchsorted(
                            shingles.offsets, window_starts[prefiltered[hit]], "right"
                        )
                        - 1
                    )
                    candidates[text_idx].update(
                        matched[self.windows[matched] == window_size].tolist()
                    )
        return candidates


def _low_bits(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & ((1 << _FILTER_BITS) - 1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_miss: float = 1e-6,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row of ``documents`` as a ``document`` struct with its ``leaks`` (``item_id``, ``containment``).

    A benchmark item (``item_id``, ``text``) has leaked if the document contains at least ``percent`` of its distinct
    shingles, ignoring case and punctuation. The false negative probability is at most ``max_miss``. Items shorter than
    one shingle match wherever their words appear consecutively, and items with no words never match. Duplicate items
    are reported once, null ids are preserved, and each document row is evaluated independently.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), normalise_text().alias("text")
    ).distinct()
    # An item's MinHash signature uses about as much memory as the shingles of 256 bytes of text.
    estimated_bytes = items.agg(zeroifnull(F.sum(octet_length("text") + 256))).first()[
        0
    ]
    num_blocks = max(1, math.ceil(estimated_bytes / index_bytes))

    def search_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = ContainmentIndex(
            block_items.toArrow(), shingle_words, percent, max_miss
        )
        return apply_text_udf(
            index.search, "array<struct<item_id: bigint, containment: double>>"
        )

    result = documents.select(
        row_key().alias("row"),
        struct("*").alias("document"),
        search_block(0).alias("leaks"),
    )
    if num_blocks > 1:
        # Each additional scan materialises only its matches, so an executor holds one index at a time.
        keyed = documents.select(row_key().alias("row"), "text")
        scans = (
            keyed.select("row", explode(search_block(block)).alias("leak"))
            for block in range(1, num_blocks)
        )
        matches = union_all(stored(scan, "leaks") for scan in scans)
        result = lookup_join(
            result, matches.groupBy("row").agg(collect_set("leak").alias("more")), "row"
        )
        result = result.withColumn("leaks", concat("leaks", coalesce("more", array())))
    return result.select("document", sort_array("leaks").alias("leaks"))


def is_contaminated() -> Column:
    """Return whether a row from :func:`find_leaks` contains any benchmark item."""
    return size("leaks") > 0


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` detects a benchmark item, preserving all columns."""
    return (
        find_leaks(documents, benchmark, **kwargs)
        .filter(~is_contaminated())
        .select("document.*")
    )
