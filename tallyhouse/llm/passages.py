"""Find exact duplicate passages at any offset, within or across documents.

Shuffling a hash for every word would cost several times the size of the corpus. A first pass therefore shuffles only
minimisers (the ``landmarks`` column), about one per thirteen positions for 50-word n-grams. They are chosen by
winnowing, so equal n-grams always share one. Consecutive n-grams with the same minimiser form a segment, and only
segments that share a minimiser are compared: first by digest, which resolves the interior of a copied passage, and then
by individual n-gram (the ``runs`` column).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    length,
    lit,
    md5,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    to_list_array,
    apply_text_udf,
    row_key,
    stored,
    to_struct_array,
    normalise_text,
)
from tallyhouse.llm.words import (
    TokenisedTexts,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    split_on_whitespace,
)
from tallyhouse.operators.joins import filter_by_keys, lookup_join

_NGRAM_FIELDS = "hash: bigint, start: int, end: int"
_SEGMENT_FIELDS = f"landmark: bigint, digest: bigint, start: int, end: int, runs: array<struct<{_NGRAM_FIELDS}>>"


def find_duplicate_passages(documents: DataFrame, min_words: int) -> DataFrame:
    """Return spans (``row``, ``start``, ``end``) covering each n-gram of ``min_words`` words that also occurs earlier.

    N-grams are ordered by ``row``, which sorts by ``doc_id`` first, and then by start offset. The spans may overlap. An
    exact duplicate of an earlier text is covered in full, if it has at least ``min_words`` words.
    """
    documents = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    minimisers = apply_text_udf(
        partial(_compute_minimisers, min_words),
        "array<struct<hash: bigint, first_run: int, runs: int>>",
    )
    hashed = documents.select(
        row_key().alias("row"),
        unhex(md5("text")).alias("digest"),
        length(normalise_text()).alias("end"),
        minimisers.alias("landmarks"),
    )
    hashed = stored(hashed, "landmarks").filter(size("landmarks") > 0)
    hashed = lookup_join(
        hashed,
        hashed.groupBy("digest").agg(F.min("row.doc_id").alias("original")),
        "digest",
        "inner",
    )
    minimisers_if_original = when(
        col("row.doc_id") == col("original"), col("landmarks")
    )
    hashed = stored(
        hashed.select("row", "end", minimisers_if_original.alias("landmarks")), "marks"
    )
    duplicates = hashed.filter("landmarks IS NULL").select(
        "row", lit(0).alias("start"), "end"
    )

    exploded = hashed.select("row", inline("landmarks"))
    candidates = _filter_duplicate_hashes(
        exploded.withColumn("place", xxhash64("row", "first_run"))
    ).groupBy("row")
    candidates = candidates.agg(
        collect_set(struct("hash", "first_run", "runs")).alias("suspect")
    )
    candidates = stored(candidates, "suspects")
    source_docs = filter_by_keys(documents, candidates.select("row.doc_id"), ["doc_id"])
    joined = lookup_join(
        source_docs.select(row_key().alias("row"), "text"), candidates, "row", "inner"
    )
    segments = apply_text_udf(
        partial(_extract_segments, min_words),
        f"array<struct<{_SEGMENT_FIELDS}>>",
        "text",
        "suspect",
    )
    return duplicates.unionByName(
        _find_duplicate_spans(
            stored(joined.select("row", inline(segments)), "segments")
        )
    )


def _find_duplicate_spans(segments: DataFrame) -> DataFrame:
    """Return spans covering each n-gram in ``segments`` that also occurs earlier.

    A duplicate of its minimiser's first segment is covered in full, and that first segment represents it in later
    comparisons. No n-gram occurs twice in one segment, so individual n-grams are compared only where the segments of a
    minimiser differ.
    """
    location = struct("row.*", "start")
    segments = segments.withColumn("place", location)
    first_segments = segments.groupBy("landmark").agg(
        F.min(struct("place", "digest")).alias("first"),
        (F.min("digest") < F.max("digest")).alias("differ"),
    )
    is_duplicate = (col("digest") == col("first.digest")) & (
        col("place") > col("first.place")
    )
    segments = lookup_join(segments, first_segments, "landmark", "inner").filter(
        is_duplicate | col("differ")
    )
    segments = stored(
        segments.select(
            "row", "start", "end", when(~is_duplicate, col("runs")).alias("runs")
        ),
        "runs",
    )

    duplicate_segments = segments.filter("runs IS NULL").drop("runs")
    duplicate_ngrams = _filter_duplicate_hashes(
        segments.select("row", inline("runs")).withColumn("place", location)
    ).filter("place > first")
    return duplicate_segments.unionByName(
        duplicate_ngrams.select("row", "start", "end")
    )


def _filter_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``hash`` occurs at more than one ``place``, adding the smallest ``place`` as ``first``."""
    bounds = df.groupBy("hash").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return lookup_join(df, bounds.filter("first < last").drop("last"), "hash", "inner")


def _count_ngrams(words: TokenisedTexts, min_words: int) -> np.ndarray:
    return np.maximum(np.diff(words.offsets) - min_words + 1, 0)


def _compute_minimisers(min_words: int, texts: pa.Array) -> pa.Array:
    """Compute each n-gram's minimiser, the smallest hash of its half-length shingles, and run-length encode them."""
    words = split_on_whitespace(texts)
    shingle_words = (min_words + 1) // 2
    shingles = words.shingles(shingle_words)
    counts = _count_ngrams(words, min_words)
    window = min_words - shingle_words + 1
    minima = sliding_window_view(
        np.pad(shingles.hashes, (0, window)), len(shingles.hashes)
    )[:window].min(axis=0)
    first_shingle = concat_ranges(shingles.offsets[:-1], counts)
    ngram_idx = concat_ranges(np.zeros_like(counts), counts)
    hashes = minima[first_shingle]
    # Start a new segment when an equal minimiser replaces the one leaving the window, so periodic text is detected.
    is_start = (
        (ngram_idx == 0)
        | (hashes != np.roll(hashes, 1))
        | (hashes == shingles.hashes[first_shingle - 1])
    )
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    minimisers = to_struct_array(
        hash=hashes[is_start].view(np.int64),
        first_run=ngram_idx[is_start].astype(np.int32),
        runs=lengths.astype(np.int32),
    )
    return to_list_array(
        counts_to_offsets(is_start)[counts_to_offsets(counts)], minimisers
    )


def _extract_segments(min_words: int, texts: pa.Array, suspect: pa.Array) -> pa.Array:
    """Return the minimiser, digest and span of each candidate segment, with the hash and span of each n-gram in it."""
    words = split_on_whitespace(texts)
    candidates = suspect.flatten()
    offsets = counts_to_offsets(suspect.value_lengths().to_numpy())
    lengths = candidates.field("runs").to_numpy()
    text_idx = np.repeat(offsets_to_segment_ids(offsets), lengths)
    boundaries = counts_to_offsets(lengths)
    ngram_idx = concat_ranges(candidates.field("first_run").to_numpy(), lengths)
    ngrams = words.shingles(min_words)
    first_word = words.offsets[text_idx] + ngram_idx
    hashes = ngrams.hashes[ngrams.offsets[text_idx] + ngram_idx]
    starts = words.code_points(words.starts[first_word])
    ends = words.code_points(words.ends[first_word + min_words - 1])
    positional_hashes = mix64(
        hashes + concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    )
    segments = to_struct_array(
        landmark=candidates.field("hash"),
        digest=segment_sums(positional_hashes, boundaries).view(np.int64),
        start=starts[boundaries[:-1]],
        end=ends[boundaries[1:] - 1],
        runs=to_list_array(
            boundaries,
            to_struct_array(hash=hashes.view(np.int64), start=starts, end=ends),
        ),
    )
    return to_list_array(offsets, segments)
