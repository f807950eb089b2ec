"""Remove duplicate spans from documents: near-duplicate paragraphs by MinHash LSH, then exact duplicate passages."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.corpus import (
    to_list_array,
    apply_text_udf,
    row_key,
    stored,
    to_struct_array,
)
from tallyhouse.llm.linking import assign_cluster_representatives, span_location
from tallyhouse.llm.minhash import SKETCH_FIELDS, LshBanding
from tallyhouse.llm.passages import find_duplicate_passages
from tallyhouse.llm.spans import replace_spans
from tallyhouse.llm.words import (
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_on_whitespace,
)
from tallyhouse.operators.joins import lookup_join

# Narrow bands give high recall with few buckets: 14 bands find 99.9% of the pairs exactly at the threshold.
PARAGRAPH_BANDING = LshBanding(shingle_words=5, percent=80, rows=4, max_miss=1e-3)


def find_duplicate_paragraphs(
    documents: DataFrame, min_words: int = 50, banding: LshBanding = PARAGRAPH_BANDING
) -> DataFrame:
    """Return ``row``, ``start``, ``end`` and ``kept_doc_id`` for every paragraph except the first of its cluster.

    A paragraph is a line of at least ``min_words`` words, or a maximal sequence of shorter lines, so every word belongs
    to exactly one. ``is_long`` flags paragraphs with at least that many words in total. Clusters are the connected
    components of the pairs whose exact Jaccard similarity meets the threshold, within or across documents. The first
    paragraph is the one with the smallest ``doc_id`` and then the smallest offset.
    """
    return_type = (
        f"array<struct<start: int, end: int, is_long: boolean, {SKETCH_FIELDS}>>"
    )
    sketches = apply_text_udf(
        partial(_sketch_paragraphs, min_words, banding), return_type
    )
    spans = documents.select(row_key().alias("row"), "text").select(
        "row", inline(sketches)
    )
    spans = stored(
        spans.select(
            span_location(spans.start, spans.end),
            "is_long",
            "size",
            "digest",
            "signature",
        ),
        "paragraphs",
    )
    duplicates = assign_cluster_representatives(spans, documents, banding).filter(
        "place != first"
    )
    return duplicates.select(
        "place.*", "is_long", col("first.row.doc_id").alias("kept_doc_id")
    )


def remove_duplicate_spans(
    documents: DataFrame, min_words: int = 50, banding: LshBanding = PARAGRAPH_BANDING
) -> DataFrame:
    """Return one row per document: ``doc_id``, the remaining ``text``, the ``removed`` spans and ``removed_chars``.

    Near-duplicate paragraphs are found first. A passage pasted into unrelated paragraphs does not make them similar, so
    an exact pass adds every n-gram of ``min_words`` words that occurs earlier in the document or under a smaller id.

    Only spans of at least ``min_words`` words are removed, so a shorter duplicate, such as a header or a licence line,
    is kept unless adjacent to a long one. Null and empty texts are unchanged, as are documents without an id. Rows with
    the same id and text count as one document and get identical results.
    """
    paragraphs = stored(
        find_duplicate_paragraphs(documents, min_words, banding), "repeated-paragraphs"
    )
    passages = find_duplicate_passages(documents, min_words).withColumn(
        "is_long", lit(True)
    )
    removals = stored(
        _merge_spans(
            _drop_isolated_short_spans(
                paragraphs.drop("kept_doc_id").unionByName(passages)
            )
        ),
        "removals",
    )

    removed = coalesce("removed", array())
    edits = transform("removed", lambda span: span.withField("replacement", lit("")))
    return lookup_join(
        documents.select(row_key().alias("row"), "text"), removals, "row"
    ).select(
        "row.doc_id",
        replace_spans("text", edits).alias("text"),
        removed.alias("removed"),
        _total_length(removed).alias("removed_chars"),
    )


def _sketch_paragraphs(
    min_words: int, banding: LshBanding, texts: pa.Array
) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    char_offsets = counts_to_offsets(lengths + 1)
    starts = (
        char_offsets[:-1] - char_offsets[offsets[offsets_to_segment_ids(offsets)]]
    ).astype(np.int32)
    ends = (starts + lengths).astype(np.int32)
    word_counts = np.diff(split_on_whitespace(lines).offsets)
    is_start = (
        (starts == 0)
        | (word_counts >= min_words)
        | np.roll(word_counts >= min_words, 1)
    )
    boundaries = np.append(np.flatnonzero(is_start), len(lines))
    paragraphs = pc.binary_join(
        to_list_array(boundaries, lines), pa.scalar("\n", lines.type)
    )
    sizes = segment_sums(word_counts, boundaries)
    spans = {
        "start": starts[boundaries[:-1]],
        "end": ends[boundaries[1:] - 1],
        "is_long": sizes >= min_words,
    }
    sketches = to_struct_array(**spans, **banding.sketch(paragraphs))
    return to_list_array(
        counts_to_offsets(sizes > 0)[counts_to_offsets(is_start)[offsets]],
        sketches.filter(sizes > 0),
    )


def _drop_isolated_short_spans(spans: DataFrame) -> DataFrame:
    """Keep long spans, and short spans at most a line break away from one. Short paragraphs are never adjacent."""
    forward_window, backward_window = (
        Window.partitionBy("row")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
        for order in (("start", "end"), (desc("start"), desc("end")))
    )
    follows_long = (
        F.max(when(col("is_long"), col("end"))).over(forward_window) >= col("start") - 1
    )
    precedes_long = (
        F.min(when(col("is_long"), col("start"))).over(backward_window)
        <= col("end") + 1
    )
    return (
        spans.withColumn("goes", follows_long | precedes_long)
        .filter("goes")
        .select("row", "start", "end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or touching spans into one sorted array per ``row``."""
    window = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("start") <= previous_max_end, None).otherwise(col("start"))
    islands = spans.withColumn("opening", island_start).withColumn(
        "run", F.max("opening").over(window)
    )
    merged = islands.groupBy("row", col("run").alias("start")).agg(
        F.max("end").alias("end")
    )
    return merged.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
