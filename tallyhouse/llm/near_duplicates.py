"""Detect near-duplicate documents with MinHash LSH and verify them on their full shingle sets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, length, lit, row_number, struct

from tallyhouse.llm.corpus import (
    apply_text_udf,
    row_key,
    stored,
    to_struct_array,
    normalise_text,
)
from tallyhouse.llm.linking import (
    TEXTS_PER_BLOCK,
    assign_cluster_representatives,
    span_location,
)
from tallyhouse.llm.minhash import SKETCH_FIELDS, LshBanding


def find_duplicate_groups(
    documents: DataFrame,
    banding: LshBanding = LshBanding(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of similar documents, and that document is kept.
    Texts are tokenised on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle uses its
    whole word sequence as its only shingle. A document without words or without an id is never linked and always kept.
    Duplicate rows get identical results, and different texts with the same id are evaluated independently.
    """
    doc_id = col("place.row.doc_id")
    component_id = col("first.row.doc_id")
    return _cluster_documents(documents, banding, block_texts).select(
        doc_id.alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, banding: LshBanding = LshBanding()
) -> DataFrame:
    """Keep the first document of each cluster, with all its columns. Rows are also deduplicated by id and text."""
    kept_keys = (
        _cluster_documents(documents, banding, TEXTS_PER_BLOCK)
        .filter("place = first")
        .select("place.row")
        .distinct()
    )
    keyed = documents.select(row_key().alias("row"), struct("*").alias("document"))
    dedup_window = Window.partitionBy("row").orderBy(
        col("document").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(kept_keys, "row", "semi").select("document.*")


def _cluster_documents(
    documents: DataFrame, banding: LshBanding, block_texts: int
) -> DataFrame:
    sketch = apply_text_udf(
        lambda texts: to_struct_array(**banding.sketch(texts)),
        f"struct<{SKETCH_FIELDS}>",
    )
    keyed = documents.select(row_key().alias("row"), "text")
    spans = keyed.select(
        span_location(lit(0), length(normalise_text())), sketch.alias("sketch")
    ).select("place", "sketch.*")
    return assign_cluster_representatives(
        stored(spans, "sketches"), documents, banding, block_texts
    )
