"""Fold assignment and size-limited stratified sampling of labelled documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from tallyhouse.llm.corpus import normalise_text
from tallyhouse.operators.joins import union_all


class LabelledSample(NamedTuple):
    """Sampled rows (random sort key ``draw``, ``label``, ``text``) and pre-sampling counts for labels 0 and 1."""

    rows: DataFrame
    totals: tuple[int, int]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def stratified_sample(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> LabelledSample:
    """Deterministically sample up to ``per_class`` documents from each class using a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Nulls and unknown ids are ignored. Conflicting labels resolve
    to 1, and an id with multiple texts uses the lexicographically smallest.
    """
    doc_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    counts = dict(doc_labels.groupBy("label").count().collect())
    totals = counts.get(0, 0), counts.get(1, 0)

    doc_labels = doc_labels.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    )
    sampled = union_all(
        doc_labels.filter(
            (doc_labels.label == label) & (doc_labels.draw * total < 2 * per_class)
        )
        .orderBy("draw")
        .limit(per_class)
        for label, total in enumerate(totals)
    )
    texts = documents.select("doc_id", normalise_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return LabelledSample(
        texts.groupBy("draw", "label").agg(F.min("text").alias("text")), totals
    )
