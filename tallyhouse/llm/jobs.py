"""Jobs that run the corpus operators on a corpus directory with production settings.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, source, ...), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, zeroifnull

from tallyhouse.llm import credentials, personal_data, warc
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_leaks, is_contaminated
from tallyhouse.llm.labels import in_fold
from tallyhouse.llm.minhash import LshBanding
from tallyhouse.llm.mixing import mix_sources, compute_temperature_weights
from tallyhouse.llm.near_duplicates import find_duplicate_groups
from tallyhouse.llm.paragraphs import remove_duplicate_spans
from tallyhouse.llm.quality import fit_rule_ensemble
from tallyhouse.llm.spans import span_summary
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.sources.scratch import new_scratch_path

# Decision threshold: scores at or above this value are predicted as label 1.
THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix documents into one training stream, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_temperature_weights(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble. A fifth of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_rule_ensemble(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _format_predictions(model.score(documents), held_out)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of fifty words or more that already appear in an earlier document."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A quarter of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _format_predictions(model.score(documents), held_out)


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in ``target`` and return its records, read back through the index."""
    archive_dir = target or new_scratch_path(spark, "archive")
    records = warc.read_records(
        warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and matching benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "document.doc_id",
        is_contaminated().alias("contaminated"),
        zeroifnull(array_max("leaks.containment")).alias("containment"),
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs at 85% Jaccard similarity on 3-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        LshBanding(shingle_words=3, percent=85),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans in each document that contain personal data (PII) or words that would reveal it."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return detections.select("doc_id", *span_summary("spans", personal_data.BASE_KINDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secret spans and flag likely live ones. Each document is treated as a repository owned by its source."""
    detections = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *span_summary("spans", credentials.BASE_KINDS))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _format_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    prediction_cols = held_out.alias("held_out"), "score", predicted.alias("predicted")
    return scored.select(
        "doc_id", *prediction_cols, *scored.drop("doc_id", "score").columns
    )
