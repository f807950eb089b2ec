"""Build a training dataset from raw documents: filter, deduplicate, decontaminate, scrub and mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage accepts an empty
DataFrame, treats null text as empty, and passes additional columns through under their original names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import configure_session, read_table, stored
from tallyhouse.llm.credentials import mask_secrets
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import THRESHOLD, read_labels
from tallyhouse.llm.mixing import mix_sources, compute_temperature_weights
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Rows are scored on their text only."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    return model.drop_toxic(docs, THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except widely copied example values, and recompute ``n_chars``. No rows are dropped."""
    configure_session(spark)
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, adding ``position``, ``slot`` and ``epoch``."""
    configure_session(spark)
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", scrub_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
