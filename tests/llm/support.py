"""Synthetic corpora and pure Python reference implementations of logic shared across operators."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.session import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row document id count score spans leaks edits place copy rank size a.b".split()
)

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate synthetic text. Texts with different seeds share almost no shingles."""
    rng = random.Random(seed)
    syllables = ["ba", "ké", "lo", "mi", "nü", "ra", "so", "ti", "ve", "zu", "an", "el"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, count, seed):
    """Replace ``count`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from ``(id, text[, source])`` tuples or texts numbered from 0, adding the colliding columns."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    base_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)
    return base_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables to Parquet from row tuples. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def find_word_matches(text):
    return list(re.finditer(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)))


def shingle_words(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def shingle_text(text, width):
    return shingle_words([match[0] for match in find_word_matches(text)], width)


def reference_cluster_ids(shingle_sets, threshold_pct):
    """Cluster sets by all-pairs Jaccard similarity, labelling each with the lowest index in its connected component."""
    cluster_ids = list(range(len(shingle_sets)))
    for j, b in enumerate(shingle_sets):
        for i, a in enumerate(shingle_sets[:j]):
            overlap = len(a & b)
            if (
                overlap
                and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
                and cluster_ids[i] != cluster_ids[j]
            ):
                target_id, source_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    target_id if cluster_id == source_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def compute_holdout_metrics(predictions, labels):
    """Return precision and recall on the labelled holdout documents."""
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    return true_positives / (true_positives + pairs.count((1, 0))), true_positives / (
        true_positives + pairs.count((0, 1))
    )
