import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.crf import forward_backward
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.session import create_literal_df
from tests.llm.support import (
    documents,
    compute_holdout_metrics,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

# Synthetic toxic words: one standalone word and one stem with several suffixes.
TOXIC_WORDS = [
    "blorp",
    *(f"grümph{suffix}" for suffix in ("y", "s", "ing", "ed", "er", "ish")),
]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, rng.randrange(10, 200)).split()
        for _ in range((2 + len(words) // 50) * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        texts.append(" ".join(words))
    labels_df = create_literal_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)],
        "doc_id bigint, label int",
    )
    return fit_toxicity(documents(spark, texts), labels_df)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 3, 10, 10, 19, 19])
    emissions = rng.normal(0, 3, 19)
    transitions = rng.normal(0, 2, (2, 2))
    expected = []
    for start, end in pairwise(offsets):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)), dtype=int)
        weights = np.exp(
            tag_sequences @ emissions[start:end]
            + transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    assert forward_backward(emissions, transitions, offsets)[:, 1].sum(
        axis=0
    ) == pytest.approx(expected)


def test_spans_cover_toxic_words_including_unseen_forms(spark, model):
    text = f"Grümphly {generate_text('a', 30)}, \N{PACKAGE} blorp grümphs! {generate_text('b', 30)} BLORP"
    rows = (
        model.score(
            documents(spark, [text, "blorp", generate_text("c", 60)]).coalesce(1)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [text[start:end] for start, end in rows[0].spans] == [
        "Grümphly",
        "blorp grümphs",
        "BLORP",
    ]
    assert [(round(row.score), len(row.spans)) for row in rows] == [
        (1, 3),
        (1, 1),
        (0, 0),
    ]


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    long_text = generate_text("long", 300_000)
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, long_text),
        (None, generate_text(1, 9)),
        (None, generate_text(1, 9)),
    ]
    input_df = documents(
        spark,
        [*clean_rows, (4, long_text + " blorp so blorp" * 4), (None, "blorp blorp")],
    )
    assert (
        collect_sorted_rows(
            model.score(input_df).filter("doc_id < 3"), "score", "spans"
        )
        == [(0.0, [])] * 3
    )
    filtered_df = model.drop_toxic(input_df, 0.3)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_drops_no_rows_when_a_training_class_is_missing(spark, marks):
    docs_df = documents(spark, ["blorp", ""])
    untrained_model = fit_toxicity(
        docs_df, create_literal_df(spark, marks, "doc_id bigint, label int")
    )
    assert untrained_model.drop_toxic(docs_df, 0.001).count() == 2


def test_fits_when_all_labelled_texts_are_empty(spark):
    docs_df = documents(spark, [None, "", "unlabelled"])
    fitted_model = fit_toxicity(
        docs_df, create_literal_df(spark, [(0, 0), (1, 1)], "doc_id bigint, label int")
    )
    assert all(0 <= row.score <= 1 for row in fitted_model.score(docs_df).collect())


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = jobs.toxicity_scores(spark, sample_dir).collect()
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    precision, recall = compute_holdout_metrics(predictions, labels)
    assert precision > 0.9 and recall > 0.65

    flipped_labels = [
        (row.doc_id, None, labels[row.doc_id] ^ row.held_out)
        for row in predictions
        if row.doc_id in labels
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_rows(sample_dir, "documents", "doc_id", "text"),
        labels=flipped_labels,
    )
    assert collect_sorted_rows(jobs.toxicity_scores(spark, flipped_dir)) == sorted(
        map(tuple, predictions)
    )
