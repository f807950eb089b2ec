import zlib
from math import exp

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.labels import stratified_sample
from tallyhouse.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    parse_tree_paths,
    with_text_statistics,
)
from tallyhouse.session import create_literal_df
from tests.llm.support import (
    documents,
    compute_holdout_metrics,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def test_job_is_accurate_on_holdout_set(spark, sample_dir):
    predictions = jobs.quality_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id,) for row in predictions) == sorted(
        read_rows(sample_dir, "documents", "doc_id")
    )
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert (
        min(
            compute_holdout_metrics(
                predictions, dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
            )
        )
        > 0.97
    )


def test_sparse_rule_ensemble_learns_conjunction(spark):
    """Only texts that are both short and uppercase are low quality, so no single threshold separates the classes."""
    texts = [
        generate_text(doc_id, 10 + doc_id % 7 + 100 * (doc_id % 2))
        for doc_id in range(400)
    ]
    texts = [
        text.upper() if doc_id % 4 < 2 else text for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]

    model = fit_rule_ensemble(
        documents(spark, texts),
        make_labels_df(spark, labels[:300]),
        trees=8,
        penalty=0.02,
    )

    assert 0 < len(model.weights) < 20 and "capital_share" in str(model)
    assert [
        (doc_id, round(score))
        for doc_id, score in collect_sorted_rows(model.score(documents(spark, texts)))
    ] == labels


def test_parses_each_tree_path_into_a_rule():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 1 <= 5.0)
     If (feature 1 <= 1.0E-4)
      Predict: 0.0
     Else (feature 1 > 1.0E-4)
      Predict: 1.0
    Else (feature 1 > 5.0)
     Predict: 0.0
  Tree 1 (weight 1.0):
    Predict: 1.0"""
    rules = [
        " and ".join(map(str, rule))
        for rule in parse_tree_paths(debug_string, ["x", "y"])
    ]
    assert rules == ["y <= 5", "y <= 0.0001", "y <= 5 and y > 0.0001", "y > 5"]


def test_text_statistics_match_expected_values(spark):
    (row,) = with_text_statistics(
        documents(spark, ["Éa 12\n\nÉa 12\nb, #\N{PACKAGE} c"])
    ).collect()
    counts = {"words": 7, "chars_per_word": 20 / 7, "words_per_line": 7 / 3}
    shares = {
        "distinct_word": 5 / 7,
        "distinct_line": 2 / 3,
        "capital": 0.1,
        "digit": 0.2,
        "stop": 0.05,
        "symbol": 0.1,
    }
    assert row.statistics.asDict() == pytest.approx(
        counts | {f"{name}_share": value for name, value in shares.items()}
    )


def test_scores_edge_cases_without_python_udfs(spark, capsys):
    long_text_rule = (
        Condition("words", True, 299_999.5),
        Condition("digit_share", False, 1e-9),
    )
    model = RuleEnsemble(
        -1.0, {(Condition("words", True, 0.5),): 1.0, long_text_rule: 2.0}
    )
    scored_df = model.score(
        documents(
            spark,
            [
                (0, None),
                (1, ""),
                (None, "a"),
                (None, "a"),
                (2, generate_text(0, 300_000)),
            ],
        )
    )
    log_odds = [(0, -1), (1, -1), (None, 0), (None, 0), (2, 2)]
    assert_same_rows(
        scored_df.collect(),
        [(doc_id, 1 / (1 + exp(-value))) for doc_id, value in log_odds],
    )
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "marks, share",
    [([], 0.5), ([(0, 1), (1, None)], 0.75), ([(0, 1), (1, 0), (2, 0)], 0.375)],
)
def test_predicts_base_rate_for_uninformative_training_data(spark, marks, share):
    identical_df = documents(spark, ["same"] * 3)
    assert_same_rows(
        fit_rule_ensemble(identical_df, make_labels_df(spark, marks))
        .score(identical_df)
        .collect(),
        enumerate([share] * 3),
    )


def test_stratified_sample_caps_class_size_and_handles_label_edge_cases(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, "clean") for doc_id in range(2, 200)),
            (0, "b"),
            (0, "a"),
            (1, None),
        ],
    )
    labels = [
        *((doc_id, 0) for doc_id in range(199)),
        (0, 1),
        (1, 1),
        (199, None),
        (None, 1),
        (999, 1),
    ]
    sample = stratified_sample(docs_df, make_labels_df(spark, labels), per_class=10)
    assert sample.totals == (197, 2)
    assert collect_sorted_rows(sample.rows, "label", "text") == [(0, "clean")] * 10 + [
        (1, ""),
        (1, "a"),
    ]
