import pytest

from tallyhouse.quality.rules import (
    AcceptedValues,
    Expression,
    NotNull,
    QualityError,
    Unique,
    evaluate,
    verdict,
)
from tallyhouse.quality.violations import find_failing_rows
from tallyhouse.session import create_literal_df
from tests.support import collect_sorted_rows

CASES = [
    (NotNull("name"), 2),
    (NotNull("name", where="score = 6"), 1),
    (Unique("name"), 1),
    (Unique("name", where="score < 3"), 0),
    (AcceptedValues("score", [1, 2, 3, 4, 5]), 2),
    (AcceptedValues("name", ["a", ""]), 1),
    (Expression("score", "score BETWEEN 0 AND 3"), 3),
    (Expression("score", "score BETWEEN 0 AND 3", where="name = 'a'"), 1),
]


@pytest.fixture
def model(spark):
    rows = [("a", 0), ("a", 3), ("a", 6), ("A", 6), ("", 1), (None, 6), (None, None)]
    return create_literal_df(spark, rows, "name string, score bigint")


@pytest.mark.parametrize("rule, failures", CASES)
def test_rule_returns_one_row_per_violation(model, rule, failures):
    assert rule.violations(model).count() == failures


def test_all_rules_are_evaluated_together(model):
    results = evaluate(
        {"m": model, "unruled": model},
        {"m": [rule for rule, _ in CASES], "unruled": []},
    )
    assert collect_sorted_rows(results) == sorted(
        ("m", rule.column, rule.name, count, count == 0) for rule, count in CASES
    )

    with pytest.raises(QualityError, match="1 of 8 rules passed") as exc_info:
        verdict(results).raise_if_failed()
    assert len(str(exc_info.value).splitlines()) == 1 + 7


def test_valid_model_passes(model):
    summary = verdict(
        evaluate({"m": model.dropna()}, {"m": [NotNull("name"), NotNull("score")]})
    )
    summary.raise_if_failed()
    assert summary.passed


def test_two_rules_on_same_column_both_report_failing_rows(model):
    rules = {
        "m": [Expression("score", "score >= 1"), Expression("score", "score <= 5")]
    }
    failing_df = find_failing_rows({"m": model}, rules, Expression, {"m": ["name"]})
    assert collect_sorted_rows(failing_df, "value") == [("0",), ("6",), ("6",), ("6",)]
