"""Declarative column-level data quality rules, evaluated in one scan per model."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when, zeroifnull

from tallyhouse.operators.joins import union_all
from tallyhouse.session import create_literal_df


@dataclass(frozen=True)
class Rule(ABC):
    """A rule on one column. The optional SQL predicate ``where`` restricts it to matching rows."""

    name: ClassVar[str]
    column: str
    where: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def _suspect(self) -> Column:
        """Return a predicate for candidate violations, ignoring the ``where`` filter."""

    def flags(self) -> Column:
        """Return a predicate for candidate violations that match the ``where`` filter."""
        return expr(self.where) & self._suspect() if self.where else self._suspect()

    def evidence(self) -> Column:
        """Return the grouping key used to count flagged rows, or null for unflagged rows."""
        return when(self.flags(), "")

    @staticmethod
    def failures(row_count: Column) -> Column:
        """Return the failure count for a group of ``row_count`` rows with the same :meth:`evidence` key."""
        return row_count

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure. An empty result means the rule passed."""
        return df.filter(self.flags())


@dataclass(frozen=True)
class NotNull(Rule):
    """Require non-null values. Empty strings pass."""

    name = "not_null"

    def _suspect(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Expression(Rule):
    """Require every row to satisfy the SQL ``condition``. Rows where it evaluates to null pass."""

    name = "expression"
    condition: str

    def _suspect(self) -> Column:
        return ~expr(self.condition)


@dataclass(frozen=True)
class _ValueRule(Rule):
    """A rule that counts one failure per distinct invalid value, regardless of its row count. Nulls pass."""

    def evidence(self) -> Column:
        return when(self.flags(), col(self.column).cast("string"))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each failing ``value`` as a string, with its ``row_count``."""
        value_counts = (
            df.filter(self.flags())
            .groupBy(self.column)
            .agg(count("*").alias("row_count"))
        )
        failing_values = value_counts.filter(self.failures(col("row_count")) > 0)
        return failing_values.select(
            col(self.column).cast("string").alias("value"), "row_count"
        )


@dataclass(frozen=True)
class Unique(_ValueRule):
    """Require non-null values to be unique."""

    name = "unique"

    def _suspect(self) -> Column:
        return col(self.column).isNotNull()

    @staticmethod
    def failures(row_count: Column) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues(_ValueRule):
    """Require every value to be in ``values``, which are compared as typed literals rather than quoted strings."""

    name = "accepted_values"
    values: Sequence

    def _suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)

    @staticmethod
    def failures(row_count: Column) -> Column:
        return (row_count > 0).cast("bigint")


def evaluate(
    models: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per declared rule, with ``model``, ``column_name``, ``rule``, ``failures`` and ``passed``.

    Each model is scanned once, regardless of how many rules it has. Only partial aggregates are shuffled: counts per
    flagged value for ``unique`` and ``accepted_values``, and plain counts otherwise.
    """
    indexed_rules = list(
        enumerate(
            (model, rule)
            for model, model_rules in rules.items()
            for rule in model_rules
        )
    )

    def unpivot_evidence(model: str) -> DataFrame:
        columns = [
            rule.evidence().alias(str(rule_id))
            for rule_id, (rule_model, rule) in indexed_rules
            if rule_model == model
        ]
        return (
            models[model]
            .select(*columns)
            .unpivot([], None, "number", "evidence")
            .dropna()
        )

    def count_failures(rule_type: type[Rule]) -> Column:
        rule_ids = [
            str(rule_id)
            for rule_id, (_, rule) in indexed_rules
            if type(rule) is rule_type
        ]
        return when(col("number").isin(rule_ids), rule_type.failures(col("count")))

    rule_types = dict.fromkeys(type(rule) for _, (_, rule) in indexed_rules)
    evidence_counts = (
        union_all(unpivot_evidence(model) for model in rules if rules[model])
        .groupBy("number", "evidence")
        .count()
    )
    failure_counts = evidence_counts.groupBy("number").agg(
        F.sum(coalesce(*map(count_failures, rule_types))).alias("failures")
    )
    rule_metadata = create_literal_df(
        failure_counts.sparkSession,
        (
            (str(rule_id), model, rule.column, rule.name)
            for rule_id, (model, rule) in indexed_rules
        ),
        "number string, model string, column_name string, rule string",
    )
    failures = zeroifnull("failures")
    return rule_metadata.join(failure_counts, "number", "left").select(
        "model",
        "column_name",
        "rule",
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


class QualityError(AssertionError):
    """Raised when at least one data quality rule fails."""


@dataclass(frozen=True)
class ValidationResult:
    """The overall result of an evaluation. Its string representation lists every failed rule."""

    rule_count: int
    failed: Sequence[Row]

    @property
    def passed(self) -> bool:
        """Whether every rule passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise a single :class:`QualityError` listing all failed rules, if there are any."""
        if self.failed:
            raise QualityError(str(self))

    def __str__(self) -> str:
        details = (
            f"{row.model}.{row.column_name}, {row.rule}: {row.failures} failure(s)"
            for row in self.failed
        )
        return "\n  - ".join(
            [
                f"{self.rule_count - len(self.failed)} of {self.rule_count} rules passed.",
                *details,
            ]
        )


def verdict(rule_results: DataFrame) -> ValidationResult:
    """Collect and summarize the output of :func:`evaluate`, which has only one row per rule."""
    rows = rule_results.collect()
    return ValidationResult(len(rows), sorted(row for row in rows if not row.passed))
