"""An interpretable text quality classifier: a sparse rule ensemble based on Friedman and Popescu's RuleFit.

Shallow trees are trained on text statistics, and every root-to-node path becomes a candidate rule. A lasso logistic
regression selects the useful rules. The model is a single column expression, so scoring is a plain scan in the JVM.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from tallyhouse.llm.corpus import stored, normalise_text
from tallyhouse.llm.labels import stratified_sample
from tallyhouse.operators.reuse import with_columns_no_pushdown

# Each statistic is the fraction of a text's characters that match the pattern.
CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"\p{Nd}",
    "stop_share": r"[.,;:]",
    "symbol_share": r"[^\p{L}\p{M}\p{N}\s.,;:]",
}

# Use a fixed partition count so that the same rows produce the same trees on any cluster.
_TRAINING_PARTITIONS = 4


class Condition(NamedTuple):
    """A comparison of one statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the column added by :func:`with_text_statistics`."""
        terms = (
            when(_rule_predicate(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 per row. All statistics are 0 for null and empty texts."""
        return with_text_statistics(documents, "doc_id").select(
            "doc_id", self.probability().alias("score")
        )


def with_text_statistics(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and a ``statistics`` struct computed over the whole text."""
    text = col("text")
    tokenised = with_columns_no_pushdown(
        documents.select(*keep_cols, normalise_text().alias("text")),
        words=array_remove(split(text, r"\s+"), ""),
        lines=array_remove(split(text, "\n"), ""),
        chars=length(text),
    )
    char_count = col("chars")
    word_count = size("words")
    line_count = size("lines")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    statistics = {
        "words": word_count.cast("double"),
        "chars_per_word": safe_divide(char_count, word_count),
        "words_per_line": safe_divide(word_count, line_count),
        "distinct_word_share": safe_divide(size(array_distinct("words")), word_count),
        "distinct_line_share": safe_divide(size(array_distinct("lines")), line_count),
        **{
            name: safe_divide(regexp_count(text, lit(pattern)), char_count)
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    fields = (value.alias(name) for name, value in statistics.items())
    return with_columns_no_pushdown(tokenised, statistics=struct(*fields)).select(
        *keep_cols, "statistics"
    )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 5000,
    trees: int = 24,
    max_depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit on at most ``sample_per_class`` documents per ``label``, reweighted to the original class proportions.

    ``penalty`` is the L1 regularisation strength: higher values select fewer rules. If either class is missing or the
    trees find no split, the model has no rules and scores every text with the smoothed proportion of label 1.
    """
    sample = stratified_sample(documents, labels, sample_per_class)
    intercept_only_model = RuleEnsemble(
        log((sample.totals[1] + 0.5) / (sample.totals[0] + 0.5)), {}
    )
    if not all(sample.totals):
        return intercept_only_model

    sample_stats = stored(
        with_text_statistics(sample.rows, "draw", "label"), "quality-sample"
    )
    feature_names = sample_stats.schema["statistics"].dataType.names
    class_weights = [max(1.0, total / sample_per_class) for total in sample.totals]
    weight = get(
        lit([class_weight / max(class_weights) for class_weight in class_weights]),
        "label",
    ).alias("weight")

    features = array_to_vector(array("statistics.*")).alias("features")
    examples = sample_stats.repartition(
        _TRAINING_PARTITIONS, "draw"
    ).sortWithinPartitions("draw")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=256, weightCol="weight", seed=0
    )
    forest = forest.fit(examples.select("label", weight, features))
    rules = sorted(set(parse_tree_paths(forest.toDebugString, feature_names)))
    if not rules:
        return intercept_only_model

    # Aggregate documents with the same label and matching rules into one weighted example to shrink the training set.
    rule_indicators = array(
        *(_rule_predicate(rule).cast("double") for rule in rules)
    ).alias("holding")
    patterns = stored(
        sample_stats.groupBy("label", rule_indicators).count(), "rule-patterns"
    ).coalesce(1)
    patterns = patterns.sortWithinPartitions("label", "holding").select(
        "label",
        (weight * col("count")).alias("weight"),
        array_to_vector(col("holding")).alias("features"),
    )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, weightCol="weight"
    )
    lasso = lasso.setMaxIter(60).setTol(1e-5).fit(patterns)
    rule_weights = {
        rule: float(coef)
        for rule, coef in zip(rules, lasso.coefficients.toArray())
        if coef
    }
    return RuleEnsemble(
        lasso.intercept,
        dict(sorted(rule_weights.items(), key=lambda item: -abs(item[1]))),
    )


def parse_tree_paths(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Yield a rule for each root-to-node path in a tree model's ``toDebugString``, dropping redundant conditions."""
    path = []
    for indent, feature_index, op, threshold in re.findall(
        r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", debug_string
    ):
        path = [node for node in path if node[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    feature_names[int(feature_index)], op == ">", float(threshold)
                ),
            )
        )
        # For the same statistic and direction, a deeper split always gives the tighter bound.
        tightest_bounds = {
            (condition.statistic, condition.above): condition for _, condition in path
        }
        yield tuple(sorted(tightest_bounds.values()))


def _rule_predicate(rule: Rule) -> Column:
    predicates = (
        f"statistics.{name} {'>' if above else '<='} {threshold!r}D"
        for name, above, threshold in rule
    )
    return expr(" AND ".join(predicates))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree to limit expression depth, since Spark traverses expressions recursively."""
    if len(terms) <= 8:
        return reduce(operator.add, terms)
    return _balanced_sum(terms[::2]) + _balanced_sum(terms[1::2])
