"""Queries for the rows and values that violate data quality rules, for troubleshooting."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    when,
)

from tallyhouse.operators.joins import prepend_literals, union_all
from tallyhouse.quality.declarations import MART_RULES
from tallyhouse.quality.rules import AcceptedValues, Expression, NotNull, Rule, Unique


def format_row_key(columns: Sequence[str]) -> Column:
    """Format the key columns as a dash-separated string. The result is null only if all of them are null."""
    parts = [col(name).cast("string") for name in columns]
    return when(coalesce(*parts).isNotNull(), concat_ws("-", *parts))


def find_rule_violations(
    df: DataFrame, rules: Mapping[str | int, NotNull | Expression], label_column: str
) -> DataFrame:
    """Return each row of ``df`` once per rule it violates, with the rule's key in ``label_column``."""
    has_violation = greatest(lit(False), *(rule.flags() for rule in rules.values()))
    violated_rules = array(*(when(rule.flags(), key) for key, rule in rules.items()))
    return (
        df.filter(has_violation)
        .withColumn(label_column, explode(violated_rules))
        .filter(col(label_column).isNotNull())
    )


def find_failing_rows(
    models: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[Rule]],
    rule_type: type[NotNull | Expression],
    row_keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return all failures of ``rule_type`` rules as ``model``, ``column_name``, ``row_key`` and a string ``value``."""

    def find_model_failures(model: str, model_rules: Sequence[Rule]) -> DataFrame:
        columns = [rule.column for rule in model_rules]
        return find_rule_violations(
            models[model], dict(enumerate(model_rules)), "_rule"
        ).select(
            lit(model).alias("model"),
            get(lit(columns), "_rule").alias("column_name"),
            format_row_key(row_keys[model]).alias("row_key"),
            get(array(*(col(name).cast("string") for name in columns)), "_rule").alias(
                "value"
            ),
        )

    selected_rules = {
        model: [rule for rule in rules[model] if isinstance(rule, rule_type)]
        for model in rules
    }
    return union_all(
        find_model_failures(model, model_rules)
        for model, model_rules in selected_rules.items()
        if model_rules
    )


def find_failing_values(
    load_model: Callable[[str], DataFrame],
    rules: Mapping[str, Sequence[Rule]],
    rule_type: type[Unique | AcceptedValues],
) -> DataFrame:
    """Return all failures of ``rule_type`` rules as ``model``, ``column_name``, ``value`` and ``row_count``."""
    return union_all(
        prepend_literals(
            rule.violations(load_model(model)), model=model, column_name=rule.column
        )
        for model, model_rules in rules.items()
        for rule in model_rules
        if isinstance(rule, rule_type)
    )


def find_duplicate_mart_keys(load_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Return the keys that violate ``unique`` rules in the current marts, using a loader such as ``spark.table``."""
    return find_failing_values(load_mart, MART_RULES, Unique).toDF(
        "model", "column_name", "key_value", "occurrences"
    )
