"""Jobs that validate and profile the tables in a data directory."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import prepend_literals, union_all
from tallyhouse.plans import facts
from tallyhouse.plans.models import Models
from tallyhouse.quality import declarations, profiles
from tallyhouse.quality.rules import (
    AcceptedValues,
    Expression,
    NotNull,
    Rule,
    Unique,
    evaluate,
    verdict,
)
from tallyhouse.quality.violations import (
    find_rule_violations,
    find_failing_rows,
    find_failing_values,
    format_row_key,
    find_duplicate_mart_keys,
)
from tallyhouse.schemas import ROW_KEYS, SOURCE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def _run_suite(
    models: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]], strict: bool
) -> DataFrame:
    results_df = checkpoint(evaluate(models, rules))
    summary = verdict(results_df)
    if strict:
        summary.raise_if_failed()
    log.log(logging.INFO if summary.passed else logging.WARNING, "%s", summary)
    return results_df


def staging_quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Evaluate all 47 staging rules and log a summary. If ``strict``, raise on failure instead."""
    staging_dfs = run_concurrently(
        spark, SOURCE_TABLES, Models.open(spark, data_dir).staged
    )
    return _run_suite(staging_dfs, declarations.STAGING_RULES, strict)


def mart_quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Evaluate all 41 mart rules and log a summary. If ``strict``, raise on failure instead."""
    return _run_suite(
        Models.for_all_marts(spark, data_dir).marts(), declarations.MART_RULES, strict
    )


def quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Evaluate all 88 staging and mart rules and log a summary. If ``strict``, raise on failure instead."""
    models = Models.for_all_marts(spark, data_dir)
    return _run_suite(
        {**models.staging_models(), **models.marts()}, declarations.ALL_RULES, strict
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each null in a required staging column with its row key, so it can be fixed at the source."""
    staging_dfs = Models.open(spark, data_dir).staging_models()
    return find_failing_rows(
        staging_dfs, declarations.STAGING_RULES, NotNull, ROW_KEYS
    ).drop("value")


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the staging models, as readable natural keys rather than hashes."""
    models = Models.open(spark, data_dir)

    def find_duplicate_keys(table: str) -> DataFrame:
        df = models.staged(table).select(format_row_key(ROW_KEYS[table]).alias("key"))
        return prepend_literals(Unique("key").violations(df), model=table).toDF(
            "model", "key_value", "occurrences"
        )

    keyed_tables = [
        table
        for table, rules in declarations.STAGING_RULES.items()
        if Unique in map(type, rules)
    ]
    return union_all(map(find_duplicate_keys, keyed_tables))


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores and order statuses outside the accepted values, with their row counts."""
    return find_failing_values(
        Models.open(spark, data_dir).staged,
        declarations.ACCEPTED_VALUES_RULES,
        AcceptedValues,
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing or out-of-sequence lifecycle timestamps, one row per order and violated rule."""
    orders_df = Models.open(spark, data_dir).staged("orders")
    return find_rule_violations(orders_df, declarations.TIMELINE_RULES, "rule").select(
        "order_id", "rule", "order_status"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows with a null in a required column."""
    mart_dfs = Models.open(spark, data_dir, share_facts=True).marts()
    return find_failing_rows(
        mart_dfs, declarations.MART_RULES, NotNull, declarations.MART_KEYS
    ).drop("value")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows with an out-of-range measure, along with its value."""
    mart_dfs = Models.open(spark, data_dir, share_facts=True).marts()
    return find_failing_rows(
        mart_dfs, declarations.MART_RULES, Expression, declarations.MART_KEYS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging and mart key values that violate the ``unique`` rules, including surrogate keys."""
    models = Models.open(spark, data_dir, share_facts=True)
    return find_failing_values(models.staged, declarations.STAGING_RULES, Unique).union(
        find_duplicate_mart_keys(models.mart)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid review scores in the marts, with their row counts."""
    return find_failing_values(
        Models.open(spark, data_dir).mart, declarations.MART_RULES, AcceptedValues
    )


def check_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the rules scoped to delivered orders, both with and without their ``where`` filter."""
    orders_df = Models.open(spark, data_dir).staged("orders")
    scoped_rules = [rule for rule in declarations.TIMELINE_RULES.values() if rule.where]
    rules = {
        "delivered_orders": scoped_rules,
        "orders": [replace(rule, where=None) for rule in scoped_rules],
    }
    return evaluate(dict.fromkeys(rules, orders_df), rules)


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which candidate keys uniquely identify rows in the raw tables."""
    models = Models.open(spark, data_dir)
    return union_all(
        prepend_literals(
            profiles.grain_profile(models.raw(table), key), table_name=table
        )
        for table, keys in declarations.CANDIDATE_KEYS.items()
        for key in keys
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate of every staging column."""
    return union_all(
        prepend_literals(profiles.profile_nulls(df, df.columns), model=table)
        for table, df in Models.open(spark, data_dir).staging_models().items()
    )


def null_profile_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null lifecycle timestamps by order status, to distinguish unfinished orders from missing source data."""
    timestamp_cols = [
        *declarations.FULFILLMENT_TIMESTAMP_COLUMNS,
        "order_estimated_delivery_date",
    ]
    return profiles.profile_nulls(
        Models.open(spark, data_dir).staged("orders"),
        timestamp_cols,
        by=["order_status"],
    )


def product_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of null product attributes with its frequency."""
    patterns_df = profiles.profile_null_patterns(
        Models.open(spark, data_dir).raw("products")
    )
    return patterns_df.withColumnsRenamed(
        {"row_count": "product_count", "row_share": "product_share"}
    )


def key_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out that joining to the raw reviews and geolocation tables would cause."""
    models = Models.open(spark, data_dir)
    return union_all(
        prepend_literals(
            profiles.key_fanout_profile(models.raw(table), key), table_name=table
        )
        for table, keys in declarations.NON_UNIQUE_KEYS.items()
        for key in keys
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose foreign key has no matching parent, which the marts would drop or group together."""
    models = Models.open(spark, data_dir)
    return union_all(
        prepend_literals(
            profiles.profile_orphans(models.raw(child), models.raw(parent), key),
            child_table=child,
            child_column=key,
            parent_table=parent,
        )
        for child, key, parent in declarations.FOREIGN_KEYS
    )


def revenue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the category and seller marts neither drop nor double-count delivered revenue."""
    models = Models.open(spark, data_dir)
    delivered_df = facts.aggregate_order_lines(models.staged("order_items")).join(
        models.delivered_orders, "order_id", "semi"
    )
    mart_dfs = {
        name: models.mart(name)
        for name in ("category_revenue_and_volume", "seller_performance")
    }
    return profiles.reconcile_revenue(delivered_df, mart_dfs)
