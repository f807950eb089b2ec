"""Build, materialize and validate the marts for a raw load, without reading CSV or modifying raw tables."""

import logging
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tallyhouse.operators.joins import prepend_literals, union_all
from tallyhouse.plans.models import MATERIALIZED_LAYERS, Models
from tallyhouse.quality.declarations import ALL_RULES
from tallyhouse.quality.profiles import profile_columns
from tallyhouse.quality.rules import ValidationResult, evaluate, verdict
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import get_builds_folder
from tallyhouse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

RULE_OUTCOMES = "rule_outcomes"


class BuildResult(NamedTuple):
    """A load's models, including its newly materialized marts, and their overall validation result."""

    models: Models
    verdict: ValidationResult

    @property
    def relations(self) -> DataFrame:
        """Row count and failed rule count for each raw table, staging model and mart."""
        failure_counts = Counter(outcome.model for outcome in self.verdict.failed)

        def summarise_relation(layer: str, name: str, df: DataFrame) -> DataFrame:
            failed_rules = lit(0 if layer == "raw" else failure_counts[name]).cast(
                "bigint"
            )
            counts = df.agg(
                count("*").alias("row_count"), failed_rules.alias("failed_rules")
            )
            return prepend_literals(counts, layer=layer, relation=name)

        raw_tables = {table: self.models.raw(table) for table in SOURCE_TABLES}
        layers = {
            "raw": raw_tables,
            "staging": self.models.staging_models(),
            "mart": self.models.marts(),
        }
        return union_all(
            summarise_relation(layer, name, df)
            for layer, dfs in layers.items()
            for name, df in dfs.items()
        )

    @property
    def mart_columns(self) -> DataFrame:
        """Profile counts, sum and failed rule count for each column of the materialized marts."""

        def profile_mart(name: str, mart: DataFrame) -> DataFrame:
            failed_columns = lit(
                [
                    outcome.column_name
                    for outcome in self.verdict.failed
                    if outcome.model == name
                ]
            )
            failed_rules = size(
                F.filter(failed_columns, lambda column: column == col("column_name"))
            ).cast("bigint")
            profile = profile_columns(mart).drop("position", "data_type")
            return prepend_literals(
                profile.withColumn("failed_rules", failed_rules), mart=name
            )

        return union_all(
            profile_mart(name, mart) for name, mart in self.models.marts().items()
        )


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> BuildResult:
    """Materialize the marts, shared facts and rule outcomes for the load in ``data_dir``.

    The output is written as a new version of ``target`` (default: the load's builds folder) and atomically replaces
    earlier versions. Rule failures are reported but do not exclude any rows or relations.
    """
    with (
        VersionedFolder(spark, target) if target else get_builds_folder(spark, data_dir)
    ).new_version() as build_dir:

        def write_relations(relations: Mapping[str, DataFrame]) -> None:
            run_concurrently(
                spark,
                relations,
                lambda name: relations[name].write.parquet(f"{build_dir}/{name}"),
            )

        models = Models.open(spark, data_dir, build_dir=build_dir)
        for layer in MATERIALIZED_LAYERS:
            write_relations({name: getattr(models, name) for name in layer})
            models = Models.open(spark, data_dir, build_dir=build_dir)
        write_relations(
            {
                RULE_OUTCOMES: evaluate(
                    models.staging_models() | models.marts(), ALL_RULES
                )
            }
        )
    validation_result = verdict(spark.read.parquet(f"{build_dir}/{RULE_OUTCOMES}"))
    log.info("%s", validation_result)
    return BuildResult(models, validation_result)
