"""Look up jobs by name, along with the reference SQL that defines their expected output."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.analyses import jobs as analyses
from tallyhouse.landing import jobs as landing
from tallyhouse.learning import jobs as learning
from tallyhouse.plans import drilldowns
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.streaming import jobs as streaming

_JOB_MODULES = (landing, plans, drilldowns, quality, analyses, learning, streaming)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job takes a SparkSession and a data directory and returns a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(module.__package__) / "sql" for module in _JOB_MODULES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def get_reference_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over the raw tables, or None if it cannot be expressed in SQL.

    The tests compare each job's output with its query, which is written for clarity rather than scale. A SQL file
    declares its dependencies in ``-- uses:`` lines, and these are inlined as CTEs.
    """
    sql = _load_sql_files().get(name)
    deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", sql or "", re.MULTILINE)
        for dep in line.split(", ")
    ]
    if not deps:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{get_reference_sql(dep)})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
