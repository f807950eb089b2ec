"""Check each job against its reference SQL, where it has one, on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import catalog
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_matches_sql,
    changed_settings,
    force_large_table_joins,
    write_tables,
)

JOBS = catalog.get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if catalog.get_reference_sql(name)]

# The reference SQL for these jobs derives the staging rules from the input rows, so it does not apply to empty tables.
RULE_COUNTS = {"staging_quality_suite": 47, "quality_suite": 88}

# Jobs without reference SQL that return one summary row per table or column, even for empty tables.
EXPECTED_SUMMARY_COUNTS = {"marts_rebuild": 30, "raw_tables_publish": 9}


def run_checks_concurrently(request, check):
    """Run ``check`` for the job of every selected test that uses the requesting fixture.

    On tables this small, single-threaded query planning dominates, so running jobs concurrently is much faster.
    """
    module_items = [item for item in request.session.items if item.path == request.path]
    job_names = [
        item.callspec.params["name"]
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def check_against_sql(spark, data_dir, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, catalog.get_reference_sql(name)
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return run_checks_concurrently(
        request, lambda name: check_against_sql(spark, sample_dir, name)
    )


@pytest.fixture(scope="module")
def on_messy_tables(request, spark, messy_dir):
    """Run the checks with the large-scale code paths forced: many tasks, shuffle joins and hot-key salting."""
    with changed_settings(
        spark, FORCE_SHUFFLE_SETTINGS
    ), pytest.MonkeyPatch.context() as patch:
        force_large_table_joins(patch)
        return run_checks_concurrently(
            request, lambda name: check_against_sql(spark, messy_dir, name)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def check_job(name):
        if name in RULE_COUNTS:
            assert [row.passed for row in JOBS[name](spark, empty_dir).collect()] == [
                True
            ] * RULE_COUNTS[name]
        elif name in EXPECTED_SUMMARY_COUNTS:
            assert [
                row.row_count for row in JOBS[name](spark, empty_dir).collect()
            ] == [0] * EXPECTED_SUMMARY_COUNTS[name]
        elif name in JOBS_WITH_SQL:
            check_against_sql(spark, empty_dir, name)
        else:
            expected = (
                [(0, None, None, None)]
                if name == "delivery_review_corr_interval"
                else []
            )
            assert JOBS[name](spark, empty_dir).collect() == expected

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_messy_tables(on_messy_tables, name):
    on_messy_tables[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
