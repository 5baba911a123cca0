"""Tests that each job with an equivalent SQL query returns the same result as that query."""

from functools import partial

import pytest

from joulebook.cli import JOBS
from joulebook.plans.sql import has_statement
from tests.support import assert_matches_sql, run_concurrently

JOBS_WITH_SQL = [
    name for name in JOBS if has_statement(name) and name != "clean_reports"
]
CLEANED_INPUT_JOB_PREFIXES = (
    "dashboard_",
    "clean_quality_checks",
    "campus_floor_counts",
)


@pytest.fixture(scope="module")
def comparisons(spark, rough_dir, cleaned_workspace):
    def compare_with_sql(name):
        job_kwargs = (
            {"out_dir": cleaned_workspace.root}
            if name.startswith(CLEANED_INPUT_JOB_PREFIXES)
            else {}
        )
        assert_matches_sql(JOBS[name](spark, rough_dir, **job_kwargs), rough_dir, name)

    yield from run_concurrently(
        {name: partial(compare_with_sql, name) for name in JOBS_WITH_SQL}
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_cleaned_table_matches_reference_sql(rough_dir, cleaned_workspace):
    assert_matches_sql(
        cleaned_workspace.read("cleaned_reports"), rough_dir, "clean_reports"
    )
