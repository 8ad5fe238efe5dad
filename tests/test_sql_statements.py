"""Tests that every batch job expressible in SQL matches its reference query."""

import importlib
import importlib.util

import pytest

from pentaframe.cli import all_jobs
from pentaframe.plans.restaurants import review_feeds_load
from tests.support import assert_matches_sql


def _get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


# review_feeds_load reads files rather than tables, so it is covered by the restaurant tests.
JOBS_WITH_SQL = [
    pytest.param(job, sql, id=name)
    for name, job in all_jobs().items()
    if (sql := _get_job_sql(job)) and job is not review_feeds_load
]


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
