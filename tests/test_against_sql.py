"""Check that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from tagloom.cli import JOBS
from tagloom.plans import (
    commands_sql,
    crawling_sql,
    documents_sql,
    pictures_sql,
    saved_indexes_sql,
    searching_sql,
    service_calls_sql,
    spoken_commands_sql,
    training_sets_sql,
)
from tagloom.streaming import jobs_sql
from tests.support import assert_matches_sql

SQL_MODULES = (
    commands_sql,
    crawling_sql,
    documents_sql,
    jobs_sql,
    pictures_sql,
    saved_indexes_sql,
    searching_sql,
    service_calls_sql,
    spoken_commands_sql,
    training_sets_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(spark, small_dir, run_ahead):
    return run_ahead(lambda name: JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, small_dir, name):
    assert_matches_sql(results[name].result(), small_dir, STATEMENTS[name])
