"""Compare each job that has a SQL equivalent against its reference query."""

from pathlib import Path

import pytest

import spendloom
from spendloom.cli import find_jobs
from spendloom.expected_sql import expected_sql
from tests.comparison import assert_matches_sql, connect_duckdb, run_checks_concurrently

JOBS = find_jobs()
SQL_QUERY_NAMES = {
    path.stem for path in Path(spendloom.__file__).parent.glob("*/sql/*.sql")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables):
    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, awkward_tables), expected_sql(name), awkward_tables
        )

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", sorted(JOBS.keys() & SQL_QUERY_NAMES))
def test_job_matches_reference_query(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(SQL_QUERY_NAMES))
def test_reference_query_returns_rows_for_test_data(awkward_tables, name):
    assert connect_duckdb(awkward_tables).execute(expected_sql(name)).fetchall()
