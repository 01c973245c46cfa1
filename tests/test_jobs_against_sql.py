"""Every job that has a SQL statement must return the same rows as DuckDB."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.jobs import discover_jobs
from tillcast.statements import load_sql_statements

JOBS = {
    name: job for name, job in discover_jobs().items() if name in load_sql_statements()
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, small_data, name):
    assert_same_rows(JOBS[name](spark, small_data), run_sql(name, small_data))
