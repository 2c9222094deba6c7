"""Tests that every job with an equivalent SQL statement matches DuckDB's result for it."""

import pytest

from hearthmark.cli import JOBS
from hearthmark.plans.sql_statements import has_sql_statement, sql_statement
from tests.helpers import assert_same_rows, run_duckdb

SQL_JOBS = sorted(filter(has_sql_statement, JOBS))


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        JOBS[name](spark, data_dir), run_duckdb(data_dir, sql_statement(name))
    )
