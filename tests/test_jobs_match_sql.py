"""Every job with a reference SQL query returns the same result as that query in DuckDB."""

from __future__ import annotations

import pytest

from lodgerank.catalogue import discover_jobs
from lodgerank.plans.sql import has_statement, load_statement
from tests.support import assert_same_table, expected_table

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if has_statement(name)
}


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> None:
    assert_same_table(
        JOBS_WITH_SQL[job_name](spark, data_dir),
        expected_table(load_statement(job_name), data_dir),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_logs(spark, data_dir, name):
    assert_job_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_logs(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)
