"""Test that every job with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from jobmart.registry import all_jobs
from jobmart.statements import expected_sql
from tests.compare import assert_same_table, run_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if expected_sql(job)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, expected_sql(job)))
