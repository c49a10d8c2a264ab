"""Test the built-in corpus jobs against reference SQL, where available, and on empty tables."""

import pyarrow.parquet as pq
import pytest

from jobmart.llm.__main__ import main
from jobmart.llm.jobs import JOBS
from jobmart.sources.tables import table_path
from jobmart.statements import expected_sql
from tests.compare import assert_same_table, run_sql, read_stored_rows

TABLES = ("documents", "embeddings", "pages")


@pytest.mark.parametrize("job", [job for job in JOBS if expected_sql(job)])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_table(job(spark, sample_dir), run_sql(sample_dir, expected_sql(job)))


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, job):
    for name in TABLES:
        schema = pq.read_schema(table_path(sample_dir, name))
        pq.write_table(schema.empty_table(), table_path(tmp_path, name))
    assert job(spark, str(tmp_path)).collect() == []


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, table_path(tmp_path, "verdicts")])
    assert len(read_stored_rows(tmp_path, "verdicts")) == len(
        read_stored_rows(sample_dir, "pages")
    )
