"""Test that streaming output is unaffected by arrival order, batching, crashes and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmart import Warehouse, open_folder
from jobmart.sources.storage import CommitLog
from jobmart.sources.streams import stream_table
from jobmart.streaming import postings, skills
from jobmart.streaming.archives import ArchiveIngest
from tests.awkward import make_edge_case_tables
from tests.builders import (
    make_arrow_table,
    make_delivery,
    make_posting,
    skill,
    write_files,
)
from tests.compare import sorted_rows, list_scratch_tables

STREAMED_TABLES = ("drop_postings", "drop_skills")


def write_stream_batch(folder: Path, batch_index: int, n_batches: int) -> None:
    """Write a random batch of edge-case records, with an mtime older than previous batches."""
    for name, rows in make_edge_case_tables().items():
        if name in STREAMED_TABLES:
            random.Random(name).shuffle(rows)
            rows = rows[batch_index::n_batches]
        elif batch_index:
            continue
        file = folder / f"{name}.parquet" / f"part-{batch_index}.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), file)
        os.utime(file, (0, 1_700_000_000 - batch_index * 30 * 86_400))


def inject_publish_failure(patch: pytest.MonkeyPatch, afterwards: bool) -> None:
    """Make a micro-batch fail just before or just after its output is committed."""
    original_publish = CommitLog.publish

    def publish_with_failure(commit_log: CommitLog, attempt: str) -> None:
        is_batch = CommitLog.label_of(attempt) == "changes"
        if afterwards or not is_batch:
            original_publish(commit_log, attempt)
        if is_batch:
            raise RuntimeError("made-up crash")

    patch.setattr(CommitLog, "publish", publish_with_failure)


def test_delivery_is_ingested_exactly_once_after_all_archives_arrive(spark, tmp_path):
    files = make_delivery("AA_2026_1", [make_posting("1")], skills=[skill("1", "s")])
    last_archive = {"AA_2026_1_postings.zip": files.pop("AA_2026_1_postings.zip")}
    input_folder = open_folder(spark, write_files(tmp_path / "in", files))
    warehouse = Warehouse.initialise(spark, str(tmp_path / "warehouse"))

    def run_ingest() -> list[tuple]:
        job = ArchiveIngest(input_folder, warehouse, str(tmp_path / "state"))
        return sorted_rows(job.catch_up().drop("completed_at"))

    assert run_ingest() == [("AA_2026_1", "waiting", None, None)]
    assert warehouse.postings().isEmpty()

    write_files(
        tmp_path / "in", last_archive, make_delivery("AA_2026_2", [make_posting(None)])
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, afterwards=False)
        run_ingest()
    assert run_ingest() == [
        ("AA_2026_1", "ingested", 1, 1),
        ("AA_2026_2", "failed", None, None),
    ]
    assert warehouse.history().count() == 1
    assert sorted_rows(warehouse.skills()) == [("AA_2026_1", "1", "s")]


def test_empty_or_truncated_archive_fails_delivery_until_resent(spark, tmp_path):
    files = make_delivery("AA_2026_1", [make_posting("1")], skills=[skill("1", "s")])
    warehouse = Warehouse.initialise(spark, str(tmp_path / "warehouse"))
    input_folder = open_folder(spark, write_files(tmp_path / "in"))
    job = ArchiveIngest(input_folder, warehouse, str(tmp_path / "state"))
    tables_before = list_scratch_tables(spark)
    for n_bytes, status in ((0, "failed"), (40, "failed"), (None, "ingested")):
        skills_archive = {
            "AA_2026_1_skills.zip": files["AA_2026_1_skills.zip"][:n_bytes]
        }
        write_files(tmp_path / "in", files if n_bytes == 0 else {}, skills_archive)
        assert [job.catch_up().first().status for _ in range(2)] == [status] * 2
        assert list_scratch_tables(spark) == tables_before
    assert len(list(tmp_path.glob("warehouse/reports/rejected-snapshots-*"))) == 2
    assert sorted_rows(warehouse.skills()) == [("AA_2026_1", "1", "s")]


def test_unmatched_fact_is_not_rewritten_until_compaction(spark, tmp_path):
    def process_batch(batch_index: int, **tables: list[dict]) -> list[tuple]:
        for name in STREAMED_TABLES:
            rows = (row | {"snapshot_id": "AA_2026_1"} for row in tables.get(name, []))
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / f"{name}.parquet/{batch_index}.parquet",
            )
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in reversed(STREAMED_TABLES)
        )
        job = skills.SkillFacts(*streams, str(tmp_path / "state"))
        job.compact_after = 3
        return sorted_rows(job.catch_up().select("general_id", "has_posting"))

    def count_batches(state: str) -> int:
        return len(list(tmp_path.glob(f"state/facts/*/state={state}")))

    assert process_batch(0, drop_skills=[skill("1", "s"), skill("2", "s")]) == [
        ("1", False),
        ("2", False),
    ]
    assert process_batch(1, drop_postings=[make_posting("3")]) == [
        ("1", False),
        ("2", False),
    ]
    assert process_batch(2, drop_postings=[make_posting("1")]) == [
        ("1", True),
        ("2", False),
    ]
    assert (count_batches("waiting"), count_batches("matched")) == (1, 0)
    assert process_batch(3, drop_postings=[make_posting("1")]) == [
        ("1", True),
        ("2", False),
    ]
    assert (count_batches("waiting"), count_batches("matched")) == (2, 1)
    assert process_batch(4, drop_postings=[make_posting("2")]) == [
        ("1", True),
        ("2", True),
    ]
