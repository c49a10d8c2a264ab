"""Test the archive jobs against a brute-force reference implementation."""

import hashlib
import re
from collections import Counter

import pytest

from jobmart.jobs import archives, loading, staging, syncing
from jobmart.schema import ARCHIVE_KINDS, SKILL
from jobmart.statements import expected_sql
from jobmart.streaming.archives import stream_ingest_archives
from tests import by_hand
from tests.builders import write_tables
from tests.by_hand import IngestOutcome
from tests.compare import (
    assert_same_rows,
    read_logged_reports,
    sorted_rows,
    run_sql,
    read_stored_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def remote(data_dir) -> dict[str, bytes]:
    return by_hand.read_folder_files(data_dir, "remote")


@pytest.fixture
def landing(data_dir) -> dict[str, bytes]:
    return by_hand.read_folder_files(data_dir, "landing")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_unpack_extracts_only_single_entry_archives(spark, data_dir, remote, tmp_path):
    expected, expected_contents = [], []
    for name in (name for name in remote if name.endswith(".zip")):
        entries = by_hand.entries(remote[name])
        if entries is None:
            expected.append((name, "unreadable", None, None, None, None))
        elif len(entries) != 1:
            expected.append((name, "wrong_entry_count", len(entries), None, None, None))
        else:
            ((entry_name, content),) = entries
            expected.append(
                (name, "unpacked", 1, entry_name, len(content), sha256(content))
            )
            expected_contents.append(content)
    output_dir = tmp_path / "csv files"
    assert_same_rows(
        archives.unpack_archives(spark, data_dir, csv_dir=str(output_dir)), expected
    )
    assert list(tmp_path.iterdir()) == [output_dir]
    assert sorted(file.read_bytes() for file in output_dir.iterdir()) == sorted(
        expected_contents
    )


def test_headers_are_validated_against_archive_schema(spark, data_dir, remote):
    expected = []
    for kind in ARCHIVE_KINDS.values():
        for name in (name for name in remote if name.endswith(kind.suffix)):
            if len(entries := by_hand.entries(remote[name]) or []) == 1:
                columns = set(by_hand.header(entries[0][1], kind.name))
                missing_required = ",".join(sorted(set(kind.required) - columns))
                missing_optional = ",".join(sorted(set(kind.optional) - columns))
                n_extra = len(columns - set(kind.columns))
                expected.append(
                    (
                        name,
                        kind.name,
                        missing_required,
                        missing_optional,
                        n_extra,
                        not missing_required,
                    )
                )
    assert_same_rows(archives.check_archive_headers(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        ("postings", archives.read_postings_csv),
        ("postings_raw", archives.read_companies_csv),
        ("skills", archives.read_skills_csv),
    ],
)
def test_reads_valid_archives_and_reports_invalid_ones(
    spark, data_dir, remote, kind, job, caplog
):
    expected, invalid_files = [], []
    for name in (name for name in remote if name.endswith(f"_{kind}.zip")):
        records = by_hand.records(remote[name], kind)
        invalid_files += [name] if records is None else []
        for row_id, record in enumerate(records or [], start=1):
            row_id_field = () if kind == "skills" else (row_id,)
            expected.append(
                (name.removesuffix(f"_{kind}.zip"), *row_id_field, *record.values())
            )
    assert_same_rows(job(spark, data_dir), expected)
    assert {
        row.file_name for row in read_logged_reports(spark, caplog, "unsound archives")
    } == set(invalid_files)


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_ingest_snapshot_returns_facts_with_skill_counts(
    spark, data_dir, remote, tmp_path
):
    def read_archive_rows(kind: str) -> list[dict]:
        records = by_hand.records(remote[f"ITC4_2026_5_{kind}.zip"], kind)
        return [
            {"snapshot_id": "ITC4_2026_5", "row_id": i, **row}
            for i, row in enumerate(records)
        ]

    staging_dir = write_tables(
        tmp_path,
        drop_postings=read_archive_rows("postings"),
        drop_companies=read_archive_rows("postings_raw"),
    )
    facts = sorted_rows(
        run_sql(staging_dir, expected_sql(staging.assemble_fact_postings))
    )
    posting_skills = {
        (row["general_id"], row[SKILL])
        for row in read_archive_rows("skills")
        if row[SKILL]
    }
    skill_counts = Counter(posting_id for posting_id, _ in posting_skills)
    expected = [(*fact, skill_counts[fact[1]]) for fact in facts]
    assert_same_rows(loading.ingest_snapshot(spark, data_dir), expected)


def test_ingest_directory_reports_status_per_delivery(spark, data_dir, remote):
    def get_expected_outcome(snapshot_id: str) -> IngestOutcome:
        if not re.fullmatch(by_hand.VALID_ID_PATTERN, snapshot_id):
            return IngestOutcome("bad_id")
        if snapshot_id not in by_hand.complete_ids(remote):
            return IngestOutcome("missing_archive")
        if snapshot_id in by_hand.stored_ids(data_dir):
            return IngestOutcome("skipped")
        return by_hand.verdict(remote, snapshot_id)

    snapshot_ids = [
        name.removesuffix("_postings.zip")
        for name in remote
        if name.endswith("_postings.zip")
    ]
    expected = [
        (snapshot_id, *get_expected_outcome(snapshot_id))
        for snapshot_id in snapshot_ids
    ]
    assert_same_rows(loading.ingest_directory(spark, data_dir), expected)


def test_sync_ingests_from_landing_directory(spark, data_dir, remote, landing):
    expected = []
    for snapshot_id in by_hand.complete_ids(remote):
        if snapshot_id in by_hand.stored_ids(data_dir):
            expected.append((snapshot_id, False, False, None, None))
        else:
            copied_files = by_hand.fetch_delivery(remote, landing, snapshot_id)
            status, *counts = by_hand.verdict(landing, snapshot_id)
            expected.append(
                (snapshot_id, bool(copied_files), status == "ingested", *counts)
            )
    assert_same_rows(syncing.sync_and_ingest(spark, data_dir), expected)


def test_download_of_complete_deliveries_is_idempotent(
    spark, data_dir, remote, landing, tmp_path
):
    snapshot_ids = by_hand.complete_ids(remote)
    copied_files = {
        name
        for snapshot_id in snapshot_ids
        for name in by_hand.fetch_delivery(remote, landing, snapshot_id)
    }
    for downloaded in (copied_files, set()):
        expected = [
            (name, name in downloaded, len(data), sha256(data))
            for name, data in landing.items()
        ]
        manifest_df = syncing.sync_download_only(
            spark, data_dir, landing_dir=str(tmp_path)
        )
        assert_same_rows(manifest_df, expected)
    assert {file.name for file in tmp_path.iterdir()} == copied_files


def test_sync_with_overwrite_keeps_existing_rows_for_invalid_delivery(
    spark, data_dir, remote, landing
):
    existing_counts = [
        Counter(row["snapshot_id"] for row in read_stored_rows(data_dir, table))
        for table in ("fact_postings", "fact_skills")
    ]
    expected = []
    requested_ids = {"ITC4_2025_12", "ITC4_2026_1", "ITC4_2026_5", "ITC4_2099_1"}
    for snapshot_id in by_hand.complete_ids(remote) & requested_ids:
        copied_files = by_hand.fetch_delivery(remote, landing, snapshot_id)
        status, *counts = by_hand.verdict(landing, snapshot_id)
        counts = (
            counts
            if status == "ingested"
            else [counter[snapshot_id] for counter in existing_counts]
        )
        expected.append(
            (snapshot_id, bool(copied_files), status == "ingested", *counts)
        )
    assert_same_rows(syncing.sync_with_overwrite(spark, data_dir), expected)


def test_second_scheduled_sync_is_noop(spark, data_dir, remote, landing):
    snapshot_ids = {
        snapshot_id
        for snapshot_id in by_hand.complete_ids(remote)
        if snapshot_id.startswith("ITC4_")
    }
    pending_ids = snapshot_ids - by_hand.stored_ids(data_dir)
    n_downloaded = sum(
        bool(by_hand.fetch_delivery(remote, landing, snapshot_id))
        for snapshot_id in pending_ids
    )
    n_ingested = sum(
        by_hand.verdict(landing, snapshot_id).status == "ingested"
        for snapshot_id in pending_ids
    )
    expected = [
        (1, 0, len(snapshot_ids), n_downloaded, n_ingested),
        (2, 0, len(snapshot_ids), 0, 0),
    ]
    assert_same_rows(syncing.scheduled_sync(spark, data_dir), expected)


def test_stream_ingest_reports_status_per_delivery(spark, data_dir, remote):
    files = read_stored_rows(data_dir, "drop_files")
    arrival_times = {
        row["file_name"]: row["modified_at"]
        for row in files
        if row["folder"] == "remote"
    }
    complete_ids = by_hand.complete_ids(remote)
    incomplete_ids = by_hand.delivered_ids(remote) - complete_ids
    expected = [
        (snapshot_id, "waiting", None, None, None) for snapshot_id in incomplete_ids
    ]
    for snapshot_id in complete_ids:
        is_stored = snapshot_id in by_hand.stored_ids(data_dir)
        status, *counts = (
            IngestOutcome("skipped")
            if is_stored
            else by_hand.verdict(remote, snapshot_id)
        )
        status = status if status in ("skipped", "ingested") else "failed"
        completed_at = max(
            arrival_times[name] for name in by_hand.archive_names(snapshot_id)
        )
        expected.append((snapshot_id, status, completed_at, *counts))
    assert_same_rows(stream_ingest_archives(spark, data_dir), expected)
