"""Test syncing between real directories, the writer lock and the CLI."""

import os
import socket
import subprocess
import sys
import time

import pytest

from jobmart import Warehouse, sync
from jobmart.cli import main
from jobmart.plans.daily import SyncOutcome, daily_sync
from jobmart.sources.folders import create_whole
from jobmart.sources.lock import LockHeldError, writer_lock
from jobmart.sources.storage import Location
from tests.builders import make_delivery, make_posting, skill, write_files
from tests.compare import read_logged_reports, sorted_rows

APRIL_DELIVERY = make_delivery(
    "ITC4_2026_4", [make_posting("1"), make_posting("2")], skills=[skill("1", "s")]
)
OTHER_REGION_DELIVERY = make_delivery("ITC41_2026_4", [make_posting("3")])
INCOMPLETE_DELIVERY = {
    name: data
    for name, data in make_delivery("ITC4_2026_5").items()
    if "skills" not in name
}


@pytest.fixture
def environment(tmp_path) -> dict[str, str]:
    files = (
        APRIL_DELIVERY,
        OTHER_REGION_DELIVERY,
        INCOMPLETE_DELIVERY,
        {"README.txt": b"hello"},
    )
    return {
        "JOBMART_REMOTE": write_files(tmp_path / "remote", *files),
        "JOBMART_LANDING": str(tmp_path / "landing"),
        "JOBMART_WAREHOUSE": str(tmp_path / "warehouse"),
        "JOBMART_LOCK_DIR": write_files(tmp_path / "lock"),
    }


def test_sync_copies_only_missing_or_truncated_files(
    spark, environment, tmp_path, caplog
):
    intact_file = tmp_path / "landing" / "ITC4_2026_4_postings.zip"
    landing_files = {
        intact_file.name: APRIL_DELIVERY[intact_file.name],
        "ITC4_2026_4_skills.zip": b"cut short",
    }
    folders = environment["JOBMART_REMOTE"], write_files(
        intact_file.parent, landing_files
    )
    os.utime(intact_file, (0, 0))
    warehouse = Warehouse.initialise(spark, environment["JOBMART_WAREHOUSE"])

    assert sorted_rows(sync(warehouse, *folders, "ITC4")) == [
        ("ITC4_2026_4", True, True, 2, 1)
    ]
    assert {
        file.name: file.read_bytes() for file in intact_file.parent.iterdir()
    } == APRIL_DELIVERY
    assert intact_file.stat().st_mtime == 0
    assert sorted_rows(read_logged_reports(spark, caplog, "incomplete deliveries")) == [
        ("ITC4_2026_5",)
    ]
    assert sorted_rows(sync(warehouse, *folders, "ITC4")) == [
        ("ITC4_2026_4", False, False, None, None)
    ]
    assert sorted_rows(sync(warehouse, *folders, "ITC.")) == []


def test_interrupted_copy_leaves_destination_unchanged(tmp_path):
    (tmp_path / "a.zip").write_bytes(b"old")
    with pytest.raises(ConnectionError), create_whole(
        f"file:{tmp_path}", "a.zip"
    ) as output_file:
        output_file.write(b"half of the new")
        assert (tmp_path / "a.zip").read_bytes() == b"old"
        raise ConnectionError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a.zip": b"old"
    }


def test_daily_sync_exits_if_locked_and_releases_lock_after_run(
    spark, environment, tmp_path
):
    with writer_lock(Location(spark, environment["JOBMART_LOCK_DIR"])):
        assert daily_sync(spark, environment) == SyncOutcome(3)
    assert not (tmp_path / "warehouse").exists()
    assert daily_sync(spark, environment) == SyncOutcome(0, 1, 1, 1)
    assert not list((tmp_path / "lock").iterdir())


def test_daily_sync_fails_on_missing_config_or_remote(spark, environment, tmp_path):
    assert daily_sync(spark, {}) == SyncOutcome(1)
    assert daily_sync(
        spark, environment | {"JOBMART_REMOTE": str(tmp_path / "gone")}
    ) == SyncOutcome(1)
    assert not list((tmp_path / "lock").iterdir())


def test_lock_is_stale_after_process_exits_or_lease_expires(spark, tmp_path, caplog):
    with subprocess.Popen([sys.executable, "-c", ""]) as process:
        process.wait()
    (tmp_path / f"lease@{socket.gethostname()}@{process.pid}@a").touch()
    other_host_lease = tmp_path / "lease@another-host@1@b"
    other_host_lease.touch()
    with pytest.raises(LockHeldError, match="another-host"), writer_lock(
        Location(spark, tmp_path)
    ):
        pass
    os.utime(other_host_lease, (0, 0))
    with writer_lock(Location(spark, tmp_path)):
        assert "stale lock" in caplog.text


def test_lock_lease_is_renewed_during_long_run(spark, tmp_path):
    with writer_lock(Location(spark, tmp_path), stale_after=1.5):
        time.sleep(2.5)
        with pytest.raises(LockHeldError), writer_lock(
            Location(spark, tmp_path), stale_after=1.5
        ):
            pass


def test_cli_end_to_end_from_sync_to_report(
    spark, environment, tmp_path, monkeypatch, capsys
):
    for name, value in environment.items():
        monkeypatch.setenv(name, value)
    warehouse = environment["JOBMART_WAREHOUSE"]
    remote = environment["JOBMART_REMOTE"]
    assert main(["init", warehouse]) == 0
    assert main(["sync"]) == 0
    assert main(["load-snapshot", warehouse, remote, "ITC4_2026_4"]) == 1
    with writer_lock(Location(spark, environment["JOBMART_LOCK_DIR"])):
        assert main(["load-folder", warehouse, remote]) == 3
    assert main(["load-folder", warehouse, remote]) == 0

    assert (
        main(["export", warehouse, str(tmp_path / "wide"), "--regions", "ITC41"]) == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "wide" / "postings")).first().general_id == 3
    )
    assert (
        main(
            ["run", "unique_postings", warehouse, "--output", str(tmp_path / "report")]
        )
        == 0
    )
    assert (None, 3, 3, 2) in sorted_rows(spark.read.parquet(str(tmp_path / "report")))
    capsys.readouterr()
    assert (
        main(
            ["sql", warehouse, "SELECT * FROM fact_postings WHERE general_id = ?", "3"]
        )
        == 0
    )
    assert "ITC41_2026_4" in capsys.readouterr().out
    assert main(["jobs"]) == 0
    assert "top_occupations" in capsys.readouterr().out


def test_cli_watch_ingests_downloaded_delivery(spark, environment, tmp_path):
    remote, landing, warehouse = list(environment.values())[:3]
    assert main(["download", remote, landing, "--region", "ITC4"]) == 0
    assert main(["watch", warehouse, landing, str(tmp_path / "state")]) == 0
    assert sorted_rows(Warehouse(spark, warehouse).snapshot_ids()) == [("ITC4_2026_4",)]
