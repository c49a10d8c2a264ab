"""Test imports, snapshot removal, storage cleanup and downstream tables on a populated warehouse."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from jobmart import (
    Ingestion,
    MonthlyTable,
    Warehouse,
    WarehouseError,
    ZippedDeliveries,
    cli,
    import_checked,
    load_folder,
    open_folder,
    open_tables,
    reclaim,
    wide_tables,
    withdraw_snapshots,
)
from jobmart.analytics.quality import warehouse_integrity
from jobmart.jobs.loading import ingest_all_drops, ingest_restart
from jobmart.jobs.upkeep import checked_import, skill_demand
from jobmart.schema import DIMENSIONS, PRIMARY_KEYS, SKILL_DICTIONARY, WAREHOUSE_SCHEMAS
from jobmart.sources.storage import CommitLog
from jobmart.sources.warehouse import Load
from tests.builders import (
    catalogued,
    make_delivery,
    make_posting,
    skill,
    make_skill_rows,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows, sorted_rows, read_stored_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with three monthly snapshots, each holding one posting with skill ``s``."""
    snapshot_ids = ("AA_2025_12", "AA_2026_1", "AA_2026_2")
    tables = {
        "dim_snapshot": catalogued(*snapshot_ids),
        "fact_postings": [
            {"snapshot_id": snapshot_id, "general_id": "1"}
            for snapshot_id in snapshot_ids
        ],
        "fact_skills": [
            row
            for snapshot_id in snapshot_ids
            for row in make_skill_rows({"1": "s"}, snapshot_id)
        ],
    }
    source = open_tables(spark, write_tables(tmp_path / "stored", **tables))
    target = Warehouse.initialise(spark, str(tmp_path / "warehouse"))
    target.import_tables({name: source.table(name) for name in tables})
    return target


def write_delivery(folder: Path, snapshot_id: str, key: str) -> str:
    files = make_delivery(
        snapshot_id, [make_posting("2", idcity=key)], skills=[skill("2", key)]
    )
    return write_files(folder / key, files)


def read_snapshot_skills(warehouse: Warehouse) -> list[tuple]:
    return sorted_rows(warehouse.skills().drop("general_id"))


def test_ingesting_snapshot_preserves_its_uncatalogued_facts(spark, tmp_path):
    snapshot_ids = ("AA_2026_1", "AA_2026_2", "AA_2026_3")
    data_dir = write_tables(
        tmp_path / "in",
        fact_postings=[
            {"snapshot_id": snapshot_id, "general_id": "1"}
            for snapshot_id in snapshot_ids
        ],
        fact_skills=make_skill_rows({"1": "a", "2": "b"}, snapshot_ids[0])
        + make_skill_rows({"9": "a"}, snapshot_ids[2]),
        drop_postings=[
            make_posting("212"[n], snapshot_id=snapshot_ids[n], row_id=n)
            for n in range(3)
        ],
        drop_skills=make_skill_rows({"1": "ac", "2": "bd"}, snapshot_ids[0]),
    )
    root = str(tmp_path / "out")
    assert sorted_rows(ingest_all_drops(spark, data_dir, warehouse_dir=root)) == [
        ("AA_2026_1", "ingested", 1, 2, 0),
        ("AA_2026_2", "stored_key", None, None, None),
        ("AA_2026_3", "orphan_skills", None, None, None),
    ]
    loaded_warehouse = Warehouse(spark, root)
    assert (loaded_warehouse.postings().count(), loaded_warehouse.skills().count()) == (
        4,
        5,
    )
    assert ("AA_2026_1", True) in sorted_rows(
        warehouse_integrity(spark, root)["snapshot_id", "intact"]
    )


def test_ingest_restart_interrupts_valid_snapshot_even_if_last_load_is_invalid(
    spark, tmp_path
):
    records = [
        make_posting("1", snapshot_id="AA_2026_1", row_id=1),
        make_posting(None, snapshot_id="ZZ_2026_1"),
    ]
    data_dir = write_tables(tmp_path / "in", drop_postings=records)
    root = str(tmp_path / "out")
    assert sorted_rows(ingest_restart(spark, data_dir, warehouse_dir=root)) == [
        ("AA_2026_1", 1, 1, 0)
    ]
    assert Warehouse(spark, root).on_storage("fact_postings").count() == 2


def test_exactly_one_concurrent_writer_commits(warehouse, monkeypatch):
    original_publish = CommitLog.publish

    def publish_with_delay(commit_log: CommitLog, attempt: str) -> None:
        time.sleep(0.5)
        original_publish(commit_log, attempt)

    monkeypatch.setattr(CommitLog, "publish", publish_with_delay)
    loads = [warehouse.begin_load() for _ in range(4)]
    with ThreadPoolExecutor(len(loads)) as pool:
        futures = [pool.submit(load.publish) for load in loads]
    error_types = [type(future.exception()) for future in futures if future.exception()]
    assert error_types == [WarehouseError] * 3
    assert len(warehouse.loads()) == 2


def test_import_tables_rejects_duplicate_dimension_keys(spark, tmp_path):
    df = spark.createDataFrame(
        [("1", "a"), ("1", "b")], "idcontract string, contract string"
    )
    warehouse = Warehouse.initialise(spark, str(tmp_path))
    with pytest.raises(WarehouseError, match="repeated") as exc_info:
        warehouse.import_tables({"dim_contract": df})
    assert sorted_rows(spark.read.parquet(str(exc_info.value).split()[-1])) == [
        ("dim_contract", "1", 2)
    ]
    assert not warehouse.holds_data()


def test_checked_import_is_atomic_and_reports_all_key_violations(spark, warehouse):
    def run_import(*keys: str | None):
        facts = [("AA_2026_1", "1", key) for key in keys]
        tables = {"fact_skills": facts, "dim_contract": [("", "none")]}
        dfs = {
            name: spark.createDataFrame(tables[name], WAREHOUSE_SCHEMAS[name])
            for name in tables
        }
        return import_checked(warehouse, dfs)

    result = run_import("s", "s", "t", "t", "u", None)
    violations_df = spark.read.parquet(result.report).selectExpr("key[2]", "fault")
    assert_same_rows(
        violations_df,
        [("s", "repeated"), ("s", "stored"), ("t", "repeated"), (None, "null_key")],
    )
    assert not result.accepted and ("fact_skills", 6, 1, 2, 1) in sorted_rows(
        result.summary
    )
    assert (
        warehouse.table("dim_contract").isEmpty()
        and len(read_snapshot_skills(warehouse)) == 3
    )
    assert run_import("t", "u").accepted
    assert (
        sorted_rows(warehouse.table("dim_contract")) == [("", "none")]
        and len(read_snapshot_skills(warehouse)) == 5
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_import_job_counts_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source = open_tables(spark, data_dir)
    postings, skills = (
        read_stored_rows(data_dir, name) for name in ("drop_postings", "drop_skills")
    )
    raw_tables = {"fact_postings": postings, "fact_skills": skills, "dim_snapshot": []}
    for dim in DIMENSIONS:
        records = skills if dim is SKILL_DICTIONARY else postings
        raw_tables[dim.table] = {
            tuple(map(row.get, dim.columns)): row for row in records
        }.values()
    prepared_tables = {
        name: source.table(name).select(key_columns).collect()
        for name, key_columns in PRIMARY_KEYS.items()
    }

    expected = []
    stored_keys = {name: set() for name in PRIMARY_KEYS}
    for import_no, input_tables in enumerate([prepared_tables, raw_tables], start=1):
        counts, non_null_keys = {}, {}
        for name, key_columns in PRIMARY_KEYS.items():
            keys = [
                tuple(row[column] for column in key_columns)
                for row in input_tables[name]
            ]
            non_null_keys[name] = Counter(key for key in keys if None not in key)
            n_duplicates = sum(n > 1 for n in non_null_keys[name].values())
            n_stored = len(non_null_keys[name].keys() & stored_keys[name])
            counts[name] = (
                len(keys),
                len(keys) - non_null_keys[name].total(),
                n_duplicates,
                n_stored,
            )
        accepted = not any(any(table_counts[1:]) for table_counts in counts.values())
        for name in PRIMARY_KEYS:
            stored_keys[name].update(non_null_keys[name] if accepted else ())
            expected.append(
                (import_no, name, *counts[name], accepted, len(stored_keys[name]))
            )
    assert_same_rows(checked_import(spark, data_dir), expected)


def test_snapshots_can_be_removed_and_reloaded(warehouse, tmp_path):
    assert cli.main(["remove", str(warehouse.root), "--keep-months", "2"]) == 0
    assert sorted_rows(withdraw_snapshots(warehouse, ["AA_2026_1", "unknown"])) == [
        ("AA_2026_1",)
    ]
    loads = warehouse.loads()
    assert (
        withdraw_snapshots(warehouse, ["AA_2026_1"]).isEmpty()
        and warehouse.loads() == loads
    )
    assert sorted_rows(warehouse.snapshots().select("snapshot_id")) == [("AA_2026_2",)]
    load_folder(warehouse, write_delivery(tmp_path, "AA_2026_1", "t"))
    assert read_snapshot_skills(warehouse) == [("AA_2026_1", "t"), ("AA_2026_2", "s")]


def test_reclaim_deletes_only_obsolete_data_from_current_run(
    spark, warehouse, tmp_path, monkeypatch
):
    def stage_load(snapshot_id: str, key: str):
        deliveries = ZippedDeliveries(
            open_folder(spark, write_delivery(tmp_path, snapshot_id, key))
        )
        return next(Ingestion(warehouse, deliveries, overwrite=True).staged_loads())

    other_run_load = stage_load("AA_2026_3", "t")
    monkeypatch.delitem(Load.of_this_run, other_run_load.load.id)
    stage_load("AA_2026_1", "u").publish()
    withdraw_snapshots(warehouse, ["AA_2026_1"])
    stage_load("AA_2026_4", "v").load.abandon()
    in_progress_load = stage_load("AA_2026_5", "w")
    visible_rows = read_snapshot_skills(warehouse)

    reclaim(warehouse)
    assert read_snapshot_skills(warehouse) == visible_rows
    assert sorted(
        row[2] for row in sorted_rows(warehouse.on_storage("fact_skills"))
    ) == list("sstw")
    assert [
        row[0] for row in sorted_rows(warehouse.on_storage("dim_geography"))
    ] == list("tuw")
    remaining_df = reclaim(warehouse).select("load_id", "freed").distinct()
    assert sorted_rows(remaining_df) == [(other_run_load.load.id, False)]
    in_progress_load.publish()
    assert read_snapshot_skills(warehouse) == [*visible_rows, ("AA_2026_5", "w")]


def test_refresh_recomputes_only_changed_months(warehouse, tmp_path, monkeypatch):
    def list_month_partitions() -> list[str]:
        return sorted(path.name for path in tmp_path.glob("demand/rows/*/*/month=*"))

    demand = MonthlyTable(warehouse, str(tmp_path / "demand"), skill_demand)
    assert demand.rows().isEmpty() and (demand.refresh(), demand.refresh()) == (3, 0)
    rows_before = sorted_rows(demand.rows())
    load_folder(warehouse, write_delivery(tmp_path, "AA_2026_1", "t"), overwrite=True)
    withdraw_snapshots(warehouse, ["AA_2025_12"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "publish", lambda *_: 1 / 0)
        demand.refresh()
    assert sorted_rows(demand.rows()) == rows_before
    assert demand.refresh() == 2
    assert sorted_rows(demand.rows()) == [
        (2026, 1, None, "t", 1),
        (2026, 2, None, "s", 1),
    ]
    assert list_month_partitions() == ["month=1"] * 3 + ["month=12", "month=2"]


def test_wide_tables_can_be_sorted_by_id_without_export(spark, configure, awkward_dir):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = open_tables(spark, awkward_dir)
    for sorted_df, unsorted_df in zip(
        wide_tables(tables, in_id_order=True), wide_tables(tables)
    ):
        ids = [row.general_id for row in sorted_df.collect()]
        assert ids == sorted(ids)
        assert_same_rows(sorted_df, unsorted_df)
