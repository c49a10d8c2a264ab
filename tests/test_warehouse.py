"""Tests for creating, importing, reading and exporting a warehouse."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobmart import (
    Selection,
    Warehouse,
    WarehouseError,
    export,
    open_tables,
    wide_tables,
)
from jobmart.analytics.quality import warehouse_integrity
from jobmart.analytics.skills import green_share_by_macro_sector
from jobmart.jobs import loading, reading
from jobmart.schema import DIMENSIONS, WAREHOUSE_SCHEMAS
from jobmart.statements import expected_sql
from tests.builders import catalogued, make_skill_rows, write_tables
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    sorted_rows,
    run_sql,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def imported_dir(spark, awkward_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("imported"))
    loading.init_warehouse(spark, awkward_dir, warehouse_dir=root)
    return root


def test_initialise_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    with pytest.raises(WarehouseError, match="no warehouse"):
        Warehouse(spark, str(tmp_path))
    warehouse = Warehouse.initialise(spark, str(tmp_path))
    assert len(WAREHOUSE_SCHEMAS) == 14
    for name, schema in WAREHOUSE_SCHEMAS.items():
        assert warehouse.table(name).schema.simpleString() == schema.simpleString()
        assert warehouse.table(name).isEmpty()


def test_import_preserves_all_rows_and_rejects_reimport(
    spark, awkward_dir, imported_dir
):
    source = open_tables(spark, awkward_dir)
    warehouse = Warehouse.initialise(spark, imported_dir)
    for name in WAREHOUSE_SCHEMAS:
        assert_same_rows(warehouse.table(name), source.table(name))
    with pytest.raises(WarehouseError, match="already holds data"):
        warehouse.import_tables({"dim_sector": source.table("dim_sector")})


def test_snapshot_ids_round_trip_as_partition_values(spark, tmp_path):
    snapshot_ids = ["", "05", "1e3", " ", "a/b=c%20", "*", "null"]
    rows = [
        row
        for snapshot_id in snapshot_ids
        for row in make_skill_rows({"1": ["s"]}, snapshot_id)
    ]
    source_dir = write_tables(tmp_path / "in", fact_skills=rows)
    root = str(tmp_path / "out")
    loading.init_warehouse(spark, source_dir, warehouse_dir=root)
    assert_same_rows(Warehouse(spark, root).skills(), [row.values() for row in rows])


def test_reports_match_between_warehouse_and_plain_tables(
    spark, awkward_dir, imported_dir
):
    for job in (
        green_share_by_macro_sector,
        reading.read_skills_joined,
        reading.adhoc_sql,
    ):
        assert_same_table(
            job(spark, imported_dir), run_sql(awkward_dir, expected_sql(job))
        )


def test_region_filter_prunes_skill_partitions_without_broadcast_join(
    spark, configure, awkward_dir, imported_dir, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = reading.read_skills_joined(spark, imported_dir)
    result.explain("formatted")
    assert re.search("PartitionFilters: .*array_contains", capsys.readouterr().out)
    assert_same_table(
        result, run_sql(awkward_dir, expected_sql(reading.read_skills_joined))
    )


def test_overwrite_is_idempotent_and_preserves_dimension_rows(
    spark, awkward_dir, tmp_path
):
    expected = run_sql(awkward_dir, expected_sql(loading.overwrite_snapshots))
    for _ in range(2):
        result = loading.overwrite_snapshots(
            spark, awkward_dir, warehouse_dir=str(tmp_path)
        )
        assert_same_table(result, expected)
    before = open_tables(spark, awkward_dir)
    after = open_tables(spark, str(tmp_path))
    entries = after.dimension_entries(DIMENSIONS)
    assert before.dimension_entries(DIMENSIONS).exceptAll(entries).isEmpty()
    assert entries.count() == entries.select("dim_table", "dim_key").distinct().count()
    assert_same_rows(after.snapshots().select("snapshot_id"), before.snapshot_ids())


@pytest.mark.parametrize(
    "job", [loading.upsert_posting_dimensions, loading.upsert_skill_dimension]
)
def test_dimension_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run, second_run = (
        job(spark, awkward_dir, warehouse_dir=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run.drop("added_by"), first_run.drop("added_by"))
    assert second_run.filter("added_by IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "selection",
    [
        Selection(),
        Selection(snapshots=[]),
        Selection(months=[]),
        Selection(
            snapshots=["ITC4_2026_2", "ITC4_2026_2", "ITC7_2026_2", "itc4_2026_1"]
        ),
        Selection(snapshots=["not a/valid=id%", "ITC4_*"]),
        Selection(regions=["ITK1", ""]),
        Selection(years=[2026], months=[2, 8]),
        Selection(
            snapshots=["ITC4_2025_08", "ITC4_2026_1"], regions=["ITC4"], months=[8]
        ),
    ],
)
def test_selection_returns_rows_matching_all_filters(
    spark, awkward_dir, imported_dir, selection
):
    catalogue = {
        row["snapshot_id"]: row for row in read_stored_rows(awkward_dir, "dim_snapshot")
    }

    def is_selected(row: dict) -> bool:
        snapshot = catalogue.get(row["snapshot_id"], {})
        values = (
            row["snapshot_id"],
            row["region_code"],
            snapshot.get("year"),
            snapshot.get("month"),
        )
        return all(
            allowed is None or v in allowed
            for v, allowed in zip(values, vars(selection).values())
        )

    expected = map(
        dict.values, filter(is_selected, read_stored_rows(awkward_dir, "fact_postings"))
    )
    assert_same_rows(open_tables(spark, imported_dir).postings(selection), expected)


def test_selection_rejects_scalar_filter_value():
    with pytest.raises(TypeError, match="regions"):
        Selection(regions="ITC4")


def test_sql_parameter_binding_prevents_injection(spark, imported_dir):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    statement = "SELECT ? AS given, count(*) FROM FACT_POSTINGS WHERE source = ?"
    result = open_tables(spark, imported_dir).sql(statement, payload, payload)
    assert sorted_rows(result) == [(payload, 0)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_exports_are_sorted_by_id(
    spark, configure, awkward_dir, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = open_tables(spark, awkward_dir)
    exported = export(tables, str(tmp_path))
    for name, expected in wide_tables(tables)._asdict().items():
        files = sorted(Path(tmp_path, name).glob("*.parquet"))
        ids = [
            general_id
            for file in files
            for general_id in pq.read_table(file)["general_id"].to_pylist()
        ]
        assert len(files) > 1 and ids == sorted(ids)
        assert_same_rows(getattr(exported, name), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_wide_table_raises_on_non_integer_id(spark, configure, tmp_path, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    row = {"snapshot_id": "AA_2025_1", "general_id": "12.5", "companyname": "Acme"}
    with pytest.raises(Exception, match="not a 64-bit integer: 12.5"):
        reading.normalised_companies(
            spark, write_tables(tmp_path, fact_postings=[row])
        ).collect()


def test_integrity_check_detects_catalogued_facts_missing_from_storage(spark, tmp_path):
    postings = [{"snapshot_id": "AA_2025_1", "general_id": "1"}]
    catalogue = catalogued("AA_2025_1", "AA_2025_2")
    source_dir = write_tables(
        tmp_path / "in", dim_snapshot=catalogue, fact_postings=postings
    )
    warehouse = Warehouse.initialise(spark, str(tmp_path / "out"))
    warehouse.import_tables(
        {"dim_snapshot": open_tables(spark, source_dir).table("dim_snapshot")}
    )
    report = warehouse_integrity(spark, str(tmp_path / "out")).select(
        "snapshot_id", "intact"
    )
    assert sorted_rows(report) == [("AA_2025_1", False), ("AA_2025_2", True)]


def test_integrity_check_detects_duplicate_dimension_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_snapshot=catalogued("AA_2025_1", "AA_2025_2"),
        dim_geography=[
            {"idcity": code, "city": city} for code, city in ("1a", "1b", "2c")
        ],
        dim_esco_skill=[{"idescoskill_level_3": key} for key in "xxy"],
        fact_postings=[
            {
                "snapshot_id": "AA_2025_1",
                "general_id": "1",
                "idcity": "1",
                "idsector": "1",
            },
            {"snapshot_id": "AA_2025_2", "general_id": "1", "idcity": "2"},
        ],
        fact_skills=make_skill_rows({"1": "xy"})
        + make_skill_rows({"1": "y"}, "AA_2025_2"),
    )
    report = warehouse_integrity(spark, data_dir)
    assert_same_rows(
        report.select("snapshot_id", "n_ambiguous_codes", "intact"),
        [("AA_2025_1", 2, False), ("AA_2025_2", 0, True)],
    )
    assert_same_table(report, run_sql(data_dir, expected_sql(warehouse_integrity)))
