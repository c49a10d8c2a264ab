"""Test ingesting archive directories into a warehouse."""

from datetime import date

import pytest

from jobmart import (
    Ingestion,
    Selection,
    SnapshotRejected,
    Warehouse,
    WarehouseError,
    ZippedDeliveries,
    __version__,
    load_folder,
    load_snapshot,
    open_folder,
    wide_tables,
)
from jobmart.analytics.quality import warehouse_integrity
from jobmart.schema import SKILL, WAREHOUSE_SCHEMAS
from tests.builders import company, make_delivery, make_posting, skill, write_files
from tests.compare import sorted_rows

JANUARY_DELIVERY = make_delivery(
    "AA_2026_1",
    [
        make_posting(
            "1", ("2026", "1", "3"), idcity="009", city="Only in a discarded capture"
        ),
        make_posting(
            "1", ("2026", "1", "20"), idcity="001", city="Newest", salaryvalue=" 2.5e4 "
        ),
        make_posting(
            "2",
            ("2026", "1", "9"),
            idcity="001",
            city="Older",
            idcontract="",
            contract="n/a",
        ),
        make_posting(
            "3", ("2026", "2", "30"), idcity="", city="Nowhere", salaryvalue="1200,50"
        ),
    ],
    [
        company("1", "Acme"),
        company("1", "Second"),
        company("2", ""),
        company("9", "Unknown"),
    ],
    [
        skill("1", "s1", escoskill_level_3=""),
        skill("1", "s1", escoskill_level_3="welding"),
        skill("2", "s1"),
        skill(None, "s2", escoskill_level_3="without a posting id"),
    ],
)
FEBRUARY_DELIVERY = make_delivery(
    "AA_2026_2",
    [
        make_posting("1", idcity="001", city="Renamed"),
        make_posting("4", idcity="002", city="Added"),
    ],
    skills=[skill("4", "s1", escoskill_level_3="renamed"), skill("4", "s3")],
)
ORPHAN_SKILL_DELIVERY = make_delivery(
    "AA_2025_12",
    [make_posting("5", idcity="002", city="Rejected")],
    skills=[skill("6", "s4")],
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.initialise(spark, str(tmp_path / "the warehouse"))


def read_warehouse_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: sorted_rows(warehouse.table(name).drop("ingested_at"))
        for name in WAREHOUSE_SCHEMAS
    }


def labels(warehouse: Warehouse, table_name: str) -> dict[str, str]:
    return {row[0]: row[1] for row in sorted_rows(warehouse.table(table_name))}


def test_load_snapshot_populates_facts_dimensions_and_catalogue(warehouse, tmp_path):
    result = load_snapshot(
        warehouse,
        write_files(tmp_path / "in", JANUARY_DELIVERY, FEBRUARY_DELIVERY),
        "AA_2026_1",
    )
    assert (result.n_postings, result.n_skills) == (3, 2)
    postings_df = warehouse.postings().select(
        "general_id", "grab_date", "salaryvalue", "companyname"
    )
    assert sorted_rows(postings_df) == [
        ("1", date(2026, 1, 20), 25000.0, "Acme"),
        ("2", date(2026, 1, 9), None, ""),
        ("3", None, None, None),
    ]
    assert labels(warehouse, "dim_geography") == {"001": "Newest"}
    assert labels(warehouse, "dim_contract") == {"": "n/a"}
    assert labels(warehouse, "dim_salary") == {}
    assert labels(warehouse, "dim_esco_skill") == {
        "s1": "welding",
        "s2": "without a posting id",
    }
    assert sorted_rows(warehouse.snapshots()) == [
        ("AA_2026_1", "AA", 2026, 1, result.ingested_at, 3, 2)
        + ("AA_2026_1_postings.zip", "AA_2026_1_skills.zip", __version__)
    ]
    assert [df.count() for df in wide_tables(warehouse, Selection(years=[2026]))] == [
        3,
        2,
        1,
    ]
    assert [df.count() for df in wide_tables(warehouse, Selection(years=[2099]))] == [
        0,
        0,
        0,
    ]


def test_incremental_load_with_restart_matches_bulk_load(spark, warehouse, tmp_path):
    source_dir = write_files(
        tmp_path / "in", JANUARY_DELIVERY, FEBRUARY_DELIVERY, ORPHAN_SKILL_DELIVERY
    )
    load_folder(warehouse, source_dir)
    assert labels(warehouse, "dim_geography") == {"001": "Newest", "002": "Added"}
    assert labels(warehouse, "dim_esco_skill").keys() == {"s1", "s2", "s3"}
    assert labels(warehouse, "dim_esco_skill")["s1"] == "welding"

    incremental_warehouse = Warehouse.initialise(spark, str(tmp_path / "stepwise"))
    deliveries = ZippedDeliveries(open_folder(spark, source_dir))
    loads = Ingestion(incremental_warehouse, deliveries, n_loads=3).staged_loads()
    next(loads).publish()
    next(loads).publish()
    rows_before_restart = read_warehouse_rows(incremental_warehouse)
    next(loads)
    assert list(
        (tmp_path / "stepwise").glob("fact_skills/*/snapshot_id=AA_2026_2/*.parquet")
    )

    restarted_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    assert read_warehouse_rows(restarted_warehouse) == rows_before_restart
    assert sorted_rows(
        load_folder(restarted_warehouse, source_dir).select("snapshot_id", "status")
    ) == [
        ("AA_2025_12", "orphan_skills"),
        ("AA_2026_1", "skipped"),
        ("AA_2026_2", "ingested"),
    ]
    assert read_warehouse_rows(restarted_warehouse) == read_warehouse_rows(warehouse)
    integrity_df = warehouse_integrity(spark, str(restarted_warehouse.root))
    assert sorted_rows(integrity_df.select("intact")) == [(True,), (True,)]


def test_overwrite_is_explicit_and_atomic(warehouse, tmp_path):
    load_snapshot(
        warehouse, write_files(tmp_path / "first", JANUARY_DELIVERY), "AA_2026_1"
    )
    original_rows = read_warehouse_rows(warehouse)
    pinned_view = warehouse.as_of()
    replacement_dir = write_files(
        tmp_path / "second",
        make_delivery("AA_2026_1", [make_posting("8", idcity="003")]),
    )
    invalid_dir = write_files(
        tmp_path / "faulty",
        make_delivery("AA_2026_1", [make_posting(None, idcity="004")]),
    )

    with pytest.raises(SnapshotRejected, match="already stored"):
        load_snapshot(warehouse, replacement_dir, "AA_2026_1")
    with pytest.raises(SnapshotRejected, match="null_id"):
        load_snapshot(warehouse, invalid_dir, "AA_2026_1", overwrite=True)
    assert read_warehouse_rows(warehouse) == original_rows

    load_snapshot(warehouse, replacement_dir, "AA_2026_1", overwrite=True)
    assert sorted_rows(warehouse.postings().select("general_id")) == [("8",)]
    assert warehouse.skills().isEmpty()
    assert sorted_rows(warehouse.snapshots().select("n_postings", "n_skills")) == [
        (1, 0)
    ]
    assert labels(warehouse, "dim_geography").keys() == {"001", "003"}
    assert warehouse.history().count() == 2
    assert pinned_view.postings().count() == 3
    assert read_warehouse_rows(warehouse.as_of(warehouse.loads()[0])) == original_rows


@pytest.mark.parametrize(
    ("snapshot_id", "complaint"),
    [
        ("anything", "bad_id"),
        ("AA_2026_1\n", "bad_id"),
        ("AA_2030_1", "no archive of kind postings"),
        ("AA_2026_1", "no archive of kind postings_raw,skills"),
        ("AA_2026_2", "AA_2026_2_skills.zip is not a readable zip"),
        ("AA_2025_12", "1 skill facts have no posting"),
    ],
)
def test_invalid_snapshot_raises_and_leaves_warehouse_empty(
    warehouse, tmp_path, snapshot_id, complaint
):
    files = {"AA_2026_1_postings.zip": JANUARY_DELIVERY["AA_2026_1_postings.zip"]}
    files["AA_2026_2_skills.zip"] = b""
    source_dir = write_files(
        tmp_path / "in", FEBRUARY_DELIVERY, ORPHAN_SKILL_DELIVERY, files
    )
    with pytest.raises(SnapshotRejected, match=complaint):
        load_snapshot(warehouse, source_dir, snapshot_id)
    assert not any(read_warehouse_rows(warehouse).values())


def test_empty_folder_logs_warning_and_returns_typed_report(
    warehouse, tmp_path, caplog
):
    report_df = load_folder(warehouse, write_files(tmp_path / "in"))
    assert report_df.isEmpty()
    assert dict(report_df.dtypes)["n_postings"] == "bigint"
    assert "no delivery" in caplog.text


def test_concurrent_loads_reject_second_publish(spark, warehouse):
    loads = [warehouse.begin_load(), warehouse.begin_load()]
    for load in loads:
        load.write("dim_esco_skill", spark.sql(f"SELECT 's1' AS {SKILL}"))
    loads[1].publish()
    with pytest.raises(WarehouseError, match="published meanwhile"):
        loads[0].publish()
    assert warehouse.table("dim_esco_skill").count() == 1
