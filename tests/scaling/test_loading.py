"""Test that a multi-snapshot load writes each snapshot partition without reading it back."""

from pyspark.sql import DataFrameReader

from jobmart import Warehouse, load_folder
from tests.builders import make_delivery, make_posting, skill, write_files
from tests.compare import sorted_rows


def test_load_does_not_read_back_snapshot_partitions(spark, tmp_path, monkeypatch):
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def capture_paths(reader: DataFrameReader, *paths: str):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    valid_delivery = make_delivery(
        "AA_2026_1", [make_posting("1", idcity="a")], skills=[skill("1", "s")]
    )
    invalid_delivery = make_delivery(
        "AA_2026_2", [make_posting("1", idcity="b")], skills=[skill("2", "t")]
    )
    warehouse = Warehouse.initialise(spark, str(tmp_path / "warehouse"))
    monkeypatch.setattr(DataFrameReader, "parquet", capture_paths)
    report = load_folder(
        warehouse, write_files(tmp_path / "in", valid_delivery, invalid_delivery)
    )
    assert read_paths and not [path for path in read_paths if "/fact_" in path]
    assert [row[1] for row in sorted_rows(report)] == ["ingested", "orphan_skills"]
    assert sorted_rows(warehouse.on_storage("fact_skills").drop("load_id")) == [
        ("AA_2026_1", "1", "s")
    ]
    assert sorted_rows(warehouse.table("dim_geography").select("idcity")) == [("a",)]
