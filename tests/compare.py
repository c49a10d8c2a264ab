"""Helpers for reading test data and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from jobmart.sources.scratch import get_shared_folder
from jobmart.sources.tables import table_path


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_skill_sets(data_dir: str) -> dict[tuple[str, str], set[str]]:
    """Return the set of stored skills for each posting that has at least one."""
    skill_sets = {}
    for snapshot_id, advert_id, skill in map(
        dict.values, read_stored_rows(data_dir, "fact_skills")
    ):
        skill_sets.setdefault((snapshot_id, advert_id), set()).add(skill)
    return skill_sets


def read_labelled_postings(data_dir: str) -> dict[tuple[str, str], dict]:
    """Return stored postings enriched with period, occupation, macro-sector and validated ``pay``."""
    postings = read_stored_rows(data_dir, "fact_postings")
    for table, join_key, attribute in (
        ("dim_snapshot", "snapshot_id", "year"),
        ("dim_snapshot", "snapshot_id", "month"),
        ("dim_esco_occupation", "idesco_level_5", "idesco_level_4"),
        ("dim_sector", "idsector", "idmacro_sector"),
    ):
        lookup = {
            row[join_key]: row[attribute] for row in read_stored_rows(data_dir, table)
        }
        for row in postings:
            row[attribute] = lookup.get(row[join_key])
    for row in postings:
        row["pay"] = (
            row["salaryvalue"] if 0 < (row["salaryvalue"] or 0) < math.inf else None
        )
    return {(row["snapshot_id"], row["general_id"]): row for row in postings}


def read_logged_reports(spark: SparkSession, caplog, title: str) -> list[Row]:
    """Read the rows of all reports with the given title from the paths in the captured logs."""
    log_entries = (
        record.args for record in caplog.records if record.name.endswith("findings")
    )
    paths = [entry["path"] for entry in log_entries if entry["title"] == title]
    return spark.read.parquet(*paths).collect() if paths else []


def list_scratch_tables(spark: SparkSession) -> set[str]:
    return {
        name for name in get_shared_folder(spark).names() if name.startswith("scratch-")
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the Parquet tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a list of tuples in canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def floats_last_key(row: tuple) -> list:
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, result), key=floats_last_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9)
        return left == right

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [*map(_normalize_type, actual_table.schema.types)] == [
        *map(_normalize_type, expected.schema.types)
    ]
    assert_same_rows(actual_table, expected)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_nested(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view")
