"""Builders for small test inputs. All adverts, companies and skills in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.schema import ARCHIVE_KINDS, SKILL, SKILLS_FILE, date_fields
from jobmart.sources.tables import FILE_SCHEMAS


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FILE_SCHEMAS[name]))


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in FILE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.pop(name, [])),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def catalogued(*snapshot_ids: str) -> list[dict]:
    """Build a catalogue row for each snapshot ID."""
    parsed_ids = ((raw_id, *raw_id.split("_")) for raw_id in snapshot_ids)
    return [
        {
            "snapshot_id": snapshot_id,
            "region_code": region,
            "year": int(year),
            "month": int(month),
            "ingested_at": datetime(2026, 3, 1, 4, 30),
        }
        for snapshot_id, region, year, month in parsed_ids
    ]


def make_skill_rows(
    skills: Mapping[str, Iterable[str]], snapshot_id: str = "AA_2025_1"
) -> list[dict]:
    """Build skill fact rows from a mapping of advert ID to skills."""
    return [
        {"snapshot_id": snapshot_id, "general_id": advert_id, SKILL: skill}
        for advert_id, advert_skills in skills.items()
        for skill in advert_skills
    ]


def make_posting(
    general_id: str | None, grab_date_parts: Sequence = ("2026", "1", "10"), **fields
) -> dict:
    """Build a raw posting record."""
    return {
        "general_id": general_id,
        **dict(zip(date_fields("grab_date"), grab_date_parts)),
        **fields,
    }


def skill(general_id: str | None, key: str | None, **fields) -> dict:
    """Build a raw skill record."""
    return {"general_id": general_id, SKILL: key, **fields}


def company(general_id: str | None, name: str | None) -> dict:
    """Build a raw company record."""
    return {"general_id": general_id, "companyname": name}


def make_csv_bytes(
    header: Sequence[str],
    records: Iterable[dict],
    separator: str = ",",
    line_end: str = "\n",
    byte_order_mark: bool = False,
) -> bytes:
    """Encode records as CSV, writing nulls as unquoted empty fields and quoting ambiguous values."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = value in ("", "NA") or any(
            char in value for char in f'"\r\n{separator}'
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    rows = [
        header,
        *([record.get(name.lower()) for name in header] for record in records),
    ]
    text = "".join(separator.join(map(format_field, row)) + line_end for row in rows)
    return text.encode("utf-8-sig" if byte_order_mark else "utf-8")


def make_zip_bytes(
    *entries: bytes, name: str = "data.csv", method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for i, entry in enumerate(entries):
            archive.writestr(name if i == 0 else f"extra{i}.txt", entry)
    return buffer.getvalue()


def make_delivery(
    snapshot_id: str,
    postings: Iterable[dict] = (),
    companies: Iterable[dict] = (),
    skills: Iterable[dict] = (),
    **dialect,
) -> dict[str, bytes]:
    """Build the three archives of a delivery, keyed by file name."""
    files = {}
    for kind, records in zip(ARCHIVE_KINDS.values(), (postings, companies, skills)):
        header = [
            name.upper() if kind is SKILLS_FILE else name for name in kind.columns
        ]
        files[snapshot_id + kind.suffix] = make_zip_bytes(
            make_csv_bytes(header, records, **dialect)
        )
    return files


def write_files(folder: Path, *file_groups: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for files in file_groups:
        for name, content in files.items():
            (folder / name).write_bytes(content)
    return str(folder)


def packed(folder: str, files: Mapping[str, bytes]) -> list[dict]:
    """Build a ``drop_files`` row for each file."""
    return [
        {
            "file_name": name,
            "folder": folder,
            "size_bytes": len(content),
            "modified_at": datetime(2026, 4, 1 + len(content) % 28),
            "content": content,
        }
        for name, content in files.items()
    ]
