"""Brute-force reference implementations for reading supplier files, independent of library logic."""

import io
import re
import zipfile
from typing import NamedTuple

from jobmart.schema import ARCHIVE_KINDS, SKILL
from tests.compare import read_stored_rows

VALID_ID_PATTERN = r"[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}"
KINDS = ("postings", "postings_raw", "skills")


class IngestOutcome(NamedTuple):
    status: str
    n_postings: int | None = None
    n_skills: int | None = None


def read_folder_files(data_dir: str, folder: str) -> dict[str, bytes]:
    rows = read_stored_rows(data_dir, "drop_files")
    return {row["file_name"]: row["content"] for row in rows if row["folder"] == folder}


def stored_ids(data_dir: str) -> set[str]:
    return {row["snapshot_id"] for row in read_stored_rows(data_dir, "dim_snapshot")}


def archive_names(snapshot_id: str) -> list[str]:
    return [f"{snapshot_id}_{kind}.zip" for kind in KINDS]


def delivered_ids(files: dict[str, bytes]) -> set[str]:
    matches = (
        re.fullmatch(rf"({VALID_ID_PATTERN})_({'|'.join(KINDS)})\.zip", name)
        for name in files
    )
    return {match[1] for match in matches if match}


def complete_ids(files: dict[str, bytes]) -> set[str]:
    return {
        snapshot_id
        for snapshot_id in delivered_ids(files)
        if files.keys() >= set(archive_names(snapshot_id))
    }


def entries(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each ZIP entry, or ``None`` if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(name, archive.read(name)) for name in archive.namelist()]
    except zipfile.BadZipFile:
        return None


def header(csv_bytes: bytes, kind: str) -> list[str]:
    line = re.split(rb"\r?\n", csv_bytes)[0].decode("utf-8-sig")
    return re.split("[,;]", line.lower() if kind == "skills" else line) if line else []


def records(content: bytes, kind: str) -> list[dict] | None:
    """Parse an archive into records, or return ``None`` if it is invalid."""
    zip_entries = entries(content)
    if zip_entries is None or len(zip_entries) != 1:
        return None
    columns = header(zip_entries[0][1], kind)
    try:
        first_line, _, text = zip_entries[0][1].decode().partition("\n")
    except UnicodeDecodeError:
        return None
    if not set(columns) >= set(ARCHIVE_KINDS[kind].required):
        return None

    separator = ";" if ";" in first_line else ","
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|([^"{separator}\r\n]*))({separator}|\r?\n|\Z)'
    )
    rows, position = [[]], 0
    while position < len(text):
        if not (match := field_pattern.match(text, position)):
            return None
        quoted, unquoted, terminator = match.groups()
        value = unquoted if quoted is None else quoted.replace('""', '"')
        is_null = value == "" if kind == "skills" else unquoted in ("", "NA")
        rows[-1].append(None if is_null else value)
        if terminator != separator:
            rows.append([])
        position = match.end()
    if any(len(row) != len(columns) for row in rows[:-1]):
        return None
    row_dicts = (dict(zip(columns, row)) for row in rows[:-1])
    return [
        {name: row.get(name) for name in ARCHIVE_KINDS[kind].columns}
        for row in row_dicts
    ]


def verdict(files: dict[str, bytes], snapshot_id: str) -> IngestOutcome:
    """Return the expected outcome of ingesting a complete delivery."""
    postings, companies, skills = (
        records(files[f"{snapshot_id}_{k}.zip"], k) for k in KINDS
    )
    if None in (postings, companies, skills):
        return IngestOutcome("unsound_archive")
    advert_ids = {record["general_id"] for record in postings}
    skill_facts = {(record["general_id"], record[SKILL]) for record in skills}
    skill_facts = {fact for fact in skill_facts if None not in fact}
    if None in advert_ids:
        return IngestOutcome("null_id")
    if any(advert_id not in advert_ids for advert_id, _ in skill_facts):
        return IngestOutcome("orphan_skills")
    return IngestOutcome("ingested", len(advert_ids), len(skill_facts))


def fetch_delivery(
    remote: dict[str, bytes], landing: dict[str, bytes], snapshot_id: str
) -> list[str]:
    """Copy delivery files to ``landing`` if missing or different in size; return the copied names."""
    names = archive_names(snapshot_id)
    copied = [n for n in names if n not in landing or len(landing[n]) != len(remote[n])]
    landing.update({name: remote[name] for name in copied})
    return copied
