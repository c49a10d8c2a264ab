"""Test reading zipped CSV files. The corrupt archives used here are synthetic."""

import io
import random
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.schema import COMPANIES_FILE, SKILLS_FILE
from jobmart.sources import csv_text
from jobmart.sources.archives import InvalidArchiveError, unpack
from jobmart.sources.csv_text import (
    RecordTooLongError,
    split_into_blocks,
    parse_block,
    read_header,
)
from jobmart.sources.folders import Directory
from jobmart.sources.records import CsvArchives
from tests.builders import company, make_csv_bytes, write_files, make_zip_bytes
from tests.compare import assert_same_rows, read_logged_reports

FIELDS = st.none() | st.text(alphabet='NA",;\r\n\\ é﻿\U0001d4b3', max_size=6)


def parse(csv_bytes: bytes, kind=COMPANIES_FILE, block_bytes: int = 1000) -> list[dict]:
    stream = io.BytesIO(csv_bytes)
    columns = COMPANIES_FILE.columns
    header, separator = read_header(stream, kind)
    return [
        record
        for block in split_into_blocks(stream, separator, block_bytes)
        for record in parse_block(block, header, separator, kind, columns).to_pylist()
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    records=st.lists(st.builds(company, FIELDS, FIELDS), max_size=8),
    header=st.permutations(["general_id", "companyname", "other"]),
    separator=st.sampled_from(",;"),
    line_end=st.sampled_from(["\n", "\r\n"]),
    byte_order_mark=st.booleans(),
    block_bytes=st.integers(1, 40),
)
def test_records_round_trip_for_any_dialect_and_block_size(
    records, header, separator, line_end, byte_order_mark, block_bytes
):
    csv_bytes = make_csv_bytes(header, records, separator, line_end, byte_order_mark)
    assert parse(csv_bytes, block_bytes=block_bytes) == records


@pytest.mark.parametrize(
    ("kind", "names"),
    [
        (COMPANIES_FILE, [None, None, "", "NA", " NA"]),
        (SKILLS_FILE, [None, "NA", None, "NA", " NA"]),
    ],
)
def test_null_markers_depend_on_archive_kind(kind, names):
    csv_bytes = b'general_id,companyname\n1,\n2,NA\n3,""\n4,"NA"\n5, NA'
    assert [record["companyname"] for record in parse(csv_bytes, kind)] == names


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a"",\n', max_size=5), min_size=2, max_size=2), max_size=5
    ),
    st.integers(1, 12),
)
def test_unescaped_quote_handling_is_independent_of_block_size(records, n_bytes):
    csv_bytes = "\n".join(map(",".join, [COMPANIES_FILE.columns, *records])).encode()

    def try_parse(block_bytes: int) -> list[dict] | None:
        try:
            return parse(csv_bytes, block_bytes=block_bytes)
        except (InvalidArchiveError, pa.ArrowInvalid):
            return None

    single_block_result = try_parse(1000)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_text, "_LINE_PIECE", n_bytes)
        assert try_parse(n_bytes) == single_block_result


def test_quote_in_unquoted_field_is_literal():
    csv_bytes = b'general_id,companyname\n1,Pipes 3" Srl\n2,"two\nlines"\n'
    assert parse(csv_bytes, block_bytes=1) == [
        company("1", 'Pipes 3" Srl'),
        company("2", "two\nlines"),
    ]


def test_oversized_record_and_unclosed_quote_raise_distinct_errors():
    record = b'1,"' + b"line\n" * 100
    with pytest.raises(RecordTooLongError, match="limit of 50 bytes"):
        list(split_into_blocks(io.BytesIO(record + b'"\n'), ",", 1, longest_record=50))
    with pytest.raises(InvalidArchiveError, match="inside a quoted field"):
        list(split_into_blocks(io.BytesIO(record), ",", 1, longest_record=50))


def test_large_invalid_archive_report_lists_every_file(spark, tmp_path, caplog):
    files = {f"A{i}_skills.zip": b"not a zip" for i in range(250)}
    listing = Directory(spark, write_files(tmp_path / "in", files)).files()
    CsvArchives(listing, report_dir=str(tmp_path / "reports"))
    reported_files = [
        row.file_name for row in read_logged_reports(spark, caplog, "unsound archives")
    ]
    assert sorted(reported_files) == sorted(files)
    assert any(tmp_path.glob("reports/unsound-archives-*/*.parquet"))


def test_separator_detection_ignores_quoted_column_names():
    csv_bytes = b'"a,b,c,d";"general_id";companyname\nx;007;1,5\n'
    assert parse(csv_bytes) == [company("007", "1,5")]


def test_row_numbers_span_blocks_and_malformed_last_row_rejects_archive(
    spark, tmp_path
):
    records = [company(f"{i:05}", f'line\n"{i}"') for i in range(3000)]
    csv_bytes = make_csv_bytes(COMPANIES_FILE.columns, records)
    files = {
        "A_postings_raw.zip": make_zip_bytes(csv_bytes),
        "B_postings_raw.zip": make_zip_bytes(csv_bytes + b"1,2,3\n"),
    }
    archives = CsvArchives(
        Directory(spark, write_files(tmp_path, files)).files(), block_bytes=2000
    )
    expected = [
        ("A", row_id, *row.values()) for row_id, row in enumerate(records, start=1)
    ]
    assert_same_rows(archives.numbered_records(COMPANIES_FILE), expected)
    assert [row.file_name for row in archives.unsound.collect()] == [
        "B_postings_raw.zip"
    ]


def test_corrupt_zip_never_fails_job_or_produces_corrupt_output(spark, tmp_path):
    rng = random.Random(1)
    csv_bytes = make_csv_bytes(
        COMPANIES_FILE.columns, [company(str(i), "Acme") for i in range(20)]
    )
    files = {}
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        zip_bytes = make_zip_bytes(csv_bytes, method=method)
        for offset in range(len(zip_bytes)):
            corrupt_byte = bytes([zip_bytes[offset] ^ rng.randrange(1, 256)])
            files[f"{method}-flip-{offset}.zip"] = (
                zip_bytes[:offset] + corrupt_byte + zip_bytes[offset + 1 :]
            )
            files[f"{method}-cut-{offset}.zip"] = zip_bytes[:offset]
            files[f"{method}-tail-{offset}.zip"] = zip_bytes[offset:]
    source_dir = Directory(spark, write_files(tmp_path / "zips", files))
    report = unpack(source_dir.files(), str(tmp_path / "csv")).collect()
    assert len(report) == len(files)
    n_unpacked = sum(row.status == "unpacked" for row in report)
    assert [file.read_bytes() for file in (tmp_path / "csv").iterdir()] == [
        csv_bytes
    ] * n_unpacked
