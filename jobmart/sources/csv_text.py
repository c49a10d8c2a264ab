"""Executor-side CSV helpers: read the header, split the data into blocks and parse them with Arrow.

Spark's CSV reader is unsuitable for these files. It does not distinguish a quoted ``"NA"`` from an
unquoted one, does not resolve columns by name when their order varies between files, and reads a
file with multi-line fields in a single task.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv

from jobmart.schema import ArchiveKind
from jobmart.sources.archives import InvalidArchiveError

MAX_RECORD_BYTES = 256 << 20

_LINE_PIECE = 1 << 20
_QUOTE = ord('"')


class RecordTooLongError(Exception):
    """A valid record exceeds the size limit. This fails the job without rejecting the archive."""


def _ends_in_quotes(text: bytes, separators: bytes, begins_in_quotes: bool) -> bool:
    """Whether a text ends inside a quoted field, by Arrow's rule: only a field's first quote opens.

    An even run of quotes never changes the answer. An odd run at the start of a field reverses it,
    and anywhere else leaves the field unquoted. So the last run of that sort usually settles it.
    """
    is_toggled, run_start = False, len(text)
    while (run_end := text.rfind(_QUOTE, 0, run_start)) >= 0:
        run_start = run_end
        while run_start and text[run_start - 1] == _QUOTE:
            run_start -= 1
        if (run_end - run_start) % 2 == 0:
            if run_start and text[run_start - 1] not in separators + b"\r\n":
                return is_toggled
            is_toggled = not is_toggled
    return begins_in_quotes != is_toggled


def _read_to_record_end(
    start: bytes, entry: BinaryIO, separators: bytes, max_bytes: int
) -> bytes:
    """Extend ``start``, which begins at a record boundary, through the next unquoted newline."""
    chunks = [start]
    bytes_read = 0
    pending = start
    in_quotes = False
    while True:
        chunk = entry.readline(_LINE_PIECE)
        bytes_read += len(chunk)
        if bytes_read <= max_bytes:
            chunks.append(chunk)
        text = pending + chunk
        # A run of quotes can span chunks, so carry over trailing quotes and the preceding byte.
        scannable = text.rstrip(b'"') if chunk else text
        in_quotes = _ends_in_quotes(scannable, separators, in_quotes)
        pending = text[max(len(scannable) - 1, 0) :]
        if not chunk or (chunk.endswith(b"\n") and not in_quotes):
            break
    if in_quotes:
        raise InvalidArchiveError("ends inside a quoted field")
    if bytes_read > max_bytes:
        raise RecordTooLongError(
            f"a CSV record is longer than the limit of {max_bytes} bytes"
        )
    return b"".join(chunks)


def read_header(entry: BinaryIO, kind: ArchiveKind) -> tuple[list[str], str]:
    """Consume the header and return its column names and the detected separator."""
    boundary_bytes = b",;" + codecs.BOM_UTF8[-1:]
    line = _read_to_record_end(b"", entry, boundary_bytes, MAX_RECORD_BYTES).decode(
        "utf-8-sig", "replace"
    )
    unquoted = re.sub(r'"[^"]*"', "", line)
    separator = ";" if unquoted.count(";") > unquoted.count(",") else ","
    try:
        names = next(csv.reader(io.StringIO(line, newline=""), delimiter=separator), [])
    except csv.Error as error:
        raise InvalidArchiveError(f"has no CSV header ({error})") from error
    return (
        [name.lower() for name in names] if kind.header_ignores_case else names
    ), separator


def split_into_blocks(
    entry: BinaryIO,
    separator: str,
    block_bytes: int,
    longest_record: int = MAX_RECORD_BYTES,
) -> Iterator[bytes]:
    """Yield the rest of ``entry`` in record-aligned blocks of about ``block_bytes``."""
    while start := entry.read(block_bytes):
        yield _read_to_record_end(start, entry, separator.encode(), longest_record)


def parse_block(
    text: bytes,
    header: Sequence[str],
    separator: str,
    kind: ArchiveKind,
    columns: Sequence[str],
) -> pa.Table:
    """Parse ``columns`` from a CSV block as strings. Columns missing from the header are null."""
    # The blank line keeps Arrow from mistaking the start of a record for a byte order mark.
    return arrow_csv.read_csv(
        pa.BufferReader(b"\n" + text),
        arrow_csv.ReadOptions(
            column_names=header, use_threads=False, block_size=len(text) + 2
        ),
        arrow_csv.ParseOptions(delimiter=separator, newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=columns,
            include_missing_columns=True,
            null_values=kind.null_words,
            strings_can_be_null=True,
            quoted_strings_can_be_null=kind.quoted_can_be_null,
        ),
    )
