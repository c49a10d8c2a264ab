"""Read and extract the supplier's zip archives, each of which must contain exactly one entry.

Spark has no zip reader, and compressed entries are not splittable. Each archive is therefore
streamed by a single task in constant memory, with the archives distributed across the cluster.
"""

import hashlib
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, lit, regexp_extract, when
from pyspark.sql.types import IntegerType, LongType

from jobmart.schema import ARCHIVE_KINDS, struct_of
from jobmart.sources.folders import create_whole, map_files, digest_stream
from jobmart.sources.scratch import materialise
from jobmart.sources.storage import Location

_ARCHIVE_NAME = rf"(?s)\A(.*)_({'|'.join(ARCHIVE_KINDS)})\.zip\z"
_MAX_STEM_LENGTH = 200

# Errors raised for corrupt, encrypted or unsupported zips. Storage errors are excluded: they fail
# the task, so that Spark retries it instead of rejecting a valid archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_ERROR_MESSAGE = "Invalid data stream"

_UNPACK_RESULT_SCHEMA = struct_of(
    "file_name",
    "status",
    ("n_entries", IntegerType()),
    "entry_name",
    ("entry_bytes", LongType()),
    "entry_sha256",
    "entry_path",
)


class InvalidArchiveError(Exception):
    """Raised when an archive cannot be loaded. The message gives the reason."""


class EntryCountError(InvalidArchiveError):
    """Raised when a zip is readable but does not contain exactly one entry."""

    def __init__(self, n_entries: int):
        super().__init__(f"has {n_entries} entries instead of one")
        self.n_entries = n_entries


def filter_delivery_archives(
    files: DataFrame,
    region: str | None = None,
    snapshots: Collection[str] | None = None,
) -> DataFrame:
    """Filter to files named ``<id>_<kind>.zip`` and add ``kind`` and ``snapshot_id`` columns.

    No validation is performed. ``region`` and ``snapshots`` are applied as simple predicates on
    the file name, so a packed folder can push them down and skip the contents of other files.
    """
    name = col("file_name")
    if region is not None:
        files = files.filter(name.startswith(f"{region}_"))
    if snapshots is not None:
        suffixes = [kind.suffix for kind in ARCHIVE_KINDS.values()]
        files = files.filter(
            name.isin(
                [
                    snapshot_id + suffix
                    for snapshot_id in snapshots
                    for suffix in suffixes
                ]
            )
        )
    return files.filter(name.rlike(_ARCHIVE_NAME)).withColumns(
        {
            "snapshot_id": regexp_extract("file_name", _ARCHIVE_NAME, 1),
            "kind": regexp_extract("file_name", _ARCHIVE_NAME, 2),
        }
    )


def missing_kinds() -> Column:
    """Return an aggregate column listing a delivery's missing archive kinds, comma-separated."""
    missing = (when(~bool_or(col("kind") == kind), lit(kind)) for kind in ARCHIVE_KINDS)
    return concat_ws(",", *missing).alias("missing_kinds")


@contextmanager
def single_entry(stream: BinaryIO) -> Iterator[BinaryIO]:
    """Open a zip's only entry. Its checksum is verified once it has been read to the end."""
    try:
        with zipfile.ZipFile(stream) as archive:
            entries = archive.infolist()
            if len(entries) != 1:
                if archive.testzip() is not None:
                    raise zipfile.BadZipFile("an entry is damaged")
                raise EntryCountError(len(entries))
            with archive.open(entries[0]) as entry:
                yield entry
    except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
        if (
            not isinstance(error, _CORRUPT_ARCHIVE_ERRORS)
            and str(error) != _BZIP2_ERROR_MESSAGE
        ):
            raise
        raise InvalidArchiveError(f"is not a readable zip ({error})") from error


def _csv_name(archive_name: str) -> str:
    """Derive a safe, unique CSV file name. The sender-controlled entry name may be neither."""
    stem = quote(archive_name.removesuffix(".zip"), safe="")
    if len(stem) > _MAX_STEM_LENGTH:
        stem = hashlib.sha256(stem.encode()).hexdigest()
    return f"{stem}.csv"


def unpack(files: DataFrame, output_dir: str) -> DataFrame:
    """Extract the single entry of each listed zip into ``output_dir``, byte for byte.

    Returns one row per zip, with a ``status`` of ``unpacked``, ``unreadable`` or
    ``wrong_entry_count``. A rejected archive produces no output file and does not fail the job.
    """
    target = Location(files.sparkSession, output_dir)
    target.make_folder()
    folder = str(target)

    def unpack_archive(file: dict, stream: BinaryIO) -> Iterator[dict]:
        name = _csv_name(file["file_name"])
        try:
            with single_entry(stream) as entry, create_whole(
                folder, name
            ) as output_stream:
                n_bytes, sha256 = digest_stream(entry, copy_to=output_stream)
        except EntryCountError as error:
            yield {"status": "wrong_entry_count", "n_entries": error.n_entries}
        except InvalidArchiveError:
            yield {"status": "unreadable"}
        else:
            yield {
                "status": "unpacked",
                "n_entries": 1,
                "entry_name": entry.name,
                "entry_bytes": n_bytes,
                "entry_sha256": sha256,
                "entry_path": f"{folder}/{name}",
            }

    zip_files = files.filter(col("file_name").endswith(".zip"))
    return materialise(map_files(zip_files, unpack_archive, _UNPACK_RESULT_SCHEMA))
