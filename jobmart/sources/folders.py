"""List delivered files as DataFrames and process them in Spark tasks.

A folder is either a directory on shared storage or is packed into a Parquet table with one row
per file. Both use the same listing schema: ``file_name``, ``size_bytes``, ``modified_at``, and
either a ``path`` to stream from or the inline bytes in ``content``.
"""

import hashlib
import io
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, xxhash64
from pyspark.sql.types import BinaryType, LongType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.execution import repartition_for_parallelism
from jobmart.schema import DELIVERY_SCHEMAS, struct_of
from jobmart.sources.scratch import materialise
from jobmart.sources.storage import Location, resolve_arrow_file_system
from jobmart.sources.streams import file_stream_reader, stream_parquet

CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.part")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_SCHEMA = struct_of(
    "file_name",
    ("size_bytes", LongType()),
    ("modified_at", TimestampNTZType()),
    "path",
    ("content", BinaryType()),
)


@dataclass(frozen=True)
class PackedFolder:
    """A logical folder, identified by ``name``, in a Parquet table with one row per file."""

    spark: SparkSession
    table: str
    name: str

    @property
    def address(self) -> str:
        return f"{self.table}#{self.name}"

    def files(self) -> DataFrame:
        all_files = self.spark.read.schema(DELIVERY_SCHEMAS["drop_files"]).parquet(
            self.table
        )
        null_path = lit(None).cast("string")
        folder_files = all_files.where(col("folder") == self.name)
        return folder_files.withColumn("path", null_path).select(_LISTING_SCHEMA.names)

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of ``file_name`` and ``modified_at`` for each new file."""
        all_files = stream_parquet(
            self.spark, self.table, DELIVERY_SCHEMAS["drop_files"]
        )
        return all_files.where(col("folder") == self.name).select(
            "file_name", "modified_at"
        )


@dataclass(frozen=True)
class Directory:
    """A directory on shared storage.

    Older files that were ``packed`` into a table are included in the listing. A file with the
    same name in the directory itself takes precedence.
    """

    spark: SparkSession
    path: str
    packed: PackedFolder | None = None

    def files(self) -> DataFrame:
        # Avoid Spark's binaryFile source: it skips empty files, which must be reported.
        folder = str(Location(self.spark, self.path))
        file_system, fs_path = resolve_arrow_file_system(folder)
        entries = [
            {
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
                "path": f"{folder}/{entry.base_name}",
            }
            for entry in file_system.get_file_info(fs.FileSelector(fs_path))
            if entry.is_file and not _TEMP_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        listing = pa.Table.from_pylist(entries, to_arrow_schema(_LISTING_SCHEMA))
        dir_files = self.spark.createDataFrame(listing, _LISTING_SCHEMA)
        if self.packed is None:
            return dir_files
        return (
            self.packed.files()
            .join(dir_files, "file_name", "left_anti")
            .unionByName(dir_files)
        )

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of ``file_name`` and ``modified_at`` for each new file.

        Files must be moved into the directory atomically. Empty files are ignored.
        """
        files = (
            file_stream_reader(self.spark, _BINARY_FILE_SCHEMA)
            .format("binaryFile")
            .load(self.path)
        )
        return files.select(
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )


Folder = Directory | PackedFolder


def open_folder(spark: SparkSession, address: str | Folder) -> Folder:
    """Resolve ``address``: a directory path, or ``<table>.parquet#<name>`` for a packed folder."""
    if isinstance(address, Folder):
        return address
    table, _, name = str(address).rpartition("#")
    if table.endswith(".parquet"):
        return PackedFolder(spark, table, name)
    return Directory(spark, str(address))


def _open(file: dict) -> BinaryIO:
    if file["path"] is None:
        return io.BytesIO(file["content"])
    file_system, fs_path = resolve_arrow_file_system(file["path"])
    return file_system.open_input_file(fs_path)


@contextmanager
def create_whole(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``name`` on success.

    Each attempt uses a unique temporary file, so retried and speculative tasks cannot collide.
    Temporary files from killed tasks are left behind but excluded from listings.
    """
    file_system, fs_path = resolve_arrow_file_system(folder)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.part"
    output_stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with output_stream:
            yield output_stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{fs_path}/{name}")


def map_files(
    files: DataFrame,
    func: Callable[[dict, BinaryIO], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(file, stream)`` to each listed file in a task and return the rows it yields.

    Columns of ``schema`` missing from a yielded row are taken from the listing, or are null.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, n_bytes = [], 0
            for index in range(batch.num_rows):
                (file,) = batch.slice(index, 1).to_pylist()
                with _open(file) as stream:
                    del file["content"]
                    for row in func(file, stream):
                        rows.append(file | row)
                        n_bytes += sum(
                            len(v) for v in row.values() if isinstance(v, bytes)
                        )
                        if n_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                            rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_for_parallelism(files, xxhash64("file_name")).mapInArrow(
        process_batches, schema
    )


def copy_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Eagerly copy the listed files into ``output_dir`` in parallel and return their names."""
    target = Location(files.sparkSession, output_dir)
    target.make_folder()
    folder = str(target)

    def copy_file(file: dict, stream: BinaryIO) -> Iterator[dict]:
        if "/" in file["file_name"]:
            raise ValueError(f"{file['file_name']!r} is not a plain file name")
        with create_whole(folder, file["file_name"]) as output_stream:
            shutil.copyfileobj(stream, output_stream, CHUNK_BYTES)
        yield {}

    return materialise(map_files(files, copy_file, struct_of("file_name")))


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Read each listed file and return its ``file_name``, ``n_bytes`` and ``sha256``."""

    def digest_file(_: dict, stream: BinaryIO) -> Iterator[dict]:
        n_bytes, sha256 = digest_stream(stream)
        yield {"n_bytes": n_bytes, "sha256": sha256}

    return map_files(
        files, digest_file, struct_of("file_name", ("n_bytes", LongType()), "sha256")
    )


def digest_stream(stream: BinaryIO, copy_to: BinaryIO | None = None) -> tuple[int, str]:
    """Read a stream to the end and return its size in bytes and SHA-256 hex digest."""
    n_bytes, digest = 0, hashlib.sha256()
    while chunk := stream.read(CHUNK_BYTES):
        n_bytes += len(chunk)
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return n_bytes, digest.hexdigest()
