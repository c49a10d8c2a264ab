"""Read zipped CSV files into DataFrames of string columns.

Only decompression is limited to a single task per archive. That task splits the text into blocks
on record boundaries, and Spark shuffles the blocks, so one large delivery is validated and parsed
across the cluster while thousands of small ones are compacted into a few files.
"""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    shiftleft,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType

from jobmart.execution import repartition_for_parallelism
from jobmart.schema import ARCHIVE_KINDS, ArchiveKind, struct_of
from jobmart.sources.archives import (
    InvalidArchiveError,
    filter_delivery_archives,
    single_entry,
)
from jobmart.sources.csv_text import split_into_blocks, parse_block, read_header
from jobmart.sources.findings import report
from jobmart.sources.folders import CHUNK_BYTES, map_files
from jobmart.sources.scratch import ScratchTable

BLOCK_BYTES = 8 << 20
_CODEC = "zstd"
_BLOCK_SCHEMA = struct_of(
    "file_name",
    "snapshot_id",
    "kind",
    ("block_no", IntegerType()),
    ("header", ArrayType(StringType())),
    "separator",
    ("n_bytes", LongType()),
    ("compressed", BinaryType()),
    ("n_records", LongType()),
    "problem",
)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _decompress_block(block: dict) -> bytes:
    return pa.decompress(block["compressed"], block["n_bytes"], _CODEC, asbytes=True)


def _parse(block: dict, csv_bytes: bytes, columns: Sequence[str]) -> pa.Table:
    kind = ARCHIVE_KINDS[block["kind"]]
    return parse_block(csv_bytes, block["header"], block["separator"], kind, columns)


def _split_archive(
    kind: ArchiveKind, stream: BinaryIO, block_bytes: int
) -> Iterator[dict]:
    try:
        with single_entry(stream) as entry:
            header, separator = read_header(entry, kind)
            if missing := sorted(set(kind.required) - set(header)):
                raise InvalidArchiveError(f"lacks the columns {', '.join(missing)}")
            for block_no, csv_bytes in enumerate(
                split_into_blocks(entry, separator, block_bytes)
            ):
                yield {
                    "block_no": block_no,
                    "header": header,
                    "separator": separator,
                    "n_bytes": len(csv_bytes),
                    "compressed": pa.compress(csv_bytes, _CODEC, asbytes=True),
                }
    except InvalidArchiveError as error:
        yield {"problem": str(error)}


def split_archives(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split the delivery archives in a file listing into blocks and repartition the blocks."""

    def split_file(file: dict, stream: BinaryIO) -> Iterator[dict]:
        return _split_archive(ARCHIVE_KINDS[file["kind"]], stream, block_bytes)

    return repartition_for_parallelism(
        map_files(filter_delivery_archives(files_df), split_file, _BLOCK_SCHEMA),
        "file_name",
        "block_no",
    )


def parse_and_validate_block(block: dict, columns: Sequence[str]) -> pa.Table:
    """Parse ``columns`` from a block. Raise :class:`InvalidArchiveError` if any part is invalid."""
    if block["problem"] is not None:
        raise InvalidArchiveError(block["problem"])
    csv_bytes = _decompress_block(block)
    try:
        csv_bytes.decode()
        return _parse(block, csv_bytes, columns)
    except UnicodeDecodeError as error:
        raise InvalidArchiveError("is not UTF-8 text") from error
    except pa.ArrowInvalid as error:
        raise InvalidArchiveError(f"is not well-formed ({error})") from error


def report_invalid_archives(
    parsed_table: ScratchTable, report_dir: str | None
) -> DataFrame:
    """Report and return the archives that have a ``problem``. Requires the ``n_problems`` metric."""
    errors_df = parsed_table.rows.filter(col("problem").isNotNull())
    invalid_df = errors_df.groupBy("file_name", "snapshot_id").agg(
        F.min("problem").alias("problem")
    )
    if not parsed_table.metrics["n_problems"]:
        return invalid_df.limit(0)
    # Read the report back so Spark knows its size and can broadcast it instead of shuffling by file.
    path = report(invalid_df, "unsound archives", report_dir)
    return invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(path)


def _validate_block(block: dict) -> tuple[int | None, str | None]:
    """Return ``(record count, None)`` for a valid block, otherwise ``(None, error message)``."""
    try:
        return parse_and_validate_block(block, ["general_id"]).num_rows, None
    except InvalidArchiveError as error:
        return None, str(error)


def _validate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [_validate_block(block) for block in iter_blocks([batch])]
        for name, values in zip(("n_records", "problem"), zip(*results)):
            field = batch.field(name)
            batch = batch.set_column(
                _BLOCK_SCHEMA.names.index(name), field, pa.array(values, field.type)
            )
        yield batch


class CsvArchives:
    """The delivery archives in a file listing, decompressed and validated once.

    An archive is valid if it is a readable zip whose only entry is well-formed UTF-8 CSV with
    the required columns for its kind. ``unsound`` has one row per invalid archive, with
    ``file_name``, ``snapshot_id`` and ``problem``. Invalid archives produce no records and are
    reported in a table under ``report_dir``.
    """

    def __init__(
        self,
        files_df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        report_dir: str | None = None,
    ):
        blocks_df = split_archives(files_df, block_bytes).mapInArrow(
            _validate_blocks, _BLOCK_SCHEMA
        )
        validated_table = ScratchTable(blocks_df, n_problems=count("problem"))
        self.unsound = report_invalid_archives(validated_table, report_dir)
        self._blocks = validated_table.rows.join(self.unsound, "file_name", "left_anti")

    def records(self, kind: ArchiveKind) -> DataFrame:
        """Return the records with ``snapshot_id`` and a ``row_id`` that increases in file order."""
        block_start = shiftleft(col("block_no").cast("long"), 32)
        blocks_df = self._blocks_of(kind).withColumn("first_row", block_start)
        return _parse_blocks(blocks_df, list(kind.columns))

    def numbered_records(self, kind: ArchiveKind) -> DataFrame:
        """Like :meth:`records`, but with a consecutive, 1-based ``record_no`` within each file."""
        blocks_df = self._blocks_of(kind)
        running_total = F.sum("n_records").over(
            Window.partitionBy("file_name").orderBy("block_no")
        )
        # Compute the running total without the payload, to avoid shuffling a whole file to one task.
        offsets_df = blocks_df.select(
            "file_name",
            "block_no",
            (running_total - col("n_records") + 1).alias("first_row"),
        )
        records_df = _parse_blocks(
            blocks_df.join(offsets_df, ["file_name", "block_no"]), list(kind.columns)
        )
        return records_df.withColumnRenamed("row_id", "record_no")

    def _blocks_of(self, kind: ArchiveKind) -> DataFrame:
        return self._blocks.filter(col("kind") == kind.name)


def _parse_blocks(blocks_df: DataFrame, columns: list[str]) -> DataFrame:
    schema = struct_of("snapshot_id", ("row_id", LongType()), *columns)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            table = _parse(block, _decompress_block(block), columns)
            snapshot_id = pa.repeat(block["snapshot_id"], table.num_rows)
            row_id = np.arange(table.num_rows, dtype=np.int64) + block["first_row"]
            yield from pa.table(
                [snapshot_id, row_id, *table.columns], schema.names
            ).to_batches()

    return blocks_df.mapInArrow(parse_batches, schema)


def build_header_report(files_df: DataFrame) -> DataFrame:
    """Compare the header of each readable single-entry archive with its expected columns."""

    def extract_header(file: dict, stream: BinaryIO) -> Iterator[dict]:
        try:
            with single_entry(stream) as entry:
                try:
                    header, _ = read_header(entry, ARCHIVE_KINDS[file["kind"]])
                except InvalidArchiveError:
                    header = []
                while entry.read(CHUNK_BYTES):
                    pass
        except InvalidArchiveError:
            return
        yield {"header": header}

    def expected_columns(column_group: str) -> Column:
        cases = (
            when(col("kind") == kind.name, lit(list(getattr(kind, column_group))))
            for kind in ARCHIVE_KINDS.values()
        )
        return coalesce(*cases)

    def missing_columns(column_group: str) -> Column:
        return array_join(
            sort_array(array_except(expected_columns(column_group), "header")), ","
        )

    schema = struct_of("file_name", "kind", ("header", ArrayType(StringType())))
    report_df = map_files(
        filter_delivery_archives(files_df), extract_header, schema
    ).select(
        "file_name",
        "kind",
        missing_columns("required").alias("missing_required"),
        missing_columns("optional").alias("missing_optional"),
        size(array_except("header", expected_columns("columns"))).alias("n_extra"),
    )
    return report_df.withColumn("has_required", col("missing_required") == "")
