"""Delivery sources for a load: zip archives in a folder, or records unpacked into tables."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, explode, lit
from pyspark.sql.types import ArrayType, LongType, StringType
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.execution import create_empty_df
from jobmart.schema import (
    ARCHIVE_KINDS,
    COMPANIES_FILE,
    POSTINGS_FILE,
    SKILL,
    SKILL_DICTIONARY,
    SKILL_FACT_KEY,
    SKILLS_FILE,
    struct_of,
)
from jobmart.sources.archives import (
    InvalidArchiveError,
    filter_delivery_archives,
    missing_kinds,
)
from jobmart.sources.folders import Folder
from jobmart.sources.records import (
    BLOCK_BYTES,
    parse_and_validate_block,
    split_archives,
    iter_blocks,
    report_invalid_archives,
)
from jobmart.sources.scratch import ScratchTable
from jobmart.sources.tables import read_table

# Union of all columns a load needs from the archives. A row populates only those of its ``part``.
_PARSED_SCHEMA = struct_of(
    "file_name",
    "snapshot_id",
    "part",
    "problem",
    ("row_id", LongType()),
    *POSTINGS_FILE.columns,
    "companyname",
    ("skills", ArrayType(StringType())),
    *SKILL_DICTIONARY.columns,
)
# Approximate memory overhead of a parsed block's columns in bytes, excluding the text itself.
_BLOCK_OVERHEAD = 32 << 10


@dataclass(frozen=True)
class RawRecords:
    """Raw string records for a set of snapshots. ``row_id`` increases in file order."""

    postings: DataFrame
    companies: DataFrame
    skill_keys: DataFrame
    """The three key columns of the skill records."""
    skill_entries: DataFrame
    """``snapshot_id`` and dimension columns of the skill records, possibly deduplicated."""
    unsound: DataFrame
    """``snapshot_id`` and ``problem`` of the snapshots that could not be read."""


class DeliverySource(Protocol):
    """Interface for the input source of a load."""

    def offered(self) -> DataFrame:
        """Return each ``snapshot_id`` with postings, and its ``missing_kinds`` (``''`` if none)."""

    def read(self, snapshots: DataFrame, report_dir: str | None = None) -> RawRecords:
        """Read the records for a DataFrame of snapshot IDs and report any invalid files."""


def _filter_by_snapshots(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    return records.join(snapshots, "snapshot_id", "left_semi")


@dataclass(frozen=True)
class UnpackedDeliveries:
    """A delivery source backed by three tables of already extracted records."""

    postings: DataFrame
    companies: DataFrame
    skills: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "UnpackedDeliveries":
        table_names = ("drop_postings", "drop_companies", "drop_skills")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def offered(self) -> DataFrame:
        return (
            self.postings.select("snapshot_id")
            .distinct()
            .withColumn("missing_kinds", lit(""))
        )

    def read(self, snapshots: DataFrame, report_dir: str | None = None) -> RawRecords:
        skills = _filter_by_snapshots(self.skills, snapshots)
        return RawRecords(
            postings=_filter_by_snapshots(self.postings, snapshots),
            companies=_filter_by_snapshots(self.companies, snapshots),
            skill_keys=skills.select(SKILL_FACT_KEY),
            skill_entries=skills,
            unsound=create_empty_df(
                snapshots.sparkSession, struct_of("snapshot_id", "problem")
            ),
        )


class ZippedDeliveries:
    """The deliveries currently in a folder (three zips each), optionally filtered."""

    def __init__(
        self,
        folder: Folder,
        region: str | None = None,
        snapshots: Collection[str] | None = None,
    ):
        self._archives = filter_delivery_archives(folder.files(), region, snapshots)

    def offered(self) -> DataFrame:
        has_postings = bool_or(col("kind") == POSTINGS_FILE.name).alias("has_postings")
        deliveries = self._archives.groupBy("snapshot_id").agg(
            missing_kinds(), has_postings
        )
        return deliveries.where("has_postings").drop("has_postings")

    def read(self, snapshots: DataFrame, report_dir: str | None = None) -> RawRecords:
        blocks = split_archives(_filter_by_snapshots(self._archives, snapshots))
        parsed = ScratchTable(
            blocks.mapInArrow(_parse_batches, _PARSED_SCHEMA),
            n_problems=count("problem"),
        )

        def select_part(name: str, *columns) -> DataFrame:
            return parsed.rows.where(col("part") == name).select(
                "snapshot_id", *columns
            )

        problem = F.min(concat_ws(" ", "file_name", "problem")).alias("problem")
        return RawRecords(
            postings=select_part(POSTINGS_FILE.name, "row_id", *POSTINGS_FILE.columns),
            companies=select_part(
                COMPANIES_FILE.name, "row_id", *COMPANIES_FILE.columns
            ),
            skill_keys=select_part(
                "skill_keys", "general_id", explode("skills").alias(SKILL)
            ),
            skill_entries=select_part("skill_entries", *SKILL_DICTIONARY.columns),
            unsound=report_invalid_archives(parsed, report_dir)
            .groupBy("snapshot_id")
            .agg(problem),
        )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate and parse each block once for all downstream reads.

    Small archives share batches, as the overhead of such a wide batch would outweigh their data.
    """
    schema = to_arrow_schema(_PARSED_SCHEMA)
    blocks = iter_blocks(batches)
    while tables_by_part := _read_next_parts(blocks):
        for tables in tables_by_part.values():
            combined = pa.concat_tables(tables).combine_chunks()
            padded = pa.concat_tables(
                [schema.empty_table(), combined], promote_options="default"
            )
            yield from padded.to_batches()


def _read_next_parts(blocks: Iterator[dict]) -> dict[str, list[pa.Table]]:
    """Parse blocks until they total ``BLOCK_BYTES`` and return the tables grouped by part."""
    tables_by_part, n_bytes = defaultdict(list), 0
    for block in blocks:
        for part, table in _parse_block_parts(block).items():
            lineage = {
                "file_name": block["file_name"],
                "snapshot_id": block["snapshot_id"],
            }
            for name, value in {**lineage, "part": part}.items():
                table = table.append_column(
                    name, pa.repeat(pa.scalar(value, pa.string()), len(table))
                )
            tables_by_part[part].append(table)
        n_bytes += (block["n_bytes"] or 0) + _BLOCK_OVERHEAD
        if n_bytes >= BLOCK_BYTES:
            break
    return tables_by_part


def _parse_block_parts(block: dict) -> dict[str, pa.Table]:
    kind = ARCHIVE_KINDS[block["kind"]]
    try:
        table = parse_and_validate_block(block, kind.columns)
    except InvalidArchiveError as error:
        return {"fault": pa.table({"problem": [str(error)]})}
    if kind.name != SKILLS_FILE.name:
        row_ids = np.arange(len(table), dtype=np.int64) + (block["block_no"] << 32)
        return {kind.name: table.append_column("row_id", pa.array(row_ids))}
    # Deduplicate early, as a skills file consists almost entirely of repeated dimension values.
    keys = table.group_by("general_id", use_threads=False).aggregate(
        [(SKILL, "distinct")]
    )
    entries = table.group_by(
        list(SKILL_DICTIONARY.columns), use_threads=False
    ).aggregate([])
    return {
        "skill_keys": keys.rename_columns(["general_id", "skills"]),
        "skill_entries": entries,
    }
