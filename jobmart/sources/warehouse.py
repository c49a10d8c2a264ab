"""The writable warehouse: fourteen Parquet tables with atomic multi-table commits.

::

    _warehouse.json                       the declared table schemas
    _published/<load>                     one empty commit marker per published load
    fact_postings/load_id=<load>/snapshot_id=<id>/part-*.parquet
    dim_sector/load_id=<load>/part-*.parquet
    withdrawals/load_id=<load>/           tombstones for snapshots that a load replaced or removed
    reports/                              data quality reports from loads and imports

Loads are append-only. Readers see the rows of all published loads, except for the fact and
catalogue rows of snapshots withdrawn by a later load. Failed loads and replaced snapshots are
therefore hidden without deleting any files.
"""

import copy
import json
import re
from collections.abc import Collection, Mapping
from functools import partial
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from jobmart.execution import (
    create_empty_df,
    run_concurrently,
    estimate_partition_count,
    union_all,
)
from jobmart.schema import (
    DIMENSIONS,
    FACT_TABLES,
    POSTING_KEY,
    WAREHOUSE_SCHEMAS,
    struct_of,
)
from jobmart.sources.findings import report
from jobmart.sources.lock import publish_if_no_conflict
from jobmart.sources.star import StarSchema
from jobmart.sources.storage import CommitLog, Location, ManagedLocation
from jobmart.sources.tables import TableFolder

IMPORT_LABEL = "import"
WITHDRAWALS = "withdrawals"
STORED_SCHEMAS = {**WAREHOUSE_SCHEMAS, WITHDRAWALS: struct_of("snapshot_id")}

_METADATA_FILE = "_warehouse.json"
_CALENDAR_COLUMNS = ["snapshot_id", "region_code", "year", "month"]


class WarehouseError(RuntimeError):
    """Raised when the warehouse is not in the state that an operation requires."""


def open_tables(spark: SparkSession, data_dir: str | StarSchema) -> StarSchema:
    """Open a warehouse at its current version, or a directory of plain Parquet tables, for reading.

    A :class:`StarSchema` is returned unchanged, so every report also accepts one.
    """
    if isinstance(data_dir, StarSchema):
        return data_dir
    if Location(spark, f"{data_dir}/{_METADATA_FILE}").exists():
        return Warehouse(spark, data_dir).as_of()
    return TableFolder(spark, data_dir)


def _declared_schemas() -> dict[str, str]:
    return {name: schema.simpleString() for name, schema in STORED_SCHEMAS.items()}


class Warehouse(StarSchema):
    """A warehouse created by :meth:`initialise`. If loads run concurrently, only one is published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.commits = CommitLog(self.root)
        self.report_dir = f"{self.root}/reports"
        metadata_file = self.root / _METADATA_FILE
        if not metadata_file.exists():
            raise WarehouseError(
                f"there is no warehouse in {self.root}; initialise one first"
            )
        metadata = json.loads(metadata_file.read_text())
        if metadata["tables"] != _declared_schemas():
            raise WarehouseError(
                f"{self.root} declares other tables than this version writes"
            )
        self._base = TableFolder(spark, metadata["base"]) if metadata["base"] else None
        self._frozen_loads: list[str] | None = None

    @classmethod
    def initialise(
        cls, spark: SparkSession, root: str, base: str | None = None
    ) -> "Warehouse":
        """Create any of the fourteen tables that are missing, leaving existing rows unchanged.

        If ``base`` is a directory of plain Parquet tables, a new warehouse starts as a shallow
        clone of it: the base rows are read in place and never modified.
        """
        root_dir = Location(spark, root)
        existing_names = root_dir.names()
        for name in WAREHOUSE_SCHEMAS.keys() - existing_names:
            (root_dir / name).make_folder()
        if _METADATA_FILE not in existing_names:
            metadata = {
                "base": base and str(Location(spark, base)),
                "tables": _declared_schemas(),
            }
            (root_dir / _METADATA_FILE).create_whole(json.dumps(metadata, indent=2))
        return cls(spark, root)

    def loads(self) -> list[str]:
        """Return the ids of the loads visible to readers, oldest first."""
        return (
            self.commits.published()
            if self._frozen_loads is None
            else self._frozen_loads
        )

    def as_of(self, load_id: str | None = None) -> "Warehouse":
        """Return a point-in-time view as of a load (default: the latest), hiding later loads.

        Read tables that will be joined from the same view, in case a load commits between reads.
        """
        load_ids = self.loads()
        if load_id is not None and load_id not in load_ids:
            raise WarehouseError(f"{self.root} has no published load {load_id}")
        view = copy.copy(self)
        view._frozen_loads = (
            load_ids if load_id is None else load_ids[: load_ids.index(load_id) + 1]
        )
        return view

    def table(self, name: str) -> DataFrame:
        return self._covering(name, None)

    def calendar(self) -> DataFrame:
        return self._dated(self.loads()).select(_CALENDAR_COLUMNS)

    def versions(self) -> DataFrame:
        """Return the calendar with a ``version`` that changes whenever a snapshot's facts change."""
        load_ids = self.loads()
        calendar_df = self._dated(load_ids)
        writes_df = union_all(
            [
                calendar_df,
                *(
                    self._read(name, _filter_import_loads(load_ids))
                    for name in FACT_TABLES
                ),
            ]
        )
        versions_df = writes_df.groupBy("snapshot_id").agg(
            F.max("load_id").alias("version")
        )
        return calendar_df.select(_CALENDAR_COLUMNS).join(versions_df, "snapshot_id")

    def imported_facts(self, name: str) -> DataFrame:
        """Return the current facts from imports or the base. Only these can lack a catalogue row."""
        load_ids = self.loads()
        return self._current(name, _filter_import_loads(load_ids), load_ids)

    def added_since(self, earlier_view: "Warehouse", name: str) -> DataFrame:
        """Return the rows written to a table since an earlier :meth:`as_of` view."""
        new_load_ids = self.loads()[len(earlier_view.loads()) :]
        return self._read(name, new_load_ids).select(WAREHOUSE_SCHEMAS[name].names)

    def on_storage(self, name: str) -> DataFrame:
        """Return all stored rows of a table with their ``load_id``, including hidden rows."""
        df = self._read(name, self.written_loads(name))
        return df.select(*WAREHOUSE_SCHEMAS[name].names, "load_id")

    def written_loads(self, name: str) -> list[str]:
        """Return the ids of all loads, published or not, that have a partition in a table."""
        entries = (self.root / name).names()
        return [
            entry.removeprefix("load_id=")
            for entry in entries
            if entry.startswith("load_id=")
        ]

    def withdrawals(self) -> DataFrame:
        """Return each replaced or removed ``snapshot_id`` with its latest ``withdrawn_by`` load."""
        return self._withdrawals(self.loads())

    def history(self, label: str | None = None) -> DataFrame:
        """Return all catalogue rows ever published, with ``load_id``, optionally for one label."""
        load_ids = [
            load_id
            for load_id in self.loads()
            if label in (None, CommitLog.label_of(load_id))
        ]
        return self._read("dim_snapshot", load_ids)

    def holds_data(self) -> bool:
        """Return whether the warehouse is a shallow clone or has any published load or import."""
        return bool(self._base or self.loads())

    def begin_load(self, label: str = "load") -> "Load":
        """Start a write transaction that is invisible to readers until it is published."""
        return Load(self, label)

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Import external tables into an empty warehouse without modifying their rows.

        Only duplicate dimension keys are rejected, because they would cause join fan-out.
        :func:`jobmart.import_checked` enforces all keys and can append to a non-empty warehouse.
        """
        if self.holds_data():
            raise WarehouseError(f"{self.root} already holds data")
        key_dfs = [
            tables[dimension.table]
            .select(lit(dimension.table), dimension.key)
            .toDF("table_name", "key")
            for dimension in DIMENSIONS
            if dimension.table in tables
        ]
        if key_dfs:
            duplicates_df = (
                union_all(key_dfs)
                .groupBy("table_name", "key")
                .count()
                .filter("count > 1")
            )
            if not duplicates_df.isEmpty():
                path = report(duplicates_df, "repeated dimension keys", self.report_dir)
                raise WarehouseError(f"dimension keys are repeated; see {path}")
        load = self.begin_load(IMPORT_LABEL)
        load.write_all(tables)
        load.publish()

    def _covering(self, name: str, snapshot_ids: Collection[str] | None) -> DataFrame:
        load_ids = self.loads()
        return self._current(name, load_ids, load_ids, snapshot_ids)

    def _current(
        self,
        name: str,
        source_load_ids: list[str],
        load_ids: list[str],
        snapshot_ids: Collection | None = None,
    ) -> DataFrame:
        """Read the base and ``source_load_ids``, excluding rows withdrawn by any of ``load_ids``."""
        loaded_df = self._read(name, source_load_ids, snapshot_ids)
        base_dfs = (
            [self._base.table(name).withColumn("load_id", lit(""))]
            if self._base
            else []
        )
        if name in (*FACT_TABLES, "dim_snapshot") and self._withdraws_any(load_ids):
            base_dfs = [self._not_withdrawn(df, load_ids) for df in base_dfs]
            # Unlike a join, this filter lets Spark prune the withdrawn partitions.
            withdrawal_map = map_from_entries(
                collect_list(struct("snapshot_id", "withdrawn_by"))
            )
            withdrawn_by = (
                self._withdrawals(load_ids)
                .agg(withdrawal_map)
                .scalar()[col("snapshot_id")]
            )
            loaded_df = loaded_df.filter(
                col("load_id") >= coalesce(withdrawn_by, lit(""))
            )
        return union_all([*base_dfs, loaded_df]).select(WAREHOUSE_SCHEMAS[name].names)

    def _dated(self, load_ids: list[str]) -> DataFrame:
        """Return the calendar with ``load_id``, without counting a shallow clone's base facts."""
        base_dfs = (
            [self._base.calendar().withColumn("load_id", lit(""))] if self._base else []
        )
        loaded_df = self._read("dim_snapshot", load_ids).select(
            *_CALENDAR_COLUMNS, "load_id"
        )
        return self._not_withdrawn(union_all([*base_dfs, loaded_df]), load_ids)

    def _withdraws_any(self, load_ids: list[str]) -> bool:
        return not set(load_ids).isdisjoint(self.written_loads(WITHDRAWALS))

    def _withdrawals(self, load_ids: list[str]) -> DataFrame:
        by_snapshot = self._read(WITHDRAWALS, load_ids).groupBy("snapshot_id")
        return by_snapshot.agg(F.max("load_id").alias("withdrawn_by"))

    def _not_withdrawn(self, df: DataFrame, load_ids: list[str]) -> DataFrame:
        withdrawals_df = self._read(WITHDRAWALS, load_ids).toDF(
            "withdrawn", "withdrawn_by"
        )
        is_withdrawn = expr("snapshot_id = withdrawn AND load_id < withdrawn_by")
        return df.join(withdrawals_df, is_withdrawn, "left_anti")

    def _read(
        self,
        name: str,
        load_ids: list[str],
        snapshot_ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the rows that the given loads wrote to a table, with their ``load_id``.

        Spark lists all files before it prunes partitions, which on a large table takes longer than
        reading one snapshot. So if ``snapshot_ids`` need no escaping, only their paths are passed.
        """
        schema = StructType(
            [*STORED_SCHEMAS[name], StructField("load_id", StringType())]
        )
        table_dir = self.root / name
        if snapshot_ids and all(
            re.fullmatch(r"[A-Za-z0-9_]+", snapshot_id) for snapshot_id in snapshot_ids
        ):
            existing_paths = table_dir.matches(
                f"load_id=*/snapshot_id={{{','.join(set(snapshot_ids))}}}"
            )
        else:
            existing_paths = table_dir.names()
        load_partitions = {f"load_id={load_id}" for load_id in load_ids}
        paths = [
            f"{table_dir}/{path}"
            for path in existing_paths
            if path.partition("/")[0] in load_partitions
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", str(table_dir))
            .parquet(*paths)
        )
        if name in FACT_TABLES and _filter_import_loads(load_ids):
            # Imported ids are not validated, and Spark reads an empty partition value as null.
            return df.fillna("", ["snapshot_id"])
        return df


def _filter_import_loads(load_ids: list[str]) -> list[str]:
    return [
        load_id for load_id in load_ids if CommitLog.label_of(load_id) == IMPORT_LABEL
    ]


def parse_snapshot_partition(dir_name: str) -> str | None:
    """Parse the snapshot id from a partition directory name; return ``None`` for other names."""
    column, _, value = dir_name.partition("=")
    return unquote(value) if column == "snapshot_id" else None


class Load:
    """An atomic write to any number of warehouse tables.

    Only the instance that wrote a directory can delete it. ``of_this_run`` maps load ids to those
    instances.
    """

    of_this_run: ClassVar[dict[str, "Load"]] = {}

    def __init__(self, warehouse: Warehouse, label: str):
        self._warehouse = warehouse
        self._predecessors = warehouse.loads()
        self._folders: dict[str, ManagedLocation] = {}
        self.id = CommitLog.attempt(len(self._predecessors), label)
        self.is_abandoned = False

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write this load's rows to a table and return a DataFrame that reads them back."""
        if name in FACT_TABLES:
            self.write_facts(name, df, estimate_partition_count(df.count()))
        else:
            df.write.parquet(self._new_folder(name))
        return self.read(name, df.schema)

    def write_facts(self, name: str, df: DataFrame, n_partitions: int) -> None:
        """Write this load's rows to a fact table, given their estimated partition count.

        Facts are range-partitioned by posting key, so a large snapshot is written in parallel, a
        small one becomes a single file, and an id lookup opens one file per snapshot. Spark
        chooses the partition count only if ``n_partitions`` is at most the default parallelism.
        """
        if n_partitions > df.sparkSession.sparkContext.defaultParallelism:
            partitioned_df = df.repartitionByRange(n_partitions, *POSTING_KEY)
        else:
            partitioned_df = df.repartitionByRange(*POSTING_KEY)
        writer = partitioned_df.sortWithinPartitions(POSTING_KEY).write.partitionBy(
            "snapshot_id"
        )
        writer.parquet(self._new_folder(name))

    def _new_folder(self, name: str) -> str:
        load_dir = self._folders[name] = ManagedLocation(
            self._warehouse.root / name, "load_id=", self.id
        )
        Load.of_this_run[self.id] = self
        return str(load_dir)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows this load wrote to a table, which may have columns hidden from readers."""
        return self._warehouse.spark.read.schema(schema).parquet(
            str(self._folders[name])
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Conform several tables to their declared schemas and write them concurrently."""
        conformed_dfs = {
            name: df.to(WAREHOUSE_SCHEMAS[name]) for name, df in tables.items()
        }
        writes = (partial(self.write, name, df) for name, df in conformed_dfs.items())
        run_concurrently(self._warehouse.spark, writes)

    def withdraw(self, snapshots_df: DataFrame) -> DataFrame:
        """Write tombstones that hide the earlier fact and catalogue rows of each ``snapshot_id``."""
        return self.write(WITHDRAWALS, snapshots_df.select("snapshot_id"))

    def publish(self) -> None:
        """Commit the load, making all of its writes visible atomically."""
        if self.is_abandoned:
            raise WarehouseError(f"load {self.id} was abandoned")
        if not publish_if_no_conflict(
            self._warehouse.commits, self._predecessors, self.id
        ):
            raise WarehouseError(
                "another load was published meanwhile; run this one again"
            )

    def abandon(self) -> None:
        """Abort the load, so that it cannot be published and its files can be cleaned up."""
        self.is_abandoned = True

    def wrote(self, path: str) -> bool:
        """Return whether ``path`` is at or under a directory created by this load."""
        return any(
            f"{path}/".startswith(f"{load_dir}/") for load_dir in self._folders.values()
        )

    def remove_facts(self, snapshot_ids: Collection[str]) -> None:
        """Delete this load's fact partitions for ``snapshot_ids``. No reader may still need them."""
        for name in self._folders.keys() & FACT_TABLES:
            self._folders[name].remove_children(
                lambda dir_name: parse_snapshot_partition(dir_name) in snapshot_ids
            )

    def remove_files(self) -> None:
        """Abort this load and delete all of its files. The load must be unpublished."""
        if self.id in self._warehouse.commits.published():
            raise WarehouseError(f"load {self.id} is published")
        self.abandon()
        Load.of_this_run.pop(self.id, None)
        for load_dir in self._folders.values():
            load_dir.remove()
