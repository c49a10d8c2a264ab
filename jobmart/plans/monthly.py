"""Downstream tables that follow the warehouse month by month.

::

    _published/<refresh>          one empty marker per finished refresh
    rows/refresh_id=<refresh>/    the months that a refresh computed, by year and month
    sources/<refresh>/            each snapshot's version, and the refresh that holds its month
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, collect_set, lit, struct
from pyspark.sql.types import IntegerType, StructType

from jobmart.execution import create_empty_df
from jobmart.schema import struct_of
from jobmart.sources.lock import publish_if_no_conflict
from jobmart.sources.scratch import ScratchScope, ScratchTable, materialise
from jobmart.sources.star import StarSchema
from jobmart.sources.storage import CommitLog, Location
from jobmart.sources.warehouse import Warehouse, WarehouseError

_MONTH = ["year", "month"]
_VERSION = ["snapshot_id", *_MONTH, "version"]
_SOURCES = struct_of(
    "snapshot_id",
    ("year", IntegerType()),
    ("month", IntegerType()),
    "version",
    "refresh_id",
)


class MonthlyTable:
    """A table in ``folder`` where each monthly partition depends only on that month's snapshots.

    ``compute(tables, snapshots)`` receives the ``snapshot_id``, ``year`` and ``month`` of every
    snapshot in the months being refreshed. It must return the rows for those months, including
    ``year`` and ``month`` columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        compute: Callable[[StarSchema, DataFrame], DataFrame],
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = Location(self._spark, folder)
        self._commits = CommitLog(self._folder)
        self._compute = compute

    def rows(self) -> DataFrame:
        """Read the table as of the latest published refresh."""
        published_ids = self._commits.published()
        empty_snapshots = create_empty_df(self._spark, _SOURCES).select(
            "snapshot_id", *_MONTH
        )
        schema = self._compute(self._warehouse, empty_snapshots).schema
        if not published_ids:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(StructType([*schema, _SOURCES["refresh_id"]]))
        paths = (
            f"{self._folder}/rows/refresh_id={refresh_id}"
            for refresh_id in published_ids
        )
        df = reader.option("basePath", f"{self._folder}/rows").parquet(*paths)
        partition_key = struct(*_MONTH, "refresh_id")
        current_partitions = (
            self._sources(published_ids).agg(collect_set(partition_key)).scalar()
        )
        return df.filter(array_contains(current_partitions, partition_key)).select(
            schema.names
        )

    def refresh(self) -> int:
        """Recompute months with added, replaced or removed snapshots; return the number of months.

        Other months are neither read nor written, and the refresh is published atomically.
        """
        published_ids = self._commits.published()
        tables = self._warehouse.as_of()
        refresh_id = CommitLog.attempt(len(published_ids), "refresh")
        previous_sources = self._sources(published_ids)
        with ScratchScope():
            current_versions = materialise(tables.versions().select(_VERSION))
            version_counts = (
                current_versions.union(previous_sources.select(_VERSION))
                .groupBy(_VERSION)
                .count()
            )
            changed_months = ScratchTable(
                version_counts.filter("count = 1").select(_MONTH).distinct()
            )
            if not changed_months.n_rows:
                return 0
            to_refresh = materialise(
                current_versions.join(changed_months.rows, _MONTH, "left_semi")
            )
            df = self._compute(tables, to_refresh.drop("version")).hint(
                "rebalance", *_MONTH
            )
            df.write.partitionBy(_MONTH).parquet(
                f"{self._folder}/rows/refresh_id={refresh_id}"
            )
            unchanged = previous_sources.join(changed_months.rows, _MONTH, "left_anti")
            sources = unchanged.unionByName(
                to_refresh.withColumn("refresh_id", lit(refresh_id))
            )
            sources.write.parquet(f"{self._folder}/sources/{refresh_id}")
        if not publish_if_no_conflict(self._commits, published_ids, refresh_id):
            raise WarehouseError(
                "another refresh was published meanwhile; run this one again"
            )
        return changed_months.n_rows

    def _sources(self, published_ids: list[str]) -> DataFrame:
        if not published_ids:
            return create_empty_df(self._spark, _SOURCES)
        return self._spark.read.schema(_SOURCES).parquet(
            f"{self._folder}/sources/{published_ids[-1]}"
        )
