"""Streaming ingestion that loads a delivery once its third archive arrives, replacing daily polling."""

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import BooleanType, TimestampNTZType

from jobmart.execution import union_all
from jobmart.functions.snapshots import is_valid_id
from jobmart.jobs.workspace import clone_catalogue, open_supplier_folder
from jobmart.plans.ingest import INGESTED, SKIPPED, Ingestion
from jobmart.schema import struct_of
from jobmart.sources.archives import filter_delivery_archives, missing_kinds
from jobmart.sources.deliveries import ZippedDeliveries
from jobmart.sources.folders import Folder
from jobmart.sources.scratch import ScratchScope, ScratchTable, resolve_output_folder
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.base import UpsertJob

_DELIVERY_STATUS_SCHEMA = struct_of(
    "snapshot_id",
    ("complete", BooleanType()),
    ("last_arrival", TimestampNTZType()),
    "files",
)


class ArchiveIngest(UpsertJob):
    """Watches a folder and ingests each delivery into a warehouse once it is complete.

    The streaming state holds one small row per delivery; archives are only read from the folder at
    ingestion time. Replaying a batch is idempotent because catalogued snapshots are skipped.

    Spark's file source ignores empty files and files re-sent under the same name. To detect them,
    the job also records the size and modification time of each processed file and compares the
    folder listing against those records.
    """

    def __init__(self, source_folder: Folder, warehouse: Warehouse, folder: str):
        super().__init__(_deliveries(source_folder.arrivals()), folder, ["snapshot_id"])
        (self.folder / "examined").make_folder()
        self._watched = source_folder
        self._warehouse = warehouse
        # Stable across restarts; distinguishes this stream's loads from those of other writers.
        self._label = (
            f"stream{hashlib.sha256(str(self.folder).encode()).hexdigest()[:8]}"
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self._examine(self.upsert(batch_df, batch_id))

    def catch_up(self) -> DataFrame:
        """Process all new or modified files and return :meth:`result`."""
        self.start().awaitTermination()
        with ScratchScope():
            self._examine()
        return self.result()

    def watch(self, poll_interval_seconds: float) -> None:
        """Call :meth:`catch_up` in a loop until the process is stopped."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)

    def result(self) -> DataFrame:
        """Per delivery: ``waiting``, ``ingested``, ``skipped`` as already stored, or ``failed``."""
        history_df = self._warehouse.history(self._label)
        stored_df = self._warehouse.snapshot_ids().withColumn("stored", lit(True))
        status = (
            when(~col("complete"), "waiting")
            .when(col("load_id").isNotNull(), INGESTED)
            .when(col("stored"), SKIPPED)
            .otherwise("failed")
        )
        return (
            union_all([self.current(), self._examined()])
            .groupBy("snapshot_id")
            .agg(
                bool_or("complete").alias("complete"),
                F.max("last_arrival").alias("last_arrival"),
            )
            .join(history_df, "snapshot_id", "left")
            .join(stored_df, "snapshot_id", "left")
            .select(
                "snapshot_id",
                status.alias("status"),
                when(col("complete"), col("last_arrival")).alias("completed_at"),
                "n_postings",
                "n_skills",
            )
        )

    def _examined(self) -> DataFrame:
        return self.spark.read.schema(_DELIVERY_STATUS_SCHEMA).parquet(
            f"{self.folder}/examined"
        )

    def _examine(self, snapshots_df: DataFrame | None = None) -> None:
        """Try to ingest new or changed complete deliveries, limited to ``snapshots_df`` if given."""
        file_metadata = concat_ws(" ", "kind", "size_bytes", "modified_at")
        fingerprint = array_join(sort_array(collect_set(file_metadata)), ", ").alias(
            "files"
        )
        listing_df = _deliveries(self._watched.files(), fingerprint)
        if snapshots_df is not None:
            listing_df = listing_df.join(snapshots_df, "snapshot_id", "left_semi")
        changed = ScratchTable(
            listing_df.join(self._examined(), ["snapshot_id", "files"], "left_anti")
        )
        if changed.n_rows:
            complete_df = changed.rows.filter("complete")
            deliveries = ZippedDeliveries(self._watched)
            Ingestion(self._warehouse, deliveries, complete_df, label=self._label).run()
            changed.rows.write.mode("append").parquet(f"{self.folder}/examined")


def _deliveries(files_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate archives by valid ``snapshot_id`` into ``complete`` and ``last_arrival`` columns."""
    archives = (
        filter_delivery_archives(files_df).filter(is_valid_id()).groupBy("snapshot_id")
    )
    is_complete = (missing_kinds() == "").alias("complete")
    return archives.agg(
        is_complete, F.max("modified_at").alias("last_arrival"), *aggregates
    )


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Ingest the supplier's newly completed deliveries and return the status of every delivery.

    The warehouse is stored at ``<state_dir>/warehouse`` and initialised from the stored catalogue.
    """
    folder = resolve_output_folder(spark, state_dir, "archive-ingest")
    warehouse = clone_catalogue(spark, data_dir, f"{folder}/warehouse")
    return ArchiveIngest(
        open_supplier_folder(spark, data_dir), warehouse, folder
    ).catch_up()
