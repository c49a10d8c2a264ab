"""Bringing a landing folder, and then the warehouse, up to date with the supplier's folder."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if

from jobmart.execution import create_empty_df
from jobmart.operators.manifest import COPY_ACTIONS, build_copy_plan, manifest
from jobmart.plans.ingest import INGESTED, Ingestion
from jobmart.schema import struct_of
from jobmart.sources.archives import filter_delivery_archives
from jobmart.sources.deliveries import ZippedDeliveries
from jobmart.sources.findings import report
from jobmart.sources.folders import Directory, Folder, copy_files, open_folder
from jobmart.sources.scratch import ScratchTable
from jobmart.sources.storage import Location
from jobmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def download(
    remote: Folder,
    landing: Directory,
    region: str | None = None,
    snapshots: Collection[str] | None = None,
    existing_ids: DataFrame | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Copy the complete deliveries that are not ``stored``; return the plan that was carried out.

    A file is copied if it has not landed, or has landed with another size. Every other file in
    the landing folder is left as it is. ``downloaded`` marks the plan's rows that were copied.
    Incomplete deliveries are left for later, and listed in a table under ``report_dir``.
    """
    spark = landing.spark
    Location(spark, landing.path).make_folder()
    remote_files = filter_delivery_archives(remote.files(), region, snapshots)
    if existing_ids is None:
        existing_ids = create_empty_df(spark, struct_of("snapshot_id"))
    actions = build_copy_plan(manifest(remote_files), landing.files(), existing_ids)
    plan = ScratchTable(
        actions.withColumn("downloaded", col("action").isin(*COPY_ACTIONS)),
        n_copies=count_if("downloaded"),
        n_incomplete=count_if(col("action") == "incomplete"),
    )
    if not plan.n_rows:
        log.warning("the supplier's folder holds no archive to sync")
    if plan.metrics["n_incomplete"]:
        incomplete = (
            plan.rows.filter("action = 'incomplete'").select("snapshot_id").distinct()
        )
        report(incomplete, "incomplete deliveries", report_dir)
    if plan.metrics["n_copies"]:
        to_copy = remote_files.join(
            plan.rows.filter("downloaded"), "file_name", "left_semi"
        )
        copy_files(to_copy, landing.path)
    log.info("copied %d of %d archives", plan.metrics["n_copies"], plan.n_rows)
    return plan.rows


def sync(
    warehouse: Warehouse,
    remote: str | Folder,
    landing: str | Directory,
    region: str | None = None,
    snapshots: Collection[str] | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Download the complete deliveries that the warehouse lacks, and load them from ``landing``.

    With ``overwrite``, stored snapshots are treated like new ones. Returns one row per
    complete delivery: whether any of its files was ``downloaded``, whether it was ``ingested``,
    and if so its ``n_postings`` and ``n_skills``. A faulty delivery does not stop the others.
    """
    remote, landing = (
        open_folder(warehouse.spark, folder) for folder in (remote, landing)
    )
    existing_ids = None if overwrite else warehouse.snapshot_ids()
    plan = download(
        remote, landing, region, snapshots, existing_ids, warehouse.report_dir
    )
    plan = plan.filter("action != 'incomplete'")
    pending_ids = plan.filter("action != 'stored'").select("snapshot_id")
    landing_source = ZippedDeliveries(landing, region, snapshots)
    outcomes = Ingestion(warehouse, landing_source, pending_ids, overwrite).run()
    deliveries = plan.groupBy("snapshot_id").agg(
        bool_or("downloaded").alias("downloaded")
    )
    return deliveries.join(outcomes, "snapshot_id", "left").select(
        "snapshot_id",
        "downloaded",
        col("status").eqNullSafe(INGESTED).alias("ingested"),
        "n_postings",
        "n_skills",
    )
