"""Jobs that compare and sync the supplier's folder with the landing folder and the warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from jobmart.functions.values import zero_if_null
from jobmart.jobs.workspace import (
    clone_catalogue,
    open_landing_folder,
    open_supplier_folder,
    shallow_clone_warehouse,
)
from jobmart.operators.counting import count_by_source
from jobmart.operators.manifest import check_completeness, build_copy_plan, manifest
from jobmart.plans.daily import DEFAULT_REGION, daily_sync
from jobmart.plans.sync import download, sync
from jobmart.sources.folders import compute_file_digests
from jobmart.sources.scratch import materialise
from jobmart.sources.star import Selection
from jobmart.sources.tables import read_table


def remote_manifest(
    spark: SparkSession, data_dir: str, *, region: str | None = None
) -> DataFrame:
    """List the supplier's archives, with the snapshot and kind parsed from each file name."""
    return manifest(open_supplier_folder(spark, data_dir).files(), region)


def manifest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each remote delivery's files, missing archive kinds, and whether a load is pending."""
    catalogue = read_table(spark, data_dir, "dim_snapshot")
    return check_completeness(remote_manifest(spark, data_dir), catalogue)


def manifest_copy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return the planned action for each remote archive."""
    landed = read_table(spark, data_dir, "drop_files").filter("folder = 'landing'")
    catalogue = read_table(spark, data_dir, "dim_snapshot")
    return build_copy_plan(remote_manifest(spark, data_dir), landed, catalogue)


def verify_landing(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Verify each landed file's size and checksum against the supplier's copy.

    ``verdict`` is ``identical``, ``resized``, ``withdrawn`` (the supplier has no such file) or
    ``damaged`` (checksum mismatch). A sync only compares sizes, so it would never replace a
    corrupted copy of the same size.
    """
    landed = materialise(
        compute_file_digests(open_landing_folder(spark, data_dir, landing_dir).files())
    )
    remote_files = (
        open_supplier_folder(spark, data_dir)
        .files()
        .join(landed, "file_name", "left_semi")
    )
    remote = compute_file_digests(remote_files).toDF(
        "file_name", "remote_bytes", "remote_sha256"
    )
    verdict = (
        when(col("remote_bytes").isNull(), "withdrawn")
        .when(col("remote_bytes") != col("n_bytes"), "resized")
        .when(col("remote_sha256") != col("sha256"), "damaged")
        .otherwise("identical")
    )
    return landed.join(remote, "file_name", "left").select(
        "file_name",
        col("n_bytes").alias("landing_bytes"),
        "remote_bytes",
        verdict.alias("verdict"),
    )


def sync_and_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str | None = None,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Download and ingest every complete delivery that is not yet in the catalogue."""
    return sync(
        clone_catalogue(spark, data_dir, warehouse_dir),
        open_supplier_folder(spark, data_dir),
        open_landing_folder(spark, data_dir, landing_dir),
        region,
    )


def sync_download_only(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Mirror all complete deliveries without loading any, then take stock of the landing folder."""
    landing = open_landing_folder(spark, data_dir, landing_dir)
    plan = download(open_supplier_folder(spark, data_dir), landing, region)
    landed = compute_file_digests(landing.files()).join(plan, "file_name", "left")
    downloaded = coalesce("downloaded", lit(False)).alias("downloaded")
    return landed.select("file_name", downloaded, "n_bytes", "sha256")


def sync_with_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str | None = DEFAULT_REGION,
    snapshots: Collection[str] = (
        "ITC4_2025_12",
        "ITC4_2026_1",
        "ITC4_2026_5",
        "ITC4_2099_1",
    ),
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fetch and load chosen snapshots into a copy of the warehouse, even if they are stored.

    The counts are those of the warehouse afterwards, so a failed overwrite shows the old rows.
    """
    warehouse = shallow_clone_warehouse(spark, data_dir, warehouse_dir)
    remote = open_supplier_folder(spark, data_dir)
    landing = open_landing_folder(spark, data_dir, landing_dir)
    summary = sync(warehouse, remote, landing, region, snapshots, overwrite=True)
    selection = Selection(snapshots)
    facts = {
        "n_postings": warehouse.postings(selection),
        "n_skills": warehouse.skills(selection),
    }
    return (
        summary.drop(*facts)
        .join(count_by_source(["snapshot_id"], **facts), "snapshot_id", "left")
        .select("snapshot_id", "downloaded", "ingested", *map(zero_if_null, facts))
    )


def scheduled_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    n_runs: int = 2,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily sync ``n_runs`` times, as a scheduler would, and return each run's result.

    Only the first run downloads or ingests, unless the supplier delivers new files between runs.
    """
    landing = open_landing_folder(spark, data_dir, landing_dir)
    env = {
        "JOBMART_REMOTE": open_supplier_folder(spark, data_dir).address,
        "JOBMART_LANDING": landing.path,
        "JOBMART_LANDING_PACKED": landing.packed.address,
        "JOBMART_WAREHOUSE": str(clone_catalogue(spark, data_dir, warehouse_dir).root),
    }
    results = [(run, *daily_sync(spark, env)) for run in range(1, n_runs + 1)]
    return spark.createDataFrame(
        results,
        "run int, exit_code int, n_snapshots long, n_downloaded long, n_ingested long",
    )
