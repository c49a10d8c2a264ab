"""Build a sync plan from directory listings, using only file names and sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from jobmart.functions.snapshots import is_valid_id
from jobmart.sources.archives import filter_delivery_archives, missing_kinds

COPY_ACTIONS = ("copy_new", "copy_resized")


def manifest(files: DataFrame, region: str | None = None) -> DataFrame:
    """Filter ``files`` to archives with a valid snapshot id, optionally for a single region."""
    archives = filter_delivery_archives(files, region).filter(is_valid_id())
    return archives.select("file_name", "size_bytes", "snapshot_id", "kind")


def check_completeness(archives: DataFrame, loaded: DataFrame) -> DataFrame:
    """Flag whether each delivery is ``complete`` and ``pending`` (complete but not yet loaded)."""
    deliveries = archives.groupBy("snapshot_id").agg(
        count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        missing_kinds(),
    )
    is_complete = col("missing_kinds") == ""
    return (
        deliveries.join(
            loaded.selectExpr("snapshot_id", "true AS found"), "snapshot_id", "left"
        )
        .withColumns(
            {"complete": is_complete, "pending": is_complete & col("found").isNull()}
        )
        .drop("found")
    )


def build_copy_plan(
    archives: DataFrame, landing_files: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Assign each archive the first ``action`` that applies.

    - ``incomplete``: its delivery is missing an archive kind.
    - ``stored``: the snapshot is already loaded.
    - ``copy_new``: the file is not in the landing zone.
    - ``copy_resized``: the landing zone copy has a different size.
    - ``keep``: the landing zone copy has the same size.
    """
    deliveries = check_completeness(archives, loaded).select(
        "snapshot_id", "complete", "pending"
    )
    landing_sizes = landing_files.select(
        "file_name", col("size_bytes").alias("landing_bytes")
    )
    action = (
        when(~col("complete"), "incomplete")
        .when(~col("pending"), "stored")
        .when(col("landing_bytes").isNull(), "copy_new")
        .when(col("landing_bytes") != col("size_bytes"), "copy_resized")
        .otherwise("keep")
    )
    return (
        archives.join(deliveries, "snapshot_id")
        .join(landing_sizes, "file_name", "left")
        .select(
            "file_name",
            "snapshot_id",
            col("size_bytes").alias("remote_bytes"),
            "landing_bytes",
            action.alias("action"),
        )
    )
