"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables. Unlike cached data they outlive any
executor, and their size on storage lets Spark decide which side of a join it may broadcast.
"""

import logging
import tempfile
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from jobmart.sources.storage import Location, ManagedLocation

log = logging.getLogger(__name__)

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobmart-"))
    return Location(spark, sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the qualified ``output_dir``, defaulting to a new path under the shared directory."""
    if output_dir is not None:
        return str(Location(spark, output_dir))
    default_dir = ManagedLocation(get_shared_folder(spark), f"{job_name}-")
    log.info("%s writes to %s", job_name, default_dir)
    return str(default_dir)


class ScratchTable:
    """A materialised DataFrame, kept until it is discarded or its scope or the application ends.

    ``rows`` reads the data back. ``metrics`` holds ``n_rows`` and any aggregates passed as keyword
    arguments. They are observed during the write, so they need no second scan.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        spark = df.sparkSession
        self._folder = ManagedLocation(get_shared_folder(spark), "scratch-")
        if scope := _active_scope.get():
            scope.tables.append(self)
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observed_df = df.observe(observation, count("*").alias("n_rows"), *metric_exprs)
        observed_df.write.parquet(str(self._folder))
        self._folder.remove_at_exit()
        self.metrics = observation.get
        self.rows = spark.read.schema(df.schema).parquet(str(self._folder))

    @property
    def n_rows(self) -> int:
        return self.metrics["n_rows"]

    @property
    def path(self) -> str:
        return str(self._folder)

    def discard(self) -> None:
        """Delete the table's files early. ``rows`` must not be read afterwards."""
        self._folder.remove()


class ScratchScope:
    """Context manager that deletes scratch tables created in it, unless passed to :meth:`keep`."""

    def __enter__(self) -> "ScratchScope":
        self.tables: list[ScratchTable] = []
        self._outer = _active_scope.get()
        self._token = _active_scope.set(self)
        return self

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` before cleanup, into a table that outlives this scope."""
        return self.keep(ScratchTable(df)).rows

    def __exit__(self, *exc_info) -> None:
        _active_scope.reset(self._token)
        for table in self.tables:
            table.discard()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage."""
    return ScratchTable(df).rows
