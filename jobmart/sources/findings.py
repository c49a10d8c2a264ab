"""Data quality reports, written as tables so that findings are never truncated."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from jobmart.sources.scratch import get_shared_folder
from jobmart.sources.storage import Location, ManagedLocation

log = logging.getLogger(__name__)


def report(
    findings: DataFrame, title: str, folder: str | Location | None = None
) -> str:
    """Write all findings to a new table in ``folder``, log a warning and return the table's path.

    ``folder`` defaults to the shared folder.
    """
    spark = findings.sparkSession
    parent = get_shared_folder(spark) if folder is None else Location(spark, folder)
    path = str(ManagedLocation(parent, f"{title.replace(' ', '-')}-"))
    observation = Observation()
    metrics = count("*").alias("count"), F.min(to_json(struct("*"))).alias("first")
    findings.observe(observation, *metrics).write.parquet(path)
    details = {"title": title, "path": path, **observation.get}
    log.warning(
        "%(title)s: %(count)d, such as %(first)s; all are listed in %(path)s", details
    )
    return path
