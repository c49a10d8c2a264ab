"""The unattended daily sync, configured by environment variables.

``JOBMART_REMOTE``          the supplier's folder
``JOBMART_LANDING``         the landing directory for downloaded archives
``JOBMART_WAREHOUSE``       the warehouse directory, created if missing
``JOBMART_REGION``          optional: the region to sync, ``ITC4`` by default, empty for all
``JOBMART_LANDING_PACKED``  optional: a packed folder of previously downloaded archives
``JOBMART_LOCK_DIR``        optional: the lock directory, inside the warehouse by default
"""

import logging
import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, count_if

from jobmart.plans.sync import sync
from jobmart.sources.folders import Directory, open_folder
from jobmart.sources.lock import LockHeldError, writer_lock
from jobmart.sources.storage import Location
from jobmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_REGION = "ITC4"
EXIT_OK, EXIT_FAILED, EXIT_LOCKED = 0, 1, 3
_REQUIRED = ("JOBMART_REMOTE", "JOBMART_LANDING", "JOBMART_WAREHOUSE")


class SyncOutcome(NamedTuple):
    """Exit code and delivery counts of a sync. The counts are ``None`` unless it succeeded."""

    exit_code: int
    n_snapshots: int | None = None
    n_downloaded: int | None = None
    n_ingested: int | None = None


def get_lock_folder(
    spark: SparkSession, warehouse_dir: str, environment: Mapping[str, str]
) -> Location:
    """Return the location of the warehouse's writer lock."""
    return Location(
        spark, environment.get("JOBMART_LOCK_DIR") or f"{warehouse_dir}/_lock"
    )


def daily_sync(spark: SparkSession, environment: Mapping[str, str]) -> SyncOutcome:
    """Sync under the writer lock. Rejected snapshots are logged but do not fail the run."""
    if missing := [name for name in _REQUIRED if not environment.get(name)]:
        log.error("sync not started: set %s", ", ".join(missing))
        return SyncOutcome(EXIT_FAILED)
    remote, landing_dir, warehouse_dir = (environment[name] for name in _REQUIRED)
    packed_dir = environment.get("JOBMART_LANDING_PACKED")
    landing = Directory(
        spark, landing_dir, open_folder(spark, packed_dir) if packed_dir else None
    )
    region = environment.get("JOBMART_REGION", DEFAULT_REGION) or None

    start_time = time.monotonic()
    try:
        with writer_lock(get_lock_folder(spark, warehouse_dir, environment)):
            summary = sync(
                Warehouse.initialise(spark, warehouse_dir), remote, landing, region
            )
            totals = summary.agg(
                count("*"), count_if("downloaded"), count_if("ingested")
            )
            counts = totals.first()
    except LockHeldError as exc:
        log.error("sync not started: %s", exc)
        return SyncOutcome(EXIT_LOCKED)
    except Exception:
        log.exception("sync failed after %.1f s", time.monotonic() - start_time)
        return SyncOutcome(EXIT_FAILED)
    elapsed = time.monotonic() - start_time
    log.info(
        "sync took %.1f s: %d deliveries, %d downloaded, %d ingested", elapsed, *counts
    )
    return SyncOutcome(EXIT_OK, *counts)
