"""A PySpark warehouse for online job adverts: load, sync, read, export and analyse."""

import sys

from pyspark import cloudpickle

from jobmart.plans.export import WideTables, export, wide_tables
from jobmart.plans.importing import import_checked
from jobmart.plans.ingest import Ingestion, SnapshotRejected, load_folder, load_snapshot
from jobmart.plans.monthly import MonthlyTable
from jobmart.plans.retention import reclaim, withdraw_snapshots
from jobmart.plans.sync import download, sync
from jobmart.session import build_session
from jobmart.sources.bucketed import BucketedFacts
from jobmart.sources.deliveries import UnpackedDeliveries, ZippedDeliveries
from jobmart.sources.folders import open_folder
from jobmart.sources.star import Selection
from jobmart.sources.warehouse import Warehouse, WarehouseError, open_tables
from jobmart.version import __version__

__all__ = [
    "BucketedFacts",
    "Ingestion",
    "MonthlyTable",
    "Selection",
    "SnapshotRejected",
    "UnpackedDeliveries",
    "Warehouse",
    "WarehouseError",
    "WideTables",
    "ZippedDeliveries",
    "__version__",
    "build_session",
    "download",
    "export",
    "import_checked",
    "load_folder",
    "load_snapshot",
    "open_folder",
    "open_tables",
    "reclaim",
    "sync",
    "wide_tables",
    "withdraw_snapshots",
]

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
