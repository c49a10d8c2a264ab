"""Remove snapshots from a warehouse and vacuum unreferenced data files."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.snapshots import month_number
from jobmart.schema import FACT_TABLES
from jobmart.sources.scratch import ScratchTable
from jobmart.sources.star import Selection
from jobmart.sources.storage import CommitLog
from jobmart.sources.warehouse import (
    STORED_SCHEMAS,
    Load,
    Warehouse,
    parse_snapshot_partition,
)

log = logging.getLogger(__name__)


class _UnusedFolder(NamedTuple):
    """A load's partition for a deleted snapshot, or its table folder if ``snapshot_id`` is None."""

    path: str
    load_id: str
    snapshot_id: str | None


def withdraw_snapshots(
    warehouse: Warehouse,
    snapshots: Collection[str] | None = None,
    keep_months: int | None = None,
) -> DataFrame:
    """Atomically soft-delete snapshots' facts and catalogue rows, and return the snapshot ids.

    Pass either ``snapshots``, or ``keep_months`` to remove snapshots at least that many months
    older than the latest. Dimension rows are retained, as are facts without a catalogue row. A
    removed snapshot can be reloaded as if it were new.
    """
    if (snapshots is None) == (keep_months is None):
        raise ValueError("give either snapshots or a number of months to keep")
    if snapshots is None and keep_months < 1:
        raise ValueError("keep at least one month")
    pinned_warehouse = warehouse.as_of()
    if snapshots is None:
        latest_month = pinned_warehouse.calendar().agg(F.max(month_number())).scalar()
        to_remove = pinned_warehouse.calendar().filter(
            month_number() <= latest_month - keep_months
        )
    else:
        to_remove = pinned_warehouse.snapshot_ids(Selection(snapshots=snapshots))
    removed = ScratchTable(to_remove.select("snapshot_id"))
    if removed.n_rows:
        load = pinned_warehouse.begin_load("removal")
        load.withdraw(removed.rows)
        load.publish()
    log.info("removed %d snapshots", removed.n_rows)
    return removed.rows


def reclaim(warehouse: Warehouse) -> DataFrame:
    """Find unreferenced folders and delete those written by the current run.

    Unreferenced folders hold the old facts of replaced or removed snapshots, or the output of
    abandoned or superseded loads. Loads that can still publish are skipped. Live rows are never
    touched, so an interruption is safe, but time travel with ``as_of`` will no longer return the
    deleted facts.

    Returns each folder's ``path``, ``load_id``, ``snapshot_id`` and whether it was ``freed``. This
    library never deletes another run's files; remove those with the storage system's own tools.
    """
    unused_folders = list(
        _find_unused_folders(Warehouse(warehouse.spark, str(warehouse.root)).as_of())
    )
    snapshots_by_load = defaultdict(set)
    for folder in unused_folders:
        load = Load.of_this_run.get(folder.load_id)
        if load and load.wrote(folder.path):
            snapshots_by_load[load].add(folder.snapshot_id)
    for load, snapshot_ids in snapshots_by_load.items():
        if None in snapshot_ids:
            load.remove_files()
        else:
            load.remove_facts(snapshot_ids)
    freed_load_ids = {load.id for load in snapshots_by_load}
    rows = [(*folder, folder.load_id in freed_load_ids) for folder in unused_folders]
    schema = "path string, load_id string, snapshot_id string, freed boolean"
    return warehouse.spark.createDataFrame(rows, schema)


def _find_unused_folders(warehouse: Warehouse) -> Iterator[_UnusedFolder]:
    published_ids = set(warehouse.loads())
    tombstones = dict(warehouse.withdrawals().collect())

    def cannot_publish(load_id: str) -> bool:
        load = Load.of_this_run.get(load_id)
        return CommitLog.sequence_of(load_id) < len(published_ids) or bool(
            load and load.is_abandoned
        )

    for name in STORED_SCHEMAS:
        for load_id in warehouse.written_loads(name):
            folder = warehouse.root / f"{name}/load_id={load_id}"
            if load_id in published_ids and name in FACT_TABLES:
                for partition in folder.names():
                    if load_id < tombstones.get(
                        parse_snapshot_partition(partition), ""
                    ):
                        yield _UnusedFolder(
                            f"{folder}/{partition}",
                            load_id,
                            parse_snapshot_partition(partition),
                        )
            elif load_id not in published_ids and cannot_publish(load_id):
                yield _UnusedFolder(str(folder), load_id, None)
