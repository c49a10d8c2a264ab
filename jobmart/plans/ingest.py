"""Loading deliveries into the warehouse: reduce, audit, write, publish.

Any number of snapshots go through the same few Spark jobs together, and still succeed or fail
one by one. Their wide records are reduced to thin facts, which are audited while they lie in a few
large files. Those of the snapshots that pass are written to the folders of an unpublished load, and
appear in the warehouse all at once. There is a folder for each snapshot, and listing and opening
thousands of them is slow, so a load never reads them back.

Imported facts may lack a catalogue row. A delivery of their snapshot is added to them and audited
with them; only an overwrite takes rows away.

Every offered snapshot ends with the first ``status`` that applies:

``bad_id``           the id is not ``REGION_YEAR_MONTH``
``missing_archive``  one of its three archives is not there
``skipped``          it is already stored, and overwriting was not asked for
``unsound_archive``  an archive is not a one-entry zip of CSV with the required columns
``null_id``          a posting record has no ``general_id``
``stored_key``       a delivered posting is among the stored facts already
``orphan_skills``    a skill belongs to no posting of the snapshot
``ingested``         it was published
"""

import logging
import math
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    ntile,
    when,
)

from jobmart.execution import run_concurrently, estimate_partition_count, union_all
from jobmart.functions.snapshots import (
    SNAPSHOT_ID_FORMAT,
    parse_snapshot_id_parts,
    is_valid_id,
)
from jobmart.functions.values import non_empty
from jobmart.operators.dimensions import (
    select_dimension,
    find_new_entries,
    find_new_skills,
)
from jobmart.operators.facts import build_posting_facts, skill_facts
from jobmart.operators.validation import audit_snapshots
from jobmart.schema import (
    POSTING_DIMENSIONS,
    POSTING_KEY,
    POSTINGS_FILE,
    SKILL_DICTIONARY,
    SKILL_FACT_KEY,
    SKILLS_FILE,
    WAREHOUSE_SCHEMAS,
)
from jobmart.sources.deliveries import DeliverySource, RawRecords, ZippedDeliveries
from jobmart.sources.findings import report
from jobmart.sources.folders import Folder, open_folder
from jobmart.sources.scratch import ScratchScope, ScratchTable
from jobmart.sources.warehouse import Load, Warehouse
from jobmart.version import __version__

log = logging.getLogger(__name__)

INGESTED = "ingested"
SKIPPED = "skipped"

_INVALID_ID_MESSAGE = "the id is not REGION_YEAR_MONTH"
_MISSING_ARCHIVE_MESSAGE = "no archive of kind %s"
# Each snapshot adds a fixed overhead to its write task (one directory and file), however small.
_SNAPSHOTS_PER_TASK = 50


class SnapshotRejected(RuntimeError):
    """The snapshot was not loaded, and the warehouse is as it was."""

    def __init__(self, snapshot_id: str, status: str, detail: str):
        super().__init__(f"snapshot {snapshot_id} was not loaded ({status}): {detail}")
        self.snapshot_id = snapshot_id
        self.status = status


@dataclass(frozen=True)
class StagedLoad:
    """Snapshots that have been audited and written but are not yet visible to readers."""

    load: Load
    report: DataFrame
    n_accepted: int

    def publish(self) -> DataFrame:
        """Publish the accepted snapshots and return the report for all snapshots in the load."""
        if self.n_accepted:
            self.load.publish()
            log.info("load %s published %d snapshots", self.load.id, self.n_accepted)
        return self.report


class Ingestion:
    """An ingestion run, split into ``n_loads`` loads that are published sequentially.

    An interruption loses only the in-progress load; a rerun skips already published snapshots.
    ``snapshots`` limits the run to the given ids, as a list or a DataFrame of ``snapshot_id``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: DeliverySource,
        snapshots: Collection[str] | DataFrame | None = None,
        overwrite: bool = False,
        n_loads: int = 1,
        label: str = "load",
    ):
        self._warehouse = warehouse
        self._deliveries = deliveries
        self._label = label
        self._overwrite = overwrite
        candidates = deliveries.offered()
        if isinstance(snapshots, DataFrame):
            candidates = candidates.join(snapshots, "snapshot_id", "left_semi")
        elif snapshots is not None:
            candidates = candidates.filter(col("snapshot_id").isin(list(snapshots)))
        ids_to_skip = warehouse.snapshot_ids().filter(lit(not overwrite))
        self._plan = self._reported(
            _precheck_snapshots(candidates, ids_to_skip, n_loads),
            n_loads=F.max("load_no"),
        )

    @property
    def n_offered(self) -> int:
        return self._plan.n_rows

    @property
    def n_loads(self) -> int:
        """Number of loads in this run; fewer than requested if few snapshots pass the prechecks."""
        return self._plan.metrics["n_loads"] or 0

    def staged_loads(self) -> Iterator[StagedLoad]:
        """Yield staged loads in snapshot id order. Publish each before requesting the next."""
        for load_no in range(1, self.n_loads + 1):
            batch = self._plan.rows.filter(col("load_no") == load_no)
            yield self._stage(batch.select("snapshot_id"))

    def run(self) -> DataFrame:
        """Run all loads and return one row per snapshot. Counts are null unless it was ingested."""
        excluded = _build_report(
            self._plan.rows.filter("status IS NOT NULL"), lit(None), lit(None)
        )
        return union_all(
            [excluded, *(staged.publish() for staged in self.staged_loads())]
        )

    def _stage(self, snapshots: DataFrame) -> StagedLoad:
        pinned_warehouse = self._warehouse.as_of()
        load = pinned_warehouse.begin_load(self._label)
        is_accepted = col("status") == INGESTED
        with ScratchScope() as scope:
            records = self._deliveries.read(snapshots, pinned_warehouse.report_dir)
            (postings, skills, audit_counts), existing_entries = run_concurrently(
                pinned_warehouse.spark,
                [
                    lambda: self._reduce(records, snapshots),
                    pinned_warehouse.dimension_entries,
                ],
            )
            validation_results = _validate_snapshots(
                snapshots, records.unsound, audit_counts
            )
            outcomes = scope.keep(
                self._reported(validation_results, n_accepted=count_if(is_accepted))
            )
            accepted = outcomes.rows.filter(is_accepted)
            n_accepted = outcomes.metrics["n_accepted"]
            if not n_accepted:
                load.abandon()
                return StagedLoad(load, outcomes.rows, 0)

            def filter_accepted(df: DataFrame) -> DataFrame:
                all_accepted = n_accepted == outcomes.n_rows
                return (
                    df
                    if all_accepted
                    else df.join(accepted, "snapshot_id", "left_semi")
                )

            def write_facts(name: str, facts: ScratchTable) -> None:
                df = filter_accepted(facts.rows).select(WAREHOUSE_SCHEMAS[name].names)
                n_tasks = max(
                    estimate_partition_count(facts.n_rows),
                    math.ceil(n_accepted / _SNAPSHOTS_PER_TASK),
                )
                load.write_facts(name, df, n_tasks)

            accepted_postings = filter_accepted(postings.rows)
            skill_entries = filter_accepted(records.skill_entries)
            writes = [
                lambda: write_facts("fact_postings", postings),
                lambda: write_facts("fact_skills", skills),
                lambda: insert_posting_dimensions(
                    load, accepted_postings, records.postings, existing_entries
                ),
                lambda: insert_skills(
                    load, skill_entries, pinned_warehouse.table(SKILL_DICTIONARY.table)
                ),
                lambda: load.write("dim_snapshot", _catalogue_rows(accepted)),
            ]
            if self._overwrite:
                writes.append(lambda: load.withdraw(accepted))
            run_concurrently(pinned_warehouse.spark, writes)
        return StagedLoad(load, outcomes.rows, n_accepted)

    def _reduce(
        self, records: RawRecords, snapshots: DataFrame
    ) -> tuple[ScratchTable, ScratchTable, DataFrame]:
        """Return the new posting and skill facts, plus audit counts over new and retained facts."""

        def get_retained_facts(name: str) -> DataFrame:
            facts = self._warehouse.imported_facts(name).filter(
                lit(not self._overwrite)
            )
            return facts.join(snapshots, "snapshot_id", "left_semi")

        def prepare_postings() -> tuple[ScratchTable, DataFrame]:
            new_facts = ScratchTable(
                build_posting_facts(records.postings, records.companies)
            )
            existing_keys = (
                get_retained_facts("fact_postings")
                .select(POSTING_KEY)
                .dropna()
                .distinct()
            )
            return new_facts, existing_keys.union(new_facts.rows.select(POSTING_KEY))

        def prepare_skills() -> tuple[ScratchTable, DataFrame]:
            existing = get_retained_facts("fact_skills")
            incoming = skill_facts(records.skill_keys)
            new_facts = ScratchTable(
                incoming.join(existing, SKILL_FACT_KEY, "left_anti")
            )
            return new_facts, existing.unionByName(new_facts.rows)

        (postings, all_postings), (skills, all_skills) = run_concurrently(
            self._warehouse.spark, [prepare_postings, prepare_skills]
        )
        return postings, skills, audit_snapshots(all_postings, all_skills)

    def _reported(self, outcomes: DataFrame, **aggregates: Column) -> ScratchTable:
        """Materialize the snapshot statuses and report any rejected snapshots."""
        is_rejected = ~col("status").isin(INGESTED, SKIPPED)
        table = ScratchTable(outcomes, n_rejected=count_if(is_rejected), **aggregates)
        if table.metrics["n_rejected"]:
            rejected = table.rows.filter(is_rejected).select(
                "snapshot_id", "status", "detail"
            )
            report(rejected, "rejected snapshots", self._warehouse.report_dir)
        return table


def load_folder(
    warehouse: Warehouse,
    folder: str | Folder,
    snapshots: Collection[str] | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load all deliveries in ``folder``, or only ``snapshots``; return a report row for each."""
    deliveries = ZippedDeliveries(
        open_folder(warehouse.spark, folder), snapshots=snapshots
    )
    ingestion = Ingestion(warehouse, deliveries, overwrite=overwrite)
    if not ingestion.n_offered:
        log.warning("the folder holds no delivery to load")
    return ingestion.run()


def load_snapshot(
    warehouse: Warehouse,
    folder: str | Folder,
    snapshot_id: str,
    overwrite: bool = False,
) -> Row:
    """Load one delivery and return its report row, or raise :class:`SnapshotRejected`."""
    if not re.fullmatch(SNAPSHOT_ID_FORMAT, snapshot_id):
        raise SnapshotRejected(snapshot_id, "bad_id", _INVALID_ID_MESSAGE)
    outcome = load_folder(warehouse, folder, [snapshot_id], overwrite).first()
    if outcome is None:
        raise SnapshotRejected(
            snapshot_id,
            "missing_archive",
            _MISSING_ARCHIVE_MESSAGE % POSTINGS_FILE.name,
        )
    if outcome.status != INGESTED:
        raise SnapshotRejected(snapshot_id, outcome.status, outcome.detail)
    return outcome


def insert_posting_dimensions(
    load: Load, postings: DataFrame, records: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Insert and return dimension rows for keys in ``postings`` but not in ``existing_entries``."""
    counts = {
        d.table: count_if(col("dim_table") == d.table) for d in POSTING_DIMENSIONS
    }
    new_entries = ScratchTable(
        find_new_entries(postings, records, existing_entries).hint("rebalance"),
        **counts,
    )
    changed_dims = [
        dimension
        for dimension in POSTING_DIMENSIONS
        if new_entries.metrics[dimension.table]
    ]
    writes = (
        partial(load.write, d.table, select_dimension(new_entries.rows, d))
        for d in changed_dims
    )
    run_concurrently(postings.sparkSession, writes)
    log.info(
        "rows inserted: %s",
        ", ".join(f"{new_entries.metrics[t]} in {t}" for t in counts),
    )
    return new_entries.rows


def insert_skills(
    load: Load, records: DataFrame, existing_skills: DataFrame
) -> DataFrame:
    """Insert and return the skill dictionary rows missing from ``existing_skills``."""
    new_skills = ScratchTable(find_new_skills(records, existing_skills))
    if new_skills.n_rows:
        load.write(SKILL_DICTIONARY.table, new_skills.rows.drop("added_by"))
    log.info("rows inserted: %d in %s", new_skills.n_rows, SKILL_DICTIONARY.table)
    return new_skills.rows


def _first_failed_check(*checks: tuple[Column, str, Column]) -> list[Column]:
    """Return ``status`` and ``detail`` of the first matching ``(condition, status, detail)``."""
    status = coalesce(*(when(condition, lit(name)) for condition, name, _ in checks))
    detail = coalesce(*(when(condition, message) for condition, _, message in checks))
    return [status.alias("status"), detail.alias("detail")]


def _precheck_snapshots(
    candidates: DataFrame, ids_to_skip: DataFrame, n_loads: int
) -> DataFrame:
    """Run the metadata-only checks. Snapshots that pass get a null status and a ``load_no``."""
    status_columns = _first_failed_check(
        (~is_valid_id(), "bad_id", lit(_INVALID_ID_MESSAGE)),
        (
            non_empty("missing_kinds"),
            "missing_archive",
            format_string(_MISSING_ARCHIVE_MESSAGE, "missing_kinds"),
        ),
        (col("stored"), SKIPPED, lit("it is already stored; overwrite to replace it")),
    )
    flagged = candidates.join(
        ids_to_skip.withColumn("stored", lit(True)), "snapshot_id", "left"
    )
    window = Window.partitionBy("status").orderBy("snapshot_id")
    load_no = ntile(n_loads).over(window) if n_loads > 1 else lit(1)
    plan = flagged.select("snapshot_id", *status_columns)
    return plan.withColumn("load_no", when(col("status").isNull(), load_no))


def _validate_snapshots(
    snapshots: DataFrame, archive_errors: DataFrame, audit_counts: DataFrame
) -> DataFrame:
    """Build the report for prechecked snapshots from their archive errors and audit counts."""
    orphan_message = format_string("%d skill facts have no posting", "n_orphan_skills")
    status_columns = _first_failed_check(
        (col("problem").isNotNull(), "unsound_archive", col("problem")),
        (col("n_null_ids") > 0, "null_id", lit("a posting record has no general_id")),
        (
            col("n_repeats") > 0,
            "stored_key",
            lit("a delivered posting is stored already"),
        ),
        (col("n_orphan_skills") > 0, "orphan_skills", orphan_message),
    )
    findings = snapshots.join(archive_errors, "snapshot_id", "left").join(
        audit_counts, "snapshot_id", "left"
    )
    outcomes = findings.select(
        "snapshot_id", "n_postings", "n_skills", *status_columns
    ).fillna({"status": INGESTED, "n_postings": 0, "n_skills": 0})
    return _build_report(outcomes, col("n_postings"), col("n_skills"))


def _build_report(
    outcomes: DataFrame, n_postings: Column, n_skills: Column
) -> DataFrame:
    is_ingested = col("status") == INGESTED
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return outcomes.select(
        "snapshot_id",
        "status",
        when(is_ingested, n_postings.cast("long")).alias("n_postings"),
        when(is_ingested, n_skills.cast("long")).alias("n_skills"),
        when(is_ingested, now).alias("ingested_at"),
        "detail",
    )


def _catalogue_rows(accepted: DataFrame) -> DataFrame:
    lineage = {
        "source_zip_postings": concat("snapshot_id", lit(POSTINGS_FILE.suffix)),
        "source_zip_skills": concat("snapshot_id", lit(SKILLS_FILE.suffix)),
        "loader_version": lit(__version__),
    }
    return accepted.withColumns(parse_snapshot_id_parts() | lineage).select(
        WAREHOUSE_SCHEMAS["dim_snapshot"].names
    )
