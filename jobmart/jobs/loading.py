"""Jobs that create a warehouse and load deliveries into it."""

from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from jobmart.functions.values import zero_if_null
from jobmart.jobs.workspace import (
    clone_catalogue,
    clone_dimensions,
    get_or_create_warehouse,
    open_supplier_folder,
    shallow_clone_warehouse,
)
from jobmart.operators.counting import count_by_source, with_skill_count
from jobmart.operators.facts import get_latest_captures
from jobmart.plans.export import export
from jobmart.plans.ingest import (
    INGESTED,
    Ingestion,
    insert_posting_dimensions,
    insert_skills,
    load_folder,
    load_snapshot,
)
from jobmart.schema import (
    POSTING_DIMENSIONS,
    POSTING_KEY,
    SKILL,
    SKILL_DICTIONARY,
    WAREHOUSE_SCHEMAS,
)
from jobmart.sources.deliveries import UnpackedDeliveries
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.star import Selection
from jobmart.sources.tables import read_table
from jobmart.sources.warehouse import Warehouse, WarehouseError, open_tables


def init_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Create a warehouse, copy all source rows into it, and return each table's size.

    The warehouse is reinitialised before counting, as it will be by every later job, so
    initialisation must be idempotent. If ``data_dir`` is a warehouse, this makes a compacted copy.
    """
    source = open_tables(spark, data_dir)
    target = get_or_create_warehouse(spark, warehouse_dir)
    target.import_tables({name: source.table(name) for name in WAREHOUSE_SCHEMAS})
    warehouse = Warehouse.initialise(spark, str(target.root))

    tables = {name: warehouse.table(name) for name in WAREHOUSE_SCHEMAS}
    size_structs = (
        struct(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("n_columns"),
            col(name).alias("n_rows"),
        )
        for name, df in tables.items()
    )
    return count_by_source([], **tables).select(inline(array(*size_structs)))


def ingest_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    snapshot_id: str = "ITC4_2026_5",
    overwrite: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load one delivery from its three archives, and return its postings with their skill counts.

    An invalid delivery raises an error and nothing is published.
    """
    warehouse = get_or_create_warehouse(spark, warehouse_dir)
    load_snapshot(
        warehouse,
        folder or open_supplier_folder(spark, data_dir),
        snapshot_id,
        overwrite,
    )
    selection = Selection(snapshots=[snapshot_id])
    return with_skill_count(warehouse.postings(selection), warehouse.skills(selection))


def ingest_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    snapshots: Collection[str] | None = None,
    overwrite: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load a folder's deliveries that are not yet in the catalogue, and return their statuses."""
    warehouse = clone_catalogue(spark, data_dir, warehouse_dir)
    source = folder or open_supplier_folder(spark, data_dir)
    report = load_folder(warehouse, source, snapshots, overwrite)
    return report.select("snapshot_id", "status", "n_postings", "n_skills")


def ingest_all_drops(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the unpacked deliveries to a clone of the warehouse, and report on each.

    All existing rows are preserved, catalogued or not. The counts cover the rows added for each
    ingested snapshot, read back after the load; ``n_named`` is the number of added postings that
    have a company name.
    """
    warehouse = shallow_clone_warehouse(spark, data_dir, warehouse_dir)
    before = warehouse.as_of()
    report = Ingestion(warehouse, UnpackedDeliveries.from_tables(spark, data_dir)).run()
    postings = warehouse.added_since(before, "fact_postings")
    sources = {
        "n_postings": postings,
        "n_skills": warehouse.added_since(before, "fact_skills"),
        "n_named": postings.filter("companyname != ''"),
    }
    count_cols = (
        when(col("status") == INGESTED, zero_if_null(c)).alias(c) for c in sources
    )
    return (
        report.select("snapshot_id", "status")
        .join(count_by_source(["snapshot_id"], **sources), "snapshot_id", "left")
        .select("snapshot_id", "status", *count_cols)
    )


def overwrite_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the stored snapshots that were delivered again, in a copy of the warehouse.

    A faulty second delivery leaves the stored snapshot as it is. Returns every posting of the
    warehouse afterwards, with its number of skills and whether its snapshot was ``replaced``.
    """
    warehouse = shallow_clone_warehouse(spark, data_dir, warehouse_dir)
    deliveries = UnpackedDeliveries.from_tables(spark, data_dir)
    report = Ingestion(
        warehouse, deliveries, warehouse.snapshot_ids(), overwrite=True
    ).run()
    postings = with_skill_count(
        warehouse.postings().select(POSTING_KEY), warehouse.skills()
    )
    return postings.join(
        report.select("snapshot_id", "status"), "snapshot_id", "left"
    ).select(
        *POSTING_KEY, "n_skills", col("status").eqNullSafe(INGESTED).alias("replaced")
    )


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    n_loads: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Test crash recovery: interrupt a backlog load twice between write and publish, then resume.

    The first interruption hits the first load with a valid snapshot, and the second hits the next
    such load, if any. Each run relies only on persisted state, and the job fails if an interruption
    exposes a partial snapshot to readers. Returns the catalogue, posting and skill row counts of
    each visible snapshot, which must match those of an uninterrupted run.
    """
    deliveries = UnpackedDeliveries.from_tables(spark, data_dir)
    root = str(get_or_create_warehouse(spark, warehouse_dir).root)
    for n_published in (0, 1):
        loads = Ingestion(
            Warehouse(spark, root), deliveries, n_loads=n_loads
        ).staged_loads()
        non_empty_loads = (staged for staged in loads if staged.n_accepted)
        for staged in islice(non_empty_loads, n_published):
            staged.publish()
        if next(non_empty_loads, None):
            _check_no_partial_snapshots(Warehouse(spark, root))

    warehouse = Warehouse(spark, root)
    Ingestion(warehouse, deliveries).run()
    return _count_visible_rows(warehouse)


def _count_visible_rows(warehouse: Warehouse) -> DataFrame:
    return count_by_source(
        ["snapshot_id"],
        n_catalogue_rows=warehouse.table("dim_snapshot"),
        n_postings=warehouse.postings(),
        n_skills=warehouse.skills(),
    )


def _check_no_partial_snapshots(warehouse: Warehouse) -> None:
    join_keys = ["snapshot_id", "n_postings", "n_skills"]
    partial = _count_visible_rows(warehouse).join(
        warehouse.table("dim_snapshot"), join_keys, "left_anti"
    )
    if example := partial.first():
        raise WarehouseError(f"after a stop readers see part of a snapshot: {example}")


def deliveries_to_wide_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Run end to end: load the unpacked deliveries, export the wide tables, and reconcile the ids.

    Fails if a loaded snapshot's exported ids differ from its delivered ids. Returns the city,
    occupation and skill count of every exported posting.
    """
    deliveries = UnpackedDeliveries.from_tables(spark, data_dir)
    warehouse = get_or_create_warehouse(spark, warehouse_dir)
    ingested = Ingestion(warehouse, deliveries).run().filter(col("status") == INGESTED)
    exported = export(warehouse, resolve_output_folder(spark, export_dir, "export"))

    delivered = deliveries.postings.join(ingested, "snapshot_id", "left_semi")
    id_counts = count_by_source(
        POSTING_KEY,
        delivered=delivered.withColumn(
            "general_id", col("general_id").try_cast("long")
        ),
        exported=exported.postings.join(ingested, "snapshot_id", "left_semi"),
    )
    if mismatch := id_counts.filter("delivered = 0 OR exported = 0").first():
        raise WarehouseError(
            f"the export does not match the deliveries, for example in {mismatch}"
        )
    label_cols = ["idcity", "city", "idesco_level_5", "esco_level_5"]
    return with_skill_count(
        exported.postings.select(*POSTING_KEY, *label_cols), exported.skills
    )


def upsert_posting_dimensions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new delivered codes into a clone of the ten posting dimensions, and return all rows.

    Existing rows are never updated. ``added_by`` is the snapshot that defined a new key, else null.
    """
    warehouse = clone_dimensions(spark, data_dir, warehouse_dir, POSTING_DIMENSIONS)
    records = read_table(spark, data_dir, "drop_postings").filter(
        "general_id IS NOT NULL"
    )
    latest = get_latest_captures(
        records, [dimension.key for dimension in POSTING_DIMENSIONS]
    )
    load = warehouse.begin_load()
    inserted = insert_posting_dimensions(
        load, latest, records, warehouse.dimension_entries()
    )
    load.publish()
    merged = warehouse.dimension_entries()
    return merged.join(inserted.drop("attributes"), ["dim_table", "dim_key"], "left")


def upsert_skill_dimension(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new delivered skills into a clone of the skill dictionary, and return all rows.

    Existing rows are never updated. ``added_by`` is the snapshot that defined a new skill, else
    null.
    """
    warehouse = clone_dimensions(spark, data_dir, warehouse_dir, [SKILL_DICTIONARY])
    load = warehouse.begin_load()
    records = read_table(spark, data_dir, "drop_skills")
    inserted = insert_skills(load, records, warehouse.table(SKILL_DICTIONARY.table))
    load.publish()
    merged = warehouse.table(SKILL_DICTIONARY.table)
    return merged.join(inserted.select(SKILL, "added_by"), SKILL, "left")
