"""Warehouse maintenance jobs: imports, retention, storage cleanup and downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, explode, lit

from jobmart.execution import repartition_by_row_count, union_all
from jobmart.functions.values import zero_if_null
from jobmart.jobs.workspace import (
    deep_clone_warehouse,
    get_or_create_warehouse,
    shallow_clone_warehouse,
)
from jobmart.operators.baskets import baskets
from jobmart.operators.counting import count_by_source, count_rows
from jobmart.operators.facts import cast_posting_records
from jobmart.plans.importing import import_checked
from jobmart.plans.ingest import INGESTED, Ingestion
from jobmart.plans.monthly import MonthlyTable
from jobmart.plans.retention import reclaim, withdraw_snapshots
from jobmart.schema import (
    FACT_TABLES,
    OCCUPATION,
    POSTING_DIMENSIONS,
    POSTING_KEY,
    SKILL,
    SKILL_DICTIONARY,
    WAREHOUSE_SCHEMAS,
)
from jobmart.sources.deliveries import UnpackedDeliveries
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.star import StarSchema
from jobmart.sources.warehouse import open_tables


def checked_import(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the stored tables, then the raw deliveries, each only if its key constraints hold.

    Returns one row per import and table with the counts from :func:`jobmart.import_checked`,
    whether the import was ``accepted``, and the table's resulting row count (``n_rows``).
    """
    stored = open_tables(spark, data_dir)
    raw = UnpackedDeliveries.from_tables(spark, data_dir)
    stored_tables = {name: stored.table(name) for name in WAREHOUSE_SCHEMAS}
    raw_tables = {
        "fact_postings": cast_posting_records(raw.postings),
        "fact_skills": raw.skills,
        SKILL_DICTIONARY.table: raw.skills.select(*SKILL_DICTIONARY.columns).distinct(),
        **{
            d.table: raw.postings.select(*d.columns).distinct()
            for d in POSTING_DIMENSIONS
        },
    }
    warehouse = get_or_create_warehouse(spark, warehouse_dir)

    def import_and_summarise(import_no: int, tables: dict[str, DataFrame]) -> DataFrame:
        result = import_checked(warehouse, tables)
        after = warehouse.as_of()
        dfs = (
            after.table(name).select(lit(name).alias("table_name"))
            for name in stored_tables
        )
        row_counts = count_rows(union_all(dfs), "table_name", name="n_rows")
        return result.summary.join(row_counts, "table_name", "left").select(
            lit(import_no).alias("import_no"),
            *result.summary.columns,
            lit(result.accepted).alias("accepted"),
            zero_if_null("n_rows"),
        )

    return import_and_summarise(1, stored_tables).union(
        import_and_summarise(2, raw_tables)
    )


def remove_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_months: int = 12,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Withdraw the snapshots that are past the retention period from a copy of the warehouse.

    Per snapshot: whether it was ``removed``, its fact rows before and after, and whether it is
    still ``catalogued``.
    """
    warehouse = shallow_clone_warehouse(spark, data_dir, warehouse_dir)
    before = warehouse.as_of()
    removed = withdraw_snapshots(warehouse, keep_months=keep_months)
    after = warehouse.as_of()
    counts = count_by_source(
        ["snapshot_id"],
        removed=removed,
        n_postings_before=before.postings(),
        n_skills_before=before.skills(),
        n_postings=after.postings(),
        n_skills=after.skills(),
        catalogued=after.calendar(),
        listed_before=before.calendar(),
    )
    flags = {name: col(name) > 0 for name in ("removed", "catalogued")}
    return counts.withColumns(flags).drop("listed_before")


def reclaim_storage(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite redelivered snapshots, stage and abort a load of the rest, and reclaim storage.

    Runs on a deep clone of the warehouse. Returns one row per snapshot with whether it was
    ``replaced``, its visible fact row counts, and ``n_rows_on_storage``, the number of fact rows
    remaining in any data file.
    """
    warehouse = deep_clone_warehouse(spark, data_dir, warehouse_dir)
    deliveries = UnpackedDeliveries.from_tables(spark, data_dir)
    report = Ingestion(
        warehouse, deliveries, warehouse.snapshot_ids(), overwrite=True
    ).run()
    for staged in Ingestion(warehouse, deliveries).staged_loads():
        staged.load.abandon()
    reclaim(warehouse)
    counts = count_by_source(
        ["snapshot_id"],
        replaced=report.filter(col("status") == INGESTED),
        n_postings=warehouse.postings(),
        n_skills=warehouse.skills(),
        n_rows_on_storage=union_all(map(warehouse.on_storage, FACT_TABLES)),
        listed=union_all([warehouse.snapshot_ids(), deliveries.offered()]),
    )
    return counts.withColumn("replaced", col("replaced") > 0).drop("listed")


def refresh_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh monthly skill demand per occupation after loading all deliveries.

    The table is first built from a clone of the warehouse. After the load, which overwrites
    existing snapshots, only the changed months are recomputed.
    """
    warehouse = shallow_clone_warehouse(spark, data_dir, warehouse_dir)
    demand = MonthlyTable(
        warehouse, resolve_output_folder(spark, table_dir, "skill-demand"), skill_demand
    )
    demand.refresh()
    Ingestion(
        warehouse, UnpackedDeliveries.from_tables(spark, data_dir), overwrite=True
    ).run()
    demand.refresh()
    return demand.rows()


def skill_demand(tables: StarSchema, snapshots: DataFrame) -> DataFrame:
    """Count the postings in the given snapshots by month, level-5 occupation and skill."""
    snapshot_ids = snapshots.agg(collect_set("snapshot_id")).scalar()
    is_selected = array_contains(snapshot_ids, col("snapshot_id"))
    dated_postings = (
        tables.postings().filter(is_selected).join(snapshots, "snapshot_id")
    )
    group_cols = ["year", "month", OCCUPATION.key]
    facts = dated_postings.select(*POSTING_KEY, *group_cols), tables.skills().filter(
        is_selected
    )
    n_rows = union_all(facts).count()
    postings, skills = (
        repartition_by_row_count(df, n_rows, *POSTING_KEY) for df in facts
    )
    # Skills within a basket are already distinct, so only the postings need deduplicating.
    posting_skills = postings.distinct().join(baskets(skills), POSTING_KEY)
    return count_rows(
        posting_skills.withColumn(SKILL, explode("skills")), *group_cols, SKILL
    )
