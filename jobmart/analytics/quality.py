"""Data quality checks on the stored tables, used to assess the reliability of other reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from jobmart.functions.values import non_empty
from jobmart.operators.counting import count_rows
from jobmart.operators.dimensions import ENTRY_KEY, unpivot_dimension_codes
from jobmart.operators.validation import audit_snapshots
from jobmart.schema import DIMENSIONS, SKILL, SKILL_DICTIONARY, SKILL_FACT_KEY
from jobmart.sources.star import SELECT_ALL, Selection, StarSchema
from jobmart.sources.warehouse import open_tables


def dimension_reference_audit(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count fact rows with null, matched and dangling foreign keys per snapshot and dimension."""
    tables = open_tables(spark, data_dir)
    foreign_keys = _get_referenced_dimension_keys(tables, selection)
    dim_keys = tables.dimension_entries(DIMENSIONS).select(
        *ENTRY_KEY, lit(True).alias("stored")
    )
    return (
        foreign_keys.join(dim_keys, ENTRY_KEY, "left")
        .groupBy("snapshot_id", "dim_table")
        .agg(
            count("*").alias("n_rows"),
            (count("*") - count("dim_key")).alias("n_null"),
            count("stored").alias("n_matched"),
            (count("dim_key") - count("stored")).alias("n_dangling"),
        )
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the load-time audit on the stored data. Recommended after an import or a restore.

    A snapshot is ``intact`` if its catalogue counts match its fact row counts and it has no null
    posting ids, duplicate postings or skill facts, orphaned skill facts, or ambiguous codes.
    ``n_ambiguous_codes`` counts fact references to duplicated dimension keys; joining to that
    dimension would fan out those fact rows.
    """
    tables = open_tables(spark, data_dir)
    catalogue = tables.table("dim_snapshot").select(
        "snapshot_id", struct("n_postings", "n_skills").alias("listed")
    )
    duplicate_skills = count_rows(tables.skills(), *SKILL_FACT_KEY, name="n").filter(
        "n > 1"
    )
    duplicate_counts = duplicate_skills.groupBy("snapshot_id").agg(
        expr("sum(n - 1) AS n_repeated_skills")
    )
    key_counts = count_rows(tables.dimension_entries(DIMENSIONS), *ENTRY_KEY, name="n")
    ambiguous = _get_referenced_dimension_keys(tables).join(
        key_counts.filter("n > 1"), ENTRY_KEY, "left_semi"
    )
    count_cols = ["n_postings", "n_skills"]
    violation_cols = [
        "n_null_ids",
        "n_repeats",
        "n_repeated_skills",
        "n_orphan_skills",
        "n_ambiguous_codes",
    ]
    counts_match = "listed.n_postings <=> n_postings AND listed.n_skills <=> n_skills"
    return (
        audit_snapshots(tables.postings(), tables.skills())
        .join(duplicate_counts, "snapshot_id", "left")
        .join(
            count_rows(ambiguous, "snapshot_id", name="n_ambiguous_codes"),
            "snapshot_id",
            "left",
        )
        .join(catalogue, "snapshot_id", "full")
        .fillna(0, count_cols + violation_cols)
        .select(
            "snapshot_id",
            col("listed").isNotNull().alias("catalogued"),
            *count_cols,
            *violation_cols,
            (expr(counts_match) & (greatest(*violation_cols) == 0)).alias("intact"),
        )
    )


def source_coverage_breaks(
    spark: SparkSession, data_dir: str, *, min_postings: int = 10, factor: int = 2
) -> DataFrame:
    """Count postings per job board and catalogued month, flagging sudden changes in ``signal``.

    A ``drop`` or ``jump`` is a change by more than ``factor`` from the previous catalogued month,
    where the larger count is at least ``min_postings``. It usually means that the supplier lost or
    gained coverage of the board, rather than that the market changed.
    """
    tables = open_tables(spark, data_dir)
    # The catalogue has only one row per region and month, so an unpartitioned window is safe.
    month_window = Window.orderBy("year", "month")
    calendar = tables.calendar().withColumn("step", dense_rank().over(month_window))
    months = calendar.select("step", "year", "month").distinct()
    postings = (
        tables.postings().filter(non_empty("source")).join(calendar, "snapshot_id")
    )
    volumes = map_from_entries(collect_list(struct("step", "n_postings"))).alias(
        "volumes"
    )
    series = count_rows(postings, "source", "step").groupBy("source").agg(volumes)
    all_months = months.agg(collect_list(struct("*"))).scalar()
    grid = series.withColumn("months", all_months).select(
        "source", "volumes", inline("months")
    )

    step = col("step")
    current_count = coalesce(try_element_at("volumes", step), lit(0))
    previous_count = when(
        step > 1, coalesce(try_element_at("volumes", step - 1), lit(0))
    )
    signal = (
        when(
            (previous_count >= min_postings)
            & (previous_count > factor * current_count),
            "drop",
        )
        .when(
            (current_count >= min_postings) & (current_count > factor * previous_count),
            "jump",
        )
        .otherwise("none")
    )
    return grid.select(
        "source",
        "year",
        "month",
        current_count.alias("n_postings"),
        previous_count.alias("n_before"),
        signal.alias("signal"),
    )


def _get_referenced_dimension_keys(
    tables: StarSchema, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return ``snapshot_id``, ``dim_table`` and ``dim_key`` for each code in both fact tables."""
    skill_codes = tables.skills(selection).select(
        "snapshot_id",
        lit(SKILL_DICTIONARY.table).alias("dim_table"),
        col(SKILL).alias("dim_key"),
    )
    return unpivot_dimension_codes(
        tables.postings(selection), "snapshot_id"
    ).unionByName(skill_codes)
