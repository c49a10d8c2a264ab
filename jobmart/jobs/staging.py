"""Jobs that run individual load steps and data quality checks on the unpacked deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from jobmart.execution import union_all
from jobmart.functions.dates import assembled_date
from jobmart.functions.snapshots import parse_snapshot_id_parts, is_valid_id
from jobmart.functions.values import decimal_number, non_empty, zero_if_null
from jobmart.operators.counting import count_by_source, count_rows
from jobmart.operators.dimensions import (
    ENTRY_KEY,
    unpivot_dimension_codes,
    build_snapshot_entries,
)
from jobmart.operators.facts import (
    CAPTURE_ORDER,
    get_first_companies,
    is_skill_fact,
    get_latest_captures,
    build_posting_facts,
    skill_facts,
)
from jobmart.operators.validation import audit_snapshots
from jobmart.schema import (
    GEOGRAPHY,
    OCCUPATION,
    POSTING_DIMENSIONS,
    POSTING_KEY,
    SECTOR,
    SKILL,
    SKILL_DICTIONARY,
    Dimension,
    date_fields,
)
from jobmart.sources.deliveries import UnpackedDeliveries
from jobmart.sources.scratch import materialise
from jobmart.sources.tables import TableFolder, read_table


def parse_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each delivered snapshot id is ``valid``, and if so parse region, year, month."""
    tables = ("drop_postings", "drop_companies", "drop_skills")
    ids = union_all(
        read_table(spark, data_dir, name).select("snapshot_id") for name in tables
    )
    return ids.distinct().withColumns(
        {"valid": is_valid_id(), **parse_snapshot_id_parts()}
    )


def dedup_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's latest record, with its capture date and pre-deduplication count."""
    latest = get_latest_captures(
        read_table(spark, data_dir, "drop_postings"), ["grab_date"]
    )
    return latest.select(*POSTING_KEY, "row_id", "grab_date", "n_records")


def attach_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company name a load assigns to each posting, and its company record count."""
    postings = _read_records_with_id(spark, data_dir).select(POSTING_KEY).distinct()
    companies = get_first_companies(read_table(spark, data_dir, "drop_companies"))
    joined = postings.join(companies, POSTING_KEY, "left")
    return joined.select(*POSTING_KEY, "companyname", zero_if_null("n_records"))


def assemble_fact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed ``fact_postings`` rows for all deliveries with a valid id, without auditing."""
    records = _read_records_with_id(spark, data_dir).filter(is_valid_id())
    companies = read_table(spark, data_dir, "drop_companies")
    return build_posting_facts(records, companies).drop(*CAPTURE_ORDER)


def distinct_skill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``fact_skills`` rows for all deliveries, without auditing."""
    return skill_facts(read_table(spark, data_dir, "drop_skills"))


def build_posting_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten posting dimensions per delivery, with the source record of each key."""
    records = _read_records_with_id(spark, data_dir)
    latest = get_latest_captures(
        records, [dimension.key for dimension in POSTING_DIMENSIONS]
    )
    return build_snapshot_entries(latest, records)


def validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation result and audit counts. Duplicates are allowed."""
    fact_cols = (
        when(is_skill_fact(), col(name)).alias(name) for name in ("general_id", SKILL)
    )
    skills = (
        read_table(spark, data_dir, "drop_skills")
        .select("snapshot_id", *fact_cols)
        .distinct()
    )
    counts = audit_snapshots(read_table(spark, data_dir, "drop_postings"), skills)
    passes_audit = expr("n_records > 0 AND n_null_ids = 0 AND n_orphan_skills = 0")
    return counts.select(
        "snapshot_id",
        is_valid_id().alias("id_ok"),
        *counts.columns[1:],
        (is_valid_id() & passes_audit).alias("passes"),
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per delivery, the non-empty dates and salaries that a load would parse as null.

    These do not fail validation, so a supplier's switch to decimal commas would otherwise go
    unnoticed. ``first_row_id`` is the first record with an unparseable value.
    """
    fields = (
        struct(
            lit(name).alias("field"),
            (concat_ws("", *source_cols) != "").alias("stated"),
            parsed.isNull().alias("lost"),
        )
        for name, source_cols, parsed in (
            ("grab_date", date_fields("grab_date"), assembled_date("grab_date")),
            ("expire_date", date_fields("expire_date"), assembled_date("expire_date")),
            ("salaryvalue", ["salaryvalue"], decimal_number("salaryvalue")),
        )
    )
    is_unparseable = col("stated") & col("lost")
    return (
        read_table(spark, data_dir, "drop_postings")
        .select("snapshot_id", "row_id", inline(array(*fields)))
        .groupBy("snapshot_id", "field")
        .agg(
            count("*").alias("n_records"),
            count_if("stated").alias("n_stated"),
            count_if(is_unparseable).alias("n_unreadable"),
            F.min(when(is_unparseable, col("row_id"))).alias("first_row_id"),
        )
    )


def redelivery_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverts that overwriting a snapshot with its redelivery would add or remove."""
    tables = TableFolder(spark, data_dir)
    records = read_table(spark, data_dir, "drop_postings")
    redelivered = _get_redelivered_snapshots(tables, records)
    counts = count_by_source(
        POSTING_KEY,
        delivered=records.join(redelivered, "snapshot_id", "left_semi"),
        stored=tables.postings().join(redelivered, "snapshot_id", "left_semi"),
    )
    side = when(col("stored") == 0, "delivered_only").otherwise("stored_only")
    unmatched = counts.filter(
        "general_id IS NOT NULL AND (delivered = 0 OR stored = 0)"
    )
    return unmatched.select(*POSTING_KEY, side.alias("side"))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched postings that an overwrite would change, per snapshot and fact column."""
    tables = TableFolder(spark, data_dir)
    deliveries = UnpackedDeliveries.from_tables(spark, data_dir)
    redelivered = _get_redelivered_snapshots(tables, deliveries.postings)
    records = deliveries.read(redelivered)
    old = tables.postings().join(redelivered, "snapshot_id", "left_semi").alias("old")
    new = build_posting_facts(records.postings, records.companies).alias("new")
    columns = old.drop(*POSTING_KEY).columns
    changes = (
        expr(f"count_if(NOT old.{name} <=> new.{name}) AS {name}") for name in columns
    )
    return (
        old.join(new, POSTING_KEY)
        .groupBy("snapshot_id")
        .agg(count("*").alias("n_postings"), *changes)
        .unpivot(["snapshot_id", "n_postings"], columns, "column_name", "n_changed")
        .select("snapshot_id", "column_name", "n_postings", "n_changed")
    )


def dimension_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered labels that a load ignores because their code has a different stored label."""
    dimensions_by_table = {
        "drop_postings": (GEOGRAPHY, SECTOR, OCCUPATION),
        "drop_skills": (SKILL_DICTIONARY,),
    }

    def build_label_struct(dimension: Dimension) -> Column:
        return struct(
            lit(dimension.table).alias("dim_table"),
            col(dimension.key).alias("dim_key"),
            col(dimension.attributes[0]).alias("delivered_label"),
        )

    delivered = union_all(
        read_table(spark, data_dir, name).select(
            "snapshot_id", inline(array(*map(build_label_struct, dimensions)))
        )
        for name, dimensions in dimensions_by_table.items()
    )
    entries = TableFolder(spark, data_dir).dimension_entries(
        sum(dimensions_by_table.values(), ())
    )
    stored = entries.select(*ENTRY_KEY, col("attributes")[0].alias("stored_label"))
    drifted = delivered.join(stored, ENTRY_KEY).filter(
        non_empty("delivered_label")
        & ~col("delivered_label").eqNullSafe(col("stored_label"))
    )
    group_cols = [*ENTRY_KEY, "delivered_label", "stored_label"]
    per_snapshot = count_rows(drifted, *group_cols, "snapshot_id", name="n_records")
    return per_snapshot.groupBy(group_cols).agg(
        F.sum("n_records").alias("n_records"), count("*").alias("n_snapshots")
    )


def _get_redelivered_snapshots(tables: TableFolder, records: DataFrame) -> DataFrame:
    delivered = records.select("snapshot_id").distinct()
    return tables.snapshot_ids().join(delivered, "snapshot_id", "left_semi")


def _read_records_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_postings").filter("general_id IS NOT NULL")


def delivery_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's code distribution drift from its region's previous stored month.

    This catches recoded or emptied columns, which pass validation. Per posting dimension,
    ``distance`` is the total variation distance: the share of postings whose code (including null
    and ``''``) would have to change for the distributions to match. It is null if the baseline is
    missing or has no postings.
    """
    tables = TableFolder(spark, data_dir)
    records = read_table(spark, data_dir, "drop_postings")
    valid_records = records.filter(is_valid_id() & col("general_id").isNotNull())
    latest = get_latest_captures(
        valid_records, [dimension.key for dimension in POSTING_DIMENSIONS]
    )
    delivered = materialise(_count_codes(latest))
    delivered_ids = delivered.select("snapshot_id").distinct()
    baselines = materialise(_find_baseline_snapshots(delivered_ids, tables.calendar()))
    baseline_ids = baselines.selectExpr("baseline_id AS snapshot_id")
    stored = _count_codes(
        tables.postings().join(baseline_ids, "snapshot_id", "left_semi")
    )
    expected = baselines.join(
        stored.withColumnRenamed("snapshot_id", "baseline_id"), "baseline_id"
    )

    count_dfs = [
        delivered.withColumnRenamed("n", "now"),
        expected.withColumnRenamed("n", "before"),
    ]
    counts = (
        union_all(count_dfs)
        .fillna(0)
        .groupBy("snapshot_id", *ENTRY_KEY)
        .sum("now", "before")
    )
    counts = counts.toDF("snapshot_id", *ENTRY_KEY, "now", "before")
    totals = counts.groupBy("snapshot_id", "dim_table").agg(
        F.sum("now").alias("n_delivered"), F.sum("before").alias("n_baseline")
    )
    share_diff = F.abs(
        col("now") / col("n_delivered") - try_divide("before", "n_baseline")
    )
    return (
        counts.join(totals.join(baselines, "snapshot_id"), ["snapshot_id", "dim_table"])
        .groupBy("snapshot_id", "dim_table", "baseline_id", "n_delivered", "n_baseline")
        .agg(
            when(F.sum(share_diff) > 2, 1.0)
            .otherwise(F.sum(share_diff) / 2)
            .alias("distance")
        )
    )


def _count_codes(postings: DataFrame) -> DataFrame:
    codes = unpivot_dimension_codes(postings, "snapshot_id")
    return count_rows(codes, "snapshot_id", *ENTRY_KEY, name="n")


def _find_baseline_snapshots(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest earlier snapshot in the same region for each ``snapshot_id``, or null."""
    stored = calendar.select(struct("*").alias("stored"))
    is_earlier = expr(
        "stored.region_code = region_code AND (stored.year, stored.month) < (year, month)"
    )
    candidates = snapshots.withColumns(parse_snapshot_id_parts()).join(
        stored, is_earlier, "left"
    )
    latest_id = expr(
        "min(struct(-stored.year, -stored.month, stored.snapshot_id)).snapshot_id"
    )
    return candidates.groupBy("snapshot_id").agg(latest_id.alias("baseline_id"))
