"""Skill demand reports by occupation, sector, region and period.

Skills to postings is the only large join in the warehouse. Where possible, reports pre-aggregate
skills to one row per posting before the join, which cuts the shuffle to about an eighth.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from jobmart.execution import repartition_by_row_count, union_all
from jobmart.functions.values import non_empty
from jobmart.operators.counting import explode_levels, count_rows, top_k_per_group
from jobmart.schema import OCCUPATION, POSTING_KEY, SECTOR, SKILL, SKILL_DICTIONARY
from jobmart.sources.scratch import ScratchTable, resolve_output_folder
from jobmart.sources.star import SELECT_ALL, Selection, StarSchema
from jobmart.sources.warehouse import open_tables

SKILL_FLAGS = {
    "green": "esco_v0101_green",
    "digital": "pillar_digitalskills",
    "bigdata": "pillar_bigdata",
    "soft": "pillar_softskills",
}

# 2^13 registers give a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def top_skills_by_occupation(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the ``k`` most requested dictionary skills per snapshot and level-4 occupation."""
    tables = open_tables(spark, data_dir)
    group_cols = ["snapshot_id", "idesco_level_4"]
    labels = tables.table(SKILL_DICTIONARY.table).select(SKILL, "escoskill_level_3")
    counts = count_rows(
        _join_skills_to_occupations(tables, selection), *group_cols, SKILL
    )
    top_skills = top_k_per_group(counts.join(labels, SKILL), group_cols, [SKILL], k)
    return top_skills.select(
        *group_cols, "position", SKILL, "escoskill_level_3", "n_postings"
    )


def green_share_by_macro_sector(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the share of requested skills flagged as green, per snapshot and macro-sector."""
    tables = open_tables(spark, data_dir)
    flag_col = SKILL_FLAGS["green"]
    skills = tables.look_up(
        tables.skills_to_join(selection), SKILL_DICTIONARY, flag_col
    )
    per_posting = skills.groupBy(POSTING_KEY).agg(
        count("*").alias("n_skills"), count_if(col(flag_col) == "Y").alias("n_green")
    )
    postings = per_posting.join(tables.postings(selection), POSTING_KEY)
    sector_cols = ["idmacro_sector", "macro_sector"]
    return (
        tables.look_up(postings, SECTOR, *sector_cols)
        .groupBy("snapshot_id", *sector_cols)
        .agg(
            (F.sum("n_green") / F.sum("n_skills")).alias("green_share"),
            F.sum("n_skills").alias("n_skill_rows"),
        )
    )


def skills_per_occupation(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count postings, skill rows and distinct skills per level-4 occupation."""
    tables = open_tables(spark, data_dir)
    postings = tables.look_up(tables.postings(selection), OCCUPATION, "idesco_level_4")
    skills = _join_skills_to_occupations(tables, selection)
    counts = union_all(
        [
            count_rows(postings, "idesco_level_4"),
            count_rows(skills, "idesco_level_4", SKILL, name="n_skill_rows"),
        ]
    )
    totals = counts.groupBy("idesco_level_4").agg(
        F.sum("n_postings").alias("n_postings"),
        coalesce(F.sum("n_skill_rows"), lit(0)).alias("n_skill_rows"),
        count(SKILL).alias("n_distinct_skills"),
    )
    return totals.withColumn(
        "skills_per_posting", col("n_skill_rows") / col("n_postings")
    )


def skill_flag_shares(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the share of postings with any skill of each flag, per region and occupation."""
    tables = open_tables(spark, data_dir)
    flags = tables.table(SKILL_DICTIONARY.table).selectExpr(
        SKILL, *(f"{column} <=> 'Y' AS {name}" for name, column in SKILL_FLAGS.items())
    )
    flagged = tables.skills_to_join(selection).join(
        flags.filter(greatest(*SKILL_FLAGS)), SKILL
    )
    per_posting = flagged.groupBy(POSTING_KEY).agg(
        *(bool_or(c).alias(c) for c in SKILL_FLAGS)
    )
    postings = tables.postings(selection).join(per_posting, POSTING_KEY, "left")
    shares = (
        (count_if(name) / count("*")).alias(f"{name}_share") for name in SKILL_FLAGS
    )
    return (
        tables.look_up(postings, OCCUPATION, "idesco_level_4")
        .groupBy("region_code", "idesco_level_4")
        .agg(count("*").alias("n_postings"), *shares)
    )


def skill_hierarchy_rollup(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up demand by skill group at all four hierarchy levels (3 is the most granular).

    A posting counts once per group, regardless of how many of the group's skills it requests.
    """
    tables = open_tables(spark, data_dir)
    levels = {level: f"esco_v0101_hier_code_{level}" for level in range(4)}
    skills = tables.skills(selection)

    def explode_hierarchy(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        with_hierarchy = tables.look_up(df, SKILL_DICTIONARY, *levels.values())
        return explode_levels(with_hierarchy, levels, *passthrough_cols)

    per_skill = explode_hierarchy(
        count_rows(skills, SKILL, name="n_skill_rows"), "n_skill_rows"
    )
    # Partition by posting key so that the four distinct counts need no further shuffle.
    repartitioned = repartition_by_row_count(
        skills, skills.count() * len(levels), *POSTING_KEY
    )
    per_posting = explode_hierarchy(repartitioned, *POSTING_KEY).distinct()
    counts = union_all([per_skill, count_rows(per_posting, "level", "code")])
    return counts.groupBy("level", "code").agg(
        F.sum("n_skill_rows").alias("n_skill_rows"),
        count("n_skill_rows").alias("n_skills"),
        F.sum("n_postings").alias("n_postings"),
    )


def skill_specialisation(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute a specialisation index for each skill and non-null level-4 occupation.

    ``share`` is the skill's fraction of the occupation's skill rows. ``specialisation`` divides
    that by its fraction of all skill rows, so a value above 1 means it is over-represented.
    """
    skills = _join_skills_to_occupations(open_tables(spark, data_dir), selection)
    counts = count_rows(
        skills.filter("idesco_level_4 IS NOT NULL"), "idesco_level_4", SKILL
    )
    staged = ScratchTable(counts, total=F.sum("n_postings"))
    share = col("n_postings") / F.sum("n_postings").over(
        Window.partitionBy("idesco_level_4")
    )
    baseline = F.sum("n_postings").over(Window.partitionBy(SKILL)) / lit(
        staged.metrics["total"]
    )
    return staged.rows.withColumns({"share": share, "specialisation": share / baseline})


def emerging_skills(
    spark: SparkSession, data_dir: str, *, recent_months: int = 3
) -> DataFrame:
    """Compare each skill's share of postings in the latest catalogued months with all earlier ones.

    ``growth`` is the ratio of the two shares; it is null for a skill with no earlier postings.
    """
    tables = open_tables(spark, data_dir)
    # An unpartitioned window is safe here: the catalogue has only one row per region and month.
    recency = dense_rank().over(Window.orderBy(desc("year"), desc("month")))
    periods = tables.calendar().select(
        "snapshot_id", (recency <= recent_months).alias("is_recent")
    )
    skills = tables.skills().join(periods, "snapshot_id")
    count_exprs = [
        count_if("is_recent").alias("n_recent"),
        count_if(~col("is_recent")).alias("n_earlier"),
    ]
    totals = (
        skills.select(*POSTING_KEY, "is_recent").distinct().agg(struct(*count_exprs))
    )
    per_skill = (
        skills.groupBy(SKILL).agg(*count_exprs).withColumn("postings", totals.scalar())
    )
    shares = per_skill.withColumns(
        {
            f"{period}_share": try_divide(f"n_{period}", f"postings.n_{period}")
            for period in ("recent", "earlier")
        }
    )
    growth = try_divide("recent_share", "earlier_share")
    return shares.withColumn("growth", growth).drop("postings")


def approx_skill_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = SELECT_ALL,
    summary_dir: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct adverts and companies requesting each skill.

    Writes one pair of HyperLogLog sketches per snapshot and skill to ``summary_dir``.
    :func:`merge_reach_summaries` can merge any subset of those snapshots without rescanning the
    fact tables.
    """
    tables = open_tables(spark, data_dir)
    with_company = tables.postings(selection).filter(non_empty("companyname"))
    companies = with_company.select(
        *POSTING_KEY, xxhash64("companyname").alias("company")
    )
    summaries = (
        tables.skills(selection)
        .join(companies, POSTING_KEY, "left")
        .groupBy(SKILL, "snapshot_id")
        .agg(
            count("*").alias("n_postings"),
            hll_sketch_agg(xxhash64("general_id"), _SKETCH_PRECISION).alias("adverts"),
            hll_sketch_agg("company", _SKETCH_PRECISION).alias("companies"),
        )
    )
    path = resolve_output_folder(spark, summary_dir, "skill-reach")
    summaries.write.parquet(path)
    return merge_reach_summaries(spark.read.schema(summaries.schema).parquet(path))


def merge_reach_summaries(summaries: DataFrame) -> DataFrame:
    """Merge stored sketches by skill, counting each advert and company once across summaries."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch_col)).alias(f"approx_{sketch_col}")
        for sketch_col in ("adverts", "companies")
    )
    return summaries.groupBy(SKILL).agg(
        F.sum("n_postings").alias("n_postings"), *estimates
    )


def _join_skills_to_occupations(tables: StarSchema, selection: Selection) -> DataFrame:
    """Inner join skill facts to their postings to add ``idesco_level_4``.

    Both fact tables grow together, so this hints a sort-merge join: a broadcast join would build
    a hash table of all postings on one core. The hint is skipped with a region filter, the only
    case in which postings can be the small side.
    """
    postings = tables.look_up(tables.postings(selection), OCCUPATION, "idesco_level_4")
    occupations = postings.select(*POSTING_KEY, "idesco_level_4")
    if selection.regions is None:
        occupations = occupations.hint("merge")
    return tables.skills_to_join(selection).join(occupations, POSTING_KEY)
