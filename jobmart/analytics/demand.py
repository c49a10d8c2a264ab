"""Posting counts by occupation, sector, location and employment terms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    grouping_id,
    lag,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from jobmart.execution import union_all
from jobmart.functions.values import non_empty, usable_salary
from jobmart.operators.counting import (
    roll_up_counts,
    explode_levels,
    count_rows,
    top_k_per_group,
)
from jobmart.schema import GEOGRAPHY, OCCUPATION, PROFESSION, SECTOR
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables


def top_occupations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the top ``k`` level-4 occupations by posting count for each snapshot."""
    tables = open_tables(spark, data_dir)
    occupation_cols = ["idesco_level_4", "esco_level_4"]
    postings = tables.look_up(tables.postings(selection), OCCUPATION, *occupation_cols)
    counts = count_rows(postings, "snapshot_id", *occupation_cols)
    top_k = top_k_per_group(counts, ["snapshot_id"], occupation_cols, k)
    return top_k.select("snapshot_id", "position", *occupation_cols, "n_postings")


def top_detailed_occupations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the ``k`` most frequent level-5 occupation codes per snapshot, including unknowns."""
    postings = open_tables(spark, data_dir).postings(selection)
    counts = count_rows(postings, "snapshot_id", "idesco_level_5")
    top_k = top_k_per_group(counts, ["snapshot_id"], ["idesco_level_5"], k)
    return top_k.select("snapshot_id", "position", "idesco_level_5", "n_postings")


def postings_by_macro_sector(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count postings by snapshot and macro-sector."""
    tables = open_tables(spark, data_dir)
    postings = tables.look_up(tables.postings(selection), SECTOR, "idmacro_sector")
    return count_rows(postings, "snapshot_id", "idmacro_sector")


def unique_postings(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return exact posting, advert and snapshot counts per region and overall (null region).

    An advert recurs in every month and region where it was seen, so advert counts are not additive.
    """
    postings = open_tables(spark, data_dir).postings(selection)
    # An advert has at most one row per snapshot. Flagging its first row, overall and per region,
    # gives both distinct counts from a single scan and a single shuffle of the postings.
    advert_window = Window.partitionBy("general_id").orderBy("region_code")
    region = struct("region_code")
    lagged = postings.withColumns(
        {"region": region, "previous": lag(region).over(advert_window)}
    )
    levels = lagged.selectExpr(
        "snapshot_id",
        "general_id",
        "stack(2, region, NOT region <=> previous, NULL, previous IS NULL) AS (level, is_first)",
    )
    # The all-null placeholder row affects no counts and guarantees a total row for empty input.
    return (
        union_all([levels, spark.range(1, numPartitions=1).select()])
        .groupBy("level")
        .agg(
            count("is_first").alias("n_postings"),
            count(when(col("is_first"), col("general_id"))).alias("n_adverts"),
            size(collect_set("snapshot_id")).cast("long").alias("n_snapshots"),
        )
        .select("level.region_code", "n_postings", "n_adverts", "n_snapshots")
    )


def geography_rollup(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up postings, distinct adverts and posting share at each level from city to country."""
    tables = open_tables(spark, data_dir)
    levels = ("city", "province", "region", "macro_region", "country")
    geography = tables.table(GEOGRAPHY.table).selectExpr(
        "idcity", *(f"id{level} AS {level}" for level in levels)
    )
    # Co-locate each advert's few rows so that the five distinct counts need no further shuffle.
    postings = (
        tables.postings(selection)
        .select("general_id", "idcity")
        .repartition("general_id")
    )
    with_geography = postings.join(geography, "idcity", "left")
    per_level = explode_levels(
        with_geography, {level: level for level in levels}, "general_id"
    )
    per_advert = count_rows(per_level, "general_id", "level", "code")
    counts = per_advert.groupBy("level", "code").agg(
        F.sum("n_postings").alias("n_postings"), count("*").alias("n_adverts")
    )
    return counts.withColumn("share", _share_within_group("level"))


def profession_rollup(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up posting counts and shares per region at all five national profession levels."""
    tables = open_tables(spark, data_dir)
    levels = {level: f"code_{level}" for level in range(1, 6)}
    professions = tables.table(PROFESSION.table).selectExpr(
        PROFESSION.key,
        *(f"cp2021_id_level_{level} AS {alias}" for level, alias in levels.items()),
    )
    leaf_counts = count_rows(tables.postings(selection), "region_code", PROFESSION.key)
    with_hierarchy = leaf_counts.join(professions, PROFESSION.key, "left")
    per_level = explode_levels(with_hierarchy, levels, "region_code", "n_postings")
    counts = roll_up_counts(per_level, "region_code", "level", "code")
    return counts.withColumn("share", _share_within_group("region_code", "level"))


def job_terms_cube(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Build a cube of posting counts and mean salary by contract, education, experience and hours.

    ``rolled_up`` is the grouping id: a bitmask with 8, 4, 2 and 1 set when the respective column is
    rolled up. It distinguishes subtotals from actual null codes.
    """
    dimension_cols = [
        "idcontract",
        "ideducational_level",
        "idexperience",
        "idworking_hours",
    ]
    postings = open_tables(spark, data_dir).postings(selection)
    # Pre-aggregate the postings, because the cube expands each input row sixteen times.
    pre_aggregated = postings.groupBy(dimension_cols).agg(
        count("*").alias("n_postings"),
        F.sum(usable_salary()).alias("pay"),
        count(usable_salary()).alias("n_paid"),
    )
    cube = pre_aggregated.cube(dimension_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_postings").alias("n_postings"),
        try_divide(F.sum("pay"), F.sum("n_paid")).alias("mean_salary"),
    )
    return cube.select("rolled_up", *dimension_cols, "n_postings", "mean_salary")


def occupation_crosswalk(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Map European occupations to national professions using the code pairs found in postings.

    ``is_main`` flags the most frequent profession for each occupation.
    """
    postings = open_tables(spark, data_dir).postings(selection)
    coded_postings = postings.filter(
        non_empty(OCCUPATION.key) & non_empty(PROFESSION.key)
    )
    rank_window = Window.partitionBy(OCCUPATION.key).orderBy(
        desc("n_postings"), PROFESSION.key
    )
    return count_rows(coded_postings, OCCUPATION.key, PROFESSION.key).withColumns(
        {
            "share_of_occupation": _share_within_group(OCCUPATION.key),
            "share_of_profession": _share_within_group(PROFESSION.key),
            "is_main": row_number().over(rank_window) == 1,
        }
    )


def _share_within_group(*group_cols: str) -> Column:
    """Return each row's share of its group's postings.

    Expects pre-aggregated counts, so that a group has at most one row per code.
    """
    return col("n_postings") / F.sum("n_postings").over(Window.partitionBy(*group_cols))
