"""Detect likely duplicate postings so that each vacancy is counted only once."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, row_number

from jobmart.functions.snapshots import month_number
from jobmart.functions.values import employer, non_empty
from jobmart.operators.counting import count_rows
from jobmart.operators.graphs import connected_components, replace_by_root
from jobmart.operators.similarity import find_similar_postings
from jobmart.schema import POSTING_KEY
from jobmart.sources.scratch import materialise
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables


def repost_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_days: int = 7,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Cluster postings into vacancies, each identified by its minimum ``general_id``.

    Two postings are linked if they are the same advert, or if one employer posted them for the
    same city and occupation at most ``max_gap_days`` apart. Links are fully transitive.
    """
    postings = open_tables(spark, data_dir).postings(selection)
    clustered = _with_cluster_id(postings, max_gap_days)
    clustered = materialise(clustered.select(*POSTING_KEY, "cluster_id"))
    sizes = count_rows(clustered, "cluster_id", name="cluster_size").filter(
        "cluster_size > 1"
    )
    with_size = clustered.join(materialise(sizes), "cluster_id", "left").fillna(
        {"cluster_size": 1}
    )
    return with_size.select(*POSTING_KEY, "cluster_id", "cluster_size")


def vacancies_per_snapshot(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 7
) -> DataFrame:
    """Count postings and deduplicated vacancies for each catalogued snapshot.

    Vacancies are defined as in :func:`repost_clusters`. Each counts as new only in its first
    snapshot, ordered by month and then id, so ``n_new_vacancies`` is additive across snapshots.
    """
    tables = open_tables(spark, data_dir)
    months = tables.calendar().select("snapshot_id", month_number().alias("month_no"))
    clustered = _with_cluster_id(tables.postings(), max_gap_days).join(
        months, "snapshot_id"
    )
    # Aggregate to at most one row per vacancy and snapshot, regardless of the number of postings.
    cluster_counts = count_rows(clustered, "cluster_id", "month_no", "snapshot_id")
    rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy("month_no", "snapshot_id")
    )
    return (
        cluster_counts.withColumn("is_first", rank == 1)
        .groupBy("snapshot_id")
        .agg(
            F.sum("n_postings").alias("n_postings"),
            count("*").alias("n_vacancies"),
            count_if("is_first").alias("n_new_vacancies"),
        )
    )


def approx_similar_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: Fraction = Fraction(4, 5),
    min_skills: int = 5,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Find posting pairs in the same snapshot with similar skill sets, with no false negatives."""
    return find_similar_postings(
        open_tables(spark, data_dir).skills(selection), min_jaccard, min_skills
    )


def _with_cluster_id(postings: DataFrame, max_gap_days: int) -> DataFrame:
    components = connected_components(_build_repost_edges(postings, max_gap_days))
    initial_clusters = postings.withColumn("cluster_id", col("general_id"))
    return replace_by_root(initial_clusters, "cluster_id", components)


def _build_repost_edges(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionise reposts into bursts and link each advert to the minimum advert id in its burst.

    This gives the same components as linking every pair within the gap, with one edge per posting.
    The window runs over daily aggregates, so even an agency with millions of postings has at most
    one row per day in each window partition.
    """
    vacancy_cols = ["employer", "idcity", "idesco_level_5"]
    candidates = postings.withColumn("employer", employer()).filter(
        "grab_date IS NOT NULL"
    )
    for column in vacancy_cols:
        candidates = candidates.filter(non_empty(column))
    daily = candidates.groupBy(*vacancy_cols, "grab_date").agg(
        F.min("general_id").alias("least_id")
    )
    date_window = Window.partitionBy(vacancy_cols).orderBy("grab_date")
    is_new_burst = (
        datediff("grab_date", lag("grab_date").over(date_window)) > max_gap_days
    )
    bursts = (
        daily.withColumn("after_gap", is_new_burst)
        .withColumn("burst", count_if("after_gap").over(date_window))
        .withColumn(
            "least_id",
            F.min("least_id").over(Window.partitionBy(*vacancy_cols, "burst")),
        )
    )
    return candidates.join(bursts, [*vacancy_cols, "grab_date"]).select(
        "general_id", "least_id"
    )
