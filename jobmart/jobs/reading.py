"""Jobs that read the warehouse: filtered facts, the catalogue, wide tables and ad-hoc SQL."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
)

from jobmart.execution import run_concurrently, union_all
from jobmart.functions.values import numeric_advert_id, zero_if_null
from jobmart.operators.counting import count_by_source, count_rows
from jobmart.operators.vocabulary import add_row_index
from jobmart.plans.export import (
    export,
    wide_companies,
    wide_postings,
    wide_skills,
    wide_tables,
)
from jobmart.schema import POSTING_KEY, SKILL, SKILL_DICTIONARY
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables

# Default selections and query for the jobs below.
RECENT_POSTINGS = Selection(
    snapshots=(
        "ITC4_2026_1",
        "ITC4_2026_2",
        "ITK1_2026_2",
        "ITC7_2026_2",
        "ITC4_2099_1",
    ),
    regions=("ITC4", "ITK1"),
)
RECENT_SKILLS = Selection(snapshots=("ITC4_2026_1", "ITC4_2026_2", "ITK1_2026_2"))
SECOND_HALF_YEAR = Selection(
    regions=("ITC4", "ITC7"), years=(2025,), months=range(7, 13)
)
YEARLY_EXPORT = Selection(regions=("ITC4", "ITK1"), years=(2025,))
PERIOD_REQUESTS = {
    "winter": Selection(years=(2025, 2026), months=(1, 2)),
    "august": Selection(months=(8,)),
    "listed": Selection(snapshots=("ITC4_2025_3", "ITC4_2026_2"), years=(2025,)),
    "future": Selection(years=(2099,)),
    "nothing": Selection(snapshots=(), years=(2025,)),
}
ICT_DEMAND_STATEMENT = """
    WITH period AS (
        SELECT snapshot_id FROM dim_snapshot WHERE year = ?
    ), asking AS (
        SELECT snapshot_id, general_id, count(*) AS n_ict_skills
        FROM fact_skills
        JOIN period USING (snapshot_id)
        JOIN dim_esco_skill USING (idescoskill_level_3)
        WHERE esco_v0101_ict = ?
        GROUP BY snapshot_id, general_id
    )
    SELECT idprovince, contract, count(*) AS n_postings, count(n_ict_skills) AS n_ict_postings
    FROM fact_postings
    JOIN period USING (snapshot_id)
    LEFT JOIN asking USING (snapshot_id, general_id)
    LEFT JOIN dim_geography USING (idcity)
    LEFT JOIN dim_contract USING (idcontract)
    GROUP BY idprovince, contract
"""


def read_postings(
    spark: SparkSession, data_dir: str, *, selection: Selection = RECENT_POSTINGS
) -> DataFrame:
    """Return the postings of the selected snapshots and regions, as stored."""
    return open_tables(spark, data_dir).postings(selection)


def read_postings_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, Selection] = PERIOD_REQUESTS,
) -> DataFrame:
    """Return the catalogued postings that match each named request, in a single scan."""
    tables = open_tables(spark, data_dir)
    requested_snapshots = union_all(
        tables.snapshot_ids(selection).withColumn("request", lit(name))
        for name, selection in requests.items()
    )
    matches = tables.postings().join(requested_snapshots, "snapshot_id")
    for name, selection in requests.items():
        matches = matches.filter((col("request") != name) | selection.in_regions())
    return matches.select("request", *POSTING_KEY, "region_code", "grab_date")


def read_skills(
    spark: SparkSession, data_dir: str, *, selection: Selection = RECENT_SKILLS
) -> DataFrame:
    """Return the skill facts of the selected snapshots, as stored."""
    return open_tables(spark, data_dir).skills(selection)


def read_skills_joined(
    spark: SparkSession, data_dir: str, *, selection: Selection = SECOND_HALF_YEAR
) -> DataFrame:
    """Return the selected postings' skill facts, with each posting's region and capture date."""
    return open_tables(spark, data_dir).skills_with_postings(selection)


def read_skill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill dictionary with posting and snapshot counts for each skill."""
    tables = open_tables(spark, data_dir)
    per_snapshot = count_rows(tables.skills(), SKILL, "snapshot_id")
    demand = per_snapshot.groupBy(SKILL).agg(
        F.sum("n_postings").alias("n_postings"), count("*").alias("n_snapshots")
    )
    dictionary = tables.table(SKILL_DICTIONARY.table).join(demand, SKILL, "left")
    return dictionary.withColumns(
        {c: zero_if_null(c) for c in ("n_postings", "n_snapshots")}
    )


def snapshot_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored snapshots with their source and row counts, numbered chronologically."""
    # The catalogue has one row per region and month, so an unpartitioned window is fine.
    window = Window.orderBy("year", "month", "region_code", "snapshot_id")
    catalogue = open_tables(spark, data_dir).table("dim_snapshot")
    count_cols = ["n_postings", "n_skills"]
    position = row_number().over(window).alias("position")
    return catalogue.select(*catalogue.drop(*count_cols).columns, *count_cols, position)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = ICT_DEMAND_STATEMENT,
    parameters: Sequence = (2025, "Y"),
) -> DataFrame:
    """Run ad-hoc SQL; defaults to one year's ICT skill demand by province and contract."""
    return open_tables(spark, data_dir).sql(statement, *parameters)


def normalised_postings(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the wide postings table: each posting with the labels of all ten dimensions."""
    return wide_postings(open_tables(spark, data_dir), selection)


def normalised_skills(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return skill facts joined to the dictionary, in long format with supplier column names."""
    return wide_skills(open_tables(spark, data_dir), selection)


def normalised_companies(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the company name of each posting that has one, exactly as delivered."""
    return wide_companies(open_tables(spark, data_dir), selection)


def keyed_wide_tables(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each advert's row count and position range in the three wide tables, sorted by id.

    Positions are 1-based and follow the order in which a caller receives that ``dataset``'s rows.
    """
    sorted_tables = wide_tables(
        open_tables(spark, data_dir), selection, in_id_order=True
    )

    def get_row_ranges(dataset: str, df: DataFrame) -> DataFrame:
        indexed = add_row_index(df.select("general_id")).rows
        return indexed.groupBy(lit(dataset).alias("dataset"), "general_id").agg(
            count("*").alias("n_rows"),
            (F.min("code") + 1).alias("first_position"),
            (F.max("code") + 1).alias("last_position"),
        )

    tasks = (partial(get_row_ranges, *item) for item in sorted_tables._asdict().items())
    return union_all(run_concurrently(spark, tasks))


def normalised_export(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = YEARLY_EXPORT,
    export_dir: str | None = None,
) -> DataFrame:
    """Write the three wide tables of a selection, and reconcile their adverts with the warehouse.

    Per dataset: its rows and adverts, the selected adverts that it lacks (``n_missing``), and the
    adverts that it has although they were not selected (``n_extra``).
    """
    tables = open_tables(spark, data_dir)
    exported = export(
        tables, resolve_output_folder(spark, export_dir, "export"), selection
    )._asdict()
    selected = tables.postings(selection).select(
        numeric_advert_id().alias("general_id")
    )
    rows_per_advert = count_by_source(["general_id"], selected=selected, **exported)
    is_selected = col("selected") > 0
    totals = (
        struct(
            lit(dataset).alias("dataset"),
            coalesce(F.sum(dataset), lit(0)).alias("n_rows"),
            count_if(col(dataset) > 0).alias("n_adverts"),
            count_if((col(dataset) == 0) & is_selected).alias("n_missing"),
            count_if((col(dataset) > 0) & ~is_selected).alias("n_extra"),
        )
        for dataset in exported
    )
    return rows_per_advert.agg(array(*totals).alias("totals")).select(inline("totals"))
