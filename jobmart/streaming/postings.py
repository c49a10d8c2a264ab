"""Tables maintained incrementally from the stream of raw posting records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from jobmart.execution import union_all
from jobmart.functions.dates import assembled_date, week_start
from jobmart.operators.dimensions import ENTRY_KEY, unpivot_dimension_keys
from jobmart.operators.facts import first_per_key, get_latest_captures
from jobmart.schema import POSTING_KEY
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.star import StarSchema
from jobmart.sources.streams import stream_table
from jobmart.sources.tables import TableFolder
from jobmart.streaming.base import UpsertJob, aggregate_stream_keys


class LatestPostings(UpsertJob):
    """Maintains each posting's latest capture. Late, older captures only increment its count."""

    def __init__(self, records: DataFrame, folder: str):
        valid_df = records.filter("general_id IS NOT NULL")
        latest_df = get_latest_captures(valid_df, ["grab_date", "idcontract", "source"])
        super().__init__(latest_df.drop("capture_rank"), folder, POSTING_KEY)


class NewDimensionKeys(UpsertJob):
    """Tracks dimension keys missing from ``tables``, with their record count and first occurrence."""

    def __init__(self, records: DataFrame, tables: StarSchema, folder: str):
        keys_df = unpivot_dimension_keys(records, "row_id", "snapshot_id")
        unmatched_df = keys_df.join(
            tables.dimension_entries().select(ENTRY_KEY), ENTRY_KEY, "left_anti"
        )
        first_seen_df = first_per_key(
            unmatched_df, ENTRY_KEY, ["row_id"], ["snapshot_id"]
        )
        new_keys_df = first_seen_df.toDF(
            *ENTRY_KEY, "first_row_id", "first_snapshot", "n_records"
        )
        super().__init__(new_keys_df, folder, ENTRY_KEY)


class WeeklyDemand(UpsertJob):
    """Maintains record and exact distinct advert counts by capture week, region and macro-sector.

    Structured Streaming does not support distinct aggregations, so each batch identifies the
    adverts not yet seen in their week and adds them to the stored counts.
    """

    def __init__(self, records: DataFrame, folder: str):
        group_cols = ["week_start", "idregion", "idmacro_sector"]
        captures_df = (
            records.withColumn("grab_date", assembled_date("grab_date"))
            .filter("general_id IS NOT NULL AND grab_date IS NOT NULL")
            .withColumn("week_start", week_start("grab_date"))
        )
        new_adverts_df = aggregate_stream_keys(
            captures_df, [*group_cols, "general_id"]
        ).filter("is_new")
        increments_df = union_all(
            [
                captures_df.selectExpr(
                    *group_cols, "1L AS n_records", "0L AS n_adverts"
                ),
                new_adverts_df.selectExpr(
                    *group_cols, "0L AS n_records", "1L AS n_adverts"
                ),
            ]
        )
        super().__init__(increments_df, folder, group_cols)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        combined_df = union_all(
            [batch_df.withColumn("changed", lit(True)), self.current()]
        )
        totals_df = combined_df.groupBy(self.key).agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_adverts").alias("n_adverts"),
            bool_or("changed").alias("changed"),
        )
        self.upsert(totals_df.filter("changed").drop("changed"), batch_id)


def stream_latest_postings(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Update and return the table of each posting's latest capture."""
    records = stream_table(spark, data_dir, "drop_postings")
    return LatestPostings(
        records, resolve_output_folder(spark, state_dir, "latest-postings")
    ).catch_up()


def stream_new_dimension_keys(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Bring the table of delivered codes that the warehouse does not know up to date."""
    records = stream_table(spark, data_dir, "drop_postings")
    folder = resolve_output_folder(spark, state_dir, "new-keys")
    return NewDimensionKeys(records, TableFolder(spark, data_dir), folder).catch_up()


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Update and return the weekly counts. Late-arriving records count in their capture week."""
    records = stream_table(spark, data_dir, "drop_postings")
    return WeeklyDemand(
        records, resolve_output_folder(spark, state_dir, "weekly-demand")
    ).catch_up()
