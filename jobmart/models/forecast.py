"""Forecast next month's posting counts per region and macro-sector."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    try_divide,
    when,
)

from jobmart.functions.snapshots import month_number
from jobmart.operators.counting import roll_up_counts, count_rows
from jobmart.schema import SECTOR
from jobmart.sources.scratch import ScratchTable, materialise
from jobmart.sources.warehouse import open_tables

log = logging.getLogger(__name__)

# Pseudo-count of postings used to shrink a region's sector mix towards the national mix.
_PRIOR_POSTINGS = 200
# Exponent that damps the seasonal factor, since a single prior year is a noisy estimate.
_SEASONALITY_WEIGHT = 0.75


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest catalogued month from earlier months, returning forecasts and actuals.

    Individual series are too sparse to extrapolate, so the forecast is the product of three pooled
    factors: the region's volume in its last month with data, the national change over the same
    months a year earlier, and the sector's long-run share of the region.
    """
    tables = open_tables(spark, data_dir)
    months = tables.calendar().select("snapshot_id", month_number().alias("month_no"))
    target_month, n_months = months.agg(
        F.max("month_no"), count_distinct("month_no")
    ).first()
    is_past = col("month_no") < lit(target_month)
    postings = tables.postings().join(months, "snapshot_id")
    postings = tables.look_up(postings, SECTOR, "idmacro_sector")
    counts = materialise(
        count_rows(postings, "region_code", "idmacro_sector", "month_no")
    )

    def sum_postings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_postings")).otherwise(0))

    preceding_month = months.filter(is_past).agg(F.max("month_no")).scalar()
    series = (
        counts.withColumn("is_preceding", col("month_no") == preceding_month)
        .groupBy("region_code", "idmacro_sector")
        .agg(
            sum_postings_if(is_past).alias("n_past"),
            sum_postings_if(col("is_preceding")).alias("n_preceding"),
            sum_postings_if(~is_past).alias("n_actual"),
        )
        .filter("n_past > 0")
        .withColumn("n_all", counts.filter(is_past).agg(F.sum("n_postings")).scalar())
    )
    national_share = F.sum("n_past").over(Window.partitionBy("idmacro_sector")) / col(
        "n_all"
    )
    n_region = F.sum("n_past").over(Window.partitionBy("region_code"))
    share = (col("n_past") + _PRIOR_POSTINGS * national_share) / (
        n_region + _PRIOR_POSTINGS
    )
    volumes = _forecast_region_volumes(counts.filter(is_past), target_month)

    def sum_absolute_error(forecast: Column) -> Column:
        return F.sum(F.abs(forecast - col("n_actual")))

    result = ScratchTable(
        series.join(volumes, "region_code").withColumn(
            "forecast", share * col("volume")
        ),
        error=sum_absolute_error(col("forecast")),
        preceding=sum_absolute_error(col("n_preceding")),
        mean=sum_absolute_error(try_divide("n_past", lit(n_months - 1))),
    )
    log.info(
        "total error %(error)s; the preceding month gives %(preceding)s and the mean %(mean)s",
        result.metrics,
    )
    return result.rows.select("region_code", "idmacro_sector", "n_actual", "forecast")


def _forecast_region_volumes(history: DataFrame, target_month: int | None) -> DataFrame:
    """Forecast each region's posting ``volume`` for month number ``target_month``."""
    totals = roll_up_counts(history, "region_code", "month_no").withColumn(
        "usual", avg("n_postings").over(Window.partitionBy("region_code"))
    )
    # Normalise by the regions actually loaded, so missing data does not look like a drop in demand.
    activity = totals.groupBy("month_no").agg(F.sum("n_postings") / F.sum("usual"))
    latest = totals.groupBy("region_code").agg(
        max_by("n_postings", "month_no").alias("n_latest"),
        (F.max("month_no") - 12).alias("from_month"),
        (lit(target_month) - 12).alias("to_month"),
    )
    seasonal_factor = F.pow(
        col("to_activity") / col("from_activity"), _SEASONALITY_WEIGHT
    )
    return (
        latest.join(activity.toDF("from_month", "from_activity"), "from_month", "left")
        .join(activity.toDF("to_month", "to_activity"), "to_month", "left")
        .select(
            "region_code",
            (col("n_latest") * coalesce(seasonal_factor, lit(1))).alias("volume"),
        )
    )
