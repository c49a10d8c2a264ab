"""Monthly and daily demand trends, and advert duration reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from jobmart.functions.snapshots import month_number
from jobmart.functions.values import finite_salary
from jobmart.operators.counting import count_rows
from jobmart.operators.quantiles import describe
from jobmart.schema import OCCUPATION, SECTOR
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posting counts month over month and year over year, per region and occupation.

    A prior-period count is 0 if that month was loaded for the region but had no matching postings.
    It is null if the month was never loaded, so a missing delivery does not look like lost demand.
    """
    tables = open_tables(spark, data_dir)
    group_cols = ["region_code", "idesco_level_4"]
    lags = {"month": 1, "year": 12}

    def build_lag_window(lag: int, *partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(month_number())
            .rangeBetween(-lag, -lag)
        )

    loaded_flags = {
        f"{period}_loaded": count("*").over(build_lag_window(lag, "region_code")) > 0
        for period, lag in lags.items()
    }
    calendar = tables.calendar().withColumns(loaded_flags)
    postings = tables.postings().drop("region_code").join(calendar, "snapshot_id")
    postings = tables.look_up(postings, OCCUPATION, "idesco_level_4")
    counts = count_rows(postings, *group_cols, "year", "month", *loaded_flags)

    def get_prior_count(period: str) -> Column:
        prior_count = F.sum("n_postings").over(
            build_lag_window(lags[period], *group_cols)
        )
        return when(col(f"{period}_loaded"), coalesce(prior_count, lit(0)))

    def compute_growth(period: str) -> Column:
        return try_divide(
            col("n_postings") - col(f"n_{period}_before"), f"n_{period}_before"
        )

    lagged = counts.withColumns({f"n_{p}_before": get_prior_count(p) for p in lags})
    return lagged.withColumns({f"{p}_change": compute_growth(p) for p in lags}).drop(
        *loaded_flags
    )


def open_postings_by_day(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count open adverts and first-seen adverts per region and day.

    Dates range from the region's first capture to its last. Exploding an advert into one row per
    day would produce thousands of rows for an expiry in 2099. Instead, it emits a +1 event when it
    opens and a -1 event when it closes, and the open count is the running total.
    """
    postings = (
        open_tables(spark, data_dir)
        .postings(selection)
        .filter("expire_date >= grab_date")
    )
    # An advert has at most one posting per snapshot, which bounds the window partition size.
    preceding_window = (
        Window.partitionBy("region_code", "general_id")
        .orderBy("grab_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Exclude days already covered by the advert's earlier postings to avoid double counting.
    intervals = postings.withColumn(
        "covered_to", F.max("expire_date").over(preceding_window)
    )
    start = greatest("grab_date", date_add("covered_to", 1))
    end = date_add(greatest("expire_date", "covered_to"), 1)

    def build_event(
        day: Column, delta: int = 0, is_new: Column | None = None
    ) -> Column:
        is_new = lit(None).cast("boolean") if is_new is None else is_new
        return struct(
            day.alias("day"), lit(delta).alias("change"), is_new.alias("is_new")
        )

    capture_event = build_event(col("grab_date"), is_new=col("covered_to").isNull())
    events = intervals.select(
        "region_code",
        inline(array(capture_event, build_event(start, 1), build_event(end, -1))),
    )
    daily_events = events.groupBy("region_code", "day").agg(
        F.sum("change").alias("change"),
        count_if("is_new").alias("n_new"),
        count("is_new").alias("n_captures"),
    )

    window = Window.partitionBy("region_code")
    last_capture = F.max(when(col("n_captures") > 0, col("day"))).over(window)
    fill_until = least(
        date_sub(lead("day").over(window.orderBy("day")), 1), last_capture
    )
    running_totals = daily_events.withColumns(
        {"n_open": F.sum("change").over(window.orderBy("day")), "until": fill_until}
    )
    forward_filled = running_totals.filter("day <= until").select(
        "region_code", posexplode(sequence("day", "until")), "n_open", "n_new"
    )
    return forward_filled.selectExpr(
        "region_code", "col AS day", "n_open", "if(pos = 0, n_new, 0) AS n_new"
    )


def posting_duration_by_sector(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the mean, exact median and p90 of days from capture to expiry, per macro-sector.

    A posting is measured only if it has both dates and does not expire before its capture.
    """
    tables = open_tables(spark, data_dir)
    postings = tables.look_up(tables.postings(selection), SECTOR, "idmacro_sector")
    days = datediff("expire_date", "grab_date")
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    summary = describe(postings, ["idmacro_sector"], when(days >= 0, days), quantiles)
    return summary.toDF(
        "idmacro_sector", "n_postings", "n_measured", "mean_days", *quantiles
    )


def advert_history(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarise each advert's history across the catalogued snapshots.

    ``n_spells`` counts runs of consecutive months in which the advert appears.
    ``n_salary_changes`` counts salaries that differ from the previous non-null salary. An advert
    has at most one row per snapshot, so the catalogue size bounds each window partition.
    """
    tables = open_tables(spark, data_dir)
    months = tables.calendar().select("snapshot_id", month_number().alias("month_no"))
    postings = tables.postings(selection).join(months, "snapshot_id")
    postings = postings.withColumn("pay", finite_salary())
    advert_window = Window.partitionBy("general_id").orderBy("month_no", "snapshot_id")
    cumulative_window = advert_window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = postings.withColumns(
        {
            "returns": col("month_no") - F.lag("month_no").over(advert_window) > 1,
            "repriced": col("pay") != expr("lag(pay) IGNORE NULLS").over(advert_window),
            "is_last": lead("snapshot_id").over(advert_window).isNull(),
        }
    )
    full_window = advert_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histories = flagged.select(
        "general_id",
        first("snapshot_id").over(cumulative_window).alias("first_snapshot"),
        col("snapshot_id").alias("last_snapshot"),
        count("*").over(cumulative_window).alias("n_snapshots"),
        size(collect_set("region_code").over(full_window))
        .cast("long")
        .alias("n_regions"),
        (count_if("returns").over(cumulative_window) + 1).alias("n_spells"),
        count_if("repriced").over(cumulative_window).alias("n_salary_changes"),
        "is_last",
    )
    return histories.filter("is_last").drop("is_last")
