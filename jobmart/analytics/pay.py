"""Advertised salary reports. A salary is usable if it is finite and positive; outliers are kept."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
)

from jobmart.functions.values import non_empty, usable_salary
from jobmart.operators.quantiles import describe
from jobmart.schema import OCCUPATION, POSTING_KEY, SECTOR, SKILL
from jobmart.sources.scratch import materialise
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables

JOB_TYPE_COLUMNS = ("idesco_level_5", "idexperience", "idworking_hours")


def salary_by_occupation(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the mean and exact quartiles of usable salaries per region and level-4 occupation."""
    tables = open_tables(spark, data_dir)
    postings = tables.look_up(tables.postings(selection), OCCUPATION, "idesco_level_4")
    market_cols = ["region_code", "idesco_level_4"]
    quartiles = {"p25_salary": 0.25, "median_salary": 0.5, "p75_salary": 0.75}
    summary = describe(postings, market_cols, usable_salary(), quartiles)
    return summary.toDF(
        *market_cols, "n_postings", "n_salaried", "mean_salary", *quartiles
    )


def approx_salary_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    rank_error: float = 0.001,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Estimate percentiles of usable salaries per region and macro-sector.

    Runs in a single pass using small sketches. Each ``salary`` is an observed value with a relative
    rank error of at most ``rank_error``.
    """
    tables = open_tables(spark, data_dir)
    salaried = tables.postings(selection).filter(usable_salary().isNotNull())
    market_cols = ["region_code", "idmacro_sector"]
    probabilities = [percentile / 100 for percentile in percentiles]
    stats = (
        tables.look_up(salaried, SECTOR, "idmacro_sector")
        .groupBy(market_cols)
        .agg(
            count("*").alias("n_salaried"),
            percentile_approx("salaryvalue", probabilities, int(1 / rank_error)).alias(
                "salary"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = stats.select(
        *market_cols, "n_salaried", inline(arrays_zip("percentile", "salary"))
    )
    return exploded.select(*market_cols, "percentile", "n_salaried", "salary")


def skill_salary_premium(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute each skill's salary ratio to the occupation and region baseline; 1 means no premium.

    Both the baseline and the ``premium`` are geometric means, so the currency does not matter.
    """
    tables = open_tables(spark, data_dir)
    market_cols = ["region_code", OCCUPATION.key]
    salaried = (
        tables.postings(selection)
        .filter(non_empty(OCCUPATION.key) & usable_salary().isNotNull())
        .withColumn("log_pay", log("salaryvalue"))
    )
    baselines = materialise(
        salaried.groupBy(market_cols).agg(avg("log_pay").alias("going_rate"))
    )
    residuals = salaried.join(baselines, market_cols).selectExpr(
        *POSTING_KEY, "log_pay - going_rate AS gap"
    )
    return (
        tables.skills_to_join(selection)
        .join(residuals, POSTING_KEY)
        .groupBy(SKILL)
        .agg(count("*").alias("n_postings"), exp(avg("gap")).alias("premium"))
    )


def advertised_pay_index(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute a monthly pay index per region, with the region's first month as the base of 100.

    ``raw_index`` tracks the geometric mean, so it also reflects changes in the job mix.
    ``adjusted_index`` controls for job mix: it is the month fixed effect in a least-squares fit of
    log pay on month and job type (``JOB_TYPE_COLUMNS``). It is null for months that are not
    connected to the base month, directly or transitively, by shared job types.

    The job type fixed effects are absorbed by aggregation, leaving one normal equation per month.
    """
    tables = open_tables(spark, data_dir)
    months = tables.calendar().select(
        "snapshot_id", struct("year", "month").alias("period")
    )
    salaried = tables.postings(selection).filter(usable_salary().isNotNull())
    with_period = salaried.join(months, "snapshot_id")
    monthly_totals = with_period.groupBy(
        "region_code", *JOB_TYPE_COLUMNS, "period"
    ).agg(count("*").alias("n"), F.sum(log("salaryvalue")).alias("log_pay"))
    job_types = monthly_totals.groupBy("region_code", *JOB_TYPE_COLUMNS).agg(
        collect_list(struct("period", "n", "log_pay")).alias("cells"),
        F.sum("n").alias("n_of_type"),
        (F.sum("log_pay") / F.sum("n")).alias("usual"),
    )
    period_pairs = job_types.withColumns(
        {"one": explode("cells"), "other": explode("cells")}
    )
    period_cols = col("one.period"), col("other.period").alias("other_period")
    equations = period_pairs.groupBy("region_code", *period_cols).agg(
        expr("sum(one.n / n_of_type * other.n) AS overlap"),
        expr("sum(one.n) AS n"),
        expr("sum(one.log_pay) AS log_pay"),
        expr("sum(one.log_pay - one.n * usual) AS excess"),
    )
    return equations.groupBy("region_code").applyInArrow(
        _solve_month_effects,
        "region_code string, year int, month int, n_salaried long, raw_index double,"
        " adjusted_index double",
    )


def _solve_month_effects(equations: pa.Table) -> pa.Table:
    """Solve for one region's pay indices. Diagonal (same-month) rows hold the monthly totals."""
    equations = equations.flatten()
    left, right = (
        list(
            zip(
                equations[f"{side}.year"].to_pylist(),
                equations[f"{side}.month"].to_pylist(),
            )
        )
        for side in ("period", "other_period")
    )
    period_to_idx = {period: idx for idx, period in enumerate(sorted(set(left)))}
    row_idx, col_idx = (
        [period_to_idx[period] for period in side] for side in (left, right)
    )
    overlaps = np.zeros((len(period_to_idx), len(period_to_idx)))
    overlaps[row_idx, col_idx] = equations["overlap"].to_numpy()
    months = equations.filter(np.equal(row_idx, col_idx))
    months = months.sort_by(
        [("period.year", "ascending"), ("period.month", "ascending")]
    )
    n, log_pay, residuals = (
        months[name].to_numpy() for name in ("n", "log_pay", "excess")
    )

    connected = overlaps[0] > 0
    while not np.array_equal(
        connected, next_connected := overlaps[connected].any(axis=0)
    ):
        connected = next_connected
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(period_to_idx))
    effects[free_idx] = np.linalg.solve(
        (np.diag(n) - overlaps)[np.ix_(free_idx, free_idx)], residuals[free_idx]
    )
    return pa.table(
        {
            "region_code": months["region_code"],
            "year": months["period.year"],
            "month": months["period.month"],
            "n_salaried": n,
            "raw_index": 100 * np.exp(log_pay / n - log_pay[0] / n[0]),
            "adjusted_index": pa.array(100 * np.exp(effects), mask=~connected),
        }
    )
