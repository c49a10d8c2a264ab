"""Predict salaries for postings, most of which do not state one."""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    rint,
    when,
)

from jobmart.functions.values import usable_salary
from jobmart.models.training import (
    FIRST_TEST_YEAR,
    EmptyTrainingSetError,
    split_by_year,
)
from jobmart.schema import OCCUPATION, POSTING_KEY
from jobmart.sources.scratch import ScratchScope, ScratchTable
from jobmart.sources.warehouse import open_tables

log = logging.getLogger(__name__)

# The pay band is excluded to avoid target leakage: it is derived from the salary being predicted.
PAY_FACTORS = (
    "idesco_level_4",
    "idesco_level_5",
    "region_code",
    "idsector",
    "idexperience",
    "ideducational_level",
    "idcontract",
    "idworking_hours",
)
# Pseudo-count of zero-residual postings used to shrink each category's effect in every iteration.
_PRIOR_POSTINGS = 4
# Logarithms are stored as fixed-point integers in units of 1/4096, so sums are order-independent.
_FIXED_POINT_SCALE = 4096
# Clip residuals at a 50% error to limit the influence of outliers such as monthly or mistyped pay.
_MAX_RESIDUAL = round(0.4 * _FIXED_POINT_SCALE)


def predict_salary(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_year: int = FIRST_TEST_YEAR,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the stated and predicted salary of every posting from ``first_test_year`` onwards.

    The model is multiplicative, with one effect per category of each column in ``PAY_FACTORS`` and
    no limit on cardinality. Effects are fitted iteratively with aggregations and joins, until the
    fraction of error an iteration explains, adjusted for the number of categories, is at most
    ``tolerance``. Null and unseen categories have no effect, and predictions are clamped to the
    training range.
    """
    tables = open_tables(spark, data_dir)
    postings = tables.look_up(tables.postings(), OCCUPATION, "idesco_level_4")
    training_salary = when(col("is_training"), col("stated_salary"))
    with ScratchScope() as scope:
        examples = ScratchTable(
            split_by_year(tables, postings, first_test_year)
            .withColumn("stated_salary", usable_salary())
            .select(*POSTING_KEY, *PAY_FACTORS, "is_training", "stated_salary")
            .filter("NOT is_training OR stated_salary IS NOT NULL")
            .withColumn(
                "log_pay",
                rint(F.log(training_salary) * _FIXED_POINT_SCALE).cast("long"),
            ),
            n_training=count("log_pay"),
            start=median("log_pay"),
            lowest=F.min(training_salary),
            median=percentile_approx(training_salary, 0.5),
            highest=F.max(training_salary),
        )
        stats = examples.metrics
        if examples.n_rows and not stats["n_training"]:
            raise EmptyTrainingSetError(
                f"no posting before {first_test_year} states a usable salary"
            )
        estimates = examples.rows.withColumn(
            "estimate", lit(stats["start"]).cast("long")
        )
        gain = 1.0
        while examples.n_rows and gain > tolerance:
            estimates, gain = _update_estimates(estimates)
        prediction = _clamp(
            exp(col("estimate") / _FIXED_POINT_SCALE), stats["lowest"], stats["highest"]
        )
        test_df = estimates.filter("NOT is_training")
        result = ScratchTable(
            test_df.select(
                *POSTING_KEY, "stated_salary", prediction.alias("predicted_salary")
            ),
            error=_median_log_error(col("predicted_salary")),
            baseline=_median_log_error(lit(stats["median"])),
        )
        log.info(
            "median log error %(error)s; training median %(baseline)s", result.metrics
        )
        return scope.keep(result).rows


def _update_estimates(estimates: DataFrame) -> tuple[DataFrame, float]:
    """Update each ``estimate`` once; also return the fraction of error explained beyond chance.

    A category's effect is the smoothed mean of its clipped training residuals. Because factors are
    correlated, the summed effects are rescaled by a least-squares fit to the clipped residuals.
    """
    residual = col("log_pay") - col("estimate")
    clipped_residual = when(
        col("is_training"), _clamp(residual, -_MAX_RESIDUAL, _MAX_RESIDUAL)
    )
    df = estimates.withColumns({"pull": clipped_residual, "proposal": lit(0)})
    terms = [concat(lit(f"{factor}="), factor) for factor in PAY_FACTORS]
    term_residuals = df.filter("is_training").select(
        "pull", explode(array(*terms)).alias("term")
    )
    effect = rint(F.sum("pull") / (count("*") + _PRIOR_POSTINGS)).cast("long")
    effects = ScratchTable(term_residuals.groupBy("term").agg(effect.alias("effect")))
    for term in terms:
        total_effect = col("proposal") + coalesce("effect", lit(0))
        joined = df.join(effects.rows, term == col("term"), "left")
        df = joined.withColumn("proposal", total_effect).drop("term", "effect")

    x = when(col("is_training"), col("proposal")).cast("decimal(9)")
    y = col("pull").cast("decimal(9)")
    checkpoint = ScratchTable(
        df,
        n=count(y),
        x=F.sum(x),
        y=F.sum(y),
        xx=F.sum(x * x),
        xy=F.sum(x * y),
        yy=F.sum(y * y),
    )
    n, x, y, xx, xy, yy = (
        Fraction(checkpoint.metrics[name]) for name in "n x y xx xy yy".split()
    )
    slope = (n * xy - x * y) / (n * xx - x * x) if n * xx != x * x else 0
    intercept = (y - slope * x) / n
    step = rint(float(intercept) + float(slope) * col("proposal")).cast("long")
    # Pad the sum of squares with a rounding-error allowance, so training stops on an exact fit.
    gain = (intercept * y + slope * xy) / (yy + 100 * n) - effects.n_rows / n
    return checkpoint.rows.withColumn("estimate", col("estimate") + step), float(gain)


def _clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return greatest(lit(lower), least(value, lit(upper)))


def _median_log_error(prediction: Column) -> Column:
    return percentile_approx(F.abs(F.log(prediction) - F.log("stated_salary")), 0.5)
