"""Predict a posting's occupation from its skills, to impute or validate the supplier's coding."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    rint,
    size,
    struct,
)

from jobmart.execution import repartition_by_row_count
from jobmart.models.training import (
    FIRST_TEST_YEAR,
    EmptyTrainingSetError,
    split_by_year,
)
from jobmart.operators.baskets import baskets
from jobmart.operators.counting import count_rows
from jobmart.schema import OCCUPATION, POSTING_KEY, SKILL
from jobmart.sources.scratch import ScratchScope, ScratchTable
from jobmart.sources.warehouse import open_tables

log = logging.getLogger(__name__)

_SMOOTHING = 0.1
# Logarithms are summed as fixed-point integers, so the result is independent of summation order.
_FIXED_POINT_SCALE = 10**6
# Broadcast the model if it has at most this many (skill, occupation) pairs, about 50 MB.
_BROADCAST_PAIRS = 1_000_000


def classify_occupation(
    spark: SparkSession, data_dir: str, *, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return the stated and predicted level-4 occupation of each test posting that has skills.

    The model is multinomial naive Bayes, stored as a table of counts. It is fitted by aggregation
    and applied by a join, so there is no limit on vocabulary size. Candidates are the occupations
    that co-occur in training with any of the posting's skills. If there are none, the prediction
    falls back to the most frequent occupation.
    """
    tables = open_tables(spark, data_dir)
    postings = baskets(tables.skills()).join(tables.postings(), POSTING_KEY)
    postings = tables.look_up(postings, OCCUPATION, "idesco_level_4")
    label = col("stated_occupation")
    with ScratchScope() as scope:
        examples = ScratchTable(
            split_by_year(tables, postings, first_test_year)
            .filter("NOT is_training OR idesco_level_4 IS NOT NULL")
            .select(*POSTING_KEY, "is_training", "skills", "idesco_level_4")
            .withColumnRenamed("idesco_level_4", "stated_occupation"),
            n_training=count_if("is_training"),
        )
        if examples.n_rows and not examples.metrics["n_training"]:
            raise EmptyTrainingSetError(
                f"no coded posting before {first_test_year} has skills"
            )
        train_df = examples.rows.filter("is_training").select(
            label.alias("occupation"), "skills"
        )
        test_df = examples.rows.filter("NOT is_training")
        class_counts = ScratchTable(
            train_df.groupBy("occupation").agg(
                count("*").alias("n_postings"), F.sum(size("skills")).alias("n_uses")
            ),
            commonest=min_by("occupation", struct(-col("n_postings"), "occupation")),
        )
        majority_class = lit(class_counts.metrics["commonest"])
        n_scores = (
            examples.n_rows - examples.metrics["n_training"]
        ) * class_counts.n_rows
        predictions = _predict_occupation(
            test_df, train_df, class_counts.rows, n_scores
        )
        joined = test_df.join(predictions, POSTING_KEY, "left")
        predicted_label = coalesce("occupation", majority_class).alias(
            "predicted_occupation"
        )
        result = ScratchTable(
            joined.select(*POSTING_KEY, label, predicted_label),
            accuracy=avg((label == col("predicted_occupation")).cast("int")),
            baseline=avg((label == majority_class).cast("int")),
        )
        log.info(
            "accuracy %(accuracy)s; the commonest code gives %(baseline)s",
            result.metrics,
        )
        return scope.keep(result).rows


def _predict_occupation(
    postings: DataFrame, train_df: DataFrame, class_counts: DataFrame, n_scores: int
) -> DataFrame:
    """Return each posting's highest-scoring ``occupation``, breaking ties by the lowest code.

    An occupation's base score treats all skills as unseen, and each skill observed with it adds a
    log-likelihood gain. A skill's gains are much larger than its key, so rows are partitioned by
    posting key before the gains are joined. The gains are shuffled only if the model is too large
    to broadcast. ``n_scores`` is the number of postings times the number of occupations.
    """
    occupation_skills = train_df.select("occupation", explode("skills").alias(SKILL))
    pair_counts = ScratchTable(
        count_rows(occupation_skills, SKILL, "occupation", name="n")
    )
    gain = _fixed_point_log(col("n") / _SMOOTHING + 1).alias("gain")
    gains = collect_list(struct("occupation", gain)).alias("gains")
    model = ScratchTable(pair_counts.rows.groupBy(SKILL).agg(gains))
    can_broadcast = pair_counts.n_rows <= _BROADCAST_PAIRS
    skill_gains, class_counts = (
        broadcast(df) if can_broadcast else df for df in (model.rows, class_counts)
    )
    known_skills = (
        repartition_by_row_count(postings, n_scores, *POSTING_KEY)
        .select(*POSTING_KEY, explode("skills").alias(SKILL))
        .join(skill_gains, SKILL, "left_semi")
        .withColumn("n_known", count("*").over(Window.partitionBy(POSTING_KEY)))
        .join(skill_gains, SKILL)
    )
    if not can_broadcast:
        known_skills = repartition_by_row_count(known_skills, n_scores, *POSTING_KEY)
    total_gains = (
        known_skills.select(*POSTING_KEY, "n_known", inline("gains"))
        .groupBy(*POSTING_KEY, "n_known", "occupation")
        .agg(F.sum("gain").alias("gain"))
    )
    unseen_log_prob = _fixed_point_log(
        _SMOOTHING / (col("n_uses") + _SMOOTHING * model.n_rows)
    )
    score = (
        _fixed_point_log(col("n_postings"))
        + col("n_known") * unseen_log_prob
        + col("gain")
    )
    best_occupation = F.min(struct(-score, "occupation"))["occupation"].alias(
        "occupation"
    )
    return (
        total_gains.join(class_counts, "occupation")
        .groupBy(POSTING_KEY)
        .agg(best_occupation)
    )


def _fixed_point_log(value: Column) -> Column:
    return rint(F.log(value) * _FIXED_POINT_SCALE).cast("long")
