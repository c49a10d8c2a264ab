"""Data quality checks for postings and their skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from jobmart.execution import union_all
from jobmart.schema import POSTING_KEY, SKILL


def audit_snapshots(postings: DataFrame, skill_facts: DataFrame) -> DataFrame:
    """Compute the counts that determine whether each snapshot in either input can be published.

    The ``n_records`` posting rows break down into ``n_null_ids``, ``n_postings`` and ``n_repeats``.
    Of the ``n_skills`` facts, ``n_orphan_skills`` have no matching posting in their snapshot. Facts
    with a null skill are not counted, but their snapshot still appears in the result.

    Unioning the inputs computes all of these in one shuffle, whereas an anti-join would need more.
    """
    posting_rows = postings.select(*POSTING_KEY, lit(True).alias("is_record"))
    counts_by_id = (
        union_all([posting_rows, skill_facts])
        .groupBy(POSTING_KEY)
        .agg(count("is_record").alias("records"), count(SKILL).alias("skills"))
    )
    n_records = col("records")
    n_skills = col("skills")
    is_null_id = col("general_id").isNull()
    is_posting = ~is_null_id & (n_records > 0)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return counts_by_id.groupBy("snapshot_id").agg(
        F.sum(n_records).alias("n_records"),
        sum_if(n_records, is_null_id).alias("n_null_ids"),
        count_if(is_posting).alias("n_postings"),
        sum_if(n_records - 1, is_posting).alias("n_repeats"),
        F.sum(n_skills).alias("n_skills"),
        sum_if(n_skills, n_records == 0).alias("n_orphan_skills"),
    )
