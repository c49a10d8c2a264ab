"""Aggregation and ranking helpers shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from jobmart.execution import union_all
from jobmart.functions.values import zero_if_null
from jobmart.schema import POSTING_KEY


def count_rows(
    df: DataFrame, *keys: str | Column, name: str = "n_postings"
) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def roll_up_counts(
    counts: DataFrame, *keys: str | Column, name: str = "n_postings"
) -> DataFrame:
    """Sum existing counts to the coarser grain given by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum(name).alias(name))


def count_by_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Count rows for every key found in any source, with one count column per source."""
    tagged = union_all(
        df.select(*keys, lit(source_index).alias("source_no"))
        for source_index, df in enumerate(sources.values())
    )
    counts = (
        count_if(col("source_no") == i).alias(name) for i, name in enumerate(sources)
    )
    return tagged.groupBy(*keys).agg(*counts)


def explode_levels(
    df: DataFrame, levels: Mapping[str | int, str], *keep_cols: str
) -> DataFrame:
    """Explode each row into one per hierarchy ``level``, with that level's column as ``code``."""
    codes = (
        struct(lit(level).alias("level"), col(column).alias("code"))
        for level, column in levels.items()
    )
    return df.select(*keep_cols, inline(array(*codes)))


def with_skill_count(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Add ``n_skills`` to each posting."""
    joined = postings.join(
        count_rows(skills, *POSTING_KEY, name="n_skills"), POSTING_KEY, "left"
    )
    return joined.withColumn("n_skills", zero_if_null("n_skills"))


def top_k_per_group(
    counts: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    k: int,
    by: str = "n_postings",
) -> DataFrame:
    """Return the ``k`` largest counts per group, with their rank in ``position``.

    ``tiebreakers`` sort ascending, nulls last. Spark keeps only ``k`` rows per group on each side
    of the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        desc(by), *map(asc_nulls_last, tiebreakers)
    )
    ranked = counts.withColumn("position", row_number().over(window))
    return ranked.filter(col("position") <= k)
