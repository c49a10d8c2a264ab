"""Skill co-occurrence counts and frequent itemset mining.

A posting's *basket* is the sorted array of its distinct skills, so its length is bounded by the
vocabulary size regardless of data volume. Combinations are generated within each basket and
partially aggregated before the shuffle. Postings are never self-joined on skill, so common skills
do not cause join skew.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    try_divide,
)

from jobmart.execution import run_concurrently, repartition_for_parallelism, union_all
from jobmart.operators.counting import roll_up_counts, count_rows
from jobmart.operators.vocabulary import Vocabulary
from jobmart.schema import POSTING_KEY, SKILL
from jobmart.sources.scratch import materialise

# Longer baskets are split across tasks. Each chunk starts combinations from this many skills.
_BASKET_CHUNK_SIZE = 128


def baskets(skills: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per posting with skills: its ``skills`` basket and any ``aggregates``."""
    basket = sort_array(collect_set(SKILL)).alias("skills")
    return skills.groupBy(POSTING_KEY).agg(basket, *aggregates)


def explode_skill_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode ``skills`` from index ``start`` to ``end`` inclusive, with the index in ``place``."""
    exploded = df.filter(start <= end).withColumn(
        "place", explode(sequence(start, end))
    )
    return exploded.withColumn(output_col, col("skills")[col("place")])


def _chunk_baskets(df: DataFrame) -> DataFrame:
    """Deduplicate and chunk baskets, keeping ``n_postings`` so reposts are processed only once."""
    start = explode(sequence(lit(0), F.size("skills") - 1, lit(_BASKET_CHUNK_SIZE)))
    return repartition_for_parallelism(
        count_rows(df, "skills").withColumn("start", start), "skills", "start"
    )


def _explode_first_skill(chunks: DataFrame, output_col: str) -> DataFrame:
    end = least(col("start") + _BASKET_CHUNK_SIZE, F.size("skills"))
    return explode_skill_range(chunks, output_col, col("start"), end - 1)


def _explode_next_skill(df: DataFrame, output_col: str) -> DataFrame:
    return explode_skill_range(df, output_col, col("place") + 1, F.size("skills") - 1)


def count_skill_pairs(skills: DataFrame, with_self: bool = False) -> DataFrame:
    """Count the postings containing each pair ``skill_a`` < ``skill_b``, as ``n_both``.

    ``with_self`` also pairs each skill with itself, which gives that skill's total posting count.
    """
    first_skills = _explode_first_skill(_chunk_baskets(baskets(skills)), "skill_a")
    start = col("place") + (0 if with_self else 1)
    pairs = explode_skill_range(first_skills, "skill_b", start, F.size("skills") - 1)
    return roll_up_counts(pairs, "skill_a", "skill_b").withColumnRenamed(
        "n_postings", "n_both"
    )


def find_frequent_itemsets(
    skills: DataFrame, min_postings: int, min_support: Fraction, max_size: int
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` skills, with exact counts.

    Uses Apriori: an itemset is counted only if all its subsets are frequent. Spark's FP-growth has
    no itemset size limit and would enumerate every subset of a long, frequently reposted advert.
    """
    vocabulary, n_postings = run_concurrently(
        skills.sparkSession,
        [lambda: Vocabulary(skills), skills.select(POSTING_KEY).distinct().count],
    )
    min_count = max(min_postings, math.ceil(n_postings * min_support))
    chunks = materialise(_chunk_baskets(baskets(vocabulary.encode(skills, min_count))))
    skill_cols = [f"skill_{i}" for i in range(max_size)]
    frequent_by_size: dict[int, DataFrame] = {}

    def filter_frequent(df: DataFrame, item_cols: list[str]) -> DataFrame:
        if len(item_cols) == 1:
            return df
        frequent_itemsets = (
            frequent_by_size[len(item_cols)].drop("n_postings").toDF(*item_cols)
        )
        return df.join(frequent_itemsets, item_cols, "left_semi")

    prefixes = _explode_first_skill(chunks, skill_cols[0])
    for size in range(2, max_size + 1):
        *prefix_cols, new_col = skill_cols[:size]
        candidates = prefixes = _explode_next_skill(
            filter_frequent(prefixes, prefix_cols), new_col
        )
        for subset_cols in itertools.combinations(prefix_cols, size - 2):
            candidates = filter_frequent(candidates, [*subset_cols, new_col])
        counts = roll_up_counts(candidates, *prefix_cols, new_col)
        frequent_by_size[size] = materialise(
            counts.filter(col("n_postings") >= min_count)
        )

    return union_all(
        vocabulary.decode(itemsets, *skill_cols[:size]).select(
            array(*skill_cols[:size]).alias("skills"),
            lit(size).alias("n_skills"),
            "n_postings",
            try_divide("n_postings", lit(n_postings)).alias("support"),
        )
        for size, itemsets in frequent_by_size.items()
    )
