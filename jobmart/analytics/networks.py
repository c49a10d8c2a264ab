"""Graph analytics on skill co-occurrence and on occupations linked by shared skills."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from jobmart.functions.values import non_empty
from jobmart.operators.baskets import find_frequent_itemsets, count_skill_pairs
from jobmart.operators.communities import find_communities
from jobmart.operators.counting import count_rows, top_k_per_group
from jobmart.operators.graphs import shortest_path_lengths, page_rank, replace_by_root
from jobmart.operators.similarity import profile_dot_products
from jobmart.operators.vocabulary import Vocabulary
from jobmart.schema import OCCUPATION, POSTING_KEY, SKILL
from jobmart.sources.scratch import ScratchScope, materialise
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables


def skill_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    *,
    min_postings: int = 5,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return skill pairs that co-occur in postings, with their lift and Jaccard similarity.

    A ``lift`` above 1 means that the pair occurs more often than expected by chance.
    """
    skills = open_tables(spark, data_dir).skills(selection)
    n_postings = skills.select(POSTING_KEY).distinct().agg(count("*")).scalar()
    vocabulary = Vocabulary(skills)
    counts = count_skill_pairs(vocabulary.encode(skills, min_postings), with_self=True)
    counts = materialise(counts.filter(col("n_both") >= min_postings))
    skill_counts = counts.filter("skill_a = skill_b").drop("skill_b")
    pairs = (
        counts.filter("skill_a < skill_b")
        .join(skill_counts.toDF("skill_a", "n_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "n_b"), "skill_b")
    )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return vocabulary.decode(pairs, "skill_a", "skill_b").select(
        "skill_a",
        "skill_b",
        n_both,
        n_a,
        n_b,
        (n_both.cast("double") * n_postings / (n_a.cast("double") * n_b)).alias("lift"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
    )


def frequent_skill_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_postings: int = 10,
    min_support: Fraction = Fraction(1, 500),
    max_skills: int = 4,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Find frequent itemsets of two or more skills, with exact posting counts."""
    skills = open_tables(spark, data_dir).skills(selection)
    return find_frequent_itemsets(skills, min_postings, min_support, max_skills)


def skill_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute each skill's PageRank, weighting edges by the number of postings with both skills."""
    skills = open_tables(spark, data_dir).skills(selection)
    vocabulary = Vocabulary(skills)
    edges = count_skill_pairs(vocabulary.encode(skills))
    ranks = page_rank(vocabulary.entries.select("code"), edges, damping)
    return vocabulary.decode(ranks, "node").withColumnRenamed("node", SKILL)


def skill_communities(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Detect communities of co-occurring skills, each identified by its minimum skill key."""
    skills = open_tables(spark, data_dir).skills(selection)
    with ScratchScope() as scope:
        vocabulary = Vocabulary(skills)
        assignments = find_communities(count_skill_pairs(vocabulary.encode(skills)))
        singletons = vocabulary.entries.selectExpr(SKILL, "code AS label")
        labelled = scope.result(replace_by_root(singletons, "label", assignments))
    communities = labelled.groupBy("label").agg(
        F.min(SKILL).alias("community"), count("*").alias("community_size")
    )
    return labelled.join(communities, "label").drop("label")


def occupation_similarity(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the cosine similarity of each pair of detailed occupations that share a skill."""
    profiles = materialise(_build_occupation_profiles(spark, data_dir, selection))
    squared_norms = profiles.groupBy(OCCUPATION.key).agg(F.sum(F.pow("n_postings", 2)))
    pairs = (
        profile_dot_products(profiles)
        .join(squared_norms.toDF("profile_a", "square_a"), "profile_a")
        .join(squared_norms.toDF("profile_b", "square_b"), "profile_b")
    )
    return pairs.selectExpr(
        "profile_a AS occupation_a",
        "profile_b AS occupation_b",
        "n_shared",
        "least(product / sqrt(square_a * square_b), 1D) AS cosine",
    )


def occupation_pathways(
    spark: SparkSession,
    data_dir: str,
    *,
    core_size: int = 20,
    min_shared: int = 5,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute shortest path lengths, in career moves, between connected detailed occupations.

    Two occupations are one move apart if they share at least ``min_shared`` core skills. An
    occupation's core skills are its ``core_size`` most requested ones.
    """
    profiles = _build_occupation_profiles(spark, data_dir, selection)
    core_skills = top_k_per_group(profiles, [OCCUPATION.key], [SKILL], core_size).drop(
        "position"
    )
    edges = profile_dot_products(materialise(core_skills)).filter(
        col("n_shared") >= min_shared
    )
    path_lengths = shortest_path_lengths(edges.select("profile_a", "profile_b"))
    return path_lengths.toDF("from_occupation", "to_occupation", "n_moves")


def _build_occupation_profiles(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    skills = open_tables(spark, data_dir).skills_with_postings(
        selection, [OCCUPATION.key]
    )
    return count_rows(skills.filter(non_empty(OCCUPATION.key)), OCCUPATION.key, SKILL)
