"""Employer reports. A single agency can heavily skew the data, so names are pre-aggregated."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from jobmart.execution import repartition_for_parallelism
from jobmart.functions.names import normalise_name, typo_patterns
from jobmart.functions.values import employer, non_empty
from jobmart.operators.counting import roll_up_counts, count_rows
from jobmart.operators.graphs import replace_by_root
from jobmart.schema import OCCUPATION
from jobmart.sources.scratch import ScratchScope, materialise
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables

# Words of at least this length that differ by one letter are rarely distinct names.
_DISTINCTIVE_WORD_LENGTH = 8
# Cap on the required canonical-to-typo frequency ratio, before the ambiguity factor is applied.
_MAX_FREQUENCY_RATIO = 50


def employer_concentration(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Measure employer concentration per region and level-4 occupation.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of the employers' squared shares. Names are
    lowercased and trimmed before comparison, and postings without a name are excluded.
    """
    tables = open_tables(spark, data_dir)
    market_cols = ["region_code", "idesco_level_4"]
    postings = tables.look_up(tables.postings(selection), OCCUPATION, "idesco_level_4")
    named_postings = postings.filter(trim("companyname") != "")
    counts = count_rows(
        named_postings, *market_cols, employer().alias("employer"), name="n"
    )
    total = F.sum("n")
    top_employer = F.min(struct((-col("n")).alias("rank"), "employer"))
    return counts.groupBy(market_cols).agg(
        total.alias("n_postings"),
        count("*").alias("n_employers"),
        (F.sum(F.pow("n", 2)) / F.pow(total, 2)).alias("hhi"),
        top_employer["employer"].alias("top_employer"),
        (F.max("n") / total).alias("top_share"),
    )


def approx_top_employers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.01,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Find company names that account for at least ``min_share`` of a region's named postings.

    Each task emits one frequent-items sketch per region, regardless of name cardinality. The count
    error is under 5% of the threshold, so there are no false negatives, and no reported name is
    more than 10% below the threshold.
    """
    cutoff = 0.95 * min_share
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(100 / min_share)
    postings = (
        open_tables(spark, data_dir)
        .postings(selection)
        .filter(non_empty("companyname"))
    )
    region_stats = postings.groupBy("region_code").agg(
        count("*").alias("n_named"),
        expr(f"approx_top_k(companyname, {n_reported}, {n_tracked})").alias("leaders"),
    )
    heavy_hitters = inline("leaders").alias("companyname", "approx_postings")
    estimates = region_stats.select("region_code", heavy_hitters, "n_named")
    return estimates.filter(col("approx_postings") >= col("n_named") * cutoff)


def resolve_employers(
    spark: SparkSession, data_dir: str, *, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Build a lookup table that resolves each distinct ``companyname`` to a canonical employer.

    Names that differ only in case, spacing, accents, punctuation or legal form share a normalised
    key. A key one edit away from a canonical key is treated as a typo if it is rare enough by
    comparison. ``employer_id`` is the canonical key, ``employer_name`` is its most frequent
    spelling, and ``matched_by`` records the match type: ``spelling`` or ``typo``.
    """
    postings = (
        open_tables(spark, data_dir)
        .postings(selection)
        .filter(non_empty("companyname"))
    )
    with ScratchScope() as scope:
        name_counts = count_rows(postings, "companyname")
        names = materialise(
            name_counts.withColumn("key", normalise_name("companyname"))
        )
        corrections = _find_likely_typos(materialise(roll_up_counts(names, "key")))
        uncorrected = names.withColumn("employer_id", col("key"))
        resolved = scope.result(
            replace_by_root(uncorrected, "employer_id", corrections)
        )
    is_typo = col("key") != col("employer_id")
    canonical_name = F.min(
        struct(is_typo.alias("typo"), -col("n_postings"), "companyname")
    )
    employers = resolved.groupBy("employer_id").agg(
        canonical_name["companyname"].alias("employer_name"),
        F.sum("n_postings").alias("n_employer_postings"),
    )
    return resolved.join(employers, "employer_id").select(
        "companyname",
        "employer_id",
        "employer_name",
        when(is_typo, "typo").otherwise("spelling").alias("matched_by"),
        "n_postings",
        "n_employer_postings",
    )


def _find_likely_typos(key_counts: DataFrame) -> DataFrame:
    """Map each likely typo to a canonical key that is one edit away and is not itself a typo.

    The same typo rarely recurs, so a key with n postings can only be a typo of a key with at least
    ``n * min(n, _MAX_FREQUENCY_RATIO) * ambiguity`` postings. The ambiguity factor is 2 for long
    words and doubles for each letter fewer, because distinct short names such as Rossi and Russi
    are often similar. Equally frequent names therefore never merge.

    Keys that share a pattern are all one edit apart, so each is compared only with the most
    frequent of them, which avoids generating all pairs.
    """
    hashed_keys = key_counts.withColumn("id", xxhash64("key"))
    key_stats = struct("n_postings", "id", "word_length").alias("own")
    patterns = repartition_for_parallelism(hashed_keys).select(
        "n_postings", "id", inline(typo_patterns("key"))
    )
    patterns = materialise(patterns.select("pattern", key_stats))
    # Nearly all patterns are unique, and identifying the shared ones shuffles only their hashes.
    shared = materialise(
        count_rows(patterns, "pattern", name="n_keys").filter("n_keys > 1")
    )
    candidates = patterns.join(shared, "pattern", "left_semi")
    top_keys = candidates.groupBy("pattern").agg(F.max("own").alias("best"))

    n = col("own.n_postings")
    word_length = greatest("own.word_length", "best.word_length")
    ambiguity = F.pow(2, greatest(_DISTINCTIVE_WORD_LENGTH - word_length, lit(0)) + 1)
    is_rare = (
        col("best.n_postings") >= n * least(n, lit(_MAX_FREQUENCY_RATIO)) * ambiguity
    )
    typos = materialise(
        candidates.join(top_keys, "pattern").filter(is_rare).select("own.id", "best")
    )
    matches = typos.join(
        typos.selectExpr("id AS slip"), expr("best.id = slip"), "left_anti"
    )
    best_matches = matches.groupBy("id").agg(F.max("best")["id"].alias("meant"))
    canonical = hashed_keys.selectExpr("id AS meant", "key AS intended")
    return (
        best_matches.join(hashed_keys, "id")
        .join(canonical, "meant")
        .select("key", "intended")
    )
