"""Exact similarity of skill sets and skill profiles, without an all-pairs join."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from jobmart.execution import (
    repartition_for_parallelism,
    repartition_by_row_count,
    union_all,
)
from jobmart.operators.baskets import baskets, explode_skill_range
from jobmart.operators.counting import count_rows
from jobmart.operators.vocabulary import Vocabulary
from jobmart.sources.scratch import ScratchTable, materialise

# Maps skills per signature to the largest set size it applies to. Longer signatures give fewer
# false positives, but generate too many combinations for large sets.
_SIGNATURE_LENGTHS = {4: 24, 2: 200, 1: math.inf}

_TILE_PROFILES = 256
_TILE_SKILLS = 4096


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    AQE detects skew from input bytes, so it misses keys with a small input but a huge output. For
    each hot key, the right rows are salted into tiles and the left rows are replicated to every
    tile, which spreads the work across tasks.
    """
    counts = count_rows(right, *keys, name="n").filter(col("n") > tile_rows)
    hot_keys = ScratchTable(
        counts.select(*keys, ceil(col("n") / tile_rows).alias("n_tiles"))
    )
    if not hot_keys.n_rows:
        return left.join(right, list(keys))

    def add_salt(df: DataFrame, tile: Column) -> DataFrame:
        salted = df.join(hot_keys.rows, list(keys), "left").withColumn("tile", tile)
        return repartition_for_parallelism(salted.drop("n_tiles"), *keys, "tile")

    n_tiles = coalesce("n_tiles", lit(1))
    replicated_left = add_salt(left, explode(sequence(lit(0), n_tiles - 1)))
    salted_right = add_salt(right, pmod(xxhash64(*right.columns), n_tiles))
    return replicated_left.join(salted_right, [*keys, "tile"]).drop("tile")


def find_similar_postings(
    skills: DataFrame, threshold: Fraction, min_skills: int
) -> DataFrame:
    """Find posting pairs within a snapshot whose skills have Jaccard similarity >= ``threshold``.

    Identical skill sets are deduplicated for the search, then expanded back to postings.
    """
    rarest_first = baskets(Vocabulary(skills, "n_postings").encode(skills))
    postings = materialise(rarest_first.filter(F.size("skills") >= min_skills))
    set_key = ["snapshot_id", "skills"]
    # Every signature carries its set id, so use a compact integer. Materialising makes it stable.
    indexed = count_rows(postings, *set_key).withColumn(
        "set", monotonically_increasing_id()
    )
    sets = materialise(indexed)
    exact_matches = sets.filter("n_postings > 1").selectExpr(
        "set AS set_a", "set AS set_b", "size(skills) AS n_shared", "1D AS jaccard"
    )
    matches = _find_similar_sets(sets, threshold, min_skills).unionByName(exact_matches)

    members = materialise(
        postings.join(sets, set_key).select("snapshot_id", "general_id", "set")
    )
    left = members.selectExpr("snapshot_id", "general_id AS id_a", "set AS set_a")
    right = members.selectExpr("general_id AS id_b", "set AS set_b")
    pairs = skew_join(matches.join(left, "set_a"), right, ["set_b"])
    return pairs.filter("set_a != set_b OR id_a < id_b").select(
        "snapshot_id",
        least("id_a", "id_b").alias("general_id_a"),
        greatest("id_a", "id_b").alias("general_id_b"),
        col("n_shared").cast("long"),
        "jaccard",
    )


def _find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_skills: int
) -> DataFrame:
    signatures = _signatures(sets, threshold, min_skills)
    # Nearly all signatures are unique and are filtered out after this single shuffle.
    partitioned = repartition_by_row_count(signatures, signatures.count(), "signature")
    counted = partitioned.withColumn(
        "n_sets", count("*").over(Window.partitionBy("signature"))
    )
    shared = materialise(counted.filter("n_sets > 1").drop("n_sets"))
    left, right = (
        shared.toDF("signature", f"set_{s}", f"size_{s}", f"bits_{s}") for s in "ab"
    )

    def meets_threshold(n_shared: Column) -> Column:
        union_size = col("size_a") + col("size_b") - n_shared
        return n_shared * threshold.denominator >= union_size * threshold.numerator

    # The Hamming distance between bitmaps is a lower bound on the symmetric difference size.
    hamming_distance = bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    max_overlap = shiftright(col("size_a") + col("size_b") - hamming_distance, 1)
    candidates = (
        skew_join(left, right, ["signature"])
        .filter(
            (col("set_a") < col("set_b"))
            & meets_threshold(least("size_a", "size_b", max_overlap))
        )
        .drop("signature", "bits_a", "bits_b")
        .distinct()
    )
    for side in "ab":
        set_skills = sets.selectExpr(f"set AS set_{side}", f"skills AS skills_{side}")
        candidates = candidates.join(set_skills, f"set_{side}")
    overlaps = candidates.withColumn(
        "n_shared", F.size(array_intersect("skills_a", "skills_b"))
    )
    return overlaps.filter(meets_threshold(col("n_shared"))).selectExpr(
        "set_a",
        "set_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )


def _signatures(sets: DataFrame, threshold: Fraction, min_skills: int) -> DataFrame:
    """Generate prefix-filter signatures such that any two similar sets share at least one.

    A set of n skills shares at least t = ceil(threshold * n) of them with any similar set. With
    skills ordered rarest first, the first k shared skills must lie within each set's prefix of
    length ``n - t + k``. Every k-combination of that prefix is hashed into a signature. The smaller
    set of a pair determines k, so each set also emits signatures for its smallest possible match.

    Each row includes the ``set`` id, its ``size``, and a 64-bit bitmap of its skills in ``bits``.
    """
    size = F.size("skills").cast("long")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    bitmap = expr(
        "aggregate(skills, 0L, (bits, code) -> bits | shiftleft(1L, code % 64))"
    )
    signature_dfs, prev_max_size = [], 0
    for length, max_size in _SIGNATURE_LENGTHS.items():
        skill_cols = [
            f"pick_{i}" for i in range(min(length, math.ceil(min_skills * threshold)))
        ]
        eligible = sets.filter((size > prev_max_size) & (min_overlap <= max_size))
        eligible = eligible.withColumns({"place": lit(-1), "bits": bitmap})
        for offset, skill_col in enumerate(skill_cols):
            prefix_end = (size - min_overlap + offset).cast("int")
            eligible = explode_skill_range(
                eligible, skill_col, col("place") + 1, prefix_end
            )
        signature = xxhash64("snapshot_id", *skill_cols).alias("signature")
        signature_dfs.append(
            eligible.select(signature, "set", size.alias("size"), "bits")
        )
        prev_max_size = max_size
    return union_all(signature_dfs)


def profile_dot_products(weights: DataFrame) -> DataFrame:
    """Compute the dot product of each pair of sparse profiles that share a skill.

    ``weights`` has the columns profile, skill and weight, and is scanned twice. The result has
    ``profile_a`` < ``profile_b``, their shared skill count ``n_shared`` and their ``product``.

    A self-join on skill would emit each profile pair once per shared skill. Block matrix
    multiplication avoids this: each task multiplies two tiles of bounded size.
    """
    entries = weights.toDF("profile", "skill", "weight")
    n_profiles, n_skills = entries.agg(
        *map(approx_count_distinct, ("profile", "skill"))
    ).first()
    n_row_blocks = n_profiles // _TILE_PROFILES + 1
    n_col_blocks = n_skills // _TILE_SKILLS + 1
    replicated = entries.select(
        "*",
        pmod(xxhash64("profile"), n_row_blocks).alias("band"),
        pmod(xxhash64("skill"), n_col_blocks).alias("slice"),
        explode(sequence(lit(0), lit(n_row_blocks - 1))).alias("other"),
    ).withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
    tile_key = ["low", "high", "slice"]
    grouped = repartition_for_parallelism(replicated, *tile_key).groupBy(tile_key)
    products = grouped.applyInArrow(
        _multiply_tile, "a string, b string, n_shared long, product double"
    )
    return products.groupBy(
        least("a", "b").alias("profile_a"), greatest("a", "b").alias("profile_b")
    ).agg(F.sum("n_shared").alias("n_shared"), F.sum("product").alias("product"))


def _multiply_tile(tile: pa.Table) -> pa.Table:
    profiles, skills = (
        tile[c].combine_chunks().dictionary_encode() for c in ("profile", "skill")
    )
    row_indices = profiles.indices.to_numpy()
    matrix = np.zeros((len(profiles.dictionary), len(skills.dictionary)))
    matrix[row_indices, skills.indices.to_numpy()] = tile["weight"].to_numpy()
    nonzero_mask = (matrix != 0).astype(np.float32)
    n_shared = np.triu(nonzero_mask @ nonzero_mask.T, 1).astype(np.int64)
    if tile["low"][0] != tile["high"][0]:
        block_ids = np.zeros(len(matrix), dtype=np.int64)
        block_ids[row_indices] = tile["band"].to_numpy()
        n_shared[block_ids[:, None] == block_ids] = 0
    a, b = np.nonzero(n_shared)
    return pa.table(
        {
            "a": profiles.dictionary.take(a),
            "b": profiles.dictionary.take(b),
            "n_shared": n_shared[a, b],
            "product": (matrix @ matrix.T)[a, b],
        }
    )
