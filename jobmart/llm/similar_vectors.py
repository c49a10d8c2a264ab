"""Near-duplicate detection for embeddings using an exact epsilon grid order similarity join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from jobmart.llm.grid_order import GridOrder
from jobmart.llm.groups import DuplicateGroups, components
from jobmart.sources.scratch import ScratchScope, ScratchTable


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_values: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for every row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    Identical vectors are always linked and are deduplicated before the search. ``n_links`` counts
    a row's direct neighbours. ``component_id`` is the minimum id in its connected component, and
    the row with that id is marked ``kept``. Each task compares two blocks of up to roughly
    ``block_values`` values each; the block size does not affect the result.

    A row has no links if its id is null or its vector is null, empty, all zeros, or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Rows with duplicate ids
    are all returned and are treated as one node with their combined links. Other columns are
    ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vectors = embeddings.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    is_valid = col("id").isNotNull() & _is_finite_nonzero(col("vector"))
    fingerprint = struct(*(xxhash64(lit(seed), "vector") for seed in (0, 1)))
    invalid_rows = vectors.filter(~is_valid).select("id", lit(0).cast("long"), "id")
    result = invalid_rows.toDF("id", "n_links", "component")
    with ScratchScope() as scope:
        duplicate_groups = DuplicateGroups(
            vectors.filter(is_valid).withColumn("fingerprint", fingerprint)
        )
        distinct = ScratchTable(duplicate_groups.representatives())
        if distinct.n_rows:
            linked = _compute_degrees_and_components(
                GridOrder(distinct.rows, threshold, block_values)
            )
            n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
            component = coalesce("component", "representative")
            result = result.union(
                duplicate_groups.members(linked).select("id", n_links, component)
            )
        return scope.result(
            result.select(
                col("id").alias(id_column),
                "n_links",
                col("component").alias("component_id"),
                col("id").eqNullSafe(col("component")).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    max_abs = greatest(array_max(vector), -array_min(vector))
    # array_contains returns null if there is no match and the array has a null, so nulls fail too.
    has_no_nan = ~array_contains(vector, math.nan)
    return coalesce(has_no_nan & (max_abs > 0) & (max_abs < math.inf), lit(False))


def _compute_degrees_and_components(grid_order: GridOrder) -> DataFrame:
    """Return ``n_links`` and ``component`` (null for a component's minimum id) per linked id."""
    links = ScratchTable(grid_order.links())
    star_edges = links.rows.selectExpr(
        "least(id, root) AS low", "greatest(id, root) AS high"
    )
    degrees = links.rows.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return degrees.join(components(star_edges, links.n_rows), "id", "left")
