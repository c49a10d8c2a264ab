"""Community detection using a parallel variant of the Louvain method.

Each node moves to the neighbouring community with the highest modularity gain. On convergence,
each community is contracted to one node and the process repeats on the smaller graph. Weights are
integers, and tie-breaks and hash-based move choices are deterministic, so the result does not
depend on the partitioning.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when, xxhash64

from jobmart.operators.counting import roll_up_counts
from jobmart.operators.graphs import replace_by_root, build_weighted_edges
from jobmart.sources.scratch import ScratchScope, ScratchTable, materialise


def find_communities(links: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign a ``community`` to each ``node`` in ``links``, which must have integer weights.

    Stops once the modularity gain falls below ``min_gain``.
    """
    with ScratchScope() as scope:
        edges = build_weighted_edges(links)
        labels = None
        while True:
            mapping, gain = _move_nodes(edges, min_gain)
            labels = (
                mapping
                if labels is None
                else replace_by_root(labels, "community", mapping)
            )
            if gain < min_gain:
                return scope.result(labels)
            merged = replace_by_root(
                replace_by_root(edges, "node", mapping), "neighbour", mapping
            )
            edges = materialise(
                roll_up_counts(merged, "node", "neighbour", name="weight")
            )


def _move_nodes(edges: DataFrame, min_gain: float) -> tuple[DataFrame, float]:
    """Run local moving from singleton communities; return the best assignment and its gain."""
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    state = ScratchTable(
        strengths.withColumn("community", col("node")), total=F.sum("strength")
    )
    total_weight = state.metrics["total"]
    if not total_weight:
        return state.rows.select("node", "community"), 0.0

    best, modularities = state, []
    for step in itertools.count():
        next_state = ScratchTable(
            _reassign_communities(
                edges,
                state.rows.select("node", "strength", "community"),
                total_weight,
                step,
            ),
            inside=F.sum("own_weight"),
            expected=expr(
                "sum(CAST(strength AS DECIMAL(19)) * CAST(own_volume AS DECIMAL(18)))"
            ),
            n_restless=count_if("restless"),
        )
        # These metrics describe the step's input assignment, not its output.
        metrics = next_state.metrics
        modularities.append(
            metrics["inside"] / total_weight
            - int(metrics["expected"]) / total_weight**2
        )
        best, obsolete = (
            (state, best) if modularities[-1] == max(modularities) else (best, state)
        )
        if obsolete is not best:
            obsolete.discard()
        stalled = (
            step >= 2 and max(modularities) - max(modularities[:-2]) < 2 * min_gain
        )
        if stalled or not metrics["n_restless"]:
            return (
                best.rows.select("node", "community"),
                max(modularities) - modularities[0],
            )
        state = next_state


def _reassign_communities(
    edges: DataFrame, nodes: DataFrame, total_weight: int, step: int
) -> DataFrame:
    """Move every node to its best allowed community in one synchronous update."""
    targets = nodes.selectExpr("node AS neighbour", "community AS target")
    target_edges = (
        edges.filter("node != neighbour").join(targets, "neighbour").drop("neighbour")
    )
    current = nodes.selectExpr("node", "community AS target", "0L AS weight")
    volumes = nodes.groupBy(col("community").alias("target")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = roll_up_counts(
        target_edges.unionByName(current), "node", "target", name="weight"
    )
    candidates = candidates.join(volumes, "target").join(nodes, "node")

    is_current = col("target") == col("community")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("weight") - col("strength") / total_weight * volume_without_node
    # To stop two nodes from simply swapping communities, order the communities by hash and allow
    # moves in only one direction, alternating on each step.
    is_upward = xxhash64("target", lit(step // 2)) > xxhash64(
        "community", lit(step // 2)
    )
    is_allowed = is_current | (is_upward if step % 2 else ~is_upward)
    move = struct(gain.alias("gain"), is_current.alias("stays"), "target")
    return candidates.groupBy("node", "strength").agg(
        F.max(when(is_allowed, move))["target"].alias("community"),
        (~F.max(move)["stays"]).alias("restless"),
        F.max(when(is_current, col("weight"))).alias("own_weight"),
        F.max(when(is_current, col("volume"))).alias("own_volume"),
    )
