"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

A graph is a DataFrame with one row per undirected edge (*link*). The first two columns are the
endpoints and the third, where needed, is the weight. Each iteration is checkpointed to shared
storage, which truncates the lineage and limits recomputation after executor loss to one iteration.
It also leaves a plain table scan on both sides of each join, which adaptive query execution (AQE)
needs to split the skewed partitions of high-degree nodes (hubs).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from jobmart.execution import union_all
from jobmart.sources.scratch import ScratchTable, materialise

_LINKS_PER_TASK = 100_000


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions as ``node`` and ``neighbour``, keeping other columns."""
    src, dst, *other_cols = links.columns
    directed_edges = (
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in ((src, dst), (dst, src))
    )
    return links.select(inline(array(*directed_edges)), *other_cols)


def build_weighted_edges(links: DataFrame) -> DataFrame:
    """Materialise ``node``, ``neighbour`` and ``weight`` in both directions for repeated reads.

    Edges are sorted by node so that they can be aggregated map-side. The range partitioning also
    includes the neighbour, so a hub is still spread across tasks.
    """
    link_table = ScratchTable(links.toDF("a", "b", "weight"))
    n_partitions = link_table.n_rows // _LINKS_PER_TASK + 1
    edges = symmetrize_links(link_table.rows).repartitionByRange(
        n_partitions, "node", "neighbour"
    )
    return materialise(edges.sortWithinPartitions("node"))


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` of each non-root ``node``, given (node, parent) rows.

    Uses pointer jumping, so a chain of length n takes log n iterations.
    """
    pointers = ScratchTable(forest.toDF("node", "root"))
    while True:
        current = pointers.rows.select("node", "root")
        updated = current.join(
            current.toDF("root", "above"), "root", "left"
        ).selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        )
        previous = pointers
        pointers = ScratchTable(updated, n_moved=count_if("moved"))
        previous.discard()
        if not pointers.metrics["n_moved"]:
            return pointers.rows.drop("moved")


def replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are unchanged."""
    joined = df.join(roots.toDF(column, "replacement"), column, "left")
    return joined.withColumn(column, coalesce("replacement", column)).select(df.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration attaches nodes to their smallest neighbour and contracts each tree to one node.
    The node count at least halves every two iterations, and finished components drop out at once.
    """

    def canonicalise_links(pairs: DataFrame) -> ScratchTable:
        src, dst = pairs.columns
        ordered = pairs.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        return ScratchTable(ordered.filter("high != low").distinct())

    remaining = canonicalise_links(links)
    contractions = []
    while remaining.n_rows:
        roots = find_roots(remaining.rows.groupBy("high").agg(F.min("low")))
        contractions.append(roots)
        # Hubs are mostly in ``low``. Join it first, while their rows still differ and show as skew.
        contracted = replace_by_root(
            replace_by_root(remaining.rows, "low", roots), "high", roots
        )
        previous = remaining
        remaining = canonicalise_links(contracted)
        previous.discard()

    components = (
        contractions.pop() if contractions else remaining.rows.toDF("node", "root")
    )
    for contraction in reversed(contractions):
        components = materialise(
            replace_by_root(contraction, "root", components).union(components)
        )
    return components


def shortest_path_lengths(links: DataFrame) -> DataFrame:
    """Compute the hop count ``n_steps`` from each ``origin`` to every other reachable ``node``.

    Runs a breadth-first search from all nodes at once. In an undirected graph, a step can only
    revisit the last two frontiers, so older ones do not need to be checked.
    """
    edges = ScratchTable(symmetrize_links(links))
    frontiers = [edges.rows.toDF("origin", "node")]
    frontier_size = edges.n_rows
    while frontier_size:
        expanded = frontiers[-1].join(edges.rows, "node").filter("neighbour != origin")
        reached = expanded.selectExpr("origin", "neighbour AS node").distinct()
        recently_visited = union_all(frontiers[-2:])
        frontier = ScratchTable(
            reached.join(recently_visited, reached.columns, "left_anti")
        )
        frontiers.append(frontier.rows)
        frontier_size = frontier.n_rows
    return union_all(
        df.withColumn("n_steps", lit(depth))
        for depth, df in enumerate(frontiers, start=1)
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``n_neighbours`` and the weighted PageRank ``score`` of each ``node``.

    ``tolerance`` approximately bounds each score's relative error. Each node gets one unit of
    teleport mass, and visit rates are normalised at the end so that scores sum to 1. This accounts
    exactly for dangling nodes, from which the random walk always teleports.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    visit_rates = _solve_visit_rates(build_weighted_edges(links), damping, tolerance)
    joined = nodes.toDF("node").join(visit_rates, "node", "left")
    result = ScratchTable(
        joined.fillna({"n_neighbours": 0, "visits": 1.0}), total=F.sum("visits")
    )
    score = (col("visits") / lit(result.metrics["total"])).alias("score")
    return result.rows.select("node", "n_neighbours", score)


def _solve_visit_rates(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve for the random walk's visit rates using the conjugate gradient method.

    This takes at most half as many passes as power iteration. With W the weight matrix and D the
    diagonal of node strengths (weighted degrees), the visit rates are D x where
    (D - damping W) x = 1. The system is symmetric because the graph is undirected, and its largest
    residual bounds the relative error of every node's visit rate.
    """
    strength = col("strength")
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    degrees = edges.groupBy("node").agg(
        F.sum("weight").alias("strength"), count("*").alias("n_neighbours")
    )
    checkpoint = ScratchTable(degrees)
    initial_values = {"x": lit(0.0), "residual": lit(1.0), "direction": 1 / strength}
    state = checkpoint.rows.withColumns(initial_values)
    while True:
        inflows = (
            edges.join(state.selectExpr("node AS neighbour", "direction"), "neighbour")
            .groupBy("node")
            .agg(F.sum(col("weight") * direction).alias("inflow"))
        )
        matvec_expr = strength * direction - damping * col("inflow")
        previous = checkpoint
        checkpoint = ScratchTable(
            state.join(inflows, "node").withColumn("image", matvec_expr).drop("inflow"),
            error=F.max(F.abs(residual)),
            norm=F.sum(residual * residual / strength),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / strength),
            image_norm=F.sum(matvec * matvec / strength),
        )
        previous.discard()
        metrics = checkpoint.metrics
        if not checkpoint.n_rows or metrics["error"] <= tolerance:
            return checkpoint.rows.selectExpr(
                "node", "n_neighbours", "strength * x AS visits"
            )
        alpha = metrics["norm"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_norm"] - 2 * metrics["overlap"])
            / metrics["norm"]
        )
        updates = {
            "x": col("x") + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        next_direction = residual / strength + beta * direction
        state = checkpoint.rows.withColumns(updates).withColumn(
            "direction", next_direction
        )
