"""Epsilon grid order join: find all vector pairs that meet a cosine similarity threshold.

For unit vectors, a cosine similarity of at least t equals a distance of at most
epsilon = sqrt(2 - 2t), and projecting onto the leading principal axes never increases a distance.
Vectors are sorted by their cell in a grid of width epsilon on those axes. Two intervals of that
sequence are joined by recursively joining their subintervals, pruning pairs whose bounding boxes
are more than epsilon apart. Spark runs the recursion down to task-sized blocks, and each task
continues it locally. The join is exact: no matching pair is missed.

Pruning effectiveness depends on the data. If the vectors span no more than epsilon in every
direction, all block pairs are compared and the cost is quadratic in the number of rows.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    mode,
    size,
    struct,
)

from jobmart.execution import repartition_for_parallelism
from jobmart.llm.batches import Batches, to_binary_array
from jobmart.llm.groups import find_component_roots
from jobmart.operators.vocabulary import add_row_index
from jobmart.sources.scratch import materialise

_N_AXES = 16
_MAX_PROJECTED_COORDINATES = 1024
_FAN_OUT = 16
_LEAF_SIZE = 256
# Tolerance for rounding error. It lets a few extra pairs reach the double-precision check.
_DISTANCE_TOLERANCE = 1e-3


class GridOrder:
    """Sorts rows of ``id``, ``vector`` and ``n_copies`` into numbered blocks in grid order.

    The input must be non-empty, and every vector must be finite and non-zero. Each block is
    replicated once per nearby block, so the block count is the minimum that gives every core a
    block pair and keeps each block within ``block_values`` vector elements.
    """

    def __init__(self, vectors: DataFrame, threshold: float, block_values: int):
        self._threshold = threshold
        self._epsilon = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE
        (modal_dimension,) = vectors.agg(
            mode(size("vector"), deterministic=True)
        ).first()
        axes = _compute_principal_axes(
            vectors, min(modal_dimension, _MAX_PROJECTED_COORDINATES)
        )
        self._coordinates = range(axes.shape[1] + 1)
        epsilon = self._epsilon

        @arrow_udf("point array<float>, cell binary")
        def assign_cells(column: pa.Array) -> pa.Array:
            return _assign_grid_cells(column, axes, epsilon)

        with_cells = vectors.withColumn("at", assign_cells("vector")).select(
            *vectors.columns, "at.*"
        )
        indexed = add_row_index(with_cells, size("vector"), "cell", "id")
        min_blocks = math.sqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
        max_block_size = max(block_values // modal_dimension, 1)
        block_size = min(
            math.ceil(indexed.n_rows / math.ceil(min_blocks)), max_block_size
        )
        self.n_blocks = math.ceil(indexed.n_rows / block_size)
        self._rows = indexed.rows.withColumn("block", expr(f"code DIV {block_size}"))
        self._axes = axes

    def close_blocks(self) -> DataFrame:
        """Return block pairs (``left`` <= ``right``) whose bounding boxes are within epsilon."""
        points = self._rows.selectExpr("block AS node", "point AS low", "point AS high")
        return self._close_intervals(materialise(self._enclose(points)), self.n_blocks)

    def links(self) -> DataFrame:
        """Return ``n_links`` and a component ``root`` for each matched ``id`` in each block pair.

        ``n_links`` counts matches, weighted by each neighbour's ``n_copies``. Ids connected within
        a block pair share a root, so a dense cluster yields one row per vector, not one per edge.
        """
        block_column = explode(array_distinct(array("left", "right"))).alias("block")
        block_pairs = materialise(
            self.close_blocks().select("left", "right", block_column)
        )
        replicated = self._rows.select(
            "block", "code", "id", "vector", "n_copies"
        ).join(block_pairs, "block")
        join_pair = partial(_join_blocks, self._axes, self._threshold, self._epsilon)
        grouped = repartition_for_parallelism(replicated, "left", "right").groupBy(
            "left", "right"
        )
        return grouped.applyInArrow(
            lambda pair: join_pair(pair), "id long, n_links long, root long"
        )

    def _enclose(self, boxes: DataFrame) -> DataFrame:
        bounds = (
            array(*(agg_fn(col(name)[axis]) for axis in self._coordinates)).alias(name)
            for name, agg_fn in (("low", F.min), ("high", F.max))
        )
        return boxes.groupBy("node").agg(*bounds)

    def _close_intervals(self, boxes: DataFrame, n_intervals: int) -> DataFrame:
        if n_intervals == 1:
            return boxes.selectExpr("node AS left", "node AS right")
        parent = expr(f"node DIV {_FAN_OUT}")
        parent_boxes = self._enclose(boxes.withColumn("node", parent))
        pairs = self._close_intervals(parent_boxes, math.ceil(n_intervals / _FAN_OUT))
        for side in ("left", "right"):
            pairs = pairs.join(
                boxes.select(parent, struct("*")).toDF(side, f"{side}_part"), side
            )
        gaps = (
            expr(
                f"greatest(0, left_part.low[{axis}] - right_part.high[{axis}],"
                f" right_part.low[{axis}] - left_part.high[{axis}])"
            )
            for axis in self._coordinates
        )
        close_pairs = pairs.filter(sum(gap * gap for gap in gaps) <= self._epsilon**2)
        child_pairs = close_pairs.select("left_part.node", "right_part.node").toDF(
            "left", "right"
        )
        return child_pairs.filter(col("left") <= col("right"))


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, matrix and norms for each distinct vector dimension.

    Rows are scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        group = vectors if len(rows) == len(vectors) else vectors.take(rows)
        matrix = pc.list_flatten(group).to_numpy().astype(float).reshape(-1, dimension)
        max_abs = np.maximum(matrix.max(axis=1), -matrix.min(axis=1))
        np.ldexp(matrix, -np.frexp(max_abs)[1][:, None], out=matrix)
        yield rows, matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]].astype(
        unit_vectors.dtype
    )


def _compute_principal_axes(vectors: DataFrame, n_coordinates: int) -> np.ndarray:
    """Run PCA on the unit vectors' first ``n_coordinates`` and return the top axes as columns."""

    def sum_moments(batches: Batches) -> Batches:
        moments = np.zeros((n_coordinates + 1, n_coordinates + 1))
        for batch in batches:
            for _, matrix, norms in _group_by_dimension(batch["vector"]):
                augmented = np.hstack((norms, matrix[:, :n_coordinates])) / norms
                moments[: augmented.shape[1], : augmented.shape[1]] += (
                    augmented.T @ augmented
                )
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.take(flat_indices)}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").sum("moment").toArrow()
    moments = np.zeros((n_coordinates + 1, n_coordinates + 1))
    moments.put(totals[0].to_numpy(), totals[1].to_numpy())
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / moments[0, 0]
    return np.linalg.eigh(scatter, UPLO="L").eigenvectors[:, ::-1][:, :_N_AXES].copy()


def _assign_grid_cells(vectors: pa.Array, axes: np.ndarray, epsilon: float) -> pa.Array:
    """Return each vector's projected ``point`` and its ``cell`` as a binary grid-order sort key."""
    points = np.zeros((len(vectors), axes.shape[1] + 1), np.float32)
    for rows, matrix, norms in _group_by_dimension(vectors):
        points[rows, :-1] = _project(matrix / norms, axes)
        # An extra coordinate keeps vectors of different dimensions more than epsilon apart.
        points[rows, -1] = 3 * matrix.shape[1]
    cells = (np.floor(points[:, :-1] / epsilon) + 2**15).astype(">u2")
    keys = to_binary_array(
        cells.ravel(), np.arange(len(cells) + 1) * axes.shape[1]
    ).cast(pa.binary())
    lists = pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1])
    return pa.StructArray.from_arrays(
        [lists.cast(pa.list_(pa.float32())), keys], ["point", "cell"]
    )


def _find_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two equal or disjoint intervals and yield the leaf pairs that may contain a match."""

    @cache
    def get_bounds(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def split(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval[:middle], interval[middle:]]
            if len(interval) > _LEAF_SIZE
            else [interval]
        )

    stack = [(left, right)] if left and right else []
    while stack:
        left, right = stack.pop()
        (left_low, left_high), (right_low, right_high) = get_bounds(left), get_bounds(
            right
        )
        gaps = np.maximum(left_low - right_high, right_low - left_high).clip(min=0)
        if gaps @ gaps > epsilon**2:
            continue
        if max(len(left), len(right)) <= _LEAF_SIZE:
            yield slice(left.start, left.stop), slice(right.start, right.stop)
        else:
            stack += [
                (a, b) for a in split(left) for b in split(right) if a.start <= b.start
            ]


def _join_blocks(
    axes: np.ndarray, threshold: float, epsilon: float, pair: pa.Table
) -> pa.Table:
    pair = pair.sort_by("code")
    ids, n_copies, blocks = (
        pair[name].to_numpy() for name in ("id", "n_copies", "block")
    )
    n_links = np.zeros(len(pair), np.int64)
    roots = np.arange(len(pair))
    for rows, matrix, norms in _group_by_dimension(pair["vector"]):
        unit_vectors = np.divide(matrix, norms, out=np.empty(matrix.shape, np.float32))
        block_ids = (pair[side][0].as_py() for side in ("left", "right"))
        intervals = (
            range(*np.searchsorted(blocks[rows], (block_id, block_id + 1)))
            for block_id in block_ids
        )
        for left, right in _find_candidate_leaf_pairs(
            _project(unit_vectors, axes), *intervals, epsilon
        ):
            is_candidate = (
                unit_vectors[left] @ unit_vectors[right].T
                >= threshold - _DISTANCE_TOLERANCE
            )
            is_candidate = np.triu(is_candidate, 1) if left == right else is_candidate
            if not is_candidate.any():
                continue
            a = np.flatnonzero(is_candidate.any(axis=1)) + left.start
            b = np.flatnonzero(is_candidate.any(axis=0)) + right.start
            cosines = matrix[a] @ matrix[b].T / (norms[a] * norms[b].T)
            is_match = (cosines >= threshold) & (a[:, None] < b)
            a, b = rows[a], rows[b]
            n_links[a] += is_match @ n_copies[b]
            n_links[b] += n_copies[a] @ is_match
            a_idx, b_idx = np.nonzero(is_match & (roots[a, None] != roots[b]))
            if len(a_idx):
                roots = find_component_roots(
                    len(pair), roots[a[a_idx]], roots[b[b_idx]]
                )[roots]
    return pa.table({"id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )
