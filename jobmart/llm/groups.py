"""Group duplicate rows by fingerprint and by connected component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from jobmart.execution import get_target_parallelism
from jobmart.llm.batches import Batches
from jobmart.operators.graphs import connected_components
from jobmart.sources.scratch import ScratchScope, materialise

MAX_EDGES_PER_TASK = 2_000_000


class DuplicateGroups:
    """Groups rows by ``fingerprint`` and selects one representative per group.

    This makes the cost of a similarity search independent of the number of duplicates. Groups are
    salted with a hash of ``id`` so that large groups do not skew joins or windows.
    """

    def __init__(self, df: DataFrame):
        self._key = ["fingerprint", "part"]
        n_salts = lit(get_target_parallelism(df.sparkSession))
        self._rows = df.withColumn("part", pmod(xxhash64("id"), n_salts))
        partial_aggregates = self._rows.groupBy(self._key).agg(
            F.min("id").alias("least"), count("*").alias("n_rows")
        )
        group_window = Window.partitionBy("fingerprint")
        self._parts = materialise(
            partial_aggregates.select(
                *self._key,
                F.min("least").over(group_window).alias("representative"),
                F.sum("n_rows").over(group_window).alias("n_copies"),
            )
        )

    def representatives(self) -> DataFrame:
        """Return the row with the smallest ``id`` per group, with group size as ``n_copies``."""
        representative_rows = self._rows.join(self._parts, self._key).filter(
            "id = representative"
        )
        return representative_rows.dropDuplicates([*self._key, "id"]).drop(
            *self._key, "representative"
        )

    def members(self, results: DataFrame) -> DataFrame:
        """Return every row with its ``representative``, ``n_copies`` and joined ``results``.

        ``results`` is keyed by the representative's ``id``.
        """
        group_results = results.withColumnRenamed("id", "representative")
        return self._rows.join(
            self._parts.join(group_results, "representative", "left"), self._key
        )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0, 1, ... to the smallest node in their connected component, in memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def components(
    edges: DataFrame, n_edges: int, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-root ``id`` with ``component``, the smallest id in its connected component.

    ``edges`` has ``n_edges`` rows with columns ``low`` and ``high``. Each task contracts a bounded
    partition of the edges into star graphs, which are then merged across tasks with joins.
    """

    def contract_to_stars(batches: Batches) -> Batches:
        if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
            ids, nodes = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            roots = ids[find_component_roots(len(ids), nodes[::2], nodes[1::2])]
            yield pa.record_batch(
                {"id": ids[ids != roots], "component": roots[ids != roots]}
            )

    n_tasks = n_edges // edges_per_task + 1
    endpoints = edges.select("low", "high")
    partitioned = (
        endpoints.repartitionByRange(n_tasks, "low", "high")
        if n_tasks > 1
        else endpoints.coalesce(1)
    )
    stars = partitioned.mapInArrow(contract_to_stars, "id long, component long")
    with ScratchScope() as scope:
        merged = connected_components(stars) if n_tasks > 1 else stars
        return scope.result(merged.toDF("id", "component"))
