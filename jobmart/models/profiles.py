"""Build job profiles by running k-means on the postings' L2-normalised skill vectors.

Spark's built-in k-means samples its initial centroids per partition, so its results depend on the
partitioning. This implementation assigns initial clusters by hashing each posting's skills, then
refines them with Lloyd's algorithm. Each iteration is one pass with per-partition aggregation.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, pmod, size, xxhash64

from jobmart.models.vectors import sum_rows, flatten_arrays
from jobmart.operators.baskets import baskets
from jobmart.operators.counting import count_rows
from jobmart.operators.vocabulary import Vocabulary
from jobmart.schema import POSTING_KEY, SKILL
from jobmart.sources.scratch import ScratchScope, materialise, resolve_output_folder
from jobmart.sources.star import SELECT_ALL, Selection
from jobmart.sources.warehouse import open_tables

log = logging.getLogger(__name__)

# Size limit for the broadcast centroids: enough for 20 clusters over three million distinct skills.
_MAX_COORDINATES = 1 << 26
# Coordinates are summed as integer multiples of this step, so sums are order-independent.
_QUANTISATION_STEP = 2**-20


def cluster_skill_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    tolerance: float = 0.01,
    selection: Selection = SELECT_ALL,
    profile_dir: str | None = None,
) -> DataFrame:
    """Assign a ``cluster``, from 0 to ``k - 1``, to each posting that has skills.

    Each skill is a separate dimension. Training stops when the relative increase in explained
    variance is at most ``tolerance``. Writes ``sizes`` and ``profiles`` (each cluster's mean weight
    per skill) under ``profile_dir``.
    """
    skills = open_tables(spark, data_dir).skills(selection)
    with ScratchScope() as scope:
        vocabulary = Vocabulary(skills)
        if vocabulary.size * k > _MAX_COORDINATES:
            raise ValueError(
                f"{k} centres over {vocabulary.size} skills cannot be broadcast"
            )
        postings = baskets(vocabulary.encode(skills), count("*").alias("n_skills"))
        initial_cluster = pmod(xxhash64("axes"), k).cast("int")
        vectors = postings.withColumnRenamed("skills", "axes")
        postings = materialise(vectors.withColumn("cluster", initial_cluster))
        centroids = _fit(
            postings.select("axes", "cluster"), vocabulary.size, k, tolerance
        )

        @arrow_udf("int")
        def assign_cluster(indices: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(centroids, *flatten_arrays(indices))
            )

        clustered = scope.result(postings.withColumn("cluster", assign_cluster("axes")))
        _write_profiles(
            clustered,
            vocabulary,
            resolve_output_folder(spark, profile_dir, "skill-profiles"),
        )
    return clustered.select(*POSTING_KEY, "n_skills", "cluster")


def _find_nearest_centroids(
    centroids: Broadcast, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    means, squared_norms = centroids.value
    dot_products = sum_rows(means, indices, lengths) / np.sqrt(lengths)[:, None]
    return np.argmin(squared_norms - 2 * dot_products, axis=1).astype(np.int32)


def _fit(postings: DataFrame, n_features: int, k: int, tolerance: float) -> Broadcast:
    centroids, explained = None, 0.0
    while True:
        totals = _compute_cluster_totals(postings, n_features, k, centroids)
        sums = totals[:-1] * _QUANTISATION_STEP
        sizes = totals[-1]
        means = sums / np.maximum(sizes, 1)
        squared_norms = (means**2).sum(axis=0)
        if centroids is not None:
            centroids.destroy()
        # Give empty clusters an infinite norm, so no posting is assigned to them.
        new_centroids = (
            means.astype(np.float32),
            np.where(sizes > 0, squared_norms, np.inf),
        )
        centroids = postings.sparkSession.sparkContext.broadcast(new_centroids)
        prev_explained = explained
        explained = squared_norms @ sizes - (sums.sum(axis=1) ** 2).sum() / max(
            sizes.sum(), 1
        )
        if explained <= prev_explained * (1 + tolerance):
            break
    log.info(
        "the clusters explain %.1f of the squares of %d postings",
        explained,
        sizes.sum(),
    )
    return centroids


def _compute_cluster_totals(
    postings: DataFrame, n_features: int, k: int, centroids: Broadcast | None
) -> np.ndarray:
    """Run one Lloyd iteration. Return a row of cluster sums per feature, then a row of sizes."""
    n_cells = (n_features + 1) * k

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, dtype=np.int64)
        for batch in batches:
            indices, lengths = flatten_arrays(batch["axes"])
            cluster = (
                _find_nearest_centroids(centroids, indices, lengths)
                if centroids
                else batch["cluster"].to_numpy()
            )
            coordinate = np.rint(lengths**-0.5 / _QUANTISATION_STEP).astype(np.int64)
            np.add.at(
                totals,
                indices * k + cluster.repeat(lengths),
                coordinate.repeat(lengths),
            )
            totals[-k:] += np.bincount(cluster, minlength=k)
        (cells,) = totals.nonzero()
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    partial_totals = postings.mapInArrow(aggregate_partition, "cell long, total long")
    merged_totals = (
        partial_totals.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(n_cells, dtype=np.int64)
    totals[merged_totals["cell"].to_numpy()] = merged_totals["total"].to_numpy()
    return totals.reshape(-1, k)


def _write_profiles(
    clustered: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> None:
    sizes = materialise(count_rows(clustered, "cluster"))
    coordinates = clustered.select(
        "cluster",
        F.pow(size("axes"), -0.5).alias("coordinate"),
        explode("axes").alias(SKILL),
    )
    sums = coordinates.groupBy("cluster", SKILL).agg(F.sum("coordinate").alias("total"))
    weight = (col("total") / col("n_postings")).alias("weight")
    profiles = sums.join(sizes, "cluster").select("cluster", SKILL, weight)
    sizes.write.parquet(f"{output_dir}/sizes")
    vocabulary.decode(profiles, SKILL).write.parquet(f"{output_dir}/profiles")
