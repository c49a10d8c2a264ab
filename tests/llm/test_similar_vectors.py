import math

import numpy as np
import pytest

from jobmart.llm.grid_order import GridOrder
from jobmart.llm.similar_vectors import find_similar_vectors
from tests.compare import assert_same_rows
from tests.llm.corpora import component_roots, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_vector_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    roots = component_roots(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(edges.sum()), roots[n], roots[n] == n)
        for n, edges in enumerate(adjacency)
    ]


@pytest.mark.parametrize(
    ("n_dimensions", "threshold", "block_size"),
    [(64, 0.95, 700), (64, 0.95, 5000), (3, 0.999, 25)],
)
def test_similar_vectors_match_brute_force(spark, n_dimensions, threshold, block_size):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(400, n_dimensions))
    noisy_vectors = centres[rng.integers(400, size=1000)]
    noisy_vectors += rng.normal(size=noisy_vectors.shape) * math.sqrt(1 - threshold)
    dense_cluster = centres[0] + rng.normal(size=(300, n_dimensions)) / 1000
    vectors = rng.permutation(
        np.vstack([noisy_vectors, dense_cluster, *[noisy_vectors[:2]] * 300])
    )
    df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result_df = find_similar_vectors(
        df, threshold, block_values=block_size * n_dimensions
    )
    assert_same_rows(result_df, brute_force_vector_dedup(vectors, threshold))


def test_prunes_most_block_pairs_for_low_rank_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 3)) @ rng.normal(size=(3, 32))
    rows = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "id long, vector array<double>, n_copies long")
    order = GridOrder(df, 0.99, block_values=20 * 32)
    assert order.n_blocks == 200
    assert order.close_blocks().count() < 0.12 * math.comb(201, 2)


def test_block_count_is_based_on_parallelism_not_row_count(spark):
    df = spark.range(3000).selectExpr(
        "id", "array(sin(id), cos(id)) AS vector", "1L AS n_copies"
    )
    n_blocks = GridOrder(df, 0.95, block_values=1 << 22).n_blocks
    n_cores = spark.sparkContext.defaultParallelism
    assert math.comb(n_blocks - 1, 2) < n_cores <= math.comb(n_blocks + 1, 2)


def test_invalid_vectors_have_no_matches(spark):
    expected = [
        (1, None, 0, 1),
        (2, [], 0, 2),
        (3, [0.0, -0.0], 0, 3),
        (4, [0.0, -0.0], 0, 4),
        (5, [1.0, None], 0, 5),
        (6, [1.0, math.nan], 0, 6),
        (7, [1.0, -math.inf], 0, 7),
        (None, [1.0, 0.0], 0, None),
        (8, [1e-300, 0.0], 3, 8),
        (9, [1e300, 0.0], 3, 8),
        (10, [1.0, 0.0], 3, 8),
        (10, [1.0, 0.0], 3, 8),
        (11, [-1.0, 0.0], 0, 11),
        (12, [1.0] + [0.0] * 5000, 0, 12),
        # The cosine similarity of the next two vectors is exactly 19/20.
        (13, [1.0, 0.0, 0.0, 0.0, 0.0], 1, 13),
        (14, [19.0, 5.0, 3.0, 2.0, 1.0], 1, 13),
        (15, [18.999999, -5.0, -3.0, -2.0, -1.0], 0, 15),
    ]
    result_df = find_similar_vectors(
        table(spark, (row[:2] for row in expected), EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [(id_, degree, root, id_ == root) for id_, _, degree, root in expected],
    )
