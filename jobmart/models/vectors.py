"""Vectorised NumPy operations on Arrow batches of skill arrays, for use on executors."""

import numpy as np
import pyarrow as pa


def flatten_arrays(arrays: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all arrays and the length of each array."""
    return (
        arrays.flatten().to_numpy().astype(np.int64),
        arrays.value_lengths().to_numpy(),
    )


def sum_rows(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each array in the flattened ``indices``.

    This is a sparse-dense matrix product whose memory use is proportional to the result size.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]), dtype=matrix.dtype)
    offsets = np.cumsum(lengths) - lengths
    for position in range(lengths.max(initial=0)):
        (active_rows,) = np.nonzero(lengths > position)
        sums[active_rows] += matrix[indices[offsets[active_rows] + position]]
    return sums


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores. Mutates ``scores``.

    Ties go to the lowest index. Rows with fewer than ``k`` scores are padded with ``-inf``.
    """
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(row_indices), k), dtype=np.int64)
    top_scores = np.empty((len(row_indices), k), dtype=scores.dtype)
    for rank in range(k):
        top_indices[:, rank] = max_indices = scores.argmax(axis=1)
        top_scores[:, rank] = scores[row_indices, max_indices]
        scores[row_indices, max_indices] = -np.inf
    return top_indices, top_scores
