"""An LSH forest over MinHash signatures, stored as sorted rows instead of pointer-based trees.

Each tree reads the signature from a different offset. The first four MinHash values, in full,
determine a document's *region* (its LSH bucket). The low two bits of each remaining value are the
labels that form its *path* within the region. Sorting by region and path lists the tree's leaves
from left to right, so documents with the longest common prefix are adjacent.

Two sets with a Jaccard similarity of 0.8 share a region in 13 of the 32 trees on average. The
probability that they share none is 5e-8.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from jobmart.execution import repartition_for_parallelism
from jobmart.llm.batches import Batches, get_byte_buffers, slice_batches
from jobmart.llm.shingles import iter_shingle_arrays
from jobmart.sources.scratch import materialise

N_TREES = 32

_REGION_DEPTH = 4
_N_MINHASHES = N_TREES * _REGION_DEPTH
_LEAF_SIZE = 3
_SHINGLE_BATCH_SIZE = 1024
_SHIFTS = (6, 4, 2, 0)
# Lookup table indexed by the XOR of two path bytes: which of the four labels match, in path order.
_EQUAL_LABELS = (np.arange(256)[:, None] >> _SHIFTS) & 3 == 0
_N_EQUAL = _EQUAL_LABELS.sum(axis=1).astype(np.uint8)
_N_LEADING_EQUAL = _EQUAL_LABELS.cumprod(axis=1).sum(axis=1)


def compute_signatures(texts: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Compute the shingle set's ``size``, ``fingerprint``, ``regions`` and ``labels`` per id."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=_N_MINHASHES, dtype=np.uint32
        )
        | 1
    )

    def minhash_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            minhashes = np.full(
                (len(batch), _N_MINHASHES), np.iinfo(np.uint32).max, np.uint32
            )
            sizes, fingerprints = [], []
            for signature, shingles in zip(
                minhashes, iter_shingle_arrays(batch["text"], shingle_words)
            ):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    chunk = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
                        np.uint32
                    )
                    np.minimum(
                        signature,
                        np.multiply.outer(multipliers, chunk).min(axis=1),
                        out=signature,
                    )
                sizes.append(len(shingles))
                fingerprints.append(xxhash.xxh3_128_digest(shingles))
            by_tree = minhashes.reshape(len(batch), N_TREES, _REGION_DEPTH)
            packed = by_tree.view(np.int64)
            regions = packed[..., 0] * 0x2545F4914F6CDD1D + packed[..., 1]
            labels = ((by_tree & 3) << _SHIFTS).sum(axis=2).astype(np.uint8)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sizes,
                    "fingerprint": fingerprints,
                    "regions": list(regions),
                    "labels": [row.tobytes() for row in labels],
                }
            )

    schema = (
        "id long, size long, fingerprint binary, regions array<long>, labels binary"
    )
    return texts.mapInArrow(minhash_partition, schema)


def search(
    signatures: DataFrame, threshold: float, region_size: int, slice_size: int
) -> DataFrame:
    """Return candidate pairs (``low``, ``high``) with ``n_trees``, the trees that found each.

    Search depth adapts to each region. A region with up to ``region_size`` documents is a single
    leaf. A larger one is *oversized* and is split until at most three documents share a prefix.
    Each document is paired with the rest of its leaf, its longest-prefix neighbour and the minimum
    id in its region. Pairs whose sizes or labels rule out reaching ``threshold`` are pruned.

    Rows where ``low`` equals ``high`` count the trees in which that document's region is oversized.
    Regions larger than ``slice_size`` are salted to spread them across tasks.
    """
    entries = signatures.select(
        "id", "size", "labels", posexplode("regions").alias("tree", "region")
    )
    hot_counts = entries.groupBy("region").count().filter(col("count") > slice_size)
    hot_regions = materialise(
        hot_counts.select("region", ceil(col("count") / slice_size).alias("n_slices"))
    )
    salt = pmod(xxhash64("region", "id"), "n_slices")
    salted = entries.join(hot_regions, "region", "left").select(
        xxhash64("tree", "region", salt).alias("region"),
        substring(concat("labels", "labels"), col("tree") + 2, N_TREES).alias("path"),
        col("n_slices").isNotNull().alias("is_hot"),
        "id",
        "size",
    )

    def generate_candidates(batches: Batches) -> Batches:
        for batch in _rebatch_by_region(batches):
            yield _generate_candidate_pairs(batch, threshold, region_size)

    sorted_entries = repartition_for_parallelism(salted, "region").sortWithinPartitions(
        "region", "path", "id"
    )
    candidates = sorted_entries.mapInArrow(generate_candidates, "low long, high long")
    return candidates.groupBy("low", "high").agg(count("*").alias("n_trees"))


def _rebatch_by_region(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no region spans multiple batches."""
    buffer = []
    for batch in batches:
        regions = batch["region"].to_numpy()
        if last_region_start := np.searchsorted(regions, regions[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_region_start)])
            buffer = []
        buffer.append(batch.slice(last_region_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _generate_candidate_pairs(
    batch: pa.RecordBatch, threshold: float, region_size: int
) -> pa.RecordBatch:
    regions, ids, sizes = (batch[name].to_numpy() for name in ("region", "id", "size"))
    paths = get_byte_buffers(batch["path"])[0].reshape(len(batch), N_TREES)
    # lcp[i]: longest common prefix of rows i - 1 and i, in labels; -1 at region boundaries.
    lcp = np.full(len(batch) + 1, -1)
    interior = np.flatnonzero(regions[1:] == regions[:-1]) + 1
    lcp[interior] = _common_prefix_lengths(paths[interior] ^ paths[interior - 1])
    is_oversized = _compute_overflow_depth(lcp, region_size) >= 0
    overflow_depth = np.where(
        is_oversized, _compute_overflow_depth(lcp, _LEAF_SIZE), -1
    )

    pairs = [
        *_pair_within_leaves(lcp, overflow_depth),
        _pair_with_nearest_neighbour(lcp),
        _pair_with_min_id(lcp, ids),
    ]
    left, right = np.concatenate(pairs, axis=1)
    pair_keys = np.minimum(left, right) * len(batch) + np.maximum(left, right)
    left, right = np.divmod(np.unique(pair_keys[left != right]), len(batch))

    # Labels of different MinHash values collide 25% of the time. Allow five standard deviations.
    match_rate = threshold + (1 - threshold) / 4
    min_matches = _N_MINHASHES * match_rate - 5 * np.sqrt(
        _N_MINHASHES * match_rate * (1 - match_rate)
    )
    n_matches = _N_EQUAL[paths[left] ^ paths[right]].sum(axis=1)
    smaller, larger = np.sort((sizes[left], sizes[right]), axis=0)
    is_candidate = (n_matches >= min_matches) & (
        smaller >= np.floor(threshold * larger)
    )
    oversized_ids = ids[is_oversized | batch["is_hot"].to_numpy(zero_copy_only=False)]
    low, high = np.sort((ids[left[is_candidate]], ids[right[is_candidate]]), axis=0)
    return pa.record_batch(
        {"low": np.append(low, oversized_ids), "high": np.append(high, oversized_ids)}
    )


def _common_prefix_lengths(path_xors: np.ndarray) -> np.ndarray:
    first_diff = (path_xors != 0).argmax(axis=1)
    diff_bytes = path_xors[np.arange(len(path_xors)), first_diff]
    return np.where(
        diff_bytes,
        first_diff * len(_SHIFTS) + _N_LEADING_EQUAL[diff_bytes],
        _N_MINHASHES,
    )


def _compute_overflow_depth(lcp: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the length of each row's longest prefix shared by over ``leaf_size`` rows, or -1."""
    padded = np.pad(lcp, leaf_size - 1, constant_values=-1)
    window_lcp = sliding_window_view(padded, leaf_size).min(axis=1)
    return sliding_window_view(window_lcp, leaf_size + 1).max(axis=1)


def _pair_within_leaves(
    lcp: np.ndarray, overflow_depth: np.ndarray
) -> Iterator[np.ndarray]:
    continues_leaf = np.append(lcp[:-1] > overflow_depth, False)
    left = right = np.arange(len(overflow_depth))
    while len(left):
        same_leaf = continues_leaf[right + 1]
        left = left[same_leaf]
        right = right[same_leaf] + 1
        yield np.stack((left, right))


def _pair_with_nearest_neighbour(lcp: np.ndarray) -> np.ndarray:
    rows = np.flatnonzero(np.maximum(lcp[:-1], lcp[1:]) >= 0)
    return np.stack((rows, np.where(lcp[rows] >= lcp[rows + 1], rows - 1, rows + 1)))


def _pair_with_min_id(lcp: np.ndarray, ids: np.ndarray) -> np.ndarray:
    is_region_start = lcp[:-1] < 0
    region_indices = np.cumsum(is_region_start) - 1
    min_id_rows = np.lexsort((ids, region_indices))[is_region_start]
    return np.stack((np.arange(len(ids)), min_id_rows[region_indices]))
