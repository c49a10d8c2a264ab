"""Build and compare sets of word shingles, each stored as a 64-bit hash."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from jobmart.llm.batches import Batches, slice_batches, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_arrays(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``n_words`` words yields one shingle; a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    for start, stop in pairwise(offsets.tolist()):
        width = max(min(n_words, stop - start), 1)
        shingles = hashes[start : stop - width + 1]
        for shift in range(1, width):
            next_hashes = hashes[start + shift : stop - width + 1 + shift]
            shingles = (
                shingles ^ (shingles >> np.uint64(29))
            ) * _HASH_MULTIPLIER + next_hashes
        shingles = np.sort(shingles.view(np.int64))
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def build_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each row's ``id`` and a sorted ``shingles`` array computed from its ``text``."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = pa.array(
                list(iter_shingle_arrays(batch["text"], n_words)), pa.list_(pa.int64())
            )
            yield pa.record_batch({"id": batch["id"], "shingles": shingle_sets})

    return texts.mapInArrow(shingle_batches, "id long, shingles array<long>")


def filter_pairs_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``low``, ``high``) pairs whose exact Jaccard similarity meets ``threshold``."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            is_similar = np.zeros(len(batch), bool)
            for row, (low_set, high_set) in enumerate(
                zip(batch["low_set"], batch["high_set"])
            ):
                merged = np.concatenate(
                    (low_set.values.to_numpy(), high_set.values.to_numpy())
                )
                merged.sort(kind="stable")
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                union_size = len(merged) - intersection_size
                is_similar[row] = (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                )
            yield batch.select(["low", "high"]).filter(is_similar)

    # Hot keys are on the low side. Join it last, when its rows are large enough for skew detection.
    for side in ("high", "low"):
        pairs = pairs.join(
            shingle_sets.select("id", "shingles").toDF(side, f"{side}_set"), side
        )
    return pairs.mapInArrow(verify_pairs, "low long, high long")
