"""Vectorised operations on Arrow batches of text that avoid per-word Python loops.

A ragged array is represented by its values and ``offsets``: row i is
``values[offsets[i]:offsets[i+1]]``.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def iter_chunk_bounds(texts: pa.Array, max_bytes: int) -> Iterable[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of consecutive chunks of about ``max_bytes``.

    Only the last text in a chunk can push it over the limit.
    """
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1))
    return pairwise([*boundaries.tolist(), len(texts)])


def slice_batches(batches: Batches) -> Batches:
    """Slice batches to a few megabytes of ``text`` to bound memory use during tokenisation."""
    for batch in batches:
        for start, stop in iter_chunk_bounds(batch["text"], BATCH_BYTES):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a ragged byte array, without copying the data."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def normalise_ascii(texts: pa.Array, separators: str) -> pa.Array:
    """Lower-case A-Z and replace ASCII ``separators`` with spaces. Nulls become empty strings."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase.ljust(len(from_chars))
    data, offsets = get_byte_buffers(texts.fill_null(""))
    translated = data.tobytes().translate(
        bytes.maketrans(from_chars.encode(), to_chars.encode())
    )
    return to_binary_array(np.frombuffer(translated, np.uint8), offsets).view(
        pa.large_string()
    )


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings into a ragged array, dropping empty strings."""
    values = lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    non_empty = pc.binary_length(values).to_numpy() > 0
    if non_empty.all():
        return values, offsets
    return values.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the words as a ragged array."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


class WordCache:
    """Caches a computed value per distinct word, since most words in a corpus are repeats.

    ``compute`` maps an array of words to an array of values. When full, the cache evicts the most
    recently added words, which tend to be the rarest; eviction affects speed but not results. When
    broadcast, one cache is shared by all tasks on a Python worker.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 56 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct words and each input word's index into them."""
        encoded = words.dictionary_encode()
        positions, values = [], []
        is_new = np.ones(len(encoded.dictionary), bool)
        if self._known:
            cached = pa.Table.from_batches(self._known)
            hit_indices = pc.index_in(cached["word"], encoded.dictionary)
            positions.append(hit_indices.drop_null().to_numpy())
            values += cached["value"].filter(hit_indices.is_valid()).chunks
            is_new[positions[0]] = False
        new_words = encoded.dictionary.filter(is_new)
        positions.append(np.flatnonzero(is_new))
        values.append(self._compute(new_words))
        self._remember(pa.record_batch({"word": new_words, "value": values[-1]}))
        value_index = np.empty(len(is_new), np.int32)
        value_index[np.concatenate(positions)] = np.arange(len(is_new))
        return pa.concat_arrays(values), value_index[encoded.indices.to_numpy()]

    def _remember(self, entries: pa.RecordBatch) -> None:
        if (
            entries.nbytes + sum(batch.nbytes for batch in self._known)
            > self._max_bytes
        ):
            del self._known[len(self._known) // 4 :]
        if len(entries):
            self._known.append(entries)
