"""Pack documents into training sequences using first-fit decreasing.

``tokenise_and_chunk`` splits documents into token chunks, ``pack_chunks`` assigns each a sequence
and offset, and ``build_sequences`` concatenates them. Chunks are hashed into groups of a few
thousand that are packed independently, so every sequence samples from the whole corpus and task
size is independent of corpus size.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from jobmart.execution import get_target_parallelism
from jobmart.llm.batches import (
    Batches,
    to_binary_array,
    slice_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from jobmart.llm.frames import (
    wrap_rows_in_struct,
    broadcast_with_code,
    select_id_and_text,
)
from jobmart.llm.tokens import TOKEN_DTYPE, TextEncoder

SEQUENCE_LENGTH = 1024

_CHUNK_SCHEMA = "doc_id long, occurrence long, start long, length long, doc_tokens long, token_ids binary"
_SEQUENCE_BITS = 32
_BYTES_PER_TOKEN = 4


class CapacityTree:
    """A tournament tree in which each node stores the maximum free capacity of its bins."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and item offset."""
        free, node = self._free, 1
        if size > free[node]:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise full texts, append ``eos_id``, and split only those exceeding ``sequence_length``.

    Returns one row per chunk with ``doc_id``, ``occurrence``, ``start`` (token offset within the
    document), ``length``, ``doc_tokens`` and ``token_ids`` (little-endian uint32 values).

    A null or empty text yields only ``eos_id``. Each row is a separate document, even with a null
    or duplicate id; ``occurrence`` numbers the rows of an id within a partition, which spreads
    copies of an upsampled document across groups. Other columns are ignored, and empty input
    produces no chunks.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = broadcast_with_code(documents.sparkSession, TextEncoder(tokenizer_path))

    def chunk_batches(batches: Batches) -> Batches:
        id_counts = Counter()
        for batch in slice_batches(batches):
            occurrences = np.empty(len(batch), np.int64)
            for row, doc_id in enumerate(batch["id"].to_pylist()):
                occurrences[row] = id_counts[doc_id]
                id_counts[doc_id] += 1
            ids, offsets = encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            chunk_offsets = sizes_to_offsets(-(-doc_tokens // sequence_length))
            row_indices = offsets_to_row_indices(chunk_offsets)
            starts = (
                np.arange(len(row_indices)) - chunk_offsets[row_indices]
            ) * sequence_length
            lengths = np.minimum(doc_tokens[row_indices] - starts, sequence_length)
            token_ids = to_binary_array(
                np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["id"].take(row_indices),
                    "occurrence": occurrences[row_indices],
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )

    return select_id_and_text(documents, id_column, text_column).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def estimate_group_count(
    documents: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_size: int = 2048,
    text_column: str = "text",
) -> int:
    """Estimate the number of groups needed for ``group_size`` chunks each, without tokenising."""
    n_rows, n_bytes = documents.agg(
        count("*"), F.sum(octet_length(text_column))
    ).first()
    return (
        n_rows + (n_bytes or 0) // (_BYTES_PER_TOKEN * sequence_length)
    ) // group_size + 1


def pack_chunks(
    chunks: DataFrame,
    n_groups: int,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks from :func:`tokenise_and_chunk` in one shuffle.

    Only ``doc_id``, ``occurrence``, ``start`` and ``length`` are read. Other columns are passed
    through, so drop ``token_ids`` first if you only need the layout. Get ``n_groups`` from
    :func:`estimate_group_count`. Ties in length are broken by a hash seeded with ``seed``. Chunks
    in a sequence are contiguous from offset 0; sequence ids are unique but not consecutive.
    """
    chunk_hash = xxhash64(lit(seed), "doc_id", "occurrence", "start")
    group_id = pmod(chunk_hash, lit(n_groups)).cast("int")
    unassigned = chunks.drop("sequence_id", "offset")
    keyed_chunks = wrap_rows_in_struct(
        unassigned, group=group_id, size=col("length"), draw=chunk_hash
    )

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("draw", "ascending")])
        bins = CapacityTree(len(group), sequence_length)
        sequence_ids, offsets = np.array(
            [bins.place(size) for size in group["size"].to_pylist()]
        ).T
        sequence_ids += group["group"][0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([keyed_chunks.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    groups = keyed_chunks.repartitionById(
        get_target_parallelism(chunks.sparkSession), "group"
    ).groupBy("group")
    packed_chunks = groups.applyInArrow(first_fit_decreasing, schema)
    return packed_chunks.select("row.*", "sequence_id", "offset")


def build_sequences(
    packed_chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``token_ids`` and ``pieces``.

    ``token_ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two, since
    those sequences can be batched with others of the same length without padding.
    """
    chunk_struct = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, (padded_length * TOKEN_DTYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
