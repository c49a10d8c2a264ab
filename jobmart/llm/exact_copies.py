"""Exact deduplication, using Patricia tries to find each text's owner (the id to keep).

Each task first deduplicates its own rows in a trie and emits every distinct text once, under a
local *representative* (``is_delegate``). Representatives are then shuffled by length and content
hash and merged in a second trie. The remaining rows are shuffled without their text and joined to
their representative's result. This limits skew: even a text that makes up a third of the corpus
adds only one row per input task to its partition.
"""

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.batches import BATCH_BYTES, Batches, slice_batches
from jobmart.llm.frames import (
    wrap_rows_in_struct,
    prepare_for_python_udf,
    select_id_and_text,
)
from jobmart.llm.patricia import OwnerTrie, Terminal
from jobmart.sources.scratch import materialise, get_shared_folder
from jobmart.sources.storage import ManagedLocation

MAX_TRIE_BYTES = 256 << 20

_DEDUP_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "is_delegate": pa.bool_(),
        "owner": pa.int64(),
        "n_rows": pa.int64(),
        "text": pa.binary(),
    }
)
_DIGEST_BYTES = hashlib.sha256().digest_size


def find_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    trie_bytes: int = MAX_TRIE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, regardless of length. ``keep`` selects whether the
    ``"smallest"`` or ``"largest"`` id in each duplicate group is kept. A trie that exceeds
    ``trie_bytes`` spills its subtrees to the shared folder.

    Null text is treated as empty. Repeated rows are all returned and counted in ``group_size``.
    A null id is kept only if its group has no non-null id. Other columns are ignored, and empty
    input produces empty output.
    """
    sort_key = _get_id_sort_key(keep)
    texts = select_id_and_text(documents, id_column, text_column).select(
        sort_key("id").alias("id"), col("text").cast("binary")
    )
    return _with_owner_ids(texts, trie_bytes).select(
        sort_key("id").alias(id_column),
        sort_key("owner").alias("keep_id"),
        col("n_rows").alias("group_size"),
        col("id").eqNullSafe(col("owner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    trie_bytes: int = MAX_TRIE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row per distinct text, as selected by :func:`find_exact_duplicates`.

    If several rows share that text and id, only one is kept. The tries carry the owner's full row
    along with its text, so this needs one shuffle and no join.
    """
    text = col(text_column)
    rows = wrap_rows_in_struct(
        prepare_for_python_udf(documents),
        id=_get_id_sort_key(keep)(id_column).cast("long"),
        text=coalesce(text, lit("")).cast("binary"),
    )
    # Avoid storing the text twice: the struct only records whether it was null.
    has_text = col("row")[text_column].isNotNull()
    rows = rows.withColumn("row", col("row").withField(text_column, when(has_text, "")))
    deduplicate = partial(
        _deduplicate_partition, _make_trie_factory(documents.sparkSession, trie_bytes)
    )
    representatives = rows.mapInArrow(deduplicate, rows.schema)
    by_content = representatives.repartition(length("text"), xxhash64("text"))
    restored = col("row").withField(
        text_column, when(has_text, col("text").cast("string"))
    )
    return (
        by_content.mapInArrow(deduplicate, rows.schema)
        .select(restored.alias("row"))
        .select("row.*")
    )


def _get_id_sort_key(keep: str) -> Callable[[str], Column]:
    """Return an id transform that sorts the id to keep first, since tries keep the smallest.

    Bitwise NOT reverses the order and cannot overflow.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return col if keep == "smallest" else bitwise_not


def _make_trie_factory(spark: SparkSession, trie_bytes: int) -> Callable[[], OwnerTrie]:
    spill_folder = ManagedLocation(get_shared_folder(spark), "spill-")
    spill_folder.make_folder()
    spill_folder.remove_at_exit()
    return partial(OwnerTrie, trie_bytes, str(spill_folder))


def _key(text: bytes) -> bytes:
    """Prefix the full text with its digest to keep the trie shallow and balanced."""
    return hashlib.sha256(text).digest() + text


def _deduplicate_partition(
    new_trie: Callable[[], OwnerTrie], batches: Batches
) -> Batches:
    trie, schema = new_trie(), None
    for batch in slice_batches(batches):
        schema = batch.schema
        for row, row_id, text in zip(*batch.to_pydict().values()):
            trie.insert(_key(text), Terminal(row_id, 1, [], pickle.dumps(row)))
    owner_rows = (
        (pickle.loads(terminal.payload), terminal.owner, key[_DIGEST_BYTES:])
        for key, terminal in trie.drain()
    )
    yield from _rows_to_batches(owner_rows, schema)


def _with_owner_ids(texts: DataFrame, trie_bytes: int) -> DataFrame:
    """Return each row's ``id`` and ``digest`` with its group's ``owner`` and ``n_rows``."""
    new_trie = _make_trie_factory(texts.sparkSession, trie_bytes)
    schema = from_arrow_schema(_DEDUP_SCHEMA)
    content_hash = xxhash64(length("text"), "digest")
    partition_key = when(col("is_delegate"), content_hash).otherwise(
        xxhash64("id", "digest")
    )
    merged = materialise(
        texts.mapInArrow(
            lambda batches: _rows_to_batches(
                _select_local_representatives(batches, new_trie)
            ),
            schema,
        )
        .repartition(partition_key)
        .mapInArrow(lambda batches: _merge_representatives(batches, new_trie), schema)
        .drop("text")
    )
    representatives = merged.where("is_delegate").select(
        "id", "digest", "owner", "n_rows"
    )
    owner_lookup = (
        representatives.where("n_rows > 1")
        .distinct()
        .toDF("via", "of", "owner", "n_rows")
    )
    duplicates = merged.where("NOT is_delegate").selectExpr(
        "id", "digest", "owner AS delegate"
    )
    resolved_duplicates = duplicates.join(
        owner_lookup, expr("delegate <=> via AND digest = of")
    )
    return representatives.union(resolved_duplicates.select(representatives.columns))


def _select_local_representatives(
    batches: Batches, new_trie: Callable[[], OwnerTrie]
) -> Iterator[tuple]:
    trie = new_trie()
    for batch in slice_batches(batches):
        for row_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            trie.insert(_key(text), Terminal(row_id, 1, [row_id]))
    for key, terminal in trie.drain():
        digest = key[:_DIGEST_BYTES]
        text = key[_DIGEST_BYTES:]
        yield terminal.owner, digest, True, terminal.owner, terminal.n_rows, text
        terminal.members.remove(terminal.owner)
        for member in terminal.members:
            yield member, digest, False, terminal.owner, None, None


def _merge_representatives(
    batches: Batches, new_trie: Callable[[], OwnerTrie]
) -> Batches:
    trie = new_trie()
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).cast(_DEDUP_SCHEMA)
        representatives = batch.filter(batch["is_delegate"]).select(
            ["id", "digest", "n_rows", "text"]
        )
        for row_id, digest, n_rows, text in zip(*representatives.to_pydict().values()):
            trie.insert(digest + text, Terminal(row_id, n_rows, [row_id]))
    yield from _rows_to_batches(
        (member, key[:_DIGEST_BYTES], True, terminal.owner, terminal.n_rows, None)
        for key, terminal in trie.drain()
        for member in terminal.members
    )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema = _DEDUP_SCHEMA
) -> Batches:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _DIGEST_BYTES + len(row[-1] or b"")
        if n_bytes > BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
