"""Replace personal data (PII) with surrogates that are consistent across the corpus.

The first pass extracts the distinct entities as keyed hashes and generates a surrogate for each.
Joins detect collisions with real corpus values or other surrogates, and those entities are retried.
The second pass rewrites the texts. First-attempt surrogates are derived from the key alone, so only
the few retried entities are joined to their documents, and an address that appears in every
document does not become a hot key.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    conv,
    lit,
    sha2,
    size,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.execution import union_all
from jobmart.llm.batches import Batches, slice_batches
from jobmart.llm.frames import select_id_and_text
from jobmart.llm.mentions import Mention, find_mentions
from jobmart.llm.surrogates import MAX_ATTEMPTS, SurrogateKey, match_original_format
from jobmart.sources.scratch import ScratchScope, ScratchTable, materialise

_MENTION_SCHEMA = pa.schema(
    {
        "document": pa.int64(),
        "entity": pa.binary(),
        "kind": pa.string(),
        "shape": pa.string(),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_SCHEMA = pa.schema(
    {"id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


def replace_personal_data(
    documents: DataFrame,
    secret: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, rewritten ``text``, ``n_replaced`` and replaced ``spans`` for every row.

    Email addresses, phone, card, bank and social security numbers, IP addresses, credentials and
    names in Latin, Cyrillic and Greek script are replaced throughout the text. Each span holds a
    surrogate's ``kind``, ``start`` and ``end``, with offsets in code points of the rewritten text.
    Names are detected by a title or a common given name; other occurrences of their words in the
    same document are then matched too.

    Surrogates preserve format, capitalisation, script, check digits and name gender. Each entity
    maps to the same surrogate in all documents regardless of formatting, and surrogates are unique
    within a kind. Except for common given names, they never equal a value detected in the corpus.
    If a format's values are exhausted, the fallback is a placeholder like ``[ipv4-5f0c...]``.

    Texts without personal data, including null and empty ones, are returned unchanged. Null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    key = SurrogateKey(secret)
    texts = select_id_and_text(documents, id_column, text_column, null_text=None)
    texts = texts.withColumn("document", xxhash64("id", "text"))
    with ScratchScope() as scope:
        extracted = texts.mapInArrow(
            partial(_extract_entities, key), from_arrow_schema(_MENTION_SCHEMA)
        )
        mentions = materialise(extracted)
        retries_by_document = mentions.join(
            _resolve_surrogate_collisions(mentions, key), "entity"
        ).groupBy("document")
        attempts = collect_set(struct("entity", "attempt"))
        retries = scope.result(retries_by_document.agg(attempts.alias("redraws")))
    rewritten = texts.join(retries, "document", "left").mapInArrow(
        partial(_rewrite_batches, key), from_arrow_schema(_REWRITE_SCHEMA)
    )
    n_replaced = size("spans").cast("long").alias("n_replaced")
    return rewritten.select(col("id").alias(id_column), "text", n_replaced, "spans")


def derive_corpus_secret(documents: DataFrame, text_column: str = "text") -> bytes:
    """Derive a secret that can only be computed with access to all the original texts."""
    digest = sha2(text_column, 256)
    parts = (conv(substring(digest, 1 + 16 * part, 16), 16, 10) for part in range(4))
    sums = documents.agg(*(F.sum(part.cast("decimal(28)")) for part in parts)).first()
    return " ".join(map(str, sums)).encode()


def _extract_entities(key: SurrogateKey, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        rows = [
            {
                "document": batch["document"][row],
                "entity": entity,
                "kind": kind,
                "shape": shape,
            }
            for row, _, mentions in find_mentions(batch["text"])
            for kind, value, shape in {
                (mention.kind, mention.value, mention.shape) for mention in mentions
            }
            if key.may_collide(entity := key.entity(kind, value))
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTION_SCHEMA)


def _resolve_surrogate_collisions(mentions: DataFrame, key: SurrogateKey) -> DataFrame:
    """Return the first collision-free ``attempt`` for each ``entity`` that needed a retry.

    When entities generate the same surrogate, the smallest entity hash keeps it. A name used for
    both genders has two shapes, and is resolved only when neither surrogate collides.
    """
    pending = ScratchTable(mentions.drop("document").distinct())
    reserved = [pending.rows.selectExpr("entity AS drawn")]
    retries = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialise(
            pending.rows.select("entity", _hash_surrogate(key, attempt).alias("drawn"))
        )
        available = candidates.join(union_all(reserved), "drawn", "left_anti")
        assigned = available.groupBy("drawn").agg(F.min("entity").alias("entity"))
        collisions = candidates.join(assigned, ["drawn", "entity"], "left_anti")
        pending = ScratchTable(pending.rows.join(collisions, "entity", "left_semi"))
        reserved.append(candidates.select("drawn"))
        retries.append(pending.rows.select("entity", lit(attempt + 1).alias("attempt")))
        if not pending.n_rows:
            break
    return materialise(
        union_all(retries).groupBy("entity").agg(F.max("attempt").alias("attempt"))
    )


def _hash_surrogate(key: SurrogateKey, attempt: int) -> Column:
    """Hash the surrogate for ``attempt`` the same way as an entity, so the two can be compared."""

    def hash_candidate(entity: bytes, kind: str, shape: str) -> bytes:
        return key.entity(kind, key.surrogate(entity, kind, shape, attempt))

    @arrow_udf("binary")
    def hash_candidates_udf(
        entities: pa.Array, kinds: pa.Array, shapes: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (entities, kinds, shapes))
        return pa.array(map(hash_candidate, *columns), pa.binary())

    return hash_candidates_udf("entity", "kind", "shape")


def _rewrite_batches(key: SurrogateKey, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans = [[]] * len(batch)
        for row, text, mentions in find_mentions(batch["text"]):
            retries = batch["redraws"][row].as_py() or ()
            attempts = {retry["entity"]: retry["attempt"] for retry in retries}
            texts[row], spans[row] = _replace_mentions(key, text, mentions, attempts)
        yield pa.record_batch([batch["id"], texts, spans], schema=_REWRITE_SCHEMA)


def _replace_mentions(
    key: SurrogateKey, text: str, mentions: list[Mention], attempts: dict[bytes, int]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for mention in mentions:
        entity = key.entity(mention.kind, mention.value)
        surrogate = key.surrogate(
            entity, mention.kind, mention.shape, attempts.get(entity, 0)
        )
        replacement = match_original_format(
            surrogate, mention, text[mention.start : mention.end]
        )
        start = write_offset + mention.start - read_offset
        parts += text[read_offset : mention.start], replacement
        read_offset = mention.end
        write_offset = start + len(replacement)
        spans.append((mention.kind, start, write_offset))
    return "".join(parts) + text[read_offset:], spans
