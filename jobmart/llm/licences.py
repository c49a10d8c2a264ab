"""Scan documents for licence notices, paragraph by paragraph, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.batches import (
    Batches,
    slice_batches,
    flatten_non_empty,
    offsets_to_row_indices,
)
from jobmart.llm.frames import broadcast_with_code, select_id_and_text
from jobmart.llm.licence_model import MIN_TEMPLATE_SIMILARITY, UNKNOWN, LicenceModel

_WRAPPED_LINE_PATTERN = r"([A-Za-z,])[ \t]*\r?\n[ \t*#/;]*(\w)"
_MAX_SAMPLED_LINE_LENGTH = 2000
_NOTICE_TYPE = pa.struct(
    {
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "family": pa.string(),
        "paragraph": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)})


def fit_licence_model(
    documents: DataFrame,
    sample_size: int = 2000,
    seed: int = 0,
    text_column: str = "text",
) -> LicenceModel:
    """Fit a licence classifier, using prose sampled from the corpus as negative examples.

    Takes one line from each of at most ``sample_size`` documents, sampled by a hash of their text.
    If there is no text, only the built-in templates and negative examples are used.
    """
    text_hash = xxhash64(lit(seed), text_column)
    sample_fraction = sample_size / max(documents.count(), 1)
    lines = split(text_column, "\n")
    line = get(lines, pmod(text_hash, size(lines)).cast("int")).alias("line")
    lines_df = documents.where(text_hash / 2.0**64 + 0.5 <= sample_fraction).select(
        line
    )
    sample_df = lines_df.where(length("line") <= _MAX_SAMPLED_LINE_LENGTH).distinct()
    prose = sample_df.orderBy(xxhash64("line")).take(sample_size)
    return LicenceModel([row.line for row in prose], seed)


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_similarity: float = MIN_TEMPLATE_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``licence``, ``probability``, ``families`` and ``notices`` of each row.

    Every paragraph of the text is classified. A paragraph is one line, after rejoining lines
    wrapped in mid-sentence. ``notices`` lists paragraphs whose total probability over all families
    exceeds 0.5, with the zero-based ``paragraph`` index, top ``family``, its ``probability``, and
    the ``similarity`` to that family's nearest template. A notice is ``confirmed`` if its
    similarity is at least ``min_similarity``.

    ``families`` holds the sorted, distinct families of the confirmed notices. ``licence`` and
    ``probability`` come from the most probable confirmed notice; ties go to the higher similarity,
    then to the last family by name. With no confirmed notice (e.g. null or empty text), they are
    ``unknown`` and null. Null and duplicate ids are passed through, other columns are ignored, and
    empty input gives empty output.
    """
    scan = partial(_scan_batches, broadcast_with_code(documents.sparkSession, model))
    texts_df = select_id_and_text(documents, id_column, text_column)
    scanned_df = texts_df.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))
    notices = transform(
        "notices", lambda x: x.withField("confirmed", x["similarity"] >= min_similarity)
    )
    confirmed = F.filter("notices", lambda x: x["confirmed"])
    best_notice = array_max(confirmed)
    return scanned_df.withColumn("notices", notices).select(
        col("id").alias(id_column),
        coalesce(best_notice["family"], lit(UNKNOWN)).alias("licence"),
        best_notice["probability"].alias("probability"),
        array_sort(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )


def _scan_batches(shared_model: Broadcast, batches: Batches) -> Batches:
    model = shared_model.value
    for batch in slice_batches(batches):
        unwrapped = pc.replace_substring_regex(
            batch["text"], _WRAPPED_LINE_PATTERN, r"\1 \2"
        )
        paragraphs, offsets = flatten_non_empty(pc.split_pattern(unwrapped, "\n"))
        ngrams = model.ngrams.found_in(paragraphs)
        family_probabilities = model.probabilities(ngrams)[:, :-1]
        notices = [[] for _ in range(len(batch))]
        rows = offsets_to_row_indices(offsets)
        for index in np.flatnonzero(family_probabilities.sum(axis=1) > 0.5):
            family = family_probabilities[index].argmax()
            row = rows[index]
            similarity = model.similarities(ngrams.row(index))[family]
            probability = family_probabilities[index, family]
            paragraph = index - offsets[row]
            notices[row].append(
                (probability, similarity, model.classes[family], paragraph)
            )
        yield pa.record_batch([batch["id"], notices], schema=_SCAN_SCHEMA)
