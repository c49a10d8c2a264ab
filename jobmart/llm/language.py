"""Language identification with unigram models, marginalised over all segmentations.

Each language is a distribution over the pieces of one fixed, public vocabulary. Text is split into
words (lower-cased runs of letters). Pieces never cross word boundaries, so the likelihood of a text
is the product of its word likelihoods, and each distinct word is scored only once.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    get,
    lit,
    xxhash64,
)

from jobmart.execution import repartition_for_parallelism
from jobmart.llm.batches import (
    Batches,
    WordCache,
    iter_chunk_bounds,
    slice_batches,
    flatten_non_empty,
    normalise_ascii,
    row_sums,
    offsets_to_row_indices,
    split_words,
)
from jobmart.llm.frames import (
    wrap_rows_in_struct,
    broadcast_with_code,
    prepare_for_python_udf,
    select_id_and_text,
)
from jobmart.llm.lattice import Lattice, PieceVocabulary
from jobmart.sources.scratch import ScratchScope, materialise

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_MAX_LATTICE_CELLS = 1 << 19
# Expected counts use fixed point (units of 1/1024), so totals don't depend on summation order.
_COUNT_SCALE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (n_pieces, n_languages)."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see :func:`identify_languages`."""
        broadcast_cache = broadcast_with_code(spark, WordCache(self._evidence))
        labels = pa.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            totals = [np.zeros((0, len(labels) + 1))]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                tokens, offsets = _pretokenise(batch["text"])
                values, indices = broadcast_cache.value.look_up(tokens)
                columns = (
                    values.flatten().to_numpy().reshape(-1, len(labels) + 1).T.copy()
                )
                totals.append(
                    np.column_stack([row_sums(c[indices], offsets) for c in columns])
                )
            best, scores = _predict_language(np.concatenate(totals))
            return pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang_pred", "score"]
            )

        return predict(text)

    def _evidence(self, tokens: pa.Array) -> pa.Array:
        """Return each token's log-likelihoods (per language, then uniform) and its word count."""
        uniform = np.full(len(self.vocabulary), -np.log(len(self.vocabulary)))
        models = np.column_stack([self.log_probabilities, uniform])
        words, offsets = _extract_words(tokens)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        evidence = np.empty((len(distinct), models.shape[1] + 1))
        evidence[:, -1] = pc.match_substring_regex(distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for start, stop in iter_chunk_bounds(
            distinct, _MAX_LATTICE_CELLS // evidence.shape[1]
        ):
            lattice = Lattice(self.vocabulary, distinct[start:stop])
            evidence[start:stop, :-1] = lattice.log_likelihoods(models)
        token_evidence = row_sums(evidence[encoded.indices.to_numpy()], offsets)
        return pa.FixedSizeListArray.from_arrays(
            token_evidence.ravel(), evidence.shape[1]
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: PieceVocabulary,
    sample_size: int = 10_000,
    n_iterations: int = 3,
    smoothing: float = 0.05,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation maximisation.

    Languages with more than ``sample_size`` rows are downsampled to about that many by a hash of
    the text. ``smoothing`` is the probability mass distributed uniformly over all pieces.
    Rows whose label is null or ``und``, or whose text is null or has no letters, are ignored;
    if no rows remain, the model has no languages. Rows are not deduplicated.
    """
    valid_df = labelled_df.select(
        col(language_column).cast("string").alias("label"),
        col(text_column).alias("text"),
    ).filter((col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    languages, sample_df = _sample_by_language(valid_df, sample_size)
    probabilities = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    if not languages:
        return LanguageModel(vocabulary, languages, probabilities)
    broadcast_vocabulary = broadcast_with_code(labelled_df.sparkSession, vocabulary)
    with ScratchScope():
        counts_df = sample_df.mapInArrow(
            _count_words, "language int, word string, n long"
        )
        by_word = repartition_for_parallelism(counts_df, "language", "word").groupBy(
            "language", "word"
        )
        words_df = materialise(by_word.agg(F.sum("n").alias("n")))
        for _ in range(n_iterations):
            counts = _compute_expected_counts(
                words_df, broadcast_vocabulary, np.log(probabilities)
            )
            unsmoothed = counts / counts.sum(axis=0).clip(min=1)
            probabilities = (1 - smoothing) * unsmoothed + smoothing / len(vocabulary)
    return LanguageModel(vocabulary, languages, np.log(probabilities))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``lang_pred`` and ``score`` of each row, based only on its full text.

    ``score`` is the posterior of the most likely language, normalised over all languages and a
    uniform baseline model. Text in a script not seen in training therefore scores near 0.
    Ties go to the first language by code point. Text that is null or has no letters is ``und``
    with score 0, as is all text if the model has no languages. Null and duplicate ids are
    passed through, other columns are ignored, and empty input gives empty output.
    """
    prediction = model.prediction(documents.sparkSession, col("text")).alias(
        "prediction"
    )
    scored_df = select_id_and_text(documents, id_column, text_column).select(
        "id", prediction
    )
    return scored_df.select(col("id").alias(id_column), "prediction.*")


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` in one of the model's languages."""
    prediction = model.prediction(documents.sparkSession, col(text_column))
    is_known = col("prediction.lang_pred") != UNDETERMINED
    scored_df = wrap_rows_in_struct(
        prepare_for_python_udf(documents), prediction=prediction
    )
    return scored_df.filter(is_known & (col("prediction.score") >= min_score)).select(
        "row.*"
    )


def _sample_by_language(df: DataFrame, sample_size: int) -> tuple[list[str], DataFrame]:
    """Return sorted labels and a stratified sample of ``language`` (label index) and ``text``."""
    hashed_df = df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    stats_df = (
        hashed_df.groupBy("label").agg(count("*"), F.min("draw")).orderBy("label")
    )
    label_stats = stats_df.take(_MAX_LANGUAGES + 1)
    if len(label_stats) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    languages = [label for label, _, _ in label_stats]
    # Always include the lowest hash, so a language with many copies of a few texts is not lost.
    thresholds = lit(
        [max(sample_size / n_rows, min_hash) for _, n_rows, min_hash in label_stats]
    )
    position = array_position(lit(languages).cast("array<string>"), col("label"))
    indexed_df = hashed_df.withColumn("language", position.cast("int") - 1)
    sample_df = indexed_df.filter(col("draw") <= get(thresholds, "language"))
    return languages, prepare_for_python_udf(sample_df.select("language", "text"))


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise cheaply at the byte level, so only distinct tokens need Unicode processing."""
    return split_words(normalise_ascii(texts, string.punctuation + string.digits))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each token's words, lower-cased and prefixed with a space, as a ragged array."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    words, offsets = flatten_non_empty(pc.split_pattern(normalised, " "))
    return pc.utf8_replace_slice(words, 0, 0, " "), offsets


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            tokens, counts = pc.value_counts(_pretokenise(texts)[0]).flatten()
            words, offsets = _extract_words(tokens)
            word_counts = pa.table(
                {"word": words, "n": counts.take(offsets_to_row_indices(offsets))}
            )
            totals = word_counts.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            columns = [
                pa.repeat(language, len(totals)),
                totals["word"],
                totals["n_sum"],
            ]
            yield from pa.table(columns, ["language", "word", "n"]).to_batches()


def _compute_expected_counts(
    words_df: DataFrame, vocabulary: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over all segmentations, shape (n_pieces, n_languages)."""
    broadcast_model = words_df.sparkSession.sparkContext.broadcast(log_probabilities)

    def e_step(batches: Batches) -> Batches:
        totals = np.zeros(broadcast_model.value.size)
        for batch in batches:
            for start, stop in iter_chunk_bounds(
                batch["word"], _MAX_LATTICE_CELLS // 8
            ):
                chunk = batch.slice(start, stop - start)
                lattice = Lattice(vocabulary.value, chunk["word"])
                language, n = (
                    chunk[name].to_numpy()[lattice.word] for name in ("language", "n")
                )
                cells = np.ravel_multi_index(
                    (lattice.piece, language), broadcast_model.value.shape
                )
                posteriors = lattice.edge_shares(broadcast_model.value.take(cells))
                np.add.at(totals, cells, np.rint(posteriors * n * _COUNT_SCALE))
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": totals[nonzero_cells].astype(np.int64)}
        )

    cell_counts = (
        words_df.mapInArrow(e_step, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(log_probabilities.shape)
    counts.put(cell_counts[0].to_numpy(), cell_counts[1].to_numpy())
    return counts


def _predict_language(evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's best language index (``n_languages`` if undetermined) and posterior."""
    log_likelihoods = evidence[:, :-1]
    n_words = evidence[:, -1]
    n_languages = log_likelihoods.shape[1] - 1
    best = log_likelihoods[:, : max(n_languages, 1)].argmax(axis=1)
    likelihood_ratios = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    scores = likelihood_ratios[np.arange(len(best)), best] / likelihood_ratios.sum(
        axis=1
    )
    is_determined = (n_words > 0) & (n_languages > 0)
    return np.where(is_determined, best, n_languages), np.where(
        is_determined, scores, 0.0
    )
