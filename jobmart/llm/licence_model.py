"""Logistic regression on word n-grams that classifies paragraphs by licence family."""

import random
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm import licence_texts
from jobmart.llm.batches import (
    sizes_to_offsets,
    normalise_ascii,
    row_sums,
    offsets_to_row_indices,
    split_words,
)

UNKNOWN = "unknown"
MIN_TEMPLATE_SIMILARITY = 0.75

_EXAMPLES_PER_FAMILY = 250
_REGULARISATION_STRENGTH = 2e-5
_N_STEPS = 120


class SparseRows(NamedTuple):
    """A sparse binary matrix in CSR format: non-zero column indices and row offsets."""

    columns: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = [
            row_sums(column.take(self.columns), self.offsets) for column in matrix.T
        ]
        return np.column_stack(products)

    def transposed(self, n_columns: int) -> "SparseRows":
        rows = offsets_to_row_indices(self.offsets)[
            np.argsort(self.columns, kind="stable")
        ]
        return SparseRows(
            rows, sizes_to_offsets(np.bincount(self.columns, minlength=n_columns))
        )


class NGramVocabulary:
    """Assigns feature indices to the unigrams of the given sentences, then to their bigrams."""

    def __init__(self, sentences: list[str]):
        self._words = _normalise_words(pa.array(sentences))[0].unique()
        self.n_words = len(self._words)
        _, (_, bigrams) = self._occurrences(pa.array(sentences))
        bigrams = np.unique(bigrams)
        self.size = self.n_words + len(bigrams)
        self._pair_numbers = np.full(self.n_words**2, -1, np.int32)
        self._pair_numbers[bigrams] = range(self.n_words, self.size)

    def found_in(self, paragraphs: pa.Array) -> SparseRows:
        (unigram_rows, unigrams), (bigram_rows, bigrams) = self._occurrences(paragraphs)
        bigrams = self._pair_numbers[bigrams]
        bigram_cells = (bigram_rows * self.size + bigrams)[bigrams >= 0]
        cells = np.sort(np.append(unigram_rows * self.size + unigrams, bigram_cells))
        rows, columns = np.divmod(cells[np.diff(cells, prepend=-1) > 0], self.size)
        return SparseRows(
            columns, np.searchsorted(rows, np.arange(len(paragraphs) + 1))
        )

    def _occurrences(self, paragraphs: pa.Array) -> tuple[tuple, tuple]:
        """Return (row indices, codes) for in-vocabulary words and for the bigrams they form."""
        words, offsets = _normalise_words(paragraphs)
        codes = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(codes >= 0)
        rows = offsets_to_row_indices(offsets)[positions]
        codes = codes[positions]
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        return (rows, codes), (
            rows[starts],
            codes[starts] * self.n_words + codes[starts + 1],
        )


class LicenceModel:
    """Classifier trained on augmented templates, with negative examples and ``prose`` as unknown.

    ``prose`` is a bounded sample of ordinary paragraphs; any that match a template are excluded.
    Probabilities are calibrated on a noisier held-out set, using temperature scaling and a bias
    shift for the unknown class. ``classes`` lists the licence families, followed by
    ``unknown``.
    """

    def __init__(self, prose: list[str], seed: int = 0):
        templates = licence_texts.build_notice_templates()
        sentences = [sentence for family in templates.values() for sentence in family]
        self.classes = [*templates, UNKNOWN]
        self.ngrams = NGramVocabulary(
            [*sentences, *licence_texts.build_negative_examples()]
        )
        template_features = self.ngrams.found_in(pa.array(sentences))
        is_bigram = template_features.columns >= self.ngrams.n_words
        n_bigrams = row_sums(is_bigram.astype(int), template_features.offsets)
        self._template_pairs = SparseRows(
            template_features.columns[is_bigram], sizes_to_offsets(n_bigrams)
        )
        self._first_templates = sizes_to_offsets(
            [len(family) for family in templates.values()]
        )[:-1]

        prose_features = self.ngrams.found_in(pa.array(prose, pa.string()))
        prose = [
            paragraph
            for row, paragraph in enumerate(prose)
            if self.similarities(prose_features.row(row)).max()
            < MIN_TEMPLATE_SIMILARITY
        ]
        rng = random.Random(seed)
        self._weights = np.zeros((self.ngrams.size, len(self.classes)))
        self._bias = np.zeros(len(self.classes))
        self._fit(*self._examples(prose[::2], rng, noise=0.04))
        self._calibrate(*self._examples(prose[1::2], rng, noise=0.08))

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return class probabilities with shape (n_paragraphs, n_classes)."""
        return _softmax(self._scores(features))

    def similarities(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return, per family, the highest fraction of a template's bigrams found in a paragraph."""
        present = np.zeros((self.ngrams.size, 1))
        present[ngram_indices] = 1
        overlap = self._template_pairs.times(present)[:, 0] / np.diff(
            self._template_pairs.offsets
        )
        return np.maximum.reduceat(overlap, self._first_templates)

    def _scores(self, features: SparseRows) -> np.ndarray:
        return features.times(self._weights) + self._bias

    def _examples(
        self, prose: list[str], rng: random.Random, noise: float
    ) -> tuple[SparseRows, np.ndarray]:
        def sample_context() -> str:
            return rng.choice(prose) if prose and rng.random() < 0.3 else ""

        def augment(sentence: str) -> str:
            noisy_sentence = " ".join(
                word for word in sentence.split() if rng.random() >= noise
            )
            return f"{sample_context()} {noisy_sentence} {sample_context()}"

        texts, labels = [], []
        for label, (family, sentences) in enumerate(
            licence_texts.build_notice_templates().items()
        ):
            excerpts = licence_texts.LICENCE_EXCERPTS.get(family, sentences)
            for _ in range(_EXAMPLES_PER_FAMILY):
                candidates = excerpts if rng.random() < 0.2 else sentences
                texts.append(augment(rng.choice(candidates)))
                labels.append(label)
        negatives = [
            "",
            *prose,
            *map(augment, licence_texts.build_negative_examples() * 3),
        ]
        labels += [self.classes.index(UNKNOWN)] * len(negatives)
        return self.ngrams.found_in(pa.array(texts + negatives)), np.array(labels)

    def _fit(self, features: SparseRows, labels: np.ndarray) -> None:
        """Minimise the L2-regularised log loss using AdaGrad with momentum."""
        features_t = features.transposed(self.ngrams.size)
        one_hot_labels = np.eye(len(self.classes))[labels]
        momentum = squared_gradient_sum = 0
        for _ in range(_N_STEPS):
            errors = (self.probabilities(features) - one_hot_labels) / len(labels)
            weight_gradient = (
                features_t.times(errors) + _REGULARISATION_STRENGTH * self._weights
            )
            gradient = np.vstack((weight_gradient, errors.sum(axis=0)))
            squared_gradient_sum = squared_gradient_sum + gradient**2
            momentum = 0.9 * momentum + 0.2 * gradient / (
                np.sqrt(squared_gradient_sum) + 1e-3
            )
            self._weights -= momentum[:-1]
            self._bias -= momentum[-1]

    def _calibrate(self, features: SparseRows, labels: np.ndarray) -> None:
        logits = self._scores(features)
        is_unknown = np.array(self.classes) == UNKNOWN

        def log_loss(params: tuple[float, float]) -> float:
            scale, shift = params
            probabilities = _softmax(logits * scale + shift * is_unknown)
            return -np.log(probabilities[np.arange(len(labels)), labels]).mean()

        scales = np.geomspace(0.5, 2, 9)
        shifts = np.linspace(-2, 2, 9)
        scale, shift = min(
            ((scale, shift) for scale in scales for shift in shifts), key=log_loss
        )
        self._weights, self._bias = (
            self._weights * scale,
            self._bias * scale + shift * is_unknown,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalise_words(paragraphs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise after normalising ASCII case, ASCII punctuation and the spelling of "licence"."""
    normalised = normalise_ascii(paragraphs, string.punctuation)
    return split_words(pc.replace_substring(normalised, "licenc", "licens"))
