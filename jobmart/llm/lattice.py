"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from jobmart.llm.batches import get_byte_buffers, offsets_to_row_indices

EdgeWeights = Callable[[np.ndarray], np.ndarray]


class PieceVocabulary:
    """A vocabulary of byte strings, stored in a trie that supports vectorised traversal.

    All single bytes are added, so every word has a segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(ordered)}
        # This ordering keeps the transitions sorted, and transition i leads to state i + 1.
        self._moves = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in ordered[1:]]
        )
        self.piece_at = np.full(len(ordered), -1, np.int32)
        self.piece_at[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "PieceVocabulary":
        """Load a SentencePiece model's text pieces, mapping the word-start marker to a space."""
        model = SentencePieceProcessor(model_file=model_path)
        return cls(
            model.id_to_piece(piece).replace("▁", " ").encode()
            for piece in range(len(model))
            if not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_byte(piece)
            )
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 (the root) where there is no transition."""
        transitions = states * 256 + next_bytes
        indices = np.searchsorted(self._moves, transitions).clip(
            max=len(self._moves) - 1
        )
        return np.where(self._moves[indices] == transitions, indices + 1, 0)


class Lattice:
    """A graph with a node at each byte boundary of a word and an edge for each matching piece.

    ``piece`` and ``word`` hold each edge's piece and word index. Each path through a word is one
    segmentation. All words are processed together, one byte per step, in log space.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        data, offsets = get_byte_buffers(words)
        word_indices = offsets_to_row_indices(offsets).astype(np.int32)
        start = end = np.arange(len(data), dtype=np.int32)
        state = np.zeros(len(data), np.int64)
        edges = []
        while len(start):
            state = vocabulary.step(state, data[end])
            end = end + 1
            piece = vocabulary.piece_at[state]
            edges.append(np.stack((start, end, piece))[:, piece >= 0])
            is_active = (state > 0) & (end < offsets[word_indices[start] + 1])
            start = start[is_active]
            end = end[is_active]
            state = state[is_active]
        start, end, self.piece = np.concatenate(edges, axis=1)
        self.word = word_indices[start]
        self._tail, self._head = start + self.word, end + self.word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Map (n_pieces, n_models) log-probs to (n_words, n_models) marginal log-likelihoods."""
        return self._forward(lambda edges: log_probabilities[self.piece[edges]])[
            self._last
        ]

    def edge_shares(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, using forward-backward."""
        forward = self._forward(log_weights.take)
        distance_to_end = self._last[self.word] - self._tail
        backward = self._sum_paths(
            self._head, self._tail, distance_to_end, log_weights.take
        )
        log_marginal = forward[self._last][self.word]
        return np.exp(
            forward[self._tail] + log_weights + backward[self._head] - log_marginal
        )

    def _forward(self, weights: EdgeWeights) -> np.ndarray:
        return self._sum_paths(
            self._tail, self._head, self._head - self._first[self.word], weights
        )

    def _sum_paths(
        self,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
        weights: EdgeWeights,
    ) -> np.ndarray:
        n_nodes = self._last[-1] + 1
        order = np.argsort(step * n_nodes + target, kind="stable")
        source, target = source[order], target[order]
        target_bounds = np.append(
            np.flatnonzero(np.diff(target, prepend=-1)), len(order)
        )
        step_bounds = np.flatnonzero(
            np.diff(step[order[target_bounds[:-1]]], prepend=0, append=0)
        )
        log_sums = np.zeros((n_nodes, *weights(order[:1]).shape[1:]))
        for lo, hi in pairwise(step_bounds):
            groups = target_bounds[lo:hi]
            edges = slice(target_bounds[lo], target_bounds[hi])
            path_scores = log_sums[source[edges]] + weights(order[edges])
            log_sums[target[groups]] = np.logaddexp.reduceat(
                path_scores, groups - edges.start
            )
        return log_sums
