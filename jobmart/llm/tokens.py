"""Encode texts as token ids using a public tokenizer in the ``tokenizers`` library format."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jobmart.llm.batches import (
    WordCache,
    to_binary_array,
    iter_chunk_bounds,
    get_byte_buffers,
    sizes_to_offsets,
)

TOKEN_DTYPE = np.dtype("<u4")

_BYTES_PER_CALL = 4096
_SPACES, _STOPS = b" \n", b"!#$%&)*,-."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


class TextEncoder:
    """Matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded
    once and cached. Other tokenizers receive whole texts. The tokenizer definition is serialised
    with the encoder, so executors do not need a copy of the file.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = _never_merges_words(json.loads(self._definition))
        self._tokenizer = self._memo = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a ragged array of values and offsets."""
        if self._tokenizer is None:
            self._load()
        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        values, indices = self._memo.look_up(to_binary_array(data, boundaries))
        ids, id_offsets = get_byte_buffers(values.take(indices))
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_each)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Batched, as per-word calls cost twice as much."""
        ids = [np.zeros(0, TOKEN_DTYPE)]
        n_ids = np.zeros(len(words), np.int64)
        for start, stop in iter_chunk_bounds(words, _BYTES_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in words[start:stop].to_numpy(False)
            ]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            n_ids[start:stop] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(texts)
            )
        return to_binary_array(np.concatenate(ids), sizes_to_offsets(n_ids))


def _never_merges_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or set(token["content"].encode()) & set(_SPACES + _STOPS)
            for token in definition["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces known to follow non-whitespace, and of punctuation after a-z."""
    positions = np.flatnonzero(data[3:] <= max(_SPACES + _STOPS)) + 3
    current, prev1, prev2, prev3 = (data[positions - lag] for lag in range(4))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_space, is_punct = (
        np.isin(current, list(chars), kind="sort") for chars in (_SPACES, _STOPS)
    )
    return positions[is_space & after_non_space | is_punct & after_letter]
