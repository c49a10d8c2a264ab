import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmart.llm.jobs import TRAINING_TOKENIZER, packing_layout
from jobmart.llm.packing import (
    CapacityTree,
    build_sequences,
    tokenise_and_chunk,
    pack_chunks,
)
from jobmart.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.compare import read_stored_rows
from tests.llm.corpora import edge_case_documents, table

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\u0085aé東1!'",
    " ",
    "  ",
    "'s",
    " the",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20)))
def test_capacity_tree_matches_linear_first_fit(sizes):
    tree = CapacityTree(len(sizes), 20)
    bin_usage = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, used in enumerate(bin_usage) if used + size <= 20
        )
        assert tree.place(size) == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += size


def test_job_packs_every_token_once_with_low_padding(spark, sample_dir, tokenizer):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in packing_layout(spark, sample_dir).collect():
        by_document[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for document in read_stored_rows(sample_dir, "documents"):
        ids = [
            *tokenizer.encode(document["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        n_seen = 0
        for chunk in sorted(by_document[document["doc_id"]]):
            assert (chunk.start, chunk.doc_tokens) == (n_seen, len(ids))
            n_seen += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                np.array(ids[chunk.start : n_seen], "<u4")
            )
        assert n_seen == len(ids)
    n_tokens = 0
    for chunks in by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 1024
        n_tokens += sum(lengths)
    assert n_tokens / (1024 * len(by_sequence)) > 0.98


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    rows = edge_case_documents()
    documents = table(spark, rows).coalesce(1)
    chunks = tokenise_and_chunk(
        documents, resolve_tokenizer_path(TRAINING_TOKENIZER), 50256, 200
    )
    sequences = build_sequences(pack_chunks(chunks, 5, 200), 99_999, 200)
    by_document = defaultdict(list)
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 200 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [99_999] * n_padding
        for offset, doc_id, start, length in sequence.pieces:
            by_document[doc_id].append((start, ids[offset : offset + length]))
    restored = Counter()
    for doc_id, doc_chunks in by_document.items():
        decoded = tokenizer.decode(
            [id_ for _, ids in sorted(doc_chunks) for id_ in ids], False
        )
        restored.update((doc_id, text) for text in decoded.split("<|endoftext|>")[:-1])
    assert restored == Counter((doc_id, text or "") for doc_id, text in rows)


def test_power_of_two_length_sequence_is_not_padded(spark):
    documents = table(spark, [(1, "a b c d e f g"), (2, "a b c d e f")])
    chunks = tokenise_and_chunk(
        documents, resolve_tokenizer_path(TRAINING_TOKENIZER), 0, 10
    )
    sequences = build_sequences(pack_chunks(chunks, 1, 10), 1, 10).collect()
    assert sorted((row.n_tokens, len(row.token_ids) // 4) for row in sequences) == [
        (7, 10),
        (8, 8),
    ]
