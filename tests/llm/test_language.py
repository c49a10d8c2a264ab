import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.jobs import document_languages, train_language_model
from jobmart.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from jobmart.llm.lattice import Lattice, PieceVocabulary
from jobmart.sources.tables import table_path
from tests.compare import assert_same_rows, read_stored_rows
from tests.llm.corpora import edge_case_documents, table

LABELLED_SCHEMA = "text string, lang string"
VOCABULARY = PieceVocabulary([b"ab", b"aba", b"ba", b"bb", b"abab", b"cab", b"bcbc"])


def segmentations(word: bytes) -> list[list[int]]:
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
        for rest in segmentations(word[len(piece) :])
    ] or [[]]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("the same row is there twice with two texts and no id at all", "en"),
        ("l'été à Zürich est né de la pluie et du ciel", "fr"),
        ("unlabelled words", None),
        (None, "de"),
        ("12 345", "es"),
    ]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA))


@settings(max_examples=50, deadline=None)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_matches_brute_force_segmentation(words):
    weights = np.random.default_rng(9).random((len(VOCABULARY), 2))
    lattice = Lattice(VOCABULARY, pa.array(words))
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word in words:
        likelihoods.append(
            sum(weights[path].prod(axis=0) for path in segmentations(word))
        )
        for path in segmentations(word):
            np.add.at(
                expected_counts, path, weights[path, 0].prod() / likelihoods[-1][0]
            )
    assert lattice.log_likelihoods(np.log(weights)) == pytest.approx(
        np.log(likelihoods)
    )
    posteriors = lattice.edge_shares(np.log(weights[lattice.piece, 0]))
    assert np.bincount(lattice.piece, posteriors, len(VOCABULARY)) == pytest.approx(
        expected_counts
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = read_stored_rows(sample_dir, "documents")
    predictions = document_languages(spark, sample_dir).collect()
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    predicted_langs = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert predicted_langs.keys() == {row["doc_id"] for row in held_out}
    assert (
        np.mean([predicted_langs[row["doc_id"]] == row["lang"] for row in held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    for row in held_out:
        row["lang"] = "xx"
    pq.write_table(
        pa.Table.from_pylist(documents[::-1]), table_path(tmp_path, "documents")
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    assert model.languages == ["en", "fr"]
    rows = [
        *edge_case_documents(),
        (8, "12 + 3 \u0301"),
        (9, "the same " * 2000 + "la pluie " * 3000),
    ]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert all(0 <= row.score <= 1 for row in predictions)
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert_same_rows(undetermined, [(doc_id, 0.0) for doc_id in (1, 2, 3, 8, None)])
    predicted_langs = {row.doc_id: row.lang_pred for row in predictions}
    assert (predicted_langs[6], predicted_langs[2**63 - 1], predicted_langs[9]) == (
        "en",
        "fr",
        "fr",
    )


def test_filters_out_texts_in_unknown_languages(spark, model):
    valid_rows = [(1, "THE SAME TEXTS!!"), (None, "le ciel est à la pluie")]
    documents = table(
        spark, [*valid_rows, (2, "совсем другой язык"), (3, None), (4, "404")]
    )
    assert_same_rows(
        filter_by_language_score(documents, model), table(spark, valid_rows)
    )


def test_ties_resolve_to_first_language_and_unlabelled_model_predicts_und(spark):
    documents = table(spark, [(1, "abab")])
    ambiguous_df = table(spark, [("abab", "b"), ("abab", "a")] * 40, LABELLED_SCHEMA)
    tied_model = fit_language_model(ambiguous_df, VOCABULARY, sample_size=1)
    _, language, score = identify_languages(documents, tied_model).first()
    assert language == "a" and math.isclose(score, 0.5, abs_tol=0.01)
    unlabelled_model = fit_language_model(
        table(spark, [("abab", None)], LABELLED_SCHEMA), VOCABULARY
    )
    assert_same_rows(identify_languages(documents, unlabelled_model), [(1, "und", 0.0)])
