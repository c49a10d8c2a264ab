"""End-to-end tests of the five pipeline stages on the sample corpus plus synthetic edge cases."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobmart.llm.jobs import TRAINING_TOKENIZER
from jobmart.llm.tokens import resolve_tokenizer_path
from jobmart.sources.tables import table_path
from tests.compare import assert_same_rows, list_scratch_tables, read_stored_rows
from tests.llm.corpora import CLASHING_NAMES

UNREADABLE_DOCUMENTS = {
    10_001: None,
    10_002: "",
    10_003: "404 ... 12",
    10_004: "совсем другой язык",
}
EXACT_COPY = 10_005
NEAR_COPY = 10_006
UNLABELLED = 10_007


@pytest.fixture(scope="module")
def corpus(sample_dir) -> list[dict]:
    rows = read_stored_rows(sample_dir, "documents")
    longest, second, third = sorted(rows, key=lambda row: -len(row["text"]))[:3]
    rows += [
        rows[0] | {"doc_id": doc_id, "text": text, "lang": None}
        for doc_id, text in UNREADABLE_DOCUMENTS.items()
    ]
    rows += [longest | {"doc_id": EXACT_COPY}] * 2
    rows.append(second | {"doc_id": NEAR_COPY, "text": second["text"] + " The end."})
    reversed_text = " ".join(reversed(third["text"].split()))
    rows.append(dict.fromkeys(third) | {"doc_id": UNLABELLED, "text": reversed_text})
    return [row | dict.fromkeys(CLASHING_NAMES, row["doc_id"] % 7) for row in rows]


@pytest.fixture(scope="module")
def data_dir(corpus, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    pq.write_table(pa.Table.from_pylist(corpus), table_path(corpus_dir, "documents"))
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list[dict]]:
    """Run each stage on the previous stage's output and return the rows by stage name."""
    input_table = "documents"
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.read.parquet(table_path(data_dir, input_table))
        stage(spark, docs, data_dir).write.parquet(table_path(data_dir, name))
        input_table = name
    return {
        name: read_stored_rows(data_dir, name) for name, _ in corpus_pipeline.STAGES
    }


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_do_not_modify_documents(corpus, results):
    originals = {row["doc_id"]: row for row in corpus}
    for rows in list(results.values())[:-1]:
        assert all(row == originals[row["doc_id"]] for row in rows)


def test_language_filter_drops_unreadable_texts_and_keeps_valid_ones(corpus, results):
    dropped_ids = (ids(corpus) - ids(results["language_id"])).keys()
    assert dropped_ids >= UNREADABLE_DOCUMENTS.keys()
    assert all(
        len(row["text"]) < 20
        for row in corpus
        if row["doc_id"] in dropped_ids - UNREADABLE_DOCUMENTS.keys()
    )


def test_dedup_keeps_one_row_per_text_and_per_near_duplicate_cluster(results):
    sorted_docs = sorted(results["language_id"], key=lambda row: row["doc_id"])
    max_id_by_text = {row["text"]: row["doc_id"] for row in sorted_docs}
    assert ids(results["exact_dedup"]) == Counter(max_id_by_text.values())
    id_counts = ids(results["near_dedup"])
    assert (id_counts[EXACT_COPY], id_counts[NEAR_COPY], id_counts[UNLABELLED]) == (
        1,
        0,
        1,
    )
    assert len(id_counts) > 0.9 * len(max_id_by_text)


def test_mixing_upsamples_some_documents_and_preserves_word_count(results):
    before, after = (
        sum(len(row["text"].split()) for row in results[name])
        for name in ("near_dedup", "source_mixing")
    )
    assert after == pytest.approx(before, rel=0.01)
    assert set(ids(results["source_mixing"]).values()) == {1, 2, 3}


def test_packed_chunks_match_tokenised_mixing_output(results):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    expected = Counter()
    for row in results["source_mixing"]:
        tokens = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(tokens), 1024)
        expected.update(
            (row["doc_id"], tokens[start : start + 1024].tobytes()) for start in starts
        )
    assert (
        Counter((row["doc_id"], row["token_ids"]) for row in results["packing"])
        == expected
    )
    positions = {(row["sequence_id"], row["offset"]) for row in results["packing"]}
    assert len(positions) == expected.total()


def test_full_run_matches_staged_run_and_cleans_up_intermediate_tables(
    spark, data_dir, results
):
    tables_before = list_scratch_tables(spark)
    chunks = corpus_pipeline.run(spark, data_dir).select("doc_id", "start", "length")
    assert_same_rows(
        chunks, [map(row.get, chunks.columns) for row in results["packing"]]
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_empty_corpus_produces_no_chunks(spark, corpus, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(corpus).slice(0, 0), table_path(tmp_path, "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
