import random
import re
from collections import Counter, defaultdict

import pytest

from jobmart.llm.jobs import source_mix
from jobmart.llm.mixing import Corpus, Mix, allocate_source_budgets
from tests.compare import assert_same_rows, sorted_rows, read_stored_rows
from tests.llm.corpora import edge_case_documents, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_targets(spark, sources: list[tuple], budget=None) -> dict[str, float]:
    df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return {
        row.source: row.target
        for row in allocate_source_budgets(df, budget, 3).collect()
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # An equal split gives 250 each. Capping a leaves 323 each, which then exceeds b's cap.
    sources = [("a", 10, 1.0), ("b", 100, 1.0), ("c", 400, 1.0), ("d", 490, 1.0)]
    assert compute_targets(spark, sources) == pytest.approx(
        {"a": 30, "b": 300, "c": 335, "d": 335}
    )


def test_infeasible_budget_is_limited_by_source_caps(spark):
    sources = [("a", 10, 1.0), ("b", 0, 5.0), ("c", 400, 0.0), ("d", 7, None)]
    assert compute_targets(spark, sources, budget=1e6) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        compute_targets(spark, [("a", 1, -1.0)])


def test_job_meets_independently_computed_targets(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents")
    sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in documents
    }
    source_sizes = Counter()
    for row in documents:
        source_sizes[row["source"]] += sizes[row["doc_id"]]
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted(source_sizes))}
    by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken <= 3 * row.size
        by_source[row.source].append(row)
    assert not sizes
    for source, rows in by_source.items():
        target = source_sizes.total() * weights[source] / sum(weights.values())
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.03)


def test_skewed_source_is_sampled_within_one_document_of_target_for_any_partitioning(
    spark,
):
    rng = random.Random(2)
    sources = ["hot"] * 6000 + ["small"] * 20 + [None] * 3000 + ["unweighted"] * 5
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = {"hot": 1, "small": 1, None: 2}
    allocation = Mix(Corpus(documents), weights).allocation()
    totals = allocation.groupBy("source", "target").sum("taken").collect()
    assert all(abs(target - sampled_size) <= 20 for _, target, sampled_size in totals)
    assert_same_rows(
        allocation.select("source", "n_copies").distinct(),
        [("hot", 0), ("hot", 1), ("small", 3), (None, 1), (None, 2), ("unweighted", 0)],
    )
    assert_same_rows(
        Mix(Corpus(documents.repartition(13)), weights).allocation(), allocation
    )
    assert sorted_rows(
        Mix(Corpus(documents, seed=1), weights).allocation()
    ) != sorted_rows(allocation)


def test_edge_case_rows_are_upsampled_as_allocated_with_columns_preserved(spark):
    rows = [
        (*row, None if len(row[1] or "") > 50 else "short")
        for row in edge_case_documents()
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    mix = Mix(Corpus(documents), {"short": 1, None: 1})
    assert_same_rows(
        mix.allocation().select("doc_id", "size", "n_copies"),
        [
            (doc_id, len((text or "").encode().split()), 3 if source else 1)
            for doc_id, text, source in rows
        ],
    )
    assert mix.rows().columns == documents.columns
    assert_same_rows(
        mix.rows(),
        [row for row in documents.collect() for _ in range(3 if row.source else 1)],
    )
