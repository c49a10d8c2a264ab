import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmart.llm.groups import components, find_component_roots
from jobmart.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import component_roots, edge_case_documents, random_words, table


def brute_force_near_dedup(rows: list[tuple], n_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[start : start + n_words]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    roots = component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("n_words", [2, 5])
def test_clusters_match_brute_force(spark, n_words):
    rng = random.Random(n_words)
    texts = [["A", "b"], ["a", "B"], ["É"], ["é"], ["a"], ["a", "a", "a"], ["a", "a"]]
    for _ in range(60):
        original = random_words(rng, 100)
        texts += [
            original,
            *(replace_random_words(rng, original, rng.randint(0, 8)) for _ in range(3)),
        ]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rows = assign_random_ids(rng, texts)
    assert_same_rows(
        find_near_duplicates(table(spark, rows), n_words),
        brute_force_near_dedup(rows, n_words),
    )


def test_finds_all_matches_in_dense_or_sliced_regions(spark):
    """Most of these documents are similar, but meet the threshold with only one or two others."""
    rng = random.Random(4)
    shared_prefix = random_words(rng, 100)
    original = random_words(rng, 100)
    texts = [shared_prefix + random_words(rng, rng.randint(20, 28)) for _ in range(250)]
    texts += [
        replace_random_words(rng, original, rng.randint(5, 6)) for _ in range(250)
    ]
    rows = assign_random_ids(rng, [*texts, shared_prefix, *[original] * 200])
    result_df = find_near_duplicates(
        table(spark, rows), 2, region_size=2, slice_size=40
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, 2))


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(5), 202)
    texts = [words[:101], words[:81], words[101:], words[101:181]]
    result_df = find_near_duplicates(table(spark, enumerate(map(" ".join, texts))), 2)
    assert_same_rows(
        result_df,
        [(0, 100, 0, True), (1, 80, 0, False), (2, 100, 2, True), (3, 79, 3, True)],
    )


def test_returns_result_for_every_edge_case_row(spark):
    rows = edge_case_documents()
    rows.append((8, rows[3][1] + " and a different end"))
    rows.append((9, " ".join(rows[3][1].split()[:60_000])))
    documents = table(spark, rows)
    shingle_counts = [0, 0, 0, 119_996, 1, 1, 1, 1, 1, 1, 0, 1, 1, 120_000, 59_996]
    duplicate_to_root = {8: 4, 2**63 - 1: -(2**63)}
    assert_same_rows(
        find_near_duplicates(documents),
        [
            (
                doc_id,
                n_shingles,
                duplicate_to_root.get(doc_id, doc_id),
                doc_id not in duplicate_to_root,
            )
            for (doc_id, _), n_shingles in zip(rows, shingle_counts)
        ],
    )
    expected_df = table(spark, (row for row in rows if row[0] not in duplicate_to_root))
    assert_same_rows(drop_near_duplicates(documents), expected_df)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_find_component_roots_matches_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_component_roots(31, left, right))) == component_roots(
        range(31), edges
    )


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    rng = random.Random(6)
    edges = [tuple(sorted(rng.sample(range(400), 2))) for _ in range(250)]
    result_df = components(
        spark.createDataFrame(edges, "low long, high long"), 250, links_per_task
    )
    roots = component_roots(range(400), edges)
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
