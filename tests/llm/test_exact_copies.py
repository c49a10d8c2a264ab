import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from jobmart.llm.patricia import OwnerTrie, Terminal
from tests.compare import assert_same_rows
from tests.llm.corpora import edge_case_documents, table


def reference_exact_dedup(rows: list[tuple], select_owner) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode()].append(doc_id)
    return [
        (
            doc_id,
            owner_id,
            len(ids),
            doc_id == owner_id,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for owner_id in [
            select_owner(
                (member_id for member_id in ids if member_id is not None), default=None
            )
        ]
        for doc_id in ids
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=6).map(str.encode)),
    st.sampled_from([0, 2000, 10**9]),
)
def test_trie_matches_dict_for_any_spill_threshold(tmp_path_factory, keys, max_bytes):
    spill_dir = tmp_path_factory.mktemp("spill")
    trie = OwnerTrie(max_bytes, f"file:{spill_dir}")
    expected = defaultdict(list)
    for row_id, key in reversed(list(enumerate(keys))):
        trie.insert(key, Terminal(row_id, 1, [row_id]))
        expected[key].insert(0, row_id)
    actual = [
        (key, terminal.owner, terminal.n_rows, sorted(terminal.members))
        for key, terminal in trie.drain()
    ]
    assert sorted(actual) == sorted(
        (key, ids[0], len(ids), ids) for key, ids in expected.items()
    )
    assert not any(spill_dir.iterdir())


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_find_duplicates_matches_reference_on_edge_cases(spark, keep, choose):
    rows = [
        *edge_case_documents(),
        (8, "One id"),
        (9, "one id "),
        (10, "ne\u0301"),
        (11, "n\u00e9"),
    ]
    assert_same_rows(
        find_exact_duplicates(table(spark, rows), keep),
        reference_exact_dedup(rows, choose),
    )


def test_find_duplicates_handles_skew_and_trie_spills(spark):
    rng = random.Random(3)
    rows = [(n, "hot" if n % 3 == 0 else "t" * rng.randrange(400)) for n in range(3000)]
    actual_df = find_exact_duplicates(table(spark, rows), trie_bytes=20_000)
    assert_same_rows(actual_df, reference_exact_dedup(rows, min))


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [*edge_case_documents(), (8, "one id")]
    documents_df = table(spark, rows)
    expected_rows = [rows[n] for n in (1, 2, 3, 4, 5, 8, 9, 12, 13)]
    deduplicated_df = drop_exact_duplicates(documents_df, keep="largest")
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df, table(spark, expected_rows))
