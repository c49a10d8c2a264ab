"""Test frequent itemset, similarity and graph algorithms against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from jobmart.analytics import duplicates, networks
from jobmart.operators.communities import find_communities
from jobmart.operators.graphs import connected_components, shortest_path_lengths
from jobmart.operators.similarity import profile_dot_products
from jobmart.schema import SKILL
from jobmart.statements import expected_sql
from tests.builders import make_skill_rows, write_tables
from tests.compare import (
    assert_same_rows,
    sorted_rows,
    run_sql,
    read_skill_sets,
    read_stored_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "sparse_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write skills whose co-occurrence graph has a star, an isolated edge and two isolated nodes."""
    skills = {"1": "ab", "2": "ac", "3": "ac", "4": "ad", "5": "ef", "6": "g", "7": "h"}
    return write_tables(
        tmp_path_factory.mktemp("sparse"), fact_skills=make_skill_rows(skills)
    )


def link_weights(data_dir: str) -> tuple[list[str], np.ndarray]:
    skill_sets = read_skill_sets(data_dir).values()
    nodes = sorted(set().union(*skill_sets))
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for skills in skill_sets:
        indices = [node_index[skill] for skill in skills]
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    return nodes, weights


def modularity(weights: np.ndarray, labels: list) -> float:
    _, label_ids = np.unique(list(map(repr, labels)), return_inverse=True)
    strengths = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(strengths, strengths) / weights.sum()
    return modularity_matrix[label_ids[:, None] == label_ids].sum() / weights.sum()


def similar_pairs(
    data_dir: str, threshold=Fraction(4, 5), min_skills: int = 5
) -> list[tuple]:
    by_snapshot = defaultdict(list)
    for (snapshot_id, posting_id), skills in sorted(read_skill_sets(data_dir).items()):
        if len(skills) >= min_skills:
            by_snapshot[snapshot_id].append((posting_id, skills))
    return [
        (snapshot_id, id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for snapshot_id, postings in by_snapshot.items()
        for (id_a, a), (id_b, b) in itertools.combinations(postings, 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def test_pagerank_matches_closed_form_solution(spark, data_dir):
    nodes, weights = link_weights(data_dir)
    teleport = np.ones(len(nodes)) / max(len(nodes), 1)
    strengths = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        strengths > 0, weights / np.maximum(strengths, 1), teleport
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, 0.15 * teleport
    )
    expected = zip(nodes, (weights > 0).sum(axis=1).tolist(), scores.tolist())
    assert_same_rows(networks.skill_centrality(spark, data_dir), expected)


def test_communities_have_higher_modularity_than_esco_hierarchy(spark, data_dir):
    nodes, weights = link_weights(data_dir)
    actual = {
        node: rest
        for node, *rest in sorted_rows(networks.skill_communities(spark, data_dir))
    }
    assert sorted(actual) == nodes
    members = defaultdict(list)
    for node in nodes:
        members[actual[node][0]].append(node)
    for node, edge_weights in zip(nodes, weights):
        community, size = actual[node]
        assert (community, size) == (members[community][0], len(members[community]))
        assert edge_weights.any() or size == 1
    if nodes:
        esco_rows = read_stored_rows(data_dir, "dim_esco_skill")
        esco_groups = {row[SKILL]: row["esco_v0101_hier_code_1"] for row in esco_rows}
        baseline = modularity(weights, [esco_groups.get(node) for node in nodes])
        assert (
            modularity(weights, [actual[node][0] for node in nodes]) >= baseline + 0.04
        )


def test_recovers_planted_communities_regardless_of_partitioning(spark, configure):
    groups = [[f"{group}{member}" for member in range(6)] for group in "abcde"]
    edges = [
        (*pair, 3) for group in groups for pair in itertools.combinations(group, 2)
    ]
    edges += [(first[0], second[1], 1) for first, second in itertools.pairwise(groups)]
    results = []
    for n_partitions in (2, 5):
        configure("spark.sql.shuffle.partitions", str(n_partitions))
        edges_df = spark.createDataFrame(edges, "a string, b string, weight long")
        results.append(
            sorted_rows(find_communities(edges_df.repartition(n_partitions)))
        )
    assert results[0] == results[1]
    assert len({label for _, label in results[0]}) == 5
    assert len({(node[0], label) for node, label in results[0]}) == 5


def test_skill_communities_ignore_row_order_and_partitions(
    spark, configure, awkward_dir, tmp_path
):
    original = sorted_rows(networks.skill_communities(spark, awkward_dir))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reversed_dir = write_tables(
        tmp_path, fact_skills=read_stored_rows(awkward_dir, "fact_skills")[::-1]
    )
    assert sorted_rows(networks.skill_communities(spark, reversed_dir)) == original


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains_and_hubs(spark, shuffled):
    chain = [f"c{i:04}" for i in range(1500)]
    if shuffled:
        random.Random(3).shuffle(chain)
    spokes = [f"s{i:04}" for i in range(700)]
    edges = [
        *itertools.pairwise(chain),
        *(("z", spoke) for spoke in spokes),
        ("self", "self"),
    ]
    expected = [(node, "c0000") for node in chain if node != "c0000"]
    expected += [(node, "s0000") for node in [*spokes[1:], "z"]]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    assert_same_rows(connected_components(edges_df), expected)


def test_shortest_path_lengths_on_cycle_and_isolated_edge(spark):
    edges = [(node, (node + 1) % 9) for node in range(9)] + [(20, 21)]
    pairs = itertools.permutations(range(9), 2)
    expected = [(a, b, min((a - b) % 9, (b - a) % 9)) for a, b in pairs]
    actual_df = shortest_path_lengths(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(actual_df, [*expected, (20, 21, 1), (21, 20, 1)])


def test_profile_dot_products_are_summed_across_tiles(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 9, (600, 9000)) * (rng.random((600, 9000)) < 0.003) * 1.0
    entries = [
        (f"p{p:03}", f"s{s}", int(matrix[p, s])) for p, s in zip(*matrix.nonzero())
    ]
    dot_products = matrix @ matrix.T
    shared_counts = np.sign(matrix) @ np.sign(matrix).T
    expected = [
        (f"p{a:03}", f"p{b:03}", int(shared_counts[a, b]), float(dot_products[a, b]))
        for a, b in zip(*np.triu(shared_counts, 1).nonzero())
    ]
    weights_df = spark.createDataFrame(
        entries, "profile string, skill string, weight long"
    )
    assert_same_rows(profile_dot_products(weights_df), expected)


def test_skill_bundles_match_brute_force_frequent_itemsets(spark, data_dir):
    skill_sets = read_skill_sets(data_dir)
    postings_by_skill = defaultdict(set)
    for posting, skills in skill_sets.items():
        for skill in skills:
            postings_by_skill[skill].add(posting)
    min_support = max(10, len(skill_sets) / 500)
    frequent_skills = sorted(
        skill
        for skill in postings_by_skill
        if len(postings_by_skill[skill]) >= min_support
    )
    itemsets, expected = {
        (skill,): postings_by_skill[skill] for skill in frequent_skills
    }, []
    for size in (2, 3, 4):
        itemsets = {
            (*bundle, skill): matches
            for bundle, postings in itemsets.items()
            for skill in frequent_skills
            if skill > bundle[-1]
            and len(matches := postings & postings_by_skill[skill]) >= min_support
        }
        expected += [
            (list(b), size, len(p), len(p) / len(skill_sets))
            for b, p in itemsets.items()
        ]
    assert_same_rows(networks.frequent_skill_bundles(spark, data_dir), expected)


def test_bundle_size_is_capped_at_four_for_duplicated_long_postings(spark, tmp_path):
    postings = {
        str(posting_id): [f"s{i}" for i in range(30)] for posting_id in range(5000)
    }
    data_dir = write_tables(tmp_path, fact_skills=make_skill_rows(postings))
    bundles = sorted_rows(networks.frequent_skill_bundles(spark, data_dir))
    assert Counter(bundle[1] for bundle in bundles) == {2: 435, 3: 4060, 4: 27405}
    assert {bundle[2:] for bundle in bundles} == {(5000, 1.0)}


def test_cooccurrence_keeps_all_pairs_when_large_baskets_are_split(spark, tmp_path):
    baskets = {
        str(posting_id): [f"s{i}" for i in range(254 + posting_id)]
        for posting_id in range(8)
    }
    data_dir = write_tables(tmp_path, fact_skills=make_skill_rows(baskets))
    expected = run_sql(data_dir, expected_sql(networks.skill_cooccurrence))
    assert_same_rows(networks.skill_cooccurrence(spark, data_dir), expected)


def test_similar_postings_match_brute_force_pairs(spark, data_dir):
    assert_same_rows(
        duplicates.approx_similar_postings(spark, data_dir), similar_pairs(data_dir)
    )


@pytest.mark.parametrize(
    ("threshold", "min_skills"), [(Fraction(4, 5), 5), (Fraction(2, 3), 2)]
)
def test_similar_postings_with_varied_sizes_and_duplicates(
    spark, tmp_path, threshold, min_skills
):
    rng = random.Random(11)
    postings = {f"copy{i}": list("abcdef") for i in range(600)} | {
        "near": list("abcde")
    }
    for length in (4, 6, 7, 11, 16, 27, 30, 34, 90, 215, 260):
        pool = [f"s{i}" for i in rng.sample(range(300), length)]
        for variant in range(12):
            postings[f"{length}-{variant}"] = rng.sample(
                pool, rng.randint(length * 3 // 4, length)
            )
    data_dir = write_tables(tmp_path, fact_skills=make_skill_rows(postings))
    actual_df = duplicates.approx_similar_postings(
        spark, data_dir, min_jaccard=threshold, min_skills=min_skills
    )
    assert_same_rows(actual_df, similar_pairs(data_dir, threshold, min_skills))
