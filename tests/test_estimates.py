"""Test sketch error bounds and the correctness of exact quantiles."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from jobmart.analytics.employers import approx_top_employers
from jobmart.analytics.pay import approx_salary_quantiles
from jobmart.analytics.skills import approx_skill_reach, merge_reach_summaries
from jobmart.operators.quantiles import describe
from jobmart.schema import SKILL
from tests.builders import write_tables
from tests.compare import (
    assert_same_rows,
    read_labelled_postings,
    sorted_rows,
    read_stored_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write one region with too many distinct names, postings and salaries for any sketch to be exact."""
    rng = random.Random(2)
    names = ["agency"] * 20_000 + ["just in"] * 600 + ["just out"] * 539
    names += [f"firm {i}" for i in range(60_000 - len(names))]
    rng.shuffle(names)
    rows = [
        {
            "snapshot_id": f"AA_{2025 + i // 40_000}_1",
            "general_id": str(i % 40_000 or ""),
            "region_code": "AA",
            "companyname": name,
            "salaryvalue": rng.lognormvariate(10, 1),
            SKILL: f"s{i % 4}",
        }
        for i, name in enumerate(names)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), fact_postings=rows, fact_skills=rows
    )


def exact_reach(data_dir: str, year: str) -> list[tuple]:
    postings = read_labelled_postings(data_dir)
    postings_by_skill = defaultdict(list)
    for snapshot_id, posting_id, skill in map(
        dict.values, read_stored_rows(data_dir, "fact_skills")
    ):
        if year in snapshot_id:
            name = postings.get((snapshot_id, posting_id), {}).get("companyname")
            postings_by_skill[skill].append((posting_id, name))
    return sorted_rows(
        (skill, len(rows), len(dict(rows)), len({name for _, name in rows if name}))
        for skill, rows in postings_by_skill.items()
    )


def test_skill_reach_is_within_tolerance_for_all_and_filtered_snapshots(
    spark, data_dir, tmp_path
):
    summary_dir = str(tmp_path / "summaries")
    overall_df = approx_skill_reach(spark, data_dir, summary_dir=summary_dir)
    single_year_df = merge_reach_summaries(
        spark.read.parquet(summary_dir).filter("snapshot_id LIKE '%2025%'")
    )
    for estimates, year in (
        (sorted_rows(overall_df), ""),
        (sorted_rows(single_year_df), "2025"),
    ):
        expected = exact_reach(data_dir, year)
        assert [row[:2] for row in estimates] == [row[:2] for row in expected]
        for column_index in (2, 3):
            exact_counts = np.array([row[column_index] for row in expected])
            errors = np.abs([row[column_index] for row in estimates] - exact_counts)
            assert (errors <= np.maximum(0.15 * exact_counts, 3)).all() and not errors[
                exact_counts == 0
            ].any()
            assert (errors <= np.maximum(0.05 * exact_counts, 2)).sum() >= 0.95 * len(
                exact_counts
            )


def test_salary_percentile_rank_error_is_within_one_percent(spark, data_dir):
    estimates_by_group = defaultdict(list)
    for region, sector, *estimate in sorted_rows(
        approx_salary_quantiles(spark, data_dir)
    ):
        estimates_by_group[region, sector].append(estimate)
    salaries_by_group = defaultdict(list)
    for row in read_labelled_postings(data_dir).values():
        if row["pay"]:
            salaries_by_group[row["region_code"], row["idmacro_sector"]].append(
                row["pay"]
            )
    assert estimates_by_group.keys() == salaries_by_group.keys()
    for group in salaries_by_group:
        values = np.array(salaries_by_group[group])
        percentiles, counts, salaries = zip(*estimates_by_group[group])
        assert percentiles == (10, 25, 50, 75, 90) and set(counts) == {len(values)}
        assert list(salaries) == sorted(salaries) and set(salaries) <= set(values)
        for percentile, salary in zip(percentiles, salaries):
            assert 100 * (values <= salary).mean() >= percentile - 1
            assert 100 * (values < salary).mean() <= percentile + 1


def test_top_employers_include_all_heavy_hitters_within_error_bounds(spark, data_dir):
    named_postings = [
        row for row in read_stored_rows(data_dir, "fact_postings") if row["companyname"]
    ]
    region_totals = Counter(row["region_code"] for row in named_postings)
    exact_counts = Counter(
        (row["region_code"], row["companyname"]) for row in named_postings
    )
    actual = sorted_rows(approx_top_employers(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        k for k, n in exact_counts.items() if 100 * n >= region_totals[k[0]]
    }
    for region, name, estimate, n_named in actual:
        assert n_named == region_totals[region]
        assert exact_counts[region, name] >= 0.009 * n_named
        assert abs(estimate - exact_counts[region, name]) <= 0.001 * n_named


def test_exact_quantiles_of_groups_that_span_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(4)
    groups = {
        "both signs": rng.normal(0, 1e6, 1001),
        "crowded": rng.normal(30_000, 0.01, 500),
        "repeats": rng.integers(0, 3, 400).astype(float),
        "two": np.array([1.0, 1e9]),
        None: np.array([5.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = spark.createDataFrame([*rows, ("nothing", None)], "name string, amount double")
    quantiles = {f"q{i}": q for i, q in enumerate((0, 0.1, 1 / 3, 0.5, 0.999, 1))}
    expected = [
        (name, len(v) + 1, len(v), v.mean(), *np.quantile(v, list(quantiles.values())))
        for name, v in groups.items()
    ]
    actual_df = describe(df, ["name"], col("amount"), quantiles)
    assert_same_rows(actual_df, [*expected, ("nothing", 1, 0, *[None] * 7)])
