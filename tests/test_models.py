"""Test models against their baselines on held-out snapshots and check for target leakage."""

import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from jobmart.models.forecast import forecast_demand
from jobmart.models.occupation import classify_occupation
from jobmart.models.profiles import cluster_skill_profiles
from jobmart.models.salary import predict_salary
from jobmart.models.suggestions import suggest_skills
from jobmart.models.training import EmptyTrainingSetError
from tests.builders import catalogued, make_skill_rows, write_tables
from tests.compare import (
    assert_same_rows,
    read_labelled_postings,
    sorted_rows,
    read_skill_sets,
    read_stored_rows,
)

MODEL_TABLES = (
    "fact_postings",
    "fact_skills",
    "dim_snapshot",
    "dim_sector",
    "dim_esco_occupation",
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, sample_dir) -> bool:
    """Return True only for the sample dataset, since the edge-case tables are pure noise."""
    return data_dir == sample_dir


def read_catalogued_postings(data_dir: str) -> dict[tuple, dict]:
    return {
        key: row for key, row in read_labelled_postings(data_dir).items() if row["year"]
    }


def write_shuffled_tables(
    data_dir: str, output_dir: Path, transform_posting=lambda row: row
) -> str:
    """Copy the model tables with shuffled rows, applying `transform_posting` to each posting."""
    tables = {name: read_stored_rows(data_dir, name) for name in MODEL_TABLES}
    tables["fact_postings"] = list(map(transform_posting, tables["fact_postings"]))
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return write_tables(output_dir, **tables)


def test_salaries_are_predicted_for_every_holdout_posting(spark, data_dir, learnable):
    postings = read_catalogued_postings(data_dir)
    predictions = sorted_rows(predict_salary(spark, data_dir))
    holdout_rows = [
        (*key, row["pay"]) for key, row in postings.items() if row["year"] >= 2026
    ]
    assert_same_rows([row[:3] for row in predictions], holdout_rows)
    assert all(0 < row[3] < math.inf for row in predictions)
    if learnable:
        train_salaries = (row["pay"] for row in postings.values() if row["year"] < 2026)
        median_salary = statistics.median(filter(None, train_salaries))
        model_error = statistics.median(
            abs(math.log(row[3] / row[2])) for row in predictions if row[2]
        )
        baseline_error = statistics.median(
            abs(math.log(median_salary / row[2])) for row in predictions if row[2]
        )
        assert model_error <= 0.7 * baseline_error


def test_salary_predictions_ignore_holdout_labels_and_row_order(
    spark, sample_dir, tmp_path
):
    def override_holdout_salary(row: dict) -> dict:
        is_holdout = "_2026_" in row["snapshot_id"]
        return row | {"salaryvalue": 1.0, "idsalary": "1"} if is_holdout else row

    original, perturbed = (
        sorted_rows(predict_salary(spark, input_dir).drop("stated_salary"))
        for input_dir in (
            sample_dir,
            write_shuffled_tables(sample_dir, tmp_path, override_holdout_salary),
        )
    )
    assert original == perturbed


def test_salary_model_requires_at_least_one_training_example(spark, tmp_path):
    catalogue = catalogued("AA_2025_1", "AA_2026_1")
    train_row = {"snapshot_id": "AA_2025_1", "general_id": "1", "region_code": "AA"}
    train_row["salaryvalue"] = 3e4
    holdout_row = {"snapshot_id": "AA_2026_1", "general_id": "2", "region_code": "BB"}
    one_example_dir = write_tables(
        tmp_path / "one", dim_snapshot=catalogue, fact_postings=[train_row, holdout_row]
    )
    assert predict_salary(
        spark, one_example_dir
    ).first().predicted_salary == pytest.approx(3e4, rel=1e-3)
    no_examples_dir = write_tables(
        tmp_path / "none", dim_snapshot=catalogue, fact_postings=[holdout_row]
    )
    with pytest.raises(EmptyTrainingSetError):
        predict_salary(spark, no_examples_dir)


def test_occupations_are_predicted_from_skills_alone(spark, data_dir, learnable):
    skill_sets = read_skill_sets(data_dir)
    predictions = sorted_rows(classify_occupation(spark, data_dir))
    postings = {
        key: row
        for key, row in read_catalogued_postings(data_dir).items()
        if key in skill_sets
    }
    holdout_rows = [
        (*key, row["idesco_level_4"])
        for key, row in postings.items()
        if row["year"] >= 2026
    ]
    assert_same_rows([row[:3] for row in predictions], holdout_rows)
    train_label_counts = Counter(
        row["idesco_level_4"] for row in postings.values() if row["year"] < 2026
    )
    del train_label_counts[None]
    assignments = {(frozenset(skill_sets[row[:2]]), row[3]) for row in predictions}
    assert (
        len(assignments) == len(dict(assignments))
        and {row[3] for row in predictions} <= train_label_counts.keys()
    )
    if learnable:
        labelled_rows = [row for row in predictions if row[2] is not None]
        baseline_accuracy = statistics.mean(
            row[2] == train_label_counts.most_common(1)[0][0] for row in labelled_rows
        )
        assert (
            statistics.mean(row[2] == row[3] for row in labelled_rows)
            >= baseline_accuracy + 0.4
        )


def test_clustering_reduces_inertia_and_writes_profiles(
    spark, data_dir, learnable, tmp_path
):
    skill_sets = read_skill_sets(data_dir)
    predictions = sorted_rows(
        cluster_skill_profiles(spark, data_dir, profile_dir=str(tmp_path))
    )
    skill_counts = Counter(
        tuple(row.values())[:2] for row in read_stored_rows(data_dir, "fact_skills")
    )
    assert_same_rows(
        [row[:3] for row in predictions], [(*key, n) for key, n in skill_counts.items()]
    )
    assignments = {(frozenset(skill_sets[row[:2]]), row[3]) for row in predictions}
    assert len(assignments) == len(dict(assignments)) and {
        row[3] for row in predictions
    } <= set(range(20))

    sizes = Counter(row[3] for row in predictions)
    centroids = defaultdict(float)
    global_centroid = defaultdict(float)
    for *key, _, cluster in predictions:
        skills = skill_sets[tuple(key)]
        for skill in skills:
            centroids[cluster, skill] += len(skills) ** -0.5 / sizes[cluster]
            global_centroid[skill] += len(skills) ** -0.5 / len(predictions)
    assert_same_rows(spark.read.parquet(str(tmp_path / "sizes")), sizes.items())
    profiles_df = spark.read.parquet(str(tmp_path / "profiles"))
    assert_same_rows(profiles_df, [(*key, mean) for key, mean in centroids.items()])
    if learnable:
        inertia = len(predictions) - sum(
            sizes[cluster] * mean**2 for (cluster, _), mean in centroids.items()
        )
        assert inertia <= 0.94 * len(predictions) * (
            1 - sum(mean**2 for mean in global_centroid.values())
        )


def test_clusters_do_not_depend_on_row_order_or_partitions(
    spark, configure, sample_dir, tmp_path
):
    original = sorted_rows(cluster_skill_profiles(spark, sample_dir))
    configure("spark.sql.shuffle.partitions", "13")
    assert (
        sorted_rows(
            cluster_skill_profiles(spark, write_shuffled_tables(sample_dir, tmp_path))
        )
        == original
    )


def test_models_use_rare_values_of_high_cardinality_features(spark, tmp_path):
    """Distinguish ten postings whose features differ only in sectors and skills that sort last."""

    def make_rare_posting(snapshot_id: str, index: int, category: str) -> dict:
        salary = 2e4 if category == "za" else 6e4
        codes = {
            "idsector": category,
            "idesco_level_5": category if "2025" in snapshot_id else None,
        }
        return {
            "snapshot_id": snapshot_id,
            "general_id": f"{category}{index}",
            "salaryvalue": salary,
            **codes,
        }

    common_postings = [
        {"snapshot_id": "AA_2025_1", "general_id": str(i), "idsector": str(i % 2500)}
        | {"salaryvalue": 3.5e4, "idesco_level_5": "usual"}
        for i in range(15_000)
    ]
    rare_postings = [
        make_rare_posting("AA_2025_1", i, category)
        for category in ("za", "zb")
        for i in range(4)
    ]
    rare_postings += [
        make_rare_posting("AA_2026_1", 9, category) for category in ("za", "zb")
    ]
    skills_by_posting = {
        str(i): [f"s{(i * 14 + j) % 35_000}" for j in range(14)] for i in range(15_000)
    }
    skills = make_skill_rows(skills_by_posting)
    for row in rare_postings:
        skills += make_skill_rows(
            {row["general_id"]: [row["idsector"] + suffix for suffix in "123"]},
            row["snapshot_id"],
        )
    occupations = [
        {"idesco_level_5": code, "idesco_level_4": code}
        for code in ("usual", "za", "zb")
    ]
    data_dir = write_tables(
        tmp_path,
        dim_snapshot=catalogued("AA_2025_1", "AA_2026_1"),
        dim_esco_occupation=occupations,
        fact_postings=common_postings + rare_postings,
        fact_skills=skills,
    )
    low_salary, high_salary = (
        row[3] for row in sorted_rows(predict_salary(spark, data_dir))
    )
    assert low_salary < 3.1e4 and high_salary > 3.9e4
    assert [row[3] for row in sorted_rows(classify_occupation(spark, data_dir))] == [
        "za",
        "zb",
    ]


def test_skills_with_hash_collisions_get_separate_clusters(spark, tmp_path):
    keys_df = spark.range(3000).selectExpr("concat('s', id) AS key")
    buckets_df = keys_df.groupBy(pmod(xxhash64("key"), 2**17)).agg(
        F.min("key"), F.max("key")
    )
    _, skill_a, skill_b = min(
        row for row in sorted_rows(buckets_df) if row[1] != row[2]
    )
    data_dir = write_tables(
        tmp_path, fact_skills=make_skill_rows({"1": [skill_a], "2": [skill_b]})
    )
    assert (
        len({row.cluster for row in cluster_skill_profiles(spark, data_dir).collect()})
        == 2
    )


def test_suggestions_recover_held_out_skill(spark, data_dir, learnable, caplog):
    caplog.set_level("INFO", "jobmart")
    years = {
        row["snapshot_id"]: row["year"]
        for row in read_stored_rows(data_dir, "dim_snapshot")
    }
    skill_sets = {
        key: skills
        for key, skills in read_skill_sets(data_dir).items()
        if key[0] in years
    }
    skill_counts = Counter(
        skill for key in skill_sets if years[key[0]] < 2026 for skill in skill_sets[key]
    )
    skills_by_frequency = sorted(
        skill_counts, key=lambda skill: (-skill_counts[skill], skill)
    )
    predictions = sorted_rows(suggest_skills(spark, data_dir))
    holdout_sets = {
        key: sorted(s)
        for key, s in skill_sets.items()
        if years[key[0]] >= 2026 and len(s) >= 3
    }
    holdout_rows = [
        (*key, skills[math.ceil(len(skills) / 2) - 1])
        for key, skills in holdout_sets.items()
    ]
    assert_same_rows([row[:3] for row in predictions], holdout_rows)

    n_hits = n_baseline_hits = 0
    for *key, held_out_skill, suggestions in predictions:
        input_skills = skill_sets[tuple(key)] - {held_out_skill}
        candidates = [
            skill for skill in skills_by_frequency if skill not in input_skills
        ]
        assert (
            len(suggestions)
            == len(set(suggestions) & set(candidates))
            == len(candidates[:10])
        )
        n_hits += held_out_skill in suggestions
        n_baseline_hits += held_out_skill in candidates[:10]
    if learnable:
        assert n_hits >= 1.15 * n_baseline_hits
        assert caplog.records[-1].args == (
            n_hits / len(predictions),
            n_baseline_hits / len(predictions),
        )


def test_suggestions_are_unchanged_when_votes_are_batched(spark, awkward_dir):
    batched_df = suggest_skills(spark, awkward_dir, max_votes=500)
    assert_same_rows(batched_df, suggest_skills(spark, awkward_dir))


def test_suggestions_are_not_padded_with_duplicates(spark, tmp_path):
    skills = make_skill_rows({"1": "ab", "2": "c", "3": "c"}) + make_skill_rows(
        {"4": "axy"}, "AA_2026_1"
    )
    catalogue = catalogued("AA_2025_1", "AA_2026_1")
    data_dir = write_tables(tmp_path, dim_snapshot=catalogue, fact_skills=skills)
    assert sorted_rows(suggest_skills(spark, data_dir)) == [
        ("AA_2026_1", "4", "x", ["b", "c"])
    ]


def test_forecast_error_is_comparable_to_baselines(spark, data_dir, learnable):
    forecasts = sorted_rows(forecast_demand(spark, data_dir))
    catalogue = read_stored_rows(data_dir, "dim_snapshot")
    months = sorted({row["year"] * 12 + row["month"] for row in catalogue})
    counts = defaultdict(lambda: [0] * len(months))
    for row in read_catalogued_postings(data_dir).values():
        month_index = months.index(row["year"] * 12 + row["month"])
        counts[row["region_code"], row["idmacro_sector"]][month_index] += 1
    series = {key: monthly for key, monthly in counts.items() if any(monthly[:-1])}
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(*key, monthly[-1]) for key, monthly in series.items()],
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)
    if learnable:
        naive_baseline_error = sum(
            abs(monthly[-2] - monthly[-1]) for monthly in series.values()
        )
        mean_baseline_error = sum(
            abs(statistics.mean(monthly[:-1]) - monthly[-1])
            for monthly in series.values()
        )
        assert (
            sum(abs(row[3] - row[2]) for row in forecasts)
            <= 1.1 * (naive_baseline_error + mean_baseline_error) / 2
        )


def test_forecasts_do_not_leak_target_month_data(spark, sample_dir, tmp_path):
    def perturb_target_month(row: dict) -> dict:
        is_target = row["snapshot_id"].endswith("_2026_2")
        return row | {"region_code": "ITC4", "idsector": None} if is_target else row

    assert_same_rows(
        forecast_demand(
            spark, write_shuffled_tables(sample_dir, tmp_path, perturb_target_month)
        ).drop("n_actual"),
        forecast_demand(spark, sample_dir).drop("n_actual"),
    )
