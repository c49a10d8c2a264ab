"""Test that occupation scoring does not shuffle the model weights once per posting."""

import re

import pytest

from jobmart.models import occupation
from tests.builders import catalogued, make_skill_rows, write_tables
from tests.compare import sorted_rows


@pytest.fixture
def data_dir(tmp_path) -> str:
    skills_by_snapshot = {
        "AA_2025_1": {"x1": "ab", "x2": "ac", "y1": "cd"},
        "AA_2026_1": {"x3": "abz", "x4": "z", "y2": "cdz"},
    }
    return write_tables(
        tmp_path,
        dim_snapshot=catalogued(*skills_by_snapshot),
        dim_esco_occupation=[
            {"idesco_level_5": code, "idesco_level_4": code} for code in "xy"
        ],
        fact_postings=[
            {
                "snapshot_id": snapshot_id,
                "general_id": posting_id,
                "idesco_level_5": posting_id[0],
            }
            for snapshot_id in skills_by_snapshot
            for posting_id in skills_by_snapshot[snapshot_id]
        ],
        fact_skills=[
            row
            for snapshot_id in skills_by_snapshot
            for row in make_skill_rows(skills_by_snapshot[snapshot_id], snapshot_id)
        ],
    )


def test_small_model_is_not_shuffled_with_postings(spark, data_dir, intermediates):
    predictions = sorted_rows(occupation.classify_occupation(spark, data_dir))
    assert [row[3] for row in predictions] == ["x", "x", "y"]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", intermediates[-1])
    assert shuffle_inputs and not any("gain" in columns for columns in shuffle_inputs)


def test_predictions_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, configure, data_dir, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(occupation, "_BROADCAST_PAIRS", 0)
    predictions = sorted_rows(occupation.classify_occupation(spark, data_dir))
    assert [row[3] for row in predictions] == ["x", "x", "y"]
