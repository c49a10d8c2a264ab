"""Test that monthly skill demand is computed in bounded memory."""

import re

from jobmart import open_tables
from jobmart.jobs.upkeep import skill_demand
from jobmart.schema import SKILL
from tests.builders import catalogued, make_skill_rows, write_tables
from tests.compare import assert_same_rows


def test_deduplicates_without_grouping_by_posting_and_skill(
    spark, tmp_path, plan_of, ten_rows_a_task
):
    posting_ids = [str(i) for i in range(100)]
    postings = [
        {"snapshot_id": "AA_2025_1", "general_id": posting_id, "idesco_level_5": code}
        for posting_id in posting_ids
        for code in ("x", "x", None)
    ]
    data_dir = write_tables(
        tmp_path,
        dim_snapshot=catalogued("AA_2025_1"),
        fact_postings=postings,
        fact_skills=make_skill_rows(dict.fromkeys(posting_ids, "aab")),
    )
    tables = open_tables(spark, data_dir)
    demand = skill_demand(tables, tables.calendar().drop("region_code"))
    plan = plan_of(demand)
    assert "hashpartitioning(snapshot_id, general_id, 60)" in plan
    assert not re.search(f"Keys .*general_id.*{SKILL}", plan)
    assert_same_rows(
        demand, [(2025, 1, code, key, 100) for code in ("x", None) for key in "ab"]
    )
