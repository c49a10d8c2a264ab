"""Test that the skill hierarchy's distinct counts are computed in bounded memory."""

from jobmart.analytics.skills import skill_hierarchy_rollup
from tests.builders import make_skill_rows, write_tables
from tests.compare import assert_same_rows


def test_partition_count_scales_linearly_with_fact_rows(
    spark, tmp_path, plan_of, ten_rows_a_task
):
    for n_postings, n_partitions in ((100, 80), (200, 160)):
        facts = make_skill_rows({str(i): "ab" for i in range(n_postings)})
        data_dir = write_tables(tmp_path / str(n_postings), fact_skills=facts)
        rollup = skill_hierarchy_rollup(spark, data_dir)
        assert f"hashpartitioning(snapshot_id, general_id, {n_partitions})" in plan_of(
            rollup
        )
    assert_same_rows(rollup, [(level, None, 400, 2, 200) for level in range(4)])
