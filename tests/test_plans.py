"""Test physical plan properties that matter at scale but do not show up on small datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from jobmart import BucketedFacts, Selection, Warehouse, open_tables
from jobmart.analytics import demand, networks, pay, quality, skills, trends
from jobmart.jobs import reading, staging, syncing
from jobmart.operators.similarity import skew_join
from jobmart.operators.vocabulary import add_row_index
from jobmart.sources.scratch import ScratchScope, ScratchTable, get_shared_folder
from tests.compare import assert_same_rows, sorted_rows, list_scratch_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "job",
    [
        demand.geography_rollup,
        demand.job_terms_cube,
        demand.top_occupations,
        demand.unique_postings,
        pay.salary_by_occupation,
        quality.dimension_reference_audit,
        quality.source_coverage_breaks,
        reading.adhoc_sql,
        reading.normalised_postings,
        reading.normalised_skills,
        skills.emerging_skills,
        skills.green_share_by_macro_sector,
        staging.assemble_fact_postings,
        staging.validate_drops,
        trends.monthly_demand_trend,
        trends.open_postings_by_day,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, configure, sample_dir, plan_of, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast", plan_of(job(spark, sample_dir))
    )


def test_scans_prune_label_and_file_content_columns(spark, sample_dir, plan_of):
    def get_scanned_columns(job) -> set[str]:
        return columns_read(plan_of(job(spark, sample_dir)))

    assert len(get_scanned_columns(staging.distinct_skill_facts)) == 3
    assert not get_scanned_columns(staging.assemble_fact_postings) & {
        "city",
        "sector",
        "uri",
    }
    assert "content" not in get_scanned_columns(syncing.manifest_copy_list)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(staging.dedup_latest_postings(spark, sample_dir))
    assert "partial_min" in plan and "Window" not in plan


def test_unique_postings_uses_single_scan_without_expand(spark, sample_dir, plan_of):
    plan = plan_of(demand.unique_postings(spark, sample_dir))
    assert "Expand" not in plan and plan.count("ReadSchema") == 1


@pytest.mark.parametrize(
    "job", [skills.top_skills_by_occupation, skills.skills_per_occupation]
)
def test_occupation_is_joined_at_posting_grain(
    spark, configure, sample_dir, plan_of, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    occupation_shuffle_pattern = (
        r"Input (.*)\nArguments: hashpartitioning\(idesco_level_5"
    )
    shuffle_inputs = re.findall(
        occupation_shuffle_pattern, plan_of(job(spark, sample_dir))
    )
    assert shuffle_inputs and not any("skill" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "job", [skills.top_skills_by_occupation, skills.skills_per_occupation]
)
def test_postings_are_broadcast_only_when_filtered_by_region(
    spark, sample_dir, plan_of, job
):
    assert "SortMergeJoin" in plan_of(job(spark, sample_dir))
    filtered_df = job(spark, sample_dir, selection=Selection(regions=["ITC4"]))
    assert "SortMergeJoin" not in plan_of(filtered_df)


def test_large_snapshot_is_split_and_selection_prunes_partitions(
    spark, tmp_path, plan_of
):
    facts_df = spark.range(1_601_000).selectExpr(
        "if(id < 1600000, 'BIG_2025_1', concat('AA_2025_', id % 10)) AS snapshot_id",
        "string(id) AS general_id",
        "'s' AS idescoskill_level_3",
    )
    warehouse = Warehouse.initialise(spark, str(tmp_path))
    warehouse.import_tables({"fact_skills": facts_df})
    assert len(list(tmp_path.glob("fact_skills/*/snapshot_id=BIG_*/*.parquet"))) >= 8
    assert len(list(tmp_path.glob("fact_skills/*/snapshot_id=AA_*/*.parquet"))) == 10
    selected_df = warehouse.skills(Selection(snapshots=["AA_2025_3", "AA_2099_1"]))
    assert re.search(
        r"PartitionFilters: .*snapshot_id.*AA_2025_3", plan_of(selected_df)
    )
    assert (len(selected_df.inputFiles()), selected_df.count()) == (1, 100)


def test_bucketed_facts_join_without_shuffle(
    spark, configure, sample_dir, tmp_path, plan_of
):
    # Simulate large data: the dimensions fit under this broadcast threshold but the facts do not.
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    bucketed_facts = BucketedFacts.create(
        open_tables(spark, sample_dir), "study", str(tmp_path)
    )
    posting_shuffle_pattern = re.compile(r"hashpartitioning\([^)]*general_id")
    for job in (skills.green_share_by_macro_sector, skills.skills_per_occupation):
        assert posting_shuffle_pattern.search(plan_of(job(spark, sample_dir)))
        plan = plan_of(job(spark, bucketed_facts))
        assert "SortMergeJoin" in plan and not posting_shuffle_pattern.search(plan)
        assert_same_rows(job(spark, bucketed_facts), job(spark, sample_dir))


def test_skew_join_spreads_hot_key_across_tasks(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS key", "id")
    joined_df = skew_join(
        df.toDF("key", "a"), df.toDF("key", "b"), ["key"], tile_rows=20
    )
    rows_per_task = [
        n for _, n in sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 1000 * 1000 + 2000
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = add_row_index(spark.range(500), desc("id")).rows
    assert len(indexed_df.inputFiles()) > 1
    assert sorted(sorted_rows(indexed_df)) == [(i, 499 - i) for i in range(500)]


def test_scratch_tables_are_written_to_shared_folder(spark):
    table = ScratchTable(spark.range(5), total=F.sum("id"))
    assert table.metrics == {"n_rows": 5, "total": 10}
    shared_dir = str(get_shared_folder(spark)).removeprefix("file:")
    assert all(f"{shared_dir}/scratch-" in file for file in table.rows.inputFiles())


def test_scratch_scope_keeps_only_result_and_cleans_up_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(ZeroDivisionError), ScratchScope():
        with ScratchScope() as inner_scope:
            result_df = inner_scope.result(ScratchTable(spark.range(3)).rows)
        assert (
            result_df.count() == 3
            and len(list_scratch_tables(spark) - tables_before) == 1
        )
        raise ZeroDivisionError
    assert list_scratch_tables(spark) == tables_before


def test_community_detection_cleans_up_intermediate_tables(spark, sample_dir):
    tables_before = list_scratch_tables(spark)
    result_df = networks.skill_communities(spark, sample_dir)
    assert len(list_scratch_tables(spark) - tables_before) == 1 and result_df.count()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
