"""Test that imported facts are validated and written in bounded memory."""

from jobmart import Warehouse, import_checked


def test_key_validation_and_write_partitions_scale_with_row_count(
    spark, tmp_path, intermediates, ten_rows_a_task
):
    n_partitions = 3 * max(spark.sparkContext.defaultParallelism, 8)
    facts = spark.range(10 * n_partitions).selectExpr(
        "'AA_2025_1' AS snapshot_id",
        "string(id) AS general_id",
        "'s' AS idescoskill_level_3",
    )
    warehouse = Warehouse.initialise(spark, str(tmp_path))
    assert import_checked(warehouse, {"fact_skills": facts}).accepted
    (audit_plan,) = intermediates
    before_shuffle, shuffle, _ = audit_plan.partition(
        f"key, {n_partitions}), REPARTITION_BY_NUM"
    )
    assert shuffle and "partial_count" not in before_shuffle
    assert len(warehouse.skills().inputFiles()) == n_partitions
    assert warehouse.skills().count() == 10 * n_partitions
