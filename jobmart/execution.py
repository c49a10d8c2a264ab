"""Spark execution helpers for repartitioning data and running jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# This many narrow rows use a few hundred megabytes in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across the cluster.

    Adaptive query execution (AQE) sizes partitions by bytes, and would assign a short list of
    large archives to a single task. It does not override an explicit partition count.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def estimate_partition_count(n_rows: int) -> int:
    """Estimate how many partitions ``n_rows`` rows need for each partition to fit in memory."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for steps that will sort or hash ``n_rows`` rows in total.

    Code columns take a few bytes per row in a file or a shuffle but a hundred or more in memory,
    so partitions sized by bytes hold too many rows. This scales the partition count with the row
    count instead.
    """
    return df.repartition(
        max(estimate_partition_count(n_rows), get_target_parallelism(df.sparkSession)),
        *keys,
    )


def repartition_if_small(df: DataFrame, *keys: str, share: float = 0.25) -> DataFrame:
    """Repartition a table that is too small on disk to produce enough input splits.

    A month of skill facts compresses to about a megabyte, and would be joined and denormalised on
    one core. A table large enough to occupy ``share`` of the cluster is returned unchanged.
    """
    spark = df.sparkSession
    n_splits = _estimate_size_bytes(df) / spark._jconf.filesOpenCostInBytes()
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores, *keys) if n_splits < n_cores * share else df


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimiser can prune from any plan."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*nulls).limit(0)
