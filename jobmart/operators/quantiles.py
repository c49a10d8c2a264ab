"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts the values and range-partitions them into *bands*. Cumulative band sizes identify
the bands that contain a target rank, and only those are ranked value by value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from jobmart.operators.counting import count_rows
from jobmart.sources.scratch import materialise


def describe(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_rows``, the non-null count ``n_values``, ``mean`` and ``quantiles`` per group.

    Quantile q lies at position q * (n - 1) of the n sorted values, and is interpolated linearly.
    Values must be finite. Null keys form their own group.
    """
    counts = count_rows(df, *keys, value.cast("double").alias("value"), name="n")
    # Wrap the grouping keys in a struct to make the join null-safe.
    banded_counts = materialise(
        counts.repartitionByRange(*keys, "value").select(
            struct(*keys).alias("group"),
            spark_partition_id().alias("band"),
            "value",
            "n",
        )
    )

    n_values = F.sum(when(col("value").isNotNull(), col("n")).otherwise(0))
    group_window = Window.partitionBy("group")
    bands = banded_counts.groupBy("group", "band").agg(
        F.sum("n").alias("n_rows"),
        n_values.alias("n_in_band"),
        F.sum(col("value") * col("n")).alias("total"),
    )
    bands = bands.select(
        "group",
        "band",
        "n_in_band",
        (
            F.sum("n_in_band").over(group_window.orderBy("band")) - col("n_in_band")
        ).alias("below"),
        F.sum("n_rows").over(group_window).alias("n_rows"),
        F.sum("n_in_band").over(group_window).alias("n_values"),
        F.sum("total").over(group_window).alias("total"),
    )

    positions = {name: (col("n_values") - 1) * q for name, q in quantiles.items()}
    is_needed = col("n_values") == 0
    for position in positions.values():
        is_needed |= (position > col("below") - 1) & (
            position < col("below") + col("n_in_band")
        )
    band_window = Window.partitionBy("group", "band").orderBy("value")
    ranked = banded_counts.join(bands.filter(is_needed), ["group", "band"]).withColumn(
        "up_to", col("below") + n_values.over(band_window)
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("up_to") > rank, col("value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    summary = ranked.groupBy("group", "n_rows", "n_values").agg(
        try_divide(F.max("total"), "n_values").alias("mean"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )
    return summary.select("group.*", "n_rows", "n_values", "mean", *quantiles)
