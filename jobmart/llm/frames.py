"""DataFrame helpers shared by the corpus operators."""

import pickle
import string

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, translate

from jobmart.execution import repartition_if_small, union_all
from jobmart.llm.batches import BATCH_BYTES
from jobmart.sources.scratch import ScratchTable

_MAX_BROADCAST_IDS = 2_000_000


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition small inputs to use every core, and cap the Arrow batch size.

    The cap lowers a session-wide setting. At Spark's default, the JVM and Python copies of a
    single batch use about 256 MB per task.
    """
    spark = df.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return repartition_if_small(df, share=1)


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str, null_text: str | None = ""
) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions. Null text becomes ``null_text``."""
    text = coalesce(col(text_column).cast("string"), lit(null_text))
    return prepare_for_python_udf(
        documents.select(col(id_column).cast("long"), text).toDF("id", "text")
    )


def wrap_rows_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct so its columns cannot collide with ``extra_columns``.

    Use ``select("row.*")`` to restore the original rows.
    """
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def build_id_lookup(ids: DataFrame) -> DataFrame:
    """Return the distinct ids across all columns as ``id``, for semi- or anti-joining large rows.

    The ids are counted first and broadcast if they fit in 16 MB, to avoid shuffling those rows.
    """
    lookup = ScratchTable(
        union_all(ids.select(name).toDF("id") for name in ids.columns).distinct()
    )
    return (
        broadcast(lookup.rows) if lookup.n_rows <= _MAX_BROADCAST_IDS else lookup.rows
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
