"""SparkSession configuration tuned for these jobs. The library also works with other sessions."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join for fact table partitions up to this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Code columns compress well, so 1 MB of shuffle data can hold 100,000 rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
    # The streaming queries never evict keys, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job adds classes to a session, and the class lookups slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A load generates more classes than the default limit of 100, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("jobmart").config(
        map={**SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
