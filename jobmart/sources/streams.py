"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from jobmart.sources.tables import FILE_SCHEMAS, table_path

_MAX_BYTES_PER_BATCH = 64 << 30


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a reader that processes a backlog in bounded micro-batches, regardless of file age.

    By default Spark skips files over a week older than the newest one, and copied files often keep
    their original modification time.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=_MAX_BYTES_PER_BATCH, maxFileAge="36500d")


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream, picking up files as they are added."""
    # The file source requires a directory unless given a glob, and a table can be a single file.
    parent, _, name = path.rpartition("/")
    return file_stream_reader(spark, schema).parquet(f"{parent}/{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` as a stream, using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), FILE_SCHEMAS[name])
