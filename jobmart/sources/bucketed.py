"""Bucketed copies of the two fact tables for heavy analytical workloads.

The warehouse partitions facts by snapshot, which makes loading or replacing a snapshot cheap but
requires a shuffle for every join of skills with postings. Bucketing both tables by posting key
incurs that shuffle once, so later joins and aggregations on that key run without one.
"""

from functools import partial

from pyspark.sql import DataFrame

from jobmart.execution import run_concurrently, get_target_parallelism
from jobmart.schema import FACT_TABLES, POSTING_KEY
from jobmart.sources.star import SELECT_ALL, Selection, StarSchema


class BucketedFacts(StarSchema):
    """A wrapper around ``source`` that reads facts from the Spark tables ``<name>_fact_*``.

    Can be passed to any report as its ``data_dir``. Later loads do not refresh the bucketed copy.
    """

    def __init__(self, source: StarSchema, name: str):
        self.spark = source.spark
        self._source = source
        self._name = name

    @classmethod
    def create(
        cls,
        source: StarSchema,
        name: str,
        output_dir: str,
        selection: Selection = SELECT_ALL,
        n_buckets: int | None = None,
    ) -> "BucketedFacts":
        """Write the selected facts under ``output_dir`` and register them in the Spark catalog.

        Each bucket is read by one task, so ``n_buckets`` defaults to the target parallelism.
        """
        n_buckets = n_buckets or get_target_parallelism(source.spark)

        def write_table(table: str, df: DataFrame) -> None:
            # Repartition on the bucket columns to write exactly one file per bucket.
            writer = df.repartition(n_buckets, *POSTING_KEY).write.format("parquet")
            bucketed_writer = writer.bucketBy(n_buckets, *POSTING_KEY).sortBy(
                *POSTING_KEY
            )
            bucketed_writer.saveAsTable(f"{name}_{table}", path=f"{output_dir}/{table}")

        facts = zip(FACT_TABLES, (source.postings(selection), source.skills(selection)))
        run_concurrently(
            source.spark, (partial(write_table, table, df) for table, df in facts)
        )
        return cls(source, name)

    def table(self, name: str) -> DataFrame:
        if name in FACT_TABLES:
            return self.spark.table(f"{self._name}_{name}")
        return self._source.table(name)

    def calendar(self) -> DataFrame:
        return self._source.calendar()
