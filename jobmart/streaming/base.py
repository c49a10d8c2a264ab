"""Exactly-once Parquet sinks for streams that need upserts as well as appends."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, desc, row_number
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from jobmart.execution import create_empty_df
from jobmart.sources.scratch import ScratchScope
from jobmart.sources.storage import CommitLog, Location

_WHOLE = "whole"


class StreamJob(ABC):
    """Base class for a streaming job that stores its state and output tables under one folder.

    Each micro-batch writes to its own folders and is then committed atomically. After a crash,
    Spark replays the last batch, which is skipped if already committed and rewritten otherwise.
    The table is compacted every ``compact_after`` batches to keep reads fast.
    """

    def __init__(self, stream_df: DataFrame, folder: str, compact_after: int = 50):
        self.compact_after = compact_after
        self.spark = stream_df.sparkSession
        self.changes = stream_df
        self.folder = Location(self.spark, folder)
        self.commits = CommitLog(self.folder)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write the changes from one micro-batch, evaluating ``batch_df`` exactly once."""

    @abstractmethod
    def compact(self, batch_id: str) -> None:
        """Rewrite the full table as a single batch that supersedes all :meth:`live_batches`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``.

        Without an interval, the query processes the available input and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def write(
        self, table: str, batch_id: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Write one batch to a table and return its rows, read back from storage."""
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.folder}/{table}/batch_id={batch_id}"
        )
        return self.read(table, df.schema, [batch_id]).select(df.columns)

    def read(
        self, table: str, schema: StructType, batch_ids: Sequence[str]
    ) -> DataFrame:
        """Read the given batches of a table, including the ``batch_id`` column."""
        schema = StructType([*schema, StructField("batch_id", StringType())])
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(
            *(f"{self.folder}/{table}/batch_id={batch_id}" for batch_id in batch_ids)
        )

    def live_batches(self) -> list[str]:
        """Return the committed batch IDs, starting from the latest compaction if there is one."""
        committed = self.commits.published()
        compaction_indices = (
            i
            for i, batch_id in enumerate(committed)
            if CommitLog.label_of(batch_id) == _WHOLE
        )
        return committed[max(compaction_indices, default=0) :]

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        committed = self.commits.published()
        if committed and CommitLog.sequence_of(committed[-1]) >= batch_number:
            # Already committed, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_id = CommitLog.attempt(batch_number, "changes")
        with ScratchScope():
            self.absorb(batch_df, batch_id)
        self.commits.publish(batch_id)
        if len(self.live_batches()) > self.compact_after:
            # The label makes the compaction sort after the "changes" batch with the same number.
            batch_id = CommitLog.attempt(batch_number, _WHOLE)
            self.compact(batch_id)
            self.commits.publish(batch_id)


class UpsertJob(StreamJob):
    """Maintains one row per ``key``.

    Uses merge-on-read: a batch writes only changed rows, and readers select the latest per key.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        super().__init__(stream_df, folder, compact_after)
        self.key = list(key)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self.upsert(batch_df, batch_id)

    def compact(self, batch_id: str) -> None:
        self.upsert(self.current(), batch_id)

    def result(self) -> DataFrame:
        return self.current()

    def upsert(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write new row versions and return them, read back from storage."""
        return self.write("rows", batch_id, df)

    def current(self) -> DataFrame:
        """Return the latest committed row for each key."""
        batch_ids = self.live_batches()
        versions_df = self.read("rows", self.changes.schema, batch_ids)
        if len(batch_ids) > 1:
            latest_first = Window.partitionBy(self.key).orderBy(desc("batch_id"))
            ranked_df = versions_df.withColumn("age", row_number().over(latest_first))
            versions_df = ranked_df.filter("age = 1")
        return versions_df.select(self.changes.columns)


def aggregate_stream_keys(
    stream_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys in each micro-batch with an ``is_new`` flag and their running aggregates.

    ``dropDuplicates`` would shuffle every row of a hot key to one task, whereas an aggregation
    combines them map-side. A key is new if all of its rows so far arrived in the same batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*key).agg(is_new, *aggregates)
