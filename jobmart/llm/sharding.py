"""Partition a corpus into size-bounded shards using extendible hashing.

A shard contains all rows whose hash starts with its bit prefix. Starting from a single shard, any
shard over the size limit is split on the next bit without affecting the others. As the corpus
grows, each shard is therefore either retained or split, and rows never move between old shards.

A ``shard_id`` is the binary number formed by a leading 1 followed by the prefix, so shard n splits
into 2n and 2n + 1.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from jobmart.execution import repartition_for_parallelism, union_all
from jobmart.llm.frames import wrap_rows_in_struct
from jobmart.sources.scratch import ScratchScope, ScratchTable

_HASH_BITS = 62
_SPARE_BITS = 4


class ShardDirectory:
    """Assigns rows to shards that each hold at most ``max_bytes`` of UTF-8 text.

    The directory is a distributed table with one slot per occupied prefix at a global depth. Slots
    that are still too large at that depth are resolved in an additional, deeper directory page.

    The hash covers ``seed``, id and text, so null ids and duplicate texts are distributed like
    other rows. A null text counts as zero bytes. Unsplittable data over the limit (a single text,
    or rows with identical id and text) gets its own shard, marked ``oversized``. Empty input
    produces no shards.
    """

    def __init__(
        self,
        documents: DataFrame,
        max_bytes: int,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        self._documents = documents
        self._max_bytes = max_bytes
        row_hash = xxhash64(lit(seed), id_column, text_column)
        self._key = shiftrightunsigned(row_hash, 64 - _HASH_BITS).bitwiseOR(
            1 << _HASH_BITS
        )
        self._pages: dict[int, DataFrame] = {}
        with ScratchScope() as scope:
            sizes = documents.select(self._key, text_bytes(text_column)).toDF(
                "key", "n_bytes"
            )
            min_depth = 0
            while True:
                pending = ScratchTable(sizes, n_bytes=F.sum("n_bytes"))
                n_shards = (pending.metrics["n_bytes"] or 0) // max_bytes + 1
                depth = min(
                    min_depth + math.ceil(math.log2(n_shards)) + _SPARE_BITS, _HASH_BITS
                )
                slots = self._page(pending.rows, min_depth, depth)
                page = scope.keep(ScratchTable(slots, n_placed=F.sum("n_rows")))
                self._pages[depth] = page.rows
                if pending.n_rows == (page.metrics["n_placed"] or 0):
                    break
                sizes = pending.rows.join(
                    page.rows, _hash_prefix(depth) == col("slot"), "left_anti"
                )
                min_depth = depth + 1

    def manifest(self) -> DataFrame:
        """Return the prefix, depth, byte and row counts and ``oversized`` flag per ``shard_id``."""
        slots = union_all(self._pages.values())
        shards = slots.groupBy("shard_id").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows")
        )
        prefix = substring(F.bin("shard_id"), 2, _HASH_BITS)
        return shards.select(
            "shard_id",
            prefix.alias("prefix"),
            length(prefix).alias("local_depth"),
            "shard_bytes",
            "shard_rows",
            (col("shard_bytes") > self._max_bytes).alias("oversized"),
        )

    def assigned(self) -> DataFrame:
        """Return all rows with their ``shard_id``, replacing any existing column of that name."""
        return self._unboxed(self._looked_up())

    def write(self, folder: str) -> DataFrame:
        """Write each shard as one Parquet file, in hash order, and return the rows as written.

        ``folder`` must be new. Shards go to ``shards/shard_id=<n>``; ``manifest`` is written last.
        """
        partitioned = repartition_for_parallelism(
            self._looked_up(), "shard_id"
        ).sortWithinPartitions("shard_id", "key")
        df = self._unboxed(partitioned)
        df.write.partitionBy("shard_id").parquet(f"{folder}/shards", compression="zstd")
        self.manifest().write.parquet(f"{folder}/manifest")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/shards")

    def _page(self, sizes: DataFrame, min_depth: int, depth: int) -> DataFrame:
        """Map slots at ``depth`` to their shortest prefix needing no split, omitting the rest."""
        aggregations = (
            F.sum("n_bytes").alias("n_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        slots = (
            sizes.select(_hash_prefix(depth), "n_bytes", "key", "key")
            .toDF("slot", "n_bytes", "low", "high")
            .groupBy("slot")
            .agg(*aggregations, count("*").alias("n_rows"))
        )
        prefixes = array(
            *(shiftright("slot", bits) for bits in range(depth - min_depth + 1))
        )
        slot_prefixes = slots.withColumn("shard_id", explode(prefixes))
        buckets = slot_prefixes.groupBy("shard_id").agg(*aggregations)
        eligible_buckets = buckets.filter(
            (col("n_bytes") <= self._max_bytes) | expr("low = high")
        )
        return (
            slot_prefixes.join(eligible_buckets, "shard_id", "left_semi")
            .groupBy("slot", "n_bytes", "n_rows")
            .agg(F.min("shard_id").alias("shard_id"))
        )

    def _looked_up(self) -> DataFrame:
        df = wrap_rows_in_struct(
            self._documents, key=self._key, shard_id=lit(None).cast("long")
        )
        for depth, page in self._pages.items():
            entries = page.selectExpr("slot", "shard_id AS found")
            df = df.join(entries, _hash_prefix(depth) == col("slot"), "left").select(
                "row", "key", coalesce("shard_id", "found").alias("shard_id")
            )
        return df

    def _unboxed(self, df: DataFrame) -> DataFrame:
        columns = [
            name for name in self._documents.columns if name.lower() != "shard_id"
        ]
        return df.select(
            *(col("row")[name].alias(name) for name in columns), "shard_id"
        )


def text_bytes(text_column: str) -> Column:
    """Return the text size in bytes (0 for null), as counted towards the shard limit."""
    return coalesce(octet_length(text_column), lit(0)).cast("long")


def _hash_prefix(depth: int) -> Column:
    return shiftright("key", _HASH_BITS - depth)
