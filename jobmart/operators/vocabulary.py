"""Dictionary-encode skill keys as integers for operations that process each skill many times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, shiftright

from jobmart.operators.counting import count_rows
from jobmart.schema import POSTING_KEY, SKILL
from jobmart.sources.scratch import ScratchTable


def add_row_index(df: DataFrame, *order_by: str | Column) -> ScratchTable:
    """Add a contiguous zero-based index ``code`` without moving all rows to a single partition.

    The index follows ``order_by``, which must be a total order, or the input order if omitted.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = ScratchTable(
        ordered.withColumn("code", monotonically_increasing_id()), highest=F.max("code")
    )
    if indexed.metrics["highest"] in (None, indexed.n_rows - 1):
        return indexed
    # ``monotonically_increasing_id`` stores the partition id above the lower 33 bits.
    tagged = indexed.rows.withColumn("part", shiftright("code", 33))
    stats = tagged.groupBy("part").agg(
        F.min("code").alias("lowest"), count("*").alias("size")
    )
    n_preceding = F.sum("size").over(Window.orderBy("part")) - col("size")
    offsets = stats.select("part", (col("lowest") - n_preceding).alias("gap"))
    contiguous = tagged.join(offsets, "part").withColumn(
        "code", col("code") - col("gap")
    )
    return ScratchTable(contiguous.drop("part", "gap"))


class Vocabulary:
    """Map skill keys to integers. ``entries`` holds each key, its ``n_postings`` and its ``code``.

    Codes are assigned from 0 by ``order_by`` and then by key, so by default they preserve key order.
    """

    def __init__(self, skills: DataFrame, *order_by: str | Column):
        indexed = add_row_index(count_rows(skills, SKILL), *order_by, SKILL)
        self.size = indexed.n_rows
        self.entries = indexed.rows.withColumn("code", col("code").cast("int"))

    def encode(self, skills: DataFrame, min_postings: int = 1) -> DataFrame:
        """Replace keys with codes, dropping unknown skills and those below ``min_postings``."""
        frequent_skills = self.entries.filter(col("n_postings") >= min_postings)
        return skills.join(frequent_skills, SKILL).select(
            *POSTING_KEY, col("code").alias(SKILL)
        )

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with their skill keys."""
        decoded = df
        for column in columns:
            lookup = self.entries.select(
                col("code").alias(column), col(SKILL).alias("key")
            )
            decoded = (
                decoded.join(lookup, column)
                .drop(column)
                .withColumnRenamed("key", column)
            )
        return decoded.select(df.columns)
