"""Mix sources to target weights using capped water-filling.

A source upsampled to 2.3 epochs contributes every document twice, plus a seeded sample covering 30%
of its words. The sample takes documents in hash order, so it is within one document of the target;
Bernoulli sampling would be off by many documents.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    rint,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from jobmart.execution import repartition_if_small
from jobmart.llm.frames import wrap_rows_in_struct
from jobmart.sources.scratch import ScratchScope, materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_RANGE = 2.0**63
_MIN_BUCKET_DOCUMENTS = 256


def allocate_source_budgets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    ``budget`` defaults to the total size and is allocated in proportion to the weights. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed until no source
    exceeds its cap. Budget that no source can use is left unallocated. A null weight counts as 0.
    """
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    total_size, n_invalid = sources.agg(
        F.sum("source_size"), count_if(~weight.between(0, np.finfo(float).max))
    ).first()
    if n_invalid or not 0 < max_epochs < np.inf or (budget or 0) < 0:
        raise ValueError(
            "weights and budget must not be negative, and max_epochs must be positive"
        )
    budget = (total_size or 0) if budget is None else budget
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = (budget - capped_total) / uncapped_weight


class Corpus:
    """Documents with word counts, computed by splitting the full text on ASCII whitespace.

    ``sources`` has one row per ``source``, with ``source_size`` and ``n_documents``. A null source
    forms its own group, and a null text has zero words.
    """

    def __init__(
        self,
        documents: DataFrame,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self.documents = documents
        self.id_column = id_column
        self.source = col(source_column).cast("string")
        self.draw = shiftrightunsigned(xxhash64(lit(seed), id_column, text_column), 1)
        texts = documents.select(id_column, self.source, self.draw, text_column)
        texts = repartition_if_small(
            texts.toDF("id", "source", "draw", "text"), share=1
        )
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        self.sizes = materialise(
            texts.select("id", "source", "draw", word_count.alias("size"))
        )
        self.sources = materialise(
            self.sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), count("*").alias("n_documents")
            )
        )


class Mix:
    """A sampling plan giving the number of copies of each document needed to meet source targets.

    ``weights`` is a mapping, or a DataFrame with one ``weight`` per ``source``; sources without a
    weight are excluded. See :func:`allocate_source_budgets` for the targets. A document appears at
    most ``ceil(max_epochs)`` times. Sampling is deterministic given the rows and the corpus seed.

    Duplicate rows (same id, text and source) are all counted and get the same number of copies. Ids
    may be null. Other columns are ignored, and a corpus with no rows or words yields an empty mix.
    """

    def __init__(
        self,
        corpus: Corpus,
        weights: Mapping[str | None, float] | DataFrame,
        budget: float | None = None,
        max_epochs: float = 3,
    ):
        self._corpus = corpus
        if isinstance(weights, Mapping):
            weight_rows = [
                (source, float(weight)) for source, weight in weights.items()
            ]
            spark = corpus.sources.sparkSession
            weights = spark.createDataFrame(weight_rows, "source string, weight double")
        weights = weights.select("source", col("weight").cast("double"))
        with ScratchScope() as scope:
            weighted_sources = materialise(_join_on_source(corpus.sources, weights))
            targets = allocate_source_budgets(weighted_sources, budget, max_epochs)
            epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
            plan = targets.withColumn("epochs", epochs)
            self._plan = scope.result(_compute_epoch_cutoffs(corpus.sizes, plan))

    def allocation(self) -> DataFrame:
        """Return each row's id, ``size``, ``taken`` and ``n_copies``, with its source's totals."""
        return _join_on_source(self._corpus.sizes, self._plan).select(
            col("id").alias(self._corpus.id_column),
            "size",
            "source_size",
            "target",
            (col("size") * _n_copies()).alias("taken"),
            _n_copies().alias("n_copies"),
            "source",
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated ``n_copies`` times, unchanged."""
        corpus = self._corpus
        keyed_rows = wrap_rows_in_struct(
            corpus.documents, source=corpus.source, draw=corpus.draw
        )
        repeats = explode(array_repeat(lit(0), _n_copies().cast("int")))
        return (
            _join_on_source(keyed_rows, self._plan)
            .select("row", repeats)
            .select("row.*")
        )


def _join_on_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    lookup = source_df.withColumnRenamed("source", "known")
    return df.join(lookup, expr("source <=> known"), "left").drop("known")


def _sampling_bucket() -> Column:
    return floor(col("draw") / _HASH_RANGE * col("n_bands"))


def _n_copies() -> Column:
    in_cutoff_sample = when(
        _sampling_bucket() == col("last_band"),
        array_contains("last_draws", col("draw")),
    )
    has_extra_copy = coalesce(
        in_cutoff_sample, _sampling_bucket() < col("last_band"), lit(False)
    )
    return col("epochs") + has_extra_copy.cast("long")


def _compute_epoch_cutoffs(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each fractional epoch's cutoff bucket (``last_band``) and its sample (``last_draws``).

    A source's n hashes are split by range into about sqrt(n) buckets. A cumulative sum over the
    buckets locates the cutoff, so only that bucket is scanned document by document.
    """
    docs_per_bucket = greatest(sqrt("n_documents"), lit(_MIN_BUCKET_DOCUMENTS))
    n_buckets = ceil(col("n_documents") / docs_per_bucket)
    fractional_budget = rint(col("target") - col("epochs") * col("source_size")).cast(
        "long"
    )
    plan = plan.withColumns({"n_bands": n_buckets, "wanted": fractional_budget})
    fractional_plan = plan.select("source", "n_bands", "wanted")
    bucketed = (
        _join_on_source(sizes, fractional_plan)
        .filter("wanted > 0")
        .withColumn("band", _sampling_bucket())
    )
    bucket_sizes = bucketed.groupBy("source", "wanted", "band").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("band")
    ) - col("size")
    cutoff_buckets = (
        bucket_sizes.withColumn("room", col("wanted") - preceding_size)
        .filter("room > 0 AND room <= size")
        .selectExpr("source", "band AS last_band", "room")
    )
    cutoff_samples = (
        _join_on_source(bucketed, materialise(cutoff_buckets))
        .filter("band = last_band")
        .groupBy("source", "last_band", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .applyInArrow(
            _fill_remaining_budget,
            "source string, last_band long, last_draws array<long>",
        )
    )
    return _join_on_source(plan, cutoff_samples)


def _fill_remaining_budget(band: pa.Table) -> pa.Table:
    """Fill greedily in hash order, then add the smallest skipped item if it reduces the error."""
    remaining = band["room"][0].as_py()
    selected = []
    skipped = []
    for doc_hash, size in sorted(
        zip(band["draw"].to_pylist(), band["size"].to_pylist())
    ):
        if size <= remaining:
            selected.append(doc_hash)
            remaining -= size
        else:
            skipped.append((size, doc_hash))
    if skipped and min(skipped)[0] < 2 * remaining:
        selected.append(min(skipped)[1])
    hashes = pa.array([selected], pa.list_(pa.int64()))
    return (
        band.select(["source", "last_band"])
        .slice(0, 1)
        .append_column("last_draws", hashes)
    )
