"""Suggest skills that a posting probably needs but does not list.

A candidate's score is the sum of its co-occurrence weights ("votes") from the listed skills. Each
weight is the fraction of the listed skill's training postings that also contain the candidate. All
skills seen in training are candidates; none are pruned.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    ceil,
    col,
    desc,
    element_at,
    lit,
    size,
    struct,
)

from jobmart.models.training import FIRST_TEST_YEAR, split_by_year
from jobmart.models.vectors import top_k_per_row, sum_rows, flatten_arrays
from jobmart.operators.baskets import baskets, count_skill_pairs
from jobmart.operators.graphs import symmetrize_links
from jobmart.operators.vocabulary import Vocabulary
from jobmart.schema import POSTING_KEY, SKILL
from jobmart.sources.scratch import ScratchScope, ScratchTable
from jobmart.sources.storage import resolve_arrow_file_system
from jobmart.sources.warehouse import open_tables

log = logging.getLogger(__name__)

MAX_VOTES_IN_MEMORY = 1 << 23
# Pseudo-count of postings with no co-occurring skills, used to shrink the weights of rare skills.
_PRIOR_POSTINGS = 10
_SCORING_BATCH_SIZE = 64
_ROWS_PER_VOTE_SCAN = 200_000


def suggest_skills(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    first_test_year: int = FIRST_TEST_YEAR,
    max_votes: int = MAX_VOTES_IN_MEMORY,
) -> DataFrame:
    """Return the top ``k`` suggestions, best first, per test posting with at least three skills.

    For evaluation, each posting's middle skill in key order is held out as its ``hidden_skill``,
    and the hit rate on these skills is logged.
    """
    tables = open_tables(spark, data_dir)
    skills = split_by_year(tables, tables.skills(), first_test_year)
    middle_skill = element_at("skills", ceil(size("skills") / 2).cast("int"))
    with ScratchScope() as scope:
        model = SkillSuggester(skills.filter("is_training"), max_votes)
        test_df = (
            model.baskets(skills.filter("NOT is_training"))
            .filter(size("skills") >= 3)
            .withColumn("hidden", middle_skill)
            .withColumn("hidden_skill", col("hidden.key"))
            .withColumn("skills", array_remove("skills", col("hidden")))
        )
        predictions = scope.result(model.suggest(test_df, k))

    # Codes are ordered by descending frequency, so this is the held-out skill's baseline rank.
    baseline_rank = (
        "hidden.code - size(filter(skills.code, code -> code < hidden.code))"
    )
    hit_rates = predictions.selectExpr(
        "avg(int(array_contains(suggestions, hidden_skill)))",
        f"avg(if({baseline_rank} < {k}, 1, 0))",
    )
    log.info("hit rate %s; the commonest skills give %s", *hit_rates.first())
    return predictions.select(*POSTING_KEY, "hidden_skill", "suggestions")


class SkillSuggester:
    """A co-occurrence recommender trained on skill facts.

    Scoring with a join would produce a row for every posting and candidate skill. Instead, the
    weights are kept as a sparse table in shared storage, which tasks read directly in candidate
    blocks of at most ``max_votes`` cells. Each posting keeps a running top-k across blocks, so the
    number of blocks does not affect the result.
    """

    def __init__(self, train_df: DataFrame, max_votes: int = MAX_VOTES_IN_MEMORY):
        self._vocabulary = vocabulary = Vocabulary(train_df, desc("n_postings"))
        skill_counts = vocabulary.entries.withColumnRenamed("code", "node")
        links = symmetrize_links(count_skill_pairs(vocabulary.encode(train_df))).join(
            skill_counts, "node"
        )
        weight = (col("n_both") / (col("n_postings") + _PRIOR_POSTINGS)).cast("float")
        # A -inf diagonal excludes skills already listed. These rows also hold each candidate's key.
        diagonal = skill_counts.select(
            "node", "node", lit(-np.inf).cast("float"), SKILL
        )
        weights = diagonal.union(links.select("node", "neighbour", weight, lit(None)))
        weight_table = ScratchTable(
            weights.toDF("voter", "candidate", "vote", "key").orderBy("candidate")
        )
        block_width = max(max_votes // max(vocabulary.size, 1), 1)
        self._votes = _StoredVotes(weight_table.path, vocabulary.size, block_width)

    def baskets(self, skills: DataFrame) -> DataFrame:
        """Collect each posting's ``skills`` as sorted (key, code) structs; code is null if unseen."""
        encoded = skills.join(self._vocabulary.entries, SKILL, "left")
        return baskets(
            encoded.withColumn(SKILL, struct(col(SKILL).alias("key"), "code"))
        )

    def suggest(self, postings: DataFrame, k: int) -> DataFrame:
        """Add ``suggestions`` to rows from :meth:`baskets`. Ties prefer the more frequent skill."""
        weights = self._votes

        def add_suggestions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                suggestions = weights.best(batch["listed"], k)
                yield batch.drop_columns("listed").append_column(
                    "suggestions", suggestions
                )

        schema = postings.withColumn(
            "suggestions", lit(None).cast("array<string>")
        ).schema
        with_codes = postings.withColumn("listed", array_compact("skills.code"))
        return with_codes.mapInArrow(add_suggestions, schema)


@dataclass(frozen=True)
class _StoredVotes:
    """Executor-side reader for the stored co-occurrence weights."""

    path: str
    n_skills: int
    block_width: int

    def best(self, skill_codes: pa.ListArray, k: int) -> pa.ListArray:
        """Return the keys of the ``k`` highest-scoring candidates for each list of skill codes."""
        top_codes = np.zeros((len(skill_codes), k), np.int64)
        top_scores = np.full((len(skill_codes), k), -np.inf, np.float32)
        keys = [pa.array([], pa.string())]
        for block_start in range(0, self.n_skills, self.block_width):
            weights, block_keys = self._block(
                block_start, min(block_start + self.block_width, self.n_skills)
            )
            keys += block_keys.chunks
            for row_start in range(0, len(skill_codes), _SCORING_BATCH_SIZE):
                rows = slice(row_start, row_start + _SCORING_BATCH_SIZE)
                scores = np.hstack(
                    (
                        top_scores[rows],
                        sum_rows(weights, *flatten_arrays(skill_codes[rows])),
                    )
                )
                indices, top_scores[rows] = top_k_per_row(scores, k)
                prev_codes = np.take_along_axis(
                    top_codes[rows], indices.clip(max=k - 1), axis=1
                )
                top_codes[rows] = np.where(
                    indices < k, prev_codes, block_start + indices - k
                )
        is_valid = top_scores >= 0
        offsets = np.append(0, is_valid.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(keys).take(top_codes[is_valid])
        )

    def _block(self, start: int, end: int) -> tuple[np.ndarray, pa.ChunkedArray]:
        """Load the dense weight matrix and the keys for candidates in ``[start, end)``."""
        filesystem, path = resolve_arrow_file_system(self.path)
        filters = [("candidate", ">=", start), ("candidate", "<", end)]
        table = pq.read_table(
            path, filesystem=filesystem, filters=filters, use_threads=False
        )
        source, candidate, weight = (column.to_numpy() for column in table.columns[:3])
        weights = np.zeros((self.n_skills, end - start), np.float32)
        weights[source, candidate - start] = weight
        return weights, table.filter(source == candidate).sort_by("candidate")["key"]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches to amortise each scan of the weight table over many postings."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_VOTE_SCAN:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
