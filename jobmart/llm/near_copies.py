"""Near-duplicate detection with a MinHash LSH forest.

Documents with identical shingle sets are deduplicated before the search. The forest generates
candidate pairs, and those whose full sets meet the similarity threshold become graph edges. Pairs
are verified in three passes, each skipping pairs that are already connected, so a large cluster
costs about one comparison per member:

1. each document against its candidate with the smallest id;
2. all remaining candidate pairs;
3. an exact search over documents in overflowing regions, where the forest only considered
   neighbours.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    size,
)

from jobmart.execution import union_all
from jobmart.llm import forest
from jobmart.llm.frames import wrap_rows_in_struct, select_id_and_text, build_id_lookup
from jobmart.llm.groups import DuplicateGroups, components
from jobmart.llm.shingles import build_shingle_sets, filter_pairs_by_jaccard
from jobmart.sources.scratch import ScratchScope, ScratchTable, materialise

# The forest misses a pair only if all of its shared regions overflow. At a similarity of 0.8, fewer
# than one pair in 10,000 shares so few regions that the exact search could also miss it.
_MIN_OVERFLOW_TREES = 4


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_size: int = 16,
    slice_size: int = 50_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

    The full text is split on ASCII whitespace, with ASCII letters lowercased. Two documents share
    an edge if the Jaccard similarity of their shingle sets is at least ``threshold``; the forest is
    tuned for 0.7 and above. ``component_id`` is the smallest id in the connected component, and
    that document is ``kept``. See :func:`forest.search` for ``region_size`` and ``slice_size``.

    A text with fewer than ``shingle_words`` words yields one shingle. Rows with a null id or a null
    or blank text never match and are kept. Rows with the same id are all returned, but form a
    single graph node. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or min(shingle_words, region_size, slice_size) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and all sizes positive"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    with ScratchScope() as scope:
        signatures = materialise(forest.compute_signatures(texts, shingle_words, seed))
        is_matchable = col("id").isNotNull() & (col("size") > 0)
        duplicate_groups = DuplicateGroups(signatures.filter(is_matchable))
        representatives = materialise(duplicate_groups.representatives())
        candidates = forest.search(representatives, threshold, region_size, slice_size)
        candidates = materialise(
            candidates.filter(f"low < high OR n_trees >= {_MIN_OVERFLOW_TREES}")
        )
        candidate_texts = texts.join(
            build_id_lookup(candidates.select("low", "high")), "id", "left_semi"
        )
        shingle_sets = materialise(build_shingle_sets(candidate_texts, shingle_words))
        overflow_ids = build_id_lookup(candidates.filter("low = high").select("low"))

        graph = _DuplicateGraph(Fraction(threshold).limit_denominator(10_000))
        pairs = candidates.filter("low < high").select("low", "high")
        initial_pairs = pairs.groupBy("high").agg(F.min("low").alias("low"))
        graph.confirm(initial_pairs, shingle_sets)
        remaining_pairs = materialise(
            graph.unconnected(pairs.join(initial_pairs, pairs.columns, "left_anti"))
        )
        graph.confirm(
            remaining_pairs,
            shingle_sets.join(build_id_lookup(remaining_pairs), "id", "left_semi"),
        )
        graph.complete(shingle_sets.join(overflow_ids, "id", "left_semi"))

        clustered = duplicate_groups.members(graph.components).select(
            "id", "size", coalesce("component", "representative").alias("component")
        )
        unmatchable = signatures.filter(~is_matchable).select("id", "size", "id")
        return scope.result(
            clustered.union(unmatchable).select(
                col("id").alias(id_column),
                col("size").alias("n_shingles"),
                col("component").alias("component_id"),
                col("id").eqNullSafe(col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the unchanged rows whose id :func:`find_near_duplicates` keeps, given ``options``."""
    clusters = find_near_duplicates(documents, id_column=id_column, **options)
    duplicate_ids = build_id_lookup(clusters.filter("NOT kept").select(id_column))
    return (
        wrap_rows_in_struct(documents, id=col(id_column))
        .join(duplicate_ids, "id", "left_anti")
        .select("row.*")
    )


class _DuplicateGraph:
    """The edges verified so far and their connected ``components``."""

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        self._links: list[ScratchTable] = []

    def confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> None:
        new_edges = ScratchTable(
            filter_pairs_by_jaccard(pairs, shingle_sets, self._threshold)
        )
        if new_edges.n_rows or not self._links:
            self._links.append(new_edges)
            edges = union_all(table.rows for table in self._links)
            self.components = components(
                edges, sum(table.n_rows for table in self._links)
            )

    def unconnected(self, pairs: DataFrame) -> DataFrame:
        labelled = self._label(self._label(pairs, "low", "of_low"), "high", "of_high")
        return labelled.filter("of_low != of_high").select("low", "high")

    def complete(self, shingle_sets: DataFrame) -> None:
        """Run an exact search to add all missing edges between these documents' components."""
        labelled = ScratchTable(self._label(shingle_sets, "id", "component"))
        if labelled.n_rows:
            self.confirm(self._all_possible(labelled.rows), labelled.rows)

    def _all_possible(self, shingle_sets: DataFrame) -> DataFrame:
        """Return all unconnected document pairs that pass prefix filtering.

        With shingles ordered by ascending frequency, the overlap of two sets is bounded by either
        set's suffix length (``rest``) from the first shared shingle, which must therefore meet the
        required overlap. Documents are paired via components to avoid self-joining large clusters.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_shingles = materialise(self._rarest_shingles(shingle_sets))
        # Size of the largest set a document could match if this were their first shared shingle.
        max_match_size = (
            col("rest") * (denominator + numerator) / numerator - col("size")
        ).alias("reach")
        postings = prefix_shingles.select(
            "shingle", "component", "id", "size", max_match_size
        )
        other_postings = postings.toDF(
            "shingle", "rival", "other_id", "other_size", "other_reach"
        )
        component_bounds = other_postings.groupBy("shingle", "rival").agg(
            F.min("other_size").alias("least_size"),
            F.max("other_reach").alias("most_reach"),
        )

        def passes_size_filter(size_column: str, bound_column: str) -> Column:
            return (col(size_column) <= col("reach")) & (
                col("size") <= col(bound_column)
            )

        probes = (
            postings.filter("size <= reach")
            .join(component_bounds, "shingle")
            .filter("component != rival")
        )
        pairs = (
            probes.filter(passes_size_filter("least_size", "most_reach"))
            .join(other_postings, ["shingle", "rival"])
            .filter(
                passes_size_filter("other_size", "other_reach")
                & (col("size") <= col("other_size"))
            )
        )
        endpoints = least("id", "other_id").alias("low"), greatest(
            "id", "other_id"
        ).alias("high")
        return pairs.select(*endpoints).distinct()

    def _rarest_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each set's prefix-filter shingles, among those found in multiple components."""
        numerator, denominator = self._threshold.as_integer_ratio()
        exploded = shingle_sets.withColumn(
            "size", size("shingles").cast("long")
        ).select("id", "component", "size", explode("shingles").alias("shingle"))
        shared_shingles = (
            exploded.groupBy("shingle")
            .agg(
                count("*").alias("n"),
                (F.min("component") < F.max("component")).alias("spans"),
            )
            .filter("spans")
        )
        frequency_window = Window.partitionBy("id").orderBy(desc("n"), "shingle")
        suffix_length = row_number().over(frequency_window).cast("long").alias("rest")
        ranked = exploded.join(materialise(shared_shingles), "shingle").select(
            *exploded.columns, suffix_length
        )
        return ranked.filter(col("rest") * denominator >= col("size") * numerator)

    def _label(self, df: DataFrame, join_key: str, label_column: str) -> DataFrame:
        labelled = df.join(
            self.components.toDF(join_key, label_column), join_key, "left"
        )
        return labelled.withColumn(label_column, coalesce(label_column, join_key))
