"""Apply allow and block rules to URLs using a sort-merge range join.

Hosts are keyed by their reversed labels, so ``blog.example.org`` becomes ``org.example.blog.``. A
host and its subdomains then form one interval: all keys prefixed by the host's key. Intervals are
either nested or disjoint. URLs and rules are sorted together, and a single sweep tracks the open
intervals on a stack, which holds exactly the rules for the current host and its parent domains.

Keys are range-partitioned to balance URL counts, splitting a host across partitions if necessary.
Each rule is replicated to every partition its interval overlaps, so the rules are never broadcast.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    split,
    xxhash64,
)

from jobmart.execution import get_target_parallelism, union_all
from jobmart.llm.batches import Batches
from jobmart.llm.frames import ascii_lower

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
_MAX_KEY_SENTINEL = b"\xff"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules written like ``("block", "example.org/es/")`` as rows of host, path and verdict."""
    parsed = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [(host, slash + path, verdict) for verdict, host, slash, path in parsed]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for every row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. ``rules`` has the columns ``host``, ``path``
    and ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence; ties prefer a block rule, then the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules without
    a host or verdict are ignored, a null rule path is treated as empty, and duplicate rules count
    once. Null and duplicate ids are passed through, other columns are ignored, and empty input
    produces empty output.
    """
    url = coalesce(url_column, lit(""))
    urls = pages.select(
        col(id_column).cast("long").alias("id"),
        ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        xxhash64(id_column, url_column).alias("tie"),
    ).withColumn("key", _key("host"))
    intervals = (
        rules.select(ascii_lower(col("host")), coalesce("path", lit("")), "verdict")
        .toDF("host", "path", "verdict")
        .filter("host != '' AND verdict IS NOT NULL")
        .withColumn("key", _key("host"))
    )
    n_partitions = get_target_parallelism(pages.sparkSession)
    boundaries = pages.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(urls, n_partitions)
    )
    combined = union_all([urls, intervals]).withColumn(
        "range", explode(_assign_range_partitions(boundaries))
    )
    sorted_rows = combined.repartitionById(n_partitions, "range").sortWithinPartitions(
        "range", "key", col("verdict").asc_nulls_last()
    )
    result = sorted_rows.drop("tie").mapInArrow(
        partial(_sweep_rule_intervals, default),
        "id long, host string, path string, rule string, verdict string",
    )
    return result.withColumnRenamed("id", id_column)


def _key(host_column: str) -> Column:
    labels = reverse(split(host_column, r"\."))
    return concat(array_join(labels, "."), lit(".")).cast("binary")


def _compute_range_boundaries(
    urls: DataFrame, n_partitions: int
) -> list[tuple[bytes, int]]:
    """Return the lower bound of each partition after the first. These affect only load balance."""
    sample_size = n_partitions * _SAMPLES_PER_RANGE
    sample = urls.select("key", "tie").sample(
        min(sample_size / max(urls.count(), 1), 1.0), seed=0
    )
    sorted_keys = sorted(
        (bytes(key), tiebreaker) for key, tiebreaker in sample.collect()
    )
    return [
        sorted_keys[len(sorted_keys) * i // n_partitions]
        for i in range(1, n_partitions)
        if sorted_keys
    ]


def _assign_range_partitions(boundaries: Broadcast) -> Column:
    """Return a URL's single partition id, or the ids of all partitions a rule's interval overlaps."""

    def find_partitions(key: bytes, tiebreaker: int | None) -> list[int]:
        if tiebreaker is not None:
            return [bisect_right(boundaries.value, (key, tiebreaker))]
        first, last = (
            bisect_left(boundaries.value, (bound,))
            for bound in (key, key + _MAX_KEY_SENTINEL)
        )
        return list(range(first, last + 1))

    @arrow_udf("array<int>")
    def get_partition_ids(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            map(find_partitions, keys.to_pylist(), tiebreakers.to_pylist()),
            pa.list_(pa.int32()),
        )

    return get_partition_ids("key", "tie")


class _OpenInterval:
    """The rules for one host, indexed by path prefix."""

    def __init__(self, key: bytes, host: str):
        self.key = key
        self._host = host
        self._verdicts: dict[str, str] = {}
        self._lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule {self._host}{path} has the unknown verdict {verdict!r}"
            )
        if self._verdicts.get(path) != BLOCK:
            self._verdicts[path] = verdict
        if len(path) not in self._lengths:
            insort(self._lengths, len(path))

    def best_fit(self, path: str) -> tuple:
        """Return the rank, rule and verdict of the longest prefix match, or ``()`` if none."""
        for length in reversed(self._lengths):
            if length <= len(path) and (verdict := self._verdicts.get(path[:length])):
                rule = self._host + path[:length]
                return (len(rule), verdict == BLOCK, len(self._host)), rule, verdict
        return ()


def _sweep_rule_intervals(default: str, batches: Batches) -> Batches:
    stack: list[_OpenInterval] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                best_match = max(
                    (interval.best_fit(path) for interval in stack), default=()
                )
                _, rule, verdict = best_match or (None, None, default)
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_OpenInterval(key, host))
                stack[-1].add(path, verdict)
        urls = batch.select(["id", "host", "path"]).filter(batch["verdict"].is_null())
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
