"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = """
    id row key size draw group kept keep_id component component_id fingerprint part sha count slot
    target weight prediction score host path rule verdict vector start length offset spans notices
""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema="doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that expose name collisions and quoting bugs."""
    df = spark.createDataFrame(list(rows), schema)
    extra_cols = (
        name for name in [*CLASHING_NAMES, "dotted.name"] if name not in df.columns
    )
    return df.withColumns({name: lit(f"extra {name}") for name in extra_cols})


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(n_words)]


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    long_text = " ".join(random_words(random.Random(0), 120_000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, long_text),
        (5, "x" * 30_000),
        (6, "the same row twice"),
        (6, "the same row twice"),
        (7, "one id"),
        (7, "with two texts"),
        (None, "no id at all"),
        (None, None),
        (-(2**63), "né\u00a0à Zürich 東京 🙂\x00"),
        (2**63 - 1, "né\u00a0à Zürich 東京 🙂\x00"),
    ]


def component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
