import random
from pathlib import Path

import pytest

from jobmart.llm.jobs import document_shards
from jobmart.llm.sharding import ShardDirectory
from tests.compare import assert_same_rows, read_stored_rows
from tests.llm.corpora import edge_case_documents, table


def reference_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Return (doc_id, shard_id) for each (doc_id, hash bits, size) row."""
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [(doc_id, int(f"1{prefix}", 2)) for doc_id, _, _ in rows]
    return [
        assignment
        for child_prefix in (f"{prefix}0", f"{prefix}1")
        for assignment in reference_shards(
            [r for r in rows if r[1].startswith(child_prefix)], max_bytes, child_prefix
        )
    ]


def make_skewed_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(10)
    return [
        (n, "é" * (999 if n % 97 == 0 else rng.randrange(20))) for n in range(n_rows)
    ]


def test_shards_match_recursive_bucket_splitting(spark):
    documents = table(spark, [*make_skewed_rows(2000), *edge_case_documents()])
    hashed_df = documents.selectExpr(
        "doc_id",
        "lpad(bin(xxhash64(0, doc_id, text)), 64, '0')",
        "ifnull(octet_length(text), 0)",
    )
    directory = ShardDirectory(documents, 2000)
    assignments = directory.assigned().select("doc_id", "shard_id")
    assert_same_rows(assignments, reference_shards(hashed_df.collect(), 2000))
    oversized = directory.manifest().filter("oversized").collect()
    assert [shard.shard_rows for shard in oversized] == [1, 1]


def test_corpus_growth_only_splits_existing_shards(spark):
    def assign_shards(n_rows: int) -> dict[int, int]:
        directory = ShardDirectory(table(spark, make_skewed_rows(n_rows)), 8000)
        return dict(directory.assigned().select("doc_id", "shard_id").collect())

    before = assign_shards(1000)
    after = assign_shards(1500)
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 1000


def test_write_preserves_rows_and_creates_one_file_per_shard(spark, tmp_path):
    documents = table(spark, edge_case_documents())
    directory = ShardDirectory(documents.selectExpr("*", "'stale' AS shard_id"), 40_000)
    assert_same_rows(directory.write(str(tmp_path)).drop("shard_id"), documents)
    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    partition_dirs = [
        file.parent.name for file in Path(tmp_path, "shards").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(
        f"shard_id={shard.shard_id}" for shard in manifest
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        directory.write(str(tmp_path))


def test_job_reports_document_and_shard_sizes(spark, sample_dir):
    assignments = document_shards(spark, sample_dir, max_bytes=200_000)
    documents = read_stored_rows(sample_dir, "documents")
    sizes = [(row["doc_id"], len((row["text"] or "").encode())) for row in documents]
    assert_same_rows(assignments.select("doc_id", "n_bytes"), sizes)
    shards = assignments.groupBy("shard_id", "shard_bytes").sum("n_bytes").collect()
    assert all(reported == actual <= 200_000 for _, reported, actual in shards)
