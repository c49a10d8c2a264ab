"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and takes the previous stage's full output.
All stages but the last return rows of ``docs`` unmodified. Empty input produces empty output, and
extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.llm import jobs
from jobmart.llm.exact_copies import drop_exact_duplicates
from jobmart.llm.language import filter_by_language_score
from jobmart.llm.near_copies import drop_near_duplicates
from jobmart.llm.packing import estimate_group_count, pack_chunks
from jobmart.sources.scratch import ScratchScope, ScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop texts that match no language.

    Null texts, empty texts and texts with no letters are dropped. Unlabelled rows are scored on
    their text like any other; if no row is labelled, the result is empty.
    """
    return filter_by_language_score(docs, jobs.train_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Identical rows are also reduced to one. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked if they share 80% of their five-word shingles. Rows with no words or no id
    are never linked and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row zero to three times with its id.

    Null is treated as a separate source, and a source with no words contributes no rows.
    """
    return jobs.build_default_mix(docs).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its ``token_ids`` and position in a 1,024-token sequence.

    Every copy of a repeated document is packed. Null text yields only the end-of-document token.
    """
    return pack_chunks(jobs.build_training_chunks(docs), estimate_group_count(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared folder, so losing an executor only
    recomputes part of one stage. Each checkpoint is released as soon as the next one is complete.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        with ScratchScope() as scope:
            previous, checkpoint = checkpoint, scope.keep(
                ScratchTable(stage(spark, docs, sf_dir))
            )
        if previous:
            previous.discard()
        docs = checkpoint.rows
    return docs
