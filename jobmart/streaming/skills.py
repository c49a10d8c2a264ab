"""Skill facts built from a stream of skill records and matched to independently arriving postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from jobmart.execution import union_all
from jobmart.operators.facts import is_skill_fact
from jobmart.schema import POSTING_KEY, SKILL, SKILL_FACT_KEY, struct_of
from jobmart.sources.scratch import materialise, resolve_output_folder
from jobmart.sources.streams import stream_table
from jobmart.streaming.base import StreamJob, aggregate_stream_keys

_FACT_SCHEMA = struct_of(*SKILL_FACT_KEY, "state")


class SkillFacts(StreamJob):
    """Maintains deduplicated skill facts and tracks whether each has a matching posting.

    Each fact is written once, in the batch where it first appears: as ``matched`` if its posting
    has arrived, otherwise as ``waiting``. A posting that arrives after some of its facts is written
    as a single ``late`` row, which resolves all of them at read time. A batch therefore never reads
    the output of earlier batches, regardless of backlog size. A stream-stream join could not report
    orphaned facts without evicting them from state and missing later matches.
    """

    def __init__(self, skills: DataFrame, postings: DataFrame, folder: str):
        # Each skill record also emits its posting's key (with a null skill). The streaming state
        # then shows whether that posting has arrived, which avoids reading earlier batches.
        skill_keys_df = skills.filter(is_skill_fact()).select(
            *POSTING_KEY, explode(array(SKILL, lit(None))).alias(SKILL)
        )
        posting_keys_df = postings.filter("general_id IS NOT NULL").selectExpr(
            *POSTING_KEY, "true AS posted"
        )
        posting_seen_at = F.min(when(col("posted"), col("batch_time")))
        is_late = (posting_seen_at > F.min("batch_time")) & (
            posting_seen_at == F.max("batch_time")
        )
        key_state_df = aggregate_stream_keys(
            union_all([skill_keys_df, posting_keys_df]),
            SKILL_FACT_KEY,
            posting_seen_at.isNotNull().alias("is_posting"),
            is_late.alias("is_late"),
        )
        updates_df = key_state_df.filter(
            col("is_posting") | (col("is_new") & col(SKILL).isNotNull())
        )
        super().__init__(updates_df.drop("is_new"), folder)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = materialise(batch_df)
        postings_df = updates_df.filter("is_posting").selectExpr(
            *POSTING_KEY, "'matched' AS state"
        )
        new_facts_df = updates_df.filter("NOT is_posting").select(SKILL_FACT_KEY)
        facts_df = new_facts_df.join(postings_df, POSTING_KEY, "left")
        late_df = updates_df.filter("is_late").selectExpr(
            *SKILL_FACT_KEY, "'late' AS state"
        )
        self.write(
            "facts",
            batch_id,
            facts_df.fillna({"state": "waiting"}).union(late_df),
            "state",
        )

    def compact(self, batch_id: str) -> None:
        state = when(col("has_posting"), "matched").otherwise("waiting").alias("state")
        self.write(
            "facts", batch_id, self.result().select(*SKILL_FACT_KEY, state), "state"
        )

    def result(self) -> DataFrame:
        facts_df = self.read("facts", _FACT_SCHEMA, self.live_batches())
        has_posting = lit(True).alias("has_posting")
        matched_df = facts_df.filter("state = 'matched'").select(
            *SKILL_FACT_KEY, has_posting
        )
        late_df = facts_df.filter("state = 'late'").select(*POSTING_KEY, has_posting)
        waiting_df = facts_df.filter("state = 'waiting'").select(SKILL_FACT_KEY)
        return matched_df.union(
            waiting_df.join(late_df, POSTING_KEY, "left").fillna(False)
        )


def stream_skill_facts(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Update and return the skill facts. ``has_posting`` is false until a fact's posting arrives."""
    skills, postings = (
        stream_table(spark, data_dir, t) for t in ("drop_skills", "drop_postings")
    )
    return SkillFacts(
        skills, postings, resolve_output_folder(spark, state_dir, "skill-facts")
    ).catch_up()
