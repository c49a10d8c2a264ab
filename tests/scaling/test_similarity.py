"""Test the shuffle behaviour of the posting similarity search."""

import re
from fractions import Fraction

from jobmart.operators.similarity import find_similar_postings
from jobmart.schema import WAREHOUSE_SCHEMAS
from tests.builders import make_skill_rows
from tests.compare import assert_same_rows


def test_all_signatures_are_shuffled_only_once(spark, configure, intermediates):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skills_by_posting = {"1": "abcde", "2": "abcde", "3": "abcdef", "4": "abcdxy"}
    skills = spark.createDataFrame(
        make_skill_rows(skills_by_posting), WAREHOUSE_SCHEMAS["fact_skills"]
    )
    pairs = find_similar_postings(skills, Fraction(4, 5), 5).drop("snapshot_id")
    assert_same_rows(
        pairs, [("1", "2", 5, 1.0), ("1", "3", 5, 5 / 6), ("2", "3", 5, 5 / 6)]
    )
    signature_plans = "".join(
        plan for plan in intermediates if "xxhash64(snapshot_id" in plan
    )
    assert len(re.findall(r"hashpartitioning\(signature", signature_plans)) == 1
