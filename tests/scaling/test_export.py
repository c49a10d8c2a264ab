"""Denormalised rows are much larger than fact rows, so sorting must precede the dimension joins."""

import re

from jobmart import open_tables, wide_tables


def test_facts_are_sorted_before_dimension_joins(spark, awkward_dir, plan_of):
    sorted_tables = wide_tables(open_tables(spark, awkward_dir), in_id_order=True)
    for df, label_column in (
        (sorted_tables.postings, "macro_region"),
        (sorted_tables.skills, "DESCRIPTION"),
    ):
        sort_inputs = re.findall(r"\) Sort\nInput (.*)", plan_of(df))
        assert sort_inputs and not any(
            label_column in columns for columns in sort_inputs
        )
        ids = [row.general_id for row in df.collect()]
        assert ids and ids == sorted(ids)
