"""Build rows for insert-only dimension tables from raw records.

The ten posting dimensions are processed in one pass as *entries*: long-format rows of
``dim_table``, ``dim_key`` and an array of ``attributes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, when

from jobmart.execution import get_target_parallelism
from jobmart.functions.values import non_empty
from jobmart.operators.facts import CAPTURE_ORDER, first_per_key
from jobmart.schema import POSTING_DIMENSIONS, SKILL, SKILL_DICTIONARY, Dimension
from jobmart.sources.scratch import materialise

ENTRY_KEY = ["dim_table", "dim_key"]


def unpivot_dimension_codes(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row into one per dimension: ``keep_cols``, ``dim_table`` and ``dim_key``."""
    codes = [
        col(dimension.key).alias(dimension.table) for dimension in POSTING_DIMENSIONS
    ]
    return df.unpivot(list(keep_cols), codes, *ENTRY_KEY)


def unpivot_dimension_keys(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply :func:`unpivot_dimension_codes` and drop codes that are not valid dimension keys."""
    empty_key_tables = [d.table for d in POSTING_DIMENSIONS if d.empty_is_key]
    key = col("dim_key")
    is_valid_key = key.isNotNull() & (
        (key != "") | col("dim_table").isin(empty_key_tables)
    )
    return unpivot_dimension_codes(df, *keep_cols).filter(is_valid_key)


def _first_key_occurrences(captures: DataFrame) -> DataFrame:
    """Find the first occurrence of each key per snapshot and capture date, without sorting."""
    occurrences = unpivot_dimension_keys(captures, "snapshot_id", *CAPTURE_ORDER)
    return occurrences.groupBy(*ENTRY_KEY, "snapshot_id", "capture_rank").agg(
        F.min("row_id").alias("row_id")
    )


def _with_attributes(row_refs: DataFrame, records: DataFrame) -> DataFrame:
    """Look up attributes only for the records that define a key, to avoid shuffling all labels."""
    attributes = coalesce(
        *(
            when(col("dim_table") == dimension.table, array(*dimension.attributes))
            for dimension in POSTING_DIMENSIONS
        )
    )
    columns = ["snapshot_id", *ENTRY_KEY, "row_id"]
    source_records = records.join(
        materialise(row_refs.select(columns)), ["snapshot_id", "row_id"]
    )
    return source_records.select(*columns, attributes.alias("attributes"))


def build_snapshot_entries(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Build each snapshot's entries, taking all of a key's attributes from its latest posting.

    ``captures`` holds the keys and ``CAPTURE_ORDER`` of the latest captures in ``records``.
    """
    row_refs = first_per_key(
        _first_key_occurrences(captures),
        ["dim_key", "dim_table", "snapshot_id"],
        CAPTURE_ORDER,
    )
    return _with_attributes(row_refs, records)


def find_new_entries(
    captures: DataFrame, records: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return entries missing from ``existing``, each from its lowest snapshot id (``added_by``).

    The result matches what loading the snapshots one at a time in id order would insert.
    """
    new_keys = _first_key_occurrences(captures).join(existing, ENTRY_KEY, "left_anti")
    row_refs = first_per_key(
        new_keys, ["dim_key", "dim_table"], ["snapshot_id", *CAPTURE_ORDER]
    )
    entries = _with_attributes(row_refs, records)
    return entries.select(
        *ENTRY_KEY, "attributes", col("snapshot_id").alias("added_by")
    )


def select_dimension(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's entries using that dimension's column names."""
    attributes = (
        f"attributes[{i}] AS {name}" for i, name in enumerate(dimension.attributes)
    )
    dimension_entries = entries.filter(col("dim_table") == dimension.table)
    return dimension_entries.selectExpr(f"dim_key AS {dimension.key}", *attributes)


def find_new_skills(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return dictionary rows for skills missing from ``existing``, with their source snapshot.

    Each skill is defined by the lowest snapshot id that contains it. If its records conflict, each
    attribute takes the minimum non-empty value, so reruns are deterministic.
    """
    attributes = SKILL_DICTIONARY.attributes
    missing = records.filter(non_empty(SKILL)).join(
        existing.select(SKILL), SKILL, "left_anti"
    )
    # Most skill records are duplicates. Hash-based deduplication saves ``min`` from sorting them,
    # and the ``coalesce`` stops the optimiser from removing that step as redundant.
    variants = missing.select(
        SKILL, col("snapshot_id").alias("added_by"), *attributes
    ).distinct()
    variants = variants.coalesce(get_target_parallelism(records.sparkSession))
    per_snapshot = variants.groupBy(SKILL, "added_by").agg(
        *(expr(f"min(nullif({name}, '')) AS {name}") for name in attributes)
    )
    new_skills = first_per_key(per_snapshot, [SKILL], ["added_by"], attributes)
    return new_skills.select(SKILL, *attributes, "added_by")
