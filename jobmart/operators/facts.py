"""Transform raw text records into rows of the two fact tables.

Deduplication uses an aggregation rather than a window, so duplicates are reduced map-side and an
id with millions of captures never ends up in one skewed partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from jobmart.functions.dates import assembled_date, capture_rank
from jobmart.functions.snapshots import parse_snapshot_id_parts
from jobmart.functions.values import decimal_number, non_empty
from jobmart.schema import (
    POSTING_DIMENSIONS,
    POSTING_KEY,
    SKILL,
    SKILL_FACT_KEY,
    WAREHOUSE_SCHEMAS,
)

# Sorting by these columns puts the latest record first and breaks ties by file order.
CAPTURE_ORDER = ["capture_rank", "row_id"]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``order_by`` and ``columns`` from each key's first row, plus its ``n_records``."""
    first_row = F.min(struct(*order_by, *columns)).alias("first")
    grouped = df.groupBy(*keys).agg(first_row, count("*").alias("n_records"))
    return grouped.select(*keys, "first.*", "n_records")


def _typed_columns(columns: Sequence[str]) -> dict[str, Column]:
    parsers = {
        "grab_date": assembled_date,
        "expire_date": assembled_date,
        "salaryvalue": decimal_number,
    }
    return {name: parse(name) for name, parse in parsers.items() if name in columns}


def cast_posting_records(records: DataFrame) -> DataFrame:
    """Derive the region and cast dates and salary to their fact types, without deduplicating."""
    typed_cols = _typed_columns(WAREHOUSE_SCHEMAS["fact_postings"].names)
    return records.withColumns(
        {"region_code": parse_snapshot_id_parts()["region_code"], **typed_cols}
    )


def get_latest_captures(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the most recently captured record for each posting. Supports streaming input.

    ``columns`` lists the raw columns to keep; ``grab_date``, ``expire_date`` and ``salaryvalue``
    are returned typed. Records with a null id count as one posting per snapshot.
    """
    ranked = records.withColumns(
        {"capture_rank": capture_rank(), **_typed_columns(columns)}
    )
    return first_per_key(ranked, POSTING_KEY, CAPTURE_ORDER, columns)


def get_first_companies(records: DataFrame) -> DataFrame:
    """Return ``companyname`` from each posting's first company record, even if null or empty."""
    records_with_id = records.filter(col("general_id").isNotNull())
    return first_per_key(
        records_with_id, POSTING_KEY, ["row_id"], ["companyname"]
    ).drop("row_id")


def build_posting_facts(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Build ``fact_postings`` rows, appending the source record's ``CAPTURE_ORDER`` columns.

    Only codes are shuffled. Labels make up most of a record's size and are dropped beforehand.
    """
    dim_keys = [dimension.key for dimension in POSTING_DIMENSIONS]
    latest = get_latest_captures(
        records, ["grab_date", "expire_date", "salaryvalue", *dim_keys]
    )
    return (
        latest.join(
            get_first_companies(companies).drop("n_records"), POSTING_KEY, "left"
        )
        .withColumn("region_code", parse_snapshot_id_parts()["region_code"])
        .select(*WAREHOUSE_SCHEMAS["fact_postings"].names, *CAPTURE_ORDER)
    )


def is_skill_fact() -> Column:
    """Return a predicate for skill records with a non-null posting id and a non-empty skill."""
    return col("general_id").isNotNull() & non_empty(SKILL)


def skill_facts(records: DataFrame) -> DataFrame:
    """Build deduplicated ``fact_skills`` rows."""
    return records.filter(is_skill_fact()).select(SKILL_FACT_KEY).distinct()
