"""Validation and parsing of ``REGION_YEAR_MONTH`` snapshot ids, such as ``ITC4_2026_2``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract

# The supplier's id format. The month is not range-checked, and "05" and "5" are different ids.
SNAPSHOT_ID_FORMAT = r"([A-Z0-9]+)_([0-9]{4})_([0-9]{1,2})"

# Anchor with \z because $ would also match an id with a trailing newline.
_ANCHORED_ID_PATTERN = rf"\A{SNAPSHOT_ID_FORMAT}\z"


def is_valid_id(column: str = "snapshot_id") -> Column:
    """Check whether the entire string matches the id format, with no trimming or case folding."""
    return col(column).rlike(_ANCHORED_ID_PATTERN)


def parse_snapshot_id_parts(column: str = "snapshot_id") -> dict[str, Column]:
    """Parse an id into ``region_code``, ``year`` and ``month``; all are null if it is invalid."""

    def extract(group: int) -> Column:
        return nullif(regexp_extract(column, _ANCHORED_ID_PATTERN, group), lit(""))

    return {
        "region_code": extract(1),
        "year": extract(2).cast("int"),
        "month": extract(3).cast("int"),
    }


def month_number() -> Column:
    """Combine ``year`` and ``month`` into an index in which consecutive months differ by one."""
    return col("year").cast("long") * 12 + col("month")
