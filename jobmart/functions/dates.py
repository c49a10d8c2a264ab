"""Expressions for dates that the supplier delivers as year, month and day string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    dayofmonth,
    lit,
    lpad,
    weekday,
    when,
)

from jobmart.schema import date_fields

_FIELD_UPPER_BOUND = 10_000


def _parse_date_field(field: str) -> Column:
    return when(col(field).rlike(r"\A[0-9]{1,4}\z"), col(field).try_cast("long"))


def assembled_date(date: str) -> Column:
    """Parse the year, month and day fields of ``date`` into a date, or null if it is invalid."""
    year, month, day = (_parse_date_field(field) for field in date_fields(date))
    date_str = concat(lpad(year.cast("string"), 4, "0"), lit("-"), month, lit("-"), day)
    return when(year >= 1, date_str.try_cast("date"))


def split_date(date: str) -> dict[str, Column]:
    """Split a date column into year, month and day longs, keyed by the supplier's field names."""
    parts = (F.year(date), F.month(date), dayofmonth(date))
    return {field: part.cast("long") for field, part in zip(date_fields(date), parts)}


def capture_rank() -> Column:
    """Return a numeric sort key that is lower for more recently captured records.

    Year, month and day are compared in turn, so invalid dates can still be ordered. A field that
    is not one to four digits sorts as more recent than any number.
    """
    rank = lit(0)
    for field in date_fields("grab_date"):
        value = coalesce(_parse_date_field(field), lit(_FIELD_UPPER_BOUND))
        rank = rank * (_FIELD_UPPER_BOUND + 1) - value
    return rank


def week_start(date: str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))
