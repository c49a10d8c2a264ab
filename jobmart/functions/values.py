"""Expressions for parsing and cleaning codes, amounts and names."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    trim,
    when,
)

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def non_empty(column: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def decimal_number(column: str) -> Column:
    """Parse a string with ``.`` as the decimal separator into a double, or null if it is invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal notation.
    """
    return when(col(column).rlike(_DECIMAL_PATTERN), col(column).try_cast("double"))


def numeric_advert_id() -> Column:
    """Cast ``general_id`` to a 64-bit integer, failing the job on an invalid id."""
    error_message = concat(lit("general_id is not a 64-bit integer: "), "general_id")
    return coalesce(col("general_id").try_cast("long"), raise_error(error_message))


def finite_salary() -> Column:
    """Return ``salaryvalue`` with infinities and NaN replaced by null."""
    return when(F.abs("salaryvalue") < math.inf, col("salaryvalue"))


def usable_salary() -> Column:
    """Return ``salaryvalue`` if it is finite and positive, otherwise null."""
    salary = col("salaryvalue")
    return when((salary > 0) & (salary < math.inf), salary)


def employer() -> Column:
    """Return ``companyname`` trimmed and lowercased."""
    return lower(trim("companyname"))


def zero_if_null(column: str) -> Column:
    """Replace nulls with zero, keeping the column name, e.g. for counts after an outer join."""
    return coalesce(column, lit(0)).alias(column)
