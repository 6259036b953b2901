"""Expressions for parsing submitted values as exact numbers and computing sums and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, shiftright, when

from tallyhouse.functions.text import ColumnOrName, as_column, full_match

# At most 12 integer digits and 4 decimal places; no whitespace, exponent or thousands separator.
NUMBER_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]{1,4})?"
VALUE_TYPE = "decimal(16,4)"
TOTAL_TYPE = "decimal(28,4)"


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is a well-formed number; false for null."""
    return coalesce(full_match(text, NUMBER_PATTERN), lit(False))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a well-formed number as an exact decimal; return null for anything else."""
    return when(full_match(text, NUMBER_PATTERN), as_column(text).try_cast(VALUE_TYPE))


def parse_count(text: ColumnOrName) -> Column:
    """Parse one to nine digits as an integer; return null for anything else."""
    return when(full_match(text, "[0-9]{1,9}"), as_column(text).try_cast("int"))


def cast_to_total_type(value: ColumnOrName) -> Column:
    """Cast a number to the decimal type used for all totals."""
    return as_column(value).cast(TOTAL_TYPE)


def total(value: ColumnOrName) -> Column:
    """Aggregate values into an exact sum; null if there are no non-null values."""
    return cast_to_total_type(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    divisor = as_column(denominator).cast("double")
    return when(divisor > 0, as_column(numerator).cast("double") / divisor)


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
