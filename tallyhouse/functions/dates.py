"""Date parsing and helpers for calendar and fiscal quarters.

Periods are calendar quarters formatted as ``yyyyQn``. The fiscal year starts in October, so 2024Q4
is the first quarter of fiscal year 2025. All expressions are independent of the session time zone.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    regexp_replace,
    substring,
    unix_seconds,
    when,
)

from tallyhouse.functions.text import ColumnOrName, as_column, full_match

QUARTER_PATTERN = "[0-9]{4}Q[1-4]"
_SECONDS_PER_DAY = 86_400
# Day zero for spreadsheet serial dates.
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for other formats and invalid dates."""
    return when(
        full_match(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}"), as_column(text).try_cast("date")
    )


def parse_iso_or_compact_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` or ``yyyyMMdd`` date; return null for anything else."""
    return parse_iso_date(
        regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    )


def parse_spreadsheet_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date from 1900 onwards, or a five-digit
    spreadsheet serial date; return null for anything else."""
    parsed_date = parse_iso_date(
        regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    )
    serial_date = date_add(lit(_SPREADSHEET_EPOCH), as_column(text).try_cast("int"))
    return when(full_match(text, "[0-9]{5}"), serial_date).when(
        F.year(parsed_date) >= 1900, parsed_date
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_quarter(period: ColumnOrName) -> Column:
    """Check whether a string is a period in ``yyyyQn`` format."""
    return full_match(period, QUARTER_PATTERN)


def quarter_index(period: ColumnOrName) -> Column:
    """Convert a period to a sequential index of quarters since year zero; null if invalid."""
    year = substring(period, 1, 4).try_cast("int")
    quarter = substring(period, 6, 1).try_cast("int")
    return when(is_quarter(period), year * 4 + quarter - 1)


def fiscal_year(index: ColumnOrName) -> Column:
    """Return the fiscal year for a :func:`quarter_index`."""
    return floor((as_column(index) + 1) / 4).cast("int")


def fiscal_quarter(index: ColumnOrName) -> Column:
    """Return the fiscal quarter (1 to 4) for a :func:`quarter_index`."""
    return (as_column(index) + 1) % 4 + 1


def quarter_start(period: ColumnOrName) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    return add_months(make_date(lit(0), lit(1), lit(1)), quarter_index(period) * 3)


def quarter_end(period: ColumnOrName) -> Column:
    """Return the last day of a period, or null if the period is invalid."""
    return last_day(add_months(quarter_start(period), 2))


def date_to_quarter(date_col: ColumnOrName) -> Column:
    """Return the ``yyyyQn`` period containing a date."""
    year = lpad(F.year(date_col).cast("string"), 4, "0")
    return concat(year, lit("Q"), F.quarter(date_col).cast("string"))


def validate_period(period: str) -> None:
    """Raise ``ValueError`` if a job's period parameter is not in ``yyyyQn`` format."""
    if not re.fullmatch(QUARTER_PATTERN, period):
        raise ValueError(f"A period is written like 2024Q3, not {period!r}")


def fiscal_year_and_quarter(period: str) -> tuple[int, int]:
    """Return a period's fiscal year and quarter, e.g. ``(2024, 4)`` for ``2024Q3``."""
    validate_period(period)
    year, quarter_offset = divmod(int(period[:4]) * 4 + int(period[5]), 4)
    return year, quarter_offset + 1


def fiscal_label(period: str) -> str:
    """Return the fiscal label used in partner file names, e.g. ``FY24Q4`` for ``2024Q3``."""
    year, quarter = fiscal_year_and_quarter(period)
    return f"FY{year % 100:02d}Q{quarter}"
