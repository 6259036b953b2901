"""Log a job's findings as warnings, truncated to avoid flooding the log."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, left, length, lit, when

logger = logging.getLogger("tallyhouse")

MAX_LOGGED_ROWS = 100
MAX_LOGGED_CHARACTERS = 500


def _truncate_for_log(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit("none"))
    truncated = concat(left(text, lit(MAX_LOGGED_CHARACTERS)), lit("..."))
    return (
        when(length(text) > MAX_LOGGED_CHARACTERS, truncated)
        .otherwise(text)
        .alias(column)
    )


def log_row_warnings(df: DataFrame, template: str) -> None:
    """Log a warning per row, formatting ``template`` with the row's columns.

    At most ``MAX_LOGGED_ROWS`` rows are logged; the stored reports contain all of them.
    """
    rows = df.select(*map(_truncate_for_log, df.columns)).take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        logger.warning(template.format_map(row.asDict()))
    if len(rows) > MAX_LOGGED_ROWS:
        logger.warning("There are more warnings of this kind; see the job's reports")
