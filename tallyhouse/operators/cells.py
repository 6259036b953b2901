"""Resolve the latest value of each cell from duplicate and corrected submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.numbers import VALUE_TYPE, is_number
from tallyhouse.layout import ARRIVAL_ORDER, CELL_IDS, REPORT_IDS
from tallyhouse.scale.skew import colocate, newest


def has_all_ids() -> Column:
    """Check that all five id columns of a submitted row are non-null."""
    return expr(" and ".join(f"{name} is not null" for name in CELL_IDS))


def is_valid_row() -> Column:
    """Check that a submitted row has a complete cell key and a valid numeric value."""
    return has_all_ids() & is_number("value")


def select_valid_rows(flat_rows: DataFrame) -> DataFrame:
    """Return valid rows with their five ids, numeric ``value`` and arrival order columns."""
    value = col("value").try_cast(VALUE_TYPE).alias("value")
    return flat_rows.where(is_valid_row()).select(*CELL_IDS, value, *ARRIVAL_ORDER)


def get_latest_cells(flat_rows: DataFrame) -> DataFrame:
    """Return the latest valid row for each cell. Ids are matched exactly and not validated.

    Unless the data is skewed towards one org unit, the result is partitioned by org unit, so
    downstream aggregations by site, series or report need no further shuffle.
    """
    valid_rows = select_valid_rows(colocate(flat_rows.where(has_all_ids()), "orgunit"))
    return newest(valid_rows, CELL_IDS, ARRIVAL_ORDER, together=REPORT_IDS)
