"""Add a quarter's submitted results to the published year-to-date totals and compare to targets.

The published datasets lag each quarter by months. This module computes the same metrics as soon as
the partners' files arrive.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from tallyhouse.functions.dates import fiscal_year_and_quarter
from tallyhouse.functions.numbers import (
    parse_number,
    cast_to_total_type,
    safe_divide,
    total,
)
from tallyhouse.layout import CELL_IDS, REPORT_IDS
from tallyhouse.operators import org_tree
from tallyhouse.operators.elements import with_indicator
from tallyhouse.operators.published import QUARTERS
from tallyhouse.operators.references import References
from tallyhouse.scale.sizing import lookup
from tallyhouse.scale.skew import colocate, build_hot_key_condition, newest

REPORT_KEYS = ("psnuuid", "mech_code", "indicator")


def get_latest_values(imported: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each cell's five key columns and its latest submitted ``value``, parsed as a number.

    ``manifest`` provides the ``modified_at`` of each ``file``. Ties are broken by the greatest
    file name, then by the highest line number.
    """
    file_timestamps = manifest.select(col("file").alias("file_id"), "modified_at")
    parsed = imported.select(
        *CELL_IDS, "file_id", "line_no", parse_number("value").alias("value")
    )
    timestamped = colocate(parsed.join(lookup(file_timestamps), "file_id"), "orgunit")
    latest_cells = newest(
        timestamped,
        CELL_IDS,
        ("modified_at", "file_id", "line_no"),
        together=REPORT_IDS,
    )
    return latest_cells.select(*CELL_IDS, "value")


def sum_submitted_by_area(cells: DataFrame, references: References) -> DataFrame:
    """Sum validated cells into a ``submitted`` total per planning area, mechanism and indicator.

    Each cell is counted once. Cells reported above the planning area level have a null ``psnuuid``.
    """
    hierarchy = org_tree.flatten_hierarchy(
        references.tables["org_units"], references.tables["org_levels"]
    )
    areas = hierarchy.select(col("orgunituid").alias("orgunit"), "psnuuid")
    uid = col("uid").alias("attributeoptioncombo")
    mechanism_codes = references.active_mechanisms.select(uid, "mech_code")
    cells_with_area = cells.join(lookup(areas), "orgunit", "left")
    cells_with_code = cells_with_area.join(
        lookup(mechanism_codes), "attributeoptioncombo", "left"
    )
    enriched_cells = with_indicator(cells_with_code, references.current_combos, "left")
    return enriched_cells.groupBy(*REPORT_KEYS).agg(total("value").alias("submitted"))


def compare_to_targets(
    submitted: DataFrame, by_area: DataFrame, period: str
) -> DataFrame:
    """Compare a period's cumulative results to the published targets for its fiscal year.

    ``earlier`` sums the published quarters before the period, and ``cumulative`` adds ``submitted``
    to that. ``achievement`` is ``cumulative / targets`` where ``targets`` is positive. Keys present
    on only one side are kept, and identical published rows are deduplicated.
    """
    year, quarter = fiscal_year_and_quarter(period)
    combined = _union_published_and_submitted(
        by_area.where(col("fiscal_year") == year), submitted
    )
    totals = combined.groupBy(*REPORT_KEYS).agg(
        total("targets").alias("targets"),
        _sum_columns(QUARTERS[: quarter - 1]).alias("earlier"),
        total("submitted").alias("submitted"),
    )
    cumulative = cast_to_total_type(zeroifnull("earlier") + zeroifnull("submitted"))
    return totals.withColumns(
        {"cumulative": cumulative, "achievement": safe_divide(cumulative, "targets")}
    )


def _union_published_and_submitted(
    published: DataFrame, submitted: DataFrame
) -> DataFrame:
    """Return the union of the deduplicated published rows and the submitted totals.

    Unless there is a hot key, deduplication and the per-key aggregation share a single shuffle.
    """
    report_columns = [*REPORT_KEYS, "targets", *QUARTERS]
    other_fields = struct("*").dropFields(*report_columns).alias("rest")
    combined = published.select(*report_columns, other_fields).unionByName(
        submitted, allowMissingColumns=True
    )
    if build_hot_key_condition(published, REPORT_KEYS) is None:
        combined = combined.repartition(*REPORT_KEYS)
    return combined.groupBy(*report_columns, "rest").agg(
        total("submitted").alias("submitted")
    )


def _sum_columns(columns: tuple[str, ...]) -> Column:
    """Build an aggregate for the exact sum of several columns, or null if all values are null."""
    sums = [F.sum(name) for name in columns]
    has_value = coalesce(*sums, lit(None)).isNotNull()
    return cast_to_total_type(
        when(has_value, reduce(add, map(zeroifnull, sums), lit(0)))
    )
