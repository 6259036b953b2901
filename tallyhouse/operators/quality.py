"""Data quality checks for submitted rows: duplicates, unmatched ids, overlaps, gaps and outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tallyhouse.functions.dates import (
    is_quarter,
    parse_iso_or_compact_date,
    quarter_start,
)
from tallyhouse.functions.numbers import cast_to_total_type, median_of_sorted, total
from tallyhouse.functions.text import ascii_lower, true_condition_names
from tallyhouse.layout import CELL_IDS, SERIES_IDS
from tallyhouse.scale.sizing import broadcast_if_small, distinct_labels, lookup
from tallyhouse.scale.skew import flag_duplicates, optimize_sort_keys

PLACEMENT_CHECKS = ("wrong_operating_unit", "wrong_level", "after_end")

_ELEMENT_COMBO_KEYS = ("dataelementuid", "categoryoptioncombouid")
_STATISTIC_TYPE = "decimal(20,6)"


def duplicate_cells(flat_rows: DataFrame) -> DataFrame:
    """Find cells that appear on multiple lines of a file, and flag conflicting values."""
    cell_keys = ["file_id", *CELL_IDS]
    flagged = flag_duplicates(flat_rows, "repeated", cell_keys, ["orgunit", "file_id"])
    value_stats = (
        flagged.where("repeated")
        .groupBy(*cell_keys, "value")
        .agg(
            count_distinct("line_no").alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    return (
        value_stats.groupBy(*cell_keys)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            count("*").alias("n_values"),
            (count("*") > 1).alias("conflict"),
            max_by("value", "last_line").alias("kept_value"),
        )
        .where("n_lines > 1")
    )


def find_unmatched_ids(
    flat_rows: DataFrame,
    org_units: DataFrame,
    mechanisms: DataFrame,
    element_combos: DataFrame,
) -> DataFrame:
    """Find ids missing from the reference data, suggesting a match if only case or padding differs."""
    reference_columns = {
        "orgunit": (org_units, "orgunit_internal_id"),
        "attributeoptioncombo": (mechanisms, "uid"),
        "dataelement": (element_combos, "dataelementuid"),
        "categoryoptioncombo": (element_combos, "categoryoptioncombouid"),
    }
    reference_ids = reduce(
        DataFrame.union,
        [
            table.select(
                lit(name).alias("column_name"), col(column).alias("submitted_id")
            )
            for name, (table, column) in reference_columns.items()
        ],
    )
    join_keys = ["column_name", "submitted_id"]
    unmatched = (
        flat_rows.unpivot("file_id", list(reference_columns), *join_keys)
        .groupBy(*join_keys, "file_id")
        .agg(count("*").alias("n_rows"))
        .groupBy(*join_keys)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_files"))
        .join(broadcast_if_small(reference_ids), join_keys, "left_anti")
    )
    suggestions = reference_ids.groupBy(
        "column_name", ascii_lower("submitted_id").alias("folded")
    ).agg(F.min("submitted_id").alias("suggestion"))
    return (
        unmatched.withColumn("folded", ascii_lower(trim("submitted_id")))
        .join(broadcast_if_small(suggestions), ["column_name", "folded"], "left")
        .drop("folded")
    )


def find_element_fanout(flat_rows: DataFrame, combos: DataFrame) -> DataFrame:
    """Find duplicate element/combo keys in ``combos`` and count the rows added by join fan-out."""
    duplicate_keys = (
        combos.groupBy(*_ELEMENT_COMBO_KEYS)
        .agg(
            count("*").alias("n_matches"),
            count_distinct("datasetuid").alias("n_datasets"),
            count_distinct("shortname").alias("n_names"),
        )
        .where("n_matches > 1")
    )
    submitted_counts = flat_rows.groupBy("dataelement", "categoryoptioncombo").count()
    return (
        duplicate_keys.join(
            submitted_counts.toDF(*_ELEMENT_COMBO_KEYS, "n_submitted"),
            list(_ELEMENT_COMBO_KEYS),
            "left",
        )
        .fillna({"n_submitted": 0})
        .withColumn("n_extra", col("n_submitted") * (col("n_matches") - 1))
    )


def with_placement_flags(
    df: DataFrame, org_units: DataFrame, org_levels: DataFrame, mechanisms: DataFrame
) -> DataFrame:
    """Add a boolean error flag for each check in :data:`PLACEMENT_CHECKS`.

    Rows with an unknown mechanism, org unit or country are never flagged.
    """
    level = col("orgunit_level")
    at_site_level = (level == col("facility")) | (level == col("community"))
    unit_lookup = org_units.join(broadcast_if_small(org_levels), "countryuid").select(
        col("orgunit_internal_id").alias("orgunit"),
        col("name3").alias("operating_unit"),
        coalesce(at_site_level, lit(False)).alias("at_site_level"),
    )
    mechanism_lookup = mechanisms.groupBy(col("uid").alias("attributeoptioncombo")).agg(
        collect_set("ou").alias("operating_units"),
        F.max(parse_iso_or_compact_date("enddate")).alias("ends"),
    )
    is_matched = isnotnull("operating_units") & isnotnull("at_site_level")
    error_conditions = {
        "wrong_operating_unit": ~array_contains(
            "operating_units", col("operating_unit")
        ),
        "wrong_level": ~col("at_site_level"),
        "after_end": col("ends") < quarter_start("expected_period"),
    }
    return (
        df.join(lookup(unit_lookup), "orgunit", "left")
        .join(lookup(mechanism_lookup), "attributeoptioncombo", "left")
        .select(
            *df.columns,
            *[
                (is_matched & error_conditions[name]).alias(name)
                for name in PLACEMENT_CHECKS
            ],
        )
    )


def find_misplaced_reports(
    flat_rows: DataFrame,
    org_units: DataFrame,
    org_levels: DataFrame,
    mechanisms: DataFrame,
) -> DataFrame:
    """Find reports outside their mechanism's operating unit, after its end or not at site level."""
    report_keys = ("expected_period", "orgunit", "attributeoptioncombo")
    reports = flat_rows.groupBy(*report_keys).agg(count("*").alias("n_rows"))
    failed_checks = true_condition_names({name: col(name) for name in PLACEMENT_CHECKS})
    return with_placement_flags(reports, org_units, org_levels, mechanisms).select(
        *report_keys, explode(failed_checks).alias("fault"), "n_rows"
    )


def find_mechanism_overlap(cells: DataFrame) -> DataFrame:
    """Find site values reported by multiple mechanisms and the adjustment to keep only the largest."""
    group_keys = [name for name in CELL_IDS if name != "attributeoptioncombo"]
    lead_mechanism = F.min(struct(-col("value"), "attributeoptioncombo"))[
        "attributeoptioncombo"
    ]
    return (
        cells.where("value > 0")
        .groupBy(*optimize_sort_keys(group_keys, ["orgunit"]))
        .agg(
            count("*").alias("n_mechanisms"),
            total("value").alias("total"),
            F.max("value").alias("largest"),
            lead_mechanism.alias("lead_mechanism"),
        )
        .where("n_mechanisms > 1")
        .select(*group_keys, "n_mechanisms", "total", "largest", "lead_mechanism")
        .withColumn("adjustment", cast_to_total_type(col("largest") - col("total")))
    )


def find_reporting_gaps(flat_rows: DataFrame) -> DataFrame:
    """Find ranges of consecutive collection periods that a site missed after its first report."""
    periods = distinct_labels(flat_rows, "expected_period")
    period_array = lit(periods).cast("array<string>")
    site_keys = ["orgunit", "attributeoptioncombo"]
    reported_periods = (
        flat_rows.where("period = expected_period")
        .select(*site_keys, "period")
        .dropna()
        .distinct()
        .withColumn("place", array_position(period_array, col("period")).cast("int"))
        .groupBy(*site_keys)
        .agg(sort_array(collect_list("place")).alias("places"))
        .select(*site_keys, "places", posexplode("places").alias("at", "place"))
    )
    next_report_position = get("places", col("at") + 1)
    gap_end_position = coalesce(next_report_position - 1, lit(len(periods)))
    return reported_periods.where(gap_end_position > col("place")).select(
        *site_keys,
        get(period_array, col("place")).alias("gap_start"),
        get(period_array, gap_end_position - 1).alias("gap_end"),
        (gap_end_position - col("place")).alias("n_rounds"),
        next_report_position.isNotNull().alias("resumed"),
    )


def find_value_outliers(
    cells: DataFrame, factor: int = 10, min_periods: int = 5
) -> DataFrame:
    """Find cells more than ``factor`` median absolute deviations (MAD) from their series median.

    The MAD has a lower bound of 1 to tolerate small changes in a stable series. A series has one
    cell per calendar quarter, which bounds the size of the collected array.
    """

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("series_median"))

    def array_median(values: Column | str) -> Column:
        return transform(array(sort_array(values)), median_of_sorted)[0].cast(
            _STATISTIC_TYPE
        )

    values = col("points.value")
    threshold = greatest("series_mad", lit(1)) * factor
    return (
        cells.where(is_quarter("period"))
        .groupBy(*optimize_sort_keys(SERIES_IDS, ["orgunit"]))
        .agg(collect_list(struct("period", "value")).alias("points"))
        .where(size("points") >= min_periods)
        .where(array_max(values) - array_min(values) > factor)
        .withColumn("series_median", array_median(values))
        .withColumn("series_mad", array_median(transform(values, abs_deviation)))
        .select(
            "*",
            inline(
                F.filter(
                    "points", lambda point: abs_deviation(point["value"]) > threshold
                )
            ),
        )
        .select(
            *CELL_IDS,
            "value",
            size("points").cast("bigint").alias("n_periods"),
            "series_median",
            "series_mad",
        )
    )
