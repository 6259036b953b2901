"""Data quality queries that supplement the validation of submitted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.queries.defaults import load_cells_and_tables, load_rows_and_references
from tallyhouse.queries.shared_sql import (
    CELLS_CTE,
    CURRENT_COMBOS_CTE,
    END_DATE_SQL,
    ID_COLUMNS_SQL,
    QUARTER_PATTERN_SQL,
)
from tallyhouse.sources.tables import Tables


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cells within each file and flag those with conflicting values."""
    return quality.duplicate_cells(Tables(spark, data_dir)["flat_rows"])


DUPLICATE_CELLS_SQL = f"""
SELECT file_id, {ID_COLUMNS_SQL}, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line,
       max(line_no) AS last_line, count(DISTINCT [value]) AS n_values, n_values > 1 AS conflict,
       first(value ORDER BY line_no DESC) AS kept_value
FROM flat_rows GROUP BY file_id, {ID_COLUMNS_SQL} HAVING n_lines > 1"""


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted IDs missing from reference data and suggest case or padding corrections."""
    tables = Tables(spark, data_dir)
    return quality.find_unmatched_ids(
        tables["flat_rows"],
        tables["org_units"],
        tables["mechanisms"],
        tables["element_combos"],
    )


UNMATCHED_IDS_SQL = """
WITH known(kind, id) AS (
    SELECT 'orgunit', orgunit_internal_id FROM org_units
    UNION SELECT 'attributeoptioncombo', uid FROM mechanisms
    UNION SELECT 'dataelement', dataelementuid FROM element_combos
    UNION SELECT 'categoryoptioncombo', categoryoptioncombouid FROM element_combos),
letters(capital, small) AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
submitted AS (
    SELECT column_name, submitted_id, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
    FROM flat_rows UNPIVOT INCLUDE NULLS (submitted_id FOR column_name IN
        (orgunit, attributeoptioncombo, dataelement, categoryoptioncombo))
    GROUP BY ALL)
SELECT *, (SELECT min(id) FROM known, letters WHERE kind = column_name
           AND translate(id, capital, small) = translate(trim(submitted_id, ' '), capital, small))
          AS suggestion
FROM submitted WHERE NOT EXISTS (FROM known WHERE kind = column_name AND id = submitted_id)"""


def element_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate element/combo pairs in the current forms and measure their join fan-out."""
    rows, references = load_rows_and_references(spark, data_dir)
    return quality.find_element_fanout(rows, references.current_combos)


ELEMENT_FANOUT_SQL = f"""
WITH {CURRENT_COMBOS_CTE}
SELECT *, n_submitted * (n_matches - 1) AS n_extra FROM (
    SELECT dataelementuid, categoryoptioncombouid, count(*) AS n_matches,
           count(DISTINCT datasetuid) AS n_datasets, count(DISTINCT shortname) AS n_names,
           (SELECT count(*) FROM flat_rows r WHERE r.dataelement = dataelementuid
            AND r.categoryoptioncombo = categoryoptioncombouid) AS n_submitted
    FROM current_combos GROUP BY dataelementuid, categoryoptioncombouid HAVING n_matches > 1)"""


def misplaced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site reports for the wrong operating unit or level, or past the mechanism's end date."""
    tables = Tables(spark, data_dir)
    return quality.find_misplaced_reports(
        tables["flat_rows"],
        tables["org_units"],
        tables["org_levels"],
        tables["mechanisms"],
    )


MISPLACED_REPORTS_SQL = f"""
WITH reports AS (
    SELECT expected_period, orgunit, attributeoptioncombo, count(*) AS n_rows FROM flat_rows
    WHERE attributeoptioncombo IN (SELECT uid FROM mechanisms) GROUP BY ALL),
judged AS (
    SELECT reports.*,
           NOT EXISTS (FROM mechanisms WHERE uid = attributeoptioncombo AND ou = name3)
               AS wrong_operating_unit,
           (orgunit_level IN (facility, community)) IS NOT TRUE AS wrong_level,
           (SELECT max({END_DATE_SQL}) FROM mechanisms WHERE uid = attributeoptioncombo)
               < CASE WHEN regexp_full_match(expected_period, {QUARTER_PATTERN_SQL}) THEN make_date(
                     expected_period[1:4]::INT, expected_period[6]::INT * 3 - 2, 1) END AS after_end
    FROM reports JOIN org_units ON orgunit_internal_id = orgunit JOIN org_levels USING (countryuid))
SELECT expected_period, orgunit, attributeoptioncombo, fault, n_rows
FROM judged UNPIVOT (holds FOR fault IN (wrong_operating_unit, wrong_level, after_end))
WHERE holds"""


def cross_mechanism_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values reported by multiple mechanisms for one site and estimate double counting."""
    cells, _ = load_cells_and_tables(spark, data_dir)
    return quality.find_mechanism_overlap(cells)


CROSS_MECHANISM_OVERLAP_SQL = f"""
WITH {CELLS_CTE}
SELECT dataelement, period, orgunit, categoryoptioncombo, count(*) AS n_mechanisms,
       sum(value)::DECIMAL(28, 4) AS total, max(value) AS largest,
       first(attributeoptioncombo ORDER BY value DESC, attributeoptioncombo) AS lead_mechanism,
       (max(value) - sum(value))::DECIMAL(28, 4) AS adjustment
FROM cells WHERE value > 0 GROUP BY ALL HAVING count(*) > 1"""


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive periods with no submissions from a previously reporting site."""
    return quality.find_reporting_gaps(Tables(spark, data_dir)["flat_rows"])


SITE_REPORTING_GAPS_SQL = """
WITH reported AS (
    SELECT DISTINCT orgunit, attributeoptioncombo, period FROM flat_rows
    WHERE period = expected_period AND orgunit IS NOT NULL AND attributeoptioncombo IS NOT NULL),
missed AS (
    SELECT orgunit, attributeoptioncombo, expected_period,
           max(period) FILTER (period <= expected_period) AS last_report,
           max(period) > expected_period AS resumed
    FROM reported, (SELECT DISTINCT expected_period FROM flat_rows)
    GROUP BY orgunit, attributeoptioncombo, expected_period HAVING last_report < expected_period)
SELECT orgunit, attributeoptioncombo, min(expected_period) AS gap_start,
       max(expected_period) AS gap_end, count(*)::INT AS n_rounds, resumed
FROM missed GROUP BY orgunit, attributeoptioncombo, last_report, resumed"""


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each site's time series using the median absolute deviation (MAD)."""
    cells, _ = load_cells_and_tables(spark, data_dir)
    return quality.find_value_outliers(cells)


VALUE_OUTLIERS_SQL = f"""
WITH {CELLS_CTE},
centred AS (
    SELECT {ID_COLUMNS_SQL}, value, count(*) OVER series AS n_periods,
           median(value::DECIMAL(20, 6)) OVER series AS series_median
    FROM cells WHERE regexp_full_match(period, {QUARTER_PATTERN_SQL})
    WINDOW series AS (PARTITION BY dataelement, orgunit, categoryoptioncombo, attributeoptioncombo))
SELECT *, median(abs(value - series_median)::DECIMAL(20, 6)) OVER (
    PARTITION BY dataelement, orgunit, categoryoptioncombo, attributeoptioncombo) AS series_mad
FROM centred WHERE n_periods >= 5
QUALIFY abs(value - series_median) > 10 * greatest(series_mad, 1)"""
