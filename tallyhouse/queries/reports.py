"""Performance reports on the submitted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reports
from tallyhouse.queries.defaults import load_cells_and_tables, get_warehouse
from tallyhouse.queries.shared_sql import (
    CELLS_CTE,
    HIERARCHY_CTE,
    NAMED_CELLS_CTE,
    safe_divide_sql,
)


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up values by period, mechanism and data element, with subtotals and a grand total."""
    cells, _ = load_cells_and_tables(spark, data_dir)
    return reports.compute_rollup_totals(cells)


REPORT_TOTALS_SQL = f"""
WITH {CELLS_CTE}
SELECT (3 - grouping(period) - grouping(attributeoptioncombo) - grouping(dataelement))::INT
           AS depth,
       period, attributeoptioncombo, dataelement, count(*) AS n_cells,
       count(DISTINCT orgunit) AS n_sites, sum(value)::DECIMAL(28, 4) AS total
FROM cells GROUP BY ROLLUP (period, attributeoptioncombo, dataelement) HAVING count(*) > 0"""


def report_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each indicator by country, planning area and community."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return reports.aggregate_by_geography(
        cells, tables["element_combos"], tables["org_units"], tables["org_levels"]
    )


REPORT_BY_GEOGRAPHY_SQL = f"""
WITH {NAMED_CELLS_CTE}, {HIERARCHY_CTE}
SELECT period, indicator,
       CASE WHEN grouping(psnuuid) = 1 THEN 'country' WHEN grouping(communityuid) = 1 THEN 'psnu'
            ELSE 'community' END AS geo_level,
       country, psnuuid, communityuid, count(DISTINCT orgunit) AS n_sites,
       sum(value)::DECIMAL(28, 4) AS total
FROM named_cells JOIN (
    SELECT DISTINCT orgunit_uid, regionorcountry_name AS country, psnuuid, communityuid
    FROM hierarchy) ON orgunit_uid = orgunit
WHERE indicator IS NOT NULL GROUP BY period, indicator, country, ROLLUP (psnuuid, communityuid)"""


def structured_quarterly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return submissions pivoted to a row per fiscal year and a column per quarter."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    pivoted_rows = reports.pivot_by_quarter(cells, tables["element_combos"])
    warehouse.write("structured_quarterly", pivoted_rows, "overwrite")
    return warehouse.read("structured_quarterly")


STRUCTURED_QUARTERLY_SQL = f"""
WITH {NAMED_CELLS_CTE},
combos AS (
    SELECT categoryoptioncombouid, min(categoryoptioncombo) AS name,
           nullif(strpos(name, ', '), 0) AS comma
    FROM element_combos GROUP BY categoryoptioncombouid)
SELECT fiscal_year, orgunit, attributeoptioncombo, dataelement, categoryoptioncombo, indicator,
       left(name, comma - 1) AS age_band, substr(name, comma + 2) AS sex,
       any_value(value) FILTER (fiscal_quarter = 1) AS qtr1,
       any_value(value) FILTER (fiscal_quarter = 2) AS qtr2,
       any_value(value) FILTER (fiscal_quarter = 3) AS qtr3,
       any_value(value) FILTER (fiscal_quarter = 4) AS qtr4,
       sum(value)::DECIMAL(28, 4) AS cumulative
FROM named_cells LEFT JOIN combos ON categoryoptioncombouid = categoryoptioncombo
WHERE fiscal_year IS NOT NULL GROUP BY ALL"""


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly trends and fiscal year-to-date totals by mechanism and indicator."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return reports.compute_indicator_trends(cells, tables["element_combos"])


INDICATOR_TRENDS_SQL = f"""
WITH {NAMED_CELLS_CTE},
totals AS (
    SELECT attributeoptioncombo, indicator, period, fiscal_year,
           fiscal_year * 4 + fiscal_quarter AS step, sum(value)::DECIMAL(28, 4) AS total
    FROM named_cells WHERE indicator IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL)
SELECT attributeoptioncombo, indicator, t.period, t.total,
       any_value(e.total) FILTER (e.step = t.step - 1) AS previous_total,
       any_value(e.total) FILTER (e.step = t.step - 4) AS year_ago_total,
       {safe_divide_sql("t.total - previous_total", "previous_total")} AS growth,
       (sum(e.total) FILTER (e.fiscal_year = t.fiscal_year))::DECIMAL(28, 4) AS year_to_date
FROM totals t JOIN totals e USING (attributeoptioncombo, indicator) WHERE e.step <= t.step
GROUP BY attributeoptioncombo, indicator, t.period, t.total"""


def cascade_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positivity, linkage, test coverage and suppression by mechanism, age and sex."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return reports.compute_cascade_ratios(cells, tables["element_combos"])


CASCADE_RATIOS_SQL = f"""
WITH {NAMED_CELLS_CTE},
steps AS (
    SELECT period, attributeoptioncombo, categoryoptioncombo,
           (sum(value) FILTER (indicator = 'SCREEN_ALL'))::DECIMAL(28, 4) AS screen_all,
           (sum(value) FILTER (indicator = 'SCREEN_POS'))::DECIMAL(28, 4) AS screen_pos,
           (sum(value) FILTER (indicator = 'CARE_NEW'))::DECIMAL(28, 4) AS care_new,
           (sum(value) FILTER (indicator = 'CARE_NOW'))::DECIMAL(28, 4) AS care_now,
           (sum(value) FILTER (indicator = 'LAB_DONE'))::DECIMAL(28, 4) AS lab_done,
           (sum(value) FILTER (indicator = 'LAB_LOW'))::DECIMAL(28, 4) AS lab_low
    FROM named_cells GROUP BY ALL)
SELECT *, {safe_divide_sql("screen_pos", "screen_all")} AS positivity,
       {safe_divide_sql("care_new", "screen_pos")} AS linkage,
       {safe_divide_sql("lab_done", "care_now")} AS coverage,
       {safe_divide_sql("lab_low", "lab_done")} AS suppression
FROM steps
WHERE coalesce(screen_all, screen_pos, care_new, care_now, lab_done, lab_low) IS NOT NULL"""


def top_sites(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` sites by total for each country, period and indicator."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return reports.top_sites(
        cells, tables["element_combos"], tables["org_units"], count
    )


TOP_SITES_SQL = f"""
WITH {NAMED_CELLS_CTE},
sites AS (
    SELECT countryuid, period, indicator, orgunit, orgunit_name, sum(value)::DECIMAL(28, 4) AS total
    FROM named_cells JOIN org_units ON orgunit_internal_id = orgunit
    WHERE indicator IS NOT NULL AND countryuid IS NOT NULL GROUP BY ALL)
SELECT countryuid, period, indicator,
       (row_number() OVER (peers ORDER BY total DESC, orgunit))::INT AS site_rank,
       orgunit, orgunit_name, total, {safe_divide_sql("total", "sum(total) OVER peers")} AS share
FROM sites WINDOW peers AS (PARTITION BY countryuid, period, indicator) QUALIFY site_rank <= 10"""
