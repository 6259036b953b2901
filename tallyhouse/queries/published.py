"""Queries for the published structured datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import published
from tallyhouse.plans.published_load import load_published, read_published
from tallyhouse.queries.defaults import COUNTRY, load_cells_and_tables, get_warehouse
from tallyhouse.queries.shared_sql import NAMED_CELLS_CTE, safe_divide_sql
from tallyhouse.sources.tables import Tables

_NEWEST = """
newest_with_repeats AS (
    SELECT * FROM structured_rows
    QUALIFY released_at = max(released_at) OVER (PARTITION BY dataset)),
newest AS (
    SELECT DISTINCT *, coalesce(qtr1, 0)::DECIMAL(28, 4) + coalesce(qtr2, 0) + coalesce(qtr3, 0)
                       + coalesce(qtr4, 0) AS year_total
    FROM newest_with_repeats)"""


def structured_datasets_load(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a country's latest published rows into three tables and return their contents."""
    warehouse = get_warehouse(spark, output_dir)
    load_published(Tables(spark, data_dir)["structured_rows"], warehouse, country)
    return read_published(warehouse)


STRUCTURED_DATASETS_LOAD_SQL = f"""
WITH {_NEWEST}
SELECT CASE dataset WHEN 'PSNU_IM' THEN 'psnuxim' WHEN 'Site_IM' THEN 'sitexim'
            WHEN 'NAT_SUBNAT' THEN 'natsubnat' END AS table_name, * EXCLUDE (dataset)
FROM newest_with_repeats
WHERE country = 'Velmora' AND table_name IS NOT NULL AND (dataset = 'NAT_SUBNAT' OR fiscal_year = (
    SELECT max(fiscal_year) FROM newest WHERE dataset = 'PSNU_IM'))"""


def structured_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, withdrawn or restated in each dataset's latest release."""
    return published.diff_releases(Tables(spark, data_dir)["structured_rows"])


STRUCTURED_RELEASE_CHANGES_SQL = """
WITH ranked AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY dataset ORDER BY released_at DESC) AS recency
    FROM structured_rows)
SELECT dataset, fiscal_year, psnuuid, orgunituid, mech_code, indicator, measure,
       (sum(figure) FILTER (recency = 2))::DECIMAL(28, 4) AS old_value,
       (sum(figure) FILTER (recency = 1))::DECIMAL(28, 4) AS new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn'
            ELSE 'restated' END AS change
FROM ranked UNPIVOT (figure FOR measure IN (targets, qtr1, qtr2, qtr3, qtr4))
WHERE dataset IN (SELECT dataset FROM ranked WHERE recency = 2)
GROUP BY dataset, fiscal_year, psnuuid, orgunituid, mech_code, indicator, measure
HAVING old_value IS DISTINCT FROM new_value"""


def submitted_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between partner submissions and the published site-level dataset."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return published.reconcile_submitted_with_published(
        cells, tables["structured_rows"], tables["mechanisms"], tables["element_combos"]
    )


SUBMITTED_VS_PUBLISHED_SQL = f"""
WITH {NAMED_CELLS_CTE}, {_NEWEST},
sent AS (
    SELECT fiscal_year, fiscal_quarter, orgunit AS orgunituid, mech_code, indicator,
           sum(value)::DECIMAL(28, 4) AS submitted
    FROM named_cells JOIN (SELECT uid, min(code) AS mech_code FROM mechanisms GROUP BY uid)
      ON uid = attributeoptioncombo
    GROUP BY ALL),
released AS (
    SELECT fiscal_year, measure[4]::INT AS fiscal_quarter, orgunituid, mech_code, indicator,
           sum(figure)::DECIMAL(28, 4) AS published
    FROM newest UNPIVOT (figure FOR measure IN (qtr1, qtr2, qtr3, qtr4))
    WHERE dataset = 'Site_IM' GROUP BY ALL)
SELECT *, (coalesce(submitted, 0) - coalesce(published, 0))::DECIMAL(28, 4) AS difference
FROM sent FULL JOIN released USING (fiscal_year, fiscal_quarter, orgunituid, mech_code, indicator)
WHERE submitted IS DISTINCT FROM published AND fiscal_year IS NOT NULL AND orgunituid IS NOT NULL
  AND mech_code IS NOT NULL AND indicator IS NOT NULL"""


def site_vs_psnu_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between published site-level totals and planning-area totals."""
    return published.reconcile_site_and_area_totals(
        Tables(spark, data_dir)["structured_rows"]
    )


SITE_VS_PSNU_TOTALS_SQL = f"""
WITH {_NEWEST}
SELECT fiscal_year, psnuuid, mech_code, indicator,
       count(DISTINCT orgunituid) FILTER (dataset = 'Site_IM') AS n_sites,
       coalesce(sum(year_total) FILTER (dataset = 'Site_IM'), 0)::DECIMAL(28, 4) AS site_total,
       coalesce(sum(year_total) FILTER (dataset = 'PSNU_IM'), 0)::DECIMAL(28, 4) AS psnu_total,
       (site_total - psnu_total)::DECIMAL(28, 4) AS difference
FROM newest GROUP BY fiscal_year, psnuuid, mech_code, indicator HAVING difference <> 0"""


def target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mechanism's results with its annual targets."""
    return published.target_achievement(Tables(spark, data_dir)["structured_rows"])


TARGET_ACHIEVEMENT_SQL = f"""
WITH {_NEWEST},
areas AS (
    SELECT fiscal_year, country, mech_code, indicator, psnuuid, sum(targets) AS target,
           sum(year_total) AS reached
    FROM newest WHERE dataset = 'PSNU_IM' GROUP BY ALL)
SELECT fiscal_year, country, mech_code, indicator, sum(target)::DECIMAL(28, 4) AS targets,
       sum(reached)::DECIMAL(28, 4) AS results,
       {safe_divide_sql("sum(reached)", "sum(target)")} AS achievement,
       count(*) FILTER (target > 0) AS n_areas_targeted,
       count(*) FILTER (target > 0 AND reached >= target) AS n_areas_met
FROM areas GROUP BY fiscal_year, country, mech_code, indicator"""


def need_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of people in care with the estimated need in each planning area."""
    return published.compute_need_coverage(Tables(spark, data_dir)["structured_rows"])


NEED_COVERAGE_SQL = f"""
WITH {_NEWEST},
needs AS (
    SELECT fiscal_year, psnuuid, sum(targets)::DECIMAL(28, 4) AS need FROM newest
    WHERE dataset = 'NAT_SUBNAT' AND indicator = 'NEED_EST' GROUP BY ALL),
care AS (
    SELECT fiscal_year, psnuuid, sum(qtr4)::DECIMAL(28, 4) AS in_care FROM newest
    WHERE dataset = 'PSNU_IM' AND indicator = 'CARE_NOW' GROUP BY ALL)
SELECT *, {safe_divide_sql("in_care", "need")} AS coverage,
       (CASE WHEN need < in_care THEN 0 ELSE need - in_care END)::DECIMAL(28, 4) AS unmet
FROM needs LEFT JOIN care USING (fiscal_year, psnuuid)
WHERE fiscal_year IS NOT NULL AND psnuuid IS NOT NULL"""
