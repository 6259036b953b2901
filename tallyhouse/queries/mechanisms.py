"""Queries on the mechanism register and the data elements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import elements, mechanisms
from tallyhouse.operators.references import References
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.queries.shared_sql import ACTIVE_MECHANISMS_CTE, CURRENT_COMBOS_CTE
from tallyhouse.sources.tables import Tables


def active_mechanisms(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the registered mechanisms that are active on the run date, with their short names."""
    return References(Tables(spark, data_dir), run_date).active_mechanisms


ACTIVE_MECHANISMS_SQL = f"WITH {ACTIVE_MECHANISMS_CTE} SELECT * FROM active"


def short_name_directory(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List active short names with their sort position, flagging those that mechanisms share."""
    return mechanisms.short_name_directory(active_mechanisms(spark, data_dir, run_date))


SHORT_NAME_DIRECTORY_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}
SELECT mech_shortname, row_number() OVER (ORDER BY mech_shortname NULLS LAST) AS position,
       count(DISTINCT uid) AS n_uids, string_agg(DISTINCT uid, ', ' ORDER BY uid) AS uids,
       count(DISTINCT uid) > 1 AS shared
FROM active GROUP BY mech_shortname"""


def mechanism_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full register with award numbers, cleaned names and each row's sort rank."""
    cleaned = mechanisms.clean_register(Tables(spark, data_dir)["mechanisms"])
    return mechanisms.with_sort_rank(cleaned)


MECHANISM_CLEAN_SQL = """
WITH texts AS (
    SELECT *, replace(regexp_replace(mechanism, regexp_escape(code), ''), chr(10), '') AS text,
           CASE WHEN partner LIKE 'TBD%' THEN NULL
                ELSE regexp_extract(text, '- ([A-Za-z0-9]+) -', 1) END AS award_number,
           CASE WHEN award_number IS NULL THEN regexp_replace(text, '- TBDaward.* - ', '')
                ELSE regexp_replace(text, award_number, '') END AS title
    FROM mechanisms)
SELECT uid, code AS mech_code,
       trim(regexp_replace(regexp_replace(title, '^- ', ' '), '^( +-){0,3}', ''), ' ') AS mech_name,
       award_number, mechanism, fiscal_year, geolevel, partner AS prime_partner_name,
       primeid AS prime_partner_uid, agency AS funding_agency, ou AS operatingunit,
       startdate, enddate,
       rank() OVER (ORDER BY agency DESC NULLS LAST, ou NULLS LAST, startdate DESC NULLS LAST,
                             mech_name NULLS LAST) AS sort_rank
FROM texts"""


def element_view_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each element row as targets or results, with its data set's source and category."""
    return elements.classify_elements(Tables(spark, data_dir)["element_combos"])


ELEMENT_VIEW_CLASSIFY_SQL = """
SELECT dataset, string_split(dataset, ': ')[1] AS source,
       string_split(dataset, ': ')[2] AS category,
       CASE WHEN source LIKE '%Target%' THEN 'Targets' ELSE 'Results' END AS type,
       dataelementuid, code, dataelement, shortname, dataelementdesc, categoryoptioncombouid,
       categoryoptioncombocode, categoryoptioncombo, datasetuid
FROM element_combos"""


def current_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data elements and category option combos of the current results forms."""
    tables = Tables(spark, data_dir)
    combos = elements.current_combos(tables["data_sets"], tables["element_combos"])
    return elements.element_view(combos)


CURRENT_ELEMENTS_SQL = f"""
WITH {CURRENT_COMBOS_CTE}
SELECT dataelementuid, shortname AS dataelement, categoryoptioncombouid, categoryoptioncombo
FROM current_combos"""
