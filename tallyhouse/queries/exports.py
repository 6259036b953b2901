"""Queries on the raw reference exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.notices import log_row_warnings
from tallyhouse.operators import exports, mechanisms
from tallyhouse.plans import reference_load
from tallyhouse.queries.defaults import RUN_DATE, get_warehouse
from tallyhouse.queries.shared_sql import (
    ACTIVE_MECHANISMS_CTE,
    build_csv_files_cte,
    get_field_sql,
    parse_iso_date_sql,
)
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.tables import Tables

# File name substrings that the jobs use to locate a register or list export.
NAME_PATTERNS = (
    "Mechanisms partners",
    "Levels",
    "OU Countries",
    "Organisation Units",
    "Results",
    "Patient List",
    "Site_IM",
)
_REGISTER_COLUMNS = ("uid", "code", "mechanism", "partner", "enddate")
_RESULT_COLUMNS = (
    "dataelementuid",
    "code",
    "dataelement",
    "shortname",
    "categoryoptioncombouid",
    "categoryoptioncombocode",
    "categoryoptioncombo",
)

EXPORTS = f"""{build_csv_files_cte("export_lines", "file_path")},
sources AS (
    SELECT file, name[1:4] AS fiscal_year,
           CASE WHEN lower(name) LIKE '%data exchange organisation unit%'
                THEN regexp_extract_all(name, '(?s)FY[0-9][0-9] - (.*) - ', 1)[1]
                ELSE 'Global' END AS geolevel,
           CASE WHEN lower(name) LIKE '%levels%' THEN 'levels'
                WHEN lower(name) LIKE '%mechanisms partners agencies%' THEN 'mechanisms'
                WHEN lower(name) LIKE '%organisation units%' THEN 'orgunits'
                WHEN lower(name) LIKE '%organisation unit attributes%' THEN 'attributes'
                WHEN lower(name) LIKE '%ou countries%' THEN 'countries'
                WHEN lower(name) LIKE '%results%' THEN 'datasets' ELSE 'unknown' END AS tablename,
           regexp_extract_all(name, '(?s)FY[0-9][0-9] - Results - (.*) - ', 1)[1] AS dataset,
           list_transform(header, lambda n: lower(n)) AS names
    FROM files WHERE starts_with(file, 'references/') AND ends_with(file, '.csv')),
records AS (SELECT * FROM sources JOIN all_records USING (file) WHERE NOT ragged),
file_columns AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM sources)
    WHERE column_name <> ''),
column_values AS (
    SELECT c.*, nullif(nullif(fields[list_position(c.names, column_name)], ''), 'NA') AS text
    FROM file_columns c LEFT JOIN records USING (file))"""


def _read_all_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_lines(Tables(spark, data_dir)["export_lines"], "file_path")


def _read_reference_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    is_reference = col("file").startswith("references/") & exports.is_csv()
    return _read_all_exports(spark, data_dir).where(is_reference)


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each export by file name, logging a warning for unclassified files."""
    catalog = exports.build_source_catalog(_read_reference_exports(spark, data_dir))
    log_row_warnings(
        catalog.where("unclassified").select("source"), "{source} is of no known kind"
    )
    return catalog


SOURCE_CATALOG_SQL = f"""
WITH {EXPORTS}
SELECT file AS source, fiscal_year, geolevel, tablename, dataset,
       tablename = 'unknown' AS unclassified
FROM sources"""


def latest_exports(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Return the latest file for each name pattern."""
    return exports.get_latest_files(_read_all_exports(spark, data_dir), patterns)


LATEST_EXPORTS_SQL = f"""
WITH {EXPORTS}
SELECT pattern, count(file) AS n_files,
       first(file ORDER BY modified_at DESC, file DESC) AS file_path,
       max(modified_at) AS modified_at
FROM (SELECT unnest({list(NAME_PATTERNS)}) AS pattern)
LEFT JOIN files ON contains(name, pattern) AND ends_with(name, '.csv')
GROUP BY pattern"""


def exported_active_mechanisms(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the active mechanisms in the latest register export, with their short names."""
    register = exports.get_latest_register(_read_reference_exports(spark, data_dir))
    roster = Tables(spark, data_dir)["partner_roster"]
    return mechanisms.active_mechanisms(register, roster, run_date)


EXPORTED_ACTIVE_MECHANISMS_SQL = f"""
WITH {EXPORTS},
mechanisms AS (
    SELECT {", ".join(f"{get_field_sql(name)} AS {name}" for name in _REGISTER_COLUMNS)}
    FROM records WHERE file = (
        SELECT file FROM sources JOIN files USING (file) WHERE tablename = 'mechanisms'
        ORDER BY modified_at DESC, file DESC LIMIT 1)),
{ACTIVE_MECHANISMS_CTE}
SELECT * FROM active"""


def reference_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each kind of export from all of its values."""
    column_types = exports.infer_column_types(_read_reference_exports(spark, data_dir))
    return column_types.select("tablename", "column_name", "column_type", "n_values")


REFERENCE_COLUMN_TYPES_SQL = rf"""
WITH {EXPORTS}
SELECT tablename, column_name,
       CASE count(text)
           WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
           WHEN count(*) FILTER (regexp_full_match(text, '-?(0|[1-9][0-9]{{0,17}})')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '-?(0|[1-9][0-9]{{0,17}})(\.[0-9]+)?'))
               THEN 'double'
           WHEN count({parse_iso_date_sql("text")}) THEN 'date' ELSE 'string' END AS column_type,
       count(text) AS n_values
FROM column_values GROUP BY tablename, column_name"""


def datasets_table_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the results exports into one table, a fiscal year at a time, and return the table."""
    warehouse = get_warehouse(spark, output_dir)
    reference_load.load_results_by_year(
        _read_reference_exports(spark, data_dir), warehouse
    )
    datasets = warehouse.read(reference_load.DATASETS_TABLE)
    missing_cols = [name for name in _RESULT_COLUMNS if name not in datasets.columns]
    conformed = datasets.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )
    return conformed.select("fiscal_year", "geolevel", "dataset", *_RESULT_COLUMNS)


DATASETS_TABLE_APPEND_SQL = f"""
WITH {EXPORTS}
SELECT fiscal_year, geolevel, dataset,
       {", ".join(f"{get_field_sql(name)} AS {name}" for name in _RESULT_COLUMNS)}
FROM records WHERE tablename = 'datasets'"""


def countries_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country list with columns renamed to match the warehouse schema."""
    return exports.countries(_read_reference_exports(spark, data_dir))


COUNTRIES_CLEAN_SQL = f"""
WITH {EXPORTS}
SELECT fiscal_year, geolevel, {get_field_sql("orgunit_code")} AS orgunitcode,
       {get_field_sql("orgunit_uid")} AS orgunituid, {get_field_sql("orgunit_name")} AS orgunit,
       {get_field_sql("orgunit_parent")} AS orgunit_parent
FROM records WHERE tablename = 'countries'"""


def org_unit_changes(
    spark: SparkSession, data_dir: str, old_year: str = "FY23", new_year: str = "FY24"
) -> DataFrame:
    """Return the org units opened, closed, renamed or moved between two years' exports."""
    return exports.diff_org_units(
        _read_reference_exports(spark, data_dir), old_year, new_year
    )


ORG_UNIT_CHANGES_SQL = f"""
WITH {EXPORTS},
units AS (
    SELECT fiscal_year, {get_field_sql("orgunit_internal_id")} AS orgunit_uid,
           {get_field_sql("orgunit_name")} AS unit_name, {get_field_sql("orgunit_parent_internal_id")} AS parent
    FROM records WHERE tablename = 'orgunits' AND orgunit_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fiscal_year, orgunit_uid
                               ORDER BY unit_name NULLS FIRST, parent NULLS FIRST) = 1)
SELECT orgunit_uid,
       CASE WHEN o.fiscal_year IS NULL THEN 'opened' WHEN n.fiscal_year IS NULL THEN 'closed'
            ELSE concat_ws(' and ',
                CASE WHEN o.unit_name IS DISTINCT FROM n.unit_name THEN 'renamed' END,
                CASE WHEN o.parent IS DISTINCT FROM n.parent THEN 'moved' END) END AS change,
       o.unit_name AS old_name, n.unit_name AS new_name,
       o.parent AS old_parent_uid, n.parent AS new_parent_uid
FROM (FROM units WHERE fiscal_year = 'FY23') o
FULL JOIN (FROM units WHERE fiscal_year = 'FY24') n USING (orgunit_uid)
WHERE change <> ''"""
