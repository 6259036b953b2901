"""Queries for the patient line lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import cohort, patients, profiles
from tallyhouse.operators.cells import get_latest_cells
from tallyhouse.operators.elements import filter_by_indicators
from tallyhouse.queries.defaults import RUN_STAMP, get_run_folder
from tallyhouse.queries.shared_sql import (
    NAMED_CELLS_CTE,
    NUMBER_PATTERN_SQL,
    build_csv_files_cte,
    parse_iso_date_sql,
    safe_divide_sql,
)
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.tables import Tables

SHEET_COLUMNS = rf"""{build_csv_files_cte("export_lines", "file_path")},
sheet_fields AS (
    SELECT *, CASE WHEN raw_name <> '' AND NOT starts_with(raw_name, '...') THEN coalesce(nullif(
        lower(trim(regexp_replace(regexp_replace(raw_name, '([a-z])([A-Z])', '\1_\2', 'g'),
                                  '[^A-Za-z0-9]+', '_', 'g'), '_')), ''), 'x') END AS plain
    FROM (SELECT file AS file_path, generate_subscripts(header, 1)::INT AS position,
                 unnest(header) AS raw_name
          FROM files WHERE starts_with(file, 'linelists/'))),
sheet_columns AS (
    SELECT file_path, position, raw_name,
           regexp_replace(plain || coalesce('_' || nullif(row_number() OVER (
               PARTITION BY file_path, plain ORDER BY position), 1), ''), '_yyyy_mm_dd$', '')
               AS clean_name
    FROM sheet_fields)"""

_RECORDS = """
records AS (
    SELECT *, lower(trim(current_status, ' ')) AS status,
           status IN ('active', 'interrupted', 'transferred out', 'died', 'stopped') AS recognised
    FROM patient_rows WHERE patient_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY list_date, patient_id))"""


def linelist_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the manually entered headers in each line list file to normalized column names."""
    files = CsvFiles.from_lines(Tables(spark, data_dir)["export_lines"], "file_path")
    return cohort.header_map(files.where(col("file").startswith("linelists/")))


LINELIST_HEADER_MAP_SQL = f"WITH {SHEET_COLUMNS} SELECT * FROM sheet_columns"


def patient_study_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write and return the cohort with parsed dates and numbers, plus data quality flags."""
    run_folder = get_run_folder(spark, data_dir, output_dir, stamp)
    typed_cohort = cohort.study_table(Tables(spark, data_dir)["patient_rows"])
    return run_folder.write_table("study_table", typed_cohort)


def _parse_date_sql(name: str) -> str:
    iso_date_expr = f"{name}[7:10] || '-' || {name}[4:5] || '-' || {name}[1:2]"
    return f"""CASE
        WHEN regexp_full_match({name}, '[0-9]{{5}}') THEN DATE '1899-12-30' + {name}::INT
        WHEN regexp_full_match({name}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN CASE WHEN {name}[7:10] >= '1900' THEN try_cast({iso_date_expr} AS DATE) END
        WHEN {name} >= '1900' THEN {parse_iso_date_sql(name)} END"""


def _parse_count_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,9}}') THEN {name}::INT END"


_TYPED = {name: _parse_date_sql(name) for name in cohort.STUDY_DATES} | {
    "age": _parse_count_sql("age"),
    "last_refill_duration_days": _parse_count_sql("last_refill_duration_days"),
    "last_viral_load": f"""CASE WHEN last_viral_load IN ('<20', 'undetected') THEN 0
                                ELSE {_parse_count_sql("last_viral_load")} END""",
}
_LOST = [
    f"if({name} IS NOT NULL AND {_TYPED[name]} IS NULL, '{name}', NULL)"
    for name in _TYPED
]
PATIENT_STUDY_TABLE_SQL = rf"""
WITH cohort AS (
    SELECT row_id, list_date, {", ".join(map(" AS ".join, cohort.COHORT_NAMES.items()))}
    FROM patient_rows WHERE NOT regexp_matches(current_status, '\p{{Nd}}')),
typed AS (
    SELECT * REPLACE ({", ".join(f"{value} AS {name}" for name, value in _TYPED.items())}),
           nullif(concat_ws(', ', {", ".join(sorted(_LOST))}), '') AS unreadable
    FROM cohort)
SELECT *, coalesce(
    greatest({", ".join(cohort.STUDY_DATES)}) > list_date
    OR date_of_birth > least(date_of_diagnosis, date_tx_initiation, date_of_last_refill)
    OR date_of_diagnosis > least(date_tx_initiation, date_of_last_refill)
    OR date_tx_initiation > date_of_last_refill, false) AS dates_conflict
FROM typed"""


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each line list's columns: completeness, cardinality, lengths and numeric stats."""
    patient_rows = Tables(spark, data_dir)["patient_rows"]
    return profiles.numeric_profile(patient_rows, "list_date", cohort.LIST_COLUMNS)


PATIENT_PROFILE_SQL = f"""
SELECT list_date, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(*) FILTER (text = '') AS n_empty, count(DISTINCT text) AS n_distinct,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       count(x) AS n_numeric, avg(x) AS num_mean, stddev_samp(x) AS num_sd, min(x) AS num_min,
       quantile_cont(x, 0.25) AS num_p25, quantile_cont(x, 0.5) AS num_median,
       quantile_cont(x, 0.75) AS num_p75, max(x) AS num_max
FROM (SELECT *, CASE WHEN regexp_full_match(text, {NUMBER_PATTERN_SQL}) THEN text::DOUBLE END AS x
      FROM patient_rows
      UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(cohort.LIST_COLUMNS)})))
GROUP BY list_date, column_name"""


def patient_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per status and archived value, flagging numbers and values containing digits."""
    return cohort.status_values(Tables(spark, data_dir)["patient_rows"])


PATIENT_STATUS_VALUES_SQL = rf"""
SELECT column_name, raw_value, count(*) AS n_rows,
       regexp_full_match(raw_value, {NUMBER_PATTERN_SQL}) IS TRUE AS is_numeric,
       regexp_matches(raw_value, '\p{{Nd}}') IS TRUE AS has_digit
FROM patient_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (current_status, archived))
GROUP BY column_name, raw_value"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in care by list date and treatment start quarter."""
    return patients.cohort_retention(Tables(spark, data_dir)["patient_rows"])


COHORT_RETENTION_SQL = f"""
WITH {_RECORDS}
SELECT list_date, strftime(started, '%Y') || 'Q' || quarter(started) AS cohort,
       count(*) AS n_patients, count(*) FILTER (status = 'active') AS n_active,
       count(*) FILTER (status = 'interrupted') AS n_interrupted,
       count(*) FILTER (status = 'transferred out') AS n_transferred,
       count(*) FILTER (status = 'died') AS n_died,
       count(*) FILTER (status = 'stopped') AS n_stopped,
       {safe_divide_sql("n_active", "n_patients - n_transferred")} AS retention
FROM (SELECT *, {parse_iso_date_sql("art_start_date")} AS started FROM records)
WHERE recognised AND started <= list_date GROUP BY list_date, cohort"""


def viral_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active patients' viral load coverage and suppression by list date and facility."""
    return patients.viral_suppression(Tables(spark, data_dir)["patient_rows"])


VIRAL_SUPPRESSION_SQL = f"""
WITH {_RECORDS},
tests AS (
    SELECT *, CASE WHEN last_viral_load IN ('<20', 'undetected') THEN 0
                   WHEN regexp_full_match(last_viral_load, '[0-9]{{1,9}}') THEN last_viral_load::INT
              END AS copies,
           list_date - {parse_iso_date_sql("date_of_sample_collection")} BETWEEN 0 AND 365 AS recent
    FROM records WHERE status = 'active')
SELECT list_date, facility_id, count(*) AS n_active, count(copies) FILTER (recent) AS n_tested,
       count(*) FILTER (recent AND copies < 1000) AS n_suppressed,
       {safe_divide_sql("n_tested", "n_active")} AS coverage,
       {safe_divide_sql("n_suppressed", "n_tested")} AS suppression
FROM tests GROUP BY list_date, facility_id"""


def patient_status_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient status transitions and facility changes between consecutive line lists."""
    return patients.status_flows(Tables(spark, data_dir)["patient_rows"])


PATIENT_STATUS_FLOWS_SQL = f"""
WITH {_RECORDS},
steps AS (
    SELECT list_date AS from_date, lead(list_date) OVER (ORDER BY list_date) AS to_date
    FROM (SELECT DISTINCT list_date FROM patient_rows) QUALIFY to_date IS NOT NULL),
moves AS (
    SELECT from_date, to_date,
           coalesce(any_value(state) FILTER (list_date = from_date), 'absent') AS from_status,
           coalesce(any_value(state) FILTER (list_date = to_date), 'absent') AS to_status,
           count(DISTINCT facility_id) = 2 AS moved
    FROM steps JOIN (SELECT *, CASE WHEN recognised THEN status ELSE 'other' END AS state
                     FROM records) ON list_date IN (from_date, to_date)
    GROUP BY from_date, to_date, patient_id)
SELECT from_date, to_date, from_status, to_status, count(*) AS n_patients,
       count(*) FILTER (moved) AS n_moved
FROM moves GROUP BY ALL"""


def patients_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each facility's reported in-care total with active patients on its line list."""
    tables = Tables(spark, data_dir)
    in_care_rows = filter_by_indicators(
        tables["flat_rows"], tables["element_combos"], "CARE_NOW"
    )
    return patients.verify_reported(
        tables["patient_rows"], get_latest_cells(in_care_rows)
    )


PATIENTS_VS_REPORTED_SQL = f"""
WITH {NAMED_CELLS_CTE}, {_RECORDS},
listed AS (
    SELECT list_date, facility_id, strftime(list_date, '%Y') || 'Q' || quarter(list_date) AS period,
           count(*) FILTER (status = 'active') AS n_active
    FROM records WHERE facility_id IS NOT NULL GROUP BY ALL),
claimed AS (
    SELECT orgunit AS facility_id, period, sum(value)::DECIMAL(28, 4) AS reported
    FROM named_cells WHERE indicator = 'CARE_NOW' GROUP BY ALL)
SELECT *, {safe_divide_sql("n_active", "reported")} AS verification
FROM listed LEFT JOIN claimed USING (facility_id, period)"""
