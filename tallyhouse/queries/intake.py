"""Queries on partner submissions: files, periods, mechanisms and pending partners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators import inbox, intake, profiles
from tallyhouse.queries.defaults import (
    EXPECTED_PERIOD,
    RUN_DATE,
    RUN_STAMP,
    load_rows_and_references,
    get_run_folder,
)
from tallyhouse.queries.shared_sql import (
    ACTIVE_MECHANISMS_CTE,
    ID_COLUMNS_SQL,
    build_submissions_cte,
)
from tallyhouse.sources.csv_files import CsvFiles, quarantined
from tallyhouse.sources.tables import Tables

_REQUIRED = str(list(FLAT_COLUMNS))

INBOX = build_submissions_cte("inbox_lines")

_PER_FILE_AND_OVERALL = """
scoped AS (
    SELECT * FROM flat_rows UNION ALL SELECT * REPLACE (NULL AS file_id) FROM flat_rows)"""

_STATUSES = f"""{ACTIVE_MECHANISMS_CTE},
statuses AS (
    SELECT expected_period, active.*,
           EXISTS (FROM flat_rows r WHERE r.expected_period = p.expected_period
                   AND attributeoptioncombo = uid) AS submitted,
           EXISTS (FROM partner_roster WHERE short_name = mech_shortname AND expected) AS due
    FROM (SELECT DISTINCT expected_period FROM flat_rows) p, active)"""


def _read_inbox(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_lines(Tables(spark, data_dir)["inbox_lines"], "file_name")


def inbox_structure_check(
    spark: SparkSession, data_dir: str, expected_period: str = EXPECTED_PERIOD
) -> DataFrame:
    """Check each submitted file's header against the six required columns."""
    files = _read_inbox(spark, data_dir).where(inbox.is_submission(expected_period))
    return inbox.structure_check(files)


INBOX_STRUCTURE_CHECK_SQL = f"""
WITH {INBOX},
compared AS (
    SELECT *, list_filter(written, lambda n: NOT list_contains({_REQUIRED}, n)) AS extra,
           list_filter({_REQUIRED}, lambda n: NOT list_contains(written, n)) AS missing
    FROM submissions)
SELECT file AS file_name, len(written)::INT AS n_columns,
       CASE WHEN len(extra) > 0 THEN array_to_string(extra, ', ') END AS extra_columns,
       CASE WHEN len(missing) > 0 THEN array_to_string(missing, ', ') END AS missing_columns,
       len(extra) = 0 AS structure_ok, list_has_all(names, {_REQUIRED}) AS usable
FROM compared"""


def inbox_lines_report(
    spark: SparkSession,
    data_dir: str,
    expected_period: str = EXPECTED_PERIOD,
    output_dir: str | None = None,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Report the ingestion outcome of each file in ``inbox_lines``; quarantine ragged records."""
    files = _read_inbox(spark, data_dir)
    is_submission = inbox.is_submission(expected_period)
    records = files.where(is_submission).raw_records()
    run = get_run_folder(
        spark, data_dir, output_dir, stamp, expected_period=expected_period
    )
    run.write_csv("quarantine", quarantined(records))
    return inbox.build_ingestion_report(files.headers, is_submission, files, records)


INBOX_LINES_REPORT_SQL = f"""
WITH {INBOX},
counts AS (
    SELECT file, any_value(names) AS names, count(ragged) AS n_records,
           count(*) FILTER (ragged) AS n_ragged
    FROM submissions LEFT JOIN all_records USING (file) GROUP BY file)
SELECT file AS file_name,
       CASE WHEN n_records IS NULL THEN 'ignored' WHEN n_records = 0 THEN 'no data'
            WHEN NOT list_has_any(names, {_REQUIRED}) THEN 'unusable'
            WHEN n_ragged > 0 THEN 'partly read' ELSE 'read' END AS outcome,
       n_records, n_ragged
FROM files LEFT JOIN counts USING (file)"""


def period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file and each collection contains exactly one period, the expected one."""
    return intake.check_periods(Tables(spark, data_dir)["flat_rows"])


PERIOD_CHECK_SQL = f"""
WITH {_PER_FILE_AND_OVERALL}
SELECT expected_period, file_id, count(DISTINCT [period]) AS n_periods,
       string_agg(DISTINCT period, ', ' ORDER BY period) AS periods, n_periods = 1 AS single_period,
       count(*) FILTER (period = expected_period) > 0 AS expected_present,
       count(*) FILTER (period IS DISTINCT FROM expected_period) AS n_other
FROM scoped GROUP BY expected_period, file_id"""


def partner_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check that the mechanisms in each file and each collection are active; list invalid ids."""
    return intake.check_partners(*load_rows_and_references(spark, data_dir, run_date))


PARTNER_CHECK_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}, {_PER_FILE_AND_OVERALL}
SELECT expected_period, file_id, count(DISTINCT [id]) AS n_uids, bool_or(known) AS any_known,
       bool_and(known) AS all_known, count(*) FILTER (known) AS n_known_rows,
       string_agg(DISTINCT id, ', ' ORDER BY id) FILTER (NOT known) AS invalid_uids
FROM (SELECT *, attributeoptioncombo AS id,
             EXISTS (FROM active WHERE uid = attributeoptioncombo) AS known FROM scoped)
GROUP BY expected_period, file_id"""


def invalid_partners(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the submitted mechanism ids that the split excludes, with the reason for each."""
    return intake.find_invalid_partners(
        *load_rows_and_references(spark, data_dir, run_date)
    )


INVALID_PARTNERS_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}
SELECT expected_period, attributeoptioncombo,
       CASE WHEN coalesce(trim(attributeoptioncombo, ' '), '') = '' THEN 'missing'
            WHEN attributeoptioncombo NOT IN (SELECT uid FROM mechanisms) THEN 'not registered'
            WHEN attributeoptioncombo NOT IN (SELECT uid FROM active) THEN 'inactive'
            WHEN (SELECT count(*) FROM active WHERE uid = attributeoptioncombo) > 1 THEN 'ambiguous'
            ELSE 'unnamed' END AS reason,
       count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM flat_rows ANTI JOIN routes ON routes.uid = attributeoptioncombo
GROUP BY expected_period, attributeoptioncombo"""


def split_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the rows that the split routes to each mechanism's output, without writing them."""
    return intake.count_rows_per_output(
        *load_rows_and_references(spark, data_dir, run_date)
    )


SPLIT_COUNTS_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}
SELECT im, count(*) AS n_rows, count(DISTINCT uid) AS n_uids
FROM flat_rows JOIN routes ON uid = attributeoptioncombo GROUP BY im"""


def reporting_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List per period which active mechanisms reported, did not, or reported unexpectedly."""
    return intake.get_reporting_status(
        *load_rows_and_references(spark, data_dir, run_date)
    )


REPORTING_STATUS_SQL = f"""
WITH {_STATUSES}
SELECT expected_period, CASE WHEN submitted THEN uid END AS attributeoptioncombo, uid AS mech_uid,
       mech_name, mech_shortname,
       CASE WHEN NOT submitted THEN 'did not report' WHEN due THEN 'reported'
            ELSE 'should not report' END AS status
FROM statuses WHERE submitted OR due"""


def pending_partners(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each period's reminder list of expected partners that have not reported."""
    return intake.pending_partners(*load_rows_and_references(spark, data_dir, run_date))


PENDING_PARTNERS_SQL = f"""
WITH {_STATUSES}
SELECT expected_period, count(DISTINCT uid) FILTER (due) AS n_expected,
       count(DISTINCT uid) FILTER (due AND NOT submitted) AS n_pending,
       string_agg(DISTINCT mech_shortname, ', ' ORDER BY mech_shortname)
           FILTER (due AND NOT submitted) AS pending
FROM (SELECT DISTINCT expected_period FROM flat_rows) LEFT JOIN statuses USING (expected_period)
GROUP BY expected_period"""


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mechanism's submission delay and days spent on corrections, per quarter."""
    return intake.compute_timeliness(Tables(spark, data_dir)["flat_rows"])


SUBMISSION_TIMELINESS_SQL = """
SELECT expected_period, attributeoptioncombo, count(DISTINCT file_id) AS n_files,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (make_timestamp(epoch_us(first_received))::DATE
        - CASE WHEN regexp_full_match(expected_period, '[0-9]{4}Q[1-4]') THEN last_day(make_date(
              expected_period[1:4]::INT, expected_period[6]::INT * 3, 1)) END
       )::INT AS days_to_first,
       (make_timestamp(epoch_us(last_received))::DATE
        - make_timestamp(epoch_us(first_received))::DATE)::INT AS days_correcting,
       rank() OVER (PARTITION BY expected_period ORDER BY min(received_at)) AS arrival_rank
FROM flat_rows WHERE attributeoptioncombo IS NOT NULL
GROUP BY expected_period, attributeoptioncombo"""


def flat_rows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six submitted columns per period to surface data drift before validation."""
    rows = Tables(spark, data_dir)["flat_rows"]
    return profiles.content_profile(rows, "expected_period", FLAT_COLUMNS)


FLAT_ROWS_PROFILE_SQL = f"""
WITH texts AS (
    SELECT expected_period, column_name, text,
           count(text) OVER (PARTITION BY expected_period, column_name, text) AS frequency
    FROM flat_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN ({ID_COLUMNS_SQL}, value)))
SELECT expected_period, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank, count(DISTINCT text) AS n_distinct,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM texts GROUP BY expected_period, column_name"""
