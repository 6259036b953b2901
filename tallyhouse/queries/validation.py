"""Queries that split, validate and enrich submitted rows, and write partner feedback."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators import enrichment, import_checks, rules, validation
from tallyhouse.operators.references import ENRICHMENT_VIEWS, References
from tallyhouse.plans import submission_steps as steps
from tallyhouse.queries.defaults import (
    RUN_DATE,
    RUN_STAMP,
    load_rows_and_references,
    get_run_folder,
)
from tallyhouse.queries.shared_sql import (
    ACTIVE_MECHANISMS_CTE,
    CURRENT_COMBOS_CTE,
    HIERARCHY_CTE,
    ID_COLUMNS_SQL,
    build_validation_cte,
)
from tallyhouse.scale.skew import colocate, colocate_if_large, estimate_row_count
from tallyhouse.sources.storage import materialize, run_concurrently

_CHECKED = build_validation_cte("flat_rows")

_FINDINGS = f"""
findings AS (
    SELECT im, test,
           CASE WHEN test IN ('negative_value', 'duplicate_row') THEN 'warning' ELSE 'error' END
               AS level,
           file_id, line_no, {ID_COLUMNS_SQL}, value
    FROM checked UNPIVOT (flagged FOR test IN (
        missing_key, bad_period, unknown_orgunit, unknown_mechanism, unknown_element_combo,
        bad_value, negative_value, duplicate_row))
    WHERE flagged)"""

VIOLATIONS = """
violations AS (
    SELECT im, file_id, period, orgunit, attributeoptioncombo, rule_id,
           coalesce(sum(amount) FILTER (list_contains(left_elements, dataelement)), 0)
               ::DECIMAL(28, 4) AS left_total,
           operator,
           coalesce(sum(amount) FILTER (list_contains(right_elements, dataelement)), 0)
               ::DECIMAL(28, 4) AS right_total
    FROM (SELECT *, try_cast(value AS DECIMAL(16, 4)) AS amount FROM imported)
    JOIN validation_rules
      ON list_contains(left_elements, dataelement) OR list_contains(right_elements, dataelement)
    GROUP BY im, file_id, period, orgunit, attributeoptioncombo, rule_id, operator
    HAVING CASE operator
        WHEN '<' THEN left_total >= right_total WHEN '<=' THEN left_total > right_total
        WHEN '>' THEN left_total <= right_total WHEN '>=' THEN left_total < right_total
        WHEN '==' THEN left_total <> right_total WHEN '!=' THEN left_total = right_total END)"""


def _build_structured_cte(rows: str, filename_expr: str) -> str:
    """Build the ``structured`` CTE, which adds names. Needs ``active`` and ``current_combos``."""
    return f"""{HIERARCHY_CTE},
structured AS (
    SELECT r.file_name AS source_file, period, orgunit AS orgunituid, {filename_expr} AS filename,
           name3 AS operatingunit, u.regionorcountry_name AS country, u.orgunit_name,
           h.psnuuid, h.psnu, h.communityuid, h.community, h.facilityuid, h.facility,
           attributeoptioncombo AS attributeoptioncombouid, mech_code, mech_name,
           prime_partner_name, r.dataelement AS dataelementuid,
           r.categoryoptioncombo AS categoryoptioncombouid, c.shortname AS dataelement,
           c.categoryoptioncombo, value
    FROM {rows} r
    LEFT JOIN org_units u ON u.orgunit_internal_id = orgunit
    LEFT JOIN org_levels l ON l.countryuid = u.countryuid
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (orgunit_type) FROM hierarchy) h ON orgunit_uid = orgunit
    LEFT JOIN active ON uid = attributeoptioncombo
    LEFT JOIN current_combos c ON c.dataelementuid = r.dataelement
          AND c.categoryoptioncombouid = r.categoryoptioncombo)"""


STRUCTURED_IMPORTS = _build_structured_cte(
    "imported", "im || ' - 2025-01-01 000000 - import.csv'"
)


def split_by_mechanism(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write one CSV output per mechanism, then read the outputs back and return their rows."""
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    steps.split(run, *load_rows_and_references(spark, data_dir, run_date))
    return steps.read_mechanism_outputs(run)


SPLIT_BY_MECHANISM_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}
SELECT im, {", ".join(f"nullif({name}, '') AS {name}" for name in FLAT_COLUMNS)}
FROM flat_rows JOIN routes ON uid = attributeoptioncombo"""


def validate_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write import files, messages, rejected rows and row counts, and return the valid rows."""
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    validated_df = steps.validate_and_store(
        run, *load_rows_and_references(spark, data_dir, run_date)
    )
    steps.write_validation_outputs(run, validated_df)
    columns = ("im", "file_id", "line_no", *FLAT_COLUMNS, *validation.WARNING_CHECKS)
    return validation.get_valid_rows(validated_df).select(*columns)


VALIDATE_SUBMISSIONS_SQL = f"""
WITH {_CHECKED}
SELECT im, file_id, line_no, {ID_COLUMNS_SQL}, value, negative_value, duplicate_row FROM imported"""


def import_rows_with_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
    keep_errors: bool = True,
) -> DataFrame:
    """Write and return the import rows, including rejected rows annotated with their errors."""
    run = get_run_folder(
        spark, data_dir, output_dir, stamp, run_date=run_date, keep_errors=keep_errors
    )
    validated_df = steps.validate_and_store(
        run, *load_rows_and_references(spark, data_dir, run_date)
    )
    return steps.write_annotated_imports(run, validated_df, keep_errors)


_ERROR_NAMES = ", ".join(
    f"if({name}, '{name}', NULL)" for name in sorted(validation.ERROR_CHECKS)
)
IMPORT_ROWS_WITH_ERRORS_SQL = f"""
WITH {_CHECKED}
SELECT im, file_id, line_no, {", ".join(f"nullif({name}, '') AS {name}" for name in FLAT_COLUMNS)},
       nullif(concat_ws(', ', {_ERROR_NAMES}), '') AS errors, negative_value, duplicate_row
FROM checked"""


def validation_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write and return the rows that fail each validation check, per mechanism."""
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    validated_df = validation.validate_rows(
        *load_rows_and_references(spark, data_dir, run_date)
    )
    findings_df = run.write_table("findings", validation.explode_findings(validated_df))
    steps.write_findings(run, findings_df)
    return findings_df


VALIDATION_TESTS_SQL = f"WITH {_CHECKED}, {_FINDINGS} SELECT * FROM findings"


def validation_delta(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare parsed and imported row counts per expected period and mechanism."""
    validated_df = validation.validate_rows(
        *load_rows_and_references(spark, data_dir, run_date)
    )
    return validation.row_counts(validated_df, "expected_period", "im")


VALIDATION_DELTA_SQL = f"""
WITH {_CHECKED}
SELECT expected_period, im, count(*) AS n_parsed, count(*) FILTER (NOT rejected) AS n_import,
       count(*) FILTER (NOT rejected AND (negative_value OR duplicate_row)) AS n_warned,
       -count(*) FILTER (rejected) AS delta
FROM checked GROUP BY expected_period, im"""


def merge_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write each mechanism's messages, and return the summary merged from those files."""
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    validated_df = validation.validate_rows(
        *load_rows_and_references(spark, data_dir, run_date)
    )
    steps.write_messages(run, validated_df)
    return steps.summarise_messages(run)


# The message summary, excluding the free-text examples.
MESSAGE_COUNTS_SQL = f"""
WITH {_CHECKED}, {_FINDINGS}
SELECT im, test AS code, level, count(*) AS n_rows FROM findings GROUP BY im, test, level"""


def merge_rule_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write each mechanism's rule violations, and return the summary merged from those files."""
    submissions_df, references = load_rows_and_references(spark, data_dir, run_date)
    validated_df = validation.with_errors(
        colocate(submissions_df, "orgunit"), references
    )
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    steps.write_rule_violations(run, validated_df, references)
    summary_df = steps.summarise_rule_violations(run)
    return summary_df.withColumn("file_id", summary_df["file_id"].cast("bigint"))


MERGE_RULE_TESTS_SQL = f"WITH {_CHECKED}, {VIOLATIONS} SELECT * FROM violations"


def partner_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write and return one confirmation or error notice per file. The notices are not sent."""
    submissions_df, references = load_rows_and_references(spark, data_dir, run_date)
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    validated_df = materialize(
        validation.validate_rows(
            submissions_df.drop("line_no", "received_at"), references
        )
    )
    valid_df = colocate_if_large(validation.get_valid_rows(validated_df), "orgunit")
    violations_df = rules.find_violations(
        valid_df, references.tables["validation_rules"]
    )
    feedback_df = run.write_table(
        "feedback", validation.build_file_feedback(validated_df, violations_df)
    )
    run.write_csv(
        "notices", feedback_df.select("file_id", "file_name", "verdict", "notice")
    )
    return feedback_df


# The per-file feedback, excluding the free-text notices.
FILE_VERDICTS_SQL = f"""
WITH {_CHECKED}, {_FINDINGS}, {VIOLATIONS},
files AS (
    SELECT file_id, min(file_name) AS file_name, count(*) AS n_rows,
           count(*) FILTER (rejected) AS n_rejected,
           count(*) FILTER (NOT rejected AND (negative_value OR duplicate_row)) AS n_warned,
           (SELECT count(*) FROM violations v WHERE v.file_id = checked.file_id) AS n_violations,
           (SELECT test FROM findings f WHERE f.file_id = checked.file_id AND level = 'error'
            GROUP BY test ORDER BY count(*) DESC, test LIMIT 1) AS top_error
    FROM checked GROUP BY file_id)
SELECT *, CASE WHEN n_rejected > 0 THEN 'errors' WHEN n_warned + n_violations > 0 THEN 'review'
               ELSE 'confirmed' END AS verdict
FROM files"""


def structured_preview(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all rows in the structured layout, unvalidated. Unknown IDs get null names."""
    submissions_df, references = load_rows_and_references(spark, data_dir, run_date)
    flat_df = submissions_df.select(
        *FLAT_COLUMNS, submissions_df["file_name"].alias("filename")
    )
    return enrichment.to_structured(flat_df, references)


STRUCTURED_PREVIEW_SQL = f"""
WITH {ACTIVE_MECHANISMS_CTE}, {CURRENT_COMBOS_CTE}, {_build_structured_cte("flat_rows", "file_name")}
SELECT * EXCLUDE (source_file) FROM structured"""


def structured_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stamp: str = RUN_STAMP,
) -> DataFrame:
    """Write the import files, then write and return the structured dataset built from them."""
    submissions_df, references = load_rows_and_references(spark, data_dir, run_date)
    run = get_run_folder(spark, data_dir, output_dir, stamp, run_date=run_date)
    n_rows = estimate_row_count(submissions_df)

    def write_imports() -> None:
        validated_df = validation.with_errors(
            submissions_df, references.for_units_of(submissions_df, "known_org_units")
        )
        steps.write_imports(
            run, steps.cluster_if_small(validated_df, n_rows), n_rows=n_rows
        )

    def materialize_enrichment_refs() -> References:
        references.store(*ENRICHMENT_VIEWS)
        return references.for_units_of(submissions_df)

    _, enrichment_refs = run_concurrently(
        spark, write_imports, materialize_enrichment_refs
    )
    return steps.enrich_and_write(run, steps.read_imports(run), enrichment_refs, n_rows)


STRUCTURED_OUTPUT_SQL = f"""
WITH {_CHECKED}, {STRUCTURED_IMPORTS} SELECT * EXCLUDE (source_file) FROM structured"""


def file_findings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise each file's failing rows per built-in check, and whether it passes every check."""
    return import_checks.summarise_file_findings(
        *load_rows_and_references(spark, data_dir, run_date)
    )
