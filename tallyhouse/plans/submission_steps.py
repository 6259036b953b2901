"""Steps of the quarterly job. Each writes its outputs to a run folder and can run independently."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.numbers import TOTAL_TYPE, parse_number, total
from tallyhouse.layout import FLAT_COLUMNS, REPORT_IDS
from tallyhouse.notices import log_row_warnings
from tallyhouse.operators import enrichment, inbox, intake, rules, validation
from tallyhouse.operators.enrichment import ORG_NAME_COLUMNS, STRUCTURED_COLUMNS
from tallyhouse.operators.references import References
from tallyhouse.scale.sizing import is_broadcast
from tallyhouse.scale.skew import (
    cluster_bulk_for_write,
    cluster_for_write,
    repartition_by_range,
    is_large,
    estimate_row_count,
)
from tallyhouse.sources.csv_files import CsvFiles, quarantined
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.run_folder import RunFolder, merge_outputs, build_output_suffix
from tallyhouse.sources.storage import materialize, run_concurrently

# Per-mechanism output kinds, used as the suffix of the output name.
IMPORT = "import"
MESSAGES = "messages"
STRUCTURED = "structured"
TEST_PREFIX = "TESTS - "
RULE_TESTS = f"{TEST_PREFIX}validation_rules"

_VIOLATION_TYPES = dict.fromkeys(("file_id", *REPORT_IDS), "string") | {
    "rule_id": "bigint",
    "left_total": TOTAL_TYPE,
    "operator": "string",
    "right_total": TOTAL_TYPE,
}


def ingest(
    run: RunFolder, landed: Listing, wanted: Column
) -> tuple[CsvFiles, DataFrame]:
    """Persist records of the files matching ``wanted``, quarantine ragged ones and check headers.

    Return the readable files and their records.
    """

    def write_records(readable_files: CsvFiles) -> DataFrame:
        return run.write_table("records", inbox.parse_submissions(readable_files))

    # A resumed run does not re-parse stored records, so corrupt files would otherwise go undetected.
    resumed = run.is_finished("records")
    files, parsed = CsvFiles.parse_readable(
        landed, wanted, write_records, to_the_end=resumed
    )

    def check_headers() -> None:
        structure = run.write_report("checks/structure", inbox.structure_check(files))
        log_row_warnings(
            structure.where("extra_columns is not null or missing_columns is not null"),
            "{file_name}: extra columns: {extra_columns}; missing columns: {missing_columns}",
        )

    run_concurrently(
        run.spark,
        lambda: run.write_csv("quarantine", quarantined(parsed)),
        check_headers,
    )
    return files, parsed


def ingest_inbox(run: RunFolder, landed: Listing, wanted: Column) -> DataFrame:
    """Ingest the landing folder's files that match ``wanted`` and report every file's outcome.

    The folder listing is saved as the run's ``manifest``. Unreadable or empty files log a warning
    and do not fail the run.
    """
    manifest, (files, parsed) = run_concurrently(
        run.spark,
        partial(run.write_table, "manifest", landed.files),
        partial(ingest, run, landed, wanted),
    )
    report = inbox.build_ingestion_report(manifest, wanted, files, parsed)
    saved_report = run.write_report("checks/files", report)
    log_row_warnings(
        saved_report.where("outcome in ('no data', 'unusable')"),
        "{file_name}: {outcome}",
    )
    return saved_report


def check_intake(
    run: RunFolder, rows: DataFrame, references: References, expected_period: str
) -> None:
    """Write the period and partner reports. Failed checks are logged and never fail the run."""

    def write_check(
        name: str,
        result: DataFrame,
        failure_filter: str | None = None,
        warning: str = "",
    ) -> None:
        saved_report = run.write_report(f"checks/{name}", result)
        if failure_filter:
            log_row_warnings(saved_report.where(failure_filter), warning)

    periods = [expected_period]
    run_concurrently(
        run.spark,
        lambda: write_check(
            "periods",
            intake.check_periods(rows),
            "file_id is null and n_other > 0",
            "{n_other} rows are not for {expected_period}; the periods found are {periods}",
        ),
        lambda: write_check(
            "partners",
            intake.check_partners(rows, references),
            "file_id is null and not all_known",
            "Some mechanism ids are missing or not active: {invalid_uids}",
        ),
        lambda: write_check(
            "pending_partners",
            intake.pending_partners(rows, references, periods),
            "n_pending > 0",
            "{n_pending} of {n_expected} expected mechanisms have not reported: {pending}",
        ),
        lambda: write_check(
            "invalid_partners", intake.find_invalid_partners(rows, references)
        ),
        lambda: write_check(
            "reporting_status", intake.get_reporting_status(rows, references, periods)
        ),
    )


def cluster_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Cluster small inputs by ``im``. Large inputs are left for each output to repartition."""
    return rows if is_large(n_rows) else cluster_bulk_for_write(rows, "im")


def _repartition_for_write(
    rows: DataFrame, n_rows: int, *tiebreakers: str
) -> DataFrame:
    """Range-partition to bound each writer's sort, co-locating a site's rows for compression.

    The ``tiebreakers`` columns spread otherwise identical rows, such as those of an unusable file.
    """
    return repartition_by_range(
        rows, n_rows, "im", xxhash64("orgunit"), xxhash64(*FLAT_COLUMNS, *tiebreakers)
    )


def _write_rows(
    run: RunFolder,
    output: str,
    rows: DataFrame,
    kind: str | None,
    n_rows: int,
    sliced: bool = False,
) -> None:
    """Write a row-level output per mechanism, gzipped if the estimated ``n_rows`` is large."""
    partitioned = rows if sliced else _repartition_for_write(rows, n_rows)
    run.write_per_mechanism(output, partitioned, kind, gzip=is_large(n_rows))


def split(run: RunFolder, rows: DataFrame, references: References) -> None:
    """Write one output per mechanism, plus the row counts and the excluded mechanism ids."""
    routed = rows.select(*FLAT_COLUMNS).join(
        references.lookup("routes"), "attributeoptioncombo"
    )
    n_rows = estimate_row_count(rows)
    run_concurrently(
        run.spark,
        lambda: write_mechanism_outputs(run, cluster_if_small(routed, n_rows), n_rows),
        lambda: run.write_csv(
            "split_counts", intake.count_rows_per_output(rows, references)
        ),
        lambda: run.write_csv(
            "checks/invalid_partners", intake.find_invalid_partners(rows, references)
        ),
    )


def write_mechanism_outputs(
    run: RunFolder, routed: DataFrame, n_rows: int, sliced: bool = False
) -> None:
    """Write rows as submitted, one output per ``im``. ``n_rows`` is the estimated row count."""
    _write_rows(run, "split", routed.select("im", *FLAT_COLUMNS), None, n_rows, sliced)


def read_mechanism_outputs(run: RunFolder) -> DataFrame:
    """Read the per-mechanism outputs with all columns as strings."""
    return run.read_per_mechanism("split", FLAT_COLUMNS).drop("filename")


def validate_and_store(
    run: RunFolder,
    rows: DataFrame,
    references: References,
    org_names: bool = False,
    sliced: bool = False,
) -> DataFrame:
    """Validate once and persist the rows. Small inputs are clustered so outputs need no shuffle.

    With ``org_names``, org unit names are added during the shuffle that validation already needs.
    With ``sliced``, large inputs are partitioned by mechanism and site once for all outputs. Read
    them with :meth:`RunFolder.read_slices` and pass ``sliced`` to the downstream write steps.
    """
    flag_cols = (*validation.ERROR_CHECKS, *validation.WARNING_CHECKS)
    name_cols = ORG_NAME_COLUMNS if org_names else ()
    checked = validation.validate_rows(rows, references, org_names)
    checked = checked.select(
        "im", "file_id", "line_no", *FLAT_COLUMNS, *flag_cols, *name_cols
    )
    n_rows = estimate_row_count(rows)
    if sliced:
        checked = _repartition_for_write(checked, n_rows, "file_id", "line_no")
    return run.write_table("checked", cluster_if_small(checked, n_rows))


def write_validation_outputs(
    run: RunFolder,
    checked: DataFrame,
    exclude_errors: bool = True,
    sliced: bool = False,
) -> None:
    """Write the import rows, the messages, the rejected rows and the row counts."""
    rejected = validation.get_rejected_rows(checked)
    run_concurrently(
        run.spark,
        partial(
            write_imports,
            run,
            checked,
            exclude_errors,
            estimate_row_count(checked),
            sliced,
        ),
        partial(write_messages, run, checked),
        lambda: run.write_csv(
            "rejected", rejected, gzip=is_large(estimate_row_count(rejected))
        ),
        lambda: run.write_csv("row_counts", validation.row_counts(checked, "im")),
    )


def write_imports(
    run: RunFolder,
    checked: DataFrame,
    exclude_errors: bool = True,
    n_rows: int | None = None,
    sliced: bool = False,
) -> None:
    """Write each mechanism's import file, dropping rows with errors if ``exclude_errors`` is set.

    Pass an estimated ``n_rows`` to avoid counting ``checked``.
    """
    n_rows = estimate_row_count(checked) if n_rows is None else n_rows
    rows = to_import_rows(run, checked, exclude_errors)
    _write_rows(run, IMPORT, rows.select("im", *FLAT_COLUMNS), IMPORT, n_rows, sliced)


def to_import_rows(
    run: RunFolder, checked: DataFrame, exclude_errors: bool = True
) -> DataFrame:
    """Build the rows :func:`read_imports` would return, keeping any org unit name columns."""
    rows = (
        validation.get_valid_rows(checked)
        if exclude_errors
        else validation.get_routed_rows(checked)
    )
    filename = concat("im", lit(build_output_suffix(run.stamp, IMPORT))).alias(
        "filename"
    )
    name_cols = [name for name in ORG_NAME_COLUMNS if name in checked.columns]
    return rows.select("im", *FLAT_COLUMNS, filename, *name_cols)


def read_imports(run: RunFolder) -> DataFrame:
    """Read the import files as string columns, with each row's ``im`` and ``filename``."""
    rows = run.read_per_mechanism(IMPORT, FLAT_COLUMNS, IMPORT)
    return rows.select("im", *FLAT_COLUMNS, "filename")


def write_annotated_imports(
    run: RunFolder, checked: DataFrame, keep_errors: bool
) -> DataFrame:
    """Write import files annotated with each row's source file, line, ``errors`` and warnings,
    plus the messages and row counts. Return the rows of the import files.

    With ``keep_errors``, rejected rows are retained so partners can correct them in place, and rows
    without a valid mechanism go to a separate output.
    """
    annotated = validation.annotate_rows(
        checked if keep_errors else validation.get_valid_rows(checked)
    )
    counts = checked.groupBy("im").agg(
        count("*").alias("n_rows"),
        count_if(validation.is_rejected()).alias("n_with_errors"),
    )
    run_concurrently(
        run.spark,
        partial(
            _write_rows,
            run,
            "marked_import",
            annotated,
            IMPORT,
            estimate_row_count(checked),
        ),
        partial(write_messages, run, checked),
        partial(run.write_csv, "error_counts", counts),
    )
    written = run.read_per_mechanism(
        "marked_import", annotated.drop("im").columns, IMPORT
    )
    return written.select(*[col(name).cast(dtype) for name, dtype in annotated.dtypes])


def write_messages(run: RunFolder, checked: DataFrame) -> None:
    """Write one output for each mechanism with findings, with one row per failed check."""
    messages = validation.summarise_findings(validation.explode_findings(checked))
    # A mechanism has at most eight messages, so file creation dominates the write cost.
    by_mechanism = messages.repartition(run.spark.sparkContext.defaultParallelism, "im")
    run.write_per_mechanism(MESSAGES, by_mechanism, MESSAGES)


def summarise_messages(run: RunFolder) -> DataFrame:
    """Merge the message files into one summary and return it."""
    column_types = {
        "code": "string",
        "level": "string",
        "n_rows": "bigint",
        "example": "string",
    }
    return _write_summary(run, MESSAGES, MESSAGES, column_types)


def write_findings(run: RunFolder, findings: DataFrame) -> None:
    """Write the rows that failed each check, one output per mechanism and failed check.

    A single mistake, such as a wrong period, can flag all of a mechanism's rows. Writers sort their
    input, so large sets of findings are partitioned by row count rather than compressed size.
    """
    with_kind = findings.withColumn("kind", concat(lit(TEST_PREFIX), "test")).drop(
        "test"
    )
    if is_large(n_rows := estimate_row_count(findings)):
        clustered = repartition_by_range(
            with_kind, n_rows, "im", "kind", "file_id", "line_no"
        )
    else:
        clustered = cluster_for_write(with_kind, "im", "kind")
    run.write_per_mechanism("tests", clustered)


def write_rule_violations(
    run: RunFolder, checked: DataFrame, references: References
) -> None:
    """Write each mechanism's rule violations and report the rules that could not be evaluated."""
    validation_rules = references.tables["validation_rules"]
    violations = rules.find_violations(
        validation.get_valid_rows(checked), validation_rules
    )

    def report_skipped_rules() -> None:
        skipped = run.write_report(
            "checks/skipped_rules", rules.find_unsupported_rules(validation_rules)
        )
        log_row_warnings(
            skipped, "Rule {rule_id} was skipped: its operator {operator!r} is unknown"
        )

    def write_violations() -> None:
        run.write_per_mechanism(
            "rule_tests", cluster_for_write(violations, "im"), RULE_TESTS
        )

    run_concurrently(run.spark, write_violations, report_skipped_rules)


def summarise_rule_violations(run: RunFolder) -> DataFrame:
    """Merge the rule violation files into one summary and return it. File ids remain strings."""
    return _write_summary(run, "rule_tests", RULE_TESTS, _VIOLATION_TYPES)


def enrich_and_write(
    run: RunFolder,
    import_rows: DataFrame,
    references: References,
    n_rows: int | None = None,
    sliced: bool = False,
) -> DataFrame:
    """Enrich import rows with names, write per-mechanism and overall outputs, and return the rows.

    The wide rows are neither shuffled nor persisted: re-joining the narrow rows for each output is
    cheaper. Names make a row six times as long, so large outputs are gzipped.
    Pass an estimated ``n_rows`` to avoid counting the input.
    """
    n_rows = estimate_row_count(import_rows) if n_rows is None else n_rows
    if not (
        enrichment.has_org_names(import_rows)
        or is_broadcast(references.lookup("org_view"))
    ):
        # Import rows are clustered by mechanism, but a shuffle join loses that partitioning.
        with_org_names = enrichment.with_org_names(import_rows, references)
        import_rows = materialize(cluster_if_small(with_org_names, n_rows))
        sliced = False
    enriched = enrichment.to_structured(import_rows, references)
    narrow = import_rows.drop("filename")
    partitioned = enrichment.to_structured(
        narrow if sliced else _repartition_for_write(narrow, n_rows), references
    )
    run_concurrently(
        run.spark,
        lambda: run.write_per_mechanism(
            STRUCTURED, partitioned, STRUCTURED, gzip=is_large(n_rows)
        ),
        lambda: run.write_exact_text(
            "structured_overall", enriched.drop("im"), gzip=is_large(n_rows)
        ),
    )
    return enriched.drop("im")


def structured_rows(run: RunFolder) -> DataFrame:
    """Read back the overall output of :func:`enrich_and_write`."""
    period_col, org_unit_col, *other_cols = STRUCTURED_COLUMNS
    return run.read_exact_text(
        "structured_overall", [period_col, org_unit_col, "filename", *other_cols]
    )


def reconcile(run: RunFolder) -> DataFrame:
    """Return each mechanism's row count per output and the ``total`` of its imported values."""
    outputs = {
        "n_split": ("split", FLAT_COLUMNS, None),
        "n_import": (IMPORT, FLAT_COLUMNS, IMPORT),
        "n_violations": ("rule_tests", list(_VIOLATION_TYPES), RULE_TESTS),
        "n_output": (STRUCTURED, STRUCTURED_COLUMNS, STRUCTURED),
    }

    def read_output(count_col: str) -> DataFrame:
        value = zeroifnull(parse_number("value")) if count_col == "n_import" else lit(0)
        rows = run.read_per_mechanism(*outputs[count_col])
        return rows.select(
            "im", lit(count_col).alias("output"), value.alias("imported")
        )

    output_dfs = run_concurrently(
        run.spark, *[partial(read_output, name) for name in outputs]
    )
    counts = [count_if(col("output") == name).alias(name) for name in outputs]
    imported_total = total("imported").alias("total")
    return (
        reduce(DataFrame.union, output_dfs)
        .groupBy("im")
        .agg(*counts[:2], imported_total, *counts[2:])
    )


def _write_summary(
    run: RunFolder, output: str, kind: str, column_types: dict[str, str]
) -> DataFrame:
    merged = merge_outputs(
        run.spark, run.root / output, run.stamp, kind, list(column_types)
    )
    typed = merged.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )
    return run.write_report(f"{output}_summary", typed).fillna({"im": ""})
