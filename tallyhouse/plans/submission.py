"""Quarterly job that transforms partners' raw CSV files into import files and the structured dataset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import validate_period
from tallyhouse.operators import id_schemes, inbox, validation
from tallyhouse.operators.enrichment import has_org_names
from tallyhouse.operators.id_schemes import IdSchemes
from tallyhouse.operators.references import (
    ENRICHMENT_VIEWS,
    VALIDATION_VIEWS,
    References,
)
from tallyhouse.plans import submission_steps as steps
from tallyhouse.scale.sizing import is_broadcast
from tallyhouse.scale.skew import colocate_if_large, estimate_row_count
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.run_folder import RunFolder, is_stamp
from tallyhouse.sources.storage import Location, materialize, run_concurrently

STAGES = ("ingest", "check", "deliver", "combine")


@dataclass(frozen=True)
class RunOptions:
    """Configuration options for a submission run.

    A run reads the CSV files whose name contains a match for ``file_pattern`` (default: the
    period's fiscal label) and that were last modified before ``landed_before``. ``schemes``
    specifies whether the files identify entities by ID, code or name. If ``exclude_errors`` is
    false, the import files also include the rows reported as rejected. For ``repeat_pairs``, see
    :class:`tallyhouse.operators.references.References`.
    """

    file_pattern: str | None = None
    landed_before: datetime | None = None
    schemes: IdSchemes = IdSchemes()
    exclude_errors: bool = True
    repeat_pairs: bool = True

    def takes(self, expected_period: str) -> Column:
        """Return a predicate that selects which listed files to read for the period."""
        file_filter = inbox.is_submission(expected_period, self.file_pattern)
        if self.landed_before is not None:
            file_filter &= col("modified_at") < self.landed_before
        return file_filter


class SubmissionRun:
    """One run of the job, identified by its output folder and run stamp.

    Its stages ingest the files' records, validate them, write the per-mechanism outputs, and
    combine those into the summaries and the structured dataset.

    Restarting with the same stamp resumes the run: completed outputs are kept, partial outputs are
    overwritten, and rerunning a completed run is a no-op. Files that land after the ingest stage
    are not picked up; they need a new stamp.

    Every record of a selected file ends up quarantined, unrouted, rejected or imported.
    ``file_schemes`` can override the ID schemes for individual files; see
    :func:`tallyhouse.operators.id_schemes.translate`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: object,
        output_folder: object,
        tables: Mapping[str, DataFrame],
        expected_period: str,
        run_date: date,
        stamp: str,
        options: RunOptions = RunOptions(),
        file_schemes: DataFrame | None = None,
    ):
        validate_period(expected_period)
        self.spark = spark
        self.input_folder = input_folder
        self.expected_period = expected_period
        self.options = options
        self.file_schemes = file_schemes
        self.folder = RunFolder(spark, output_folder, stamp)
        self.references = References(tables, run_date, options.repeat_pairs)
        # Set by callers that override the references, and recorded with the other run parameters.
        self.reference_source: dict | None = None

    def claim(self) -> None:
        """Bind the stamp to the run's parameters, or raise if it was used with different ones."""
        self.folder.claim(
            input=Location(self.spark, self.input_folder).uri,
            expected_period=self.expected_period,
            run_date=self.references.run_date,
            options=asdict(self.options),
            file_schemes=self.file_schemes,
            reference_source=self.reference_source,
        )

    def run(self, until: str = STAGES[-1]) -> None:
        """Run the incomplete stages, up to and including ``until``."""
        stage_handlers = dict(
            zip(STAGES, (self._ingest, self._check, self._deliver, self._combine))
        )
        selected_stages = STAGES[: STAGES.index(until) + 1]
        self.claim()
        for stage in selected_stages:
            self.folder.once(f"stage {stage}", stage_handlers[stage])

    def structured_output(self) -> DataFrame:
        """Return the run's combined structured output."""
        return steps.structured_rows(self.folder)

    def reconcile(self) -> DataFrame:
        """Return the row counts of each mechanism's split, import and structured outputs."""
        return steps.reconcile(self.folder).select(
            "im", "n_split", "n_import", "n_output"
        )

    def _keep_references(self) -> None:
        """Snapshot the reference views in the run folder so a resumed run joins the same data."""
        self.references.store(
            *VALIDATION_VIEWS,
            *ENRICHMENT_VIEWS,
            keep=lambda view, df: self.folder.write_table(f"references/{view}", df),
        )

    def _submitted_rows(self) -> DataFrame:
        flat_df = inbox.to_flat_rows(
            self.folder.read_table("records"), self.expected_period
        )
        if self.options.schemes == IdSchemes() and self.file_schemes is None:
            return flat_df
        translation_args = (
            flat_df,
            self.references.tables,
            self.options.schemes,
            self.file_schemes,
        )
        translated_df, _ = run_concurrently(
            self.spark,
            lambda: self.folder.write_table(
                "translated", id_schemes.translate(*translation_args)
            ),
            lambda: self.folder.write_csv(
                "checks/unresolved",
                id_schemes.find_unresolved_identifiers(*translation_args),
            ),
        )
        return translated_df

    def _ingest(self) -> None:
        file_filter = self.options.takes(self.expected_period)
        run_concurrently(
            self.spark,
            lambda: steps.ingest_inbox(
                self.folder, Listing(self.spark, self.input_folder), file_filter
            ),
            self._keep_references,
        )

    def _check(self) -> None:
        """Validate the submitted rows and run the intake checks.

        Validation shuffles the rows by org unit. If the relevant subset of the org view is too
        large to broadcast, it is joined at that point to avoid a second shuffle. The rows are
        stored in the slices from which the split, import and structured outputs are all written.
        """
        self._keep_references()
        submitted_df = self._submitted_rows()
        filtered_references = self.references.for_units_of(submitted_df)
        join_org_names = not is_broadcast(filtered_references.lookup("org_view"))
        run_concurrently(
            self.spark,
            lambda: steps.validate_and_store(
                self.folder,
                submitted_df,
                filtered_references,
                join_org_names,
                sliced=True,
            ),
            lambda: steps.check_intake(
                self.folder, submitted_df, self.references, self.expected_period
            ),
        )

    def _deliver(self) -> None:
        folder = self.folder
        exclude_errors = self.options.exclude_errors
        checked_df = folder.read_slices("checked")
        n_rows = estimate_row_count(checked_df)
        colocated_df = colocate_if_large(checked_df, "orgunit")
        run_concurrently(
            self.spark,
            lambda: steps.write_rule_violations(folder, colocated_df, self.references),
            lambda: steps.write_validation_outputs(
                folder, checked_df, exclude_errors, sliced=True
            ),
            lambda: steps.write_mechanism_outputs(
                folder, validation.get_routed_rows(checked_df), n_rows, sliced=True
            ),
            lambda: steps.write_findings(
                folder, validation.explode_findings(checked_df)
            ),
        )

    def _combine(self) -> None:
        self._keep_references()
        checked_df, references = self.folder.read_slices("checked"), self.references
        import_df = steps.to_import_rows(
            self.folder, checked_df, self.options.exclude_errors
        )
        if not has_org_names(import_df):
            references = references.for_units_of(import_df)
        n_rows = estimate_row_count(checked_df)
        run_concurrently(
            self.spark,
            lambda: steps.enrich_and_write(
                self.folder, import_df, references, n_rows, sliced=True
            ),
            lambda: steps.summarise_messages(self.folder),
            lambda: steps.summarise_rule_violations(self.folder),
        )


def run_submission(
    spark: SparkSession,
    input_folder: object,
    output_folder: object,
    tables: Mapping[str, DataFrame],
    expected_period: str,
    run_date: date,
    stamp: str,
    options: RunOptions = RunOptions(),
    file_schemes: DataFrame | None = None,
) -> DataFrame:
    """Run or resume the quarterly job, and return its combined structured output."""
    run_args = (expected_period, run_date, stamp, options, file_schemes)
    job = SubmissionRun(spark, input_folder, output_folder, tables, *run_args)
    job.run()
    return job.structured_output()


def find_unresolved_in_folder(
    spark: SparkSession,
    input_folder: object,
    tables: Mapping[str, DataFrame],
    expected_period: str,
    options: RunOptions = RunOptions(),
    file_schemes: DataFrame | None = None,
) -> DataFrame:
    """Return the codes and names that a run on this folder would fail to translate.

    No run stamp is required, so partners can be notified before the run. See
    :func:`tallyhouse.operators.id_schemes.find_unresolved_identifiers`.
    """

    def find_unresolved(files: CsvFiles) -> DataFrame:
        well_formed_df = inbox.get_well_formed_rows(inbox.parse_submissions(files))
        return materialize(
            id_schemes.find_unresolved_identifiers(
                well_formed_df, tables, options.schemes, file_schemes
            )
        )

    listing = Listing(spark, input_folder)
    return CsvFiles.parse_readable(
        listing, options.takes(expected_period), find_unresolved
    )[1]


def build_run_history(spark: SparkSession, output_folder: object) -> DataFrame:
    """Compare the completed runs in an output folder, using only their stored outputs.

    Returns, per run and mechanism, the split, imported and enriched row counts, the imported total,
    and the validation rule violations.
    """
    stamps = filter(is_stamp, Location(spark, output_folder).children())
    runs = [RunFolder(spark, output_folder, stamp) for stamp in stamps]
    metrics_dfs = [
        steps.reconcile(run).select(
            lit(run.stamp).alias("run_stamp"),
            lit(run.parameter("expected_period")).alias("expected_period"),
            "*",
        )
        for run in runs
        if run.is_finished(f"stage {STAGES[-1]}")
    ]
    if not metrics_dfs:
        raise FileNotFoundError(f"There is no finished run in {output_folder}")
    return reduce(DataFrame.union, metrics_dfs)
