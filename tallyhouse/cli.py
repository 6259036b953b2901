"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import exports
from tallyhouse.operators.cohort import STUDY_MAPPING
from tallyhouse.operators.id_schemes import ID_SCHEMES, IdSchemes
from tallyhouse.operators.published import BY_AREA, BY_SITE, ESTIMATES
from tallyhouse.operators.references import References
from tallyhouse.plans import (
    layout_checks,
    merges,
    patient_register,
    published_load,
    reference_load,
    statements,
)
from tallyhouse.plans.cohort_export import export_cohort
from tallyhouse.plans.performance_run import report_performance
from tallyhouse.plans.submission import (
    STAGES,
    RunOptions,
    SubmissionRun,
    build_run_history,
    find_unresolved_in_folder,
)
from tallyhouse.plans.warehouse_run import use_warehouse
from tallyhouse.queries.index import discover_queries
from tallyhouse.session import cluster_session, create_local_session
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.run_folder import create_csv_writer
from tallyhouse.sources.tables import SCHEMAS, TEXT_FORMATS, Tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import (
    daily_errors,
    inbox,
    labelled_rows,
    running_totals,
    status_board,
)
from tallyhouse.streaming.runner import read_submitted_rows_stream

SHOWN_ROWS = 50
# The parameters of ready-made queries that the command line has no default for, and their options.
_QUERY_OPTIONS = {
    "output_dir": "output",
    "expected_period": "period",
    "country": "country",
}


def submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check, split, validate and enrich a folder of partner files, or resume such a run."""
    job = _build_submission_run(spark, args)
    job.run(args.until)
    if args.until == STAGES[-1]:
        job.reconcile().orderBy("im").show(SHOWN_ROWS, truncate=False)


def performance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do what submit does, load the newest releases, and report the year against its targets."""
    job = _build_submission_run(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    dialect = TEXT_FORMATS[args.format]
    report = report_performance(
        job, args.releases, _get_release_patterns(args), warehouse, dialect
    )
    report.show(SHOWN_ROWS, truncate=False)


def unresolved(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the codes and names in a folder of partner files that are unknown or ambiguous."""
    tables = Tables(spark, args.tables, args.references)
    options = RunOptions(args.file_pattern, schemes=_get_id_schemes(args))
    file_schemes = tables["coded_inbox_schemes"] if args.file_schemes else None
    found = find_unresolved_in_folder(
        spark, args.input, tables, args.period, options, file_schemes
    )
    _deliver(found, args)


def check_headers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the header of each partner file with the required columns, reading no records."""
    found = layout_checks.check_submissions(
        spark, args.input, args.period, args.file_pattern
    )
    _deliver(found.orderBy("usable", "structure_ok", "file_name"), args)


def check_releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the files that load-releases would take, and those it would refuse for their columns."""
    patterns = _get_release_patterns(args)
    dialect = TEXT_FORMATS[args.format]
    _deliver(layout_checks.check_releases(spark, args.input, patterns, dialect), args)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the finished runs of the quarterly job in an output folder."""
    _deliver(build_run_history(spark, args.input).orderBy("im", "run_stamp"), args)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and enrich partner files as they land in a folder."""
    references = References(Tables(spark, args.tables), args.run_date or _today())
    warehouse = Warehouse(spark, args.warehouse)
    job = inbox.watch_inbox(
        args.input, warehouse, references, args.period, args.interval, args.file_pattern
    )
    job.awaitTermination()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view current as Parquet files of submitted rows land in a folder."""
    stream = read_submitted_rows_stream(spark, args.input)
    warehouse = Warehouse(spark, args.warehouse)
    references = References(Tables(spark, args.tables), args.run_date or _today())
    start, *needs = {
        "labels": (labelled_rows.label_rows, references.tables),
        "totals": (running_totals.keep_totals,),
        "errors": (daily_errors.count_errors, references),
        "board": (status_board.keep_board, references, args.period),
    }[args.view]
    start(stream, warehouse, *needs, interval=args.interval).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of submitted rows or patient lists into a stored table."""
    warehouse = Warehouse(spark, args.warehouse)
    schema = SCHEMAS["patient_rows" if args.table == "patients" else "flat_rows"]
    batch = spark.read.schema(schema).parquet(args.input)
    if args.table == "cells":
        merges.upsert_cells(warehouse, batch)
    elif args.table == "site-reports":
        merges.replace_site_reports(warehouse, batch)
    else:
        patient_register.merge_patient_lists(warehouse, batch)


def load_references(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of reference exports into a warehouse, and derive their views."""
    warehouse = Warehouse(spark, args.warehouse)
    reference_load.run_references(spark, args.input, warehouse, args.reset)
    reference_load.build_manifest(warehouse).show(SHOWN_ROWS, truncate=False)


def load_datasets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one country's newest published datasets into a warehouse."""
    rows = Tables(spark, args.tables)["structured_rows"]
    published_load.load_published(rows, Warehouse(spark, args.warehouse), args.country)


def load_releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the newest files of each published dataset in a folder into a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    patterns = _get_release_patterns(args)
    dialect = TEXT_FORMATS[args.format]
    published_load.load_published_files(
        args.input, patterns, warehouse, args.countries, dialect
    )
    warehouse.read(published_load.FILES_TABLE).show(SHOWN_ROWS, truncate=False)


def cohort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the study cohort from each sender's newest patient list."""
    pairs = (column.partition("=") for column in args.column)
    mapping = STUDY_MAPPING | {
        target: (names or target).split(",") for target, _, names in pairs
    }
    export_cohort(spark, args.input, args.pattern, args.output, mapping)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them as CSV."""
    function = discover_queries()[args.name]
    accepted = inspect.signature(function).parameters
    given = {
        "stamp": args.stamp,
        "run_date": args.run_date or _parse_run_date(args.stamp),
    }
    for parameter, option in _QUERY_OPTIONS.items():
        given[parameter] = value = getattr(args, option)
        if parameter not in accepted:
            if value is not None:
                raise ValueError(f"The query {args.name} takes no --{option}")
        elif value is None and (
            option == "output" or accepted[parameter].default is not None
        ):
            raise ValueError(f"The query {args.name} needs --{option}")
    taken = {name: value for name, value in given.items() if name in accepted}
    _deliver(function(spark, args.tables, **taken), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query, or a saved one by its name, on the tables and views of a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.table_names():
        raise FileNotFoundError(f"There are no tables in {warehouse.root}")
    if args.save:
        statements.save_statement(warehouse, args.save, args.statement)
    _deliver(statements.run_statement(warehouse, args.statement), args)


def _build_submission_run(
    spark: SparkSession, args: argparse.Namespace
) -> SubmissionRun:
    tables = ChainMap({}, Tables(spark, args.tables, args.references))
    if args.exports:
        listing = Listing(spark, args.exports)
        newest = listing.newest(
            exports.is_csv() & (exports.parse_table_from_filename() == "mechanisms")
        )
        tables["mechanisms"] = exports.get_latest_register(
            CsvFiles.from_listing(listing, newest)
        )
    options = RunOptions(
        file_pattern=args.file_pattern,
        landed_before=args.landed_before,
        schemes=_get_id_schemes(args),
        exclude_errors=not args.keep_errors,
        repeat_pairs=not args.unique_pairs,
    )
    file_schemes = tables["coded_inbox_schemes"] if args.file_schemes else None
    run = (
        args.period,
        args.run_date or _parse_run_date(args.stamp),
        args.stamp,
        options,
        file_schemes,
    )
    job = SubmissionRun(spark, args.input, args.output, tables, *run)
    if args.stored_references:
        use_warehouse(job, Warehouse(spark, args.stored_references))
    return job


def _get_id_schemes(args: argparse.Namespace) -> IdSchemes:
    usual = args.id_scheme
    return IdSchemes(args.element_scheme or usual, args.orgunit_scheme or usual, usual)


def _get_release_patterns(args: argparse.Namespace) -> dict[str, str]:
    return {BY_AREA: args.by_area, BY_SITE: args.by_site, ESTIMATES: args.estimates}


def _deliver(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        create_csv_writer(rows).save(args.csv)
    else:
        rows.show(SHOWN_ROWS, truncate=False)


def _instant(text: str) -> datetime:
    given = datetime.fromisoformat(text)
    return given if given.tzinfo else given.replace(tzinfo=UTC)


def _today() -> date:
    return datetime.now(UTC).date()


def _parse_run_date(stamp: str) -> date:
    """The day with which a stamp starts, so that a run resumed after midnight is the same run."""
    try:
        return date.fromisoformat(stamp[:10])
    except ValueError:
        return _today()


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    options = {
        "input": {"required": True, "help": "folder to read"},
        "output": {"required": True, "help": "folder to write to"},
        "tables": {"required": True, "help": "folder of input tables"},
        "warehouse": {"required": True, "help": "folder of stored tables"},
        "period": {
            "required": True,
            "help": "the quarter being collected, such as 2024Q3",
        },
        "country": {"required": True},
        "pattern": {
            "required": True,
            "help": "regular expression for a sheet's whole path",
        },
        "run-date": {
            "type": date.fromisoformat,
            "help": "default: the day of the stamp, or today",
        },
        "stamp": {
            "default": f"{now:%Y-%m-%d %H%M%S}",
            "help": "an earlier stamp resumes that run",
        },
        "file-pattern": {
            "help": "regular expression in file names; default: the fiscal label"
        },
        "landed-before": {
            "type": _instant,
            "help": "leave out files modified later; UTC",
        },
        "id-scheme": {"choices": ID_SCHEMES, "default": "id"},
        "element-scheme": {"choices": ID_SCHEMES, "help": "default: the id scheme"},
        "orgunit-scheme": {"choices": ID_SCHEMES, "help": "default: the id scheme"},
        "file-schemes": {
            "action": "store_true",
            "help": "use the table coded_inbox_schemes",
        },
        "references": {
            "help": "take the tables that the folder lacks from this warehouse"
        },
        "stored-references": {
            "help": "take all exported references from this warehouse alone"
        },
        "releases": {"required": True, "help": "folder of published releases"},
        "exports": {"help": "take the register from the newest export in this folder"},
        "keep-errors": {
            "action": "store_true",
            "help": "leave rejected rows in the import files",
        },
        "unique-pairs": {
            "action": "store_true",
            "help": "one structured row per import row",
        },
        "until": {
            "choices": STAGES,
            "default": STAGES[-1],
            "help": "the last stage to do",
        },
        "interval": {
            "help": "such as '1 minute'; without it the job ends once it has caught up"
        },
        "reset": {
            "action": "store_true",
            "help": "also drop the tables of earlier loads",
        },
        "csv": {"help": "a new folder for the whole result"},
        "save": {"metavar": "NAME", "help": "keep the statement in the warehouse"},
        "column": {"action": "append", "default": [], "metavar": "TARGET=NAME[,NAME]"},
        "by-area": {
            "default": BY_AREA,
            "help": "pattern; its first group is the operating unit",
        },
        "by-site": {
            "default": BY_SITE,
            "help": "pattern; its first group is the operating unit",
        },
        "estimates": {"default": ESTIMATES, "help": "pattern"},
        "countries": {"nargs": "+", "help": "default: all"},
        "format": {
            "choices": list(TEXT_FORMATS),
            "default": "txt",
            "help": "txt has tabs",
        },
    }
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *names: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(job=job)
        for name in names:
            sub.add_argument(f"--{name}", **options[name])
        return sub

    run = ("input", "output", "tables", "period", "run-date", "stamp")
    sources = (
        "file-pattern",
        "landed-before",
        "references",
        "stored-references",
        "exports",
    )
    schemes = ("id-scheme", "element-scheme", "orgunit-scheme", "file-schemes")
    quarterly = (*run, *sources, *schemes, "keep-errors", "unique-pairs")
    patterns = ("by-area", "by-site", "estimates")
    command(submit, *quarterly, "until")
    command(performance, *quarterly, "releases", "warehouse", *patterns, "format")
    command(
        unresolved,
        "input",
        "tables",
        "period",
        "file-pattern",
        "references",
        *schemes,
        "csv",
    )
    command(check_headers, "input", "period", "file-pattern", "csv")
    command(check_releases, "input", *patterns, "format", "csv")
    command(history, "input", "csv")
    live = ("input", "warehouse", "tables", "period", "run-date", "interval")
    command(watch, *live, "file-pattern")
    command(monitor, *live).add_argument(
        "view", choices=("labels", "totals", "errors", "board")
    )
    stored = ("cells", "site-reports", "patients")
    command(merge, "input", "warehouse").add_argument("table", choices=stored)
    command(load_references, "input", "warehouse", "reset")
    command(load_datasets, "tables", "warehouse", "country")
    command(load_releases, "input", "warehouse", *patterns, "countries", "format")
    command(cohort, "input", "pattern", "output", "column")
    by_name = command(query, "tables", "run-date", "stamp", "csv")
    names = discover_queries()
    by_name.add_argument(
        "name", choices=names, metavar="name", help=", ".join(sorted(names))
    )
    for option in _QUERY_OPTIONS.values():
        by_name.add_argument(f"--{option}", help="for the queries that take one")
    command(sql, "warehouse", "csv", "save").add_argument("statement")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.job(
            create_local_session(args.local) if args.local else cluster_session(), args
        )
    except (FileExistsError, FileNotFoundError, ValueError) as mistake:
        raise SystemExit(f"tallyhouse: {mistake}") from mistake
