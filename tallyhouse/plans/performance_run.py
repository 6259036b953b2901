"""Build the quarterly performance report from raw partner files and published releases."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import csv
from tallyhouse.operators import performance, validation
from tallyhouse.operators.published import BY_AREA
from tallyhouse.plans.published_load import FILE_UNIT_COLUMN, load_published_files
from tallyhouse.plans.submission import RunOptions, SubmissionRun
from tallyhouse.scale.skew import is_large, estimate_row_count
from tallyhouse.sources.storage import Location, run_concurrently
from tallyhouse.sources.stored_exports import TABLE_BY_DATASET
from tallyhouse.sources.warehouse import Warehouse


def report_performance(
    job: SubmissionRun,
    releases_folder: object,
    patterns: Mapping[str, str],
    warehouse: Warehouse,
    dialect: csv.Dialect = csv.TABS,
) -> DataFrame:
    """Complete a run and load the latest releases concurrently, then write and return the report.

    The report is the run's ``performance`` output and is resumable like its other outputs. Rows
    with errors are excluded, even if the import files retain them. For the output columns, see
    :func:`tallyhouse.operators.performance.compare_to_targets`.
    """
    folder = job.folder
    job.claim()
    sources = [
        Location(job.spark, releases_folder).uri,
        dict(patterns),
        warehouse.root.uri,
    ]
    folder.claim(releases=sources)
    load_releases = partial(
        load_published_files, releases_folder, patterns, warehouse, dialect=dialect
    )
    run_concurrently(
        job.spark, job.run, partial(folder.once, "load releases", load_releases)
    )

    valid_rows = validation.get_valid_rows(folder.read_table("checked"))
    cells = performance.get_latest_values(valid_rows, folder.read_table("manifest"))
    submitted = performance.sum_submitted_by_area(cells, job.references)
    published = warehouse.read(TABLE_BY_DATASET[BY_AREA]).drop(FILE_UNIT_COLUMN)
    report = performance.compare_to_targets(submitted, published, job.expected_period)
    stored_report = folder.write_table("performance_table", report)
    folder.write_csv(
        "performance", stored_report, gzip=is_large(estimate_row_count(stored_report))
    )
    return stored_report


def run_with_performance_report(
    spark: SparkSession,
    input_folder: object,
    output_folder: object,
    tables: Mapping[str, DataFrame],
    expected_period: str,
    run_date: date,
    stamp: str,
    releases_folder: object,
    patterns: Mapping[str, str],
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run or resume the quarterly job and build its report with :func:`report_performance`."""
    run_args = (expected_period, run_date, stamp, options)
    job = SubmissionRun(spark, input_folder, output_folder, tables, *run_args)
    return report_performance(job, releases_folder, patterns, warehouse)
