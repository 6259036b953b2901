"""Streaming ingestion, validation and enrichment of partner files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators import inbox, validation
from tallyhouse.operators.enrichment import to_structured
from tallyhouse.operators.references import (
    ENRICHMENT_VIEWS,
    VALIDATION_VIEWS,
    References,
)
from tallyhouse.scale.sizing import collect_bounded
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing, get_relative_path
from tallyhouse.sources.storage import Location
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import runner

# All ingested records, partitioned by outcome.
RECORDS_TABLE = "inbox_records"
IMPORTED = "imported"
REJECTED = "rejected"
QUARANTINED = "quarantined"
STRUCTURED_TABLE = "inbox_structured"
# Ingestion status of each processed file.
FILES_TABLE = "inbox_files"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_inbox(
    folder: object,
    warehouse: Warehouse,
    references: References,
    expected_period: str,
    interval: str | None = None,
    file_pattern: str | None = None,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that appends each new file's records and structured rows to the warehouse.

    The stream contains only file names. Each micro-batch reads its files the same way as the
    quarterly job, so headers are parsed per file, large files are still split, and unreadable files
    are reported. Spark's file source skips hidden and empty files, so these are listed separately
    on startup and then as often as :func:`runner.paced` allows. Files must be delivered atomically.
    """
    spark = warehouse.spark
    landing_dir = Location(warehouse.spark, folder)
    references.store(*VALIDATION_VIEWS, *ENRICHMENT_VIEWS)
    file_filter = inbox.is_submission(expected_period, file_pattern)
    file_stream = (
        runner.read_file_stream(
            landing_dir, "binaryFile", _LISTING_SCHEMA, files_per_batch
        )
        .select(get_relative_path(landing_dir).alias("file"))
        .where(file_filter)
        .union(runner.create_heartbeat_stream(spark).select(lit(None).cast("string")))
    )

    @runner.paced
    def find_skipped_files() -> set[str]:
        processed_df = warehouse.read_or_empty(FILES_TABLE, "file_name string")
        skipped_df = Listing(spark, landing_dir).passed_over.where(file_filter)
        new_df = skipped_df.join(
            processed_df, col("file") == col("file_name"), "left_anti"
        )
        return {row.file for row in collect_bounded(new_df.select("file"))}

    def stage_records(files: CsvFiles) -> TableWrite:
        records_df = _with_outcome(
            inbox.parse_submissions(files), references, expected_period
        )
        write = TableWrite(
            RECORDS_TABLE, records_df, "append", col("outcome"), shuffle=False
        )
        return warehouse.stage(write)

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        file_names = {row.file for row in collect_bounded(batch_df)}
        if None in file_names:
            file_names = file_names - {None} | find_skipped_files()
        if not file_names:
            return []
        listing = Listing(spark, landing_dir, sorted(file_names))
        files, records_write = CsvFiles.parse_readable(
            listing, file_filter, stage_records
        )
        outcome = col("outcome")
        imported_df = records_write.rows.where(outcome == IMPORTED)
        flat_df = imported_df.select("file_name", "im", *FLAT_COLUMNS)
        structured_df = to_structured(flat_df, references.for_units_of(flat_df))
        staged_df = records_write.rows.select("file_name", outcome == QUARANTINED).toDF(
            "file", "ragged"
        )
        report_df = inbox.build_ingestion_report(
            listing.files, file_filter, files, staged_df
        )
        return [
            records_write,
            TableWrite(STRUCTURED_TABLE, structured_df, "append"),
            TableWrite(FILES_TABLE, report_df, "append"),
        ]

    return runner.start(RECORDS_TABLE, file_stream, warehouse, build_writes, interval)


def _with_outcome(
    parsed_df: DataFrame, references: References, expected_period: str
) -> DataFrame:
    """Add ``outcome``, with errors for rejected records and the raw line for ragged ones."""
    is_ragged = col("ragged")
    outcome = when(is_ragged, QUARANTINED).when(validation.is_rejected(), REJECTED)
    df = parsed_df.withColumn("expected_period", lit(expected_period))
    return validation.with_errors(df, references).select(
        col("file").alias("file_name"),
        "line_no",
        outcome.otherwise(IMPORTED).alias("outcome"),
        "im",
        *FLAT_COLUMNS,
        when(
            ~is_ragged & validation.is_rejected(), validation.format_error_names()
        ).alias("errors"),
        "line",
    )


def read_file_counts(warehouse: Warehouse) -> DataFrame:
    """Return the rejected, imported and structured row counts for each file."""
    records_df = warehouse.read_or_empty(
        RECORDS_TABLE, "file_name string, outcome string"
    )
    structured_df = warehouse.read_or_empty(STRUCTURED_TABLE, "file_name string")
    outcome = col("outcome")
    return (
        records_df.where(outcome != QUARANTINED)
        .select("file_name", "outcome")
        .unionByName(structured_df.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count(outcome).alias("n_rows"),
            count_if(outcome == REJECTED).alias("n_rejected"),
            count_if(outcome == IMPORTED).alias("n_import"),
            count_if(outcome.isNull()).alias("n_output"),
        )
    )
