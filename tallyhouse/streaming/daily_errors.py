"""Streaming counts of rows, files and validation errors per mechanism and received date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_date
from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators import validation
from tallyhouse.operators.references import VALIDATION_VIEWS, References
from tallyhouse.scale.skew import has_many_tasks
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import runner

# Store counts per file so that a file spanning several micro-batches is only counted once.
TABLE = "daily_file_counts"

_GROUP_KEYS = ("received_day", "im")
_COUNT_COLUMNS = (
    "n_rows",
    "n_rejected",
    *[f"n_{error}" for error in validation.ERROR_CHECKS],
)


def count_errors(
    stream: DataFrame,
    warehouse: Warehouse,
    references: References,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch's counts, partitioned by received month.

    Existing counts are only read and re-aggregated when a monthly partition needs compaction.
    """
    references.store(*VALIDATION_VIEWS)
    month = trunc("received_day", "month").cast("string")

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        warehouse.compact(TABLE, month, _sum_counts)
        counts = (
            validation.with_errors(batch_df, references)
            .groupBy(*_GROUP_KEYS, "file_id")
            .agg(
                count("*").alias("n_rows"),
                count_if(validation.is_rejected()).alias("n_rejected"),
                *[
                    count_if(error).alias(f"n_{error}")
                    for error in validation.ERROR_CHECKS
                ],
            )
        )
        return [
            TableWrite(TABLE, counts, "append", month, has_many_tasks(warehouse.spark))
        ]

    day = utc_date("received_at").alias("received_day")
    input_stream = stream.select(day, "file_id", "expected_period", *FLAT_COLUMNS)
    return runner.start(TABLE, input_stream, warehouse, build_writes, interval)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS, "file_id").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def read_daily_errors(warehouse: Warehouse) -> DataFrame:
    """Return the current counts per day and mechanism."""
    n_rows, *error_sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    file_counts = _sum_counts(warehouse.read(TABLE))
    return file_counts.groupBy(*_GROUP_KEYS).agg(
        n_rows, count("*").alias("n_files"), *error_sums
    )
