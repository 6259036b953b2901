"""Streaming sources and exactly-once micro-batch commits to a warehouse.

Corrections can arrive arbitrarily late, so these jobs do not use watermarks. Their state is stored
in warehouse tables, where it can be queried and is not limited by executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.storage import Location, short_lived_scratch
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.warehouse import Warehouse, TableWrite

FILES_PER_BATCH = 1000
# Maximum fraction of a stream's run time to spend on full directory listings.
SEARCH_SHARE = 0.1


def read_file_stream(
    folder: Location, file_format: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream new files from a folder and its subfolders, regardless of modification time."""
    reader = folder.spark.readStream.format(file_format).schema(schema)
    return reader.load(
        folder.literal,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row on startup and per trigger, even if no file arrives."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def paced(search: Callable[[], set[str]]) -> Callable[[], set[str]]:
    """Throttle ``search`` with a cooldown proportional to the duration of its last run.

    This lets a small folder be searched on every trigger without a large one delaying micro-batches.
    The first call always runs; calls during the cooldown return an empty set.
    """
    next_run_at = monotonic()

    def throttled_search() -> set[str]:
        nonlocal next_run_at
        if (started_at := monotonic()) < next_run_at:
            return set()
        results = search()
        next_run_at = started_at + (monotonic() - started_at) / SEARCH_SHARE
        return results

    return throttled_search


def read_submitted_rows_stream(
    spark: SparkSession, folder: object, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream submitted rows from the Parquet files in a folder and its subfolders."""
    return read_file_stream(
        Location(spark, folder), "parquet", SCHEMAS["flat_rows"], files_per_batch
    )


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    build_writes: Callable[[DataFrame], Sequence[TableWrite]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``build_writes(batch_df)`` for each micro-batch.

    The batch ID is stored in the commit, so a batch that Spark replays after a restart is skipped.
    The checkpoint is stored under the warehouse root to keep it with the data. With an ``interval``
    such as ``"1 minute"`` the query runs indefinitely; without one it stops after processing all
    available data.
    """
    last_batch_key = f"last batch of {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.properties().get(last_batch_key, -1):
            with short_lived_scratch():
                if writes := build_writes(batch_df):
                    warehouse.commit(*writes, **{last_batch_key: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (warehouse.root / "checkpoints" / name).path)
        .trigger(**trigger)
        .start()
    )
