"""Finding all the files that cannot be read in one pass, in which no failure affects another file.

Spark's readers can be told to skip what they cannot read, and the listing then shows what is
missing. But a local disk's read error, and a refusal or a lost block on HDFS, end their job all the
same. On those two file systems the tasks therefore open the files themselves.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence, zeroifnull

from tallyhouse.functions.csv import BYTE_ORDER_MARK
from tallyhouse.scale.sizing import distinct_labels
from tallyhouse.scale.skew import get_shuffle_partitions
from tallyhouse.sources.listing import Listing

logger = logging.getLogger(__name__)

T = TypeVar("T")

SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Files are checked in blocks, so a large file is distributed across many tasks.
BLOCK_BYTES = 16 * 1024 * 1024


def read_skipping_unreadable(
    listing: Listing, where: Column, read_fn: Callable[[Column], T]
) -> tuple[T, list[str]]:
    """Call ``read_fn`` with a filter for readable files; return its result and the skipped names.

    There is no overhead if all files are readable. Once a file exhausts Spark's retries, a single
    pass finds all other unreadable files, and ``read_fn`` is retried without them.
    """
    unreadable: list[str] = []
    while True:
        file_filter = where & ~col("file").isin(unreadable)
        try:
            return read_fn(file_filter), unreadable
        except SPARK_ERRORS as error:
            failed_file = listing.file_blamed_in(error)
            if failed_file is None or failed_file in unreadable:
                raise
        failures = [
            failed_file,
            *find_unreadable_files(listing, file_filter & (col("file") != failed_file)),
        ]
        for name in failures:
            logger.warning("%s cannot be read, and is left out", listing.root / name)
        unreadable = sorted(unreadable + failures)


def find_unreadable_files(listing: Listing, where: Column) -> list[str]:
    """The files that meet the condition and cannot be read to their end.

    Those that fail are all tried a second time, so that a passing fault condemns none.
    """
    find_failures = (
        _find_read_failures if listing.root.opens_in_tasks else _find_incomplete_reads
    )
    try:
        files_to_retry = distinct_labels(find_failures(listing, where), "file")
        return distinct_labels(
            find_failures(listing, col("file").isin(files_to_retry)), "file"
        )
    except SPARK_ERRORS as error:
        if (failed_file := listing.file_blamed_in(error)) is None:
            raise
        return [failed_file]


def _find_read_failures(listing: Listing, where: Column) -> DataFrame:
    uri, block_bytes = listing.root.uri, BLOCK_BYTES

    def check_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(uri)
        for batch in batches:
            for block in batch.to_pylist():
                try:
                    with file_system.open_input_file(
                        f"{folder}/{block['file']}"
                    ) as input_file:
                        input_file.read_at(
                            min(block["size"], block_bytes), block["start"]
                        )
                except OSError:
                    yield pa.record_batch({"file": [block["file"]]})

    offsets = sequence(lit(0), col("size") - 1, lit(block_bytes))
    blocks_df = listing.files.where(where & (col("size") > 0))
    blocks_df = blocks_df.select("file", "size", explode(offsets).alias("start"))
    return blocks_df.repartition(get_shuffle_partitions(listing.spark)).mapInArrow(
        check_blocks, "file string"
    )


def _find_incomplete_reads(listing: Listing, where: Column) -> DataFrame:
    """Return files that yield fewer bytes than their listed size, allowing for a stripped BOM."""
    lines_df = listing.scan(
        "text", where, ignoreCorruptFiles="true", ignoreMissingFiles="true"
    )
    bytes_read_df = lines_df.groupBy("file").agg(
        F.sum(octet_length("text") + 1).alias("n_bytes")
    )
    missing_bytes = col("size") - zeroifnull("n_bytes")
    files_df = listing.files.where(where)
    return files_df.join(bytes_read_df, "file", "left").where(
        missing_bytes > len(BYTE_ORDER_MARK.encode())
    )
