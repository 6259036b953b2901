"""Read CSV headers from only the first bytes of each file.

Each header costs one small read regardless of file size. Jobs avoid a full scan before parsing,
and senders can be notified of an invalid header without scanning their files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, regexp_replace

from tallyhouse.functions import csv
from tallyhouse.scale.sizing import distinct_labels
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.storage import materialize, create_empty_df

HEAD_BYTES = 64 * 1024

# Extensions that Hadoop treats as compressed. The first bytes of these files are not plain text.
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"
_FIRST_LINE_SCHEMA = "file string, line_no bigint, line string, modified_at timestamp"


def first_lines(
    listing: Listing, where: Column, dialect: csv.Dialect
) -> tuple[DataFrame, Column]:
    """Return the first records of the matching files, and a filter for the files covered.

    A file is left to the caller if its first bytes cannot be read or do not contain a complete
    record, or if it is on a file system that tasks cannot access directly.
    """
    if not listing.root.opens_in_tasks or listing.files.where(where).isEmpty():
        return create_empty_df(listing.spark, _FIRST_LINE_SCHEMA), lit(False)
    heads = _read_file_heads(listing, where).select(
        "file",
        lit(1).cast("bigint").alias("line_no"),
        dialect.first_record("head").alias("line"),
        "modified_at",
        _has_complete_header(dialect).alias("settled"),
    )
    heads = materialize(heads)
    unresolved_files = distinct_labels(heads.where("not settled"), "file")
    return heads.where("settled").drop("settled"), where & ~col("file").isin(
        unresolved_files
    )


def _has_complete_header(dialect: csv.Dialect) -> Column:
    """Check that no bytes after ``head`` could change where the first record ends."""
    text = regexp_replace("head", rf"\A{csv.BYTE_ORDER_MARK}", "")
    is_terminated = (text != "") & ~dialect.quoting_of(text)["opens"].eqNullSafe(True)
    is_text = isnotnull("head") & ~col("file").rlike(_COMPRESSED)
    return is_text & ((col("size") <= HEAD_BYTES) | is_terminated)


def _read_file_heads(listing: Listing, where: Column) -> DataFrame:
    """The manifest with each file's ``head``: all of a short file, and of a longer one the lines
    that end within its first bytes. It is null where they cannot be read."""
    uri, head_bytes = listing.root.uri, HEAD_BYTES

    def add_head_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(uri)

        def read_head(file: str, size: int) -> bytes | None:
            try:
                with file_system.open_input_file(f"{folder}/{file}") as input_file:
                    head = input_file.read_at(min(size, head_bytes), 0)
            except OSError:
                return None
            return head if size <= head_bytes else head[: head.rfind(b"\n") + 1]

        for batch in batches:
            heads = map(read_head, batch["file"].to_pylist(), batch["size"].to_pylist())
            for index, head in enumerate(heads):
                yield batch.slice(index, 1).append_column(
                    "head", pa.array([head], pa.binary())
                )

    files = listing.files.where(where)
    files_with_heads = files.mapInArrow(
        add_head_column, f"{files.schema.toDDL()}, head binary"
    )
    return files_with_heads.withColumn("head", col("head").cast("string"))
