"""Size checks that decide whether a DataFrame can be broadcast or collected.

The size limit comes from the session's ``spark.sql.autoBroadcastJoinThreshold``. Setting it to -1
disables Spark's automatic broadcasts; these checks then fall back to the default of 10 MB.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from tallyhouse.sources.storage import materialize

DEFAULT_SMALL_BYTES = 10 * 1024 * 1024
# The threshold applies to on-disk size. A decoded broadcast may be this many times larger.
DECODED_PER_STORED = 8
# Inputs up to this size stay small in memory, even at the 30x compression of submitted rows.
TINY_BYTES = 1024 * 1024

# Sanity limit on collected periods, list dates, partitions or column names. Exceeding it
# indicates unexpected input.
MAX_COLLECTED_ROWS = 100_000


def _get_broadcast_threshold(rows: DataFrame) -> int:
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold if threshold >= 0 else DEFAULT_SMALL_BYTES


def is_small(rows: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold.

    This sums the sizes of the scanned files. Spark's own estimate multiplies them at each join,
    which greatly overestimates a join of two tiny tables. ``max_bytes`` sets a stricter limit.
    """
    if rows.isStreaming:
        return False
    return _estimate_scan_bytes(rows) <= min(_get_broadcast_threshold(rows), max_bytes)


def _estimate_scan_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def _estimate_decoded_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size from each row's string length plus 8 bytes per field."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a join side is small enough to broadcast, both on disk and in memory."""
    if is_small(rows, TINY_BYTES):
        return True
    return is_small(rows) and _estimate_decoded_bytes(
        rows
    ) <= DECODED_PER_STORED * _get_broadcast_threshold(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a join side if it is small; otherwise fall back to an adaptive shuffle join."""
    if fits_broadcast(rows):
        return broadcast(rows)
    # Without the merge hint, Spark would broadcast a highly compressed side based on on-disk size.
    return rows.hint("merge") if is_small(rows) else rows


def materialize_for_sizing(summary: DataFrame) -> DataFrame:
    """Materialize a summary of a large input so later checks measure the summary, not the input."""
    if is_small(summary, TINY_BYTES) or _is_materialized(summary):
        return summary
    return materialize(summary)


def _is_materialized(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def lookup(summary: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join with a large table.

    By default, Spark would shuffle the large table before discovering that this side is small.
    This measures the side first and broadcasts it only if it is under the threshold. Otherwise the
    join shuffles, and adaptive query execution (AQE) splits the skewed partitions.
    """
    return broadcast_if_small(materialize_for_sizing(summary))


def hashed_lookup(summary: DataFrame) -> DataFrame:
    """Like :func:`lookup`, but prefer a shuffle hash join fallback to sorting the large table."""
    return hint_shuffle_hash(lookup(summary))


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a side that :func:`lookup` could not broadcast.

    The hash table cannot spill, so the hint is only added if the average partition is small.
    """
    bytes_per_partition = _estimate_scan_bytes(lookup_df) / int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_df
        if is_small(lookup_df)
        or bytes_per_partition > _get_broadcast_threshold(lookup_df)
        else lookup_df.hint("shuffle_hash")
    )


def is_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether :func:`lookup` added a broadcast hint, so the join needs no shuffle."""
    plan = lookup_df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()


def collect_bounded(rows: DataFrame) -> list[Row]:
    """Collect a small DataFrame. Raises above ``MAX_COLLECTED_ROWS`` rather than truncating."""
    collected = rows.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(collected) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"Expected at most {MAX_COLLECTED_ROWS} rows of {rows.columns}"
        )
    return collected


def distinct_labels(rows: DataFrame, label: Column | str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as period."""
    labels_df = rows.select(label).toDF("label").dropna().distinct()
    return sorted(row.label for row in collect_bounded(labels_df))
