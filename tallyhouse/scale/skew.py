"""Hot key detection and skew-aware partitioning and aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.scale.sizing import is_small, lookup

# Counting rows per hash bucket rather than per key keeps the result small at any key cardinality.
HASH_BUCKETS = 16_384
# Groups below this size never justify a separate plan for skew.
MIN_HOT_ROWS = 100_000
# Spark reads a file up to this size in a single task, so each of its groups also fits in one.
ONE_TASK_BYTES = 4 * 1024 * 1024
FEW_TASKS = 16
# Sorting or hashing this many rows takes at most a few hundred megabytes per task.
ROWS_PER_TASK = 250_000
# Spark streams shuffle output to disk up to this many partitions, and buffers and spills beyond it.
# Partitions may therefore grow by up to this factor before the partition count is increased.
STREAMED_PARTITIONS, MAX_TASK_GROWTH = 200, 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def has_many_tasks(spark: SparkSession) -> bool:
    """Return whether writing one file per task would put too many files in an output directory."""
    return (
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        > FEW_TASKS
    )


def estimate_row_count(rows: DataFrame) -> int:
    """Return the row count for partition sizing. Tiny inputs skip the scan and return 0."""
    return 0 if is_small(rows, ONE_TASK_BYTES) else rows.count()


def is_large(n_rows: int) -> bool:
    """Return whether ``n_rows`` exceeds the target row count for a single task."""
    return n_rows > ROWS_PER_TASK


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a shuffle partition count that bounds the number of rows per task.

    AQE sizes partitions by compressed bytes. Submitted rows take over ten times as much space in a
    sort or hash table, so those partitions would exhaust executor memory and spill.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = cores * math.ceil(n_rows / (cores * ROWS_PER_TASK))
    min_partitions = math.ceil(n_rows / (MAX_TASK_GROWTH * ROWS_PER_TASK))
    return max(
        min(target_partitions, max(STREAMED_PARTITIONS, get_shuffle_partitions(spark))),
        min_partitions,
        1,
    )


def repartition_by_range(
    rows: DataFrame, n_rows: int, *order_by: Column | str
) -> DataFrame:
    """Range-partition about ``n_rows`` rows by ``order_by`` into partitions of bounded size.

    Each partition holds few values of the first column, and a frequent value can span several
    partitions. Sampling the range boundaries costs an extra scan. Small inputs are returned as is.
    """
    if not is_large(n_rows):
        return rows
    return rows.repartitionByRange(
        compute_num_partitions(rows.sparkSession, n_rows), *order_by
    )


def optimize_sort_keys(
    keys: Sequence[str], together: Sequence[str] = ()
) -> list[Column | str]:
    """Prefix ``keys`` with their hash, which preserves the grouping but makes sorting cheaper.

    Spark compares an 8-byte prefix of the first key before comparing full rows. With several
    string keys the prefixes usually tie; with a leading hash they almost never do. Rows that share
    the ``together`` columns stay adjacent, so they still compress well.
    """
    key_hash = xxhash64(lit(0), *keys)
    if not together:
        return [key_hash, *keys]
    cluster_prefix = shiftleft(xxhash64(*together), 32)
    return [cluster_prefix.bitwiseOR(shiftrightunsigned(key_hash, 32)), *keys]


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return a predicate that matches every row with a hot key, or None if there are no hot keys.

    A key is hot if it has more than half the average rows per task. The predicate depends only on
    the keys, so it never splits a group. This scans the key columns once, unless the input is
    tiny. For pre-aggregated input, ``weight_col`` holds the number of rows each row represents.
    """
    return profile_skew(rows, keys, weight_col)[1]


def profile_skew(
    rows: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> tuple[int, Column | None]:
    """Compute :func:`estimate_row_count` and :func:`build_hot_key_condition` in a single scan."""
    if weight_col is None and is_small(rows, ONE_TASK_BYTES):
        return 0, None
    bucket = pmod(xxhash64(lit(0), *keys), lit(HASH_BUCKETS))
    bucket_counts = dict(
        rows.groupBy(bucket.alias("bucket")).agg(F.sum(weight_col or lit(1))).collect()
    )
    n_tasks = min(get_shuffle_partitions(rows.sparkSession), HASH_BUCKETS // 4)
    n_rows = sum(bucket_counts.values())
    avg_rows_per_task = n_rows / n_tasks
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > max(MIN_HOT_ROWS, avg_rows_per_task / 2)
    ]
    return n_rows, (bucket.isin(hot_buckets) if hot_buckets else None)


def _repartition_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    if not is_large(n_rows):
        return rows.repartition(*keys)
    return rows.repartition(compute_num_partitions(rows.sparkSession, n_rows), *keys)


def colocate(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` once, so later aggregations that include them avoid a shuffle.

    If any key is hot, the input is returned unchanged. Each later aggregation then runs a partial
    aggregate before shuffling on its own finer-grained key.
    """
    n_rows, hot_condition = profile_skew(rows, keys)
    return _repartition_by_keys(rows, n_rows, *keys) if hot_condition is None else rows


def colocate_if_large(materialized_df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`colocate` to a materialized table if its splits may hold too many groups."""
    n_rows, hot_condition = profile_skew(materialized_df, keys)
    return (
        _repartition_by_keys(materialized_df, n_rows, *keys)
        if hot_condition is None and is_large(n_rows)
        else materialized_df
    )


def cluster_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by output partition to avoid writing many small files.

    Rebalancing splits a large partition across tasks. For a small input it would leave a single
    task to create every directory, so small inputs are repartitioned across the cores instead.
    """
    if is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *keys
        )
    return rows.hint("rebalance", *keys)


def cluster_bulk_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`cluster_for_write`, for an output about as large as its input.

    With few tasks, one file per task is cheaper than a shuffle, and a skewed output partition is
    still written in parallel.
    """
    if is_small(rows) or has_many_tasks(rows.sparkSession):
        return cluster_for_write(rows, *keys)
    return rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before
    the shuffle. See :func:`optimize_sort_keys` for ``together``.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    latest_record = F.max(struct(*order_by, *value_columns)).alias("_newest")
    latest_df = rows.groupBy(*optimize_sort_keys(keys, together)).agg(latest_record)
    return latest_df.select(
        *[name if name in keys else f"_newest.{name}" for name in rows.columns]
    )


def flag_duplicates(
    rows: DataFrame, flag: str, keys: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Add a boolean column ``flag`` marking rows with duplicate keys, treating nulls as equal.

    Non-skewed rows use a window after one shuffle on the first ``together`` column, which a later
    join on that column reuses. Rows with a hot value in that column skip the repartition and are
    joined to aggregated key counts instead.
    """
    n_rows, hot_condition = profile_skew(rows, together[:1])
    non_skewed_df = _repartition_by_keys(
        rows if hot_condition is None else rows.where(~hot_condition),
        n_rows,
        together[0],
    )
    key_window = Window.partitionBy(*optimize_sort_keys(keys, together))
    flagged_df = non_skewed_df.withColumn(flag, F.count("*").over(key_window) > 1)
    if hot_condition is None:
        return flagged_df
    duplicate_keys_df = (
        rows.where(hot_condition)
        .groupBy(*keys)
        .agg((F.count("*") > 1).alias(flag))
        .where(flag)
    )
    flagged_hot_df = join_null_safe(
        rows.where(hot_condition), lookup(duplicate_keys_df), keys, "left"
    )
    return flagged_df.unionByName(flagged_hot_df.fillna({flag: False}))
