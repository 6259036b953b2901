"""Skew-aware joins and counts for tables where a few hot keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.scale.sequences import RangePartitionedWindowFunctions
from tallyhouse.scale.skew import build_hot_key_condition, get_shuffle_partitions
from tallyhouse.sources.storage import materialize

# Keys with fewer rows than this never justify a separate join.
MIN_HOT_ROWS = 1_000


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Map each key exceeding half an average shuffle partition to how many splits of that size it
    needs. ``rows`` should be materialized. The key count is below twice the partition count.
    """
    return _collect_hot_keys(rows.groupBy(key).count(), key, rows.count())


def hot_among(sizes: DataFrame, key: str) -> dict:
    """Like :func:`find_hot_keys`, but takes a materialized table with a ``count`` per key."""
    return _collect_hot_keys(sizes, key, sizes.agg(F.sum("count")).first()[0] or 0)


def _collect_hot_keys(sizes: DataFrame, key: str, total_rows: int) -> dict:
    if total_rows <= MIN_HOT_ROWS:
        return {}
    threshold = max(
        MIN_HOT_ROWS, total_rows // (2 * get_shuffle_partitions(sizes.sparkSession))
    )
    num_splits = ceil(col("count") / threshold)
    return dict(sizes.where(num_splits > 1).select(key, num_splits).collect())


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: Collection | None = None,
) -> DataFrame:
    """Join a materialized table to a lookup table with one row per key. Keys must not be null.

    The few lookup rows for hot keys are broadcast, so the skewed rows are not shuffled. Pass
    ``hot`` if the hot keys are already known.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, key, how)
    is_hot = col(key).isin(*hot)
    hot_joined_df = rows.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), key, how
    )
    return rows.where(~is_hot).join(lookup_df, key, how).unionByName(hot_joined_df)


def salted_join(
    rows: DataFrame, right_df: DataFrame, key: str, by: str, hot: dict
) -> DataFrame:
    """Inner join with salted hot keys. ``right_df`` may have any number of rows per key.

    Hot-key rows are salted by a hash of column ``by``, and their matches are replicated per salt.
    """
    if not hot:
        return rows.join(right_df, key)
    salt_counts = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
    num_salts = (
        when(col(key).isin(*hot), salt_counts[col(key)]).otherwise(1).cast("long")
    )
    salted_df = rows.withColumn("salt", pmod(xxhash64(by), num_salts))
    replicated_df = right_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def with_group_size(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``count`` column with the row count per key. Uses one shuffle, which hot keys bypass."""
    group_size = count("*").over(Window.partitionBy(key))
    if (is_hot := build_hot_key_condition(rows, [key])) is None:
        return rows.withColumn("count", group_size)
    hot_counts_df = materialize(rows.where(is_hot).groupBy(key).count())
    hot_joined_df = skew_aware_join(
        rows.where(is_hot), hot_counts_df, key, hot=hot_among(hot_counts_df, key)
    )
    return (
        rows.where(~is_hot).withColumn("count", group_size).unionByName(hot_joined_df)
    )


def with_group_row_number(
    rows: DataFrame, name: str, partition_by: Column, order_by: Column
) -> DataFrame:
    """Add a zero-based row number, unique within each group. Large groups span multiple tasks."""
    keyed_df = rows.select(
        struct("*").alias("row"), partition_by.alias("group"), order_by.alias("order")
    )
    materialized_df = materialize(
        keyed_df.withColumn("serial", monotonically_increasing_id())
    )
    ranked_df = RangePartitionedWindowFunctions(["group"], ["order", "serial"]).rank(
        materialized_df, "rank"
    )
    return ranked_df.select("row.*", (col("rank") - 1).alias(name))
