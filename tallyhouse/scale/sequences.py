"""Rank, running sum, lag and lead over window partitions of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.scale.sizing import lookup, materialize_for_sizing
from tallyhouse.scale.skew import (
    build_hot_key_condition,
    join_null_safe,
    get_shuffle_partitions,
)
from tallyhouse.sources.storage import materialize

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 4


def _with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class WindowFunctions:
    """Standard window functions, for groups that each fit in a single task.

    Each method adds the column ``output_col``. All except :meth:`rank` require an ordering with no
    ties. :meth:`previous` and :meth:`next` also require ascending sort columns.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank: one plus the number of rows in its group that sort before it."""
        return df.withColumn(output_col, F.rank().over(self.window).cast("bigint"))

    def running_sum(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the cumulative sum of ``value``, including the current row."""
        return df.withColumn(
            output_col, F.sum(value).over(_with_cumulative_frame(self.window))
        )

    def previous(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for the first row of a group."""
        return df.withColumn(output_col, lag(value).over(self.window))

    def next(self, df: DataFrame, output_col: str, value: Column | str) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for the last row of a group."""
        return df.withColumn(output_col, lead(value).over(self.window))


class RangePartitionedWindowFunctions(WindowFunctions):
    """Equivalent window functions for groups too large for a single task.

    Rows are range-partitioned into slices and the window is evaluated within each slice. A summary
    with one row per group and slice supplies the offsets and boundary values from other slices.
    """

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        result_expr = col("_carried") + F.rank().over(self.window)
        return self._across_slices(
            df, output_col, count("*"), _sum_preceding_slices, result_expr
        )

    def running_sum(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        result_expr = col("_carried") + F.sum(value).over(
            _with_cumulative_frame(self.window)
        )
        return self._across_slices(
            df, output_col, F.sum(value), _sum_preceding_slices, result_expr
        )

    def previous(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        return self._neighbour(
            df, output_col, value, lag, max_by(value, struct(*self.order))
        )

    def next(self, df: DataFrame, output_col: str, value: Column | str) -> DataFrame:
        return self._neighbour(
            df, output_col, value, lead, min_by(value, struct(*self.order))
        )

    def _neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column | str,
        offset_fn: Callable,
        boundary_value: Column,
    ) -> DataFrame:
        is_boundary = isnull(offset_fn("_slice").over(self.window))
        result_expr = when(is_boundary, col("_carried")).otherwise(
            offset_fn(value).over(self.window)
        )
        return self._across_slices(
            df,
            output_col,
            boundary_value,
            lambda summary, slices: offset_fn(summary).over(slices),
            result_expr,
        )

    def _across_slices(
        self,
        df: DataFrame,
        output_col: str,
        summary: Column,
        carry_fn: Callable[[str, WindowSpec], Column],
        result_expr: Column,
    ) -> DataFrame:
        # Range boundaries are non-deterministic, so the slice IDs must be materialized.
        n_slices = get_shuffle_partitions(df.sparkSession) * SLICES_PER_TASK
        partitioned_df = df.repartitionByRange(n_slices, *self.keys, *self.order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(*slice_keys, carry_fn("_summary", slice_window).alias("_carried"))
        )
        joined_df = join_null_safe(sliced_df, lookup(carry_df), slice_keys, "inner")
        return joined_df.withColumn(output_col, result_expr).drop("_slice", "_carried")


def _sum_preceding_slices(summary: str, slices: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))
    )


def choose_window_functions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowFunctions:
    """Return range-partitioned window functions if ``df`` has hot keys, otherwise standard ones."""
    window_cls = (
        WindowFunctions
        if build_hot_key_condition(df, keys) is None
        else RangePartitionedWindowFunctions
    )
    return window_cls(keys, order_by)


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within their group, or globally if ``keys`` is empty."""
    df = materialize_for_sizing(df)
    return choose_window_functions(df, keys, order_by).rank(df, output_col)
