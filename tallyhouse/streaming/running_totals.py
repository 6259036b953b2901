"""Streaming totals per mechanism and data element, with corrections superseding earlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import TOTAL_TYPE, cast_to_total_type, total
from tallyhouse.operators.cells import select_valid_rows
from tallyhouse.plans.merges import BY_PERIOD, get_cell_table, build_cell_upsert
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import runner

TOTALS_TABLE = "running_totals"
# The cells included in the totals. Only this job may upsert into this table.
COUNTED_CELLS_TABLE = "counted_cells"

_GROUP_KEYS = ("period", "attributeoptioncombo", "dataelement")
_TOTALS_SCHEMA = f"""
    period string, attributeoptioncombo string, dataelement string, n_cells bigint,
    total {TOTAL_TYPE}, last_received timestamp"""


def keep_totals(
    stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally maintains totals over the latest value of each cell.

    Each micro-batch is upserted into the cell table, and only the resulting deltas are added to the
    totals of the affected periods. Cells are never re-aggregated, and other periods are untouched.
    """
    cell_table = get_cell_table(warehouse, COUNTED_CELLS_TABLE)
    affected_partitions = []

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        cell_table.compact(affected_partitions)
        upsert = warehouse.stage(build_cell_upsert(cell_table, batch_df))
        affected_partitions[:] = upsert.staged_folders
        deltas_df = upsert.rows.select(
            *_GROUP_KEYS,
            isnull("replaces.value").cast("bigint").alias("n_cells"),
            cast_to_total_type(col("value") - zeroifnull("replaces.value")).alias(
                "total"
            ),
            col("received_at").alias("last_received"),
        )
        totals_df = (
            warehouse.read_or_empty(TOTALS_TABLE, _TOTALS_SCHEMA, affected_partitions)
            .unionByName(deltas_df)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum("n_cells").alias("n_cells"),
                total("total").alias("total"),
                F.max("last_received").alias("last_received"),
            )
        )
        totals_write = TableWrite(
            TOTALS_TABLE,
            totals_df,
            "replace_partitions",
            cell_table.partition,
            by=BY_PERIOD,
        )
        return [upsert, totals_write]

    return runner.start(
        TOTALS_TABLE, select_valid_rows(stream), warehouse, build_writes, interval
    )


def read_running_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals as of the last committed micro-batch."""
    return warehouse.read_or_empty(TOTALS_TABLE, _TOTALS_SCHEMA)
