"""Streaming deduplication and name enrichment of submitted rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators.enrichment import NameEnricher
from tallyhouse.plans.merges import BY_EXPECTED_PERIOD, build_quarter_key_partition
from tallyhouse.scale.sizing import distinct_labels, hashed_lookup, lookup
from tallyhouse.scale.skew import (
    colocate,
    has_many_tasks,
    repartition_by_range,
    is_large,
    estimate_row_count,
)
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import runner

TABLE = "labelled_rows"
_LINE_KEYS = ["file_id", "line_no"]


def label_rows(
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each file line exactly once, enriched with names for its IDs.

    Redelivered lines are deduplicated however late they arrive: each micro-batch is anti-joined
    against the stored lines of the same files, reading only the relevant partitions.
    """
    enricher = NameEnricher(tables)
    partition = build_quarter_key_partition(warehouse, "expected_period", "file_id")

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        warehouse.compact(TABLE, partition, by=BY_EXPECTED_PERIOD)
        n_rows = estimate_row_count(batch_df)
        lines_df = batch_df if is_large(n_rows) else colocate(batch_df, "orgunit")
        if TABLE in warehouse:
            stored_keys = warehouse.read(
                TABLE, distinct_labels(batch_df, partition)
            ).select(*_LINE_KEYS)
            seen_keys = stored_keys.join(
                lookup(batch_df.select("file_id").distinct()), "file_id", "left_semi"
            )
            lines_df = lines_df.join(hashed_lookup(seen_keys), _LINE_KEYS, "left_anti")
        if is_large(n_rows):
            # A single shuffle co-locates both duplicate lines and lines of the same partition.
            repartitioned_df = repartition_by_range(
                enricher.label(lines_df), n_rows, "expected_period", *_LINE_KEYS
            )
            labelled_df = repartitioned_df.distinct()
            shuffle = False
        else:
            labelled_df = enricher.label(lines_df.distinct())
            shuffle = has_many_tasks(warehouse.spark)
        return [
            TableWrite(
                TABLE, labelled_df, "append", partition, shuffle, BY_EXPECTED_PERIOD
            )
        ]

    input_stream = stream.select(*_LINE_KEYS, "expected_period", *FLAT_COLUMNS)
    return runner.start(TABLE, input_stream, warehouse, build_writes, interval)


def read_labelled_rows(warehouse: Warehouse) -> DataFrame:
    """Return the labelled rows committed so far."""
    return warehouse.read(TABLE).drop("expected_period")
