"""Merge batches of submissions and corrections into warehouse tables.

A merge keeps the latest rows by their arrival columns, so it is idempotent and independent of batch
order. Each merge is one atomic warehouse commit: an interruption leaves the previous state intact.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    equal_null,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.text import ColumnOrName, as_column, full_match
from tallyhouse.layout import ARRIVAL_ORDER, CELL_IDS, DELIVERY_ORDER, REPORT_IDS
from tallyhouse.operators import cells, revisions
from tallyhouse.scale.sizing import (
    distinct_labels,
    hashed_lookup,
    is_broadcast,
    is_small,
    lookup,
    materialize_for_sizing,
)
from tallyhouse.scale.skew import (
    ONE_TASK_BYTES,
    profile_skew,
    has_many_tasks,
    repartition_by_range,
    is_large,
    join_null_safe,
    optimize_sort_keys,
)
from tallyhouse.sources.storage import run_concurrently
from tallyhouse.sources.table_folders import PartitionSpec
from tallyhouse.sources.warehouse import (
    MAX_FOLDERS_PER_PARTITION,
    Warehouse,
    TableWrite,
)

UNUSABLE_ROWS_TABLE = "unusable_rows"
# Quarters from 2000 to 2079 get dedicated partitions.
PARTITIONED_QUARTERS = "20[0-7][0-9]Q[1-4]"
BY_PERIOD = PartitionSpec("period", PARTITIONED_QUARTERS)
BY_EXPECTED_PERIOD = PartitionSpec("expected_period", PARTITIONED_QUARTERS)
# A partition is compacted once more than this fraction of its rows is superseded.
MAX_DISPLACED_SHARE = 0.25
# The columns that determine a stored row's partition. They have low cardinality within a file.
_FILED_BY = ("period", "attributeoptioncombo")


def build_quarter_key_partition(
    warehouse: Warehouse, period: ColumnOrName, key: str
) -> Column:
    """Build a partition expression from the quarter and a hash bucket of ``key``.

    A file covers one quarter and few mechanisms, so it touches few partitions. Malformed periods
    and out-of-range years are grouped under ``other``, which bounds the partition count.
    """
    quarter = when(
        full_match(period, PARTITIONED_QUARTERS), as_column(period)
    ).otherwise("other")
    return concat_ws("-", quarter, pmod(xxhash64(key), lit(warehouse.buckets)))


def quarantine(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    dedup_keys: Sequence[str],
    partition: Column,
    by: PartitionSpec | None = None,
) -> TableWrite:
    """Deduplicate rows and stage an append of those not already in the table.

    Only the partitions of the incoming rows are scanned for existing copies.
    """
    new_rows = rows.distinct()
    if table in warehouse:
        new_rows = (
            new_rows
            if is_small(new_rows, ONE_TASK_BYTES)
            else materialize_for_sizing(new_rows)
        )
        stored_rows = warehouse.read(table, distinct_labels(new_rows, partition))
        new_rows = join_null_safe(
            new_rows, stored_rows.select(*dedup_keys), dedup_keys, "left_anti"
        )
    shuffle = has_many_tasks(warehouse.spark)
    return warehouse.stage(
        TableWrite(table, new_rows, "append", partition, shuffle, by)
    )


def profile_site_reports(rows: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return a batch's site reports, approximate row count and org unit skew flag in one scan."""
    reports = materialize_for_sizing(rows.groupBy(*REPORT_IDS).count())
    if is_small(rows, ONE_TASK_BYTES):
        return reports, 0, False
    n_rows, is_hot_key = profile_skew(reports, ["orgunit"], "count")
    return reports, n_rows, is_hot_key is not None


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of submitted rows, in which newer rows supersede older ones.

    Rewriting a quarter for every correction would cause heavy write amplification. A merge instead
    appends only the newer rows, each with the ``identity`` of what it supersedes in its
    ``replaces`` struct. Reads filter out superseded rows, and compaction deletes them.
    """

    warehouse: Warehouse
    name: str
    identity: tuple[str, ...]

    @property
    def log(self) -> str:
        """The name of the underlying warehouse table, which includes superseded rows."""
        return f"{self.name}_log"

    @cached_property
    def partition(self) -> Column:
        return build_quarter_key_partition(
            self.warehouse, "period", "attributeoptioncombo"
        )

    def read(self) -> DataFrame:
        """Return the current rows, excluding superseded ones."""
        return self._in_force(self.warehouse.read(self.log)).drop("replaces")

    def view(self) -> DataFrame:
        """Return the current rows lazily, so that a filter on ``period`` prunes the other
        quarters' partitions. For a full table scan :meth:`read` is faster."""
        return self._in_force(self.warehouse.read(self.log), lambda df: df).drop(
            "replaces"
        )

    def with_stored(self, incoming: DataFrame, reports: DataFrame) -> DataFrame:
        """Union incoming rows with the existing rows of their site ``reports``, flagged ``stored``.

        If ``reports`` is too large to broadcast, all stored rows for its mechanisms and periods are
        included, since an exact match would require shuffling whole partitions.
        """
        flagged = incoming.withColumn("stored", lit(False))
        if self.log not in self.warehouse:
            return flagged
        stored_rows = self.warehouse.read(
            self.log, distinct_labels(reports, self.partition)
        )
        join_keys = REPORT_IDS
        key_lookup = lookup(reports)
        if not is_broadcast(key_lookup):
            join_keys = _FILED_BY
            key_lookup = lookup(reports.select(*_FILED_BY).distinct())
        matched_rows = stored_rows.join(key_lookup, list(join_keys), "left_semi")
        return flagged.union(matched_rows.select(*incoming.columns, lit(True)))

    def append(self, upserts: DataFrame, clustered: bool = False) -> TableWrite:
        """Build an append. Rows already ``clustered`` by period and mechanism skip the shuffle."""
        shuffle = has_many_tasks(self.warehouse.spark) and not clustered
        return TableWrite(
            self.log, upserts, "append", self.partition, shuffle, BY_PERIOD
        )

    def compact(
        self,
        updated_partitions: Collection[str] = (),
        max_folders: int = MAX_FOLDERS_PER_PARTITION,
    ) -> None:
        """Rewrite partitions fragmented by many merges, and any ``updated_partitions`` with a high
        fraction of superseded rows, dropping the superseded rows."""

        def drop_superseded(rows: DataFrame) -> DataFrame:
            null_struct = lit(None).cast(rows.schema["replaces"].dataType)
            return self._in_force(rows).withColumn("replaces", null_struct)

        stale_partitions = self._worn(updated_partitions)
        self.warehouse.compact(
            self.log,
            self.partition,
            drop_superseded,
            max_folders,
            stale_partitions,
            BY_PERIOD,
        )

    def _worn(self, partitions: Collection[str]) -> list[str]:
        folder_counts = self.warehouse.folder_counts(self.log)
        if not (
            candidates := [key for key in partitions if folder_counts.get(key, 0) > 1]
        ):
            return []
        is_replacement = isnotnull("replaces.file_id").cast("int")
        shares = (
            self.warehouse.read(self.log, candidates)
            .groupBy(self.partition.alias("key"))
            .agg(avg(is_replacement).alias("share"))
        )
        return [
            row.key
            for row in shares.where(col("share") > MAX_DISPLACED_SHARE).collect()
        ]

    def _in_force(
        self,
        rows: DataFrame,
        prepare_lookup: Callable[[DataFrame], DataFrame] = hashed_lookup,
    ) -> DataFrame:
        # Rows supersede only within a period. Joining on it pushes period filters to both sides.
        key_fields = [f"replaces.{name}" for name in self.identity if name != "period"]
        superseded = rows.select("period", *key_fields).dropna().distinct()
        return rows.join(
            prepare_lookup(superseded), superseded.columns, "left_anti"
        ).select(*rows.columns)


def get_cell_table(warehouse: Warehouse, name: str = "cells") -> UpsertTable:
    """Return the table that holds the latest value of each cell."""
    return UpsertTable(warehouse, name, ("file_id", "line_no"))


def get_site_report_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table that holds the rows of each site report's latest delivery."""
    return UpsertTable(warehouse, "site_reports", (*REPORT_IDS, *DELIVERY_ORDER))


def build_cell_upsert(table: UpsertTable, valid_rows: DataFrame) -> TableWrite:
    """Build an append of inserted and updated cells. ``replaces`` also holds the old value."""
    reports, n_rows, is_skewed = profile_site_reports(valid_rows)
    rows = table.with_stored(valid_rows, reports)
    if clustered := is_large(n_rows) and not is_skewed:
        # A single shuffle colocates both the versions of a cell and the cells of a partition.
        rows = repartition_by_range(
            rows, n_rows + rows.where("stored").count(), *_FILED_BY, "orgunit"
        )
    elif not is_skewed:
        rows = rows.repartition("orgunit")
    upserts = _find_newer_versions(rows, CELL_IDS, (*ARRIVAL_ORDER, "value")).select(
        *CELL_IDS, "new.value", *[f"new.{name}" for name in ARRIVAL_ORDER], "replaces"
    )
    return table.append(upserts, clustered)


def upsert_cells(warehouse: Warehouse, batch: DataFrame) -> None:
    """Insert a batch's new cells and update those for which it has a newer value.

    Invalid rows change no cell. They are quarantined in a separate table, once per source line.
    """
    table = get_cell_table(warehouse)
    invalid_rows = batch.where(~cells.is_valid_row())
    partitioning = (
        build_quarter_key_partition(warehouse, "expected_period", "file_id"),
        BY_EXPECTED_PERIOD,
    )
    upsert_write, quarantine_write = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            build_cell_upsert(table, cells.select_valid_rows(batch))
        ),
        lambda: quarantine(
            warehouse, UNUSABLE_ROWS_TABLE, invalid_rows, table.identity, *partitioning
        ),
    )
    warehouse.commit(upsert_write, quarantine_write)
    table.compact(upsert_write.staged_folders)


def replace_site_reports(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert site reports, replacing older deliveries. The batch must contain complete files."""
    table = get_site_report_table(warehouse)
    rows = revisions.filter_site_report_rows(batch)
    reports, n_rows, is_skewed = profile_site_reports(rows)
    deliveries = table.with_stored(rows.select(*table.identity), reports)
    # A delivery has many rows, and deduplicating by hash aggregation is far cheaper than sorting.
    deliveries = deliveries.groupBy(*table.identity).agg(
        bool_or("stored").alias("stored")
    )
    newer_deliveries = _find_newer_versions(
        deliveries, REPORT_IDS, (*DELIVERY_ORDER, *REPORT_IDS)
    )
    delivery_lookup = hashed_lookup(newer_deliveries.select("new.*", "replaces"))
    partitioned = rows if is_skewed or is_large(n_rows) else rows.repartition("orgunit")
    upserts = partitioned.join(delivery_lookup, list(table.identity)).select(
        *rows.columns, "replaces"
    )
    upserts = repartition_by_range(upserts, n_rows, *_FILED_BY, "file_id", "line_no")
    upsert_write = warehouse.stage(
        table.append(upserts.distinct(), clustered=is_large(n_rows))
    )
    warehouse.commit(upsert_write)
    table.compact(upsert_write.staged_folders)


def _find_newer_versions(
    rows: DataFrame, keys: tuple[str, ...], version_cols: tuple[str, ...]
) -> DataFrame:
    """Return keys whose latest version (``new``) is not stored, with the one it ``replaces``."""
    version = struct(*version_cols)
    return (
        rows.groupBy(*optimize_sort_keys(keys, REPORT_IDS))
        .agg(
            F.max(version).alias("new"),
            F.max(when(col("stored"), version)).alias("replaces"),
        )
        .where(~equal_null("new", "replaces"))
    )
