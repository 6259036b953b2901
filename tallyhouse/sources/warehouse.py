"""A directory of named Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so a failure in between loses
both. Here every write goes to a new folder, and a JSON manifest then lists the folders that make up
each table. Readers see the latest complete commit. Assumes a single writer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.scale.skew import get_shuffle_partitions
from tallyhouse.sources.storage import Location, create_empty_df, run_concurrently
from tallyhouse.sources.table_folders import (
    DATA_DIR,
    PartitionSpec,
    prunable_scan,
    scan,
    write_partitions,
)

WRITE_MODES = ("create", "overwrite", "append", "replace_partitions")
SHUFFLE_TASKS_PER_BUCKET = 64
MAX_DEFAULT_BUCKETS = 256
MAX_FOLDERS_PER_PARTITION = 32


class TableExistsError(Exception):
    """Raised when a write in ``create`` mode targets an existing table."""


@dataclass(frozen=True)
class TableWrite:
    """A pending write to a single table.

    ``create`` fails if the table exists and ``overwrite`` replaces it. ``append`` adds rows,
    matching columns by name. ``replace_partitions`` overwrites only the partitions present in
    ``rows``, as given by the ``partition`` expression, which must yield a non-empty string. Rows
    are first shuffled by partition to limit the file count; ``shuffle=False`` skips this when there
    are only a few. Setting ``by`` enables partition pruning for filters on that column.
    """

    table: str
    rows: DataFrame
    mode: str = "create"
    partition: Column | None = None
    shuffle: bool = True
    by: PartitionSpec | None = None
    staged_folders: dict[str, str] | None = None

    def __post_init__(self) -> None:
        if self.mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {self.mode!r}"
            )
        if not re.fullmatch(r"[A-Za-z]\w*", self.table):
            raise ValueError(f"{self.table!r} is not a table name")


class Warehouse:
    """A collection of tables stored under one root folder.

    ``buckets`` is the number of buckets that jobs use per quarter of a large table. It is fixed by
    the first commit, and its default is derived from the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, folder: object, buckets: int | None = None):
        self.spark = spark
        self.root = Location(spark, folder)
        commits = [
            name
            for name in (self.root / "commits").children()
            if name.endswith(".json")
        ]
        self._version = int(commits[-1].removesuffix(".json")) - 1 if commits else 0
        buckets = buckets or _get_default_bucket_count(spark)
        self._cached = {"tables": {}, "properties": {}, "buckets": buckets}
        self.buckets: int = self._state()["buckets"]

    def __contains__(self, table: str) -> bool:
        return table in self._state()["tables"]

    def table_names(self) -> list[str]:
        return sorted(self._state()["tables"])

    def properties(self) -> dict:
        """Return the key-value metadata that jobs committed with their tables."""
        return dict(self._state()["properties"])

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table as of the latest commit, optionally limited to the given partitions."""
        if table not in self:
            raise KeyError(f"There is no table {table} in {self.root}")
        entry = self._cached["tables"][table]
        folders = [
            folder
            for key, partition_folders in entry["partitions"].items()
            if partitions is None or key in partitions
            for folder in partition_folders
        ]
        scan_fn = prunable_scan if partitions is None else scan
        return scan_fn(self.root, folders, StructType.fromJson(entry["schema"]))

    def read_or_empty(
        self, table: str, schema: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read(table, partitions)
            if table in self
            else create_empty_df(self.spark, schema)
        )

    def write(self, table: str, df: DataFrame, mode: str = "create") -> None:
        self.commit(TableWrite(table, df, mode))

    def stage(self, write: TableWrite) -> TableWrite:
        """Write the data without committing, so other writes in the commit can reuse ``rows``."""
        folders = self._store(write)
        staged_df = scan(self.root, folders.values(), write.rows.schema)
        return replace(write, rows=staged_df, staged_folders=folders)

    def commit(
        self, *writes: TableWrite, drop: Collection[str] = (), **properties: object
    ) -> None:
        """Atomically drop the tables in ``drop`` and then apply ``writes``, one per table."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("A commit takes one write per table")
        state = self._state()
        version = self._version + 1
        tables = {
            name: entry for name, entry in state["tables"].items() if name not in drop
        }
        schemas = [
            _resolve_write_schema(write, tables.get(write.table)) for write in writes
        ]
        new_folders = run_concurrently(
            self.spark, *[partial(self._store, write) for write in writes]
        )

        for write, schema, folders in zip(writes, schemas, new_folders):
            keep_existing = write.mode != "overwrite" and write.table in tables
            partitions = (
                dict(tables[write.table]["partitions"]) if keep_existing else {}
            )
            for key, folder in folders.items():
                existing_folders = (
                    partitions.get(key, []) if write.mode == "append" else []
                )
                partitions[key] = [*existing_folders, folder]
            tables[write.table] = {
                "schema": schema.jsonValue(),
                "partitions": partitions,
            }

        properties = state["properties"] | properties
        manifest = json.dumps(
            {"tables": tables, "properties": properties, "buckets": self.buckets}
        )
        self._commit_file(version).create_text(manifest)

    def folder_counts(self, table: str) -> dict[str, int]:
        """Return the number of data folders (one per write) in each partition."""
        partitions = self._state()["tables"].get(table, {}).get("partitions", {})
        return {key: len(folders) for key, folders in partitions.items()}

    def compact(
        self,
        table: str,
        partition: Column,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        max_folders: int = MAX_FOLDERS_PER_PARTITION,
        extra_partitions: Collection[str] = (),
        by: PartitionSpec | None = None,
    ) -> None:
        """Compact partitions with more than ``max_folders`` folders, plus ``extra_partitions``.

        ``transform`` can filter or aggregate the rows before they are rewritten.
        """
        counts = self.folder_counts(table)
        to_compact = [
            key
            for key, count in counts.items()
            if count > max_folders or key in extra_partitions
        ]
        if to_compact:
            df = self.read(table, to_compact)
            df = transform(df) if transform else df
            self.commit(TableWrite(table, df, "replace_partitions", partition, by=by))

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for cleanup while no job is running."""
        referenced = {
            "/".join(folder.split("/")[:2])
            for entry in self._state()["tables"].values()
            for partition_folders in entry["partitions"].values()
            for folder in partition_folders
        }
        all_folders = [
            f"{DATA_DIR}/{name}" for name in (self.root / DATA_DIR).children()
        ]
        return [
            str(self.root / folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _commit_file(self, version: int) -> Location:
        return self.root / "commits" / f"{version:010d}.json"

    def _state(self) -> dict:
        while (next_commit := self._commit_file(self._version + 1)).exists():
            self._cached = json.loads(next_commit.read_text())
            self._version += 1
        return self._cached

    def _store(self, write: TableWrite) -> dict[str, str]:
        """Write the rows unless already staged, and return the folder for each partition."""
        if write.staged_folders is not None:
            return write.staged_folders
        layout = write.by, write.partition, write.shuffle
        return write_partitions(write.rows, self.root, write.table, *layout)


def _get_default_bucket_count(spark: SparkSession) -> int:
    return min(
        max(get_shuffle_partitions(spark) // SHUFFLE_TASKS_PER_BUCKET, 1),
        MAX_DEFAULT_BUCKETS,
    )


def _resolve_write_schema(write: TableWrite, entry: dict | None) -> StructType:
    """Return the table schema after the write. Raises on a table name or column type conflict."""
    if entry is None or write.mode == "overwrite":
        return write.rows.schema
    if write.mode == "create":
        raise TableExistsError(f"The table {write.table} exists already")
    fields = {
        field.name.lower(): field for field in StructType.fromJson(entry["schema"])
    }
    for field in write.rows.schema:
        stored_type = fields.setdefault(
            field.name.lower(), field
        ).dataType.simpleString()
        if stored_type != field.dataType.simpleString():
            raise TypeError(f"{write.table}.{field.name} is stored as {stored_type}")
    return StructType(list(fields.values()))
