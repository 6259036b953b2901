"""The folder layout of stored tables, using Hive-style names to enable partition pruning::

    data/write_id=cells_log-<random>/by_period=2024Q3/partition_key=2024Q3-7/part-*.parquet

The last two levels are optional. Data files contain every column regardless of their partition
path, so each file can be read on its own.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.text import full_match
from tallyhouse.scale.skew import cluster_for_write
from tallyhouse.sources.storage import PLAIN_LOCAL_FILES, Location, create_empty_df

DATA_DIR = "data"

_WRITE = "write_id"
_BY = "by_"
_KEY = "partition_key"
# The folder name Spark uses for null partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """A column to partition by, so that filters on it can prune partitions.

    Each value that matches the ``usual`` pattern gets its own partitions. Nulls and all other
    values share the default partition, so malformed input cannot create unbounded partitions.
    """

    column: str
    usual: str

    @property
    def reserved_names(self) -> tuple[str, ...]:
        """The internal partition column names, which table columns must not use."""
        return _WRITE, _BY + self.column, _KEY


def write_partitions(
    df: DataFrame,
    root: Location,
    table: str,
    partition_spec: PartitionSpec | None,
    partition_key: Column | None,
    shuffle: bool,
) -> dict[str, str]:
    """Write rows to new folders and return a mapping from partition key to folder.

    ``partition_key`` defaults to the value of the ``partition_spec`` column. If both are given,
    the key must uniquely determine that value.
    """
    partition_cols = {}
    if partition_spec is not None:
        text = col(partition_spec.column).cast("string")
        partition_cols[_BY + partition_spec.column] = when(
            full_match(text, partition_spec.usual), text
        )
    if partition_key is not None:
        partition_cols[_KEY] = partition_key
    if conflicting_cols := {_WRITE, *partition_cols} & set(df.columns):
        raise ValueError(
            f"A stored table cannot have the columns {sorted(conflicting_cols)}"
        )

    folders = [f"{DATA_DIR}/{_WRITE}={table}-{uuid.uuid4().hex}"]
    df = df.select("*", *[value.alias(name) for name, value in partition_cols.items()])
    df = cluster_for_write(df, *partition_cols) if shuffle and partition_cols else df
    writer = df.write.options(**PLAIN_LOCAL_FILES)
    writer.parquet((root / folders[0]).path, partitionBy=list(partition_cols) or None)
    if not partition_cols:
        return {"": folders[0]}

    for column in partition_cols:
        children = (
            (folder, name) for folder in folders for name in (root / folder).children()
        )
        folders = [
            f"{folder}/{name}"
            for folder, name in children
            if name.startswith(f"{column}=")
        ]
    folder_by_key = {unquote(folder.rpartition("=")[2]): folder for folder in folders}
    if len(folder_by_key) < len(folders):
        raise ValueError(
            f"A partition of {table} holds several values of {partition_spec.column}"
        )
    return folder_by_key


def scan(root: Location, folders: Iterable[str], schema: StructType) -> DataFrame:
    """Read the Parquet files in the given folders."""
    paths = [(root / folder).literal for folder in folders]
    return (
        root.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(root.spark, schema)
    )


def prunable_scan(
    root: Location, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the same rows as :func:`scan`, with pruning for filters on the partition column."""
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for folder in folders:
        partition = dict(
            name.split("=", 1) for name in folder.split("/") if "=" in name
        )
        is_prunable = any(
            name.startswith(_BY) and partition[name] != _HIVE_DEFAULT_PARTITION
            for name in partition
        )
        layouts[tuple(partition) if is_prunable else ()].append(folder)

    def scan_layout(partition_cols: tuple[str, ...]) -> DataFrame:
        if not partition_cols:
            return scan(root, layouts[partition_cols], schema)
        (pruning_col,) = (name for name in partition_cols if name.startswith(_BY))
        source_field = schema[pruning_col.removeprefix(_BY)]
        dtypes = dict.fromkeys(partition_cols, StringType()) | {
            pruning_col: source_field.dataType
        }
        read_schema = StructType([*schema, *map(StructField, dtypes, dtypes.values())])
        reader = root.spark.read.schema(read_schema).option(
            "basePath", (root / DATA_DIR).path
        )
        df = reader.parquet(
            *[(root / folder).literal for folder in layouts[partition_cols]]
        )
        return df.withColumn(source_field.name, col(pruning_col)).drop(*partition_cols)

    return reduce(DataFrame.union, map(scan_layout, list(layouts) or [()]))
