"""Batched recursive file listing for any Hadoop file system.

One JVM call per file takes minutes for a million files. Instead, one call lists hundreds of folders
and another fetches a property of all their entries, so the number of calls scales with tree depth
rather than file count. Levels with very many folders are listed on the executors, and the driver
collects only the subfolders and the matching files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.storage import Location

FOLDERS_PER_CALL = 256
# Object stores have high latency but handle many concurrent requests.
PARALLEL_CALLS = 16
# Levels with more folders than this justify the overhead of a Spark job.
MAX_FOLDERS_ON_DRIVER = 1_024

# No file system allows this character in a name.
_SEPARATOR = "\0"
# Hadoop omits its checksum sidecar files when listing the local file system.
_IS_CHECKSUM = pc.match_substring_regex(pc.field("file"), r"(\A|/)\.([^/]*\.)?crc\z")
_ENTRY = pa.schema(
    {
        "file": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def find_files(
    root: Location, start_paths: Sequence[str], wanted: pc.Expression
) -> pa.Table:
    """Return ``file``, ``modified_at`` and ``size`` for files matching a filter on those columns.

    ``start_paths`` are files or folders relative to ``root``, as is ``file``. Non-matching files
    are discarded as soon as they are listed.
    """
    is_folder = pc.field("is_folder")

    def list_matching_entries(paths: Sequence[str]) -> pa.Table:
        return _list_entries(root, paths).filter(is_folder | wanted)

    file_tables = [_list_entries(root, [])]
    level_paths = start_paths
    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        while level_paths:
            exceeds_driver_limit = (
                level_paths is not start_paths
                and len(level_paths) > MAX_FOLDERS_ON_DRIVER
            )
            if exceeds_driver_limit and root.opens_in_tasks:
                entries = _list_entries_on_executors(
                    root, level_paths, is_folder | wanted
                )
            else:
                entries = pa.concat_tables(
                    pool.map(
                        list_matching_entries, batched(level_paths, FOLDERS_PER_CALL)
                    )
                )
            file_tables.append(entries.filter(~is_folder))
            level_paths = entries.filter(is_folder)["file"].to_pylist()
    return pa.concat_tables(file_tables).drop_columns("is_folder").combine_chunks()


def _list_entries_on_executors(
    root: Location, folders: Sequence[str], wanted: pc.Expression
) -> pa.Table:
    """List entries like :func:`_list_entries`, but list and filter them on the executors."""
    uri, spark, schema = root.uri, root.spark, _ENTRY
    entry_filter = wanted & ~_IS_CHECKSUM if uri.startswith("file:") else wanted

    def list_matching_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        entries = (
            {
                "file": f"{folder}/{entry.base_name}",
                # Truncate to milliseconds to match Hadoop's precision.
                "modified_at": (entry.mtime_ns or 0) // 1_000_000 * 1_000,
                "size": entry.size or 0,
                "is_folder": entry.type == FileType.Directory,
            }
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in file_system.get_file_info(
                FileSelector(f"{base_path}/{folder}")
            )
        )
        for chunk in batched(entries, 10_000):
            yield from pa.Table.from_pylist(list(chunk), schema).filter(
                entry_filter
            ).to_batches()

    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    repartitioned_df = folders_df.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    )
    return (
        repartitioned_df.mapInArrow(list_matching_entries, from_arrow_schema(schema))
        .toArrow()
        .cast(schema)
    )


def _list_entries(root: Location, paths: Sequence[str]) -> pa.Table:
    """List the direct children of the given folders. A file path returns its own entry."""
    getters = ("path", "modificationTime", "len", "directory")
    property_values = (
        _properties(root, paths, getters) if paths else [[] for _ in getters]
    )
    uris, mtimes, sizes, is_folder = (
        pa.array(column, pa.string()) for column in property_values
    )
    absolute_paths = pc.replace_substring_regex(uris, r"^[^/]*:(//[^/]*)?", "")
    return pa.table(
        {
            "file": pc.utf8_slice_codeunits(absolute_paths, len(root.absolute) + 1),
            "modified_at": mtimes.cast(pa.int64()).cast(pa.timestamp("ms", "UTC")),
            "size": sizes.cast(pa.int64()),
            "is_folder": is_folder.cast(pa.bool_()),
        }
    ).cast(_ENTRY)


def _properties(
    root: Location, paths: Sequence[str], getters: Sequence[str]
) -> list[list[str]]:
    """Fetch Hadoop ``FileStatus`` properties for all entries, as one string list per property."""
    gateway = root.spark.sparkContext._gateway

    def get_java_class(name: str):
        return getattr(gateway.jvm, name)

    string_utils = get_java_class("org.apache.hadoop.util.StringUtils")
    joined_paths = _SEPARATOR.join((root / path).path for path in paths)
    path_array = (
        get_java_class("java.util.regex.Pattern")
        .compile(_SEPARATOR)
        .split(joined_paths)
    )
    status_array = root.file_system.listStatus(string_utils.stringToPath(path_array))
    if not (n_entries := len(status_array)):
        return [[] for _ in getters]
    # Py4J can only pass an array whose type exactly matches the parameter type.
    object_array = gateway.new_array(get_java_class("java.lang.Object"), n_entries)
    get_java_class("java.lang.System").arraycopy(
        status_array, 0, object_array, 0, n_entries
    )
    statuses = get_java_class("java.util.Arrays").asList(object_array)
    consumer_class = get_java_class("java.lang.Class").forName(
        "java.util.function.Consumer"
    )

    def collect_property(getter: str) -> list[str]:
        # EventHandler implements status -> values.add(status.getter) without custom Java code.
        values = get_java_class("java.util.ArrayList")()
        statuses.forEach(
            get_java_class("java.beans.EventHandler").create(
                consumer_class, values, "add", getter
            )
        )
        return string_utils.join(_SEPARATOR, values).split(_SEPARATOR)

    return [collect_property(getter) for getter in getters]
