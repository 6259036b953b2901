"""Recursively list every file in a folder, including those that Spark's readers skip.

Spark treats names starting with ``_`` or a dot as internal metadata, and its scans omit zero-byte
files. Partner files can be either. These files are listed separately, and hidden files are read in
place through a Hadoop ViewFs mount that gives them a non-hidden alias.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    unhex,
    url_decode,
)

from tallyhouse.functions.text import base_name
from tallyhouse.scale.sizing import distinct_labels
from tallyhouse.scale.skew import newest
from tallyhouse.sources.folder_walk import find_files
from tallyhouse.sources.storage import PLAIN_LOCAL_FILES, Location, create_empty_df

_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[_.]")
_VIEWFS_PREFIX = "viewfs://hidden-"
_FILE_SCHEMA = "file string, modified_at timestamp, size bigint"
_IS_HIDDEN_OR_EMPTY = pc.match_substring_regex(
    pc.field("file"), _HIDDEN_PATH_PATTERN.pattern
) | (pc.field("size") == 0)


def decode_path(uri: Column | str) -> Column:
    """Percent-decode a path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def get_relative_path(folder: Location) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    absolute_path = decode_path(
        regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?", "")
    )
    return substr(absolute_path, lit(len(folder.absolute) + 2))


class Listing:
    """The files under a folder, each identified by its relative path, ``file``.

    ``only`` restricts the listing to the given files or subfolders, which avoids listing the rest.
    With ``complete=False``, hidden and empty files are excluded, which suits Spark output folders.
    Spark's file index for the other files is built once per format and options, then reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        only: Sequence[str] | None = None,
        complete: bool = True,
    ):
        self.spark = spark
        self.root = Location(spark, folder)
        if not self.root.exists():
            raise FileNotFoundError(f"There is no folder {self.root}")
        self._starts = [""] if only is None else list(only)
        self._passed_over = find_files(
            self.root, self._starts if complete else [], _IS_HIDDEN_OR_EMPTY
        )
        self._indexed: dict[tuple, DataFrame] = {}

    @cached_property
    def passed_over(self) -> DataFrame:
        """``file``, ``modified_at`` and ``size`` of the hidden and empty files that Spark skips."""
        if not self._passed_over:
            return create_empty_df(self.spark, _FILE_SCHEMA)
        return self.spark.createDataFrame(self._passed_over)

    @cached_property
    def files(self) -> DataFrame:
        """The manifest: ``file``, ``modified_at`` and ``size`` of all files. No file is opened."""
        return (
            self._shown("binaryFile")
            .select(self.passed_over.columns)
            .union(self.passed_over)
        )

    def newest(self, where: Column, **group_columns: Column) -> Column:
        """Return a filter for the most recently modified matching file, overall or per group.

        No file is opened. Ties go to the greatest path.
        """
        candidates = self.files.where(where).withColumns(group_columns)
        latest_files = newest(candidates, list(group_columns), ["modified_at", "file"])
        return col("file").isin(distinct_labels(latest_files, "file"))

    def scan(self, file_format: str, where: Column, **options: str) -> DataFrame:
        """Read the ``text`` of the files that match a filter on the columns of :attr:`files`.

        ``binaryFile`` returns one row per file; ``text`` one per line, with its ``split_start``.
        """
        df = self._shown(file_format, **options)
        hidden_files = self.passed_over.where(where & (col("size") > 0))
        if self._passed_over and (
            hidden_paths := distinct_labels(hidden_files, "file")
        ):
            df = df.union(self._through_view(file_format, hidden_paths, options))
        return df.where(where)

    def file_blamed_in(self, error: Exception) -> str | None:
        """Return the listed file named in a ``FAILED_READ_FILE`` error, or ``None``."""
        if not (match := re.search(r"FAILED_READ_FILE.*? file (\S+)\.\s", str(error))):
            return None
        path = unquote(urlsplit(match[1]).path)
        root_prefix = f"{self.root.absolute}/"
        if match[1].startswith(_VIEWFS_PREFIX):
            return bytes.fromhex(path.removeprefix("/")).decode()
        return path.removeprefix(root_prefix) if path.startswith(root_prefix) else None

    def _shown(self, file_format: str, **options: str) -> DataFrame:
        if (cache_key := (file_format, *options.items())) not in self._indexed:
            visible_names = [
                name for name in self._starts if not _HIDDEN_PATH_PATTERN.search(name)
            ]
            paths = [(self.root / name).literal for name in visible_names]
            self._indexed[cache_key] = self._load(
                file_format, paths, get_relative_path(self.root), options
            )
        return self._indexed[cache_key]

    def _through_view(
        self, file_format: str, hidden_paths: list[str], options: dict
    ) -> DataFrame:
        view_uri = (
            _VIEWFS_PREFIX
            + hashlib.sha1(repr((self.root.path, hidden_paths)).encode()).hexdigest()
        )
        links = {path.encode().hex(): (self.root / path).uri for path in hidden_paths}
        mount_table = f"fs.viewfs.mounttable.{urlsplit(view_uri).netloc}"
        mounts = {
            f"{mount_table}.link./{alias}": target for alias, target in links.items()
        }
        options = options | mounts | {"fs.viewfs.enable.inner.cache": "false"}
        relative_path = unhex(base_name("_metadata.file_path")).cast("string")
        return self._load(
            file_format,
            [f"{view_uri}/{alias}" for alias in links],
            relative_path,
            options,
        )

    def _load(
        self, file_format: str, paths: list[str], relative_path: Column, options: dict
    ) -> DataFrame:
        if not paths:
            return create_empty_df(
                self.spark, f"{_FILE_SCHEMA}, split_start bigint, text string"
            )
        reader = self.spark.read.format(file_format).options(
            **options, **PLAIN_LOCAL_FILES
        )
        return reader.load(paths, recursiveFileLookup=True, lineSep="\n").select(
            relative_path.alias("file"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value" if file_format == "text" else "content")
            .cast("string")
            .alias("text"),
        )
