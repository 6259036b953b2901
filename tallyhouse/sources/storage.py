"""Paths on any Spark-supported file system, and scratch storage for intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

# On local disk, Hadoop writes a hidden checksum next to each file and fails to read files that
# were edited manually or have a colon in their name. Other file systems ignore these options.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Schemes that Arrow can access without credentials from the Hadoop configuration.
DIRECT_SCHEMES = ("file:", "hdfs:")


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    @property
    def absolute(self) -> str:
        """The absolute path, without scheme or host."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .getPath()
            .rstrip("/")
        )

    @property
    def takes_any_letter(self) -> bool:
        """Whether non-ASCII names are supported. On local disk this requires a UTF-8 JVM locale."""
        is_local = self.file_system.getUri().getScheme() == "file"
        return (
            not is_local
            or self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    @property
    def opens_in_tasks(self) -> bool:
        """Whether Arrow can access the path. HDFS requires Hadoop's native client."""
        try:
            return self.uri.startswith(DIRECT_SCHEMES) and bool(
                FileSystem.from_uri(self.uri)
            )
        except (OSError, pa.ArrowException):
            return False

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            s.getPath().getName() for s in self.file_system.listStatus(self.hadoop_path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self.file_system.listStatus(self.hadoop_path, glob_filter)) > 0

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a folder under the shared checkpoint directory, to be deleted on application exit."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = Location(spark, root) / f"tallyhouse-{purpose}-{uuid.uuid4().hex}"
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    if (scratch_folders := _temp_locations.get()) is not None:
        scratch_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this context's scratch folders on exit, so streaming jobs do not accumulate them."""
    scratch_folders: list[Location] = []
    token = _temp_locations.set(scratch_folders)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for folder in scratch_folders:
            folder.file_system.delete(folder.hadoop_path, True)
            folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer recognizes as empty, unlike one built from a Python list."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(lit(None).cast(row_type).alias("row")).select("row.*")


def write_table(rows: DataFrame, target: Location, *by: str) -> DataFrame:
    """Write rows as Parquet to a new path and return a DataFrame backed by the written files.

    The output is partitioned by the ``by`` columns, which must not contain empty strings.
    """
    rows.write.options(**PLAIN_LOCAL_FILES).parquet(
        target.path, partitionBy=list(by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(target.literal)


def materialize(rows: DataFrame, *by: str) -> DataFrame:
    """Materialize rows to shared scratch storage, optionally partitioned by the ``by`` columns.

    This truncates lineage, avoiding recomputation on executor loss, and gives Spark a known size.
    """
    return write_table(
        rows, create_scratch_folder(rows.sparkSession, "table") / "rows", *by
    )


def pin_scan_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's current partitioning. Nothing is cached, so each action rereads the files.

    Otherwise Spark recomputes file splits for every query based on the executors available.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pinned_jdf = spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema())
    return DataFrame(pinned_jdf, spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave cores idle.

    Waits for all actions to finish before returning or raising.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
