"""The output folder for a run, including per-mechanism CSV outputs and completion markers.

Spark writes each output as a folder of part files, so large outputs are written in parallel::

    <output folder>/<run stamp>/
        import/name=<im> - <run stamp> - import.csv/part-*.csv
        _finished/import

Outputs are write-once. Partial output from an interrupted run is moved to ``_unfinished`` before
the write is retried; nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions import csv
from tallyhouse.scale.sizing import distinct_labels, lookup
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing, decode_path
from tallyhouse.sources.storage import PLAIN_LOCAL_FILES, Location, write_table

logger = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **PLAIN_LOCAL_FILES,
}
# CSV files with quoted line breaks are not splittable, so cap their size to keep read tasks small.
ROWS_PER_FILE = 1_000_000

# File names are limited to 255 bytes, and escaping can triple a label's length.
MAX_LABEL_BYTES = 56
MAX_STAMP_LENGTH = 32


def create_csv_writer(rows: DataFrame, gzip: bool = False) -> DataFrameWriter:
    """Create a CSV writer with a header, doubled quotes, untrimmed values and empty nulls."""
    writer = rows.write.format("csv").options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    return writer.option("compression", "gzip") if gzip else writer


def fingerprint(rows: DataFrame) -> str:
    """Return a content hash of a DataFrame's values, rows and column names.

    Row hashes are summed, so the result is independent of row order, partitioning and column
    order, and each task emits only three partial aggregates.
    """
    # Serialize to JSON, since hashing only the values would not capture which column is null.
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row_json = to_json(struct(*sorted(rows.columns)), json_options)
    hash_sums = [
        F.sum(xxhash64(lit(seed), row_json).cast("decimal(38,0)")) for seed in (1, 2)
    ]
    summary = [sorted(rows.columns), *rows.agg(count("*"), *hash_sums).first()]
    return hashlib.sha256(json.dumps(summary, default=str).encode()).hexdigest()


def is_stamp(text: str) -> bool:
    """Return whether the text is a valid run stamp, and therefore a safe folder name."""
    return len(text) <= MAX_STAMP_LENGTH and bool(
        re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9 _-]*", text)
    )


class RunFolder:
    """Reads and writes the outputs of a single run. Other runs' folders are never modified."""

    def __init__(self, spark: SparkSession, output_folder: object, stamp: str):
        if not is_stamp(stamp):
            raise ValueError(
                f"A run stamp looks like '2025-01-01 093000', not {stamp!r}"
            )
        self.spark = spark
        self.stamp = stamp
        self.root = Location(spark, output_folder) / stamp

    def claim(self, **parameters: object) -> None:
        """Record the run's parameters, and raise if they differ from a previous attempt's.

        DataFrames are recorded by their :func:`fingerprint`.
        """
        for name, value in parameters.items():
            serializable = fingerprint(value) if isinstance(value, DataFrame) else value
            text = json.dumps(serializable, default=str)
            if not (
                parameter_file := self.root / "_parameters" / f"{name}.json"
            ).exists():
                parameter_file.create_text(text)
            elif parameter_file.read_text() != text:
                raise ValueError(
                    f"The run {self.stamp} was started with another {name}; take a new stamp"
                )

    def parameter(self, name: str) -> object:
        return json.loads((self.root / "_parameters" / f"{name}.json").read_text())

    def is_finished(self, step: str) -> bool:
        return self._marker(step).exists()

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step and mark it complete, unless a previous attempt of this run completed it."""
        if self.is_finished(step):
            logger.info("Skipping %s: finished earlier", step)
            return
        action()
        self._marker(step).create_text("")

    def write_json(self, output: str, payload: dict) -> None:
        self._write(output, lambda target: target.create_text(json.dumps(payload)))

    def write_csv(self, output: str, rows: DataFrame, gzip: bool = False) -> None:
        self._write(
            output, lambda target: create_csv_writer(rows, gzip).save(target.path)
        )

    def write_exact_text(
        self, output: str, rows: DataFrame, gzip: bool = False
    ) -> None:
        """Write CSV with empty strings quoted to distinguish them from nulls."""
        writer = create_csv_writer(rows, gzip).option("emptyValue", '""')
        self._write(output, lambda target: writer.save(target.path))

    def write_report(self, output: str, rows: DataFrame) -> DataFrame:
        """Write rows as CSV and return a DataFrame backed by the written files."""
        self.write_csv(output, rows)
        return self._read_csv(output, rows.schema)

    def write_table(self, output: str, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet and return a DataFrame backed by the written files."""
        self._write(output, lambda target: write_table(rows, target))
        return self.spark.read.schema(rows.schema).parquet((self.root / output).literal)

    def read_table(self, output: str) -> DataFrame:
        return self.spark.read.parquet((self.root / output).literal)

    def read_slices(self, output: str) -> DataFrame:
        """Read a table like :meth:`read_table`, but with roughly one task per part file.

        A single scan bin-packs files once they outnumber the cores, which increases task size.
        """
        folder = self.root / output
        full_df = self.read_table(output)
        paths = [
            (folder / name).literal
            for name in folder.children()
            if name.startswith("part-")
        ]
        cores = self.spark.sparkContext.defaultParallelism
        if len(paths) <= cores:
            return full_df
        reader = self.spark.read.schema(full_df.schema)
        return reduce(
            DataFrame.union, [reader.parquet(*batch) for batch in batched(paths, cores)]
        )

    def read_text(self, output: str, columns: Sequence[str]) -> DataFrame:
        """Read a CSV output with all columns as strings."""
        return self._read_csv(output, _build_string_schema(columns))

    def read_exact_text(self, output: str, columns: Sequence[str]) -> DataFrame:
        """Read the output of :meth:`write_exact_text`, preserving empty strings and nulls."""
        # Spark also reads quoted empty strings as null unless nullValue is set to something else.
        return self._read_csv(
            output, _build_string_schema(columns), nullValue=uuid.uuid4().hex
        )

    def write_per_mechanism(
        self, output: str, rows: DataFrame, kind: str | None = None, gzip: bool = False
    ) -> None:
        """Write one CSV output per ``im``, named ``<im> - <run stamp> - <kind>.csv``.

        The ``kind`` argument takes precedence over a ``kind`` column; without either, the name ends
        with the stamp. This does not shuffle, so rows should already be clustered by ``im``.

        Labels that are invalid in file names are sanitized and truncated, and an index maps them
        back to the originals.
        """
        if kind is not None or "kind" not in rows.columns:
            rows = rows.withColumn("kind", lit(kind).cast("string"))
        is_invalid = octet_length("im") > MAX_LABEL_BYTES
        if not self.root.takes_any_letter:
            is_invalid |= octet_length("im") > length("im")
        prefix = regexp_replace(substring("im", 1, 24), "[^A-Za-z0-9 ]", "_")
        label = when(is_invalid, concat_ws("~", prefix, md5("im"))).otherwise(col("im"))
        name = concat(concat_ws(" - ", label, lit(self.stamp), "kind"), lit(".csv"))

        def write_partitioned(target: Location) -> None:
            output_df = rows.withColumn("name", name).drop("im", "kind")
            create_csv_writer(output_df, gzip).partitionBy("name").save(target.path)
            if target.holds("name=*~*"):
                labels_df = (
                    rows.where(is_invalid).select(label.alias("label"), "im").distinct()
                )
                write_table(labels_df, target / "_labels" / "shortened")

        self._write(output, write_partitioned)

    def read_per_mechanism(
        self, output: str, columns: Sequence[str], kind: str | None = None
    ) -> DataFrame:
        """Read per-mechanism outputs as strings, adding ``im`` and ``filename`` columns."""
        df = self.read_text(output, (*columns, "name"))
        suffix = build_output_suffix(self.stamp, kind)
        df = _with_im(df, [self.root / output], col("name"), suffix)
        return df.select("im", concat("im", lit(suffix)).alias("filename"), *columns)

    def _read_csv(
        self, output: str, schema: StructType | str, **options: str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, **options, multiLine=True
        )
        return reader.csv((self.root / output).literal)

    def _marker(self, step: str) -> Location:
        return self.root / "_finished" / quote(step, safe=" ")

    def _write(self, output: str, write_fn: Callable[[Location], object]) -> None:
        def write_from_scratch() -> None:
            target = self.root / output
            if target.exists():
                logger.warning(
                    "Writing %s again: an earlier start did not finish it", output
                )
                target.move_to(self.root / "_unfinished" / uuid.uuid4().hex / output)
            write_fn(target)

        self.once(output, write_from_scratch)


def build_output_suffix(stamp: str, kind: str | None) -> str:
    """Return the part of an output name that follows the mechanism label."""
    return f" - {stamp}.csv" if kind is None else f" - {stamp} - {kind}.csv"


def merge_outputs(
    spark: SparkSession,
    folder: object,
    stamp: str,
    kind: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union the outputs for a run stamp and kind by column name, as strings, with ``im`` first.

    An output may be a single file or a folder of part files. Anything else in the folder, such as
    other runs and earlier summaries, is ignored. ``columns`` defaults to every column found in any
    file. A record with the wrong field count raises an error, as its values could be misaligned.
    """
    root = Location(spark, folder)
    suffix = build_output_suffix(stamp, kind)
    partition_value = regexp_extract("file", r"(?:\A|/)name=([^/]*)/part-[^/]*\z", 1)
    name = when(partition_value != "", decode_path(partition_value)).otherwise(
        substring_index("file", "/", -1)
    )
    listing = Listing(spark, root, complete=False)
    files = CsvFiles.from_listing(listing, name.endswith(suffix), unzip=True)
    parent_path = regexp_replace("file", r"name=[^/]*/part-[^/]*\z", "")
    indexed_paths = distinct_labels(
        files.headers.where(partition_value.contains("~")), parent_path
    )
    folders = [root / folder for folder in indexed_paths]
    files = replace(files, headers=_with_im(files.headers, folders, name, suffix))
    if columns is None:
        columns = [column for column in files.column_names() if column != "im"]
    error_msg = format_string(
        "Line %d of %s has too many or too few fields", "line_no", "file"
    )
    records_df = files.records(columns, missing=[""], text_of=csv.field_text)
    validated_df = records_df.where(assert_true(~col("ragged"), error_msg).isNull())
    return validated_df.select("im", "fields.*")


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def _with_im(
    rows: DataFrame, outputs: Sequence[Location], name: Column, suffix: str
) -> DataFrame:
    """Derive ``im`` from the output name, resolving shortened labels through the label indexes."""
    rows = rows.withColumn("label", left(name, length(name) - len(suffix)))
    indexes = [output / "_labels" / "shortened" for output in outputs]
    if not (paths := [index.literal for index in indexes if index.exists()]):
        return rows.withColumnRenamed("label", "im")
    labels_df = lookup(rows.sparkSession.read.parquet(*paths).distinct())
    resolved_df = rows.join(labels_df, "label", "left").withColumn(
        "im", coalesce("im", "label")
    )
    return resolved_df.drop("label")
