"""Read any number of CSV files in a single query plan, parsing each with its own header."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    explode,
    get,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions import csv
from tallyhouse.functions.headers import find_column_positions
from tallyhouse.scale import skew
from tallyhouse.scale.sizing import distinct_labels, is_small, lookup
from tallyhouse.sources import file_heads
from tallyhouse.sources.large_csv import assemble_records_from_splits
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.storage import materialize, create_empty_df
from tallyhouse.sources.unreadable_files import read_skipping_unreadable

T = TypeVar("T")

# Files up to this size are read and parsed by a single task. Larger files are read in splits.
SMALL_FILE_BYTES = 16 * 1024 * 1024

MISSING_OR_NA = ("", "NA")


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files whose headers may all differ.

    ``lines`` has one row per record, headers included: ``file``, ``line_no`` and ``line``. After
    :meth:`stored`, it holds the parsed fields instead. ``headers`` has one row per file:
    ``file``, ``modified_at``, ``header_line_no``, ``header`` (an array of column names), and any
    columns added by :meth:`with_file_columns`. ``unreadable`` lists the files skipped by
    :meth:`from_readable`.
    """

    lines: DataFrame
    headers: DataFrame
    dialect: csv.Dialect = csv.COMMAS
    unreadable: Sequence[str] = ()

    @classmethod
    def from_lines(cls, lines: DataFrame, file_column: str) -> CsvFiles:
        """Build from a table with one record per row. Each file's first line is its header."""
        lines = lines.withColumnRenamed(file_column, "file")
        first_lines = lines.groupBy("file").agg(
            F.max("modified_at").alias("modified_at"),
            F.min("line_no").alias("line_no"),
            min_by("line", "line_no").alias("line"),
        )
        return cls(
            lines.select("file", "line_no", "line"),
            _parse_headers(first_lines, csv.COMMAS),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: object, where: Column | None = None
    ) -> CsvFiles:
        """Recursively read the comma-separated files in a folder using :meth:`from_listing`."""
        return cls.from_listing(Listing(spark, folder), where)

    @classmethod
    def from_listing(
        cls,
        listing: Listing,
        where: Column | None = None,
        dialect: csv.Dialect = csv.COMMAS,
        to_the_end: bool = False,
        unzip: bool = False,
    ) -> CsvFiles:
        """Read the listed files. ``line_no`` is the line on which a record starts.

        ``where`` filters on ``file`` and ``modified_at``; excluded files are never opened.
        When it is cheaper, only the first bytes of each file are read eagerly, so corruption later
        in a file surfaces only when its records are read. With ``to_the_end``, any unreadable file
        raises here. With ``unzip``, ``.gz`` files are decompressed and read line by line, like
        large files.
        """
        where = lit(True) if where is None else where
        is_large = col("size") > SMALL_FILE_BYTES
        if unzip:
            is_large |= col("file").endswith(".gz")
        whole_files = listing.scan("binaryFile", where)
        small_files = whole_files.where(~is_large)
        empty_files = listing.passed_over.where(where & (col("size") == 0))
        unsplit_files = small_files.unionByName(empty_files, allowMissingColumns=True)
        lines = _split_into_records(small_files, dialect)

        # Reading a few megabytes twice is faster than starting the workers that fetch file heads.
        is_small_input = is_small(whole_files, SMALL_FILE_BYTES)
        if is_small_input or to_the_end:
            first_lines = _extract_first_lines(unsplit_files, dialect)
        else:
            should_fetch_head = ~is_large & (col("size") > file_heads.HEAD_BYTES)
            fetched_lines, is_fetched = file_heads.first_lines(
                listing, where & should_fetch_head, dialect
            )
            first_lines = _extract_first_lines(
                unsplit_files.where(~is_fetched), dialect
            ).union(fetched_lines)
        if (unzip or not is_small_input) and not whole_files.where(is_large).isEmpty():
            records, first_records = assemble_records_from_splits(
                listing.scan("text", where & is_large), dialect
            )
            lines = lines.union(records)
            first_lines = first_lines.union(first_records)
        headers = materialize(_parse_headers(first_lines, dialect))
        return cls(lines.where("line != ''"), headers, dialect)

    @classmethod
    def parse_readable(
        cls,
        listing: Listing,
        where: Column,
        parse: Callable[[CsvFiles], T],
        dialect: csv.Dialect = csv.COMMAS,
        to_the_end: bool = False,
    ) -> tuple[CsvFiles, T]:
        """Return the readable files from :meth:`from_listing` and the result of ``parse`` on them.

        ``parse`` must scan every record, for example by materializing them, because that scan is
        what detects corrupt files. An unreadable file is logged and skipped entirely, and
        ``parse`` is retried.
        """

        def read_and_parse(file_filter: Column) -> tuple[CsvFiles, T]:
            files = cls.from_listing(listing, file_filter, dialect, to_the_end)
            return files, parse(files)

        (files, parsed), unreadable = read_skipping_unreadable(
            listing, where, read_and_parse
        )
        return replace(files, unreadable=unreadable), parsed

    @classmethod
    def from_readable(
        cls, listing: Listing, where: Column, dialect: csv.Dialect = csv.COMMAS
    ) -> CsvFiles:
        """Return the readable files for later parsing. Checking readability costs an extra scan."""
        return cls.parse_readable(
            listing, where, lambda _: None, dialect, to_the_end=True
        )[0]

    @classmethod
    def headers_only(
        cls, listing: Listing, where: Column, dialect: csv.Dialect = csv.COMMAS
    ) -> CsvFiles:
        """Return the matching files with the same headers as a full read, but no records.

        A file is read in full only if its header cannot be determined from its first bytes. If that
        read fails, it is listed in ``unreadable``. Corruption later in other files is not detected.
        """
        empty_lines_df = create_empty_df(
            listing.spark, "file string, line_no bigint, line string"
        )
        fetched_lines, is_fetched = file_heads.first_lines(listing, where, dialect)
        headers = _parse_headers(fetched_lines, dialect)
        needs_full_read = where & ~is_fetched
        if listing.files.where(needs_full_read).isEmpty():
            return cls(empty_lines_df, headers, dialect)
        remaining = cls.from_readable(listing, needs_full_read, dialect)
        return cls(
            empty_lines_df,
            headers.unionByName(remaining.headers),
            dialect,
            remaining.unreadable,
        )

    def stored(self, *by: str) -> CsvFiles:
        """Split records into fields once and materialize them, for jobs that scan them repeatedly.

        :meth:`where` can then also filter on the file columns ``by``, reading only matching data.
        """
        line = when(col("ragged"), col("line")).alias("line")
        records = self.raw_records().select(
            "file", "line_no", line, "raw_fields", "ragged", *by
        )
        return replace(self, lines=materialize(records, *by))

    def where(self, condition: Column) -> CsvFiles:
        """Filter the files by a condition on their path, the ``file`` column."""
        headers = self.headers.where(condition)
        return replace(self, lines=self.lines.where(condition), headers=headers)

    def newest(self, *group_columns: str) -> CsvFiles:
        """Keep the last modified file, overall or per group. Ties go to the greatest path."""
        return replace(
            self,
            headers=skew.newest(self.headers, group_columns, ["modified_at", "file"]),
        )

    def named(self, rename_fn: Callable[[Column], Column]) -> CsvFiles:
        """Rename each file's columns with a function from :mod:`tallyhouse.functions.headers`."""
        return self.with_file_columns(header=rename_fn(col("header")))

    def with_file_columns(self, **columns: Column) -> CsvFiles:
        """Add columns that are computed once per file and joined to each of its records."""
        return replace(self, headers=self.headers.withColumns(columns))

    def column_names(self) -> list[str]:
        """Return the distinct non-empty column names of all files, ordered by leftmost position."""
        names = self.headers.select(posexplode("header")).where("col != ''")
        min_positions = names.groupBy("col").agg(F.min("pos").alias("pos"))
        return [
            name for _, name in distinct_labels(min_positions, struct("pos", "col"))
        ]

    def raw_records(self) -> DataFrame:
        """Return each non-empty data record with its file-level columns and ``raw_fields``.

        ``ragged`` flags records whose field count differs from the header's.
        """
        if "raw_fields" in self.lines.columns:
            join_keys = [
                name for name in self.lines.columns if name in self.headers.columns
            ]
            return self.lines.join(lookup(self.headers), join_keys)
        # explode acts as an optimizer barrier, so each record is split once. A plain column would
        # be inlined and re-evaluated by every downstream filter on a field.
        raw_fields = explode(array(self.dialect.split_fields("line")))
        return (
            self.lines.where("line != ''")
            .join(lookup(self.headers), "file")
            .where("line_no > header_line_no")
            .withColumn("raw_fields", raw_fields)
            .withColumn("ragged", size("raw_fields") != size("header"))
        )

    def records(
        self,
        columns: Sequence[str] | Mapping[str, Sequence[str]],
        missing: Sequence[str] = MISSING_OR_NA,
        text_of: Callable[[Column], Column] = csv.trimmed_text,
    ) -> DataFrame:
        """Return :meth:`raw_records` with a ``fields`` struct of the requested columns as strings.

        For duplicate column names, the leftmost is used. A field is null if its file lacks the
        column or its value is in ``missing``. If ``columns`` is a mapping, it lists the candidate
        header names for each column in priority order.
        """
        candidate_names = (
            columns.values() if isinstance(columns, Mapping) else zip(columns)
        )
        positions = find_column_positions(col("header"), candidate_names)
        text_columns = {
            f"text_{index}": text_of(get("raw_fields", get("positions", index)))
            for index in range(len(columns))
        }
        fields = [
            value.alias(name)
            for value, name in zip(
                map(_make_null_normalizer(missing), text_columns), columns
            )
        ]
        return (
            self.with_file_columns(positions=positions)
            .raw_records()
            .withColumns(text_columns)
            .withColumn("fields", struct(*fields))
            .drop("positions", "raw_fields", *text_columns)
        )

    def values(self, *file_columns: str) -> DataFrame:
        """Unpivot the named fields of non-ragged records into ``column_name`` and ``value``."""

        def keep_first_occurrence(name: Column, index: Column) -> Column:
            return when(
                (name != "") & (array_position("header", name) == index + 1), name
            )

        with_unique_names = self.with_file_columns(
            header=transform("header", keep_first_occurrence)
        )
        pairs = inline(arrays_zip("header", "raw_fields")).alias("column_name", "raw")
        return (
            with_unique_names.raw_records()
            .where("not ragged")
            .select(*file_columns, pairs)
            .where("column_name is not null")
            .withColumn("text", csv.trimmed_text(col("raw")))
            .select(
                *file_columns,
                "column_name",
                _make_null_normalizer(MISSING_OR_NA)("text").alias("value"),
            )
        )


def quarantined(records: DataFrame) -> DataFrame:
    """Return the ragged records with their original text."""
    return records.where("ragged").select(
        col("file").alias("file_name"), "line_no", "line"
    )


def _split_into_records(whole_files: DataFrame, dialect: csv.Dialect) -> DataFrame:
    """Explode file contents into one row per line, holding the record that starts on that line."""
    exploded = whole_files.select("file", posexplode(dialect.records_by_line("text")))
    line_no = (col("pos") + 1).cast("bigint").alias("line_no")
    return exploded.select("file", line_no, csv.strip_line_ending("col").alias("line"))


def _extract_first_lines(whole_files: DataFrame, dialect: csv.Dialect) -> DataFrame:
    line_no = lit(1).cast("bigint")
    line = dialect.first_record("text")
    return whole_files.select(
        "file", line_no.alias("line_no"), line.alias("line"), "modified_at"
    )


def _parse_headers(first_lines: DataFrame, dialect: csv.Dialect) -> DataFrame:
    return first_lines.select(
        "file",
        "modified_at",
        col("line_no").alias("header_line_no"),
        dialect.header_fields("line").alias("header"),
    )


def _make_null_normalizer(missing: Sequence[str]) -> Callable[[str], Column]:
    null_markers = [lit(text) for text in missing]
    return lambda column: reduce(nullif, null_markers, column)
