"""Select, validate and parse the flat files submitted by partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import fiscal_label
from tallyhouse.functions.headers import flat_file_names, lower_case_names
from tallyhouse.functions.text import base_name, join_or_null
from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.sources.csv_files import CsvFiles


def is_submission(expected_period: str, file_pattern: str | None = None) -> Column:
    """Check whether ``file`` is a CSV file whose base name contains a match for ``file_pattern``.

    The pattern is a regular expression and defaults to the period's fiscal label.
    """
    name = base_name("file")
    pattern = fiscal_label(expected_period) if file_pattern is None else file_pattern
    return name.rlike(pattern) & name.endswith(".csv")


def structure_check(files: CsvFiles) -> DataFrame:
    """Validate each file's header against the six required columns.

    ``structure_ok`` is true if there are no extra columns. ``usable`` is true if no required
    columns are missing after normalising known column aliases.
    """
    required = lit(list(FLAT_COLUMNS))
    extra_columns = F.filter("header", lambda name: ~name.isin(*FLAT_COLUMNS))
    missing_after_rename = array_except(required, flat_file_names(col("header")))
    return files.named(lower_case_names).headers.select(
        col("file").alias("file_name"),
        size("header").alias("n_columns"),
        join_or_null(extra_columns).alias("extra_columns"),
        join_or_null(array_except(required, "header")).alias("missing_columns"),
        (size(extra_columns) == 0).alias("structure_ok"),
        (size(missing_after_rename) == 0).alias("usable"),
    )


def parse_submissions(files: CsvFiles) -> DataFrame:
    """Parse the six required columns by name. Malformed records also keep their raw ``line``."""
    return (
        files.named(flat_file_names)
        .records(FLAT_COLUMNS)
        .select(
            "file",
            "line_no",
            "ragged",
            when(col("ragged"), col("line")).alias("line"),
            "fields.*",
        )
    )


def get_well_formed_rows(parsed: DataFrame) -> DataFrame:
    """Return ``file_name`` and the six columns of well-formed :func:`parse_submissions` records."""
    return parsed.where("not ragged").select(
        col("file").alias("file_name"), *FLAT_COLUMNS
    )


def to_flat_rows(parsed: DataFrame, expected_period: str) -> DataFrame:
    """Convert well-formed records to the validation schema, using the file name as ``file_id``."""
    return parsed.where("not ragged").select(
        col("file").alias("file_id"),
        "line_no",
        col("file").alias("file_name"),
        lit(expected_period).alias("expected_period"),
        *FLAT_COLUMNS,
    )


def build_ingestion_report(
    all_files: DataFrame,
    is_selected: Column,
    selected_files: CsvFiles,
    records: DataFrame,
) -> DataFrame:
    """Report the ingestion outcome and the total and malformed record counts for every ``file``."""
    record_counts = records.groupBy("file").agg(
        count("*").alias("n_records"), count_if("ragged").alias("n_ragged")
    )
    has_known_column = arrays_overlap(
        flat_file_names(col("header")), lit(list(FLAT_COLUMNS))
    )
    outcome = (
        when(~is_selected, "ignored")
        .when(col("file").isin(list(selected_files.unreadable)), "unreadable")
        .when(isnull("n_records"), "no data")
        .when(~has_known_column, "unusable")
        .when(col("n_ragged") > 0, "partly read")
        .otherwise("read")
    )
    return (
        all_files.select("file", "modified_at")
        .join(selected_files.headers.select("file", "header"), "file", "left")
        .join(record_counts, "file", "left")
        .select(
            col("file").alias("file_name"),
            outcome.alias("outcome"),
            when(is_selected, zeroifnull("n_records")).alias("n_records"),
            when(is_selected, zeroifnull("n_ragged")).alias("n_ragged"),
        )
    )
