"""Select and validate the latest files in a folder of published releases.

The publisher adds, drops and renames columns between releases without notice. A file missing a
filter column would load without an error and produce an empty table, so each file is validated
against the expected schema before anything is stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions import csv
from tallyhouse.functions.headers import deduplicate_column_names
from tallyhouse.functions.text import base_name, extract_or_null
from tallyhouse.operators.published import BY_AREA, BY_SITE, ESTIMATES
from tallyhouse.scale.sizing import collect_bounded
from tallyhouse.scale.skew import newest
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.storage import materialize, create_empty_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.typed_files import find_schema_differences, parse_typed_records

# The columns used to filter each dataset's rows before they are stored.
REQUIRED_FILTER_COLUMNS = {
    BY_AREA: ("fiscal_year", "country"),
    BY_SITE: ("fiscal_year", "country"),
    ESTIMATES: ("country",),
}
# Sentinel for a file whose pattern captures no operating unit, meaning it covers all units.
ALL_UNITS = ""

_RELEASE_FILE_SCHEMA = """
    dataset string, unit string, file string, modified_at timestamp, further_columns array<string>,
    missing_columns array<string>, n_records bigint, last_year int, current_year int,
    refusal string"""


@dataclass
class ReleaseFile:
    """The latest file for a dataset and operating unit, with any rejection reason in ``refusal``.

    ``modified_at`` is in microseconds. ``last_year`` is the maximum fiscal year in the file, and
    ``current_year`` is the year that a load keeps. A dataset with no files also gets one entry.
    """

    dataset: str
    unit: str = ALL_UNITS
    file: str | None = None
    modified_at: int | None = None
    further_columns: list[str] = field(default_factory=list)
    missing_columns: list[str] = field(default_factory=list)
    n_records: int = 0
    last_year: int | None = None
    current_year: int | None = None
    refusal: str | None = None


def get_expected_schema() -> StructType:
    """Return the expected file schema. Dataset and release come from the file's name and mtime."""
    return StructType.fromDDL(SCHEMAS["structured_rows"])[2:]


def release_files_to_df(
    spark: SparkSession, release_files: Sequence[ReleaseFile]
) -> DataFrame:
    """Return a DataFrame with one row per release file."""
    if not release_files:
        return create_empty_df(spark, _RELEASE_FILE_SCHEMA)
    schema = to_arrow_schema(StructType.fromDDL(_RELEASE_FILE_SCHEMA))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, release_files)), schema)
    )


def check_latest_headers(
    listing: Listing,
    patterns: Mapping[str, str],
    dialect: csv.Dialect,
    reserved_names: Sequence[str],
) -> list[ReleaseFile]:
    """Return the files that :func:`read_latest_files` selects, validating only their headers."""
    release_files = _select_latest_files(listing, patterns)
    files = CsvFiles.headers_only(listing, _is_selected_file(release_files), dialect)
    _validate_headers(
        release_files,
        files.named(lambda header: deduplicate_column_names(header, reserved_names)),
    )
    return release_files


def read_latest_files(
    listing: Listing,
    patterns: Mapping[str, str],
    dialect: csv.Dialect,
    reserved_names: Sequence[str],
) -> tuple[list[ReleaseFile], DataFrame]:
    """Select the latest files, parse them once and validate them. Older files are not opened.

    Records are returned as a materialized DataFrame of ``file``, ``ragged``, ``problem`` and a
    ``fields`` struct. The struct holds the expected columns with their declared types and any extra
    columns as strings, named by :func:`tallyhouse.functions.headers.deduplicate_column_names`.
    """
    candidates = _select_latest_files(listing, patterns)

    def validate_and_parse(files: CsvFiles) -> tuple[list[ReleaseFile], DataFrame]:
        # Validate fresh copies on each attempt so that a failed file leaves no stale columns.
        validated_files = [replace(release_file) for release_file in candidates]
        with_unique_names = files.named(
            lambda header: deduplicate_column_names(header, reserved_names)
        )
        _validate_headers(validated_files, with_unique_names)
        return validated_files, _materialize_records(validated_files, with_unique_names)

    _, (release_files, records) = CsvFiles.parse_readable(
        listing, _is_selected_file(candidates), validate_and_parse, dialect
    )
    stats_by_file = {
        row.file: row for row in collect_bounded(_compute_file_stats(records))
    }
    for release_file in release_files:
        if stats := stats_by_file.get(release_file.file):
            release_file.n_records, release_file.last_year = (
                stats.n_records,
                stats.last_year,
            )
            filter_columns = REQUIRED_FILTER_COLUMNS[release_file.dataset]
            if unreadable_columns := [
                name for name in filter_columns if stats[f"{name}_spoilt"]
            ]:
                release_file.refusal = (
                    release_file.refusal
                    or f"has no readable {' or '.join(unreadable_columns)}"
                )
    return release_files, records


def _materialize_records(
    release_files: Sequence[ReleaseFile], files: CsvFiles
) -> DataFrame:
    extra_columns = sorted(
        {
            name
            for release_file in release_files
            for name in release_file.further_columns
        }
    )
    extra_fields = [StructField(name, StringType()) for name in extra_columns]
    schema = StructType([*get_expected_schema(), *extra_fields])
    records = parse_typed_records(files, schema, missing=[""], text_of=csv.field_text)
    parse_error = when(isnotnull("problem"), struct("line_no", "problem", "line"))
    return materialize(
        records.select("file", "ragged", parse_error.alias("problem"), "fields")
    )


def _is_selected_file(release_files: Sequence[ReleaseFile]) -> Column:
    return col("file").isin(
        sorted(
            {release_file.file for release_file in release_files if release_file.file}
        )
    )


def _validate_headers(release_files: Sequence[ReleaseFile], files: CsvFiles) -> None:
    """Record each file's extra and missing columns, and reject it if a filter column is missing."""
    differences = find_schema_differences(files, get_expected_schema().names)
    differences_by_file = {row.file: row for row in collect_bounded(differences)}
    for release_file in release_files:
        if release_file.file not in differences_by_file:
            release_file.refusal = release_file.refusal or "cannot be read"
            continue
        _, release_file.further_columns, release_file.missing_columns = (
            differences_by_file[release_file.file]
        )
        filter_columns = REQUIRED_FILTER_COLUMNS[release_file.dataset]
        if missing_required := [
            name for name in filter_columns if name in release_file.missing_columns
        ]:
            release_file.refusal = f"lacks {' and '.join(missing_required)}"


def _select_latest_files(
    listing: Listing, patterns: Mapping[str, str]
) -> list[ReleaseFile]:
    """Return the most recently modified file per dataset and unit. Ties go to the greatest path."""
    if patterns.keys() != REQUIRED_FILTER_COLUMNS.keys():
        raise ValueError(
            f"Give one pattern for each of {list(REQUIRED_FILTER_COLUMNS)}"
        )
    matches = [
        struct(
            lit(dataset).alias("dataset"),
            extract_or_null(base_name("file"), f"(?:{pattern})()").alias("unit"),
        )
        for dataset, pattern in patterns.items()
    ]
    modified_at = unix_micros("modified_at").alias("modified_at")
    candidates = listing.files.select(
        inline(array(*matches)), "file", modified_at
    ).dropna()
    rows = collect_bounded(
        newest(candidates, ["dataset", "unit"], ["modified_at", "file"])
    )
    unmatched_datasets = sorted(patterns.keys() - {row.dataset for row in rows})
    return [
        *[ReleaseFile(*row) for row in sorted(rows)],
        *[
            ReleaseFile(dataset, refusal="has no file")
            for dataset in unmatched_datasets
        ],
    ]


def _compute_file_stats(records: DataFrame) -> DataFrame:
    """Compute each file's record count and maximum fiscal year.

    ``<column>_spoilt`` is true if every record has a parse error and the column has no valid value.
    """
    filter_columns = REQUIRED_FILTER_COLUMNS[BY_AREA]
    valid_values = {
        name: when(~col("ragged"), col("fields")[name]) for name in filter_columns
    }
    all_have_errors = count("problem") == count("*")
    return records.groupBy("file").agg(
        count("*").alias("n_records"),
        F.max(valid_values["fiscal_year"]).alias("last_year"),
        *[
            (all_have_errors & (count(valid_values[name]) == 0)).alias(f"{name}_spoilt")
            for name in valid_values
        ],
    )
