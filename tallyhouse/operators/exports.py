"""Classify reference export files, infer their column types and query them in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    contains,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.headers import lower_case_names
from tallyhouse.functions.numbers import parse_count
from tallyhouse.functions.text import base_name, extract_or_null, full_match
from tallyhouse.notices import log_row_warnings
from tallyhouse.operators.levels import (
    COUNTRY_COLUMNS,
    LEVEL_LABELS,
    with_country_names,
)
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.typed_files import parse_typed_records

# Maps a phrase in the lowercased file name to its table. The first matching entry is used.
TABLE_BY_FILENAME_PHRASE = {
    "levels": "levels",
    "mechanisms partners agencies": "mechanisms",
    "organisation units": "orgunits",
    "organisation unit attributes": "attributes",
    "ou countries": "countries",
    "results": "datasets",
}
UNKNOWN_TABLE = "unknown"

# Exports with this phrase cover a single location, given in the file name. All others are global.
LOCAL_EXPORT_PHRASE = "data exchange organisation unit"
GEOLEVEL_PATTERN = "(?s)FY[0-9]{2} - (.*) - "
DATASET_PATTERN = "(?s)FY[0-9]{2} - Results - (.*) - "

# Reject leading zeros so that zero-padded codes are inferred as strings.
INTEGER_PATTERN = "-?(0|[1-9][0-9]{0,17})"

LEVELS_COLUMNS = ("name3", "name4", "iso3", "iso4", *LEVEL_LABELS)
# Maps country export columns to their warehouse column names.
COUNTRY_COLUMN_RENAMES = {
    "orgunit_code": "orgunitcode",
    "orgunit_uid": "orgunituid",
    "orgunit_name": "orgunit",
    "orgunit_parent": "orgunit_parent",
}


def is_csv() -> Column:
    """Check whether ``file`` has a ``.csv`` extension."""
    return col("file").endswith(".csv")


def parse_table_from_filename() -> Column:
    """Derive the table name from the base name of ``file``."""
    name = lower(base_name("file"))
    matches = [
        when(name.contains(phrase), table)
        for phrase, table in TABLE_BY_FILENAME_PHRASE.items()
    ]
    return coalesce(*matches, lit(UNKNOWN_TABLE))


def parse_fiscal_year_from_filename() -> Column:
    """Extract the fiscal year prefix, such as ``FY24``, from the base name of ``file``."""
    return substring(base_name("file"), 1, 4)


def classify_files(files: CsvFiles) -> CsvFiles:
    """Lowercase the column names and add metadata parsed from each file name."""
    name = base_name("file")
    is_local = lower(name).contains(LOCAL_EXPORT_PHRASE)
    return files.named(lower_case_names).with_file_columns(
        fiscal_year=parse_fiscal_year_from_filename(),
        geolevel=when(is_local, extract_or_null(name, GEOLEVEL_PATTERN)).otherwise(
            "Global"
        ),
        tablename=parse_table_from_filename(),
        dataset=extract_or_null(name, DATASET_PATTERN),
    )


def build_source_catalog(files: CsvFiles) -> DataFrame:
    """Return one row per export with its fiscal year, location, table and data set."""
    return classify_files(files).headers.select(
        col("file").alias("source"),
        "fiscal_year",
        "geolevel",
        "tablename",
        "dataset",
        (col("tablename") == UNKNOWN_TABLE).alias("unclassified"),
    )


def get_latest_files(files: CsvFiles, patterns: Sequence[str]) -> DataFrame:
    """Return the latest matching CSV file and the match count for each file name substring."""
    pattern_col = explode(lit(list(patterns))).alias("pattern")
    latest_files = (
        files.headers.where(is_csv())
        .select("file", "modified_at", pattern_col)
        .where(contains(base_name("file"), "pattern"))
        .groupBy("pattern")
        .agg(
            count("*").alias("n_files"),
            F.max(struct("modified_at", "file")).alias("newest"),
        )
    )
    return (
        files.headers.sparkSession.range(1)
        .select(pattern_col)
        .join(latest_files, "pattern", "left")
        .select(
            "pattern",
            zeroifnull("n_files").alias("n_files"),
            col("newest.file").alias("file_path"),
            "newest.modified_at",
        )
    )


def get_latest_register(files: CsvFiles) -> DataFrame:
    """Read the mechanism register from its most recently modified export.

    Records with the wrong field count are dropped, each with a warning.
    """
    latest_export = files.where(parse_table_from_filename() == "mechanisms").newest()
    records = parse_typed_records(
        latest_export, StructType.fromDDL(SCHEMAS["mechanisms"])
    )
    malformed_records = records.where("ragged").select("file", "line_no", "problem")
    log_row_warnings(
        malformed_records, "Line {line_no} of {file} has {problem}, and is left out"
    )
    return records.where("not ragged").select("fields.*")


def get_table_records(files: CsvFiles, table: str, columns: Sequence[str]) -> DataFrame:
    """Return the well-formed records of a table's exports, with file metadata and ``fields``."""
    table_files = files.where(parse_table_from_filename() == table)
    return classify_files(table_files).records(columns).where("not ragged")


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, across its table's files.

    Returns ``column_type``, ``n_values``, the column's minimum ``position``, and the maximum number
    of digits before (``whole_digits``) and after (``decimals``) the decimal point.
    """
    sources = classify_files(files)
    type_checks = {
        "boolean": full_match("value", "(?i)true|false"),
        "bigint": full_match("value", INTEGER_PATTERN),
        "double": full_match("value", rf"{INTEGER_PATTERN}(\.[0-9]+)?"),
        "date": isnull("value") | isnotnull(parse_iso_date("value")),
    }
    candidate_types = [
        when(coalesce(bool_and(check), lit(True)), name)
        for name, check in type_checks.items()
    ]
    header_columns = sources.headers.select(
        "tablename", posexplode("header").alias("position", "column_name")
    ).where("column_name != ''")
    return (
        sources.values("tablename")
        .unionByName(header_columns, allowMissingColumns=True)
        .groupBy("tablename", "column_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("column_type"),
            count("value").alias("n_values"),
            F.max(length(regexp_extract("value", "[0-9]+", 0))).alias("whole_digits"),
            F.max(length(regexp_extract("value", r"\.([0-9]+)", 1))).alias("decimals"),
            F.min("position").alias("position"),
        )
    )


def countries(files: CsvFiles) -> DataFrame:
    """Return the country list with the warehouse column names."""
    records = get_table_records(files, "countries", list(COUNTRY_COLUMN_RENAMES))
    return records.select("fiscal_year", "geolevel", "fields.*").withColumnsRenamed(
        COUNTRY_COLUMN_RENAMES
    )


def get_exported_country_levels(files: CsvFiles, country: str) -> DataFrame:
    """Return a country's rows from the levels exports, with level numbers parsed as integers."""
    records = get_table_records(files, "levels", LEVELS_COLUMNS)
    return (
        with_country_names(records.select(col("file").alias("source"), "fields.*"))
        .where(col("countryname") == country)
        .select(
            "source",
            *COUNTRY_COLUMNS,
            *[parse_count(name).alias(name) for name in LEVEL_LABELS],
        )
    )


def diff_org_units(files: CsvFiles, old_year: str, new_year: str) -> DataFrame:
    """Return the org units opened, closed, renamed or moved between two fiscal years' exports."""
    columns = ["orgunit_internal_id", "orgunit_name", "orgunit_parent_internal_id"]
    attributes = struct(
        col("fields.orgunit_name").alias("name"),
        col("fields.orgunit_parent_internal_id").alias("parent_uid"),
    )

    def get_attributes(year: str) -> Column:
        return F.min(when(col("fiscal_year") == year, attributes))

    is_renamed = ~equal_null("old.name", "new.name")
    is_moved = ~equal_null("old.parent_uid", "new.parent_uid")
    change_type = (
        when(isnull("old"), "opened")
        .when(isnull("new"), "closed")
        .when(is_renamed & is_moved, "renamed and moved")
        .when(is_renamed, "renamed")
        .when(is_moved, "moved")
    )
    return (
        get_table_records(files, "orgunits", columns)
        .where(col("fiscal_year").isin(old_year, new_year))
        .groupBy(col("fields.orgunit_internal_id").alias("orgunit_uid"))
        .agg(
            get_attributes(old_year).alias("old"), get_attributes(new_year).alias("new")
        )
        .select(
            "orgunit_uid",
            change_type.alias("change"),
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
            col("old.parent_uid").alias("old_parent_uid"),
            col("new.parent_uid").alias("new_parent_uid"),
        )
        .dropna(subset=["orgunit_uid", "change"])
    )
