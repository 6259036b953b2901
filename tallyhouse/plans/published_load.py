"""Load the latest releases of the published structured datasets into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.functions import csv
from tallyhouse.notices import log_row_warnings
from tallyhouse.operators.published import (
    BY_AREA,
    ESTIMATES,
    Release,
    get_latest_releases,
)
from tallyhouse.scale.sizing import collect_bounded, lookup
from tallyhouse.scale.skew import repartition_by_range, is_large, estimate_row_count
from tallyhouse.sources import releases
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.releases import ALL_UNITS, ReleaseFile
from tallyhouse.sources.stored_exports import TABLE_BY_DATASET
from tallyhouse.sources.table_folders import PartitionSpec
from tallyhouse.sources.warehouse import Warehouse, TableWrite

logger = logging.getLogger(__name__)

# Audit tables for file loads: selected and rejected files, and records or values that failed to load.
FILES_TABLE = "published_files"
PROBLEMS_TABLE = "published_problems"
YEAR_PARTITIONING = PartitionSpec("fiscal_year", "20[0-9]{2}")
# The operating unit of a stored row's source file.
FILE_UNIT_COLUMN = "_file_unit"
# Extra columns in a file are never stored under these names.
RESERVED_COLUMNS = (
    "table_name",
    "dataset",
    "released_at",
    FILE_UNIT_COLUMN,
    *YEAR_PARTITIONING.reserved_names,
)


def load_published(
    structured_df: DataFrame, warehouse: Warehouse, country: str
) -> dict[str, Release]:
    """Overwrite the three published tables with the country's rows from the latest releases.

    Results are filtered to the current fiscal year, which is the maximum year in the latest
    planning-area release. Estimates are kept for all years. Returns the releases used, by dataset.
    """
    latest_releases = get_latest_releases(structured_df, *TABLE_BY_DATASET)
    year = latest_releases[BY_AREA].fiscal_year if BY_AREA in latest_releases else None

    def build_dataset_df(dataset: str) -> DataFrame:
        predicate = (
            latest_releases[dataset].condition
            if dataset in latest_releases
            else lit(False)
        )
        if dataset != ESTIMATES:
            predicate &= col("fiscal_year") == year
        return structured_df.where(predicate & (col("country") == country)).drop(
            "dataset"
        )

    load_metadata = {
        "country": country,
        "fiscal_year": year,
        "releases": {
            name: release.released_at.isoformat()
            for name, release in latest_releases.items()
        },
    }
    writes = [
        _build_overwrite(dataset, build_dataset_df(dataset))
        for dataset in TABLE_BY_DATASET
    ]
    warehouse.commit(
        *writes, drop=(FILES_TABLE, PROBLEMS_TABLE), published=load_metadata
    )
    logger.info("Loaded the published datasets: %s", load_metadata)
    return latest_releases


def load_published_files(
    folder: object,
    patterns: Mapping[str, str],
    warehouse: Warehouse,
    countries: Collection[str] | None = None,
    dialect: csv.Dialect = csv.TABS,
) -> list[ReleaseFile]:
    """Overwrite the three published tables from a folder's latest release files; return the files.

    ``patterns`` maps each dataset to a regular expression to search for in file names. If it has a
    capture group, the group identifies the operating unit, and the latest file is selected per
    unit. Results are filtered to the maximum fiscal year in the unit's planning-area file;
    estimates are kept for all years. Rows whose country is null or not in ``countries`` are dropped.

    Every column of a file is stored: declared columns with their types, extra columns as raw
    strings. A file is rejected if it cannot be read, or if a column used to filter its rows is
    missing or entirely unparseable. The existing rows for its table and unit are then retained, as
    is the whole table of a dataset that has no file.

    The ``published_files`` table lists the files with their years, columns and rejection reasons.
    Ragged records are dropped, and values that cannot be cast losslessly become null. The raw text
    of both is written to ``published_problems``.
    """
    spark = warehouse.spark
    selected_files, records_df = releases.read_latest_files(
        Listing(spark, folder), patterns, dialect, RESERVED_COLUMNS
    )
    stored_years = _get_latest_stored_years(warehouse)
    _set_current_years(selected_files, stored_years)
    country = col("fields.country")
    country_filter = (
        country.isNotNull() if countries is None else country.isin([*countries])
    )

    def build_dataset_df(dataset: str) -> DataFrame:
        files = [file for file in selected_files if file.dataset == dataset]
        accepted_df = _get_accepted_rows(
            records_df.where(country_filter),
            [file for file in files if not file.refusal],
        )
        rejected_units = [file.unit for file in files if file.refusal]
        if not rejected_units or TABLE_BY_DATASET[dataset] not in warehouse:
            return accepted_df
        retained_df = _stored(warehouse, TABLE_BY_DATASET[dataset]).where(
            _matches_units(rejected_units)
        )
        return accepted_df.unionByName(retained_df, allowMissingColumns=True)

    problems_df = records_df.where("problem is not null").select("file", "problem.*")
    files_df = releases.release_files_to_df(
        spark, [file for file in selected_files if file.file]
    ).coalesce(1)
    warehouse.commit(
        *[
            _build_overwrite(dataset, build_dataset_df(dataset))
            for dataset in TABLE_BY_DATASET
        ],
        TableWrite(FILES_TABLE, files_df, "overwrite"),
        TableWrite(PROBLEMS_TABLE, problems_df, "overwrite"),
        published=None,
    )
    _log_change_warnings(selected_files, stored_years, patterns)
    log_row_warnings(
        warehouse.read(PROBLEMS_TABLE), "Line {line_no} of {file} has {problem}"
    )
    return selected_files


def read_published(warehouse: Warehouse) -> DataFrame:
    """Union the three published tables, keeping all columns and adding each row's ``table_name``."""
    table_dfs = [
        warehouse.read(table)
        .select(lit(table).alias("table_name"), "*")
        .drop(FILE_UNIT_COLUMN)
        for table in TABLE_BY_DATASET.values()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )


def _build_overwrite(dataset: str, df: DataFrame) -> TableWrite:
    """Build an overwrite of the dataset's table, partitioned by fiscal year.

    Each write task sorts its rows by year, so it gets a bounded number of rows rather than a whole
    input split. Results usually cover a single year; setting it as a literal avoids both the sort
    and the shuffle.
    """
    n_rows = estimate_row_count(df)
    years_df = df.select("fiscal_year").distinct()
    if (
        dataset != ESTIMATES
        and is_large(n_rows)
        and len(year_rows := years_df.take(2)) == 1
    ):
        year = lit(year_rows[0].fiscal_year).cast(df.schema["fiscal_year"].dataType)
        df = df.withColumn("fiscal_year", year)
    else:
        row_hash = xxhash64(*releases.get_expected_schema().names)
        df = repartition_by_range(
            df, n_rows, "fiscal_year", "psnuuid", "orgunituid", row_hash
        )
    return TableWrite(
        TABLE_BY_DATASET[dataset], df, "overwrite", by=YEAR_PARTITIONING, shuffle=False
    )


def _stored(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table, defaulting the file unit to ``operatingunit`` if it was not loaded from files."""
    df = warehouse.read(table)
    return (
        df
        if FILE_UNIT_COLUMN in df.columns
        else df.withColumn(FILE_UNIT_COLUMN, df.operatingunit)
    )


def _matches_units(units: Collection[str]) -> Column:
    return lit(True) if ALL_UNITS in units else col(FILE_UNIT_COLUMN).isin(*units)


def _get_accepted_rows(
    records_df: DataFrame, accepted_files: Sequence[ReleaseFile]
) -> DataFrame:
    """Return the rows to store from one dataset's accepted files, with the union of their columns."""
    extra_columns = dict.fromkeys(
        name for file in accepted_files for name in file.further_columns
    )
    column_names = [*releases.get_expected_schema().names, *extra_columns]
    is_current_year = col("fields.fiscal_year") == col("current_year")
    return (
        records_df.where("not ragged")
        .join(
            lookup(
                releases.release_files_to_df(records_df.sparkSession, accepted_files)
            ),
            "file",
        )
        .where((col("dataset") == ESTIMATES) | is_current_year)
        .select(
            col("modified_at").alias("released_at"),
            *[col("fields")[name].alias(name) for name in column_names],
            col("unit").alias(FILE_UNIT_COLUMN),
        )
    )


def _get_latest_stored_years(warehouse: Warehouse) -> dict[tuple[str, str], int | None]:
    """Return the latest stored fiscal year for each dataset and operating unit."""
    stored_dfs = [
        _stored(warehouse, table).select(
            lit(dataset).alias("dataset"), FILE_UNIT_COLUMN, "fiscal_year"
        )
        for dataset, table in TABLE_BY_DATASET.items()
        if table in warehouse
    ]
    if not stored_dfs:
        return {}
    years_df = (
        reduce(DataFrame.union, stored_dfs)
        .groupBy("dataset", FILE_UNIT_COLUMN)
        .max("fiscal_year")
    )
    return {(dataset, unit): year for dataset, unit, year in collect_bounded(years_df)}


def _set_current_years(
    selected_files: Sequence[ReleaseFile], stored_years: Mapping
) -> None:
    """Set each results file's current year from its unit's planning-area file. If that file is
    rejected and has no year, fall back to the year of the retained rows."""
    area_file_by_unit = {
        file.unit: file for file in selected_files if file.dataset == BY_AREA
    }
    for file in selected_files:
        area_file = area_file_by_unit.get(file.unit, area_file_by_unit.get(ALL_UNITS))
        if file.dataset == ESTIMATES or area_file is None:
            continue
        file.current_year = area_file.last_year
        if area_file.refusal and area_file.last_year is None:
            file.current_year = stored_years.get((BY_AREA, file.unit))


def _log_change_warnings(
    selected_files: Sequence[ReleaseFile],
    stored_years: Mapping,
    patterns: Mapping[str, str],
) -> None:
    for release_file in selected_files:
        if release_file.file is None:
            logger.warning(
                "No file matches %s, for %s",
                patterns[release_file.dataset],
                release_file.dataset,
            )
        elif release_file.refusal:
            logger.warning(
                "%s %s and is refused; the stored rows stay",
                release_file.file,
                release_file.refusal,
            )
        elif not release_file.n_records or (
            release_file.dataset != ESTIMATES and release_file.current_year is None
        ):
            logger.warning(
                "%s gives no rows: it has no records or no current year",
                release_file.file,
            )
        if release_file.further_columns:
            logger.warning(
                "%s has the further columns %s",
                release_file.file,
                release_file.further_columns,
            )
        if release_file.missing_columns:
            logger.warning(
                "%s lacks the columns %s",
                release_file.file,
                release_file.missing_columns,
            )
    covered_keys = {
        (release_file.dataset, release_file.unit) for release_file in selected_files
    }
    for dataset, unit in stored_years:
        if covered_keys.isdisjoint([(dataset, unit), (dataset, ALL_UNITS)]):
            logger.warning(
                "%s has no file for %s any more; its rows are dropped", dataset, unit
            )
