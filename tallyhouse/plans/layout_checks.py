"""Pre-flight schema checks for landed files. Only the headers are read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions import csv
from tallyhouse.functions.text import join_or_null
from tallyhouse.operators import inbox
from tallyhouse.plans.published_load import RESERVED_COLUMNS
from tallyhouse.sources import releases
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing


def check_submissions(
    spark: SparkSession,
    folder: object,
    expected_period: str,
    file_pattern: str | None = None,
) -> DataFrame:
    """Run the quarterly job's structure check on the partner files it would ingest.

    A file with an unreadable header is listed with ``usable`` false and nulls for the other results.
    """
    listing = Listing(spark, folder)
    files = CsvFiles.headers_only(
        listing, inbox.is_submission(expected_period, file_pattern)
    )
    unreadable = listing.files.where(col("file").isin(*files.unreadable)).select(
        col("file").alias("file_name"), lit(False).alias("usable")
    )
    return inbox.structure_check(files).unionByName(
        unreadable, allowMissingColumns=True
    )


def check_releases(
    spark: SparkSession,
    folder: object,
    patterns: Mapping[str, str],
    dialect: csv.Dialect = csv.TABS,
) -> DataFrame:
    """List the release files a load would select, with their extra and missing columns.

    ``refusal`` gives the reason a file's header would be rejected. The load may still reject other
    files for their values. A dataset with no file also gets a row. No warehouse is accessed.
    """
    latest_files = releases.check_latest_headers(
        Listing(spark, folder), patterns, dialect, RESERVED_COLUMNS
    )
    files = releases.release_files_to_df(spark, latest_files).drop(
        "n_records", "last_year", "current_year"
    )
    array_cols = ("further_columns", "missing_columns")
    return files.withColumns({name: join_or_null(col(name)) for name in array_cols})
