"""Intake checks for reporting periods, mechanism ids and missing submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import quarter_end, utc_date
from tallyhouse.functions.text import is_blank, join_sorted_distinct
from tallyhouse.operators.mechanisms import filter_active_mechanisms
from tallyhouse.operators.references import References
from tallyhouse.scale.sequences import with_rank
from tallyhouse.scale.sizing import broadcast_if_small, distinct_labels, lookup

_MECHANISM_COLUMN = "attributeoptioncombo"


def _count_per_file_and_overall(rows: DataFrame, column: str) -> DataFrame:
    """Count rows by ``column`` per file, with expected-period totals under a null ``file_id``."""
    counts = rows.groupBy("expected_period", "file_id", column).agg(
        count("*").alias("n_rows")
    )
    return (
        counts.withColumn("file_id", explode(array("file_id", lit(None))))
        .groupBy("expected_period", "file_id", column)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_rows")).otherwise(0))


def check_periods(rows: DataFrame) -> DataFrame:
    """Check that each file, and each collection overall, contains only the expected period."""
    is_expected = equal_null("period", "expected_period")
    return (
        _count_per_file_and_overall(rows, "period")
        .groupBy("expected_period", "file_id")
        .agg(
            count("*").alias("n_periods"),
            join_sorted_distinct("period").alias("periods"),
            (count("*") == 1).alias("single_period"),
            bool_or(is_expected).alias("expected_present"),
            _count_rows_where(~is_expected).alias("n_other"),
        )
    )


def _get_active_uids(references: References) -> DataFrame:
    active = filter_active_mechanisms(
        references.tables["mechanisms"], references.run_date
    )
    return lookup(active.select(col("uid").alias(_MECHANISM_COLUMN)).distinct())


def check_partners(rows: DataFrame, references: References) -> DataFrame:
    """Check whether any, and whether all, mechanism ids are active, per file and collection."""
    is_known = isnotnull("is_known")
    return (
        _count_per_file_and_overall(rows, _MECHANISM_COLUMN)
        .join(
            _get_active_uids(references).withColumn("is_known", lit(True)),
            _MECHANISM_COLUMN,
            "left",
        )
        .groupBy("expected_period", "file_id")
        .agg(
            count("*").alias("n_uids"),
            bool_or(is_known).alias("any_known"),
            bool_and(is_known).alias("all_known"),
            _count_rows_where(is_known).alias("n_known_rows"),
            join_sorted_distinct(when(~is_known, col(_MECHANISM_COLUMN))).alias(
                "invalid_uids"
            ),
        )
    )


def find_invalid_partners(rows: DataFrame, references: References) -> DataFrame:
    """Return unroutable mechanism ids with the reason and the affected row and file counts."""
    unrouted = (
        rows.join(references.lookup("routes"), _MECHANISM_COLUMN, "left_anti")
        .groupBy("expected_period", _MECHANISM_COLUMN)
        .agg(count("*").alias("n_rows"), count_distinct("file_id").alias("n_files"))
    )

    def count_by_uid(register: DataFrame, alias: str) -> DataFrame:
        counts = register.groupBy(col("uid").alias(_MECHANISM_COLUMN)).agg(
            count("*").alias(alias)
        )
        return broadcast_if_small(counts)

    reason = (
        when(is_blank(_MECHANISM_COLUMN), "missing")
        .when(isnull("n_registered"), "not registered")
        .when(isnull("n_active"), "inactive")
        .when(col("n_active") > 1, "ambiguous")
        .otherwise("unnamed")
    )
    registered_counts = count_by_uid(references.tables["mechanisms"], "n_registered")
    return (
        unrouted.join(registered_counts, _MECHANISM_COLUMN, "left")
        .join(
            count_by_uid(references.active_mechanisms, "n_active"),
            _MECHANISM_COLUMN,
            "left",
        )
        .select(
            "expected_period",
            _MECHANISM_COLUMN,
            reason.alias("reason"),
            "n_rows",
            "n_files",
        )
    )


def count_rows_per_output(rows: DataFrame, references: References) -> DataFrame:
    """Count the rows and mechanism ids routed to each output label ``im``."""
    return (
        rows.groupBy(_MECHANISM_COLUMN)
        .agg(count("*").alias("n_rows"))
        .join(references.lookup("routes"), _MECHANISM_COLUMN)
        .groupBy("im")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_uids"))
    )


def derive_reporting_status(has_submitted: Column, is_expected: Column) -> Column:
    """Return a mechanism's reporting status, or null if it neither reported nor was expected to."""
    return (
        when(has_submitted & is_expected, "reported")
        .when(has_submitted, "should not report")
        .when(is_expected, "did not report")
    )


def _explode_periods(rows: DataFrame, periods: Sequence[str] | None) -> Column:
    periods = distinct_labels(rows, "expected_period") if periods is None else periods
    return explode(lit(list(periods)).cast("array<string>")).alias("expected_period")


def _build_statuses(
    rows: DataFrame, references: References, period_col: Column
) -> DataFrame:
    submitted = rows.select("expected_period", _MECHANISM_COLUMN).distinct()
    status = derive_reporting_status(isnotnull(_MECHANISM_COLUMN), col("expected"))
    return (
        references.expectations.select("*", period_col)
        .join(
            submitted.withColumn("uid", col(_MECHANISM_COLUMN)),
            ["expected_period", "uid"],
            "left",
        )
        .select(
            "expected_period",
            _MECHANISM_COLUMN,
            col("uid").alias("mech_uid"),
            "mech_name",
            "mech_shortname",
            status.alias("status"),
        )
        .where("status is not null")
    )


def get_reporting_status(
    rows: DataFrame, references: References, periods: Sequence[str] | None = None
) -> DataFrame:
    """List active mechanisms that reported, failed to report or reported unexpectedly, per period.

    ``periods`` defaults to the distinct expected periods in ``rows``.
    """
    return _build_statuses(rows, references, _explode_periods(rows, periods))


def pending_partners(
    rows: DataFrame, references: References, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return a reminder list of expected partners that have not reported, per period."""
    period_col = _explode_periods(rows, periods)
    is_pending = isnull(_MECHANISM_COLUMN)
    summary = (
        _build_statuses(rows, references, period_col)
        .where("status != 'should not report'")
        .groupBy("expected_period")
        .agg(
            size(collect_set("mech_uid")).alias("n_expected"),
            size(collect_set(when(is_pending, col("mech_uid")))).alias("n_pending"),
            join_sorted_distinct(when(is_pending, col("mech_shortname"))).alias(
                "pending"
            ),
        )
    )
    return (
        rows.sparkSession.range(1)
        .select(period_col)
        .join(summary, "expected_period", "left")
        .select(
            "expected_period",
            zeroifnull("n_expected").cast("bigint").alias("n_expected"),
            zeroifnull("n_pending").cast("bigint").alias("n_pending"),
            "pending",
        )
    )


def compute_timeliness(rows: DataFrame) -> DataFrame:
    """Compute each mechanism's reporting lag after quarter end and days spent on corrections."""
    arrivals = (
        rows.where(isnotnull(_MECHANISM_COLUMN))
        .groupBy("expected_period", _MECHANISM_COLUMN)
        .agg(
            count_distinct("file_id").alias("n_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    first_received_date = utc_date("first_received")
    timeliness = arrivals.withColumns(
        {
            "days_to_first": datediff(
                first_received_date, quarter_end("expected_period")
            ),
            "days_correcting": datediff(utc_date("last_received"), first_received_date),
        }
    )
    return with_rank(
        timeliness, "arrival_rank", ["first_received"], keys=["expected_period"]
    )
