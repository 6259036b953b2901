"""File-level checks: summarise validation findings and check ids against each year's exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lpad,
    when,
)

from tallyhouse.functions.dates import fiscal_year, quarter_index
from tallyhouse.functions.text import join_or_null, true_condition_names
from tallyhouse.operators import rules, validation
from tallyhouse.operators.quality import PLACEMENT_CHECKS, with_placement_flags
from tallyhouse.operators.references import References
from tallyhouse.scale.skew import colocate_if_large
from tallyhouse.sources.storage import materialize

# For each export table, maps its id columns to the corresponding flat-file columns.
EXPORT_ID_COLUMNS = {
    "orgunits": {"orgunit_internal_id": "orgunit"},
    "mechanisms": {"uid": "attributeoptioncombo"},
    "datasets": {
        "dataelementuid": "dataelement",
        "categoryoptioncombouid": "categoryoptioncombo",
    },
}


def summarise_file_findings(flat_rows: DataFrame, references: References) -> DataFrame:
    """Return one row per file with the failure count for each check and a ``clean`` flag.

    A file is clean only if it has no errors, warnings, placement failures or rule violations.
    """
    tables = references.tables
    placement_tables = (tables["org_units"], tables["org_levels"], tables["mechanisms"])
    pruned = flat_rows.drop("file_name", "line_no", "received_at")
    # Check placement while the rows are still partitioned by org unit to avoid another shuffle.
    flagged = with_placement_flags(
        validation.validate_rows(pruned, references), *placement_tables
    )
    checked_rows = materialize(flagged)

    row_checks = (
        *validation.ERROR_CHECKS,
        *validation.WARNING_CHECKS,
        *PLACEMENT_CHECKS,
    )
    check_counts = checked_rows.groupBy("file_id").agg(
        count("*").alias("n_rows"),
        *[count_if(check).alias(f"n_{check}") for check in row_checks],
    )
    valid_rows = colocate_if_large(validation.get_valid_rows(checked_rows), "orgunit")
    violation_counts = (
        rules.find_violations(valid_rows, tables["validation_rules"])
        .groupBy("file_id")
        .agg(count("*").alias("n_rule_violation"))
    )
    failed_checks = true_condition_names(
        {check: col(f"n_{check}") > 0 for check in (*row_checks, "rule_violation")}
    )
    return (
        check_counts.join(violation_counts, "file_id", "left")
        .fillna({"n_rule_violation": 0})
        .withColumn("failed_checks", join_or_null(failed_checks))
        .withColumn("clean", isnull("failed_checks"))
    )


def check_ids_by_fiscal_year(
    flat_rows: DataFrame, exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per file and export table by whether their ids appear in the exports for the
    expected period's fiscal year, only for other years, or not at all.

    ``exports`` maps each table in :data:`EXPORT_ID_COLUMNS` to a DataFrame with ``fiscal_year``
    and the id columns.
    """
    year = fiscal_year(quarter_index("expected_period"))
    year_suffix = lpad((year % 100).cast("string"), 2, "0")
    file_keys = ["expected_period", "file_id"]
    in_expected_year = coalesce(array_contains("years", col("fiscal_year")), lit(False))
    count_conditions = {
        "n_rows": lit(True),
        "n_listed": in_expected_year,
        "n_other_year": isnotnull("years") & ~in_expected_year,
        "n_unknown": isnull("years"),
    }
    count_exprs = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]

    def check_against_export(table: str) -> DataFrame:
        join_keys = list(EXPORT_ID_COLUMNS[table].values())
        records = exports[table].withColumnsRenamed(EXPORT_ID_COLUMNS[table])
        years = (
            records.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(collect_set("fiscal_year"))
        )
        # Pre-aggregate to one row per file and id so that hot keys do not skew the join.
        return (
            flat_rows.groupBy(*file_keys, *join_keys)
            .count()
            .join(years.toDF(*join_keys, "years"), join_keys, "left")
            .withColumn("fiscal_year", concat(lit("FY"), year_suffix))
            .groupBy(*file_keys, lit(table).alias("tablename"), "fiscal_year")
            .agg(*count_exprs)
        )

    return reduce(DataFrame.union, map(check_against_export, EXPORT_ID_COLUMNS))
