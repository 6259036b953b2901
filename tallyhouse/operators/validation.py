"""Row-level validation of submissions, and the reports derived from it.

Each check is evaluated independently and becomes a boolean column. An error rejects the row; a
warning does not. Reference tables are deduplicated on their join keys first, so no join fans out.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    equal_null,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.numbers import parse_number, is_number
from tallyhouse.functions.text import is_blank, join_or_null, true_condition_names
from tallyhouse.layout import CELL_IDS, FLAT_COLUMNS
from tallyhouse.operators.references import References
from tallyhouse.scale.sizing import hint_shuffle_hash
from tallyhouse.scale.skew import flag_duplicates

ERROR_CHECKS = (
    "missing_key",
    "bad_period",
    "unknown_orgunit",
    "unknown_mechanism",
    "unknown_element_combo",
    "bad_value",
)
WARNING_CHECKS = ("negative_value", "duplicate_row")

# The output label for rows without a valid mechanism.
UNROUTED = "unrouted"


def is_rejected() -> Column:
    """Return whether a validated row has any error."""
    return expr(" or ".join(ERROR_CHECKS))


def is_imported_with_warning() -> Column:
    """Return whether a validated row has a warning but no errors."""
    return ~is_rejected() & expr(" or ".join(WARNING_CHECKS))


def format_error_names() -> Column:
    """Format a validated row's error names as a comma-separated string."""
    return concat_ws(", ", *[when(col(name), name) for name in ERROR_CHECKS])


def with_errors(
    rows: DataFrame, references: References, org_names: bool = False
) -> DataFrame:
    """Add the output label ``im`` and one flag column per error. Rows are checked independently.

    If ``org_names`` is set, the org unit lookup join also adds the org view's columns.
    """
    pairs = references.lookup("known_pairs").withColumn("pair_found", lit(True))
    units = hint_shuffle_hash(
        references.lookup("org_view" if org_names else "known_org_units")
    )
    units = units.withColumnRenamed("orgunituid", "orgunit")
    joined = (
        rows.join(units.withColumn("unit_found", lit(True)), "orgunit", "left")
        .join(pairs, ["dataelement", "categoryoptioncombo"], "left")
        .join(references.lookup("routes"), "attributeoptioncombo", "left")
    )
    return joined.select(
        *rows.columns,
        *units.drop("orgunit").columns,
        coalesce("im", lit(UNROUTED)).alias("im"),
        reduce(or_, map(is_blank, CELL_IDS)).alias("missing_key"),
        (~equal_null("period", "expected_period")).alias("bad_period"),
        isnull("unit_found").alias("unknown_orgunit"),
        isnull("im").alias("unknown_mechanism"),
        isnull("pair_found").alias("unknown_element_combo"),
        (~is_number("value")).alias("bad_value"),
    )


def with_warnings(rows: DataFrame) -> DataFrame:
    """Add one flag column per warning. Duplicate detection is the only shuffle in validation."""
    is_negative = col("value").startswith("-") & (parse_number("value") < 0)
    flagged = flag_duplicates(
        rows, "duplicate_row", ("file_id", *CELL_IDS), ("orgunit", "file_id")
    )
    return flagged.withColumn("negative_value", coalesce(is_negative, lit(False)))


def validate_rows(
    rows: DataFrame, references: References, org_names: bool = False
) -> DataFrame:
    """Add ``im`` and one flag column per error and per warning. See :func:`with_errors`."""
    return with_errors(with_warnings(rows), references, org_names)


def get_routed_rows(validated: DataFrame) -> DataFrame:
    """Return the rows whose mechanism maps to an output, regardless of other errors."""
    return validated.where("not unknown_mechanism")


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with no errors."""
    return validated.where(~is_rejected())


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows, with their error names in ``errors``."""
    return validated.where(is_rejected()).select(
        "im", "file_id", "line_no", *FLAT_COLUMNS, format_error_names().alias("errors")
    )


def annotate_rows(validated: DataFrame) -> DataFrame:
    """Return each row with its warning flags and alphabetized ``errors`` (null if none)."""
    errors = join_or_null(
        true_condition_names({name: col(name) for name in sorted(ERROR_CHECKS)})
    ).alias("errors")
    return validated.select(
        "im", "file_id", "line_no", *FLAT_COLUMNS, errors, *WARNING_CHECKS
    )


def explode_findings(validated: DataFrame) -> DataFrame:
    """Explode each row to one row per failed check (``test``), with its severity ``level``."""
    checks = (*ERROR_CHECKS, *WARNING_CHECKS)
    level = when(col("test").isin(*ERROR_CHECKS), "error").otherwise("warning")
    return (
        validated.where(" or ".join(checks))
        .withColumn(
            "test", explode(true_condition_names({name: col(name) for name in checks}))
        )
        .select("im", "test", level.alias("level"), "file_id", "line_no", *FLAT_COLUMNS)
    )


def summarise_findings(findings: DataFrame) -> DataFrame:
    """Count :func:`explode_findings` output per mechanism and check, with an example row."""
    row_values = [coalesce(name, lit("")) for name in FLAT_COLUMNS]
    source_location = [lit("in file"), "file_id", lit("on line"), "line_no"]
    example = concat_ws(" ", concat_ws(",", *row_values), *source_location)
    return findings.groupBy("im", col("test").alias("code"), "level").agg(
        count("*").alias("n_rows"), F.min(example).alias("example")
    )


def row_counts(validated: DataFrame, *keys: str) -> DataFrame:
    """Count parsed, imported and warned rows per group. ``delta`` is imported minus parsed."""
    counts = validated.groupBy(*keys).agg(
        count("*").alias("n_parsed"),
        count_if(~is_rejected()).alias("n_import"),
        count_if(is_imported_with_warning()).alias("n_warned"),
    )
    return counts.withColumn("delta", col("n_import") - col("n_parsed"))


def build_file_feedback(validated: DataFrame, violations: DataFrame) -> DataFrame:
    """Build one validation verdict per file, with a notice for its sender."""
    counts = validated.groupBy("file_id", "file_name").agg(
        count("*").alias("n_rows"),
        count_if(is_rejected()).alias("n_rejected"),
        count_if(is_imported_with_warning()).alias("n_warned"),
        *[count_if(name).alias(name) for name in ERROR_CHECKS],
    )
    # Defer min(file_name) to this step to keep string buffers out of the large aggregation.
    file_counts = counts.groupBy("file_id").agg(
        F.min("file_name").alias("file_name"),
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "n_rejected", "n_warned", *ERROR_CHECKS)
        ],
    )
    violation_counts = violations.groupBy("file_id").agg(
        count("*").alias("n_violations")
    )

    error_cols = sorted(ERROR_CHECKS)
    top_error_pos = array_position(array(*error_cols), greatest(*error_cols)).cast(
        "int"
    )
    has_errors = col("n_rejected") > 0
    verdict = (
        when(has_errors, "errors")
        .when(expr("n_warned > 0 or n_violations > 0"), "review")
        .otherwise("confirmed")
    )
    return (
        file_counts.join(violation_counts, "file_id", "left")
        .fillna({"n_violations": 0})
        .select(
            "file_id",
            "file_name",
            "n_rows",
            "n_rejected",
            "n_warned",
            "n_violations",
            when(has_errors, element_at(lit(error_cols), top_error_pos)).alias(
                "top_error"
            ),
            verdict.alias("verdict"),
        )
        .withColumn("notice", _format_notice())
    )


def _format_notice() -> Column:
    def format_if_nonzero(count_col: str, template: str, *extra_cols: str) -> Column:
        return when(col(count_col) > 0, format_string(template, count_col, *extra_cols))

    return concat_ws(
        " ",
        format_string("We received %s with %d row(s).", "file_name", "n_rows"),
        format_if_nonzero(
            "n_rejected", "Please correct %d rejected row(s), mostly %s.", "top_error"
        ),
        format_if_nonzero(
            "n_warned", "Please check %d row(s) that are negative or repeated."
        ),
        format_if_nonzero(
            "n_violations", "Site reports break a validation rule %d time(s)."
        ),
        when(col("verdict") == "confirmed", "All rows were accepted."),
    )
