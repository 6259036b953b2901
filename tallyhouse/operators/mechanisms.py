"""Mechanism register transformations: active filtering, short names and output routing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc_nulls_last,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    trim,
    when,
)

from tallyhouse.functions.dates import parse_iso_or_compact_date
from tallyhouse.functions.text import (
    extract_or_null,
    join_sorted_distinct,
    replace_first,
    word_count,
)
from tallyhouse.scale.sequences import with_rank
from tallyhouse.scale.sizing import broadcast_if_small

# Placeholder names that do not identify a real partner.
PLACEHOLDER_PARTNER_PATTERN = "Dedupe|TBD"
TBD_PARTNER = "TBD"

# Patterns for parsing the mechanism text, which is usually "code - award - title".
AWARD_PATTERN = "- ([A-Za-z0-9]+) -"
AWARD_PLACEHOLDER_PATTERN = "(?s)- TBDaward.* - "
LEADING_DASHES_PATTERN = r"\A(-(?= ))?( +-){0,3}"

# Names with at most this many words are not truncated.
SHORT_NAME_WORDS = 3


def filter_active_mechanisms(register: DataFrame, run_date: date) -> DataFrame:
    """Return register rows with a non-placeholder partner and an end date after the run date."""
    has_partner = ~col("partner").rlike(PLACEHOLDER_PARTNER_PATTERN)
    return register.where(
        has_partner & (parse_iso_or_compact_date("enddate") > lit(run_date))
    )


def with_short_names(mechanisms: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``mech_shortname`` after ``mech_name``.

    The roster's short name takes precedence. The fallbacks, in order, are the text in the name's
    parentheses, the full name if it is short, and the code plus the name's first two words. Short
    names are null if the ``mech_code`` or ``mech_name`` column is missing.
    """
    if not {"mech_code", "mech_name"} <= set(mechanisms.columns):
        return mechanisms.withColumn("mech_shortname", lit(None).cast("string"))

    name = col("mech_name")
    code = col("mech_code")
    truncated_name = concat(code, lit(" - "), substring_index(name, " ", 2), lit("..."))
    short_name = coalesce(
        "roster_name",
        when(name.isNull(), code),
        extract_or_null(name, r"\(([^\n]*)\)"),
        when(word_count(name) <= SHORT_NAME_WORDS, name),
        truncated_name,
    )
    columns: list = list(mechanisms.columns)
    columns.insert(columns.index("mech_name") + 1, short_name.alias("mech_shortname"))
    roster_names = roster.select("mech_code", col("short_name").alias("roster_name"))
    return mechanisms.join(
        broadcast_if_small(roster_names), "mech_code", "left"
    ).select(*columns)


def active_mechanisms(
    register: DataFrame, roster: DataFrame, run_date: date
) -> DataFrame:
    """Return the active register rows with their short names, preserving duplicates."""
    renames = {
        "code": "mech_code",
        "mechanism": "mech_name",
        "partner": "prime_partner_name",
    }
    available_columns = [
        col(old).cast("string").alias(renames[old])
        for old in renames
        if old in register.columns
    ]
    return with_short_names(
        filter_active_mechanisms(register, run_date).select("uid", *available_columns),
        roster,
    )


def build_output_routes(active: DataFrame) -> DataFrame:
    """Map each ``attributeoptioncombo`` with exactly one active row to its output label ``im``."""
    label = replace_first(replace_first("mech_shortname", lit("&"), "and"), lit(":"))
    return (
        active.groupBy(col("uid").alias("attributeoptioncombo"))
        .agg(
            count("*").alias("n_rows"), F.min("mech_shortname").alias("mech_shortname")
        )
        .where("n_rows = 1 and mech_shortname is not null")
        .select("attributeoptioncombo", label.alias("im"))
    )


def with_expected_flag(active: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``expected``: whether the roster expects flat files under the mechanism's short name."""
    expected_names = roster.where("expected").select(
        col("short_name").alias("mech_shortname"), "expected"
    )
    flagged = active.join(
        broadcast_if_small(expected_names.distinct()), "mech_shortname", "left"
    )
    return flagged.fillna({"expected": False})


def short_name_directory(active: DataFrame) -> DataFrame:
    """Rank the short names and list the mechanisms that would share each name's output."""
    short_names = active.groupBy("mech_shortname").agg(
        size(collect_set("uid")).cast("bigint").alias("n_uids"),
        join_sorted_distinct("uid").alias("uids"),
    )
    return with_rank(
        short_names, "position", [asc_nulls_last("mech_shortname")]
    ).select(
        "mech_shortname",
        "position",
        "n_uids",
        "uids",
        (col("n_uids") > 1).alias("shared"),
    )


def clean_register(register: DataFrame) -> DataFrame:
    """Rename columns for reporting and parse the mechanism text into award number and name."""
    text = replace(replace_first("mechanism", "mech_code"), lit("\n"))
    award_number = when(col("partner").startswith(TBD_PARTNER), None).otherwise(
        regexp_extract("text", AWARD_PATTERN, 1)
    )
    text_without_award = coalesce(
        replace_first("text", "award_number"),
        regexp_replace("text", AWARD_PLACEHOLDER_PATTERN, ""),
    )
    return (
        register.withColumn("mech_code", col("code").cast("string"))
        .withColumn("text", text)
        .withColumn("award_number", award_number)
        .select(
            "uid",
            "mech_code",
            trim(regexp_replace(text_without_award, LEADING_DASHES_PATTERN, "")).alias(
                "mech_name"
            ),
            "award_number",
            "mechanism",
            "fiscal_year",
            "geolevel",
            col("partner").alias("prime_partner_name"),
            col("primeid").alias("prime_partner_uid"),
            col("agency").alias("funding_agency"),
            col("ou").alias("operatingunit"),
            "startdate",
            "enddate",
        )
    )


def with_sort_rank(cleaned: DataFrame) -> DataFrame:
    """Add ``sort_rank``, ordering cleaned rows by agency, operating unit, start date and name."""
    sort_order = [
        desc_nulls_last("funding_agency"),
        asc_nulls_last("operatingunit"),
        desc_nulls_last("startdate"),
        asc_nulls_last("mech_name"),
    ]
    return with_rank(cleaned, "sort_rank", sort_order)
