"""Transformations for data sets, data elements and their age and sex disaggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, substring_index, when

from tallyhouse.scale.sizing import broadcast_if_small, lookup

# Results data set names start with this prefix; those of past years also include the fiscal year.
RESULTS_PREFIX = "MER Results"
PAST_YEAR_MARKER = "FY"


def classify_elements(element_combos: DataFrame) -> DataFrame:
    """Split each data set name into source and category, and classify it as targets or results."""
    name_parts = split("dataset", ": ")
    source = get(name_parts, 0)
    return element_combos.select(
        "dataset",
        source.alias("source"),
        get(name_parts, 1).alias("category"),
        when(source.contains("Target"), "Targets").otherwise("Results").alias("type"),
        "dataelementuid",
        "code",
        "dataelement",
        "shortname",
        "dataelementdesc",
        "categoryoptioncombouid",
        "categoryoptioncombocode",
        "categoryoptioncombo",
        "datasetuid",
    )


def select_current_data_sets(data_sets: DataFrame) -> DataFrame:
    """Return the results data sets that are currently in use."""
    name = col("name")
    return data_sets.where(
        name.startswith(RESULTS_PREFIX) & ~name.contains(PAST_YEAR_MARKER)
    )


def current_combos(data_sets: DataFrame, element_combos: DataFrame) -> DataFrame:
    """Return the element combos of current data sets. Data sets without elements yield no rows."""
    current_uids = select_current_data_sets(data_sets).select(
        col("uid").alias("datasetuid")
    )
    return element_combos.join(
        broadcast_if_small(current_uids), "datasetuid", "left_semi"
    )


def element_view(combos: DataFrame) -> DataFrame:
    """Select element and combo ids with their display names, keeping duplicates."""
    return combos.select(
        "dataelementuid",
        col("shortname").alias("dataelement"),
        "categoryoptioncombouid",
        "categoryoptioncombo",
    )


def deduplicate_element_view(view: DataFrame) -> DataFrame:
    """Deduplicate an :func:`element_view` by id pair, taking the minimum of each name column."""
    min_names = [
        F.min(name).alias(name) for name in ("dataelement", "categoryoptioncombo")
    ]
    return view.groupBy("dataelementuid", "categoryoptioncombouid").agg(*min_names)


def get_distinct_element_pairs(combos: DataFrame) -> DataFrame:
    """Return the distinct element and combo id pairs, using the flat-file column names."""
    return combos.select(
        col("dataelementuid").alias("dataelement"),
        col("categoryoptioncombouid").alias("categoryoptioncombo"),
    ).distinct()


def get_element_indicators(element_combos: DataFrame) -> DataFrame:
    """Map each named ``dataelement`` to its ``indicator``, the first word of its short name."""
    return (
        element_combos.where("shortname is not null")
        .groupBy(col("dataelementuid").alias("dataelement"))
        .agg(substring_index(F.min("shortname"), " ", 1).alias("indicator"))
    )


def with_indicator(
    rows: DataFrame, element_combos: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``indicator`` column by joining on ``dataelement``."""
    return rows.join(lookup(get_element_indicators(element_combos)), "dataelement", how)


def filter_by_indicators(
    rows: DataFrame, element_combos: DataFrame, *indicators: str
) -> DataFrame:
    """Keep only rows whose data element belongs to one of the given indicators."""
    elements = get_element_indicators(element_combos).where(
        col("indicator").isin(*indicators)
    )
    return rows.join(lookup(elements), "dataelement", "left_semi")


def parse_age_and_sex(element_combos: DataFrame) -> DataFrame:
    """``age_band`` and ``sex`` of each ``categoryoptioncombo`` named like "15-19, Female"."""
    return (
        element_combos.groupBy("categoryoptioncombouid")
        .agg(split(F.min("categoryoptioncombo"), ", ", 2).alias("parts"))
        .where(size("parts") == 2)
        .select(
            col("categoryoptioncombouid").alias("categoryoptioncombo"),
            get("parts", 0).alias("age_band"),
            get("parts", 1).alias("sex"),
        )
    )
