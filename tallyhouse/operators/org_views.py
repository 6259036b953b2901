"""Reporting views of the org units, built from each unit's level, parent and grandparent.

The views assume a facility's parent is its community and its grandparent is its planning area. Use
:mod:`tallyhouse.operators.org_tree` to resolve the actual ancestors when levels are not adjacent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    when,
)

from tallyhouse.operators.levels import (
    LEVEL_LABELS,
    get_labelled_levels,
    get_level_labels,
)
from tallyhouse.scale.sizing import (
    broadcast_if_small,
    is_small,
    lookup,
    materialize_for_sizing,
)

GEOGRAPHY_COLUMNS = (
    "psnuuid",
    "psnu",
    "communityuid",
    "community",
    "facilityuid",
    "facility",
)

# Placeholder values for levels below the unit's own level.
ABOVE_LEVEL_UID = "~"
ABOVE_LEVEL_NAME = "Data reported above {} level"

# Source column prefix for the planning area, community and facility, by the unit's level label.
# If a level has several labels, the first match takes precedence.
_GEOGRAPHY_SOURCES = {
    "psnu": {
        "facility": "grandparent",
        "community": "orgunit_parent",
        "psnu": "orgunit",
    },
    "community": {"facility": "orgunit_parent", "community": "orgunit"},
    "facility": {"facility": "orgunit"},
}

_COUNTRY_COLUMNS = ("regionorcountry_code", "regionorcountry_name")
_UNIT_COLUMNS = ("orgunit_name", "orgunit_level", "orgunit_label")
_PARENT_COLUMNS = (
    "orgunit_parent_uid",
    "orgunit_parent_name",
    "orgunit_parent_level",
    "orgunit_parent_label",
)


def _with_levels(
    org_units: DataFrame, org_levels: DataFrame, keep_top: bool = False
) -> DataFrame:
    """Add the country's level numbers and a ``below_top`` flag for units below its top level.

    With ``keep_top``, the flag is true for every unit with a level and a country in ``org_levels``.
    """
    levels = org_levels.select(
        "countryuid", col("name3").alias("operatingunit"), *LEVEL_LABELS
    )
    renames = {
        "orgunit_internal_id": "orgunit_uid",
        "orgunit_parent_internal_id": "orgunit_parent_uid",
        "orgunit_parent": "orgunit_parent_name",
    }
    units = org_units.withColumnsRenamed(renames)
    levels = broadcast_if_small(levels.withColumn("listed", lit(True)))
    units = units.join(levels, "countryuid", "left")
    if keep_top:
        return units.withColumn("below_top", col("listed") & isnotnull("orgunit_level"))
    top_levels = org_units.groupBy("countryuid").agg(
        F.min("orgunit_level").alias("top_level")
    )
    is_below_top = col("orgunit_level") > col("top_level")
    return units.join(lookup(top_levels), "countryuid", "left").withColumn(
        "below_top", is_below_top
    )


def reshape_org_units(org_units: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Label each unit's level and the level above, and join its parent's columns as ``*_top``.

    Each country's top level is excluded. A level with two labels produces two rows. Units with a
    missing parent are kept, with ``parent_found`` set to false.
    """
    level = col("orgunit_level")
    labelled_units = (
        _with_levels(org_units, org_levels)
        .where("below_top")
        .withColumn("orgunit_label", explode_outer(get_level_labels(level)))
        .withColumn("orgunit_parent_label", explode_outer(get_level_labels(level - 1)))
        .withColumns(
            {
                "orgunit_level": level.cast("string"),
                "orgunit_parent_level": (level - 1).cast("string"),
            }
        )
    )
    parents = labelled_units.select(
        *[
            col(name).alias(f"{name}_top")
            for name in (
                "orgunit_uid",
                *_COUNTRY_COLUMNS,
                *_UNIT_COLUMNS,
                *_PARENT_COLUMNS,
            )
        ]
    )
    is_parent = col("orgunit_parent_uid") == col("orgunit_uid_top")
    return labelled_units.join(broadcast_if_small(parents), is_parent, "left").select(
        *_COUNTRY_COLUMNS,
        "orgunit_uid",
        *_UNIT_COLUMNS,
        *[f"{name}_top" for name in (*_UNIT_COLUMNS, *_PARENT_COLUMNS)],
        *_PARENT_COLUMNS,
        *[f"{name}_top" for name in _COUNTRY_COLUMNS],
        isnotnull("orgunit_uid_top").alias("parent_found"),
    )


def resolve_org_unit_geography(
    org_units: DataFrame, org_levels: DataFrame, keep_top: bool = False
) -> DataFrame:
    """Return one row per unit with ``operatingunit``, ``orgunit_types`` and :data:`GEOGRAPHY_COLUMNS`.

    ``placed`` is true for units at a labelled level below their country's top level, or at any
    labelled level with ``keep_top``. The geography columns are null for all other units.
    """
    units = _with_levels(org_units, org_levels, keep_top)
    parents = units.where("below_top").select(
        col("orgunit_uid").alias("orgunit_parent_uid"),
        col("orgunit_parent_uid").alias("grandparent_uid"),
        col("orgunit_parent_name").alias("grandparent_name"),
    )
    if not is_small(parents):
        # Most units are leaves. Filtering them out usually avoids shuffling the whole tree.
        parent_ids = org_units.select(
            col("orgunit_parent_internal_id").alias("orgunit_parent_uid")
        )
        parents = parents.join(
            lookup(parent_ids.distinct()), "orgunit_parent_uid", "left_semi"
        )
        parents = materialize_for_sizing(parents)
    level = col("orgunit_level")
    at_level = {label: level == col(column) for column, label in LEVEL_LABELS.items()}
    has_geography = col("below_top") & (
        at_level["country"]
        | at_level["psnu"]
        | at_level["community"]
        | at_level["facility"]
    )

    def build_geography_column(label: str, suffix: str, default: str) -> Column:
        value = lit(default)
        for unit_label, prefix in reversed(_GEOGRAPHY_SOURCES[label].items()):
            value = when(at_level[unit_label], col(f"{prefix}_{suffix}")).otherwise(
                value
            )
        return when(has_geography, value)

    geography_columns = []
    for label in _GEOGRAPHY_SOURCES:
        geography_columns.append(
            build_geography_column(label, "uid", ABOVE_LEVEL_UID).alias(f"{label}uid")
        )
        geography_columns.append(
            build_geography_column(label, "name", ABOVE_LEVEL_NAME.format(label)).alias(
                label
            )
        )
    return units.join(broadcast_if_small(parents), "orgunit_parent_uid", "left").select(
        "orgunit_uid",
        "orgunit_name",
        "orgunit_level",
        "operatingunit",
        *_COUNTRY_COLUMNS,
        coalesce(has_geography, lit(False)).alias("placed"),
        get_level_labels(level).alias("orgunit_types"),
        *geography_columns,
    )


def build_org_hierarchy(org_units: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Return the facility, community and planning area per ``placed`` unit and level label."""
    return (
        resolve_org_unit_geography(org_units, org_levels)
        .where("placed")
        .select(
            *_COUNTRY_COLUMNS,
            "orgunit_uid",
            "orgunit_name",
            col("orgunit_level").cast("string").alias("orgunit_level"),
            explode("orgunit_types").alias("orgunit_type"),
            "facilityuid",
            "facility",
            "communityuid",
            "community",
            "psnuuid",
            "psnu",
        )
    )


def org_view(
    org_units: DataFrame, org_levels: DataFrame, keep_top: bool = False
) -> DataFrame:
    """Build the enrichment lookup table, with one row per ``orgunituid``."""
    return resolve_org_unit_geography(org_units, org_levels, keep_top).select(
        col("orgunit_uid").alias("orgunituid"),
        "operatingunit",
        col("regionorcountry_name").alias("country"),
        "orgunit_name",
        *GEOGRAPHY_COLUMNS,
    )


def count_units_by_level(
    org_units: DataFrame, org_levels: DataFrame, flat_rows: DataFrame
) -> DataFrame:
    """Count all units, and those that have ever reported, per country and labelled level."""
    reporting_units = flat_rows.select(
        col("orgunit").alias("orgunit_internal_id")
    ).distinct()
    counts = (
        org_units.join(
            reporting_units.withColumn("reports", lit(True)),
            "orgunit_internal_id",
            "left",
        )
        .groupBy("countryuid", col("orgunit_level").alias("level"))
        .agg(count("*").alias("n_units"), count("reports").alias("n_reporting"))
    )
    return (
        get_labelled_levels(org_levels)
        .where("level is not null")
        .join(counts, ["countryuid", "level"], "left")
        .select("countryuid", "label", "level", "n_units", "n_reporting")
        .fillna(0, ["n_units", "n_reporting"])
    )
