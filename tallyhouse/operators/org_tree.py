"""Org tree traversal to any depth, handling skipped levels, missing parents and cycles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    element_at,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import true_condition_names
from tallyhouse.operators.levels import first_subnational_level
from tallyhouse.scale.sizing import broadcast_if_small, lookup
from tallyhouse.sources.storage import materialize

# Enough self-joins to resolve a tree of typical depth in a single pass.
JOINS_PER_PASS = 4

_PATH_COLUMNS = ("orgunit_uid", "lineage", "next_uid")


def with_lineage(org_units: DataFrame) -> DataFrame:
    """Add ``lineage`` for each ``orgunit_uid``: the unit and its ancestors, nearest first.

    Each element is a struct of ``uid``, ``name``, ``level`` and ``parent_uid``. Most units are
    leaves, so paths are resolved only for parents, then each unit joins to its parent's lineage.
    """
    uid = col("orgunit_uid")
    parent_uid = col("orgunit_parent_internal_id")
    node = struct(
        uid.alias("uid"),
        col("orgunit_name").alias("name"),
        col("orgunit_level").alias("level"),
        parent_uid.alias("parent_uid"),
    )
    units = org_units.withColumnRenamed(
        "orgunit_internal_id", "orgunit_uid"
    ).withColumns({"lineage": array(node), "next_uid": parent_uid})
    parent_ids = org_units.select(parent_uid.alias("orgunit_uid")).distinct()
    parents = units.join(broadcast_if_small(parent_ids), "orgunit_uid", "left_semi")
    return _extend_paths(units, _resolve_paths(parents.select(*_PATH_COLUMNS))).drop(
        "next_uid"
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Extend paths until all are complete. Each pass self-joins the materialized paths several
    times, multiplying their length, so the number of passes is logarithmic in tree depth.
    """
    paths = materialize(paths)
    while True:
        paths = materialize(reduce(_extend_paths, [paths] * JOINS_PER_PASS, paths))
        if paths.where("next_uid is not null").isEmpty():
            return paths


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with the ``known`` path that starts at its ``next_uid``."""
    suffixes = broadcast_if_small(
        known.select(*_PATH_COLUMNS).toDF("via", "onward", "onward_next")
    )
    # Join completed paths to themselves (a no-op) to avoid partition skew from null join keys.
    joined = paths.join(
        suffixes, coalesce("next_uid", "orgunit_uid") == col("via"), "left"
    )
    extended_lineage = coalesce(concat("lineage", "onward"), "lineage")
    # A cyclic path only repeats after revisiting a unit, so its distinct units form a prefix.
    deduplicated_lineage = F.slice("longer", 1, size(array_distinct("longer.uid")))
    should_continue = isnotnull("next_uid") & ~array_contains(
        "longer.uid", col("onward_next")
    )
    next_uid = when(should_continue, col("onward_next"))
    return (
        joined.withColumn("longer", extended_lineage)
        .withColumns({"lineage": deduplicated_lineage, "next_uid": next_uid})
        .select(*paths.columns)
    )


def get_ancestors(org_units: DataFrame) -> DataFrame:
    """Return one row per unit and ancestor, including the unit itself at distance 0."""
    ancestors = with_lineage(org_units).select(
        "orgunit_uid", posexplode("lineage").alias("distance", "ancestor")
    )
    return ancestors.select(
        "orgunit_uid",
        col("ancestor.uid").alias("ancestor_uid"),
        "distance",
        col("ancestor.name").alias("ancestor_name"),
        col("ancestor.level").alias("ancestor_level"),
    )


def flatten_hierarchy(org_units: DataFrame, org_levels: DataFrame) -> DataFrame:
    """Return each unit with its nearest ancestor at each of its country's reporting levels."""
    level_numbers = {
        "snu1": first_subnational_level(),
        "psnu": col("prioritization"),
        "community": col("community"),
        "facility": col("facility"),
    }
    levels = org_levels.select(
        "countryuid",
        col("name3").alias("operatingunit"),
        *[number.alias(f"{label}_level") for label, number in level_numbers.items()],
    )

    def get_ancestor_columns(label: str) -> list[Column]:
        nodes_at_level = F.filter(
            "lineage", lambda node: node["level"] == col(f"{label}_level")
        )
        ancestor = get(nodes_at_level, 0)
        return [ancestor["uid"].alias(f"{label}uid"), ancestor["name"].alias(label)]

    return (
        with_lineage(org_units)
        .join(broadcast_if_small(levels), "countryuid", "left")
        .select(
            "operatingunit",
            col("regionorcountry_name").alias("country"),
            col("orgunit_uid").alias("orgunituid"),
            "orgunit_name",
            *[
                column
                for label in level_numbers
                for column in get_ancestor_columns(label)
            ],
        )
    )


def find_tree_errors(org_units: DataFrame) -> DataFrame:
    """Return one row per unit and failed hierarchy integrity check."""
    uid = col("orgunit_uid")
    is_own_parent = col("orgunit_parent_internal_id") == uid
    parent = get("lineage", when(is_own_parent, 0).otherwise(1))
    reaches_country = array_contains("lineage.uid", col("countryuid"))
    error_conditions = {
        "no_level": isnull("orgunit_level"),
        "orphan": parent.isNull() & ~equal_null(uid, "countryuid"),
        "level_gap": col("orgunit_level") != parent["level"].cast("bigint") + 1,
        "stale_parent_name": parent.isNotNull()
        & ~equal_null("orgunit_parent", parent["name"]),
        "cycle": element_at("lineage", -1)["parent_uid"] == uid,
        "cut_off": ~coalesce(reaches_country, lit(False)),
    }
    return with_lineage(org_units).select(
        "orgunit_uid",
        "countryuid",
        explode(true_condition_names(error_conditions)).alias("fault"),
    )


def compute_subtree_totals(cells: DataFrame, org_units: DataFrame) -> DataFrame:
    """Compute each unit's subtree total and its own total, per period and data element.

    Cells are pre-aggregated per unit before being exploded to its ancestors. Partial aggregation
    limits the resulting skew at the top of the tree.
    """
    unit_totals = cells.groupBy("orgunit", "period", "dataelement").agg(
        count("*").alias("n_cells"), F.sum("value").alias("value")
    )
    lineage_uids = with_lineage(org_units).select(
        col("orgunit_uid").alias("orgunit"), col("lineage.uid").alias("uids")
    )
    own_value = when(col("orgunit_uid") == col("orgunit"), col("value")).otherwise(0)
    return (
        unit_totals.join(lookup(lineage_uids), "orgunit")
        .withColumn("orgunit_uid", explode("uids"))
        .groupBy("orgunit_uid", "period", "dataelement")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            total("value").alias("total"),
            total(own_value).alias("own_total"),
        )
    )
