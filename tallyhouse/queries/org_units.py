"""Queries for the org unit hierarchy and its level definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import levels, org_tree, org_views
from tallyhouse.queries.defaults import load_cells_and_tables
from tallyhouse.queries.shared_sql import (
    CELLS_CTE,
    HIERARCHY_CTE,
    LEVEL_LABELS_CTE,
    LOWER_UNITS_CTE,
)
from tallyhouse.sources.tables import Tables

_ANCESTORS = """
walk(orgunit_uid, ancestor_uid, visited) AS (
    SELECT orgunit_internal_id, orgunit_internal_id, [orgunit_internal_id] FROM org_units
    UNION ALL
    SELECT orgunit_uid, p.orgunit_internal_id, list_append(visited, p.orgunit_internal_id)
    FROM walk JOIN org_units u ON u.orgunit_internal_id = ancestor_uid
    JOIN org_units p ON p.orgunit_internal_id = u.orgunit_parent_internal_id
    WHERE NOT list_contains(visited, p.orgunit_internal_id)),
ancestors AS (
    SELECT orgunit_uid, ancestor_uid, (len(visited) - 1)::INT AS distance,
           orgunit_name AS ancestor_name, orgunit_level AS ancestor_level
    FROM walk JOIN org_units ON orgunit_internal_id = ancestor_uid)"""


def levels_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and level label, filling country names and deriving ``snu1``."""
    return levels.reshape_levels(Tables(spark, data_dir)["org_levels"])


LEVELS_RESHAPE_SQL = """
SELECT * FROM (
    SELECT countryuid, fiscal_year, geolevel, name3 AS operatingunit,
           coalesce(name4, name3) AS countryname, iso3 AS operatingunit_iso,
           coalesce(iso4, iso3) AS country_iso,
           unnest(['country', 'snu1', 'prioritization', 'community', 'facility']) AS label,
           unnest([country, CASE WHEN prioritization IS NOT NULL THEN country + 1 END,
                   prioritization, community, facility]) AS level
    FROM org_levels)
WHERE level IS NOT NULL"""


def levels_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the level columns to one row per country and non-null level column."""
    return levels.unpivot_levels(Tables(spark, data_dir)["org_levels"])


LEVELS_UNPIVOT_SQL = f"""
WITH {LEVEL_LABELS_CTE}
SELECT countryuid, fiscal_year, geolevel, name3, name4, iso3, iso4,
       replace(label, 'psnu', 'prioritization') AS label, level
FROM org_levels JOIN level_labels USING (countryuid) WHERE level IS NOT NULL"""


def country_levels(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return the labelled levels for one country or all countries, deepest first."""
    return levels.get_country_levels(Tables(spark, data_dir)["org_levels"], country)


COUNTRY_LEVELS_SQL = f"""
WITH {LEVEL_LABELS_CTE}
SELECT countryuid, coalesce(name4, name3) AS countryname, label, level::VARCHAR AS level,
       row_number() OVER (PARTITION BY countryuid
                          ORDER BY level::VARCHAR DESC NULLS LAST, label_order)::INT AS position
FROM org_levels JOIN level_labels USING (countryuid)"""


def org_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each org unit to its level labels and parent record."""
    tables = Tables(spark, data_dir)
    return org_views.reshape_org_units(tables["org_units"], tables["org_levels"])


ORG_RESHAPE_SQL = f"""
WITH {LEVEL_LABELS_CTE}, {LOWER_UNITS_CTE},
base AS (
    SELECT u.*, own.label AS label, above.label AS parent_label FROM lower_units u
    LEFT JOIN level_labels own ON own.countryuid = u.countryuid AND own.level = orgunit_level
    LEFT JOIN level_labels above
           ON above.countryuid = u.countryuid AND above.level = orgunit_level - 1)
SELECT u.regionorcountry_code, u.regionorcountry_name, u.orgunit_internal_id AS orgunit_uid,
       u.orgunit_name, u.orgunit_level::VARCHAR AS orgunit_level, u.label AS orgunit_label,
       p.orgunit_name AS orgunit_name_top, p.orgunit_level::VARCHAR AS orgunit_level_top,
       p.label AS orgunit_label_top, p.orgunit_parent_internal_id AS orgunit_parent_uid_top,
       p.orgunit_parent AS orgunit_parent_name_top,
       (p.orgunit_level - 1)::VARCHAR AS orgunit_parent_level_top,
       p.parent_label AS orgunit_parent_label_top,
       u.orgunit_parent_internal_id AS orgunit_parent_uid, u.orgunit_parent AS orgunit_parent_name,
       (u.orgunit_level - 1)::VARCHAR AS orgunit_parent_level,
       u.parent_label AS orgunit_parent_label,
       p.regionorcountry_code AS regionorcountry_code_top,
       p.regionorcountry_name AS regionorcountry_name_top,
       p.orgunit_internal_id IS NOT NULL AS parent_found
FROM base u LEFT JOIN base p ON p.orgunit_internal_id = u.orgunit_parent_internal_id"""


def org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the org unit reporting view with facility, community and planning-area columns."""
    tables = Tables(spark, data_dir)
    return org_views.build_org_hierarchy(tables["org_units"], tables["org_levels"])


ORG_HIERARCHY_SQL = f"WITH {HIERARCHY_CTE} SELECT * FROM hierarchy"


def org_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all org units and those that have ever reported, by country and labelled level."""
    tables = Tables(spark, data_dir)
    return org_views.count_units_by_level(
        tables["org_units"], tables["org_levels"], tables["flat_rows"]
    )


ORG_LEVEL_COUNTS_SQL = f"""
WITH {LEVEL_LABELS_CTE}
SELECT l.countryuid, label, level, count(orgunit_internal_id) AS n_units,
       count(*) FILTER (orgunit_internal_id IN (SELECT orgunit FROM flat_rows)) AS n_reporting
FROM level_labels l LEFT JOIN org_units u ON u.countryuid = l.countryuid AND orgunit_level = level
WHERE level IS NOT NULL GROUP BY l.countryuid, label, level"""


def org_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure table pairing each org unit with itself and all of its ancestors."""
    return org_tree.get_ancestors(Tables(spark, data_dir)["org_units"])


ORG_ANCESTORS_SQL = f"WITH RECURSIVE {_ANCESTORS} SELECT * FROM ancestors"


def org_view_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy to give each org unit its actual ancestor at each reporting level."""
    tables = Tables(spark, data_dir)
    return org_tree.flatten_hierarchy(tables["org_units"], tables["org_levels"])


ORG_VIEW_WIDE_SQL = f"""
WITH RECURSIVE {_ANCESTORS},
numbers AS (SELECT *, CASE WHEN prioritization IS NOT NULL THEN country + 1 END AS snu1
            FROM org_levels)
SELECT name3 AS operatingunit, regionorcountry_name AS country, orgunit_uid AS orgunituid,
       orgunit_name,
       arg_min(ancestor_uid, distance) FILTER (ancestor_level = n.snu1) AS snu1uid,
       arg_min(ancestor_name, distance) FILTER (ancestor_level = n.snu1) AS snu1,
       arg_min(ancestor_uid, distance) FILTER (ancestor_level = n.prioritization) AS psnuuid,
       arg_min(ancestor_name, distance) FILTER (ancestor_level = n.prioritization) AS psnu,
       arg_min(ancestor_uid, distance) FILTER (ancestor_level = n.community) AS communityuid,
       arg_min(ancestor_name, distance) FILTER (ancestor_level = n.community) AS community,
       arg_min(ancestor_uid, distance) FILTER (ancestor_level = n.facility) AS facilityuid,
       arg_min(ancestor_name, distance) FILTER (ancestor_level = n.facility) AS facility
FROM ancestors JOIN org_units ON orgunit_internal_id = orgunit_uid
LEFT JOIN numbers n USING (countryuid)
GROUP BY name3, regionorcountry_name, orgunit_uid, orgunit_name"""


def org_tree_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per org unit and failed hierarchy integrity check."""
    return org_tree.find_tree_errors(Tables(spark, data_dir)["org_units"])


ORG_TREE_FAULTS_SQL = f"""
WITH RECURSIVE {_ANCESTORS},
judged AS (
    SELECT u.orgunit_internal_id AS orgunit_uid, u.countryuid,
           u.orgunit_level IS NULL AS no_level,
           p.orgunit_internal_id IS NULL
               AND u.orgunit_internal_id IS DISTINCT FROM u.countryuid AS orphan,
           u.orgunit_level <> p.orgunit_level + 1 AS level_gap,
           p.orgunit_internal_id IS NOT NULL
               AND u.orgunit_parent IS DISTINCT FROM p.orgunit_name AS stale_parent_name,
           EXISTS (FROM ancestors a WHERE a.orgunit_uid = u.orgunit_parent_internal_id
                   AND ancestor_uid = u.orgunit_internal_id) AS "cycle",
           NOT EXISTS (FROM ancestors a WHERE a.orgunit_uid = u.orgunit_internal_id
                       AND ancestor_uid = u.countryuid) AS cut_off
    FROM org_units u LEFT JOIN org_units p ON p.orgunit_internal_id = u.orgunit_parent_internal_id)
SELECT orgunit_uid, countryuid, fault
FROM judged UNPIVOT (holds FOR fault IN
    (no_level, orphan, level_gap, stale_parent_name, "cycle", cut_off))
WHERE holds"""


def org_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reported values through the org hierarchy."""
    cells, tables = load_cells_and_tables(spark, data_dir)
    return org_tree.compute_subtree_totals(cells, tables["org_units"])


ORG_SUBTREE_TOTALS_SQL = f"""
WITH RECURSIVE {_ANCESTORS}, {CELLS_CTE}
SELECT ancestor_uid AS orgunit_uid, period, dataelement, count(*) AS n_cells,
       sum(value)::DECIMAL(28, 4) AS total,
       coalesce(sum(value) FILTER (distance = 0), 0)::DECIMAL(28, 4) AS own_total
FROM cells JOIN ancestors ON ancestors.orgunit_uid = orgunit
GROUP BY ancestor_uid, period, dataelement"""
