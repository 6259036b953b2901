"""Enrich flat rows with names from the reference tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.elements import (
    current_combos,
    element_view,
    deduplicate_element_view,
)
from tallyhouse.operators.org_views import GEOGRAPHY_COLUMNS
from tallyhouse.operators.references import References
from tallyhouse.scale.sizing import hashed_lookup, lookup

_ID_COLUMNS = ("orgunit", "attributeoptioncombo", "dataelement", "categoryoptioncombo")
_VIEW_JOIN_KEYS = {
    "org_view": ["orgunituid"],
    "mechanism_view": ["attributeoptioncombouid"],
    "element_view": ["dataelementuid", "categoryoptioncombouid"],
}

ORG_NAME_COLUMNS = ("operatingunit", "country", "orgunit_name", *GEOGRAPHY_COLUMNS)
# Trailing columns of a structured row, after the period, org unit and any passthrough columns.
ENRICHED_COLUMNS = (
    *ORG_NAME_COLUMNS,
    "attributeoptioncombouid",
    "mech_code",
    "mech_name",
    "prime_partner_name",
    "dataelementuid",
    "categoryoptioncombouid",
    "dataelement",
    "categoryoptioncombo",
    "value",
)
STRUCTURED_COLUMNS = ("period", "orgunituid", *ENRICHED_COLUMNS)


def has_org_names(rows: DataFrame) -> bool:
    """Return whether the rows were already joined to the org view during validation."""
    return set(ORG_NAME_COLUMNS) <= set(rows.columns)


def with_org_names(rows: DataFrame, references: References) -> DataFrame:
    """Add the org view columns to flat rows. Unmatched org units get null names."""
    org_names = references.lookup("org_view").withColumnRenamed("orgunituid", "orgunit")
    return rows.join(org_names, "orgunit", "left").select(
        *rows.columns, *ORG_NAME_COLUMNS
    )


def get_views_to_join(rows: DataFrame) -> list[str]:
    """Return the names of the reference views that :func:`to_structured` joins to these rows."""
    return [
        view
        for view in _VIEW_JOIN_KEYS
        if not (view == "org_view" and has_org_names(rows))
    ]


def to_structured(rows: DataFrame, references: References) -> DataFrame:
    """Convert flat rows into the wide structured dataset.

    Passthrough columns come first, followed by the org unit, mechanism, element and value columns.
    No rows are dropped: unmatched ids get null names. An element and combo pair listed twice in
    the current data sets fans out to two rows; use
    :func:`tallyhouse.operators.quality.find_element_fanout` to find such pairs.
    """
    columns = [name.lower() for name in rows.columns]
    if len(set(columns)) < len(columns):
        raise ValueError(f"Some columns differ only in case: {rows.columns}")
    df = rows.toDF(*[f"{name}uid" if name in _ID_COLUMNS else name for name in columns])
    passthrough_columns = [name for name in df.columns if name not in ENRICHED_COLUMNS]
    for view in get_views_to_join(df):
        df = df.join(references.lookup(view), _VIEW_JOIN_KEYS[view], "left")
    return df.select(*passthrough_columns, *ENRICHED_COLUMNS)


class NameEnricher:
    """Adds one name per id to valid or invalid rows without changing the row count."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        units = tables["org_units"].select(
            col("orgunit_internal_id").alias("orgunit"),
            "orgunit_name",
            col("regionorcountry_name").alias("country"),
        )
        codes = (
            tables["mechanisms"]
            .groupBy(col("uid").alias("attributeoptioncombo"))
            .agg(F.min("code").alias("mech_code"))
        )
        combos = current_combos(tables["data_sets"], tables["element_combos"])
        names = deduplicate_element_view(element_view(combos)).toDF(
            "dataelement", "categoryoptioncombo", "element_name", "combo_name"
        )
        self._units = hashed_lookup(units)
        self._codes = lookup(codes)
        self._names = lookup(names)

    def label(self, rows: DataFrame) -> DataFrame:
        label_columns = (
            "orgunit_name",
            "country",
            "mech_code",
            "element_name",
            "combo_name",
        )
        return (
            rows.join(self._units, "orgunit", "left")
            .join(self._codes, "attributeoptioncombo", "left")
            .join(self._names, ["dataelement", "categoryoptioncombo"], "left")
            .select(*rows.columns, *label_columns)
        )
