"""Resolve submitted codes and names of elements, org units, combos and mechanisms to ids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.scale.sizing import lookup
from tallyhouse.sources.storage import create_empty_df

ID_SCHEMES = ("id", "code", "name")

# Flat-file column -> (scheme field, reference table, id column, code column, name column).
ID_COLUMN_LOOKUPS = {
    "dataelement": (
        "element_scheme",
        "element_combos",
        "dataelementuid",
        "code",
        "dataelement",
    ),
    "orgunit": (
        "orgunit_scheme",
        "org_units",
        "orgunit_internal_id",
        "orgunit_code",
        "orgunit_name",
    ),
    "categoryoptioncombo": (
        "id_scheme",
        "element_combos",
        "categoryoptioncombouid",
        "categoryoptioncombocode",
        "categoryoptioncombo",
    ),
    "attributeoptioncombo": ("id_scheme", "mechanisms", "uid", "code", "mechanism"),
}

_ID_MAPPING_SCHEMA = (
    "column_name string, scheme string, submitted string, n_uids bigint, uid string"
)


@dataclass(frozen=True)
class IdSchemes:
    """Identifier schemes used by submitted files. ``id_scheme`` covers combos and mechanisms."""

    element_scheme: str = "id"
    orgunit_scheme: str = "id"
    id_scheme: str = "id"

    def __post_init__(self) -> None:
        for scheme in asdict(self).values():
            if scheme not in ID_SCHEMES:
                raise ValueError(f"An id scheme is one of {ID_SCHEMES}, not {scheme!r}")


def translate(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    schemes: IdSchemes,
    file_schemes: DataFrame | None = None,
) -> DataFrame:
    """Replace submitted codes and names with their ids.

    ``file_schemes`` has one row per ``file_name`` with the three schemes; missing rows and nulls
    fall back to ``schemes``. A value resolves if all exactly matching reference rows, including
    historical ones, share one id. Nothing resolves under an unknown scheme. Unresolved values are
    prefixed with their scheme, as in ``code:X1``, so they stay readable and fail validation even
    if the original value is a valid id.
    """
    joined = _with_schemes(rows, schemes, file_schemes)
    id_exprs = {}
    for column in _get_columns_to_translate(schemes, file_schemes):
        scheme = col(ID_COLUMN_LOOKUPS[column][0])
        submitted = col(column)
        mapping = col(f"{column}_meaning")
        id_lookup = _build_id_mapping(tables, column).where("n_uids = 1")
        id_lookup = id_lookup.select(
            struct("scheme", "submitted", "uid").alias(f"{column}_meaning")
        )
        join_condition = (mapping["scheme"] == scheme) & (
            mapping["submitted"] == submitted
        )
        joined = joined.join(lookup(id_lookup), join_condition, "left")
        prefixed_value = when(scheme != "id", concat(scheme, lit(":"), submitted))
        id_exprs[column] = coalesce(mapping["uid"], prefixed_value, submitted)
    return joined.withColumns(id_exprs).select(*rows.columns)


def find_unresolved_identifiers(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    schemes: IdSchemes,
    file_schemes: DataFrame | None = None,
) -> DataFrame:
    """Return each unresolved ``submitted`` value per ``file_name`` and ``column_name``.

    Each row includes the ``scheme``, the number of matching ids (``n_uids``), the ``reason``
    (``unknown`` or ``ambiguous``) and ``n_rows``. Fields are checked independently, and empty
    fields are reported as unknown. Fields using the ``id`` scheme are excluded. Values are
    aggregated before the join, so only distinct values are shuffled.
    """
    fields = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("submitted"),
            col(scheme).alias("scheme"),
        )
        for column, (scheme, *_) in ID_COLUMN_LOOKUPS.items()
    ]
    rows_with_schemes = _with_schemes(rows, schemes, file_schemes)
    identifiers = rows_with_schemes.select("file_name", inline(array(*fields))).where(
        "scheme != 'id'"
    )
    mappings = [
        _build_id_mapping(tables, column)
        for column in _get_columns_to_translate(schemes, file_schemes)
    ]
    id_lookup = reduce(
        DataFrame.union,
        mappings,
        create_empty_df(rows.sparkSession, _ID_MAPPING_SCHEMA),
    )
    reason = when(col("n_uids") > 1, "ambiguous").otherwise("unknown")
    return (
        identifiers.groupBy(*identifiers.columns)
        .agg(count("*").alias("n_rows"))
        .join(id_lookup, ["column_name", "scheme", "submitted"], "left")
        .fillna({"n_uids": 0})
        .where("n_uids != 1")
        .select(*identifiers.columns, reason.alias("reason"), "n_uids", "n_rows")
    )


def _with_schemes(
    rows: DataFrame, schemes: IdSchemes, file_schemes: DataFrame | None
) -> DataFrame:
    """Add the three scheme columns, applying any per-file overrides to the defaults."""
    defaults = {name: lit(scheme) for name, scheme in asdict(schemes).items()}
    if file_schemes is None:
        return rows.withColumns(defaults)
    joined = rows.join(
        lookup(file_schemes.select("file_name", *defaults)), "file_name", "left"
    )
    return joined.withColumns(
        {name: coalesce(name, defaults[name]) for name in defaults}
    )


def _get_columns_to_translate(
    schemes: IdSchemes, file_schemes: DataFrame | None
) -> list[str]:
    """Return the columns that may hold codes or names. Only their reference tables are required."""
    return [
        column
        for column, (scheme, *_) in ID_COLUMN_LOOKUPS.items()
        if file_schemes is not None or getattr(schemes, scheme) != "id"
    ]


def _build_id_mapping(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Map each reference code and name for a column to its distinct id count and minimum id."""
    _, table, *identifier_columns = ID_COLUMN_LOOKUPS[column]
    reference_rows = tables[table].select(*identifier_columns).toDF(*ID_SCHEMES)
    return (
        reference_rows.unpivot("id", ["code", "name"], "scheme", "submitted")
        .dropna()
        .groupBy(lit(column).alias("column_name"), "scheme", "submitted")
        .agg(count_distinct("id").alias("n_uids"), F.min("id").alias("uid"))
    )
