"""Named views over the stored exports. They read only from the warehouse, not the export files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import parse_count
from tallyhouse.operators import exports, import_checks, levels, mechanisms
from tallyhouse.sources.stored_exports import read_as_strings
from tallyhouse.sources.warehouse import Warehouse

_ORIGIN_COLUMNS = ("fiscal_year", "geolevel")
_REGISTER_COLUMNS = (
    "uid mechanism code partner primeid agency ou startdate enddate".split()
)
_ORG_UNIT_COLUMN_RENAMES = {
    "regionorcountry_code": "country_iso",
    "orgunit_internal_id": "orgunit_uid",
    "orgunit_name": "orgunit_name",
    "orgunit_level": "orgunit_level",
    "orgunit_parent_internal_id": "orgunit_parent_uid",
}


def _levels(warehouse: Warehouse) -> DataFrame:
    df = read_as_strings(
        warehouse, "levels", [*_ORIGIN_COLUMNS, *exports.LEVELS_COLUMNS]
    )
    return df.withColumns({name: parse_count(name) for name in levels.LEVEL_LABELS})


def _build_countries_view(warehouse: Warehouse) -> DataFrame:
    df = read_as_strings(
        warehouse, "countries", [*_ORIGIN_COLUMNS, *exports.COUNTRY_COLUMN_RENAMES]
    )
    return df.withColumnsRenamed(exports.COUNTRY_COLUMN_RENAMES)


def _build_mechanisms_view(warehouse: Warehouse) -> DataFrame:
    register_df = read_as_strings(
        warehouse, "mechanisms", [*_ORIGIN_COLUMNS, *_REGISTER_COLUMNS]
    )
    return mechanisms.with_sort_rank(mechanisms.clean_register(register_df))


def _build_org_units_view(warehouse: Warehouse) -> DataFrame:
    df = read_as_strings(
        warehouse, "orgunits", ["fiscal_year", *_ORG_UNIT_COLUMN_RENAMES]
    )
    typed_df = df.withColumn("orgunit_level", parse_count("orgunit_level"))
    return typed_df.withColumnsRenamed(_ORG_UNIT_COLUMN_RENAMES)


VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "levels_reshape": lambda warehouse: levels.reshape_levels(_levels(warehouse)),
    "levels_unpivot": lambda warehouse: levels.unpivot_levels(_levels(warehouse)),
    "countries_clean": _build_countries_view,
    "mechanism_clean": _build_mechanisms_view,
    "orgunits_clean": _build_org_units_view,
}
# Materialized by the reference job. orgunits_clean is excluded: it is just a projection of a growing table.
MATERIALIZED_VIEWS = (
    "levels_reshape",
    "levels_unpivot",
    "countries_clean",
    "mechanism_clean",
)


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a full view from its materialized table, or compute it if that table does not exist."""
    return warehouse.read(name) if name in warehouse else VIEWS[name](warehouse)


def check_ids_by_year(flat_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count each file's matched and unmatched IDs against the stored references for its fiscal year."""
    reference_tables = {
        table: read_as_strings(warehouse, table, ["fiscal_year", *id_columns])
        for table, id_columns in import_checks.EXPORT_ID_COLUMNS.items()
    }
    return import_checks.check_ids_by_fiscal_year(flat_df, reference_tables)
