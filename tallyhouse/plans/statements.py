"""Run ad hoc or named SQL statements against a warehouse."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.plans import merges, reference_views
from tallyhouse.sources.run_folder import create_csv_writer
from tallyhouse.sources.warehouse import Warehouse

BUILT_IN_STATEMENTS = {
    "org_directory": """
WITH units AS (SELECT DISTINCT * FROM orgunits_clean),
labels AS (
    SELECT DISTINCT fiscal_year, country_iso, level AS orgunit_level, operatingunit, countryname,
           label
    FROM levels_reshape),
country_ids AS (
    SELECT fiscal_year, orgunitcode AS country_iso, min(orgunituid) AS countryuid
    FROM countries_clean GROUP BY ALL)
SELECT fiscal_year, operatingunit, countryname, country_iso, countryuid, orgunit_uid, orgunit_name,
       orgunit_level, label, orgunit_parent_uid
FROM units
LEFT JOIN labels USING (fiscal_year, country_iso, orgunit_level)
LEFT JOIN country_ids USING (fiscal_year, country_iso)""",
}

_SAVED_STATEMENTS_NAME = "statements"


def get_named_statements(warehouse: Warehouse) -> dict[str, str]:
    """Return the built-in and saved statements by name. Saved statements take precedence."""
    return BUILT_IN_STATEMENTS | warehouse.properties().get(_SAVED_STATEMENTS_NAME, {})


def save_statement(warehouse: Warehouse, name: str, statement: str) -> None:
    """Save a named query in the warehouse for reuse. Raises if the query is not currently valid."""
    run_statement(warehouse, statement)
    warehouse.commit(
        **{
            _SAVED_STATEMENTS_NAME: warehouse.properties().get(
                _SAVED_STATEMENTS_NAME, {}
            )
            | {name: statement}
        }
    )


def run_statement(
    warehouse: Warehouse, statement: str, csv_path: object = None
) -> DataFrame:
    """Run a query, given as SQL text or a statement name, and return the full result.

    If ``csv_path`` is set, also write the result as CSV to a new folder at that path. Queries can
    reference the stored tables, the reference views and the current rows of the merged tables. The
    session's own views are not modified.
    """
    query = (
        get_named_statements(warehouse)
        .get(statement, statement)
        .strip()
        .removesuffix(";")
    )
    tokens = set(re.findall(r"\w+", query.lower()))
    relations = {
        name: loader()
        for name, loader in _get_relation_loaders(warehouse).items()
        if name.lower() in tokens
    }
    if relations:
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{_{name}}})" for name in relations
        )
        query = f"WITH {ctes} SELECT * FROM (\n{query.replace('{', '{{').replace('}', '}}')}\n)"
    result_df = warehouse.spark.sql(
        query, **{f"_{name}": df for name, df in relations.items()}
    )
    if csv_path is not None:
        create_csv_writer(result_df).save(str(csv_path))
    return result_df


def _get_relation_loaders(warehouse: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    names = [*reference_views.VIEWS, *warehouse.table_names()]
    merged_tables = (
        merges.get_cell_table(warehouse),
        merges.get_site_report_table(warehouse),
    )
    return {
        name: partial(reference_views.read_view, warehouse, name) for name in names
    } | {table.name: table.view for table in merged_tables if table.log in warehouse}
