"""Read warehouse exports as strings and map them to the input table schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tallyhouse.functions.text import full_match
from tallyhouse.scale.sizing import lookup
from tallyhouse.scale.skew import newest
from tallyhouse.sources.table_folders import PartitionSpec
from tallyhouse.sources.warehouse import Warehouse

# Maps column name to raw string for values that do not round-trip through their stored type.
RAW_VALUES_COLUMN = "_as_written"
FISCAL_YEAR_PARTITIONING = PartitionSpec("fiscal_year", "FY[0-9]{2}")

# The warehouse table that backs each input table and each published dataset.
EXPORT_BY_TABLE = {
    "mechanisms": "mechanisms",
    "org_levels": "levels",
    "org_units": "orgunits",
    "data_sets": "datasets",
    "element_combos": "datasets",
}
TABLE_BY_DATASET = {
    "PSNU_IM": "psnuxim",
    "Site_IM": "sitexim",
    "NAT_SUBNAT": "natsubnat",
}


def read_as_strings(
    warehouse: Warehouse, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read table columns as their original exported strings, regardless of the stored type.

    Missing columns are null, and a missing table yields an empty DataFrame.
    """
    stored_df = warehouse.read_or_empty(table, "fiscal_year string")
    dtypes = dict(stored_df.dtypes)

    def get_raw_string(name: str) -> Column:
        cast_value = (col(name) if name in dtypes else lit(None)).cast("string")
        may_differ = (
            RAW_VALUES_COLUMN in dtypes and dtypes.get(name, "string") != "string"
        )
        return (
            coalesce(col(RAW_VALUES_COLUMN)[name], cast_value)
            if may_differ
            else cast_value
        )

    return stored_df.select(*[get_raw_string(name).alias(name) for name in columns])


def get_latest_fiscal_years(
    warehouse: Warehouse, *tables: str
) -> dict[str, str | None]:
    """Return each table's latest ``FY24``-style label, or None if it has none or does not exist."""
    year_dfs = [
        read_as_strings(warehouse, table, ["fiscal_year"]).withColumn(
            "table", lit(table)
        )
        for table in dict.fromkeys(tables)
    ]
    years_df = reduce(DataFrame.union, year_dfs).where(
        full_match("fiscal_year", FISCAL_YEAR_PARTITIONING.usual)
    )
    return dict.fromkeys(tables) | dict(
        years_df.groupBy("table").agg(F.max("fiscal_year")).collect()
    )


def read_fiscal_year(
    warehouse: Warehouse, table: str, year: str | None, columns: Sequence[str]
) -> DataFrame:
    """Read one fiscal year with :func:`read_as_strings`, pruning other years' partitions."""
    df = read_as_strings(
        warehouse, table, list(dict.fromkeys(["fiscal_year", *columns]))
    )
    return df.where(col("fiscal_year") == year)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the highest-sorting row per non-null key, since input tables guarantee unique keys."""
    return newest(df.dropna(subset=key), [key], [])


def read_input_table(
    warehouse: Warehouse, name: str, columns: Sequence[str]
) -> DataFrame | None:
    """Read an input table from the warehouse, or return None if it has no backing table.

    Each reference table uses its latest fiscal year, whose results forms are treated as current.
    """
    if name == "structured_rows":
        return _read_published_datasets(warehouse, columns)
    if EXPORT_BY_TABLE.get(name) not in warehouse:
        return None
    df = _read_latest_fiscal_year(
        warehouse, EXPORT_BY_TABLE[name], [*columns, "dataset"]
    )
    form_name = concat_ws(": ", lit("MER Results"), "dataset")
    match name:
        case "data_sets":
            return df.select(form_name.alias("uid"), form_name.alias("name")).distinct()
        case "element_combos":
            return df.withColumns({"datasetuid": form_name, "dataset": form_name})
        case "org_levels":
            org_levels_df = _with_country(warehouse, df, coalesce("iso4", "iso3"))
            return deduplicate_by_key(org_levels_df, "countryuid")
        case "org_units":
            org_units_df = _with_country(warehouse, df, col("regionorcountry_code"))
            return deduplicate_by_key(org_units_df, "orgunit_internal_id")
    return df


def _read_published_datasets(
    warehouse: Warehouse, columns: Sequence[str]
) -> DataFrame | None:
    dataset_dfs = [
        warehouse.read(table).withColumn("dataset", lit(dataset)).select(*columns)
        for dataset, table in TABLE_BY_DATASET.items()
        if table in warehouse
    ]
    return reduce(DataFrame.union, dataset_dfs) if dataset_dfs else None


def _read_latest_fiscal_year(
    warehouse: Warehouse, table: str, columns: Sequence[str]
) -> DataFrame:
    return read_fiscal_year(
        warehouse, table, get_latest_fiscal_years(warehouse, table)[table], columns
    )


def _with_country(
    warehouse: Warehouse, df: DataFrame, country_code: Column
) -> DataFrame:
    """Look up the country ID and name by code, falling back to the code itself if unmatched."""
    countries_df = (
        _read_latest_fiscal_year(
            warehouse, "countries", ["orgunit_code", "orgunit_uid", "orgunit_name"]
        )
        .groupBy(col("orgunit_code").alias("listed_code"))
        .agg(
            F.min("orgunit_uid").alias("listed_uid"),
            F.min("orgunit_name").alias("listed_name"),
        )
    )
    return df.join(
        lookup(countries_df), country_code == col("listed_code"), "left"
    ).withColumns(
        {
            "countryuid": coalesce("countryuid", "listed_uid", country_code),
            "regionorcountry_name": coalesce("listed_name", country_code),
        }
    )
