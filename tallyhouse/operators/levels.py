"""Label each country's org hierarchy levels as country, planning area, community or facility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    try_add,
    when,
)

from tallyhouse.functions.text import true_condition_names

# Maps source level columns to the labels used in the org views.
LEVEL_LABELS = {
    "country": "country",
    "prioritization": "psnu",
    "community": "community",
    "facility": "facility",
}
COUNTRY_COLUMNS = ("operatingunit", "countryname", "operatingunit_iso", "country_iso")


def with_country_names(levels: DataFrame) -> DataFrame:
    """Replace the source name and ISO code columns with operating unit and country columns.

    A country outside a region is its own operating unit.
    """
    named_levels = levels.withColumns(
        {
            "operatingunit": col("name3"),
            "countryname": coalesce("name4", "name3"),
            "operatingunit_iso": col("iso3"),
            "country_iso": coalesce("iso4", "iso3"),
        }
    )
    return named_levels.drop("name3", "name4", "iso3", "iso4")


def first_subnational_level() -> Column:
    """Return the level directly below the country, or null if it has no planning areas."""
    return when(isnotnull("prioritization"), try_add("country", lit(1)))


def get_level_labels(level: Column) -> Column:
    """Return the labels for a level number, based on the country's level columns."""
    return true_condition_names(
        {label: level == col(name) for name, label in LEVEL_LABELS.items()}
    )


def unpivot_levels(
    levels: DataFrame, columns: tuple[str, ...] = tuple(LEVEL_LABELS)
) -> DataFrame:
    """Unpivot each country's level columns into ``label`` and ``level``, dropping null levels."""
    id_columns = [name for name in levels.columns if name not in columns]
    return levels.unpivot(id_columns, list(columns), "label", "level").where(
        "level is not null"
    )


def reshape_levels(levels: DataFrame) -> DataFrame:
    """Add country names and the derived ``snu1`` level, then apply :func:`unpivot_levels`."""
    enriched_levels = with_country_names(levels).withColumn(
        "snu1", first_subnational_level()
    )
    return unpivot_levels(enriched_levels, (*LEVEL_LABELS, "snu1"))


def get_labelled_levels(levels: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return four rows per country with the org view ``label`` and ``level``, keeping nulls."""
    value_columns = [col(column).alias(label) for column, label in LEVEL_LABELS.items()]
    return levels.unpivot(
        ["countryuid", *passthrough_columns], value_columns, "label", "level"
    )


def get_country_levels(levels: DataFrame, country: str | None = None) -> DataFrame:
    """Return each country's labelled levels as strings, numbered in descending lexical order."""
    named_levels = with_country_names(levels)
    if country is not None:
        named_levels = named_levels.where(col("countryname") == country)
    label_order = array_position(lit(list(LEVEL_LABELS.values())), col("label"))
    country_window = Window.partitionBy("countryuid").orderBy(
        desc("level"), label_order
    )
    return (
        get_labelled_levels(named_levels, "countryname")
        .withColumn("level", col("level").cast("string"))
        .withColumn("position", row_number().over(country_window))
    )
