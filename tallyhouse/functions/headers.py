"""Expressions for normalizing file headers into column names.

Headers are passed as array columns, so Spark can process any number of files. A null name
marks a column to drop.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    create_map,
    format_string,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.text import ascii_lower

# Maps lowercase aliases to canonical flat-file column names.
FLAT_FILE_ALIASES = {
    "org unit": "orgunit",
    "dataelementid": "dataelement",
    "attroptioncombo": "attributeoptioncombo",
}

# Spreadsheet tools give unnamed columns names like "...7"; date columns end in a format hint.
UNNAMED_PREFIX = "..."
DATE_HINT = "_yyyy_mm_dd"


def lower_case_names(header: Column) -> Column:
    """Lowercase the column names."""
    return transform(header, lambda name: lower(name))


def flat_file_names(header: Column) -> Column:
    """Lowercase the column names and map known aliases to their canonical names."""
    aliases = create_map(
        *[lit(text) for pair in FLAT_FILE_ALIASES.items() for text in pair]
    )
    return transform(
        lower_case_names(header),
        lambda name: coalesce(try_element_at(aliases, name), name),
    )


def deduplicate_column_names(
    header: Column, reserved_names: Sequence[str] = ()
) -> Column:
    """Lowercase and deduplicate column names so that every column can be stored.

    Duplicates and names in ``reserved_names`` are suffixed with their 1-based position, e.g.
    ``note_7``. Unnamed columns get a name like ``column_7``.
    """
    names = lower_case_names(header)

    def make_unique(name: Column, index: Column) -> Column:
        is_available = (array_position(names, name) == index + 1) & ~name.isin(
            "", *reserved_names
        )
        prefix = when(name == "", "column").otherwise(name)
        return when(is_available, name).otherwise(
            format_string("%s_%d", prefix, index + 1)
        )

    return transform(names, make_unique)


def to_snake_case(name: Column) -> Column:
    """Convert a free-form name to snake case, or to ``x`` if it has no letters or digits."""
    words = ascii_lower(regexp_replace(name, "(?<=[a-z])(?=[A-Z])", "_"))
    snake_name = btrim(regexp_replace(words, "[^a-z0-9]+", "_"), lit("_"))
    return regexp_replace(snake_name, r"\A\z", "x")


def normalize_sheet_header(header: Column) -> Column:
    """Convert names to snake case, drop unnamed columns, number duplicates and strip date hints."""
    snake_names = transform(
        header,
        lambda name: when(
            (name != "") & ~name.startswith(UNNAMED_PREFIX), to_snake_case(name)
        ),
    )

    def normalize_suffix(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(snake_names, 1, index + 1), lambda other: other == name)
        )
        suffix = when(occurrence > 1, format_string("_%d", occurrence)).otherwise("")
        return regexp_replace(concat(name, suffix), rf"{DATE_HINT}\z", "")

    return transform(snake_names, normalize_suffix)


def find_column_positions(
    header: Column, candidates: Iterable[Sequence[str]]
) -> Column:
    """For each candidate list, return the 0-based header index of the first name found, or null."""

    def find_first_position(names: Column) -> Column:
        positions = transform(
            names, lambda name: (array_position(header, name) - 1).cast("int")
        )
        return get(array_remove(positions, -1), 0)

    candidates_col = from_json(
        lit(json.dumps(list(map(list, candidates)))), "array<array<string>>"
    )
    return transform(candidates_col, find_first_position)
