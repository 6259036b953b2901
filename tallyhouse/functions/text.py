"""String expressions. Comparisons are exact and ordering is by code point."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    overlay,
    position,
    regexp_count,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    substring_index,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match: null if there is no match, empty for an empty group."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def replace_first(
    text: ColumnOrName, literal: ColumnOrName, replacement: str = ""
) -> Column:
    """Replace only the first occurrence of ``literal``; null if the text or the literal is null."""
    start = position(literal, text)
    replaced = overlay(text, lit(replacement), start, length(literal))
    return when(start == 0, as_column(text)).otherwise(replaced)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def has_digit(text: ColumnOrName) -> Column:
    """Check whether a string contains any Unicode decimal digit; false for null."""
    return coalesce(rlike(text, lit(r"\p{Nd}")), lit(False))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by Unicode whitespace."""
    return regexp_count(text, lit(r"(?U)\S+"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def join_or_null(items: ColumnOrName) -> Column:
    """Join an array into a comma-separated string; null if the array is empty."""
    return when(size(items) > 0, array_join(items, ", "))


def join_sorted_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct non-null values into a sorted, comma-separated string; null if none."""
    return join_or_null(sort_array(collect_set(value)))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Null conditions count as false."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    # Unlike array_compact, array_remove supports codegen.
    return array_remove(array(*names), "")
