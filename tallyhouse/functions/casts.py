"""Lossless casts from strings to a declared data type.

Spark's casts are lenient. They round ``12.34`` to fit a scale of one, drop the time from a date,
parse ``2024`` as January 1, and stop parsing an array at its first closing bracket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from tallyhouse.functions.text import full_match

_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_MIDNIGHT_PATTERN = r"[ T]00:00(?::00(?:\.0*)?)?"
_SUB_MICROSECOND_PATTERN = r"\.[0-9]{6}0*[1-9]"
_SCIENTIFIC_PATTERN = r"\A\s*[+-]?([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]{1,4})\s*\z"
_FLAT_JSON_ARRAY_PATTERN = r'\[(?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")*+\]'


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null on failure. Arrays are parsed as JSON."""
    if isinstance(data_type, ArrayType):
        return from_json(text, data_type)
    return text.try_cast(data_type)


def is_lossless_cast(text: Column, data_type: DataType) -> Column:
    """Check whether a string accepted by :func:`lenient_cast` keeps its exact value when cast."""
    match data_type:
        case StringType() | BooleanType() | IntegralType():
            return lit(True)
        case DecimalType(scale=scale):
            fits_scale = _matches_with_padding(
                text, rf"[+-]?[0-9]*(?:\.[0-9]{{0,{scale}}}0*)?"
            )
            return fits_scale | coalesce(
                _scientific_notation_scale(text) <= scale, lit(False)
            )
        case DateType():
            return _matches_with_padding(
                text, f"{_DATE_PATTERN}(?:{_MIDNIGHT_PATTERN})?"
            )
        case TimestampType():
            return _matches_with_padding(
                text, f"{_DATE_PATTERN}(?:[ T].*)?"
            ) & ~text.rlike(_SUB_MICROSECOND_PATTERN)
        case ArrayType(elementType=StringType()):
            return _matches_with_padding(text, _FLAT_JSON_ARRAY_PATTERN)
    raise TypeError(f"Text cannot be read exactly as {data_type.simpleString()}")


def lossless_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless the cast is lossless."""
    return when(is_lossless_cast(text, data_type), lenient_cast(text, data_type))


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return full_match(text, rf"\s*{pattern}\s*")


def _scientific_notation_scale(text: Column) -> Column:
    """Return the decimal scale required by a number like ``1.250e2``; null for other notations."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3)
    )
    n_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    shift = exponent.try_cast("int")
    return when(n_digits > 0, n_digits - length(integer_part) - shift).otherwise(
        shift * 0
    )
