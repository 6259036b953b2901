"""Validate CSV headers and values against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    col,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.casts import lossless_cast, lenient_cast
from tallyhouse.functions.headers import lower_case_names
from tallyhouse.functions.text import join_or_null
from tallyhouse.sources.csv_files import CsvFiles


def find_schema_differences(
    files: CsvFiles, expected_columns: Sequence[str]
) -> DataFrame:
    """Return arrays of ``further_columns`` (unexpected) and ``missing_columns`` per ``file``."""
    actual = lower_case_names(col("header"))
    expected = lit(list(expected_columns))
    return files.headers.select(
        "file",
        array_except(actual, expected).alias("further_columns"),
        array_except(expected, actual).alias("missing_columns"),
    )


def parse_typed_records(
    files: CsvFiles, schema: StructType, **read_options: object
) -> DataFrame:
    """Return :meth:`CsvFiles.records` with ``fields`` cast to the schema and errors in ``problem``.

    A record is invalid if it has the wrong field count, or if a value is *unreadable* (cannot be
    parsed) or *inexact* (loses precision, such as ``12.34`` at scale 1). Such values become null.
    """
    raw_cols = {field.name: col("fields")[field.name] for field in schema}
    typed_cols = [
        lossless_cast(raw_cols[field.name], field.dataType).alias(field.name)
        for field in schema
    ]

    def get_cast_error(name: str) -> Column:
        cast_failed = raw_cols[name].isNotNull() & col("typed")[name].isNull()
        is_unparseable = lenient_cast(raw_cols[name], schema[name].dataType).isNull()
        message = when(is_unparseable, f"an unreadable {name}").otherwise(
            f"an inexact {name}"
        )
        return when(cast_failed, message).otherwise("")

    cast_errors = [
        get_cast_error(field.name) for field in schema if field.dataType != StringType()
    ]
    cast_error_msg = join_or_null(array_remove(array(lit(""), *cast_errors), ""))
    error_msg = when(col("ragged"), "too many or too few fields").otherwise(
        cast_error_msg
    )
    return (
        files.named(lower_case_names)
        .records(schema.names, **read_options)
        .withColumn("typed", struct(*typed_cols))
        .withColumns({"problem": error_msg, "fields": col("typed")})
        .drop("typed")
    )
