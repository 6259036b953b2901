"""Tests for column expressions on edge-case strings."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from tallyhouse.functions import csv, dates, headers, numbers, text
from tests.support import make_df


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    df = make_df(spark, "x string", [(value,) for value in expected])
    assert dict(df.select("x", expression).collect()) == expected


def test_replaces_only_first_literal_occurrence(spark):
    cases = {"a.b.c": "a+b.c", "abc": "abc", "😀.é": "😀+é", "": "", None: None}
    assert_evaluates_to(spark, text.replace_first("x", lit("."), "+"), cases)
    assert_evaluates_to(spark, text.replace_first("x", lit("")), {"abc": "abc"})
    assert_evaluates_to(
        spark, text.replace_first("x", lit(None).cast("string")), {"abc": None}
    )


def test_extract_distinguishes_empty_match_from_no_match(spark):
    assert_evaluates_to(
        spark, text.extract_or_null("x", r"\((.*)\)"), {"(a)": "a", "()": "", "(": None}
    )


def test_detects_unicode_digits_but_parses_only_ascii_numbers(spark):
    assert_evaluates_to(
        spark, text.has_digit("x"), {"a1": True, "٣": True, "½": False, None: False}
    )
    invalid_inputs = [
        "٣",
        "1\n",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.23456",
        "1" * 13,
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        numbers.parse_number("x"),
        {"-007.50": Decimal("-7.5")} | dict.fromkeys(invalid_inputs),
    )


def test_parses_only_valid_iso_or_compact_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid_inputs = [
        "2023-02-29",
        "2024-2-29",
        "2024-0229",
        "2024-02-29 ",
        "2024-02-29T00",
        "2024",
        None,
    ]
    cases = {"2024-02-29": leap_day, "20240229": leap_day} | dict.fromkeys(
        invalid_inputs
    )
    assert_evaluates_to(spark, dates.parse_iso_or_compact_date("x"), cases)


def test_fiscal_year_starts_in_october(spark):
    quarter_index = dates.quarter_index("x")
    fiscal_period = array(
        dates.fiscal_year(quarter_index), dates.fiscal_quarter(quarter_index)
    )
    assert_evaluates_to(
        spark,
        fiscal_period,
        {"2023Q4": [2024, 1], "2024Q3": [2024, 4], "2024q3": [None, None]},
    )
    assert_evaluates_to(
        spark, dates.quarter_end("x"), {"2024Q1": date(2024, 3, 31), "soon": None}
    )
    assert [dates.fiscal_label(period) for period in ("2024Q3", "2099Q4")] == [
        "FY24Q4",
        "FY00Q1",
    ]
    with pytest.raises(ValueError, match="2024Q3"):
        dates.fiscal_label("FY24Q4")


def test_splits_fields_on_unquoted_commas(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '" two\nlines ",\tc ': ["two\nlines", "c"],
        '5" pipe,"open,end': ['5" pipe', '"open', "end"],
        f'"{"x" * 200_000}",y': ["x" * 200_000, "y"],
        f'{csv.BYTE_ORDER_MARK}"a",b': ["a", "b"],
        "": [],
    }
    assert_evaluates_to(spark, csv.COMMAS.header_fields("x"), cases)


def test_sheet_headers_are_snake_cased_and_duplicates_are_suffixed(spark):
    cases = {
        ",...3,patientID,Birth (yyyy-mm-dd)": [None, None, "patient_id", "birth"],
        "Age,AGE,,age,?,!": ["age", "age_2", None, "age_3", "x", "x_2"],
        "Größe,d yyyy mm dd,D yyyy mm dd": ["gr_e", "d", "d_yyyy_mm_dd_2"],
    }
    assert_evaluates_to(
        spark, headers.normalize_sheet_header(csv.COMMAS.header_fields("x")), cases
    )
