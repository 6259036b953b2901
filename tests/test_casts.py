"""Tests that strings are cast to typed values only when the conversion is lossless."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tallyhouse.functions.casts import lossless_cast
from tests.support import make_df


def cast_all(spark, texts: list[str], ddl: str) -> dict:
    df = make_df(spark, "text string", list(zip(texts)))
    return dict(
        df.select("text", lossless_cast(col("text"), DataType.fromDDL(ddl))).collect()
    )


def test_decimal_cast_accepts_only_values_that_fit_precision_and_scale(spark):
    integer_parts = ["0", "12", "-1200", "+007"]
    fractional_parts = ["", ".", ".0", ".3", ".300", ".34", ".0001"]
    texts = list(
        map(
            "".join,
            product(
                integer_parts, fractional_parts, ["", "e0", "E1", "e-1", "e-3", "e+3"]
            ),
        )
    )
    texts += [".5", " 1.5 ", "0." + "0" * 50 + "1", "1." + "0" * 30]

    def get_expected_decimal(text: str) -> Decimal | None:
        value = Decimal(text)
        return value if value == round(value, 1) and abs(value) < 10**5 else None

    assert cast_all(spark, texts, "decimal(6,1)") == {
        text: get_expected_decimal(text) for text in texts
    }


@pytest.mark.parametrize(
    ("ddl", "exact", "lossy"),
    [
        ("int", ["7", " -07 "], ["7.5", "3000000000", "1e2"]),
        (
            "date",
            ["2024-02-29", "2024-2-9 00:00:00"],
            ["2024", "2024-02-29 13:00", "2024-02-01Tx"],
        ),
        (
            "timestamp",
            ["2024-01-01 10:00:00.123456000Z"],
            ["2024-01-01 10:00:00.1234567", "10:00"],
        ),
        (
            "array<string>",
            ['["a]", "\\""]', "[]"],
            ['["a"], ["b"]', '["a"] and more', "a"],
        ),
    ],
)
def test_non_decimal_casts_reject_truncation_and_incomplete_input(
    spark, ddl, exact, lossy
):
    values = cast_all(spark, exact + lossy, ddl)
    assert [text for text in exact + lossy if values[text] is not None] == exact
