"""Tests for reading input tables in each supported format, using synthetic data."""

from __future__ import annotations

import os

import pytest

from tallyhouse.operators import exports
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.tables import Tables
from tests.support import collect_multiset, write_files


def test_text_tables_conform_to_declared_schema(spark, plain_dir, tmp_path, caplog):
    files = {
        "partner_roster.csv": "Expected,extra,mech_code\ntrue,x,007\n",
        "validation_rules.csv": 'rule_id,left_elements,operator\n1,"[""a"",""b""]",<=\n',
        "structured_rows.txt": "Country\tfiscal_year\tqtr1\nLand, North\t2024\t\n",
    }
    tables = Tables(spark, write_files(tmp_path, files))
    assert collect_multiset(tables["partner_roster"]) == {("007", None, True): 1}
    assert "partner_roster.csv lacks the columns [short_name]" in caplog.text
    assert tables["validation_rules"].first().left_elements == ["a", "b"]
    published_df = tables["structured_rows"]
    assert collect_multiset(published_df, "country", "fiscal_year", "qtr1") == {
        ("Land, North", 2024, None): 1
    }
    assert published_df.dtypes == Tables(spark, plain_dir)["structured_rows"].dtypes
    with pytest.raises(FileNotFoundError, match="no table flat_rows"):
        tables["flat_rows"]


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        (
            "partner_roster.csv",
            "mech_code,short_name\n1,A\n2,B, C\n",
            "Line 3 .* too few fields",
        ),
        (
            "partner_roster.txt",
            "mech_code\texpected\n1\tmaybe\n",
            "Line 2 .* unreadable expected",
        ),
        ("structured_rows.csv", "targets\n12.30\n12.34\n", "Line 3 .* inexact targets"),
    ],
)
def test_rejects_text_table_when_parsing_would_lose_data(
    spark, tmp_path, name, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        Tables(spark, write_files(tmp_path, {name: text}))[name.partition(".")[0]]


def test_register_uses_most_recently_modified_export(spark, tmp_path, caplog):
    files = {
        "FY23 - Mechanisms partners agencies.csv": "uid,code\nreissued,1\nshort\n",
        "FY24 - Mechanisms partners agencies.csv": "uid,code\nstale,2\n",
        "FY25 - Levels.csv": "uid\nother\n",
    }
    os.utime(
        write_files(tmp_path, files) / "FY24 - Mechanisms partners agencies.csv", (0, 0)
    )
    register_df = exports.get_latest_register(CsvFiles.from_folder(spark, tmp_path))
    assert collect_multiset(register_df, "uid", "code") == {("reissued", "1"): 1}
    assert "Line 3 of FY23" in caplog.text
