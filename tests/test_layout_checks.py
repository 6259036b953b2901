"""Tests for header-only validation of landed files. All file contents are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit, to_json

from tallyhouse import cli
from tallyhouse.functions.csv import BYTE_ORDER_MARK
from tallyhouse.plans.layout_checks import check_releases, check_submissions
from tallyhouse.sources import file_heads, storage
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tests.plain_tables import HEADER
from tests.support import collect_multiset, create_unreadable_file, write_files


def collect_headers(files: CsvFiles):
    return collect_multiset(
        files.headers, "file", "modified_at", "header_line_no", to_json("header")
    )


def test_files_with_complete_header_skip_full_scan(spark, tmp_path, monkeypatch):
    records = "1,2\n" * 50_000
    files = {
        "plain.csv": f"a,b\n{records}",
        "sub/_50% +é [x].csv": f'{BYTE_ORDER_MARK}"two\nlines",b\r\n"open,3\n{records}',
        "unended.csv": "a",
        "empty.csv": "",
    }
    listing = Listing(spark, write_files(tmp_path / "in box", files))
    monkeypatch.setattr(
        listing, "scan", lambda *_: pytest.fail("A file was read whole")
    )
    source = CsvFiles.headers_only(listing, lit(True))
    assert dict(source.headers.select("file", "header").collect()) == {
        "plain.csv": ["a", "b"],
        "sub/_50% +é [x].csv": ["two\nlines", "b"],
        "unended.csv": ["a"],
        "empty.csv": [],
    }


@pytest.mark.parametrize("schemes", [("file:",), ()], ids=["by tasks", "by Spark"])
def test_header_only_read_matches_full_read_at_any_truncation_point(
    spark, tmp_path, monkeypatch, schemes
):
    monkeypatch.setattr(storage, "DIRECT_SCHEMES", schemes)
    monkeypatch.setattr(file_heads, "HEAD_BYTES", 14)
    # Deliberately malformed input.
    rng = Random(5)
    tokens = ['"', '""', ",", ',"', '",', "\n", "\r\n", " ", "a", "é", "b\nc"]
    files = {
        f"{n}.csv": BYTE_ORDER_MARK * (n % 2) + "".join(rng.choices(tokens, k=n % 25))
        for n in range(400)
    }
    listing = Listing(spark, write_files(tmp_path, files))
    source = CsvFiles.headers_only(listing, lit(True))
    assert collect_headers(source) == collect_headers(CsvFiles.from_listing(listing))


def test_every_submission_has_validation_result_even_if_unreadable(spark, tmp_path):
    files = {
        "FY24Q4 good.csv": f"{HEADER}\n",
        "FY24Q4 odd.csv": HEADER.replace("value", "amount"),
        "FY24Q3 other.csv": "x\n",
    }
    create_unreadable_file(write_files(tmp_path, files) / "FY24Q4 locked.csv")
    assert set(collect_multiset(check_submissions(spark, tmp_path, "2024Q3"))) == {
        ("FY24Q4 good.csv", 6, None, None, True, True),
        ("FY24Q4 odd.csv", 6, "amount", "value", False, False),
        ("FY24Q4 locked.csv", None, None, None, None, False),
    }


def test_release_schema_is_validated_before_loading(spark, tmp_path):
    files = {
        "areas_A_1": "superseded\n",
        "areas_A_2": "Fiscal_Year\tcountry\tshare\n2024\tA\t1\n",
        "sites_A_1": "fiscal_year\tcountryname\n2024\tA\n",
    }
    patterns = {
        "PSNU_IM": "areas_(.)_",
        "Site_IM": "sites_(.)_",
        "NAT_SUBNAT": "estimates",
    }
    report_df = check_releases(spark, write_files(tmp_path, files), patterns)
    assert set(
        collect_multiset(report_df, "dataset", "file", "further_columns", "refusal")
    ) == {
        ("PSNU_IM", "areas_A_2", "share", None),
        ("Site_IM", "sites_A_1", "countryname", "lacks country"),
        ("NAT_SUBNAT", None, None, "has no file"),
    }


def test_cli_runs_header_and_release_checks(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    folder = write_files(
        tmp_path, {"FY24Q4.csv": f"{HEADER},remark\n", "PSNU_IM.txt": "country\n"}
    )
    cli.main(["check-headers", f"--input={folder}", "--period=2024Q3"])
    assert "remark" in capsys.readouterr().out
    cli.main(["check-releases", f"--input={folder}", f"--csv={folder / 'report'}"])
    report_df = spark.read.csv(str(folder / "report"), header=True)
    assert collect_multiset(report_df, "refusal") == {
        ("lacks fiscal_year",): 1,
        ("has no file",): 2,
    }
