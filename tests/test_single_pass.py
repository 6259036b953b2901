"""Tests for single-pass reads, including failures after the header is read. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import array_join, to_json

from tallyhouse.operators import inbox
from tallyhouse.plans import submission_steps
from tallyhouse.plans.published_load import load_published_files, read_published
from tallyhouse.sources import csv_files, file_heads, storage
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.run_folder import RunFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import FILES_TABLE, RECORDS_TABLE, watch_inbox
from tests.plain_tables import HEADER
from tests.support import (
    collect_multiset,
    create_unreadable_file,
    settings,
    write_files,
)

SOUND = "FY24Q4 sound.csv"
FAILING = "FY24Q4 failing.csv"
SUBMISSIONS = dict.fromkeys([SOUND, FAILING], f"{HEADER}\n" + "e,2024Q3,u,c,m,1\n" * 50)
EXPECTED_OUTCOMES = {(SOUND, "read"): 1, (FAILING, "unreadable"): 1}


@pytest.fixture
def by_first_bytes(spark, monkeypatch) -> Iterator[None]:
    """Lower the size thresholds so that files of a few hundred bytes use partial reads for headers."""
    monkeypatch.setattr(file_heads, "HEAD_BYTES", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def fail_after_header(monkeypatch, path: Path) -> None:
    """Make the test file at ``path`` unreadable as soon as its first bytes have been fetched."""
    original_first_lines = file_heads.first_lines

    def read_then_make_unreadable(*args: object) -> tuple:
        result = original_first_lines(*args)
        path.unlink()
        create_unreadable_file(path)
        return result

    monkeypatch.setattr(file_heads, "first_lines", read_then_make_unreadable)


def test_only_first_bytes_are_read_until_records_are_requested(
    spark, tmp_path, by_first_bytes, monkeypatch
):
    fail_after_header(monkeypatch, write_files(tmp_path, SUBMISSIONS) / FAILING)
    files = CsvFiles.from_folder(spark, tmp_path)
    assert collect_multiset(files.headers, array_join("header", ",")) == {(HEADER,): 2}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.lines.collect()


@pytest.mark.parametrize("schemes", [("file:",), ()], ids=["by tasks", "by Spark"])
def test_short_long_and_split_files_match_full_read(
    spark, tmp_path, by_first_bytes, monkeypatch, schemes
):
    def collect_contents(files: CsvFiles) -> tuple:
        return collect_multiset(
            files.headers, "file", "modified_at", to_json("header")
        ), collect_multiset(files.lines)

    # Generate deliberately malformed CSV content.
    rng = Random(8)
    tokens = ['"', '""', ",", ',"', '",', "\n", "\r\n", " ", "a", "é", "b\nc"]
    file_contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=i % 30)) for i in range(200)
    }
    file_contents |= {"_hidden.csv": "a,b\n" * 10, "split.csv": "a,b\n" * 100}
    listing = Listing(spark, write_files(tmp_path, file_contents))
    expected = collect_contents(CsvFiles.from_listing(listing, to_the_end=True))

    monkeypatch.setattr(storage, "DIRECT_SCHEMES", schemes)
    monkeypatch.setattr(file_heads, "HEAD_BYTES", 14)
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 300)
    assert collect_contents(CsvFiles.from_listing(listing)) == expected


def test_ingest_skips_file_failing_after_header_and_reports_it_on_resume(
    spark, tmp_path, by_first_bytes, monkeypatch
):
    folder = write_files(tmp_path / "inbox", SUBMISSIONS)
    file_filter = inbox.is_submission("2024Q3")
    fail_after_header(monkeypatch, folder / FAILING)
    run = RunFolder(spark, tmp_path / "runs", "first")
    files, records_df = submission_steps.ingest(
        run, Listing(spark, folder), file_filter
    )
    assert files.unreadable == [FAILING] and collect_multiset(records_df, "file") == {
        (SOUND,): 50
    }
    assert collect_multiset(run.read_text("checks/structure", ["file_name"])) == {
        (SOUND,): 1
    }

    report_df = submission_steps.ingest_inbox(run, Listing(spark, folder), file_filter)
    assert collect_multiset(report_df, "file_name", "outcome") == EXPECTED_OUTCOMES


def test_watch_inbox_stores_no_records_from_file_failing_after_header(
    spark, tmp_path, references, by_first_bytes, monkeypatch
):
    folder = write_files(tmp_path / "inbox", SUBMISSIONS)
    fail_after_header(monkeypatch, folder / FAILING)
    warehouse = Warehouse(spark, tmp_path / "stored")
    watch_inbox(folder, warehouse, references, "2024Q3").awaitTermination()
    assert collect_multiset(warehouse.read(RECORDS_TABLE), "file_name") == {
        (SOUND,): 50
    }
    assert (
        collect_multiset(warehouse.read(FILES_TABLE), "file_name", "outcome")
        == EXPECTED_OUTCOMES
    )


def test_release_failing_after_header_is_rejected_and_adds_no_columns(
    spark, tmp_path, by_first_bytes, monkeypatch
):
    file_contents = {
        "areas": "fiscal_year\tcountry\n" + "2024\tA\n" * 50,
        "sites": "fiscal_year\tcountry\tshare\n" + "2024\tA\t1\n" * 50,
    }
    folder = write_files(tmp_path / "in", file_contents)
    warehouse = Warehouse(spark, tmp_path / "stored")
    fail_after_header(monkeypatch, folder / "sites")
    patterns = {"PSNU_IM": "areas", "Site_IM": "sites", "NAT_SUBNAT": "estimates"}
    selected_files = load_published_files(folder, patterns, warehouse)
    assert [
        (entry.refusal, entry.further_columns) for entry in selected_files if entry.file
    ] == [
        (None, []),
        ("cannot be read", []),
    ]
    assert collect_multiset(read_published(warehouse), "table_name") == {
        ("psnuxim",): 50
    }
