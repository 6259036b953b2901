"""Tests for the streaming jobs across micro-batches, restarts and replays, using synthetic data."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import (
    daily_errors,
    inbox,
    labelled_rows,
    runner,
    running_totals,
    status_board,
)
from tallyhouse.streaming.runner import read_submitted_rows_stream
from tests.plain_tables import HEADER, make_submitted_row
from tests.support import (
    make_arrow_table,
    collect_multiset,
    create_unreadable_file,
    write_files,
)

ORIGINAL_ROW = make_submitted_row(1, 1, "5", day=2)
MICRO_BATCHES = [
    [ORIGINAL_ROW, ORIGINAL_ROW, make_submitted_row(1, 2, "1", day=2, orgunit="ward")],
    [
        make_submitted_row(2, 1, "7", day=3),
        make_submitted_row(1, 3, "junk", day=2, attributeoptioncombo="south"),
    ],
    [make_submitted_row(3, 1, "9", day=1), ORIGINAL_ROW],
]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> Callable[..., Warehouse]:
    """Return a runner that restarts a streaming job for each micro-batch.

    The second batch fails after its warehouse commit, so Spark replays it.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batches(job: Callable, *job_args: object) -> Warehouse:
        def run_job(warehouse: Warehouse) -> None:
            job(
                read_submitted_rows_stream(spark, landing_dir), warehouse, *job_args
            ).awaitTermination()

        def commit_then_fail(*writes, **properties) -> None:
            Warehouse(spark, tmp_path / "stored").commit(*writes, **properties)
            raise OSError("stopped")

        for batch_index, rows in enumerate(MICRO_BATCHES):
            pq.write_table(
                make_arrow_table("flat_rows", rows),
                landing_dir / f"{batch_index}.parquet",
            )
            if batch_index == 2:
                os.utime(landing_dir / "2.parquet", (1e9, 1e9))
            if batch_index == 1:
                failing_warehouse = Warehouse(spark, tmp_path / "stored")
                monkeypatch.setattr(failing_warehouse, "commit", commit_then_fail)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run_job(failing_warehouse)
            run_job(Warehouse(spark, tmp_path / "stored"))
        return Warehouse(spark, tmp_path / "stored")

    return run_batches


def test_labels_each_row_exactly_once(feed, references):
    labelled_df = labelled_rows.read_labelled_rows(
        feed(labelled_rows.label_rows, references.tables)
    )
    assert collect_multiset(
        labelled_df, "file_id", "line_no", "orgunit_name", "mech_code"
    ) == {
        (1, 1, "Clinic", "1"): 1,
        (1, 2, "Ward", "1"): 1,
        (1, 3, "Clinic", "2"): 1,
        (2, 1, "Clinic", "1"): 1,
        (3, 1, "Clinic", "1"): 1,
    }


def test_correction_replaces_previous_value_in_running_totals(feed):
    totals_df = running_totals.read_running_totals(feed(running_totals.keep_totals))
    assert collect_multiset(totals_df, "attributeoptioncombo", "n_cells", "total") == {
        ("north", 2, 8): 1
    }


def test_daily_errors_group_by_utc_date_and_count_distinct_files_across_batches(
    feed, references
):
    counts_df = daily_errors.read_daily_errors(
        feed(daily_errors.count_errors, references)
    )
    assert set(
        collect_multiset(
            counts_df, "received_day", "im", "n_rows", "n_files", "n_bad_value"
        )
    ) == {
        (date(2024, 10, 1), "NORTH", 1, 1, 0),
        (date(2024, 10, 2), "NORTH", 4, 1, 0),
        (date(2024, 10, 2), "SandC 2", 1, 1, 1),
        (date(2024, 10, 3), "NORTH", 1, 1, 0),
    }


def test_batch_does_not_rewrite_other_day_or_period_partitions(
    spark, tmp_path, references
):
    (landing_dir := tmp_path / "landing").mkdir()
    warehouse = Warehouse(spark, tmp_path / "stored")
    jobs = {
        daily_errors.TABLE: (daily_errors.count_errors, references),
        running_totals.TOTALS_TABLE: (running_totals.keep_totals,),
        status_board.FILES_TABLE: (status_board.keep_board, references, "2024Q3"),
    }

    def ingest_and_list_files(row: dict) -> list[set[str]]:
        pq.write_table(
            make_arrow_table("flat_rows", [row]),
            landing_dir / f"{row['file_id']}.parquet",
        )
        for job, *job_args in jobs.values():
            job(
                read_submitted_rows_stream(spark, landing_dir), warehouse, *job_args
            ).awaitTermination()
        return [set(warehouse.read(table).inputFiles()) for table in jobs]

    files_before = ingest_and_list_files(
        make_submitted_row(1, 1, "5", day=1, period="2024Q2")
    )
    files_after = ingest_and_list_files(make_submitted_row(2, 1, "7", day=2))
    assert all(before < after for before, after in zip(files_before, files_after))


def test_status_board_starts_with_all_mechanisms_unreported(
    spark, tmp_path, feed, references
):
    warehouse = Warehouse(spark, tmp_path / "stored")
    stream_df = read_submitted_rows_stream(spark, tmp_path / "landing")

    def read_board() -> set:
        return set(
            collect_multiset(
                warehouse.read(status_board.BOARD_TABLE),
                "mech_uid",
                "status",
                "n_files",
            )
        )

    status_board.keep_board(
        stream_df, warehouse, references, "2024Q3"
    ).awaitTermination()
    assert read_board() == {
        ("north", "did not report", 0),
        ("quiet", "did not report", 0),
    }
    feed(status_board.keep_board, references, "2024Q3")
    assert read_board() == {
        ("north", "reported", 3),
        ("quiet", "did not report", 0),
        ("south", "should not report", 1),
    }
    with pytest.raises(ValueError, match="board of 2024Q3"):
        status_board.keep_board(stream_df, warehouse, references, "2024Q4")


def test_ingests_each_inbox_file_exactly_once(spark, tmp_path: Path, references):
    file_batches = [
        {"FY24Q3 ignored.csv": f"{HEADER}\ntested,2024Q3,clinic,all,north,1\n"},
        {
            "FY24Q4 [a].csv": f"{HEADER}\ntested,2024Q3,clinic,all,north,1\nshort\n,,,,,\n"
        },
        {"FY24Q4 50%.csv": "VALUE,org unit,period\n2,ward,2024Q3\n"},
        {"_FY24Q4 alone.csv": "value\n3\n"},
        {},
    ]
    (tmp_path / "landing").mkdir()
    create_unreadable_file(tmp_path / "landing" / "FY24Q4 locked.csv")
    for files in file_batches:
        landing_dir = write_files(tmp_path / "landing", files)
        warehouse = Warehouse(spark, tmp_path / "stored")
        inbox.watch_inbox(
            landing_dir, warehouse, references, "2024Q3"
        ).awaitTermination()

    assert collect_multiset(inbox.read_file_counts(warehouse)) == {
        ("FY24Q4 [a].csv", 2, 1, 1, 1): 1,
        ("FY24Q4 50%.csv", 1, 1, 0, 0): 1,
        ("_FY24Q4 alone.csv", 1, 1, 0, 0): 1,
    }
    outcomes = collect_multiset(warehouse.read(inbox.FILES_TABLE), "outcome")
    assert outcomes == {("read",): 2, ("partly read",): 1, ("unreadable",): 1}
    quarantined_df = warehouse.read(inbox.RECORDS_TABLE, [inbox.QUARANTINED])
    assert collect_multiset(quarantined_df, "file_name", "line") == {
        ("FY24Q4 [a].csv", "short"): 1
    }


def test_inbox_stream_discovers_hidden_files_after_restart(
    spark, tmp_path: Path, references, monkeypatch
):
    landing_dir = write_files(tmp_path / "landing", {"_FY24Q4 first.csv": "value\n1\n"})
    warehouse = Warehouse(spark, tmp_path / "stored")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(warehouse, "commit", lambda *writes, **properties: 1 / 0)
        inbox.watch_inbox(
            landing_dir, warehouse, references, "2024Q3"
        ).awaitTermination()

    def wait_for_file_count(n_files: int) -> None:
        deadline = time.monotonic() + 120
        while (
            inbox.read_file_counts(Warehouse(spark, warehouse.root)).count() < n_files
        ):
            assert time.monotonic() < deadline and not query.awaitTermination(1)

    query = inbox.watch_inbox(
        landing_dir, warehouse, references, "2024Q3", interval="1 second"
    )
    try:
        wait_for_file_count(1)
        staged_file = write_files(tmp_path, {"draft": "value\n2\n"}) / "draft"
        staged_file.rename(landing_dir / ".FY24Q4 second.csv")
        wait_for_file_count(2)
    finally:
        query.stop()
    assert collect_multiset(inbox.read_file_counts(warehouse), "n_rows") == {(1,): 2}


def test_slow_hidden_file_scan_is_throttled_to_ten_percent_of_elapsed_time(monkeypatch):
    now, scan_times = 0, []
    monkeypatch.setattr(runner, "monotonic", lambda: now)

    @runner.paced
    def scan_hidden_files() -> set[str]:
        nonlocal now
        scan_times.append(now)
        now += 30
        return {"_late.csv"}

    discovered_files = []
    for now in range(0, 700, 60):
        discovered_files += scan_hidden_files()
    assert scan_times == [0, 300, 600] and discovered_files == ["_late.csv"] * 3
