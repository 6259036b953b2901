"""Tests for uninterrupted and resumed runs of the quarterly job, using synthetic partner files."""

from __future__ import annotations

import csv
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyhouse.operators.id_schemes import IdSchemes
from tallyhouse.plans import submission_steps
from tallyhouse.plans.submission import RunOptions, SubmissionRun, build_run_history
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.sources.tables import Tables
from tests.plain_tables import HEADER
from tests.support import (
    collect_multiset,
    create_unreadable_file,
    get_executed_plan,
    write_files,
)

RUN_TIMESTAMP = "2025-01-01 000000"
INBOX = {
    "FY24Q4 north.csv": f"{HEADER}\n"
    "tested,2024Q3,clinic,all,north,2\n"
    "positive,2024Q3,clinic,all,north,3\n"
    "tested,2024Q2,ward,all,north,4\n"
    "tested,2024Q3,ward,all,ended,5\n"
    "tested,2024Q3,ward\n",
    "_FY24Q4 south.csv": "Value,Org Unit,DataElementID,Period,AttrOptionCombo,categoryOptionCombo\n"
    "-6,town,tested,2024Q3,south,all\n",
    "FY24Q4 no bytes.csv": "",
    "FY24Q3 north.csv": f"{HEADER}\ntested,2024Q3,clinic,all,north,99\n",
    "FY24Q4/FY23Q1 north.csv": f"{HEADER}\ntested,2024Q3,clinic,all,north,98\n",
}
EXPECTED_RECONCILIATION = {("NORTH", 3, 2, 2): 1, ("SandC 2", 1, 1, 1): 1}


def job(
    spark, plain_dir, base_dir: Path, period: str = "2024Q3", **options
) -> SubmissionRun:
    inbox_dir = base_dir / "in"
    output_dir = base_dir / "out"
    tables = Tables(spark, plain_dir)
    return SubmissionRun(
        spark,
        inbox_dir,
        output_dir,
        tables,
        period,
        RUN_DATE,
        RUN_TIMESTAMP,
        RunOptions(**options),
    )


def read_csv_output(base_dir: Path, output_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a CSV output as sorted tuples, without using Spark."""
    part_files = (base_dir / "out" / RUN_TIMESTAMP / output_name).rglob("part-*")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    return sorted(tuple(row[name] for name in columns) for row in rows)


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_run_reconciles_all_records_and_failed_checks_only_warn(
    spark, plain_dir, tmp_path, caplog
):
    # Deliberately corrupt file containing every byte value, simulating a workbook renamed to .csv.
    (write_files(tmp_path / "in", INBOX) / "FY24Q4 binary.csv").write_bytes(
        bytes(range(256))[::-1]
    )
    create_unreadable_file(tmp_path / "in" / "FY24Q4 locked.csv")
    run = job(spark, plain_dir, tmp_path)
    run.run()

    assert collect_multiset(run.reconcile()) == EXPECTED_RECONCILIATION
    quarantine = dict(read_csv_output(tmp_path, "quarantine", "file_name", "line"))
    assert quarantine.keys() == {"FY24Q4 binary.csv", "FY24Q4 north.csv"}
    assert quarantine["FY24Q4 north.csv"] == "tested,2024Q3,ward"
    assert read_csv_output(tmp_path, "rejected", "im", "errors") == [
        ("NORTH", "bad_period"),
        ("unrouted", "unknown_mechanism"),
    ]
    assert read_csv_output(tmp_path, "row_counts", "im", "delta")[0] == ("NORTH", "-1")
    assert read_csv_output(tmp_path, "messages_summary", "im", "code") == [
        ("NORTH", "bad_period"),
        ("SandC 2", "negative_value"),
        ("unrouted", "unknown_mechanism"),
    ]
    assert read_csv_output(
        tmp_path, "rule_tests_summary", "im", "left_total", "right_total"
    ) == [
        ("NORTH", "3.0000", "2.0000"),
        ("SandC 2", "0.0000", "-6.0000"),
    ]
    assert (
        len(
            list(
                (tmp_path / "out" / RUN_TIMESTAMP / "tests").glob(
                    "name=* - TESTS - *.csv"
                )
            )
        )
        == 3
    )
    assert dict(read_csv_output(tmp_path, "checks/files", "file_name", "outcome")) == {
        "FY24Q4 north.csv": "partly read",
        "_FY24Q4 south.csv": "read",
        "FY24Q4 locked.csv": "unreadable",
        "FY24Q4/FY23Q1 north.csv": "ignored",
        "FY24Q4 no bytes.csv": "no data",
        "FY24Q4 binary.csv": "unusable",
        "FY24Q3 north.csv": "ignored",
    }

    expected_rows = [
        ("-6", "~", f"SandC 2 - {RUN_TIMESTAMP} - import.csv"),
        ("2", "clinic", f"NORTH - {RUN_TIMESTAMP} - import.csv"),
        ("3", "clinic", f"NORTH - {RUN_TIMESTAMP} - import.csv"),
    ]
    assert (
        read_csv_output(
            tmp_path, "structured_overall", "value", "facilityuid", "filename"
        )
        == expected_rows
    )
    assert (
        sorted(
            collect_multiset(
                run.structured_output(), "value", "facilityuid", "filename"
            )
        )
        == expected_rows
    )
    assert "Join" not in get_executed_plan(run.structured_output())
    for warning in (
        "south.csv: extra",
        "not for 2024Q3",
        "active: ended",
        "QUIET",
        "Rule 2",
    ):
        assert warning in caplog.text


def test_failed_run_resumes_without_rerunning_completed_steps(
    spark, plain_dir, tmp_path, monkeypatch
):
    write_files(tmp_path / "in", INBOX)
    other_run_dir = write_files(
        tmp_path / "out" / "2024-10-01 000000", {"import/part-0.csv": "kept"}
    )
    other_run_mtimes = snapshot_mtimes(other_run_dir)

    def fail_after_partial_write(run, *_):
        partial_file = f"import/name=NORTH - {RUN_TIMESTAMP} - import.csv/part-0.csv"
        write_files(Path(run.root.path), {partial_file: f"{HEADER}\ntested,20"})
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(submission_steps, "write_imports", fail_after_partial_write)
        job(spark, plain_dir, tmp_path).run()
    split_mtimes = snapshot_mtimes(tmp_path / "out" / RUN_TIMESTAMP / "split")
    assert split_mtimes

    job(spark, plain_dir, tmp_path).run()
    completed_mtimes = snapshot_mtimes(tmp_path / "out")
    rerun = job(spark, plain_dir, tmp_path)
    rerun.run()

    assert collect_multiset(rerun.reconcile()) == EXPECTED_RECONCILIATION
    assert snapshot_mtimes(tmp_path / "out") == completed_mtimes
    assert (split_mtimes | other_run_mtimes).items() <= completed_mtimes.items()
    with pytest.raises(ValueError, match="was started with"):
        job(spark, plain_dir, tmp_path, period="2024Q2").run()


def test_run_resolves_identifiers_by_code(spark, plain_dir, tmp_path):
    lines = "TESTED,2024Q3,CLINIC,ALL,1,7\nTESTED,2024Q3,clinic,ALL,1,8\n"
    write_files(tmp_path / "in", {"FY24Q4.csv": f"{HEADER}\n{lines}"})
    job(spark, plain_dir, tmp_path, schemes=IdSchemes("code", "code", "code")).run(
        until="deliver"
    )
    assert read_csv_output(tmp_path, "import", "orgunit", "value") == [("clinic", "7")]
    rejected_rows = read_csv_output(tmp_path, "rejected", "orgunit", "errors")
    assert rejected_rows == [("code:clinic", "unknown_orgunit")]
    assert read_csv_output(tmp_path, "checks/unresolved", "submitted", "reason") == [
        ("clinic", "unknown")
    ]


def test_run_history_compares_outputs_of_runs_with_different_files_and_periods(
    spark, plain_dir, tmp_path
):
    inbox_dir = write_files(tmp_path / "in", INBOX)
    os.utime(inbox_dir / "FY24Q4 north.csv", (0, 0))
    common_args = (spark, inbox_dir, tmp_path / "out", Tables(spark, plain_dir))
    cutoff_options = RunOptions(landed_before=datetime(2000, 1, 1, tzinfo=UTC))
    SubmissionRun(*common_args, "2024Q3", RUN_DATE, "early", cutoff_options).run()
    SubmissionRun(
        *common_args, "2024Q2", RUN_DATE, "spring", RunOptions("^FY24Q[34] ")
    ).run()
    write_files(tmp_path / "out", {"unfinished/records/part-0": "", "notes.txt": ""})
    assert set(collect_multiset(build_run_history(spark, tmp_path / "out"))) == {
        ("early", "2024Q3", "NORTH", 3, 2, 5, 1, 2),
        ("spring", "2024Q2", "NORTH", 4, 1, 4, 0, 1),
    }


def test_options_retain_invalid_rows_and_deduplicate_element_combos(
    spark, plain_dir, tmp_path
):
    lines = "tested,2024Q3,clinic,all,north,many\ntested,2024Q3,clinic,all,ended,1\n"
    inbox_dir = write_files(tmp_path / "in", {"FY24Q4.csv": f"{HEADER}\n{lines}"})
    tables = dict(Tables(spark, plain_dir))
    tables["element_combos"] = tables["element_combos"].union(tables["element_combos"])
    options = RunOptions(exclude_errors=False, repeat_pairs=False)
    run = SubmissionRun(
        spark, inbox_dir, tmp_path, tables, "2024Q3", RUN_DATE, RUN_TIMESTAMP, options
    )
    run.run()
    assert collect_multiset(run.structured_output(), "dataelement", "value") == {
        ("TESTED (N)", "many"): 1
    }
