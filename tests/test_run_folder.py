"""Tests for per-mechanism outputs: naming, lossless round trips and merging."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tallyhouse.queries.validation import split_by_mechanism
from tallyhouse.sources.run_folder import RunFolder, merge_outputs
from tallyhouse.sources.storage import Location
from tests.plain_tables import BASE_REFERENCES, make_submitted_row
from tests.support import collect_multiset, make_df, write_files, write_tables

RUN_TIMESTAMP = "2025-01-01 000000"
LABELS = [
    "",
    " ",
    "007",
    "a/b",
    "..",
    "_x",
    "Né+1 100%2F",
    "a=b:c*[d]",
    "~",
    "é/" * 200,
    "😀" * 15,
]
# Synthetic edge cases: strings that CSV writers and readers tend to alter.
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb"]
VALUES = [
    " 7 ",
    "NA",
    "null",
    'a "b"',
    '""',
    "1,2",
    *LINE_BREAKS,
    "\\",
    "#1",
    "\t",
    "\0",
]


@pytest.mark.parametrize("any_letter", [True, False])
def test_labels_and_values_round_trip(spark, tmp_path, monkeypatch, any_letter):
    monkeypatch.setattr(Location, "takes_any_letter", any_letter)
    rows = [(label, value, value) for label in LABELS for value in [*VALUES, "", None]]
    run = RunFolder(spark, tmp_path, RUN_TIMESTAMP)
    run.write_per_mechanism(
        "out", make_df(spark, "im string, a string, b string", rows), "kind"
    )

    expected = Counter((label, a or None, b or None) for label, a, b in rows)
    assert (
        collect_multiset(
            run.read_per_mechanism("out", ["a", "b"], "kind"), "im", "a", "b"
        )
        == expected
    )
    assert (
        collect_multiset(merge_outputs(spark, run.root / "out", RUN_TIMESTAMP, "kind"))
        == expected
    )
    assert (
        collect_multiset(merge_outputs(spark, tmp_path, RUN_TIMESTAMP, "kind"))
        == expected
    )
    assert all(name.isascii() for name in (run.root / "out").children()) != any_letter


def test_output_is_named_by_label_and_timestamp_and_writes_nulls_as_empty(
    spark, tmp_path
):
    df = make_df(spark, "im string, a string, b string", [("NORTH", None, "1")])
    RunFolder(spark, tmp_path, RUN_TIMESTAMP).write_per_mechanism(
        "import", df, "import"
    )
    (part_file,) = (
        tmp_path
        / RUN_TIMESTAMP
        / "import"
        / f"name=NORTH - {RUN_TIMESTAMP} - import.csv"
    ).iterdir()
    assert part_file.read_text() == "a,b\n,1\n"


def test_merge_outputs_filters_by_timestamp_and_kind_and_unions_by_name(
    spark, tmp_path
):
    files = {
        f"A - B - {RUN_TIMESTAMP} - messages.csv": "code,n\nx,1\n",
        f"name=C%2FD - {RUN_TIMESTAMP} - messages.csv/part-0.csv": "n,note,code\n2,hi,y\n",
        "A - 2024-01-01 000000 - messages.csv": "code,n\nold,1\n",
        f"A - {RUN_TIMESTAMP} - import.csv": "code,n\nother,1\n",
        f"All - {RUN_TIMESTAMP} - messages summary.csv": "im,code,n\nA,summary,1\n",
    }
    merged_df = merge_outputs(
        spark, write_files(tmp_path, files), RUN_TIMESTAMP, "messages"
    )
    assert merged_df.columns == ["im", "code", "n", "note"]
    assert collect_multiset(merged_df) == {
        ("A - B", "x", "1", None): 1,
        ("C/D", "y", "2", "hi"): 1,
    }


def test_merge_outputs_raises_on_malformed_record(spark, tmp_path):
    write_files(
        tmp_path, {f"A - {RUN_TIMESTAMP} - messages.csv": "code,n\nx,1\ny,shifted,2\n"}
    )
    with pytest.raises(Exception, match="Line 3 of A - .* too few fields"):
        merge_outputs(spark, tmp_path, RUN_TIMESTAMP, "messages").collect()


def test_reused_timestamp_is_rejected_when_input_or_run_date_changes(spark, tmp_path):
    def split_and_collect(value: str | None = None, **run_options: object) -> Counter:
        if value:
            write_tables(
                tmp_path,
                BASE_REFERENCES | {"flat_rows": [make_submitted_row(1, 1, value)]},
            )
        return collect_multiset(
            split_by_mechanism(
                spark, str(tmp_path), str(tmp_path / "out"), **run_options
            ),
            "value",
        )

    assert split_and_collect("1") == split_and_collect() == {("1",): 1}
    with pytest.raises(ValueError, match="another run_date"):
        split_and_collect(run_date=date(2026, 1, 1))
    with pytest.raises(ValueError, match="another input"):
        split_and_collect("2")
    assert split_and_collect(stamp="later") == {("2",): 1}


def test_merge_outputs_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        merge_outputs(spark, tmp_path / "absent", RUN_TIMESTAMP, "messages")


def test_write_table_quarantines_partial_output_and_keeps_completed_output(
    spark, tmp_path
):
    write_files(tmp_path / RUN_TIMESTAMP, {"numbers/part-0.parquet": "cut off"})
    run = RunFolder(spark, tmp_path, RUN_TIMESTAMP)
    assert run.write_table("numbers", spark.range(2)).count() == 2
    assert run.write_table("numbers", spark.range(5)).count() == 2
    (quarantined_file,) = (tmp_path / RUN_TIMESTAMP / "_unfinished").rglob(
        "part-0.parquet"
    )
    assert quarantined_file.read_text() == "cut off"


@pytest.mark.parametrize("stamp", ["", "..", "a/b", "_hidden", "x" * 33])
def test_run_timestamp_must_be_safe_folder_name(spark, tmp_path, stamp):
    with pytest.raises(ValueError, match="run stamp"):
        RunFolder(spark, tmp_path, stamp)


def test_exact_text_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", None, "a"), (None, "", None), ('""', " ", ""), (None, None, None)]
    run = RunFolder(spark, tmp_path, "run")
    run.write_exact_text("names", make_df(spark, "a string, b string, c string", rows))
    assert collect_multiset(
        run.read_exact_text("names", ["a", "b", "c"])
    ) == dict.fromkeys(rows, 1)
    part_files = (tmp_path / "run" / "names").glob("part-*")
    assert '"",,a' in [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
