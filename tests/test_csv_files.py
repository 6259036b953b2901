"""Tests for reading CSV folders as whole files or input splits. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, to_json

from tallyhouse.functions.csv import BYTE_ORDER_MARK, TABS, field_text
from tallyhouse.functions.headers import lower_case_names
from tallyhouse.sources import csv_files, folder_walk, storage, unreadable_files
from tallyhouse.sources.csv_files import CsvFiles, quarantined
from tallyhouse.sources.listing import Listing
from tests.support import (
    collect_multiset,
    create_unreadable_file,
    settings,
    write_files,
)


@pytest.fixture(params=["whole", "in splits"])
def either_way(request, spark, monkeypatch):
    if request.param == "whole":
        yield
        return
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    split_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.files.maxPartitionBytes": "400",
    }
    with settings(spark, split_conf):
        yield


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "one.csv": "a,b\n1,2\n\n1,2",
        "sub/50% +é [x].csv": f'{BYTE_ORDER_MARK}"B",extra, A ,a\r\n007,x, NA ,late\r\n',
        "at 09:30.csv": "b\n3\n",
        "skipped.txt": "a,b\n9,9\n",
    }
    source = CsvFiles.from_folder(
        spark, write_files(tmp_path, files), col("file").endswith("csv")
    )
    normalized = source.named(lower_case_names)
    assert normalized.column_names() == ["a", "b", "extra"]
    assert collect_multiset(normalized.records(["a", "b"]), "file", "fields.*") == {
        ("one.csv", "1", "2"): 2,
        ("sub/50% +é [x].csv", None, "007"): 1,
        ("at 09:30.csv", None, "3"): 1,
    }


def test_records_match_stdlib_csv_module(spark, tmp_path, either_way):
    rng = Random(2)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", '",', ',"', "\n\n"]
    expected, files = Counter(), {}
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(200)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(
            [["x", "y\ny", "z"], *records]
        )
        files[name] = buffer.getvalue()
        expected.update(
            (name, *[field or None for field in record]) for record in records
        )

    source = CsvFiles.from_folder(spark, write_files(tmp_path, files))
    assert dict(source.lines.dtypes)["line_no"] == "bigint"
    records = source.records(["x", "y\ny", "z"], missing=[""], text_of=field_text)
    assert collect_multiset(records, "file", "fields.*") == expected


def test_malformed_quotes_affect_only_their_own_record(spark, tmp_path, either_way):
    # Deliberately malformed input: an unescaped quote, then an unclosed quote.
    text = 'a,b\n5" pipe,1\nok,2\n"open,3,x\nok,4\n"two\nlines",5\n"last,6,x\nok,7\n'
    records_df = CsvFiles.from_folder(
        spark, write_files(tmp_path, {"f.csv": text})
    ).records(["b"])
    assert collect_multiset(records_df.where("not ragged"), "fields.b") == {
        (value,): 1 for value in "12457"
    }
    assert collect_multiset(quarantined(records_df), "line") == {
        ('"open,3,x',): 1,
        ('"last,6,x',): 1,
    }


def test_multiline_field_can_be_any_length_and_follow_unescaped_quote(
    spark, tmp_path, either_way
):
    long_record = '1,"' + "\n" * 100_001 + '"'
    unescaped_quote_record = '5" pipe,"two\nlines"'
    text = f"a,b\n{long_record}\n{unescaped_quote_record}\n3,4"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        lines = collect_multiset(
            CsvFiles.from_folder(spark, write_files(tmp_path, {"f": text})).lines
        )
    assert sorted(line[1:] for line in lines) == [
        (1, "a,b"),
        (2, long_record),
        (100_004, unescaped_quote_record),
        (100_006, "3,4"),
    ]


@pytest.mark.parametrize("hot_files", [False, True])
def test_whole_and_split_reads_match_on_random_malformed_quotes(
    spark, tmp_path, monkeypatch, request, hot_files
):
    # Deliberately malformed input.
    rng = Random(3)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", " ", "a"]
    files = {f"{n}.csv": "".join(rng.choices(tokens, k=3_000)) for n in range(4)}
    whole_read = CsvFiles.from_folder(spark, write_files(tmp_path, files))
    expected = collect_multiset(whole_read.lines), collect_multiset(
        whole_read.headers, "file", to_json("header")
    )
    assert sum(line.count("\n") > 1 for _, _, line in expected[0]) > 50

    if hot_files:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_read = CsvFiles.from_folder(spark, tmp_path)
    assert (
        collect_multiset(split_read.lines),
        collect_multiset(split_read.headers, "file", to_json("header")),
    ) == expected


def test_reads_tab_delimited_fields(spark, tmp_path, either_way):
    listing = Listing(spark, write_files(tmp_path, {"f": 'a\tb\tc\n\t"x\ty\n"\t1,5\n'}))
    records_df = CsvFiles.from_listing(listing, dialect=TABS).records(
        "abc", ["NA"], field_text
    )
    assert collect_multiset(records_df, "fields.*") == {("", "x\ty\n", "1,5"): 1}


def test_hidden_and_empty_files_are_read_in_place(spark, tmp_path, either_way):
    names = [
        "plain.csv",
        "_a.csv",
        ".b 50%20é${x}.csv",
        "_late/c [1].csv",
        "sub/.d/_e.csv",
    ]
    write_files(
        tmp_path,
        {name: f"x\n{name}\n" for name in names} | {"_empty.csv": "", "void": ""},
    )
    paths_before = sorted(tmp_path.rglob("*"))
    listing = Listing(spark, tmp_path)
    assert collect_multiset(listing.files, "file") == {
        (name,): 1 for name in [*names, "_empty.csv", "void"]
    }

    source = CsvFiles.from_listing(listing)
    assert collect_multiset(source.records(["x"]), "file", "fields.x") == {
        (name, name): 1 for name in names
    }
    assert source.headers.count() == 7 and sorted(tmp_path.rglob("*")) == paths_before
    assert collect_multiset(Listing(spark, tmp_path, complete=False).files, "file") == {
        ("plain.csv",): 1
    }


def test_unreadable_files_raise_unless_explicitly_skipped(
    spark, tmp_path, either_way, caplog
):
    write_files(tmp_path, {"good.csv": "x\n1\n"})
    for name in ("_bad.csv", "é 5%+ bad.csv"):
        create_unreadable_file(tmp_path / name)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvFiles.from_folder(spark, tmp_path).lines.collect()

    source = CsvFiles.from_readable(Listing(spark, tmp_path), lit(True))
    assert (
        source.unreadable == ["_bad.csv", "é 5%+ bad.csv"]
        and "cannot be read" in caplog.text
    )
    assert collect_multiset(source.records(["x"]), "file", "fields.x") == {
        ("good.csv", "1"): 1
    }


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        CsvFiles.from_folder(spark, tmp_path / "nowhere")


def test_query_count_is_independent_of_unreadable_file_count(
    spark, tmp_path, either_way, plans_run, monkeypatch
):
    monkeypatch.setattr(unreadable_files, "BLOCK_BYTES", 1_000)

    def count_queries(n_unreadable: int) -> int:
        folder = write_files(
            tmp_path / str(n_unreadable), {"good.csv": "x\n" + "1\n" * 2_000}
        )
        unreadable_names = [f"bad {n:02}.csv" for n in range(n_unreadable)]
        for name in unreadable_names:
            create_unreadable_file(folder / name)
        plans_run.clear()
        source = CsvFiles.from_readable(Listing(spark, folder), lit(True))
        assert (
            source.unreadable == unreadable_names
            and source.records(["x"]).count() == 2_000
        )
        return len(plans_run)

    assert count_queries(20) == count_queries(1)


def test_detects_files_skipped_by_spark_without_direct_file_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "DIRECT_SCHEMES", ())
    valid_files = {
        "plain.csv": "x\n1",
        "marked.csv": f"{BYTE_ORDER_MARK}x\r\n\n1\r\n",
        "empty.csv": "",
    }
    # Deliberately corrupt input: .gz files that are not gzip-compressed.
    corrupt_files = {f"{n}.csv.gz": "not compressed" for n in range(3)}
    listing = Listing(spark, write_files(tmp_path, valid_files | corrupt_files))
    assert unreadable_files.find_unreadable_files(listing, lit(True)) == list(
        corrupt_files
    )


def test_listing_py4j_call_count_is_independent_of_file_count(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command: str, *args: object, **kwargs: object) -> str:
        # Ignore object release commands, whose timing depends on Python garbage collection.
        calls.extend([] if command.startswith("m\n") else [command])
        return original_send_command(command, *args, **kwargs)

    def count_py4j_calls(n_files: int) -> int:
        files = {f"sender {n % 50}/{n}.csv": "x\n" for n in range(n_files)}
        skipped_by_spark = {"sender 0/_hidden.csv": "x\n", "sender 1/empty.csv": ""}
        folder = write_files(tmp_path / str(n_files), files | skipped_by_spark)
        calls.clear()
        listing = Listing(spark, folder)
        n_calls = len(calls)
        assert set(collect_multiset(listing.passed_over, "file")) == set(
            zip(skipped_by_spark)
        )
        assert listing.files.count() == n_files + 2
        return n_calls

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert 0 < count_py4j_calls(3) == count_py4j_calls(3_000)


def test_executor_listing_of_wide_tree_matches_driver_listing(
    spark, tmp_path, monkeypatch
):
    names = (
        "plain.csv",
        "_50% +é [x].csv",
        ".plain.csv.crc",
        "late/.b.csv",
        "late/c.csv",
    )
    files = {f"sender {n}/{name}": "x\n" for n in range(20) for name in names}
    folder = write_files(tmp_path / "in box", files | {"sender 1/late/empty.csv": ""})
    expected = collect_multiset(Listing(spark, folder).passed_over)
    assert expected.total() == 2 * 20 + 1

    original_properties = folder_walk._properties
    driver_paths = []

    def spy_properties(root, paths, getters):
        driver_paths.extend(paths)
        return original_properties(root, paths, getters)

    monkeypatch.setattr(folder_walk, "_properties", spy_properties)
    monkeypatch.setattr(folder_walk, "MAX_FOLDERS_ON_DRIVER", 10)
    assert collect_multiset(
        Listing(spark, folder).passed_over
    ) == expected and driver_paths == [""]


def test_only_large_files_with_an_open_quote_are_copied_to_scratch(
    spark, tmp_path, monkeypatch
):
    original_write_table = storage.write_table
    written_row_counts = []

    def spy_write_table(*args: object):
        written_df = original_write_table(*args)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(storage, "write_table", spy_write_table)
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    plain_csv = "n,text\n" + "".join(f'{n},"a, b"\n' for n in range(2, 3_000))
    write_files(
        tmp_path,
        {"a.csv": plain_csv, "b.csv": plain_csv, "open.csv": 'n,text\n2,"a\nb"\n4,c\n'},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        source = CsvFiles.from_folder(spark, tmp_path)
    assert max(written_row_counts) < 20

    # Spark would now compute different input splits, as it does when a cluster scales up or down.
    numbered_rows = collect_multiset(
        source.records(["n"]), "line_no", col("fields.n").cast("bigint")
    )
    assert numbered_rows.total() == 2 * 2_998 + 2 and all(
        line_no == n for line_no, n in numbered_rows
    )
