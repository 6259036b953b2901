"""Tests for line deduplication against SQL and a Python reference. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import find_common_lines, drop_common_lines
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_matches_sql, collect_multiset, settings

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key(line: str) -> str:
    return line.encode().strip().lower().decode()


def compute_expected_dedup(
    rows: list[tuple], min_documents: int, min_length: int = 1
) -> Counter:
    texts = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        line_key for _, lines in texts for line_key in set(map(key, lines))
    )
    common_keys = {
        line_key
        for line_key, n in doc_freq.items()
        if n >= min_documents and len(line_key) >= min_length
    }
    results = Counter()
    for doc_id, lines in texts:
        retained_lines = [line for line in lines if key(line) not in common_keys]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_dir, plans_run):
    cleaned = queries.without_common_lines(spark, sample_dir)
    assert_matches_sql(cleaned, sample_dir, queries.WITHOUT_COMMON_LINES_SQL)
    assert cleaned.where("n_dropped > 0").collect()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans_run)
    )


def test_drops_by_document_frequency_and_leaves_other_lines_unchanged(spark):
    texts = [
        " Home \r\n\nOne \nhome",
        "HOME\n\nla\nla\nla\nÉté",
        "été\n\n\thome\n",
        "Été",
        "home",
    ]
    cleaned = drop_common_lines(
        documents(spark, list(enumerate(texts))), min_documents=3
    )
    assert set(collect_multiset(cleaned, *RESULT_COLUMNS)) == {
        (0, "\nOne ", 4, 2),
        (1, "\nla\nla\nla\nÉté", 6, 1),
        (2, "été\n\n", 4, 1),
        (3, "Été", 1, 0),
        (4, "", 1, 1),
    }


@pytest.mark.parametrize(("min_documents", "min_length"), [(5, 0), (2, 3)])
def test_matches_reference_with_skewed_lines_and_duplicate_rows(
    spark, as_if_skewed, min_documents, min_length
):
    random = Random(min_documents)
    alphabet = "aAéÉK\N{KELVIN SIGN}😀 \x0b\xa0\r\n\n"
    rows = [
        (n, "".join(random.choices(alphabet, k=30)) + "\nmenu" * 5) for n in range(200)
    ]
    rows += [(None, "menu\nonly here\n ")] * 100
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        cleaned = drop_common_lines(documents(spark, rows), min_documents, min_length)
        assert collect_multiset(cleaned, *RESULT_COLUMNS) == compute_expected_dedup(
            rows, min_documents, min_length
        )


def test_preserves_other_columns_for_edge_case_rows_and_long_documents(spark):
    many_lines = "\n".join(f"{n}\ntied words here" for n in range(100_000))
    rows = [*EDGE_CASE_ROWS, (8, many_lines)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_lines", lit("old")
    )
    cleaned = drop_common_lines(docs, min_documents=4)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert collect_multiset(cleaned, *RESULT_COLUMNS) == compute_expected_dedup(rows, 4)
    assert drop_common_lines(documents(spark, [])).isEmpty()


def test_find_common_lines_reports_each_line_once_with_counts(
    spark, as_if_skewed, plans_run
):
    many_lines = "\n".join(f" Line {n}" for n in range(20_000))
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, "Menu\nmenu \n\nÉté")] * 100,
        (8, many_lines),
        (9, many_lines),
    ]
    keys_per_doc = [list(map(key, (text or "").split("\n"))) for _, text in rows]
    n_lines = Counter(line_key for doc_keys in keys_per_doc for line_key in doc_keys)
    doc_freq = Counter(
        line_key for doc_keys in keys_per_doc for line_key in set(doc_keys)
    )
    expected = {
        (line_key, n, n_lines[line_key]): 1
        for line_key, n in doc_freq.items()
        if line_key and n >= 2
    }

    assert (
        collect_multiset(
            find_common_lines(with_conflicting_columns(documents(spark, rows)), 2)
        )
        == expected
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans_run)
    )
    assert find_common_lines(documents(spark, [])).isEmpty()
