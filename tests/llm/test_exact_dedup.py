"""Tests for exact deduplication against SQL and Python references, and for hash index growth."""

from __future__ import annotations

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import exact_dedup, queries
from tallyhouse.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyhouse.llm.versions import VersionStore
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_matches_sql, collect_multiset, settings


def test_sample_corpus_duplicates_match_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.EXACT_COPIES_SQL)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\v\f b",
        "a\nb",
        " a b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "a\x1cb",
    ]
    result_df = find_exact_duplicates(documents(spark, list(enumerate(texts))))
    assert dict(collect_multiset(result_df, "doc_id", "keep_id").keys()) == dict(
        enumerate([0, 0, 0, 3, 4, 5, 6])
    )
    assert (hashlib.sha256(b"a b").hexdigest(), 3) in collect_multiset(
        result_df, "text_sha256", "group_size"
    )


def test_splits_only_overflowing_buckets_and_doubles_directory():
    first_split = BucketDirectory(np.array([1, 1], np.uint8)).split(
        np.array([6, 6, 1, 1, 1, 1, 1, 1]), 10
    )
    assert first_split.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert first_split.buckets_by_prefix(3).tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
    second_split = first_split.split(np.array([1, 1, 1, 1, 4, 4, 4, 4]), 10)
    assert second_split.local_depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path, as_if_skewed):
    rng = Random(1)
    texts = ["hot"] * 100 + [f"text {rng.randrange(120)}" for _ in range(200)]
    rng.shuffle(texts)
    index = HashIndex(spark, tmp_path, bucket_bytes=2_000, hash_bits=3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = index.insert(documents(spark, list(enumerate(texts))))
    assert index.entries().select("key").distinct().count() == 8
    assert collect_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (n, texts.index(text), texts.count(text), n == texts.index(text))
        for n, text in enumerate(texts)
    )


def test_deduplicates_against_previously_committed_batches(
    spark, tmp_path, monkeypatch
):
    rng = Random(2)
    texts = [prose(rng, 20) for _ in range(90)]

    def insert(rows: list[tuple]) -> dict:
        result_df = HashIndex(spark, tmp_path, bucket_bytes=3_000).insert(
            documents(spark, rows)
        )
        return {
            row.doc_id: (row.keep_id, row.group_size, row.kept)
            for row in result_df.collect()
        }

    insert(list(enumerate(texts[:20], 100)))
    initial_depth = HashIndex(spark, tmp_path).directory.depth
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionStore, "write", lambda *_: 1 / 0)
        insert(list(enumerate(texts)))
    assert insert(list(enumerate(texts))) == {
        n: (100 + n, 2, False) if n < 20 else (n, 1, True) for n in range(90)
    }
    assert insert([(500, texts[50])]) == {500: (50, 2, False)}

    index = HashIndex(spark, tmp_path)
    assert index.version == 3 and index.directory.depth > initial_depth > 0
    assert collect_multiset(index.entries().selectExpr("string(text)")) == {
        (text,): 1 for text in texts
    }
    (latest_entries_dir,) = tmp_path.glob("entries-3-*")
    assert (
        spark.read.parquet(str(latest_entries_dir)).select("bucket").distinct().count()
        == 1
    )


def test_index_supports_more_buckets_than_owners(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_OWNERS", 3)
    monkeypatch.setattr(exact_dedup, "LISTED_BUCKETS", 1)
    texts = [f"text {n}" for n in range(200)]
    index = HashIndex(spark, tmp_path, bucket_bytes=1_000)
    index.insert(documents(spark, list(enumerate(texts))))
    assert index.entries().select("bucket").distinct().count() > 20
    assert len(list(tmp_path.glob("entries-1-*/*.parquet"))) == 3

    result_df = index.insert(documents(spark, list(enumerate(texts[:5], 500))))
    assert collect_multiset(result_df, "keep_id", "group_size", "kept") == {
        (n, 2, False): 1 for n in range(5)
    }
    assert collect_multiset(index.entries().selectExpr("string(text)")) == {
        (text,): 1 for text in texts
    }


def test_keeps_one_row_per_hot_key(spark, as_if_skewed):
    result_df = find_exact_duplicates(
        documents(spark, [(None, "hot"), (1, "warm")] * 200 + [(2, "cold")])
    )
    assert collect_multiset(result_df.where("kept"), "doc_id") == {
        (None,): 1,
        (1,): 1,
        (2,): 1,
    }
    assert collect_multiset(result_df, "keep_id", "group_size") == {
        (None, 200): 200,
        (1, 200): 200,
        (2, 1): 1,
    }


def test_classifies_every_edge_case_row_and_keeps_one_per_text(spark):
    docs = make_edge_case_documents(spark)
    results = collect_multiset(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert results.total() == len(EDGE_CASE_ROWS)
    assert {(2, 1, 2, False), (5, 5, 3, True), (5, 5, 3, False)} <= results.keys()
    assert {
        (None, 5, 3, False),
        (None, None, 1, True),
        (7, 7, 1, True),
    } <= results.keys()

    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[8]}
    )


def test_long_texts_differing_only_in_suffix_are_not_duplicates(spark):
    docs = documents(
        spark, [(1, f"{LONG_TEXT} a"), (2, f"{LONG_TEXT} b"), (3, f"{LONG_TEXT}\nb")]
    )
    assert collect_multiset(find_exact_duplicates(docs), "keep_id") == {
        (1,): 1,
        (2,): 2,
    }


def test_empty_corpus_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
