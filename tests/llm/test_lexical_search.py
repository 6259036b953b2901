"""Tests for BM25 search against SQL and brute-force scoring. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import document_tree, lexical_search, queries
from tallyhouse.llm.document_tree import DocumentTree, TopKRanking, BM25Scoring
from tallyhouse.llm.lexical_search import rank_documents
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_multiset, make_df

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_bm25(
    rows: list[tuple], items: list[tuple], n_results: int, k1: int = 8, b: int = 90
):
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        )

    docs = [(doc_id, counts) for doc_id, text in rows if (counts := count_terms(text))]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)

    def score(query_terms: Counter, counts: Counter) -> int:
        norm = 100 - b + b * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in query_terms
        )

    results = Counter()
    for item_id, text in items:
        query_terms = count_terms(text)
        scored = [(doc_id, score(query_terms, counts)) for doc_id, counts in docs]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        top_hits = enumerate(scored[:n_results], 1)
        results.update((item_id, rank, *hit) for rank, hit in top_hits if hit[1] > 0)
    return results


def test_sample_corpus_ranking_matches_sql(spark, sample_dir):
    ranked = queries.best_documents_per_item(spark, sample_dir)
    assert_matches_sql(ranked, sample_dir, queries.BEST_DOCUMENTS_PER_ITEM_SQL)


def test_ranking_matches_brute_force_with_many_blocks_trees_and_ties(
    spark, monkeypatch
):
    limits = {
        "BLOCK_BYTES": 500,
        "TREE_TERMS": 15,
        "TREE_CELLS": 1_000,
        "MERGE_GROUPS": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    monkeypatch.setattr(document_tree, "NODES_AT_ONCE", 3)
    random, syllables = Random(14), ["ka", "É", "7"]
    texts = [prose(random, random.randrange(25), syllables) for _ in range(400)]
    rows = list(zip(random.sample(range(-300, 300), 600), texts + [texts[1]] * 200))
    items = list(
        enumerate([texts[1], *(prose(random, 8, syllables).upper() for _ in range(25))])
    )
    ranked = rank_documents(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        7,
        BM25Scoring(12, 75),
    )
    assert collect_multiset(ranked) == compute_expected_bm25(
        rows, items, 7, k1=12, b=75
    )


def test_score_bounds_prune_most_documents(monkeypatch):
    monkeypatch.setattr(document_tree, "NODES_AT_ONCE", 16)
    # Each document has one of 20 topic terms and a second term shared by every seventh document.
    terms = [[n % 20, 20 + n % 7] for n in range(2_000)]
    vectors = pa.record_batch(
        {"doc_id": range(2_000), "terms": terms, "counts": [[1, 1]] * 2_000}
    )
    tree = DocumentTree(vectors, np.full(2_000, 100), np.arange(27))
    ranking = TopKRanking(3)
    n_scored = tree.search(
        np.array([3, 23]), np.array([3_000, 2_000]), BM25Scoring(), ranking
    )
    assert [doc_id for doc_id, _ in ranking.documents()] == [3, 143, 283]
    assert n_scored < 200


def test_handles_edge_case_documents_and_queries(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "Tied_here"),
        (4, "Tied_here"),
        (4, "text"),
    ]
    items += [(None, "école ÉCOLE 中文"), (5, LONG_TEXT)]
    docs = documents(spark, EDGE_CASE_ROWS)
    items_df = make_df(spark, ITEM_SCHEMA, items)
    ranked = rank_documents(
        with_conflicting_columns(docs), items_df.withColumn("terms", items_df.item_id)
    )
    assert collect_multiset(ranked) == compute_expected_bm25(EDGE_CASE_ROWS, items, 10)
    assert rank_documents(docs.limit(0), items_df).isEmpty()
    assert rank_documents(docs, items_df.limit(0)).dtypes == ranked.dtypes


def test_rejects_parameters_that_cause_division_by_zero():
    with pytest.raises(ValueError, match="b_percent"):
        BM25Scoring(b_percent=100)
