"""Tests for benchmark overlap detection against brute force. Items and mutations are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import corpus, decontamination, queries, sieve
from tallyhouse.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, get_executed_plan

ITEM_TOKENS = [f"w{n}" for n in range(20)]


def make_benchmark(spark, *texts: str | None):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def normalize_text(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_flags_exactly_the_sample_documents_containing_benchmark_passages(
    spark, sample_dir
):
    docs = corpus.read_table(spark, sample_dir, "documents")
    items = corpus.read_table(spark, sample_dir, "benchmark")
    passages = [normalize_text(text) for (text,) in collect_multiset(items, "text")]
    doc_texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_multiset(docs, "doc_id", "text")
    }
    expected = {
        doc_id: any(map(doc_text.__contains__, passages))
        for doc_id, doc_text in doc_texts.items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(expected.values())
    assert collect_multiset(result_df, "doc_id", "contaminated") == Counter(
        expected.items()
    )


def test_window_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else ITEM_TOKENS[n] for n in range(13))
        for positions in substitutions
    ]
    docs = documents(spark, list(enumerate(texts)))
    result_df = flag_contaminated(docs, make_benchmark(spark, " ".join(ITEM_TOKENS)))
    assert collect_multiset(result_df, "doc_id", "contaminated") == Counter(
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    )


def test_random_overlaps_with_two_token_vocabulary_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", 1)
    rng = Random(11)
    item, *texts = (rng.choices("ab", k=rng.randrange(13, 18)) for _ in range(150))

    def build_windows(words: list[str], pad_token: str) -> np.ndarray:
        return sliding_window_view(
            np.array([pad_token] * 2 + words + [pad_token] * 2), 13
        )

    max_matches = [
        (build_windows(text, "<")[:, None] == build_windows(item, ">")).sum(2).max()
        for text in texts
    ]
    assert 10 < sum(n_matches >= 11 for n_matches in max_matches) < 140
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    result_df = flag_contaminated(docs, make_benchmark(spark, " ".join(item)))
    assert collect_multiset(result_df, "doc_id", "contaminated") == Counter(
        (doc_id, n_matches >= 11) for doc_id, n_matches in enumerate(max_matches)
    )


def test_spans_report_token_range_item_and_substitution_count(spark, monkeypatch):
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    full_item = " ".join(ITEM_TOKENS)
    short_item = "one two three four five six seven"
    mutated_item = ", ".join(ITEM_TOKENS[2:]).upper().replace("W9,", "other")
    items = make_benchmark(
        spark, None, "", "too short", full_item, full_item, short_item
    )
    texts = [
        f"a b {mutated_item} c d e {full_item}",
        f"too short {short_item}",
        short_item.replace("four", "for"),
    ]
    overlaps_df = find_overlaps(documents(spark, list(enumerate(texts))), items)
    assert set(collect_multiset(overlaps_df.drop("text_hash"))) == {
        (0, 3, 2, 19, 2, 1),
        (0, 3, 23, 42, 0, 0),
        (0, 4, 2, 19, 2, 1),
        (0, 4, 23, 42, 0, 0),
        (1, 2, 0, 1, 0, 0),
        (1, 5, 2, 8, 0, 0),
    }
    plans.append(get_executed_plan(overlaps_df))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_keeps_edge_case_rows_unless_their_own_text_overlaps(spark, as_if_skewed):
    passage = " ".join(ITEM_TOKENS)
    contaminated_rows = [
        (5, passage),
        (None, passage),
        (8, f"{LONG_TEXT} {passage}"),
        *[(9, passage)] * 40,
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    clean_df = decontamination.drop_contaminated(docs, make_benchmark(spark, passage))
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    text = " ".join(ITEM_TOKENS)
    assert flag_contaminated(
        documents(spark, []), make_benchmark(spark, text)
    ).isEmpty()
    result_df = flag_contaminated(documents(spark, [(1, text)]), make_benchmark(spark))
    assert collect_multiset(result_df) == {(1, False, 0, 0): 1}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))


def test_overlaps_match_brute_force_for_items_of_one_to_twenty_tokens(
    spark, as_if_skewed
):
    rng = Random(15)
    items = [rng.choices("abcde", k=length) for length in range(1, 21)]

    def mutate(item: list[str]) -> list[str]:
        positions = rng.sample(range(len(item)), min(rng.randrange(4), len(item)))
        mutated_tokens = [
            "x" if i in positions else token for i, token in enumerate(item)
        ]
        return rng.choices("abcde", k=rng.randrange(3)) + mutated_tokens

    def has_overlap(text: list[str], item: list[str]) -> bool:
        min_matches = min(len(item), 11, max(len(item) - 2, 8))
        text_windows, item_windows = (
            sliding_window_view(
                np.array([pad_token] * 12 + words + [pad_token] * 12), 13
            )
            for words, pad_token in ((text, "<"), (item, ">"))
        )
        return (text_windows[:, None] == item_windows).sum(axis=2).max() >= min_matches

    texts = [mutate(item) for item in items for _ in range(15)] + [items[-1]] * 100
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    overlaps_df = find_overlaps(docs, make_benchmark(spark, *map(" ".join, items)))
    assert set(collect_multiset(overlaps_df, "doc_id", "item_id")) == {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap(text, item)
    }


def test_flags_short_and_unsegmented_items_but_only_reports_tiny_items(spark, caplog):
    chinese = "港口里停满了渔船，市场在天亮的时候开门。"
    items = make_benchmark(
        spark, "Who mends the old harbour wall?", chinese, "Yes.", "?!"
    )
    texts = [
        "So who mends the old harbour wall",
        f"他说{chinese.replace('渔', '货')}",
        "yes, I do",
    ]
    docs = documents(spark, list(enumerate(texts)))
    flags = collect_multiset(
        flag_contaminated(docs, items), "doc_id", "contaminated", "n_overlaps"
    )
    assert set(flags) == {(0, True, 1), (1, True, 1), (2, False, 1)}
    assert collect_multiset(
        decontamination.drop_contaminated(docs, items), "doc_id"
    ) == {(2,): 1}
    assert "2 items are too short" in caplog.text
    assert sorted(collect_multiset(decontamination.item_coverage(items))) == [
        (0, 6, 6, "searched"),
        (1, 18, 11, "searched"),
        (2, 1, 1, "only listed"),
        (3, 0, 0, "no tokens"),
    ]
