"""Tests for licence detection against SQL and brute-force edit distance. Typos are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import NOTICES, Notice, NoticeMatcher, find_notices
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_matches_sql, collect_multiset, get_executed_plan

MATCHER = NoticeMatcher(NOTICES)
MISSPELT_RIGHTS_MATCH = ("all-rights-reserved", 2, "al right reserved")


def found_in(text: str) -> list[tuple]:
    _, spans = MATCHER.scan(text.encode())
    return [
        (span["label"], span["edits"], text[span["start"] : span["end"]])
        for span in spans
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_exact_license_names_in_sample_corpus_match_sql(spark, sample_dir):
    notices = queries.license_notices(spark, sample_dir)
    exact_matches = notices.drop("labels", "score", "spans")
    assert_matches_sql(exact_matches, sample_dir, queries.EXACT_LICENSE_NAMES_SQL)
    for base_labels, labels, score in collect_multiset(
        notices, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            score > 0
        ) == bool(labels)


def test_exact_license_names_in_random_text_match_sql(spark, tmp_path):
    random = Random(6)
    words = "MIT mit License license licence apache general public lesser émit licenses".split()
    texts = [
        "".join(random.choice(words) + random.choice(" _\n-é") for _ in range(40))
        for _ in range(60)
    ]
    documents(spark, list(enumerate([None, *texts]))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    exact_matches = queries.license_notices(spark, str(tmp_path)).drop(
        "labels", "score", "spans"
    )
    assert_matches_sql(exact_matches, str(tmp_path), queries.EXACT_LICENSE_NAMES_SQL)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é 😀 (MIT-\nLicense).", [("mit", 0, "MIT-\nLicense")]),
        ("the Apache Licence 2", [("apache", 1, "Apache Licence")]),
        ("GNU Genral PublicLicense v3", [("gpl", 2, "Genral PublicLicense")]),
        ("Licensed under CC BY-NC 4.0.", [("cc-by-nc", 0, "under CC BY-NC")]),
        (
            "MIT Licence, al right reserved",
            [("mit", 1, "MIT Licence"), MISSPELT_RIGHTS_MATCH],
        ),
        ("permit license", []),
        ("does it license music on the bad license terms? All flights reserved.", []),
        ("Apashe Licence", []),
    ],
)
def test_span_offsets_refer_to_original_text(text, expected):
    assert found_in(text) == expected


def test_minimum_edit_distance_matches_brute_force():
    random = Random(7)
    notice = Notice("gpl", "general public license", 3)
    matcher = NoticeMatcher([notice])
    seen_distances = set()
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(random.randrange(6)):
            pos = random.randrange(len(chars))
            chars[pos : pos + random.randrange(2)] = random.choice(["", " ", "e", "x"])
        words = f"{prose(random, 2)} {''.join(chars)} {prose(random, 2)}".split()
        candidates = (
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        min_distance = min(
            edit_distance(candidate, notice.phrase) for candidate in candidates
        )
        _, spans = matcher.scan(" ".join(words).encode())
        assert [span["edits"] for span in spans] == [min_distance] * (
            min_distance <= 3
        ), words
        seen_distances.add(min_distance)
    assert seen_distances >= {0, 1, 2, 3, 4}


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    notices = find_notices(make_edge_case_documents(spark))
    assert get_executed_plan(notices).count("Exchange") == get_executed_plan(
        make_edge_case_documents(spark)
    ).count("Exchange")
    counts = collect_multiset(notices.where("size(spans) = 0"), "doc_id", "n_words")
    assert (
        counts.total() == len(EDGE_CASE_ROWS)
        and counts[1, 0] == 1
        and counts[5, 3] == 2
    )
    (span,) = MATCHER.scan(f"{LONG_TEXT} MIT License".encode())[1]
    assert (span["first_word"], span["last_word"]) == (400_000, 400_001)
    assert find_notices(documents(spark, [])).isEmpty()


def test_notice_phrase_must_be_lowercase_words():
    with pytest.raises(ValueError, match="lower-case words"):
        NoticeMatcher([Notice("mit", "MIT (License)", 1)])
    assert NoticeMatcher([]).scan(b"mit license") == (2, [])
