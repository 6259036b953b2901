"""Compare SimHash fingerprints, near-duplicate pairs and connected components with brute force."""

from __future__ import annotations

import re
import string
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import corpus, queries, simhash
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support import collect_multiset, make_df

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2 and components[
            left
        ] != components[right]:
            low, high = sorted((components[left], components[right]))
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return components


def signed(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = collect_multiset(
        corpus.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = compute_expected_components(fingerprints)
    assert collect_multiset(queries.near_duplicates(spark, sample_dir)) == Counter(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("row", range(len(EDGE_CASE_ROWS)))
def test_edge_case_fingerprints_match_reference(row):
    _, text = EDGE_CASE_ROWS[row]
    assert simhash.compute_fingerprint((text or "").encode()) == signed(
        plain_fingerprint(text)
    )


def test_tied_vote_leaves_bit_unset():
    first, second = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert simhash.compute_fingerprint(b"A b\tc  d") == signed(first & second)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 1_000), (2, 12), (3, 40), (1, 40)]
)
def test_finds_all_near_pairs_with_skewed_buckets(spark, max_distance, bucket_size):
    rng = Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 1, 2, 3, 9, 17, 31, 32, 33, 47, 62, 63]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
        for _ in range(400)
    }
    df = make_df(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    assert collect_multiset(
        simhash.find_near_pairs(df, max_distance, bucket_size)
    ) == Counter(
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )


def test_near_duplicates_are_clustered_transitively(spark, as_if_skewed):
    rng = Random(4)
    words = prose(rng, 2_000).split()
    texts = [prose(rng, 50)] * 30
    for _ in range(60):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = compute_expected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 2
        for doc_id, root_id in expected.items()
    )
    actual_df = simhash.find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_multiset(actual_df, "doc_id", "component_id") == Counter(
        expected.items()
    )


def test_deduplicates_edge_cases_to_one_row_per_component(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped_rows = {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[8]}
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_corpus_has_no_components(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
