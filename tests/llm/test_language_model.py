"""Tests for the language model against exact counts, reference formulas and held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import corpus, language_model, log_bilinear, queries
from tallyhouse.llm.log_bilinear import (
    BLOCK_TOKENS,
    END_OF_TEXT,
    NOISE_SAMPLES,
    LogBilinear,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support import collect_multiset, settings


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def assert_base_scores(
    rows: list, texts: list[str | None], train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        token_counts = [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((np.array(token_counts) + 1) / total).sum()
        )
        assert -math.inf < row.score < 0


@pytest.fixture
def network() -> LogBilinear:
    untrained = LogBilinear.untrained(np.arange(40.0, 0, -1), dimensions=4)
    return replace(
        untrained,
        weights=np.random.default_rng(1).normal(0, 0.7, untrained.weights.shape),
    )


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    docs = corpus.read_table(spark, sample_dir, "documents")
    ids, texts = zip(*sorted(collect_multiset(docs, "doc_id", "text")))
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]

    rows = sorted(queries.document_log_probabilities(spark, sample_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert_base_scores(rows, texts, train_texts)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_probabilities_sum_to_one_and_context_resets_at_end_of_text(network):
    texts = np.array([[3, 7, symbol, END_OF_TEXT] for symbol in range(40)])
    log_probs = network.log10_probabilities(texts.ravel()).reshape(texts.shape)
    assert (10 ** log_probs[:, 2]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, :2], axis=0) == pytest.approx(0, abs=1e-9)


def test_noise_contrastive_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(40, size=(BLOCK_TOKENS, log_bilinear.CONTEXT_SIZE))
    targets = rng.integers(40, 84, size=(2, 1, BLOCK_TOKENS + NOISE_SAMPLES))

    def objective(weights: np.ndarray) -> float:
        predicted = weights[contexts].reshape(BLOCK_TOKENS, -1) @ weights[-8:]
        predicted[:, -1] = 1
        total = 0.0
        for (rows,) in targets:
            odds = np.exp(predicted @ weights[rows].T) / NOISE_SAMPLES
            total -= (
                np.log1p(1 / odds.diagonal()).sum()
                + np.log1p(odds[:, BLOCK_TOKENS:]).sum()
            )
        return total

    rows, gradients = network._gradients(contexts, targets)
    perturbation = rng.normal(0, 1e-6, network.weights.shape)
    delta = objective(network.weights + perturbation) - objective(
        network.weights - perturbation
    )
    assert delta == pytest.approx(2 * (gradients * perturbation[rows]).sum(), rel=1e-3)


def test_learns_word_order_and_preserves_rare_word_counts(spark):
    random = Random(10)
    phrases = ["red fox runs", "old owl sleeps", "cold rain falls", "new moon rises"]
    train_texts = [
        f"{' '.join(random.choices(phrases, k=60))} rare{n % 70}" for n in range(400)
    ]
    docs = documents(spark, list(enumerate(train_texts)))
    model = language_model.train(docs, modelled_words=12, listed_words=20)

    texts = [
        " ".join(phrases),
        " ".join(reversed(" ".join(phrases).split())),
        "rare1 rare69 never",
    ]
    rows = sorted(
        language_model.score(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert_base_scores(rows, texts, train_texts)
    assert (
        rows[0].score > rows[0].base_score + 3
        and rows[1].score < rows[1].base_score - 3
    )
    # Add-one smoothing: each seen token gets count + 1; each suffix bucket gets 1 for unseen words.
    assert (
        model.masses.sum()
        == model.n_tokens + model.n_distinct + language_model.N_SUFFIX_BUCKETS
    )


def test_scores_every_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    rows = language_model.score(docs, language_model.train(docs)).collect()
    rows.sort(key=lambda row: (row.n_tokens, row.doc_id or 0))
    sorted_inputs = sorted(
        EDGE_CASE_ROWS, key=lambda row: (len(tokenize(row[1])), row[0] or 0)
    )
    texts = [text for _, text in sorted_inputs]
    assert_base_scores(rows, texts, texts)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = documents(spark, [])
    model = language_model.train(empty_df)
    assert language_model.score(empty_df, model).isEmpty()
    rows = language_model.score(documents(spark, [(1, "a b")]), model).collect()
    assert_base_scores(rows, ["a b"], [])


def test_scores_match_per_token_reference_implementation(
    spark, as_if_large, as_if_skewed
):
    train_texts = ["the cat sat on the mat", "the dog sat", "a cat ran"] * 20 + [
        "one odd hat"
    ]
    docs = documents(spark, list(enumerate(train_texts)))
    model = language_model.train(docs, modelled_words=4, listed_words=6)
    network = model.network
    counts = Counter(word for text in train_texts for word in text.split())
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word))[:4]
    n_symbols = len(network.unigram)
    weights = network.weights.astype(float)

    def encode_word(word: str) -> int:
        suffix_bucket = (
            int.from_bytes(word.encode()[-2:]) % language_model.N_SUFFIX_BUCKETS
        )
        return 1 + (
            vocabulary.index(word)
            if word in vocabulary
            else len(vocabulary) + suffix_bucket
        )

    def compute_expected_score(text: str) -> float:
        total, context = 0.0, [END_OF_TEXT, END_OF_TEXT]
        symbol_counts = [(encode_word(word), counts[word]) for word in text.split()] + [
            (END_OF_TEXT, len(train_texts))
        ]
        for symbol, count in symbol_counts:
            predicted = weights[context].ravel() @ weights[-2 * weights.shape[1] :]
            odds = np.exp(weights[n_symbols:] @ [*predicted[:-1], 1])
            class_masses = np.bincount(network.class_of, network.unigram)
            class_masses *= odds[n_symbols : n_symbols + len(class_masses)]
            class_id = network.class_of[symbol]
            member_masses = (
                network.unigram * odds[:n_symbols] * (network.class_of == class_id)
            )
            total += math.log10(class_masses[class_id] / class_masses.sum())
            total += math.log10(member_masses[symbol] / member_masses.sum())
            total += math.log10((count + 1) / model.masses[symbol])
            context = [symbol, context[0]]
        return total

    texts = ["the cat sat", "", "a dog ran on one unseen mat", "odd hat " * 50]
    rows = sorted(
        language_model.score(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_expected_score, texts)), rel=1e-4
    )


def test_training_is_independent_of_partitioning(spark):
    random = Random(17)
    rows = [(n, prose(random, 40)) for n in range(300)] + [
        (None, prose(random, 40))
    ] * 150

    def train_weights(n_partitions: int) -> np.ndarray:
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            docs = documents(spark, rows).repartition(n_partitions)
            return language_model.train(docs, shard_tokens=2_000).network.weights

    np.testing.assert_allclose(train_weights(2), train_weights(16), atol=1e-5)
