"""Tests for the co-trained quality classifier: held-out accuracy and cross-view pseudo-labels."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import corpus, quality, queries
from tallyhouse.llm.quality import CoTrainingConfig
from tallyhouse.llm.quality_markers import extract_cues, is_toxic, learn_markers
from tallyhouse.llm.quality_views import (
    HASHED_FEATURE_OFFSET,
    content_view,
    fit_platt_scaling,
    metadata_view,
    sigmoid,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        corpus.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = quality.score_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality]) > 0.98
    assert np.mean([row.kept for row in held_out if not row.quality]) < 0.1
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.02


def test_flags_held_out_toxic_documents(spark, data_root):
    # Learning toxicity markers for four languages requires several hundred toxic examples.
    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        corpus.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    markers = learn_markers(
        docs, labels.where("doc_id % 3 > 0"), CoTrainingConfig().max_labelled
    )
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([is_toxic(row.text, markers) for row in held_out if row.toxic]) > 0.9
    assert (
        np.mean([is_toxic(row.text, markers) for row in held_out if not row.toxic])
        < 0.01
    )


def test_extract_cues_includes_only_frequently_repeated_stems():
    assert extract_cues("Marble, marbles; a 2") == {"marble", "marbles", "a", "marbl*"}
    assert extract_cues("marble marbles" + " a" * 199) == {"marble", "marbles", "a"}
    assert extract_cues("marble") == {"marble"} and extract_cues("") == set()


def test_every_sample_document_is_scored(spark, data_root):
    rows = queries.quality_scores(spark, str(data_root / "sf0.001")).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 200
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)


def test_learns_toxic_markers_and_ignores_benign_words_in_duplicated_text(spark):
    # Synthetic data: "grobnik" and "zürk" stand in for insults, and "lantern" is benign.
    random = Random(4)
    toxic = [
        f"{prose(random, 20)} {word}" for word in ("Grobnik!", "zürk") for _ in range(6)
    ]
    toxic += ["the lantern grobnik"] * 30
    benign = [prose(random, 200) for _ in range(20)]
    unlabelled = {
        -1: f"{LONG_TEXT} ZÜRK.",
        -2: "a lantern",
        -3: "grobniks",
        -4: None,
        None: "zürk",
    }
    rows = [*enumerate(toxic + benign), *unlabelled.items()]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "toxic", lit("extra")
    )
    valid_labels = [(n, 1, int(n < len(toxic))) for n in range(len(toxic + benign))]
    unusable_labels = [(-2, 1, 1), (-2, 1, 0), (-3, 1, None), (None, 1, 1)]
    labels = make_df(
        spark, f"{LABEL_SCHEMA}, toxic int", valid_labels + unusable_labels
    )

    assert learn_markers(docs, labels, 100) == {"grobnik", "zürk"}
    assert not learn_markers(docs.limit(0), labels, 100)
    assert not learn_markers(docs, labels.limit(0), 100)
    filtered = quality.drop_low_quality(
        docs, labels, CoTrainingConfig(rounds=0), drop_toxic=True
    )
    assert collect_multiset(filtered, "text") == {
        (text,): 1 for text in (*benign, "a lantern", "grobniks", None)
    }


def test_co_training_generalizes_to_features_absent_from_labelled_data(spark):
    # Synthetic data: vocabulary and source both predict quality; labels cover one of each per class.
    random = Random(13)

    def make_rows(count: int, prefix: str, source: str) -> list[tuple]:
        vocabulary = [f"{prefix}{letter}" for letter in "abcdefghijkl"]
        return [
            (" ".join(random.sample(vocabulary, 6)), "en", source) for _ in range(count)
        ]

    labelled = make_rows(300, "aa", "press") + make_rows(300, "bb", "farm")
    partially_seen_pairs = [
        ("cc", "press"),
        ("dd", "farm"),
        ("aa", "blog"),
        ("bb", "mill"),
    ]
    unlabelled = [row for pair in partially_seen_pairs for row in make_rows(300, *pair)]
    unseen = make_rows(20, "cc", "blog") + make_rows(20, "dd", "mill")
    all_rows = [(n, *row) for n, row in enumerate(unseen + labelled + unlabelled, -40)]
    views = quality.build_feature_views(documents(spark, all_rows))
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n < 300)) for n in range(600)])

    def compute_confident_accuracy(model: quality.QualityModel) -> float:
        scores = collect_multiset(
            quality.apply_model(views.where("doc_id < 0"), model), "doc_id", "score"
        )
        return np.mean([abs(score - (doc_id < -20)) < 0.1 for doc_id, score in scores])

    assert (
        compute_confident_accuracy(
            quality.co_train(views, labels, CoTrainingConfig(rounds=0))
        )
        == 0
    )
    model = quality.co_train(views, labels, CoTrainingConfig(confidence=0.9))
    assert len(model.taught) == 2 and all(model.taught[0].values())
    assert compute_confident_accuracy(model) == 1


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels, [1]) == pytest.approx([0.5, -1], abs=0.05)


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], True),
        ([(4, None), (None, 0), (99, 0)], True),
        ([(4, 0), (5, 0), (5, 0)], False),
    ],
)
def test_handles_edge_case_rows_with_no_usable_labels_or_single_class(
    spark, labels, kept
):
    docs = make_edge_case_documents(spark)
    filtered = quality.drop_low_quality(
        docs, make_df(spark, LABEL_SCHEMA, labels), CoTrainingConfig(rounds=1)
    )
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS if kept else []
    )


def test_scores_match_reference_with_only_id_and_text_columns(spark):
    random = Random(18)
    texts = [prose(random, 30) if n % 2 else f"BUY $$$ {n} now!!!" for n in range(120)]
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(60)])
    views = quality.build_feature_views(docs)
    model = quality.co_train(views, labels, CoTrainingConfig(rounds=1))

    def compute_log_odds(view: str, features: np.ndarray) -> float:
        classifier = model.classifiers[view]
        hashed = features[features >= HASHED_FEATURE_OFFSET]
        unhashed_score = sum(
            classifier.weights[n] for n in features if n < HASHED_FEATURE_OFFSET
        )
        hashed_score = sum(classifier.weights[n] for n in hashed) / len(hashed) ** 0.5
        return unhashed_score + hashed_score + classifier.intercept

    def compute_expected_score(text: bytes) -> float:
        content = compute_log_odds("content", content_view(text))
        metadata = compute_log_odds("metadata", metadata_view(text, None, None))
        return 1 / (1 + np.exp(-model.combination @ [content, metadata, 1]))

    rows = sorted(quality.apply_model(views, model).collect())
    assert [row.score for row in rows] == pytest.approx(
        [compute_expected_score(text.encode()) for text in texts]
    )
    assert [row.kept for row in rows] == [False, True] * 60
    assert quality.score_quality(
        docs.limit(0), labels, CoTrainingConfig(rounds=1)
    ).isEmpty()
