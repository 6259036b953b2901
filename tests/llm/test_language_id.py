"""Tests for language identification: held-out accuracy, rejection and label leakage."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import corpus, queries
from tallyhouse.llm.language_id import (
    N_FEATURES,
    fit_centroids,
    identify_languages,
    ngram_counts,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import collect_multiset

# Synthetic languages. The second is written in two scripts.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka ki ku ko ta ti tu".split()],
    "bb": ["sch ung ein ö ß keit".split(), "да не то ри мо жи".split()],
}


def make_labelled_rows(n_each: int = 20) -> list[tuple]:
    random = Random(8)
    texts = [
        (prose(random, 60, syllables), lang)
        for lang, scripts in SYLLABLES_BY_LANGUAGE.items()
        for syllables in scripts * n_each
    ]
    return [(doc_id, *text) for doc_id, text in enumerate(texts, 100)]


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    true_langs = dict(
        collect_multiset(
            corpus.read_table(spark, sample_dir, "documents"), "doc_id", "lang"
        ).keys()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_centroids_are_unit_vectors_and_idf_uses_all_documents(spark):
    rows = make_labelled_rows()
    model = fit_centroids(
        documents(spark, rows), per_language=3, sample_per_language=12
    )
    assert 1 < model.languages.count("bb") <= 3
    np.testing.assert_allclose(np.linalg.norm(model.vectors, axis=0), 1, rtol=1e-4)
    features = np.concatenate([ngram_counts(text)[0] for _, text, _ in rows])
    doc_freq = np.bincount(features, minlength=len(model.idf))
    np.testing.assert_allclose(
        model.idf, 1 + np.log((1 + len(rows)) / (1 + doc_freq)), rtol=1e-5
    )


def test_rejects_outliers_and_ignores_held_out_labels(spark):
    random = Random(9)
    held_out = [
        (1, prose(random, 60, SYLLABLES_BY_LANGUAGE["bb"][1]), "wrong"),
        (2, "αβγ δεζ ηθι κλμ " * 20, "unlearnt"),
        (3, "12 + 34 = 46", "aa"),
    ]
    docs = documents(spark, make_labelled_rows() + held_out)
    predictions = (
        identify_languages(docs, col("doc_id") >= 100).where("doc_id < 100").collect()
    )
    mislabelled, unknown_language, no_letters = sorted(predictions)
    assert (mislabelled.lang_pred, mislabelled.rejected) == ("bb", False)
    assert (
        unknown_language.lang_pred in SYLLABLES_BY_LANGUAGE
        and unknown_language.rejected
    )
    assert no_letters[1:] == ("und", 0.0, True)


def test_predicts_language_for_every_edge_case_row(spark):
    docs = with_conflicting_columns(
        documents(spark, make_labelled_rows(3) + EDGE_CASE_ROWS)
    )
    predictions = collect_multiset(
        identify_languages(docs, lit(True)), "doc_id", "lang_pred"
    )
    assert predictions.total() == docs.count()
    assert {doc_id for doc_id, lang in predictions if lang == "und"} == {1, 2, 3}


@pytest.mark.parametrize("rows", [[], [(1, "no language is given")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    predictions = identify_languages(documents(spark, rows), lit(True))
    assert list(collect_multiset(predictions)) == [(1, "und", 0.0, True)] * len(rows)


def test_scores_match_dense_cosine_similarity_and_ties_break_alphabetically(spark):
    train_rows = make_labelled_rows(4)
    predictions = identify_languages(
        documents(spark, train_rows), lit(True), per_language=1
    )

    counts = np.zeros((len(train_rows), N_FEATURES))
    for row, (_, text, _) in zip(counts, train_rows):
        np.put(row, *ngram_counts(text))
    idf = 1 + np.log((1 + len(train_rows)) / (1 + np.count_nonzero(counts, axis=0)))
    vectors = np.where(counts > 0, 1 + np.log(counts.clip(1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sums = [
        vectors[[row[2] == lang for row in train_rows]].sum(axis=0)
        for lang in SYLLABLES_BY_LANGUAGE
    ]
    cosines = vectors @ np.transpose(sums / np.linalg.norm(sums, axis=1, keepdims=True))
    expected = {
        row[0]: pytest.approx(scores.max(), 1e-4)
        for row, scores in zip(train_rows, cosines)
    }
    assert dict(collect_multiset(predictions, "doc_id", "score").keys()) == expected

    tied_docs = documents(spark, [(1, "kaki tutu", "zz"), (2, "kaki tutu", "yy")])
    assert collect_multiset(identify_languages(tied_docs, lit(True)), "lang_pred") == {
        ("yy",): 2
    }
