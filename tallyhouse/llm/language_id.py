"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different kinds of text, such as lists and
prose. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is much lower than for training texts of similar length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    map_arrow_batches,
    map_text_column,
    split_batches,
)
from tallyhouse.scale.sizing import collect_bounded
from tallyhouse.sources.storage import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 3_000
KMEANS_ITERATIONS = 5
# Caps the model size at 128 MB, since it is sent to every task.
MAX_CENTROIDS = 1_024
# Reject texts scoring below this fraction of the mean similarity for their language and length.
REJECTION_THRESHOLD = 0.5


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams and their counts. Non-letter ASCII separates words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (codes - np.uint32(ord("a")) < 26) | (codes > 127)
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    codes = np.where(in_word, codes, np.uint32(ord(" ")))[keep_mask]
    ngrams = [codes * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] + codes[offset:]) * HASH_MULTIPLIER)
    return np.unique(
        np.concatenate(ngrams[1:]) >> (32 - FEATURE_BITS), return_counts=True
    )


def tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and TF-IDF weights, using log-scaled term frequency."""
    features, counts = ngram_counts(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class Centroids:
    """IDF weights and centroids. ``vectors`` has one column per entry in ``languages``."""

    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest language, its cosine similarity and the text's feature count."""
        features, weights = tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 0
        similarities = weights @ self.vectors.take(features, axis=0)
        return (
            self.languages[similarities.argmax()],
            min(float(similarities.max()), 1.0),
            len(features),
        )


def _text_if_has_letters() -> Column:
    text = corpus.text_or_empty()
    return when(text.rlike(r"\p{L}"), text).otherwise("").alias("text")


def _document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(N_FEATURES, np.int64)
    for batch in split_batches(batches):
        for text in batch["text"].to_pylist():
            doc_freqs[ngram_counts(text)[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield pa.RecordBatch.from_pydict(
        {"feature": features, "n_docs": doc_freqs[features]}
    )


def _spherical_k_means(sample: pa.Table, k: int) -> np.ndarray:
    """Fit up to k unit-norm centroids to sparse unit vectors, initialised from the first k."""
    vectors = list(zip(sample["features"].to_numpy(), sample["weights"].to_numpy()))
    centroids = np.zeros((N_FEATURES, min(k, len(vectors))), np.float32)
    for cluster, (features, weights) in enumerate(vectors[:k]):
        centroids[features, cluster] = weights
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for features, weights in vectors:
            sums[
                features, (weights @ centroids.take(features, axis=0)).argmax()
            ] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
    return centroids.T


def fit_centroids(
    labelled_df: DataFrame,
    per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> Centroids:
    """Fit centroids on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Each language's centroids are fitted in
    a separate task, on a pseudo-random sample of at most ``sample_per_language`` full texts.
    """
    sample_key = corpus.uniform_hash(corpus.text_or_empty(), corpus.doc_id())
    texts_df = labelled_df.select(
        "lang", _text_if_has_letters(), sample_key.alias("lot")
    )
    texts_df = texts_df.where("lang is not null and text != ''")
    lang_counts = dict(collect_bounded(texts_df.groupBy("lang").count()))
    if len(lang_counts) * per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{len(lang_counts)} languages would need over {MAX_CENTROIDS} centroids"
        )
    if not lang_counts:
        return Centroids(
            np.ones(N_FEATURES, np.float32), [], np.zeros((N_FEATURES, 0), np.float32)
        )

    partial_counts_df = map_arrow_batches(
        texts_df.select("text"), _document_frequencies, "feature long, n_docs long"
    )
    feature, n_docs = (
        partial_counts_df.groupBy("feature").sum("n_docs").toArrow().columns
    )
    doc_freqs = np.bincount(feature.to_numpy(), n_docs.to_numpy(), N_FEATURES)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )

    def vectorise(texts: pa.Array) -> dict:
        features, weights = zip(
            *(tfidf_vector(text, idf) for text in texts.to_pylist())
        )
        lengths = list(map(len, features))
        return {
            "features": to_list_array(
                np.concatenate(features).astype(np.int32), lengths
            ),
            "weights": to_list_array(np.concatenate(weights), lengths),
        }

    def fit_language(sample: pa.Table) -> pa.Table:
        centroids = _spherical_k_means(sample.sort_by("lot"), per_language)
        key_columns = {
            "lang": [sample["lang"][0]] * len(centroids),
            "cluster": np.arange(len(centroids)),
        }
        return pa.table({**key_columns, "vector": list(centroids)})

    lang_count_map = create_map(
        *[lit(value) for pair in lang_counts.items() for value in pair]
    )
    sampled_df = texts_df.where(
        col("lot") * lang_count_map[col("lang")] < sample_per_language
    )
    centroid_table = (
        map_text_column(
            sampled_df, vectorise, "features array<int>, weights array<float>"
        )
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(col("rank") <= sample_per_language)
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, cluster long, vector array<float>")
        .toArrow()
        .sort_by([("lang", "ascending"), ("cluster", "ascending")])
    )
    return Centroids(
        idf,
        centroid_table["lang"].to_pylist(),
        np.stack(centroid_table["vector"].to_numpy(), axis=1),
    )


def identify_languages(
    docs_df: DataFrame,
    is_training: Column,
    rejection_threshold: float = REJECTION_THRESHOLD,
    **fit_kwargs: int,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    The model is trained on the ``text`` and ``lang`` of rows matching ``is_training``, with
    ``fit_kwargs`` passed to :func:`fit_centroids`. Predictions depend only on the text, and ties
    are broken by language name. Null texts, texts without letters, and all texts when there is no
    training data are labelled ``und``, scored 0 and rejected. Other rejected texts keep their
    nearest language. Long texts are not truncated. Duplicate rows are each used in training and
    scored. Empty input gives an empty result, and other columns are ignored regardless of name.
    """
    model = fit_centroids(docs_df.where(is_training), **fit_kwargs)

    def predict_batch(texts: pa.Array) -> dict:
        languages, scores, n_features = zip(*map(model.nearest, texts.to_pylist()))
        length_buckets = [n.bit_length() for n in n_features]
        return {"lang_pred": languages, "score": scores, "length_band": length_buckets}

    training_label = when(is_training, col("lang")).alias("taught")
    texts_df = docs_df.select(corpus.doc_id(), training_label, _text_if_has_letters())
    result_schema = "lang_pred string, score double, length_band int"
    scored_df = materialize(map_text_column(texts_df, predict_batch, result_schema))

    # Small enough to broadcast: at most one entry per language and log2 feature-count bucket.
    baseline_df = (
        scored_df.where("taught = lang_pred")
        .groupBy("lang_pred", "length_band")
        .agg(avg("score").alias("score"))
        .groupBy("lang_pred")
        .agg(collect_list(struct("length_band", "score")).alias("bands"))
    )
    baselines_by_distance = transform(
        "bands",
        lambda bucket: struct(
            F.abs(bucket.length_band - col("length_band")), bucket.score
        ),
    )
    is_accepted = (
        col("score") > rejection_threshold * array_min(baselines_by_distance)["score"]
    )
    return scored_df.join(broadcast(baseline_df), "lang_pred", "left").select(
        "doc_id",
        "lang_pred",
        "score",
        coalesce(~is_accepted, lit(True)).alias("rejected"),
    )
