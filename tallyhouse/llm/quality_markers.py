"""Marker words that let the quality classifier flag well-formed but toxic text.

A few insults barely affect text statistics or page metadata, so neither feature view detects them.
Markers are learnt from the labels instead. A cue (a word or a recurring stem) is a candidate if
nearly all labelled documents containing it are toxic. The candidate with the highest toxic document
frequency is then selected from each toxic document, and only those become markers. This excludes
harmless words shared by duplicates of a single toxic text.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, explode, struct

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import map_text_column
from tallyhouse.scale.sizing import lookup

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}]+")
# A stem is recurring if it prefixes at least two of a text's words and MIN_STEM_SHARE of them.
STEM_LENGTH = 5
MIN_STEM_SHARE = 0.01
# Minimum support (toxic documents containing the cue) and precision for a candidate.
MIN_TOXIC_DOCS = 5
MIN_TOXIC_SHARE = 0.9


def extract_cues(text: str) -> set[str]:
    """Return a text's lowercased words and recurring stems. Stems are suffixed with ``*``."""
    words = WORD_PATTERN.findall(text.lower())
    stem_counts = Counter(
        [word[:STEM_LENGTH] for word in words if len(word) >= STEM_LENGTH]
    )
    min_count = max(2, MIN_STEM_SHARE * len(words))
    return {
        *words,
        *(f"{stem}*" for stem, count in stem_counts.items() if count >= min_count),
    }


def is_toxic(text: str, markers: frozenset[str]) -> bool:
    return bool(markers) and not markers.isdisjoint(extract_cues(text))


def _explode_cues(docs: DataFrame) -> DataFrame:
    """Explode each document into one row per ``cue`` in its text."""

    def compute_cues(texts: pa.Array) -> dict:
        return {"cue": [list(extract_cues(text)) for text in texts.to_pylist()]}

    return map_text_column(docs, compute_cues, "cue array<string>").withColumn(
        "cue", explode("cue")
    )


def learn_markers(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> frozenset[str]:
    """Learn toxicity markers from a pseudo-random sample of at most ``max_labelled`` labelled ids.

    Each id contributes at most one marker. ``labels`` has ``doc_id``, and ``toxic`` as 0 or 1;
    without that column the result is empty. Null labels are ignored. Multiple labels for an id are
    resolved by majority vote, with ties counted as non-toxic. Among equally frequent candidates,
    the lexicographically last is selected.
    """
    if "toxic" not in labels.columns:
        return frozenset()
    doc_labels = labels.select(corpus.doc_id(), col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((avg("toxic") > 0.5).alias("toxic"))
    sampled_labels = broadcast(
        corpus.sample_by_hash(doc_labels, max_labelled, "doc_id")
    )
    sample = docs.select(corpus.doc_id(), corpus.text_or_empty()).join(
        sampled_labels, "doc_id"
    )

    n_toxic = col("n_toxic")
    candidates = (
        _explode_cues(sample)
        .groupBy("cue")
        .agg(count_if("toxic").alias("n_toxic"), F.count("*").alias("n_all"))
        .where(
            (n_toxic >= MIN_TOXIC_DOCS) & (n_toxic >= MIN_TOXIC_SHARE * col("n_all"))
        )
    )
    top_cues = (
        _explode_cues(sample.where("toxic"))
        .join(lookup(candidates), "cue")
        .groupBy("doc_id")
        .agg(F.max(struct("n_toxic", "cue"))["cue"].alias("cue"))
    )
    return frozenset(row.cue for row in top_cues.select("cue").distinct().collect())
