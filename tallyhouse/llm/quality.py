"""A quality classifier trained on a small labelled set by co-training (Blum and Mitchell, 1998).

One classifier uses document content and the other uses page metadata. In each round, both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other.
Both are calibrated on held-out labels, and their logits are combined into a single score.

Regardless of its score, a document is flagged if it has a toxicity marker learnt from the labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    lit,
    monotonically_increasing_id,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_utf8_bytes,
    map_arrow_batches,
    split_batches,
)
from tallyhouse.llm.quality_markers import is_toxic, learn_markers
from tallyhouse.llm.quality_views import (
    ViewClassifier,
    content_view,
    fit_platt_scaling,
    metadata_view,
)
from tallyhouse.sources.storage import materialize

VIEWS = ("content", "metadata")
# Prior weight of each view's logit in the combined score, before fitting to labels.
PRIOR_COEFFICIENTS = (0.9, 0.1)
# One in this many labelled texts is held out for calibration.
CALIBRATION_SHARE = 5
# Caps the number of tasks proposing pseudo-labels, which bounds the input to the final top-k task.
MAX_CANDIDATE_PARTITIONS = 2_048

PASSTHROUGH_SCHEMA = "doc_id long, text_hash long, toxic boolean"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    ``max_labelled`` caps the pseudo-random sample of labelled rows used for fitting.

    Each view's pseudo-label quota grows by ``handed_over`` in each of the ``rounds``. A
    pseudo-label needs a probability of at least ``confidence`` from the teacher view and at least
    ``tolerance`` from the student view, so one view's errors do not propagate to a more accurate
    view.
    """

    max_labelled: int = 20_000
    rounds: int = 2
    handed_over: int = 1_000
    confidence: float = 0.95
    tolerance: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, the coefficients and intercept that combine them, and the number of
    pseudo-labels each view received in each round."""

    classifiers: dict[str, ViewClassifier]
    combination: np.ndarray
    taught: list[dict[str, int]]


def build_feature_views(
    docs: DataFrame, markers: frozenset[str] = frozenset()
) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``row_no`` and both feature views for each row.

    The ``toxic`` column indicates whether the text contains any of the markers.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            sources = batch["source"].to_pylist()
            languages = batch["lang"].to_pylist()
            metadata_features = map(metadata_view, texts, sources, languages)
            toxic = [is_toxic(text.decode(errors="replace"), markers) for text in texts]
            yield (
                batch.select(["doc_id", "text_hash"])
                .append_column("toxic", pa.array(toxic))
                .append_column("content", pa.array(list(map(content_view, texts))))
                .append_column("metadata", pa.array(list(metadata_features)))
            )

    metadata_cols = [
        (col(name) if name in docs.columns else lit(None)).cast("string").alias(name)
        for name in ("source", "lang")
    ]
    inputs = docs.select(
        corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty(), *metadata_cols
    )
    views = map_arrow_batches(
        inputs,
        extract_features,
        f"{PASSTHROUGH_SCHEMA}, content array<short>, metadata array<short>",
    )
    return materialize(views.withColumn("row_no", monotonically_increasing_id()))


def _predict_logits(
    views: DataFrame, classifiers: dict[str, ViewClassifier]
) -> DataFrame:
    """Replace each view's feature column with its classifier's logits."""

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            scored = batch.drop_columns(VIEWS)
            for view in VIEWS:
                scored = scored.append_column(
                    view, classifiers[view].logits(batch[view])
                )
            yield scored

    return map_arrow_batches(
        views,
        predict,
        f"{PASSTHROUGH_SCHEMA}, row_no long, content double, metadata double",
    )


def _collect_views(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the views of a bounded set of rows, in an order independent of partitioning."""
    table = views.join(broadcast(selected), "row_no").toArrow()
    return table.sort_by([("text_hash", "ascending"), ("doc_id", "ascending")])


def _get_features_and_labels(
    table: pa.Table, view: str
) -> tuple[pa.ListArray, np.ndarray]:
    return table[view].combine_chunks(), table["label"].to_numpy().astype(float)


def _select_most_confident(
    scored: DataFrame, view: str, label: bool, count: int, config: CoTrainingConfig
) -> DataFrame:
    (student_view,) = set(VIEWS) - {view}
    teacher_logit, student_logit = (
        col(name) if label else -col(name) for name in (view, student_view)
    )
    min_teacher_logit, min_student_logit = (
        math.log(p / (1 - p)) for p in (config.confidence, config.tolerance)
    )
    return (
        scored.where(
            (teacher_logit >= min_teacher_logit) & (student_logit >= min_student_logit)
        )
        .coalesce(MAX_CANDIDATE_PARTITIONS)
        .orderBy(teacher_logit.desc(), "text_hash", "doc_id")
        .limit(count)
        .select("row_no", lit(label).alias("label"), lit(view).alias("teacher"))
    )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``labels`` (``doc_id``, and ``quality`` as 0 or 1) and unlabelled rows.

    Null labels are ignored. Multiple labels for an id are resolved by majority vote, with ties
    counted as high quality.
    """
    doc_labels = labels.select(corpus.doc_id(), col("quality").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (avg("quality") >= 0.5).alias("label")
    )
    labelled = materialize(views.drop(*VIEWS).join(doc_labels, "doc_id"))
    sampled_rows = corpus.sample_by_hash(
        labelled, config.max_labelled, "doc_id", "text_hash"
    )
    sample = _collect_views(views, sampled_rows.select("row_no", "label"))
    # Split by text hash so duplicate texts cannot leak from training into calibration.
    is_held_out = sample["text_hash"].to_numpy() % CALIBRATION_SHARE == 0
    training = sample.filter(~is_held_out)
    calibration = sample.filter(is_held_out)

    def fit_classifier(view: str, pseudo_labelled: pa.Table) -> ViewClassifier:
        examples = pa.concat_tables(
            [training, pseudo_labelled], promote_options="default"
        )
        classifier = ViewClassifier.fit(*_get_features_and_labels(examples, view))
        return classifier.calibrated(*_get_features_and_labels(calibration, view))

    classifiers, pseudo_label_counts = {
        view: fit_classifier(view, training[:0]) for view in VIEWS
    }, []
    positive_rate = pc.mean(sample["label"]).as_py() or 0
    for round_no in range(1, config.rounds + 1):
        scored = materialize(
            _predict_logits(views, classifiers).join(labelled, "row_no", "anti")
        )
        # Split the quota by the labelled class ratio to preserve the class distribution.
        n_positive = round(round_no * config.handed_over * positive_rate)
        quotas = {True: n_positive, False: round_no * config.handed_over - n_positive}
        selections = (
            _select_most_confident(scored, view, label, count, config)
            for view in VIEWS
            for label, count in quotas.items()
        )
        pseudo_labels = _collect_views(views, reduce(DataFrame.union, selections))
        student_examples = {
            view: pseudo_labels.filter(pc.field("teacher") != view) for view in VIEWS
        }
        classifiers = {
            view: fit_classifier(view, student_examples[view]) for view in VIEWS
        }
        pseudo_label_counts.append(
            {view: len(student_examples[view]) for view in VIEWS}
        )

    logits = [
        classifiers[view].logits(_get_features_and_labels(calibration, view)[0])
        for view in VIEWS
    ]
    y_true = calibration["label"].to_numpy().astype(float)
    coefficients = fit_platt_scaling(
        np.column_stack(logits), y_true, PRIOR_COEFFICIENTS
    )
    return QualityModel(classifiers, coefficients, pseudo_label_counts)


def apply_model(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row with the model.

    Returns ``doc_id``, ``score``, ``kept``, ``toxic``, each view's score and ``text_hash``.
    """
    *weights, intercept = model.combination.tolist()
    combined = (
        sum(col(view) * weight for view, weight in zip(VIEWS, weights)) + intercept
    )
    score, content_score, metadata_score = (
        1 / (1 + exp(-logit)) for logit in (combined, *map(col, VIEWS))
    )
    return _predict_logits(views, model.classifiers).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "toxic",
        content_score.alias("content_score"),
        metadata_score.alias("metadata_score"),
        "text_hash",
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Co-train on a corpus and score every document; see :func:`apply_model` for the columns.

    ``score`` is the probability that a document is high quality, and ``kept`` is true if it meets
    the threshold. ``toxic`` is learnt from the ``toxic`` label column, and is false without one.

    Null text is scored as empty, and long text is not truncated. A null or missing ``source`` or
    ``lang`` is treated as its own category. With no labels every score is 0.5, so nothing is
    rejected; with single-class labels, every document is assigned that class. Duplicate rows are
    each scored, an empty corpus returns no rows, and extra columns are ignored regardless of name.
    """
    views = build_feature_views(docs, learn_markers(docs, labels, config.max_labelled))
    return apply_model(views, co_train(views, labels, config), threshold)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
    drop_toxic: bool = False,
) -> DataFrame:
    """Drop documents that score below the threshold.

    Rows with the same id and text are all dropped if any of them is rejected. With ``drop_toxic``,
    toxic documents are dropped regardless of their quality score.
    """
    training_labels = labels if drop_toxic else labels.drop("toxic")
    scored = score_quality(docs, training_labels, config, threshold)
    return corpus.exclude_documents(docs, scored.where("toxic or not kept"))
