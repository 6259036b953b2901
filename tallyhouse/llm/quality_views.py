"""The two feature views used for co-training, and the classifier trained on each.

The content view describes the words and characters in a text. The metadata view uses only crawl
metadata: source, language, raw and compressed size, and layout. Each view is represented as a list
of feature indices.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Indices below this offset are binned numeric features; the rest are hashed words or categories.
HASHED_FEATURE_OFFSET = 1_024
N_FEATURES = 32_768
N_BINS = 16

STEP_DOCS, MIN_STEPS, EPOCHS = 64, 300, 3
LEARNING_RATE = 0.3

# Character classes whose fraction of a text is used as a numeric feature.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_KIND_OF_BYTE = np.array(
    [[chr(byte) in chars for chars in CHARACTER_KINDS] for byte in range(256)]
)


def _bin_index(value: float) -> int:
    return min(int(value * N_BINS), N_BINS - 1)


def _thermometer_encode(values: Sequence[float]) -> list[int]:
    """Encode each value in [0, 1] as the indices of all bins up to and including its own.

    The cumulative encoding lets a few labelled examples generalise to more extreme values.
    """
    return [
        N_BINS * i + bin_id
        for i, value in enumerate(values)
        for bin_id in range(_bin_index(value) + 1)
    ]


def _hash_features(names: Sequence[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(zlib.crc32, names), np.uint32, len(names))
    indices = np.sort(
        HASHED_FEATURE_OFFSET + hashes % (N_FEATURES - HASHED_FEATURE_OFFSET)
    )
    return indices[np.diff(indices, prepend=np.uint32(0)) > 0]


def content_view(text: bytes) -> np.ndarray:
    word_counts = Counter(text.lower().split())
    n_words = max(word_counts.total(), 1)
    char_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND_OF_BYTE
    )
    # Smooth the ratios, since estimates from very short texts are noisy.
    numeric_features = [
        *np.sqrt(char_class_counts / (len(text) + 10)),
        math.log(len(word_counts) + 1) / math.log(n_words + 1),
        math.sqrt((max(word_counts.values(), default=1) - 1) / (n_words + 2)),
        sum(map(len, word_counts)) / (len(word_counts) + 1) / 16,
    ]
    return np.concatenate(
        [_thermometer_encode(numeric_features), _hash_features(word_counts)]
    ).astype(np.int16)


def metadata_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    lines = text.split(b"\n")
    sizes = [len(text), len(lines), len(text) / len(lines), max(map(len, lines))]
    compression_ratio = len(zlib.compress(text, 1)) / (len(text) + 11)
    binned = _thermometer_encode(
        [compression_ratio, *(math.log2(size + 1) / 20 for size in sizes)]
    )
    # Cross the compression ratio with text size, since it is only meaningful relative to size.
    feature_cross = _bin_index(compression_ratio), len(text).bit_length()
    names = [f"source {source}", f"lang {lang}", f"packing {feature_cross}"]
    return np.concatenate(
        [binned, _hash_features([name.encode() for name in names])]
    ).astype(np.int16)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _to_sparse_entries(
    views: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (row, feature, value) arrays, with each row's hashed features L2-normalised."""
    rows = pc.list_parent_indices(views).to_numpy()
    features = views.flatten().to_numpy()
    is_hashed = features >= HASHED_FEATURE_OFFSET
    scale = np.bincount(rows, is_hashed, len(views)).clip(1) ** -0.5
    return rows, features, np.where(is_hashed, scale[rows], 1)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, prior_coefficients: Sequence[float]
) -> np.ndarray:
    """Fit Platt scaling from margins to logits, returning one coefficient per column and an intercept.

    With few labels, regularisation keeps the coefficients near ``prior_coefficients`` and the
    intercept near zero.
    """
    inputs = np.column_stack([margins, np.ones(len(labels))])
    prior = np.array([*prior_coefficients, 0.0])
    # Precondition with an upper bound on the loss Hessian, so updates cannot overshoot.
    preconditioner = np.linalg.inv(inputs.T @ inputs / 4 + 4 * np.eye(len(prior)))
    params = prior.copy()
    for _ in range(200):
        params -= preconditioner @ (
            inputs.T @ (sigmoid(inputs @ params) - labels) + 4 * (params - prior)
        )
    return params


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on a single feature view."""

    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def fit(cls, views: pa.ListArray, labels: np.ndarray) -> ViewClassifier:
        """Fit with mini-batch AdaGrad, shuffling the examples with a fixed seed."""
        weights = np.zeros(N_FEATURES)
        grad_sq_sums = np.full(N_FEATURES, 0.01)
        n_steps = (
            max(MIN_STEPS, EPOCHS * len(labels) // STEP_DOCS) if len(labels) else 0
        )
        order = np.random.default_rng(0).permutation(len(labels))
        for batch in np.resize(order, (n_steps, STEP_DOCS)):
            rows, features, values = _to_sparse_entries(views.take(batch))
            errors = (
                sigmoid(np.bincount(rows, weights[features] * values)) - labels[batch]
            )
            gradient = np.bincount(features, errors[rows] * values, N_FEATURES)
            grad_sq_sums += gradient**2
            weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sums)
        return cls(weights)

    def calibrated(self, views: pa.ListArray, labels: np.ndarray) -> ViewClassifier:
        """Return a copy calibrated with Platt scaling on held-out examples."""
        scale, intercept = fit_platt_scaling(self.logits(views), labels, [1])
        return ViewClassifier(self.weights * scale, self.intercept * scale + intercept)

    def logits(self, views: pa.ListArray) -> np.ndarray:
        rows, features, values = _to_sparse_entries(views)
        return (
            np.bincount(rows, self.weights[features] * values, len(views))
            + self.intercept
        )
