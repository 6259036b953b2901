"""PCA whitening of embeddings, giving uncorrelated components with unit variance.

Vectors are deduplicated first, and each distinct vector is weighted by its count or by one. Every
task centres its partition of the vectors and computes their weighted scatter matrix. Only the sum
of these small matrices is collected to the driver for eigendecomposition. Each distinct vector is
then whitened once, and the result is joined back to the rows with a skew-aware join.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import Batches, to_list_array, map_arrow_batches
from tallyhouse.llm.hot_keys import skew_aware_join, hot_among
from tallyhouse.llm.sieve import temp_column_name
from tallyhouse.scale.sizing import collect_bounded
from tallyhouse.sources.storage import Location, materialize, run_concurrently

logger = logging.getLogger(__name__)

N_COMPONENTS = 16
# Eigenvalues below this fraction of the largest are rounding noise and count as zero variance.
MIN_EIGENVALUE_SHARE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The total weight ``n``, weighted ``sums`` and ``covariance`` of a set of vectors.

    The covariance is the population covariance (divisor ``n``). Integer sums are exact.
    """

    n: int
    sums: list[int | float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two datasets without rescanning either (Chan, Golub and LeVeque,
        1979). A vector present in both contributes the sum of its weights."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        sums = list(map(sum, zip(self.sums, other.sums, strict=True)))
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        within_covariance = (
            self_weight * self.covariance + other_weight * other.covariance
        )
        return Moments(
            n,
            sums,
            within_covariance + self_weight * other_weight * np.outer(delta, delta),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The top covariance eigenvalues, descending, with eigenvectors as ``components`` columns."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int = N_COMPONENTS) -> WhiteningModel:
        """Fit a model from moments, dropping zero-variance directions.

        Signs are normalised so that each component's largest-magnitude entry is positive.
        """
        if not moments.n:
            return cls(moments, np.zeros(0), np.zeros((0, 0)))
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            eigenvalues > MIN_EIGENVALUE_SHARE * eigenvalues[-1]
        )[::-1][:n_components]
        largest_entries = eigenvectors[
            np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
        ]
        return cls(
            moments,
            eigenvalues[top_indices],
            (eigenvectors * np.sign(largest_entries))[:, top_indices],
        )

    def save(self, spark: SparkSession, path: object) -> None:
        """Save the model as JSON at full precision. The path must not already exist."""
        payload = json.dumps(asdict(self), default=np.ndarray.tolist)
        Location(spark, path).create_text(payload)

    @classmethod
    def load(cls, spark: SparkSession, path: object) -> WhiteningModel:
        """Load a saved model, restoring its components exactly, even for tied eigenvalues."""
        payload = json.loads(Location(spark, path).read_text())
        n, sums, covariance = (
            payload["moments"][name] for name in ("n", "sums", "covariance")
        )
        moments = Moments(n, sums, np.reshape(covariance, (len(sums), len(sums))))
        eigenvalues = np.array(payload["eigenvalues"])
        return cls(
            moments,
            eigenvalues,
            np.reshape(payload["components"], (len(sums), len(eigenvalues))),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to all dimensions."""
        return self.eigenvalues / np.trace(self.moments.covariance)

    def apply(self, weighted_vectors: DataFrame) -> DataFrame:
        """Whiten the ``vector`` column without a shuffle, keeping ``key`` and ``weight``."""
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.eigenvalues)

        def project(batches: Batches) -> Batches:
            for batch in batches:
                whitened = (_as_matrix(batch["vector"]) - mean) @ projection
                vectors = to_list_array(
                    whitened.ravel(), np.full(len(batch), projection.shape[1])
                )
                yield batch.select(["key", "weight"]).append_column("vector", vectors)

        return map_arrow_batches(
            weighted_vectors, project, "key string, weight long, vector array<double>"
        )


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened ``rows``, the ``model``, and the distinct whitened vectors in ``fit_list``."""

    rows: DataFrame
    model: WhiteningModel
    fit_list: DataFrame

    def identity_error(self) -> float:
        """Return the maximum absolute difference of the whitened covariance from the identity."""
        if not (n_components := len(self.model.eigenvalues)):
            return 0.0
        return float(
            np.abs(
                compute_moments(self.fit_list).covariance - np.eye(n_components)
            ).max()
        )


def whiten(
    embeddings: DataFrame,
    column: str = "embedding",
    n_components: int = N_COMPONENTS,
    by_count: bool = False,
    model: WhiteningModel | None = None,
) -> WhiteningResult:
    """Fit a whitening model on all vectors in ``column`` and add a ``whitened`` column.

    Each distinct vector has weight one, so that duplicates do not bias the fit. With ``by_count``
    it is weighted by its frequency. Fewer than ``n_components`` are returned if the covariance has
    lower rank. Components with tied eigenvalues are an arbitrary basis of their eigenspace.

    Passing a ``model`` skips fitting, so queries and later batches are projected into the same
    space as its training vectors. The model then determines the components and the required vector
    length, and :meth:`WhiteningResult.identity_error` measures covariance drift.

    A row is excluded from the fit and gets a null ``whitened`` if its vector is null or empty, has
    a null or non-finite entry, or is not of the most common length (ties go to the longest). Length
    mismatches are logged. Duplicate rows are preserved, and empty input gives empty output. Other
    columns pass through regardless of their names, except ``whitened``, which is replaced.
    """
    vector = _finite_vector_or_null(col(corpus.quote_identifier(column)))
    groups = embeddings.groupBy(vector.alias("vector")).count()
    groups = materialize(groups.withColumn("key", corpus.hash_key("vector")))
    dimensions, hot_keys = run_concurrently(
        groups.sparkSession,
        partial(_infer_dimensions, groups, model),
        partial(hot_among, groups, "key"),
    )
    weight = (col("count") if by_count else lit(1)).cast("long").alias("weight")
    weighted_vectors = groups.where(array_size("vector") == dimensions).select(
        "key", weight, "vector"
    )

    model = model or WhiteningModel.of(compute_moments(weighted_vectors), n_components)
    whitened = materialize(model.apply(weighted_vectors))
    join_key = temp_column_name()
    keyed = embeddings.withColumn(join_key, corpus.hash_key(vector)).drop("whitened")
    joined = skew_aware_join(
        keyed,
        whitened.select("key", "vector").toDF(join_key, "whitened"),
        join_key,
        "left",
        hot_keys,
    )
    return WhiteningResult(joined.drop(join_key), model, whitened)


def compute_moments(weighted_vectors: DataFrame) -> Moments:
    """Compute the moments of the equal-length vectors in ``vector``, weighted by ``weight``.

    Uses two passes. Subtracting the squared mean afterwards would save one, but causes catastrophic
    cancellation when the mean is large relative to the standard deviation.
    """
    is_integral = isinstance(
        weighted_vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entry = col("col").cast("decimal(19,0)" if is_integral else "double")
    entries = weighted_vectors.select("weight", posexplode("vector"))
    totals = entries.groupBy("pos").agg(F.sum("weight"), F.sum(entry * col("weight")))
    if not (dimension_totals := sorted(collect_bounded(totals))):
        return Moments(0, [], np.zeros((0, 0)))
    n = dimension_totals[0][1]
    sums = [(int if is_integral else float)(row[2]) for row in dimension_totals]
    mean = np.array([total / n for total in sums])

    def compute_partial_scatter(batches: Batches) -> Batches:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _as_matrix(batch["vector"]) - mean
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        flat_indices = np.flatnonzero(np.tril(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.flat[flat_indices]}
        )

    partial_scatters = map_arrow_batches(
        weighted_vectors.drop("key"),
        compute_partial_scatter,
        "cell long, product double",
    )
    flat_indices, scatter_sums = (
        partial_scatters.groupBy("cell").sum("product").toArrow().columns
    )
    lower_triangle = np.zeros((len(mean), len(mean)))
    lower_triangle.flat[flat_indices.to_numpy()] = scatter_sums.to_numpy() / n
    return Moments(n, sums, lower_triangle + np.tril(lower_triangle, -1).T)


def _finite_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is non-empty and all its entries are finite, otherwise null."""
    doubles = vector.cast("array<double>")
    infinity = float("inf")
    # Also rejects null entries: array_contains returns null if it finds a null and no match.
    has_no_missing = ~array_contains(doubles, float("nan"))
    is_finite = (array_min(doubles) > -infinity) & (array_max(doubles) < infinity)
    return when(has_no_missing & is_finite, vector)


def _infer_dimensions(groups: DataFrame, model: WhiteningModel | None) -> int:
    """Return the model's input dimension, or the most common vector length if there is no model."""
    lengths = groups.where("vector is not null").groupBy(size("vector")).sum("count")
    length_counts = dict(collect_bounded(lengths))
    most_common_length = max(
        length_counts, key=lambda length: (length_counts[length], length), default=0
    )
    expected_length = len(model.moments.sums) if model else most_common_length
    if n_mismatched := sum(length_counts.values()) - length_counts.get(
        expected_length, 0
    ):
        logger.warning(
            "%d vectors are not of length %d, and are not whitened",
            n_mismatched,
            expected_length,
        )
    return expected_length


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
