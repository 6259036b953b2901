"""Compare whitening with a singular value decomposition of the full matrix. Vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, to_json

from tallyhouse.llm import corpus, queries
from tallyhouse.llm.whitening import WhiteningModel, whiten
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, collect_multiset, make_df, settings

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings(spark, vectors: list):
    return make_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors))).repartition(3)


def assert_whitened(
    actual: np.ndarray, vectors: np.ndarray, training_vectors: np.ndarray
) -> np.ndarray:
    """Compare with SVD whitening up to component sign; return the expected explained variance ratios."""
    mean = training_vectors.mean(axis=0)
    k = actual.shape[1]
    _, singular_values, axes = np.linalg.svd(
        training_vectors - mean, full_matrices=False
    )
    expected = (
        (vectors - mean)
        @ axes[:k].T
        / singular_values[:k]
        * math.sqrt(len(training_vectors))
    )
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )
    return singular_values[:k] ** 2 / (singular_values**2).sum()


def test_sample_embeddings_match_svd_and_exact_sql(spark, sample_dir):
    embeddings = (
        corpus.read_table(spark, sample_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    quantized = np.floor(64 * np.array(embeddings["embedding"].to_pylist())) + 1_000_000
    result_df = queries.whitened_embeddings(spark, sample_dir)
    deviations_df = result_df.select("vec_id", "n", "deviation").distinct()
    assert_matches_sql(deviations_df, sample_dir, queries.SQUARED_DEVIATIONS_SQL)

    actual = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    assert actual["component"].to_pylist() == [*range(1, 17)] * len(quantized)
    whitened = actual["whitened"].to_numpy().reshape(-1, 16)
    variance_ratios = assert_whitened(whitened, quantized, np.unique(quantized, axis=0))
    np.testing.assert_allclose(
        actual["explained"].to_numpy(), np.tile(variance_ratios, len(quantized))
    )
    assert 0 < actual["identity_error"].to_numpy().max() < 1e-9


@pytest.mark.parametrize("by_count", [False, True])
def test_duplicate_vectors_are_weighted_once_or_by_count_with_large_offset(
    spark, as_if_skewed, by_count
):
    rng = np.random.default_rng(0)
    distinct = 1e8 + rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    vectors = np.vstack([distinct, distinct[[7] * 100], distinct[:20]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result = whiten(
            make_embeddings(spark, vectors.tolist()), n_components=3, by_count=by_count
        )
        actual = np.array(
            [row.whitened for row in result.rows.orderBy("vec_id").collect()]
        )
    assert_whitened(actual, vectors, vectors if by_count else distinct)
    assert result.fit_list.count() == 200 and result.identity_error() < 1e-9


def test_saved_model_projects_new_vectors_into_same_space(spark, tmp_path):
    rng = np.random.default_rng(1)
    training_vectors = rng.normal(size=(200, 4)) * [4, 3, 2, 1]
    new_vectors = rng.normal(size=(20, 4)) * 30
    whiten(
        make_embeddings(spark, training_vectors.tolist()), n_components=2
    ).model.save(spark, tmp_path / "model")
    model = WhiteningModel.load(spark, tmp_path / "model")

    result = whiten(
        make_embeddings(spark, new_vectors.tolist() + [[1.0]] * 30), model=model
    )
    actual = [row.whitened for row in result.rows.orderBy("vec_id").collect()]
    assert_whitened(np.array(actual[:20]), new_vectors, training_vectors)
    assert actual[20:] == [None] * 30 and result.identity_error() > 10
    with pytest.raises(FileExistsError):
        model.save(spark, tmp_path / "model")


def test_merged_batch_moments_match_full_dataset(spark, tmp_path):
    rng = np.random.default_rng(2)
    first = 1e6 + rng.normal(size=(50, 3))
    second = 1e6 + rng.normal(5, 2, size=(20, 3))
    batches = [first.tolist(), [], [*second.tolist(), *first[:5].tolist()]]
    for i, batch in enumerate(batches):
        whiten(make_embeddings(spark, batch), by_count=True).model.save(
            spark, tmp_path / str(i)
        )
    first_moments, empty_moments, last_moments = (
        WhiteningModel.load(spark, tmp_path / str(i)).moments for i in range(3)
    )

    merged = first_moments + empty_moments + last_moments
    all_vectors = np.vstack([first, second, first[:5]])
    assert merged.n == len(all_vectors)
    np.testing.assert_allclose(merged.mean, all_vectors.mean(axis=0), rtol=1e-14)
    np.testing.assert_allclose(
        merged.covariance, np.cov(all_vectors.T, bias=True), atol=1e-8
    )


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(
    spark, caplog
):
    collinear = [[0.0, 5.0], [-0.0, 5.0], [2.0, 5.0], [2.0, 5.0]]
    invalid = [
        None,
        [],
        [None, 2.0, 5.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_df(
        spark, EMBEDDING_SCHEMA, [(None, vector) for vector in collinear + invalid]
    )
    df = with_conflicting_columns(df).withColumns(
        {"vector": lit(1), "whitened": lit("old")}
    )
    result = whiten(df)
    assert (
        result.rows.columns == df.columns
        and "1 vectors are not of length 2" in caplog.text
    )
    assert collect_multiset(result.rows, to_json("whitened")) == {
        ("[-1.0]",): 2,
        ("[1.0]",): 2,
        (None,): 6,
    }
    assert result.model.explained.tolist() == [1]


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[0.5], [0.501], None], []),
        (
            [[0.0], [-0.01], [1e30], [math.nan]],
            [(0, 1, 2, 1, 1, 1, 0), (1, 1, 2, 1, -1, 1, 0)],
        ),
        ([[0.0], [1e9]], [(0, 1, 2, None, -1, 1, 0), (1, 1, 2, None, 1, 1, 0)]),
    ],
)
def test_zero_variance_returns_no_rows_and_overflow_does_not_raise(
    spark, tmp_path, vectors, expected
):
    make_embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        sorted(collect_multiset(queries.whitened_embeddings(spark, str(tmp_path))))
        == expected
    )
