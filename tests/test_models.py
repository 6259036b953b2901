"""Tests for model accuracy on holdout data and for the absence of target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import patient_risk, peer_groups
from tallyhouse.models.forecast import forecast_values
from tallyhouse.operators.cells import get_latest_cells
from tallyhouse.sources.tables import Tables
from tests.support import collect_multiset, make_df

MARCH, JUNE = date(2024, 3, 31), date(2024, 6, 30)


def make_patients(spark, *rows: dict):
    """Build a DataFrame of synthetic patient rows."""
    defaults = {"list_date": JUNE, "current_status": "Active"}
    rows_with_ids = [
        defaults | {"row_id": n, "patient_id": f"p{n}"} | row
        for n, row in enumerate(rows)
    ]
    return make_df(spark, "patient_rows", rows_with_ids)


@pytest.mark.parametrize(
    "model", [patient_risk.interruption_risk, patient_risk.viral_failure_risk]
)
def test_risk_scores_meet_holdout_auc_threshold_and_are_calibrated(
    spark, data_root, model
):
    scores = model(Tables(spark, data_root / "sf0.1")["patient_rows"])
    scores_pdf = scores.rows.toPandas()
    assert scores_pdf.patient_id.is_unique and scores_pdf.risk.between(0, 1).all()

    labeled_pdf = scores_pdf.dropna()
    is_positive = labeled_pdf.outcome == 1
    mann_whitney_u = (
        labeled_pdf.risk.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    auc = mann_whitney_u / (is_positive.sum() * (~is_positive).sum())
    assert auc >= 0.68
    assert scores.quality.area_under_roc == pytest.approx(auc, abs=0.001)
    assert labeled_pdf.risk.mean() == pytest.approx(
        labeled_pdf.outcome.mean(), abs=0.02
    )


def test_labels_come_from_next_list_and_risk_is_half_without_history(spark):
    june_rows = {
        "a": {"current_status": " interrupted", "last_viral_load": "1000"},
        "b": {"last_viral_load": "<20"},
        "c": {"current_status": "Died", "last_viral_load": "high"},
    }
    patients_df = make_patients(
        spark,
        *[{"patient_id": patient_id, "list_date": MARCH} for patient_id in "abcd"],
        *[
            {"patient_id": patient_id, "date_of_sample_collection": "2024-04-01"} | row
            for patient_id, row in june_rows.items()
        ],
    )
    expected = {("a", 1, 0.5), ("b", 0, 0.5), ("c", None, 0.5), ("d", None, 0.5)}
    assert (
        set(collect_multiset(patient_risk.interruption_risk(patients_df).rows))
        == expected
    )
    assert (
        set(collect_multiset(patient_risk.viral_failure_risk(patients_df).rows))
        == expected
    )
    assert patient_risk.interruption_risk(make_patients(spark, {})).rows.isEmpty()


def test_forecast_beats_last_value_baseline_without_target_leakage(spark, data_root):
    cells_df = get_latest_cells(Tables(spark, data_root / "sf0.01")["flat_rows"])
    forecast = forecast_values(cells_df, "2024Q3")
    forecast_pdf = forecast.rows.toPandas()
    assert (forecast_pdf.n_history >= 4).all() and forecast_pdf.forecast.between(
        0, np.inf, "left"
    ).all()

    log_values = np.log1p(
        forecast_pdf[["forecast", "latest_value", "actual"]]
        .dropna()
        .astype(float)
        .clip(0)
    )
    log_mae = log_values.sub(log_values.actual, axis=0).abs().mean()
    assert log_mae.forecast <= 0.9 * log_mae.latest_value
    assert forecast.errors.n_actuals == len(log_values)
    assert forecast.errors.of_forecast == pytest.approx(log_mae.forecast)

    forecast_without_actuals = forecast_values(
        cells_df.where("period != '2024Q3'"), "2024Q3"
    )
    assert collect_multiset(
        forecast_without_actuals.rows.drop("actual")
    ) == collect_multiset(forecast.rows.drop("actual"))
    assert forecast_values(cells_df, "2020Q1").rows.isEmpty()


def test_peer_groups_have_low_variance_and_use_nearest_centroid(spark, data_root):
    facilities_pdf = peer_groups.assign_peer_groups(
        Tables(spark, data_root / "sf0.1")["patient_rows"]
    ).toPandas()
    features = facilities_pdf[list(peer_groups.SHARE_COLUMNS)]
    centroids = features.groupby(facilities_pdf.peer_group).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == facilities_pdf.peer_group).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_distinct_feature_vectors_get_own_cluster_when_fewer_than_k(spark):
    patients_df = make_patients(
        spark,
        {"facility_id": "a", "gender": " F ", "age": "15", "dsd_type": ""},
        {"facility_id": "a", "age": "015", "last_refill_duration_days": "180"},
        {"facility_id": "b"},
        {"facility_id": "c"},
        {"facility_id": "closed", "list_date": MARCH},
        {"facility_id": None},
    )
    assert set(collect_multiset(peer_groups.assign_peer_groups(patients_df))) == {
        ("a", 2, 0.5, 0.5, 0.5, 0.5, 1),
        ("b", 1, 0, 0, 0, 0, 0),
        ("c", 1, 0, 0, 0, 0, 0),
    }


def test_empty_cluster_is_reseeded(spark):
    vectors = [(share, 0.0, 0.0, 0.0) for share in (0.0, 0.1, 0.4)]
    facilities_df = make_df(
        spark,
        ", ".join(f"{name} double" for name in peer_groups.SHARE_COLUMNS),
        vectors,
    )
    centroids = peer_groups.reseed_empty_clusters(
        facilities_df, [vectors[0], (1.0, 1.0, 1.0, 1.0)], 2
    )
    assert centroids == [vectors[0], vectors[2]]
