"""Forecast each site's values for a period, as a baseline for checking submitted values.

The forecast works on the log1p scale. It starts from the series median, which is robust to outliers
such as a mistyped extra zero. A single regression pooled over all series then learns the lag
weights by predicting each series' last known quarter from the preceding ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.dates import is_quarter
from tallyhouse.functions.numbers import median_of_sorted
from tallyhouse.functions.text import ColumnOrName, as_column
from tallyhouse.layout import SERIES_IDS
from tallyhouse.scale.skew import optimize_sort_keys
from tallyhouse.sources.storage import materialize

logger = logging.getLogger(__name__)

MIN_HISTORY = 4
LAG_COLUMNS = ("latest", "second_latest", "third_latest")
# Deviations from the median beyond this (about a factor of two) are treated as errors and clipped.
MAX_DEVIATION = 0.7


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors on the log scale, over the series that have an actual value."""

    n_actuals: int
    of_forecast: float | None
    of_latest_value: float | None


@dataclass(frozen=True)
class Forecast:
    """One row per series, with error metrics for the forecast and the latest-value baseline."""

    rows: DataFrame
    errors: ForecastErrors


def forecast_values(cells: DataFrame, period: str) -> Forecast:
    """Forecast ``period`` for every series with enough history, using only earlier quarters."""
    is_earlier = col("period") < period
    history = sort_array(collect_list(when(is_earlier, struct("period", "value"))))
    series = materialize(
        cells.where(is_quarter("period") & (col("period") <= period))
        .groupBy(*optimize_sort_keys(SERIES_IDS, ["orgunit"]))
        .agg(
            history["value"].alias("history"),
            F.max(when(~is_earlier, col("value"))).alias("actual"),
        )
        .where(size("history") >= MIN_HISTORY)
        .select(
            *SERIES_IDS,
            size("history").cast("bigint").alias("n_history"),
            element_at("history", -1).alias("latest_value"),
            "actual",
            transform("history", _clipped_log1p).alias("logs"),
        )
    )
    estimate = expm1(col("median") + _fit_adjustment(series))
    forecasts = (
        _with_features(series, col("logs"))
        .withColumn("forecast", greatest(estimate, lit(0.0)))
        .select(*SERIES_IDS, "n_history", "latest_value", "actual", "forecast")
    )

    def mean_absolute_log_error(column: str) -> Column:
        return avg(F.abs(_clipped_log1p(column) - _clipped_log1p("actual")))

    with_actuals = forecasts.where("actual is not null")
    metrics = with_actuals.agg(
        count("*"),
        mean_absolute_log_error("forecast"),
        mean_absolute_log_error("latest_value"),
    )
    errors = ForecastErrors(*metrics.first())
    logger.info("Forecast of %s: %s", period, errors)
    return Forecast(forecasts, errors)


def _clipped_log1p(value: ColumnOrName) -> Column:
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))


def _clipped_deviation(log_value: Column) -> Column:
    deviation = log_value - col("median")
    return least(greatest(deviation, lit(-MAX_DEVIATION)), lit(MAX_DEVIATION))


def _with_features(series: DataFrame, log_history: Column) -> DataFrame:
    lag_features = {
        name: _clipped_deviation(element_at("known", -1 - i))
        for i, name in enumerate(LAG_COLUMNS)
    }
    return (
        series.withColumn("known", log_history)
        .withColumn("ascending", sort_array("known"))
        .withColumn("median", median_of_sorted("ascending"))
        .withColumns(lag_features)
    )


def _fit_adjustment(series: DataFrame) -> Column:
    """Fit the lag regression and return its predicted offset from the median as an expression."""
    if series.isEmpty():
        return lit(0.0)
    examples = _with_features(series, F.slice("logs", 1, size("logs") - 1))
    examples = examples.withColumn("label", _clipped_deviation(element_at("logs", -1)))
    vectors = VectorAssembler(
        inputCols=list(LAG_COLUMNS), outputCol="features"
    ).transform(examples)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    # Round away summation-order noise. Six decimals is still far more precise than the data.
    terms = [
        col(name) * round(float(w), 6)
        for name, w in zip(LAG_COLUMNS, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, 6)))
