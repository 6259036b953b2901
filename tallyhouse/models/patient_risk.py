"""Which active patients are likely to interrupt treatment, or to have a high viral load next.

Both models learn from earlier lists and score the second-newest, whose outcomes the newest list
reveals. That quarter is held out: nothing in the newest list reaches the model.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    get,
    lead,
    lit,
    lower,
    size,
    struct,
    substring,
    trim,
    when,
)

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import parse_count
from tallyhouse.operators.patients import (
    SUPPRESSED_BELOW,
    is_active,
    list_records,
    viral_load,
)
from tallyhouse.scale.sizing import distinct_labels
from tallyhouse.sources.storage import materialize

logger = logging.getLogger(__name__)

# Hashing needs no dictionary of facilities or regimens, and bounds the size of the model.
N_HASHED_FEATURES = 2**14
# The weight of the ridge penalty, counted in examples. It fades as the examples grow.
PRIOR_EXAMPLES = 5.0
# The risks are compared in this many steps when the area under the ROC curve is worked out.
N_RISK_BINS = 10_000
EXAMPLES_PER_TASK = 100_000

_RECORD_COLUMNS = (
    "age",
    "gender",
    "facility_id",
    "art_start_date",
    "current_regimen",
    "date_of_last_refill",
    "last_refill_duration_days",
    "dsd_type",
    "date_of_sample_collection",
    "last_viral_load",
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """How the risks compare with the known outcomes of the held-out quarter."""

    n_examples: int
    n_positive: int
    mean_risk: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class RiskScores:
    """``patient_id``, ``outcome`` and ``risk`` of each active patient, and their quality."""

    rows: DataFrame
    quality: EvaluationMetrics


def interruption_risk(patient_rows: DataFrame) -> RiskScores:
    """The risk that an active patient has interrupted treatment by the next list."""

    def outcome(following: Column) -> Column:
        status = following["status"]
        return when(status == "interrupted", 1).when(status == "active", 0)

    return _fit_and_score("Interruption", patient_rows, outcome)


def viral_failure_risk(patient_rows: DataFrame) -> RiskScores:
    """The risk that an active patient's next viral-load test is unsuppressed."""

    def outcome(following: Column) -> Column:
        unsuppressed = (following["load"] >= SUPPRESSED_BELOW).cast("int")
        return when(following["sampled"] > col("list_date"), unsuppressed)

    return _fit_and_score("Viral failure", patient_rows, outcome)


def _bucketize(number: Column, *edges: int) -> Column:
    return when(
        number.isNotNull(), size(F.filter(lit(list(edges)), lambda at: at <= number))
    )


def _feature_columns() -> dict[str, Column]:
    """Categories that describe a record. Junk and missing fields fall into ``unknown``."""

    def days_since(column: str) -> Column:
        return datediff("list_date", parse_iso_date(column))

    supply = parse_count("last_refill_duration_days")
    categories = {
        "age_band": _bucketize(parse_count("age"), 15, 20, 25, 30, 40, 50),
        "sex": substring(lower(trim("gender")), 1, 1),
        "facility": col("facility_id"),
        "regimen": col("current_regimen"),
        "delivery_model": col("dsd_type"),
        "supply": _bucketize(supply, 1, 31, 61, 91),
        "overdue": _bucketize(days_since("date_of_last_refill") - supply, 0, 14, 28),
        "time_on_treatment": _bucketize(days_since("art_start_date"), 0, 180, 365, 730),
        "load": _bucketize(viral_load(), 50, SUPPRESSED_BELOW),
    }
    unknown = lit("unknown")
    return {
        name: coalesce(value.cast("string"), unknown)
        for name, value in categories.items()
    }


def _fit_and_score(
    name: str, patient_rows: DataFrame, outcome: Callable[[Column], Column]
) -> RiskScores:
    dates = distinct_labels(patient_rows, "list_date")
    lists_ago = len(dates) - array_position(
        lit(dates).cast("array<date>"), col("list_date")
    )
    later = lead(
        struct(
            "lists_ago",
            "status",
            viral_load().alias("load"),
            parse_iso_date("date_of_sample_collection").alias("sampled"),
        )
    ).over(Window.partitionBy("patient_id").orderBy("list_date"))
    in_next_list = col("later.lists_ago") == col("lists_ago") - 1
    features = _feature_columns()
    examples = materialize(
        list_records(patient_rows, *_RECORD_COLUMNS)
        .withColumn("lists_ago", lists_ago)
        .withColumn("later", later)
        .where(is_active() & (col("lists_ago") > 0))
        .select(
            "patient_id",
            "lists_ago",
            when(in_next_list, outcome(col("later"))).alias("outcome"),
            *[value.alias(feature) for feature, value in features.items()],
        )
    )
    training = examples.where("lists_ago > 1 and outcome is not null")
    scored = _predict_risk(training, examples.where("lists_ago = 1"), list(features))
    scored = scored.select("patient_id", "outcome", "risk")
    quality = evaluate_risk_scores(scored)
    logger.info("%s model on the held-out quarter: %s", name, quality)
    return RiskScores(scored, quality)


def _predict_risk(
    training: DataFrame, scoring: DataFrame, features: list[str]
) -> DataFrame:
    n_examples, n_positive = training.agg(
        count("*"), count_if(col("outcome") == 1)
    ).first()
    if n_positive in (0, n_examples):
        # With one kind of outcome there is nothing to tell apart: all get the smoothed base rate.
        return scoring.withColumn("risk", lit((n_positive + 1) / (n_examples + 2)))
    hasher = FeatureHasher(
        numFeatures=N_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    learner = LogisticRegression(
        labelCol="outcome",
        regParam=PRIOR_EXAMPLES / n_examples,
        standardization=False,
        tol=1e-4,
    )
    # Every iteration is a job, so its tasks should be worth starting. A fixed order of the examples
    # makes the fit repeatable.
    in_order = training.repartition(n_examples // EXAMPLES_PER_TASK + 1, "patient_id")
    in_order = in_order.sortWithinPartitions("patient_id", "lists_ago")
    predicted = learner.fit(hasher.transform(in_order)).transform(
        hasher.transform(scoring)
    )
    return predicted.withColumn(
        "risk", F.round(get(vector_to_array("probability"), 1), 6)
    )


def evaluate_risk_scores(scored: DataFrame) -> EvaluationMetrics:
    """Compare ``risk`` with ``outcome`` where that is known, from a histogram of the risks."""
    steps = (
        scored.where("outcome is not null")
        .groupBy(floor(col("risk") * N_RISK_BINS))
        .agg(F.sum("outcome"), F.sum(1 - col("outcome")), F.sum("risk"))
        .collect()
    )
    n_positive = n_negative = 0
    ordered_pairs = risk_sum = 0.0
    for _, positive, negative, risk in sorted(steps):
        ordered_pairs += positive * (n_negative + negative / 2)
        n_positive = n_positive + positive
        n_negative = n_negative + negative
        risk_sum += risk
    n_examples = n_positive + n_negative
    n_pairs = n_positive * n_negative
    return EvaluationMetrics(
        n_examples,
        n_positive,
        mean_risk=risk_sum / n_examples if n_examples else None,
        area_under_roc=ordered_pairs / n_pairs if n_pairs else None,
    )
