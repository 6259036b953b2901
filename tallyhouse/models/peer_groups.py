"""Cluster facilities by patient mix into peer groups for performance comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    trim,
)

from tallyhouse.functions.text import full_match
from tallyhouse.operators.patients import list_records
from tallyhouse.sources.storage import materialize

SHARE_COLUMNS = ("share_female", "share_young", "share_long_refill", "share_dsd")
MAX_ITERATIONS = 100
SEED = 1

Centroid = tuple[float, ...]


def compute_patient_mix(patient_rows: DataFrame) -> DataFrame:
    """Compute each facility's patient count and :data:`SHARE_COLUMNS` from the latest list."""
    latest_list_date = patient_rows.agg(F.max("list_date")).first()[0]
    conditions = {
        "share_female": lower(trim("gender")).isin("female", "f"),
        "share_young": full_match("age", "1[5-9]|2[0-9]"),
        "share_long_refill": col("last_refill_duration_days") == "180",
        "share_dsd": isnotnull("dsd_type"),
    }
    shares = [
        (count_if(conditions[name]) / count("*")).alias(name) for name in SHARE_COLUMNS
    ]
    columns = ("facility_id", "gender", "age", "last_refill_duration_days", "dsd_type")
    return (
        list_records(patient_rows.where(col("list_date") == latest_list_date), *columns)
        .where("facility_id is not null")
        .groupBy("facility_id")
        .agg(count("*").alias("n_patients"), *shares)
    )


def assign_peer_groups(patient_rows: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return :func:`compute_patient_mix` with a ``peer_group`` from k-means on the unscaled shares.

    Produces ``n_clusters`` non-empty groups, unless there are fewer distinct patient mixes.
    """
    facilities = materialize(compute_patient_mix(patient_rows))
    centroids = [
        tuple(mix)
        for mix in facilities.select(*SHARE_COLUMNS).distinct().take(n_clusters + 1)
    ]
    if not centroids:
        return facilities.withColumn("peer_group", lit(0))
    if len(centroids) > n_clusters:
        assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
        vectors = assembler.transform(facilities)
        model = KMeans(k=n_clusters, seed=SEED, maxIter=MAX_ITERATIONS, tol=1e-5).fit(
            vectors
        )
        fitted_centroids = [
            tuple(map(float, centroid)) for centroid in model.clusterCenters()
        ]
        centroids = reseed_empty_clusters(facilities, fitted_centroids, n_clusters)
    return facilities.withColumn(
        "peer_group", _nearest_centroid(sorted(centroids))["group"]
    )


def reseed_empty_clusters(
    facilities: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Reseed each empty k-means cluster with the facility farthest from its nearest centroid."""
    while True:
        farthest_by_cluster = (
            facilities.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.group")
            .agg(F.max(struct("nearest.distance", *SHARE_COLUMNS)))
            .collect()
        )
        if len(farthest_by_cluster) == n_clusters:
            return centroids
        farthest_member = max(member for _, member in farthest_by_cluster)
        centroids = [
            *[centroids[cluster_id] for cluster_id, _ in farthest_by_cluster],
            tuple(farthest_member[1:]),
        ]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``group``."""

    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = [
            F.pow(col(name) - centroid[i], 2) for i, name in enumerate(SHARE_COLUMNS)
        ]
        return struct(
            sum(squared_diffs[1:], squared_diffs[0]).alias("distance"),
            cluster_id.alias("group"),
        )

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), compute_distance)
    )
