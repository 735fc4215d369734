"""K-means clustering of soil profiles.

Spark ML's k-means is seeded per partition, so its clusters depend on how the input is partitioned,
and a single initialization can converge to a poor local optimum. This module instead runs greedy
k-means++ with hash-based sampling over all profiles, followed by Lloyd's algorithm.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.learning.soil import SOIL_FEATURES, SoilProfiles

_CANDIDATES_PER_CENTROID = 8


def cluster_soil_profiles(
    profiles: SoilProfiles, num_clusters: int = 6, min_stable_ratio: float = 0.997
) -> DataFrame:
    """Return each trial's cluster, identified by its lowest trial ID, and ``distance`` to the centroid.

    Iteration stops once at least ``min_stable_ratio`` of the trials keep their cluster assignment.
    """
    if not profiles.count:
        return profiles.rows.selectExpr(
            "trial_id", "trial_id AS group_id", "0D AS distance"
        )

    centroids = _init_centroids(profiles.rows, num_clusters)
    means, cluster_ids, _ = _assign_clusters(profiles.rows, centroids, centroids)
    while True:
        next_means, next_ids, unchanged_count = _assign_clusters(
            profiles.rows, means, centroids
        )
        if unchanged_count >= min_stable_ratio * profiles.count:
            break
        centroids = means
        means = next_means
        cluster_ids = next_ids

    return profiles.rows.withColumn("group", _nearest_centroid(centroids)).select(
        "trial_id",
        F.get(F.lit(cluster_ids), "group").cast("long").alias("group_id"),
        F.sqrt(F.get(_squared_distances(means), "group")).alias("distance"),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(SOIL_FEATURES, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_clusters(
    df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, list[int | None], int]:
    """Assign trials to their nearest centroid.

    Return each cluster's mean and lowest trial ID, and the number of trials whose assignment is
    the same under ``prev_centroids``.
    """
    unchanged_count = F.count_if(_nearest_centroid(prev_centroids) == F.col("group"))
    cluster_stats = (
        df.withColumn("group", _nearest_centroid(centroids))
        .groupBy("group")
        .agg(
            F.array(*map(F.avg, SOIL_FEATURES)),
            F.min("trial_id"),
            unchanged_count.alias("stayed"),
        )
        .collect()
    )
    means = centroids.copy()
    cluster_ids = [None] * len(centroids)
    for cluster, mean, min_trial_id, _ in cluster_stats:
        means[cluster], cluster_ids[cluster] = mean, min_trial_id
    return means, cluster_ids, sum(row.stayed for row in cluster_stats)


def _init_centroids(df: DataFrame, num_clusters: int) -> np.ndarray:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007), in two passes each.

    Candidates are sampled with probability proportional to their squared distance from the nearest
    existing centroid, by taking the row with the smallest weighted exponential key. The candidate
    that minimizes the total squared distance is selected.
    """
    centroids = np.empty((0, len(SOIL_FEATURES)))
    candidate_indices = range(_CANDIDATES_PER_CENTROID)

    def sample_candidate(candidate_index: int) -> Column:
        row_hash = F.xxhash64("trial_id", F.lit(len(centroids)), F.lit(candidate_index))
        sampling_key = F.try_divide(
            -F.ln((F.pmod(row_hash, 2**52) + 0.5) / 2**52), "odds"
        )
        return F.min_by(F.array(*SOIL_FEATURES), sampling_key)

    def score_candidate(candidate_index: int) -> Column:
        centroid = F.col("candidates")[candidate_index]
        distance = sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(SOIL_FEATURES)
        )
        min_distance = F.least(distance, "odds") if len(centroids) else distance
        return F.struct(
            F.sum(min_distance).cast("float").alias("cost"),
            F.min(centroid).alias("centre"),
        )

    while len(centroids) < num_clusters:
        weight = (
            F.array_min(_squared_distances(centroids)) if len(centroids) else F.lit(1.0)
        )
        weighted_df = df.withColumn("odds", weight)
        candidates = weighted_df.agg(
            F.array(*map(sample_candidate, candidate_indices))
        ).scalar()
        best_candidate = F.array_min(F.array(*map(score_candidate, candidate_indices)))[
            "centre"
        ]
        (centroid,) = (
            weighted_df.withColumn("candidates", candidates).agg(best_candidate).first()
        )
        if centroid is None:
            break
        centroids = np.vstack([centroids, centroid])
    return centroids
