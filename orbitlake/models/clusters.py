"""K-means clustering of sensor readings to identify the fleet's operating modes."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from orbitlake.models.scoring import argmin, square
from orbitlake.operators.messages import merge_messages
from orbitlake.schemas import MESSAGE_KEY, SENSOR_READINGS
from orbitlake.sources.scratch import materialise

# Centroids are initialised from a finer clustering of all messages. These set its granularity
# and iterations, then the number of initialisation attempts and the iterations per attempt.
_FINE_CLUSTERS_PER_CLUSTER = 10
_FINE_PASSES = 3
_INIT_ATTEMPTS = 12
_INIT_PASSES = 20


def operating_mode_clusters(
    telemetry: DataFrame, k: int = 6, tolerance: float = 0.01, max_passes: int = 100
) -> DataFrame:
    """Assign a `cluster_id` to each message that has all six power and thermal readings.

    Readings are standardised. Each pass is one aggregation over all messages, and clustering
    converges when the fraction of messages that would be reassigned is at most `tolerance`.
    Good initial centroids keep this to two or three passes. Raises RuntimeError if clustering
    does not converge within `max_passes`.
    """
    if k < 1 or max_passes < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "clusters and passes must be positive, and the tolerance a share below 1"
        )
    messages = merge_messages(telemetry, *SENSOR_READINGS).dropna(
        subset=SENSOR_READINGS
    )
    points = _standardise_readings(materialise(messages))
    if points is None:
        return messages.select(*MESSAGE_KEY, lit(0).alias("cluster_id"))

    previous = lit(-1)
    current = _nearest_centroid(_initialise_centroids(points, k))
    for _ in range(max_passes):
        stats = (
            points.withColumn("cluster_id", current)
            .groupBy("cluster_id")
            .agg(
                *_size_and_mean(),
                count_if(col("cluster_id") != previous).alias("moved"),
            )
            .collect()
        )
        if sum(r["moved"] for r in stats) <= tolerance * sum(r["size"] for r in stats):
            return points.select(*MESSAGE_KEY, previous.alias("cluster_id"))
        previous = current
        current = _nearest_centroid({r["cluster_id"]: r["mean"] for r in stats})
    raise RuntimeError(f"the clusters did not settle within {max_passes} passes")


def _standardise_readings(messages: DataFrame) -> DataFrame | None:
    """Convert readings to z-scores (0 if constant). Return None if all readings are constant."""
    moments = messages.agg(
        *(struct(avg(n), stddev_pop(n), F.min(n) < F.max(n)) for n in SENSOR_READINGS)
    ).first()
    z_scores = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(SENSOR_READINGS, moments)
        if varies and 0 < stddev < np.inf
    }
    defaults = dict.fromkeys(SENSOR_READINGS, lit(0.0))
    return messages.withColumns(defaults | z_scores) if z_scores else None


def _size_and_mean() -> list[Column]:
    return [count("*").alias("size"), array(*map(avg, SENSOR_READINGS)).alias("mean")]


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    return argmin(
        {
            label: sum(
                square(col(name) - mean)
                for name, mean in zip(SENSOR_READINGS, centroid)
            )
            for label, centroid in centroids.items()
        }
    )


def _initialise_centroids(points: DataFrame, k: int) -> dict[int, list[float]]:
    """Return the lowest-cost centroids from several k-means runs on size-weighted fine clusters."""
    vectors = points.withColumn("features", array_to_vector(array(*SENSOR_READINGS)))
    k_means = KMeans(k=k * _FINE_CLUSTERS_PER_CLUSTER, maxIter=_FINE_PASSES, seed=0)
    fine_model = k_means.fit(vectors)
    stats = (
        fine_model.transform(vectors)
        .groupBy("prediction")
        .agg(*_size_and_mean())
        .collect()
    )
    _, sizes, means = (np.array(column, float) for column in zip(*sorted(stats)))
    rng = np.random.default_rng(0)
    results = (_weighted_k_means(means, sizes, k, rng) for _ in range(_INIT_ATTEMPTS))
    _, centroids = min(results, key=lambda result: result[0])
    return dict(enumerate(sorted(centroids.tolist())))


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ seeding and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, seeding_weights = points[:0], weights
    while len(centroids) < k and seeding_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=seeding_weights / seeding_weights.sum())]
        )
        seeding_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_INIT_PASSES):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centroids).min(axis=1), centroids
