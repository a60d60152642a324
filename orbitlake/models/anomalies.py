"""Per-state multivariate anomaly detection on voltage and temperature readings."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, when

from orbitlake.mission import STATES, THERMAL_SENSORS
from orbitlake.operators.messages import in_state, merge_messages
from orbitlake.schemas import MESSAGE_KEY

_READINGS = ("battery_v", *THERMAL_SENSORS.values())

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467

_MIN_MESSAGES = 30
_MIN_DETERMINANT = 1e-9


def anomaly_scores(
    telemetry: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each message by its squared Mahalanobis distance from the fleet mean for its state.

    The score is null for states with too few messages, a constant reading or nearly collinear
    readings.
    """
    messages = (
        merge_messages(telemetry, "state", *_READINGS)
        .filter(in_state(*STATES))
        .dropna(subset=_READINGS)
    )
    covariances = [covar_pop(*sorted((a, b))) for a in _READINGS for b in _READINGS]
    moments = messages.groupBy("state").agg(
        count("*").alias("messages"),
        array(*map(avg, _READINGS)).alias("means"),
        array(*covariances).alias("covariances"),
        array(*(F.min(name) < F.max(name) for name in _READINGS)).alias("varies"),
    )
    score = lit(None).cast("double")
    for row in moments.collect():
        whitening = _whitening_matrix(row)
        if whitening is not None:
            distance = _squared_mahalanobis_distance(whitening, row["means"])
            score = when(in_state(row["state"]), distance).otherwise(score)
    scored = messages.select(*MESSAGE_KEY, "state", score.alias("score"))
    return scored.withColumn("anomalous", col("score") > threshold)


def _whitening_matrix(moments: Row) -> np.ndarray | None:
    """Return the whitening matrix for centred readings, or None if it cannot be estimated."""
    if moments["messages"] < _MIN_MESSAGES or not all(moments["varies"]):
        return None
    covariance = np.reshape(moments["covariances"], (len(_READINGS), -1))
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    correlation = covariance / np.outer(stddevs, stddevs)
    if np.linalg.det(correlation) < _MIN_DETERMINANT:
        return None
    return np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs


def _squared_mahalanobis_distance(whitening: np.ndarray, means: list[float]) -> Column:
    centred = [col(name) - mean for name, mean in zip(_READINGS, means)]
    components = (
        sum(weight * value for weight, value in zip(weights[: i + 1], centred))
        for i, weights in enumerate(whitening.tolist())
    )
    return sum(F.pow(component, 2) for component in components)
