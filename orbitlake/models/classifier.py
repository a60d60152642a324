"""Satellite state classification from power and thermal readings."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, percentile_approx

from orbitlake.functions.times import timestamp_literal
from orbitlake.mission import STATES
from orbitlake.models.scoring import argmin, square
from orbitlake.operators.messages import in_state, merge_messages
from orbitlake.schemas import MESSAGE_KEY, SENSOR_READINGS
from orbitlake.sources.scratch import cached

# These readings respond immediately to a state change, while voltage and temperatures lag.
_FAST_RESPONSE_READINGS = ("solar_w", "consumption_w")

# Minimum scale, so that a near-constant reading does not dominate the distance.
_MIN_SPREAD = 1.0


@dataclass(frozen=True)
class StateClassifier:
    """Nearest-centroid classifier using per-state medians and per-feature scaling."""

    medians: Mapping[str, Mapping[str, float]]
    scales: Mapping[str, float]

    @classmethod
    def train(cls, labelled: DataFrame) -> "StateClassifier":
        """Train on messages with a known `state` and all six readings.

        Medians and quartiles are robust to outliers and label noise. The lagging readings are
        included only if they improve training accuracy.
        """
        quartiles = [
            percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in SENSOR_READINGS
        ]
        with cached(labelled):
            stats = labelled.groupBy("state").agg(*quartiles).collect()
            if not stats:
                return cls({}, {})
            medians = {
                row["state"]: {n: row[n][1] for n in SENSOR_READINGS} for row in stats
            }
            iqrs = {
                name: max(
                    fmean(row[name][2] - row[name][0] for row in stats), _MIN_SPREAD
                )
                for name in SENSOR_READINGS
            }
            models = [
                cls(medians, dict.fromkeys(_FAST_RESPONSE_READINGS, 1.0)),
                cls(medians, iqrs),
            ]
            count_exprs = [
                count_if(model.predict() == col("state")) for model in models
            ]
            correct_counts = labelled.agg(*count_exprs).first()
        return models[correct_counts.index(max(correct_counts))]

    def predict(self) -> Column:
        """Return the predicted state, or null if the model had no training data."""
        if not self.medians:
            return lit(None).cast("string")
        return argmin(
            {
                state: self._distance(centroid)
                for state, centroid in self.medians.items()
            }
        )

    def _distance(self, centroid: Mapping[str, float]) -> Column:
        return sum(
            square((col(n) - centroid[n]) / scale) for n, scale in self.scales.items()
        )


def state_classifier(telemetry: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on messages before `cutoff` and return a `predicted_state` for the rest."""

    def get_messages(time_filter: Column) -> DataFrame:
        merged = merge_messages(
            telemetry.filter(time_filter), "state", *SENSOR_READINGS
        )
        return merged.dropna(subset=SENSOR_READINGS)

    is_train = col("timestamp_utc") < timestamp_literal(cutoff)
    model = StateClassifier.train(get_messages(is_train).filter(in_state(*STATES)))
    return get_messages(~is_train).select(
        *MESSAGE_KEY, "state", model.predict().alias("predicted_state")
    )
