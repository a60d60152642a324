"""Validate temperature readings against the thermal model, operating limits and sensor history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from orbitlake import mission
from orbitlake.functions.numbers import noise_threshold
from orbitlake.functions.rows import one_row_each
from orbitlake.mission import THERMAL_SENSORS
from orbitlake.operators.messages import (
    consecutive_pairs,
    in_state,
    merge_messages,
    with_fleet_settings,
)
from orbitlake.operators.power import with_profile
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import PER_SATELLITE, Measure, Series, follow, runs
from orbitlake.series.recurrences import ExponentialAverage

_PER_SENSOR = Series(("satellite_id", "sensor"))


def thermal_steps(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each message with its current and previous temperatures and its tick interval."""
    readings = THERMAL_SENSORS.values()
    pairs = consecutive_pairs(merge_messages(telemetry, "state", *readings), *readings)
    return with_fleet_settings(pairs, fleet, "tick_interval_s")


def thermal_residuals(
    telemetry: DataFrame, fleet: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return temperatures that differ from their prediction by at least the noise threshold.

    The prediction advances the previous reading by one tick towards the state's target.
    """
    checks = {}
    for sensor, name in THERMAL_SENSORS.items():
        previous = col(f"previous_{name}")
        target = col(f"profile.{sensor}_target_c")
        rate = col(f"profile.{sensor}_rate")
        predicted = previous + (target - previous) * rate * col("tick_interval_s")
        checks[sensor] = {
            "previous_c": previous,
            "reading_c": col(name),
            "residual_c": col(name) - predicted,
            "threshold": lit(noise_threshold(mission.THERMAL_NOISE_C[sensor])),
        }
    return (
        with_profile(thermal_steps(telemetry, fleet), profiles)
        .transform(one_row_each, MESSAGE_KEY, "sensor", checks)
        .filter(F.abs("residual_c") >= col("threshold"))
        .drop("threshold")
    )


def thermal_limit_excursions(telemetry: DataFrame) -> DataFrame:
    """Find periods when a satellite in the nominal state was outside a sensor's limits."""
    checks = {}
    for sensor, (low, high) in mission.THERMAL_LIMITS_C.items():
        value = col(THERMAL_SENSORS[sensor])
        side = when(value < low, "low").when(value > high, "high")
        checks[sensor] = {
            "value_c": value,
            "side": when(in_state(mission.NOMINAL), side),
        }
    messages = merge_messages(
        telemetry, "state", *(THERMAL_SENSORS[sensor] for sensor in checks)
    )
    excursions = runs(
        one_row_each(messages, MESSAGE_KEY, "sensor", checks),
        _PER_SENSOR,
        max_gap_s=mission.MAX_GAP_S,
        same=("side",),
        measures={
            "messages": Measure.count(),
            "coldest": Measure.least("value_c"),
            "hottest": Measure.greatest("value_c"),
        },
        keep=isnotnull("side"),
    )
    extreme = when(col("side") == "low", col("coldest")).otherwise(col("hottest"))
    return excursions.select(
        *_PER_SENSOR.keys,
        "start_time",
        "end_time",
        "side",
        "messages",
        extreme.alias("extreme_c"),
    )


def stuck_sensor_runs(telemetry: DataFrame, min_messages: int = 20) -> DataFrame:
    """Find runs of identical temperatures too long for a healthy sensor with normal noise."""
    values = {
        sensor: {"value_c": col(name)} for sensor, name in THERMAL_SENSORS.items()
    }
    messages = merge_messages(telemetry, *THERMAL_SENSORS.values())
    stuck_runs = runs(
        one_row_each(messages, MESSAGE_KEY, "sensor", values).dropna(subset="value_c"),
        _PER_SENSOR,
        max_gap_s=mission.MAX_GAP_S,
        same=("value_c",),
        measures={"messages": Measure.count()},
        min_rows=min_messages,
    )
    return stuck_runs.select(
        *_PER_SENSOR.keys, "start_time", "end_time", "messages", "value_c"
    )


def thermal_smoothing(telemetry: DataFrame, time_constant_s: float = 60.0) -> DataFrame:
    """Smooth CPU temperatures with a time-weighted exponential moving average, reset after gaps."""
    smoothed = follow(
        merge_messages(telemetry, "cpu_temp_c").dropna(subset="cpu_temp_c"),
        PER_SATELLITE,
        ExponentialAverage(time_constant_s),
        start="cpu_temp_c",
        value="cpu_temp_c",
        max_gap_s=mission.MAX_GAP_S,
        name="smoothed_c",
    )
    return smoothed.drop("stretch_start")
