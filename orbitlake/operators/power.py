"""Validate solar, load and battery readings against the power system's design profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from orbitlake import mission
from orbitlake.functions.numbers import exceeds_tolerance, clamp, noise_threshold
from orbitlake.functions.times import SECONDS_PER_HOUR
from orbitlake.operators.messages import merge_messages, with_fleet_settings
from orbitlake.schemas import MESSAGE_KEY, READING_GROUPS
from orbitlake.series import PER_SATELLITE, Measure, follow, hold, runs
from orbitlake.series.recurrences import BoundedSum

_MAX_BROADCAST_PROFILES = 10_000


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each row to its state's design profile as `profile`, dropping unmatched rows.

    A small profile table is broadcast, as shuffling on so few states would skew the partitions.
    """
    profiles_by_state = profiles.select("state", struct("*").alias("profile"))
    can_broadcast = (
        profiles.limit(_MAX_BROADCAST_PROFILES + 1).count() <= _MAX_BROADCAST_PROFILES
    )
    return df.join(
        broadcast(profiles_by_state) if can_broadcast else profiles_by_state, "state"
    )


def off_profile(name: str, observed: Column) -> Column:
    """Return whether a `solar_w` or `consumption_w` reading is outside its `profile` tolerance."""
    spread = col("profile.solar_spread_w") if name == "solar_w" else 0.0
    return F.abs(observed - col("profile")[name]) > spread + mission.POWER_NOISE_W


def watt_hours(summed_watts: Column) -> Column:
    """Convert summed power readings, each covering one `tick_interval_s`, to watt-hours."""
    return coalesce(summed_watts, lit(0.0)) * col("tick_interval_s") / SECONDS_PER_HOUR


def power_audit(
    telemetry: DataFrame, fleet: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Report profile deviations, net energy and actual vs. expected voltage per state episode."""
    readings = READING_GROUPS["power"]
    solar = col("solar_w")
    load = col("consumption_w")
    messages = merge_messages(telemetry, "state", *readings).dropna(subset=readings)
    flagged = with_profile(messages, profiles).select(
        *MESSAGE_KEY,
        "state",
        "battery_v",
        (solar - load).alias("net_w"),
        (off_profile("solar_w", solar) | off_profile("consumption_w", load)).alias(
            "off"
        ),
    )
    episodes = runs(
        flagged,
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        same=("state",),
        watch=("battery_v",),
        measures={
            "messages": Measure.count(),
            "off_profile": Measure.count(col("off")),
            "net": Measure.total("net_w"),
        },
    )
    first_v = col("first.battery_v")
    last_v = col("last.battery_v")
    unclamped_v = first_v + _volts_per_tick() * (col("messages") - 1)
    expected_v = clamp(unclamped_v, mission.BATTERY_MIN_V, mission.BATTERY_MAX_V)
    return with_fleet_settings(
        with_profile(episodes, profiles), fleet, "tick_interval_s"
    ).select(
        "satellite_id",
        "start_time",
        "state",
        "messages",
        "off_profile",
        watt_hours(col("net")).alias("net_wh"),
        first_v.alias("first_v"),
        last_v.alias("last_v"),
        expected_v.alias("expected_v"),
        exceeds_tolerance(last_v - expected_v, mission.VOLTAGE_NOISE_V).alias(
            "voltage_off"
        ),
    )


def battery_model_drift(
    telemetry: DataFrame, fleet: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compare each voltage with a healthy-battery model run through the same states.

    The model is initialised from the first reading of each contact period and never corrected, so
    a loss too slow to detect between ticks accumulates until it is flagged as `drifted`.
    """
    messages = merge_messages(telemetry, "state", "battery_v").dropna(
        subset="battery_v"
    )
    steps = with_fleet_settings(
        with_profile(messages, profiles), fleet, "tick_interval_s"
    )
    modelled = follow(
        steps.select(*MESSAGE_KEY, "battery_v", _volts_per_tick().alias("step_v")),
        PER_SATELLITE,
        BoundedSum(mission.BATTERY_MIN_V, mission.BATTERY_MAX_V),
        start="battery_v",
        value="step_v",
        max_gap_s=mission.MAX_GAP_S,
        name="model_v",
    )
    has_drifted = exceeds_tolerance(
        col("battery_v") - col("model_v"), mission.VOLTAGE_NOISE_V
    )
    return modelled.select(
        *MESSAGE_KEY,
        "stretch_start",
        "battery_v",
        "model_v",
        has_drifted.alias("drifted"),
    )


def battery_deadband_compress(
    telemetry: DataFrame, tolerance_v: float = mission.VOLTAGE_NOISE_V
) -> DataFrame:
    """Compress the voltage series by dropping readings within tolerance of the last retained one.

    Each output row represents `messages` readings up to `held_until`, all within the tolerance.
    """
    held = hold(
        merge_messages(telemetry, "battery_v").dropna(subset="battery_v"),
        PER_SATELLITE,
        value="battery_v",
        threshold=noise_threshold(tolerance_v),
        max_gap_s=mission.MAX_GAP_S,
        name="held_v",
    )
    compressed = runs(
        held,
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        same=("held_v",),
        measures={"messages": Measure.count()},
    )
    return compressed.select(
        "satellite_id",
        col("start_time").alias("timestamp_utc"),
        col("held_v").alias("battery_v"),
        "messages",
        col("end_time").alias("held_until"),
    )


def _volts_per_tick() -> Column:
    return col("profile.battery_v_per_s") * col("tick_interval_s")
