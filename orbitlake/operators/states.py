"""Analyse satellite operating states: transitions, episodes and safe-mode reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from orbitlake import mission
from orbitlake.functions import orbit
from orbitlake.functions.times import MICROS_PER_SECOND, micros_between
from orbitlake.mission import DOWNLINK_PASS, ECLIPSE, NOMINAL, SAFE_MODE
from orbitlake.operators.messages import (
    consecutive_pairs,
    in_state,
    merge_messages,
    with_fleet_settings,
)
from orbitlake.series import PER_SATELLITE, Measure, runs

# Phases are reported to six decimal places, so the zone is ambiguous this close to a boundary.
_ZONE_TOLERANCE_RAD = 1e-6


def state_pairs(telemetry: DataFrame, *readings: str) -> DataFrame:
    """Pair consecutive messages in known states, adding `previous_state` and `previous_time`."""
    messages = merge_messages(telemetry, "state", *readings).filter(
        in_state(*mission.STATES)
    )
    return consecutive_pairs(messages, "state")


def state_transition_audit(telemetry: DataFrame) -> DataFrame:
    """Report the count, validity and orbit zone mismatches of each satellite's transitions."""
    phase = col("phase_rad")
    matches_zone = (
        when(_previous_state_in(SAFE_MODE), in_state(SAFE_MODE, NOMINAL))
        .when(orbit.in_eclipse(phase), in_state(ECLIPSE))
        .when(_previous_state_in(ECLIPSE), in_state(NOMINAL))
        .when(orbit.in_downlink(phase), in_state(DOWNLINK_PASS, SAFE_MODE))
        .otherwise(in_state(NOMINAL, SAFE_MODE))
    )
    is_mismatch = (
        orbit.distance_to_zone_edge(phase) > _ZONE_TOLERANCE_RAD
    ) & ~matches_zone
    # The only valid transition out of eclipse or safe mode is to the nominal state.
    is_valid = (
        ~_previous_state_in(ECLIPSE, SAFE_MODE)
        | in_state(NOMINAL)
        | (col("state") == col("previous_state"))
    )
    transition_keys = ("satellite_id", "previous_state", "state")
    return (
        state_pairs(telemetry, "phase_rad")
        .groupBy(*transition_keys)
        .agg(count("*").alias("pairs"), count_if(is_mismatch).alias("misfits"))
        .select(*transition_keys, "pairs", is_valid.alias("legal"), "misfits")
    )


def state_episodes(telemetry: DataFrame) -> DataFrame:
    """Return one row per continuous period in a state, e.g. an eclipse, pass or safe-mode outage.

    An episode is `complete` if both its start and end were observed, and an `overrun` if safe mode
    lasted longer than designed.
    """
    episodes = runs(
        merge_messages(telemetry.dropna(subset="state"), "state"),
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        same=("state",),
        measures={"messages": Measure.count()},
    )
    is_overrun = in_state(SAFE_MODE) & (col("messages") > mission.SAFE_MODE_MESSAGES)
    return episodes.select(
        "satellite_id",
        "start_time",
        "end_time",
        "state",
        "messages",
        "complete",
        is_overrun.alias("overrun"),
    )


def safe_mode_reliability(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Report actual vs. expected safe-mode entries, availability and MTBF per satellite.

    A tick is `exposed` if an anomaly could occur in it: from an operational state, outside eclipse.
    """
    is_exposed = _previous_state_in(NOMINAL, DOWNLINK_PASS) & ~in_state(ECLIPSE)
    duration_us = micros_between("previous_time", "timestamp_utc")

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, duration_us).otherwise(0)) / MICROS_PER_SECOND

    totals = (
        state_pairs(telemetry)
        .groupBy("satellite_id")
        .agg(
            count_if(is_exposed).alias("exposed"),
            count_if(is_exposed & in_state(SAFE_MODE)).alias("entries"),
            sum_seconds_if(_previous_state_in(SAFE_MODE)).alias("safe_s"),
            sum_seconds_if(~_previous_state_in(SAFE_MODE)).alias("working_s"),
        )
    )
    uptime_s = col("working_s")
    return with_fleet_settings(totals, fleet, "anomaly_probability").select(
        "satellite_id",
        "exposed",
        "entries",
        (col("exposed") * col("anomaly_probability")).alias("expected_entries"),
        "safe_s",
        uptime_s,
        (uptime_s / (uptime_s + col("safe_s"))).alias("availability"),
        try_divide(uptime_s, "entries").alias("mtbf_s"),
    )


def _previous_state_in(*states: str) -> Column:
    return col("previous_state").isin(*states)
