"""Fleet operations reports: roster reconciliation, health metrics, outages and restarts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from orbitlake import mission
from orbitlake.functions.numbers import is_true
from orbitlake.functions.times import SECONDS_PER_HOUR, floor_time, seconds_between
from orbitlake.operators.messages import (
    in_state,
    merge_messages,
    message_day,
    reading,
    with_fleet_settings,
)
from orbitlake.operators.orbits import phase_per_tick
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import PER_SATELLITE, Measure, runs

# Phases are reported to six decimal places.
_PHASE_RESOLUTION_RAD = 1e-6


def fleet_roster_check(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Classify each configured or reporting satellite: 'unlisted', 'silent', 'renamed' or 'ok'."""
    timestamp = col("timestamp_utc")
    reporting = (
        merge_messages(telemetry, name=F.min("satellite_name"))
        .groupBy("satellite_id")
        .agg(
            max_by("name", when(isnotnull("name"), timestamp)).alias("reported_name"),
            count("*").alias("messages"),
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
        )
    )
    configured = fleet.select("satellite_id", col("satellite_name").alias("fleet_name"))
    status = (
        when(isnull("fleet_name"), "unlisted")
        .when(isnull("first_seen"), "silent")
        .when(col("reported_name") != col("fleet_name"), "renamed")
        .otherwise("ok")
    )
    return configured.join(reporting, "satellite_id", "full").select(
        "satellite_id",
        "fleet_name",
        "reported_name",
        coalesce("messages", lit(0)).alias("messages"),
        "first_seen",
        "last_seen",
        status.alias("status"),
    )


def fleet_daily_health(telemetry: DataFrame) -> DataFrame:
    """Aggregate state counts, battery voltage and CPU temperature per satellite and day."""
    messages = merge_messages(telemetry, "state", "battery_v", "cpu_temp_c")
    measured_at = when(isnotnull("battery_v"), col("timestamp_utc"))
    return messages.groupBy("satellite_id", message_day()).agg(
        count("*").alias("messages"),
        count_if(in_state(mission.NOMINAL)).alias("nominal"),
        count_if(in_state(mission.ECLIPSE)).alias("eclipse"),
        count_if(in_state(mission.SAFE_MODE)).alias("safe_mode"),
        count_if(in_state(mission.DOWNLINK_PASS)).alias("downlink"),
        count_if(~is_true(in_state(*mission.STATES))).alias("other"),
        F.min("battery_v").alias("min_battery_v"),
        avg("battery_v").alias("mean_battery_v"),
        max_by("battery_v", measured_at).alias("last_battery_v"),
        F.min("cpu_temp_c").alias("min_cpu_temp_c"),
        F.max("cpu_temp_c").alias("max_cpu_temp_c"),
    )


def hourly_rollup(telemetry: DataFrame) -> DataFrame:
    """Aggregate message count, voltage and peak CPU temperature per satellite and UTC hour."""
    hour = floor_time("timestamp_utc", SECONDS_PER_HOUR).alias("hour_start")
    return (
        merge_messages(telemetry, "battery_v", "cpu_temp_c")
        .groupBy("satellite_id", hour)
        .agg(
            count("*").alias("messages"),
            F.min("battery_v").alias("min_battery_v"),
            F.max("battery_v").alias("max_battery_v"),
            avg("battery_v").alias("mean_battery_v"),
            F.max("cpu_temp_c").alias("max_cpu_temp_c"),
        )
    )


def telemetry_outages(
    telemetry: DataFrame, max_gap_s: int = mission.MAX_GAP_S
) -> DataFrame:
    """Find message gaps longer than `max_gap_s`, with the state and voltage before and after."""
    status_cols = ("state", "battery_v")
    messages = merge_messages(telemetry, *status_cols)
    sessions = runs(messages, PER_SATELLITE, max_gap_s=max_gap_s, watch=status_cols)
    next_message_time = col("after.timestamp_utc")
    return sessions.filter(next_message_time.isNotNull()).select(
        "satellite_id",
        col("end_time").alias("last_heard"),
        next_message_time.alias("next_heard"),
        seconds_between("end_time", next_message_time).alias("gap_s"),
        col("last.state").alias("state_before"),
        col("after.state").alias("state_after"),
        col("last.battery_v").alias("battery_before_v"),
        col("after.battery_v").alias("battery_after_v"),
    )


def producer_restarts(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Detect satellite software restarts and summarise the run that follows each one.

    A housekeeping sequence count of 0 may just be counter wraparound. It indicates a restart only
    if the phase has also reset to one tick past zero.
    """
    headers = arrays_zip("payload_packets.apid", "payload_packets.sequence_count")
    has_zero_count = exists(
        headers,
        lambda p: (p["apid"] == mission.HOUSEKEEPING_APID) & (p["sequence_count"] == 0),
    )
    candidates = with_fleet_settings(
        telemetry.filter(has_zero_count), fleet, "tick_interval_s", "period_s"
    )
    is_first_tick = (
        F.abs(reading("phase_rad") - phase_per_tick() % math.tau)
        <= _PHASE_RESOLUTION_RAD
    )
    restarts = candidates.filter(is_first_tick).select(
        *MESSAGE_KEY, lit(True).alias("marked")
    )
    restart_flags = restarts.union(telemetry.select(*MESSAGE_KEY, lit(False)))
    messages = merge_messages(restart_flags, restart=bool_or("marked"))
    producer_runs = runs(
        messages,
        PER_SATELLITE,
        watch=("restart",),
        breaks=lambda _, current: current["restart"],
        measures={"run_messages": Measure.count()},
    )
    return producer_runs.filter("first.restart").select(
        "satellite_id",
        col("start_time").alias("restart_time"),
        col("before.timestamp_utc").alias("last_heard"),
        "run_messages",
        col("end_time").alias("run_end"),
    )
