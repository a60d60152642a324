"""Audits and summaries of the reported orbit."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    try_add,
    try_divide,
    unix_micros,
)

from orbitlake import mission
from orbitlake.functions import orbit
from orbitlake.functions.numbers import wrap_angle
from orbitlake.functions.rows import one_row_each
from orbitlake.functions.times import MICROS_PER_SECOND, seconds_between
from orbitlake.operators.messages import (
    consecutive_pairs,
    in_state,
    merge_messages,
    message_day,
    reading,
    with_fleet_settings,
)
from orbitlake.operators.power import watt_hours
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import PER_SATELLITE, Measure, runs


def phase_per_tick() -> Column:
    """Return the phase step in radians per tick, from the fleet's `tick_interval_s` and `period_s`."""
    return math.tau * col("tick_interval_s") / col("period_s")


def orbit_residuals(
    telemetry: DataFrame, fleet: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find latitudes, longitudes and speeds that deviate from the satellite's configured orbit."""
    phase = col("phase_rad")
    inclination = col("inclination_deg")
    residuals = {
        "latitude_deg": col("latitude_deg")
        - orbit.ground_track_latitude(phase, inclination),
        "longitude_deg": wrap_angle(
            col("longitude_deg") - orbit.ground_track_longitude(phase, inclination),
            360.0,
        ),
        "velocity_km_s": col("velocity_km_s") - orbit.orbital_speed(col("altitude_km")),
    }
    messages = merge_messages(telemetry, "phase_rad", *residuals)
    checks = {
        name: {"reported": col(name), "residual": residual}
        for name, residual in residuals.items()
    }
    return (
        with_fleet_settings(messages, fleet, "inclination_deg", "altitude_km")
        .transform(one_row_each, MESSAGE_KEY, "quantity", checks)
        .filter(F.abs("residual") > tolerance)
    )


def orbit_phase_step_audit(
    telemetry: DataFrame, fleet: DataFrame, tolerance_rad: float = 2e-6
) -> DataFrame:
    """Find messages whose phase did not advance by one tick. A lost message adds an extra tick."""
    messages = merge_messages(telemetry, "phase_rad").dropna(subset="phase_rad")
    pairs = consecutive_pairs(messages, "phase_rad")
    phase_delta = col("phase_rad") - col("previous_phase_rad")
    residual = wrap_angle(phase_delta - phase_per_tick(), math.tau)
    return (
        with_fleet_settings(pairs, fleet, "tick_interval_s", "period_s")
        .filter(F.abs(residual) > tolerance_rad)
        .select(
            *MESSAGE_KEY,
            "previous_time",
            residual.alias("residual_rad"),
            try_divide(residual, phase_per_tick()).alias("extra_ticks"),
        )
    )


def orbit_zone_shares(telemetry: DataFrame) -> DataFrame:
    """Compute the fraction of messages in the eclipse and downlink arcs per satellite and day."""
    phase = col("phase_rad")
    messages = merge_messages(telemetry, "phase_rad").dropna(subset="phase_rad")
    daily = messages.groupBy("satellite_id", message_day()).agg(
        count("*").alias("messages"),
        count_if(orbit.in_eclipse(phase)).alias("eclipse_messages"),
        count_if(orbit.in_downlink(phase)).alias("downlink_messages"),
    )
    return daily.select(
        "*",
        (col("eclipse_messages") / col("messages")).alias("eclipse_share"),
        (col("downlink_messages") / col("messages")).alias("downlink_share"),
    )


def orbit_revolution_summary(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Summarise the energy budget and thermal cycle of each revolution.

    A revolution is `complete` if it runs from one phase wraparound to the next, instead of
    starting or ending at a loss of contact.
    """
    messages = merge_messages(
        telemetry,
        "phase_rad",
        "solar_w",
        "consumption_w",
        "battery_v",
        "structure_temp_c",
    )
    min_max_measures = {
        "min_battery_v": Measure.least("battery_v"),
        "max_battery_v": Measure.greatest("battery_v"),
        "min_structure_temp_c": Measure.least("structure_temp_c"),
        "max_structure_temp_c": Measure.greatest("structure_temp_c"),
    }
    revolutions = runs(
        messages.dropna(subset="phase_rad"),
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        watch=("phase_rad",),
        breaks=lambda previous, current: previous["phase_rad"] - current["phase_rad"]
        > math.pi,
        measures={
            "messages": Measure.count(),
            "solar": Measure.total("solar_w"),
            "load": Measure.total("consumption_w"),
            **min_max_measures,
        },
    )
    return with_fleet_settings(revolutions, fleet, "tick_interval_s").select(
        "satellite_id",
        "start_time",
        "end_time",
        "messages",
        "complete",
        watt_hours(col("solar")).alias("solar_wh"),
        watt_hours(col("load")).alias("load_wh"),
        *min_max_measures,
    )


def downlink_pass_report(telemetry: DataFrame) -> DataFrame:
    """Report each downlink pass's utilisation, peak CPU temperature and time since the last pass."""
    messages = merge_messages(telemetry, "state", "phase_rad", "cpu_temp_c")
    passes = runs(
        messages.filter(orbit.in_downlink(col("phase_rad"))),
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        measures={
            "messages": Measure.count(),
            "downlink_messages": Measure.count(in_state(mission.DOWNLINK_PASS)),
            "safe_mode_messages": Measure.count(in_state(mission.SAFE_MODE)),
            "peak_cpu_temp_c": Measure.greatest("cpu_temp_c"),
        },
    )
    return passes.select(
        "satellite_id",
        "start_time",
        "end_time",
        "messages",
        "downlink_messages",
        "safe_mode_messages",
        (col("downlink_messages") / col("messages")).alias("utilisation"),
        "peak_cpu_temp_c",
        seconds_between("before.timestamp_utc", "start_time").alias("wait_s"),
    )


def next_zone_entries(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Predict each satellite's next entry and exit times for the eclipse and downlink arcs.

    The orbit is propagated from the latest valid phase using the configured period.
    """
    phase = col("phase_rad")
    period = col("period_s")
    valid_telemetry = telemetry.filter(reading("phase_rad").between(0, math.tau))
    ordering_key = struct(
        "timestamp_utc", -reading("phase_rad")
    )  # Lowest phase breaks ties.
    latest = valid_telemetry.groupBy("satellite_id").agg(
        F.max("timestamp_utc").alias("last_heard"),
        max_by(reading("phase_rad"), ordering_key).alias("phase_rad"),
    )

    def predict_time(phase_offset: Column) -> Column:
        micros = floor(phase_offset / math.tau * period * MICROS_PER_SECOND)
        return timestamp_micros(try_add(unix_micros("last_heard"), micros))

    arcs = {
        "eclipse": (mission.ECLIPSE_START_RAD, mission.ECLIPSE_END_RAD),
        "downlink": (mission.DOWNLINK_START_RAD, mission.DOWNLINK_END_RAD + math.tau),
    }
    zones = {}
    for zone, (start, end) in arcs.items():
        entry_offset = pmod(start - phase, lit(math.tau))
        zones[zone] = {
            "enters_at": predict_time(entry_offset),
            "leaves_at": predict_time(entry_offset + (end - start)),
        }
    with_period = with_fleet_settings(latest, fleet, "period_s")
    return one_row_each(with_period, ["satellite_id", "last_heard"], "zone", zones)
