"""Least-squares estimation of physical parameters from telemetry."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    covar_pop,
    degrees,
    greatest,
    isnotnull,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from orbitlake import mission
from orbitlake.functions.rows import one_row_each
from orbitlake.functions.times import SECONDS_PER_HOUR, floor_time, seconds_between
from orbitlake.models.scoring import square
from orbitlake.operators.messages import in_state, merge_messages
from orbitlake.operators.thermal import thermal_steps
from orbitlake.series import (
    PER_SATELLITE,
    Measure,
    Series,
    exact_percentiles,
    runs,
    with_previous,
)
from orbitlake.sources.scratch import materialise

_ZERO_RATE = 1e-12

# Below this voltage, allowing for noise, a battery may already be clamped at its minimum.
_MIN_UNCLAMPED_V = 22.1


def thermal_model_fit(
    telemetry: DataFrame, fleet: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit the fleet-wide target temperature and settling rate for each state and sensor.

    One tick changes a temperature x by (target - x) * rate * tick, so the change per second is
    linear in x. The regression weights each pair by its squared tick interval.
    """
    tick = col("tick_interval_s")
    samples = {
        sensor: {"x": col(f"previous_{n}"), "y": (col(n) - col(f"previous_{n}")) / tick}
        for sensor, n in mission.THERMAL_SENSORS.items()
    }
    pairs = (
        thermal_steps(telemetry, fleet)
        .filter(in_state(*mission.STATES))
        .transform(one_row_each, ["state", "tick_interval_s"], "sensor", samples)
        .filter(isnotnull("y"))
    )
    moments = _weighted_moments(pairs, ["state", "sensor"], square(tick))

    can_fit = (col("pairs") >= min_pairs) & col("x_varies")
    rate = when(can_fit, -try_divide("xy", "xx"))
    sum_squared_error = greatest(col("yy") + rate * col("xy"), lit(0.0))
    return moments.select(
        "state",
        "sensor",
        "pairs",
        rate.alias("rate"),
        when(F.abs(rate) > _ZERO_RATE, col("x0") + col("y0") / rate).alias("target_c"),
        when(can_fit, sqrt(sum_squared_error / col("pairs"))).alias("rmse_c"),
    )


def orbit_parameter_fit(telemetry: DataFrame, min_messages: int = 10) -> DataFrame:
    """Estimate each satellite's inclination and period, which telemetry does not include.

    The period comes from the median angular speed, so restarts and lost messages do not bias it.
    """
    orbit_cols = ("latitude_deg", "longitude_deg", "phase_rad")
    messages = merge_messages(telemetry, *orbit_cols).dropna(subset=orbit_cols)
    latitude = radians(orbit_cols[0])
    longitude = radians(orbit_cols[1])
    phase = col("phase_rad")
    phase_delta = pmod(phase - col("previous_phase_rad"), lit(math.tau))
    terms = materialise(
        with_previous(messages, PER_SATELLITE, ["phase_rad"], mission.MAX_GAP_S).select(
            "satellite_id",
            (cos(latitude) * sin(longitude) * sin(phase)).alias("x"),
            (sin(latitude) * sin(phase)).alias("y"),
            (phase_delta / seconds_between("previous_time", "timestamp_utc")).alias(
                "speed"
            ),
        )
    )
    x, y = F.sum("x"), F.sum("y")
    angle = degrees(atan2(y, x))
    inclinations = terms.groupBy("satellite_id").agg(
        count("*").alias("messages"),
        when((x == 0) & (y == 0), None)
        .when(angle <= -180, 180.0)
        .otherwise(angle)
        .alias("inclination_deg"),
    )
    speeds = terms.dropna(subset="speed")
    medians = exact_percentiles(speeds, ["satellite_id"], "speed", {"speed": 50})
    return (
        inclinations.filter(col("messages") >= min_messages)
        .join(medians, "satellite_id", "left")
        .select(
            *inclinations.columns, try_divide(lit(math.tau), "speed").alias("period_s")
        )
    )


def battery_drain_fit(
    telemetry: DataFrame, min_span_s: int = 300, weak_factor: float = 1.5
) -> DataFrame:
    """Estimate each battery's drain rate in eclipse.

    The regression uses one slope per satellite and a separate intercept per eclipse. A battery is
    flagged as `weak` if its drain exceeds `weak_factor` times the design rate.
    """
    messages = merge_messages(telemetry, "state", "battery_v").filter(
        in_state(mission.ECLIPSE) & (col("battery_v") > _MIN_UNCLAMPED_V)
    )
    eclipses = runs(
        messages,
        Series(slice_width=SECONDS_PER_HOUR),
        max_gap_s=mission.MAX_GAP_S,
        measures={
            "messages": Measure.count(),
            "scatter": _time_regression_sums(col("battery_v")),
        },
    ).filter(seconds_between("start_time", "end_time") >= min_span_s)
    drain_rate = -SECONDS_PER_HOUR * try_divide(
        F.sum("scatter.tv"), F.sum("scatter.tt")
    )
    return eclipses.groupBy("satellite_id").agg(
        count("*").alias("eclipses"),
        F.sum("messages").alias("messages"),
        drain_rate.alias("drain_v_per_h"),
        (drain_rate > weak_factor * mission.ECLIPSE_DRAIN_V_PER_H).alias("weak"),
    )


def _weighted_moments(samples: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """Compute weighted means (`x0`, `y0`) and centred sums (`xx`, `xy`, `yy`) per key.

    Spark's numerically stable variance and covariance do not support weights, so samples are
    pre-aggregated by weight.
    """
    partials = materialise(
        samples.groupBy(*keys, weight.alias("weight")).agg(
            count("*").alias("size"),
            avg("x").alias("x"),
            avg("y").alias("y"),
            var_pop("x").alias("xx"),
            covar_pop("x", "y").alias("xy"),
            var_pop("y").alias("yy"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
    )
    group_weight = col("size") * col("weight")
    means = partials.groupBy(*keys).agg(
        *(
            (F.sum(group_weight * col(axis)) / F.sum(group_weight)).alias(f"{axis}0")
            for axis in "xy"
        )
    )
    delta = {axis: col(axis) - col(f"{axis}0") for axis in "xy"}
    sums = [
        F.sum(group_weight * (col(a + b) + delta[a] * delta[b])).alias(a + b)
        for a, b in ("xx", "xy", "yy")
    ]
    return (
        partials.join(means, keys)
        .groupBy(*means.columns)
        .agg(
            F.sum("size").alias("pairs"),
            (F.min("low") < F.max("high")).alias("x_varies"),
            *sums,
        )
    )


def _time_regression_sums(value: Column) -> Measure:
    """Build a measure of a run's centred sums of time squared (`tt`) and time * value (`tv`).

    Requires hourly slices. Time is relative to the hour within a slice and to the run's start
    across slices, because squaring epoch seconds would lose the precision needed for the slope.
    """
    hour = floor_time("timestamp_utc", SECONDS_PER_HOUR)
    offset_s = seconds_between(hour, "timestamp_utc")
    partial = struct(
        count("*").alias("size"),
        F.min(hour).alias("hour"),
        avg(offset_s).alias("t"),
        avg(value).alias("v"),
        var_pop(offset_s).alias("tt"),
        covar_pop(offset_s, value).alias("tv"),
    )

    def merge(slice_stats: Column) -> Column:
        n = slice_stats["size"]
        t = seconds_between("start_time", slice_stats["hour"]) + slice_stats["t"]

        def centred_sum(name: str, other: Column) -> Column:
            between_slices = F.sum(n * t * other) - F.sum(n * t) * F.sum(
                n * other
            ) / F.sum(n)
            return (F.sum(n * slice_stats[name]) + between_slices).alias(name)

        return struct(centred_sum("tt", t), centred_sum("tv", slice_stats["v"]))

    return Measure(partial, merge)
