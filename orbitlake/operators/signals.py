"""Sensor time series operators: resampling, outlier detection and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from orbitlake import mission
from orbitlake.functions.numbers import finite_or_null
from orbitlake.functions.rows import alias_columns, one_row_each
from orbitlake.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from orbitlake.operators.messages import in_state, merge_messages, reading
from orbitlake.schemas import MESSAGE_KEY, SENSOR_READINGS
from orbitlake.series import PER_SATELLITE, with_previous

_MONITORED_READINGS = ("battery_v", "cpu_temp_c")
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Decimal readings can equal their threshold. Rounding from summation order must not flag them.
_TIE_TOLERANCE = 1e-11


def telemetry_resample(
    telemetry: DataFrame,
    readings: Sequence[str] = _MONITORED_READINGS,
    step_s: int = 30,
) -> DataFrame:
    """Resample to multiples of `step_s`, linearly interpolating readings and forward-filling state.

    Values are not interpolated across a loss of contact.
    """
    messages = merge_messages(telemetry, "state", *readings).dropna(subset=readings)
    paired = with_previous(
        messages, PER_SATELLITE, ("state", *readings), mission.MAX_GAP_S
    )

    # Each message generates the grid times in the interval (previous_time, timestamp_utc].
    time = col("timestamp_utc")
    grid_time = col("grid_time")
    interval_start = coalesce("previous_time", timestamp_micros(unix_micros(time) - 1))
    first_step = time_bucket(interval_start, step_s) + 1
    last_step = time_bucket(time, step_s)
    grid = (
        paired.filter(first_step <= last_step)
        .withColumn("step", explode(sequence(first_step, last_step)))
        .withColumn("grid_time", timestamp_seconds(col("step") * step_s))
    )

    weight = micros_between("previous_time", grid_time) / micros_between(
        "previous_time", time
    )
    interpolated = {"state": col("previous_state")}
    for name in readings:
        previous = col(f"previous_{name}")
        interpolated[name] = previous + (col(name) - previous) * weight
    values = {
        n: when(grid_time == time, col(n)).otherwise(v) for n, v in interpolated.items()
    }
    return grid.select("satellite_id", grid_time, *alias_columns(values))


def sensor_rolling_outliers(
    telemetry: DataFrame,
    readings: Sequence[str] = _MONITORED_READINGS,
    baseline_s: int = 300,
    min_baseline_count: int = 8,
    num_stddevs: float = 4.0,
    margin: float = 0.3,
) -> DataFrame:
    """Find outliers against each satellite's rolling mean over the last `baseline_s` seconds.

    Spark recomputes a sliding window frame for every row, which is quadratic for a high-rate
    satellite. Instead, time is split into buckets of `baseline_s`. Each baseline combines the tail
    of the previous bucket with the head of the current one, both expanding windows. Values are
    never subtracted from a sum, so a large spike cannot degrade the precision of later baselines.
    """
    bucket = time_bucket("timestamp_utc", baseline_s)
    bucketed = merge_messages(telemetry, *readings).select(
        "*",
        unix_micros("timestamp_utc").alias("micros"),
        explode(array(bucket, bucket + 1)).alias("block"),
    )
    in_current_bucket = col("block") == bucket
    bucket_window = Window.partitionBy("satellite_id", "block")
    head_window = bucket_window.orderBy("micros").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = bucket_window.orderBy(desc("micros")).rangeBetween(
        Window.unboundedPreceding, baseline_s * MICROS_PER_SECOND
    )
    moments, checks = {}, {}
    for name in readings:
        moments[f"{name}_head"] = _moments(
            when(in_current_bucket, col(name)), head_window
        )
        moments[f"{name}_tail"] = _moments(
            when(~in_current_bucket, col(name)), tail_window
        )
        count, mean, variance = _pool_moments(col(f"{name}_head"), col(f"{name}_tail"))
        checks[name] = {
            "observed": col(name),
            "baseline_count": count,
            "deviation": col(name) - mean,
            "allowed": num_stddevs * sqrt(variance) + margin,
        }
    excess = F.abs("deviation") - col("allowed")
    return (
        bucketed.select("*", *alias_columns(moments))
        .filter(in_current_bucket)
        .transform(one_row_each, MESSAGE_KEY, "reading", checks)
        .filter(
            (col("baseline_count") >= min_baseline_count) & (excess > _TIE_TOLERANCE)
        )
    )


def sensor_quantiles(telemetry: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each power and thermal reading per state.

    Uses mergeable sketches with a rank error of at most about n / `accuracy`.
    """
    quantiles = list(_PERCENTILES.values())
    aggregations, stats = {}, {}
    for name in SENSOR_READINGS:
        value = finite_or_null(reading(name))
        aggregations[f"{name}_samples"] = F.count(value)
        aggregations[name] = percentile_approx(value, quantiles, accuracy)
        stats[name] = {"samples": col(f"{name}_samples")}
        stats[name] |= {
            label: get(name, index) for index, label in enumerate(_PERCENTILES)
        }
    return (
        telemetry.filter(in_state(*mission.STATES))
        .groupBy("state")
        .agg(*alias_columns(aggregations))
        .transform(one_row_each, ["state"], "reading", stats)
        .filter(col("samples") > 0)
    )


def _moments(value: Column, window: WindowSpec) -> Column:
    return struct(
        F.count(value).over(window).alias("size"),
        coalesce(avg(value).over(window), lit(0.0)).alias("mean"),
        coalesce(var_pop(value).over(window), lit(0.0)).alias("variance"),
    )


def _pool_moments(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Return the combined size, mean and population variance of two samples."""
    size = a["size"] + b["size"]
    weight_a = try_divide(a["size"], size)
    weight_b = try_divide(b["size"], size)
    mean_diff = a["mean"] - b["mean"]
    within_variance = weight_a * a["variance"] + weight_b * b["variance"]
    mean = weight_a * a["mean"] + weight_b * b["mean"]
    return size, mean, within_variance + weight_a * weight_b * mean_diff * mean_diff
