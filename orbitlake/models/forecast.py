"""Battery voltage forecasting based on upcoming sunlight and eclipse durations."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    percentile_approx,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from orbitlake import mission
from orbitlake.functions.numbers import clamp
from orbitlake.functions.orbit import in_eclipse
from orbitlake.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    seconds_between,
)
from orbitlake.operators.messages import merge_messages, with_fleet_settings
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import Series, asof_join
from orbitlake.sources.scratch import materialise

# An interval counts as fully sunlit or fully eclipsed if less than this fraction of it differs.
_OUTLIER_FRACTION = 0.01


@dataclass(frozen=True)
class ChargeModel:
    """Battery model with separate sunlight and eclipse rates, in volts per second."""

    sunlit_rate: float
    eclipse_rate: float

    @classmethod
    def train(cls, examples: DataFrame) -> "ChargeModel":
        """Fit both rates from messages labelled with `actual_v` at a later `actual_time`.

        Each rate is the median over fully sunlit or fully eclipsed intervals. Intervals ending
        near a voltage limit are excluded, because charging or draining stops there.
        """
        elapsed_s = seconds_between("timestamp_utc", "actual_time")
        rate = (col("actual_v") - col("battery_v")) / elapsed_s
        eclipse_frac = _eclipse_seconds(elapsed_s) / elapsed_s
        margin = 2 * mission.VOLTAGE_NOISE_V
        is_unclamped = col("actual_v").between(
            mission.BATTERY_MIN_V + margin, mission.BATTERY_MAX_V - margin
        )
        medians = [
            coalesce(percentile_approx(when(condition, rate), 0.5), lit(0.0))
            for condition in (
                eclipse_frac < _OUTLIER_FRACTION,
                eclipse_frac > 1 - _OUTLIER_FRACTION,
            )
        ]
        return cls(*examples.filter(is_unclamped).agg(*medians).first())

    def predict(self, horizon_s: int) -> Column:
        """Predict the voltage `horizon_s` ahead from `battery_v`, `phase_rad` and `period_s`."""
        eclipse_s = _eclipse_seconds(lit(horizon_s))
        loss = self.eclipse_rate * eclipse_s
        gain = self.sunlit_rate * (horizon_s - eclipse_s)
        voltage = _clamp_voltage(col("battery_v"))
        return when(
            in_eclipse(col("phase_rad")),
            _clamp_voltage(_clamp_voltage(voltage + loss) + gain),
        ).otherwise(_clamp_voltage(_clamp_voltage(voltage + gain) + loss))


def battery_forecast(
    telemetry: DataFrame, fleet: DataFrame, cutoff: datetime, horizon_s: int = 600
) -> DataFrame:
    """Train on messages before `cutoff` and forecast the voltage for the rest.

    `actual_v` is the first voltage reported at or after the forecast horizon, or null if none was
    reported within a minute.
    """
    required_cols = ("battery_v", "phase_rad")
    messages = materialise(
        merge_messages(telemetry, *required_cols).dropna(subset=required_cols)
    )

    def build_examples(time_filter: Column) -> DataFrame:
        labelled = _with_actual_voltage(messages.filter(time_filter), horizon_s)
        return with_fleet_settings(labelled, fleet, "period_s")

    is_train = col("timestamp_utc") < timestamp_literal(cutoff)
    forecast = (
        ChargeModel.train(build_examples(is_train))
        .predict(horizon_s)
        .alias("forecast_v")
    )
    return build_examples(~is_train).select(
        *MESSAGE_KEY, "battery_v", "actual_v", forecast
    )


def _with_actual_voltage(messages: DataFrame, horizon_s: int) -> DataFrame:
    target_time = timestamp_micros(
        unix_micros("timestamp_utc") + horizon_s * MICROS_PER_SECOND
    )
    actuals = messages.select(
        "satellite_id", col("timestamp_utc").alias("due"), "battery_v"
    )
    matched = asof_join(
        messages.withColumn("due", target_time),
        actuals,
        Series(time="due"),
        mission.MAX_GAP_S,
        forward=True,
    )
    return matched.select(
        *messages.columns,
        col("match.due").alias("actual_time"),
        col("match.battery_v").alias("actual_v"),
    )


def _eclipse_seconds(horizon_s: Column) -> Column:
    """Return the seconds spent in eclipse over the next `horizon_s` seconds."""
    eclipse_arc = mission.ECLIPSE_END_RAD - mission.ECLIPSE_START_RAD
    speed = math.tau / col("period_s")

    def cumulative_eclipse(phase: Column) -> Column:
        arc_offset = pmod(phase, lit(math.tau)) - mission.ECLIPSE_START_RAD
        return floor(phase / math.tau) * eclipse_arc + clamp(
            arc_offset, 0.0, eclipse_arc
        )

    phase = col("phase_rad")
    return (
        cumulative_eclipse(phase + speed * horizon_s) - cumulative_eclipse(phase)
    ) / speed


def _clamp_voltage(voltage: Column) -> Column:
    return clamp(voltage, mission.BATTERY_MIN_V, mission.BATTERY_MAX_V)
