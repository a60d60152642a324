"""Recurrences with composable steps, evaluated as a parallel prefix scan.

An *effect* is a state transition encoded as a few numbers, whether for one row or for many
consecutive rows. Effects are composed within each slice, the slice totals are composed per key,
and the two results are combined. Both scans are vectorised with NumPy over whole Arrow batches.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from orbitlake.functions.times import seconds_between
from orbitlake.series.neighbours import with_previous
from orbitlake.series.slices import SLICE, Series, cumulative_frame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Numbers = TypeVar("Numbers", Column, np.ndarray)


class Recurrence(Protocol):
    """A rule for updating a numeric state row by row."""

    def start(self, state: Column) -> Sequence[Column]:
        """Return the effect that initialises the state."""

    def step(self, elapsed_s: Column, value: Column) -> Sequence[Column]:
        """Return a row's effect, given the seconds elapsed since the previous row."""

    def compose(
        self, earlier: Sequence[Numbers], later: Sequence[Numbers]
    ) -> Sequence[Numbers]:
        """Return the effect of applying `earlier` and then `later`."""

    def state(self, effect: Sequence[Column]) -> Column:
        """Return the state produced by a composed effect that begins with `start`."""


@dataclass(frozen=True)
class ExponentialAverage:
    """An exponential moving average whose weights decay by a factor of e every `time_constant_s`.

    An effect holds the previous state's weight, an additive offset, and the min and max values.
    """

    time_constant_s: float

    def start(self, state: Column) -> Sequence[Column]:
        return lit(0.0), state, state, state

    def step(self, elapsed_s: Column, value: Column) -> Sequence[Column]:
        weight = exp(-elapsed_s / self.time_constant_s)
        return weight, (1 - weight) * value, value, value

    def compose(
        self, earlier: Sequence[Numbers], later: Sequence[Numbers]
    ) -> Sequence[Numbers]:
        (weight1, offset1, low1, high1), (weight2, offset2, low2, high2) = (
            earlier,
            later,
        )
        return (
            weight1 * weight2,
            offset1 * weight2 + offset2,
            _least(low1, low2),
            -_least(-high1, -high2),
        )

    def state(self, effect: Sequence[Column]) -> Column:
        return _clamp(*effect[1:])


@dataclass(frozen=True)
class BoundedSum:
    """A running sum that is clamped between `low` and `high` after every addition.

    An effect holds the unclamped total and the lower and upper bounds of the resulting state.
    """

    low: float
    high: float

    def start(self, state: Column) -> Sequence[Column]:
        return lit(0.0), state, state

    def step(self, elapsed_s: Column, value: Column) -> Sequence[Column]:
        return value, lit(self.low), lit(self.high)

    def compose(
        self, earlier: Sequence[Numbers], later: Sequence[Numbers]
    ) -> Sequence[Numbers]:
        (total, low, high), (delta, *bounds) = earlier, later
        return (
            total + delta,
            _clamp(low + delta, *bounds),
            _clamp(high + delta, *bounds),
        )

    def state(self, effect: Sequence[Column]) -> Column:
        return effect[1]


def follow(
    df: DataFrame,
    series: Series,
    recurrence: Recurrence,
    *,
    start: str,
    value: str,
    max_gap_s: int,
    name: str,
) -> DataFrame:
    """Add a recurrence's state as `name`, and the time of its latest restart as `stretch_start`.

    The state is reset to `start` at a key's first row and after any gap longer than `max_gap_s`.
    Every other row updates it with `value`. Both columns must be finite, and times must be unique
    within a key.
    """
    elapsed_s = seconds_between("previous_time", series.time)
    slice_key = [*series.keys, SLICE]
    component_pairs = zip(
        recurrence.start(col(start)), recurrence.step(elapsed_s, col(value))
    )
    effect_columns = {
        f"_effect{i}": when(elapsed_s.isNull(), start_expr).otherwise(step_expr)
        for i, (start_expr, step_expr) in enumerate(component_pairs)
    }
    restart_time = when(elapsed_s.isNull(), col(series.time))
    steps_df = with_previous(df, series, (), max_gap_s).withColumns(
        effect_columns | {"_restart": restart_time}
    )
    steps_df = series.spread(series.with_slice(steps_df))
    local_scan_df = _prefix_scan(
        steps_df, slice_key, series.time, list(effect_columns), recurrence
    )

    last_row = F.max(struct(series.time, "_restart", *effect_columns)).alias("last")
    totals_df = (
        local_scan_df.groupBy(*slice_key).agg(last_row).select(*slice_key, "last.*")
    )
    key_window = Window.partitionBy(*series.keys).orderBy(SLICE)
    carry = lag(struct("_restart", *effect_columns)).over(key_window)
    totals_scan_df = _prefix_scan(
        totals_df, series.keys, SLICE, list(effect_columns), recurrence
    )

    local_effect = list(map(col, effect_columns))
    carry_effect = [col(f"_before.{column}") for column in effect_columns]
    state = when(isnotnull("_restart"), recurrence.state(local_effect))
    return local_scan_df.join(
        totals_scan_df.select(*slice_key, carry.alias("_before")), slice_key
    ).select(
        *df.columns,
        state.otherwise(
            recurrence.state(recurrence.compose(carry_effect, local_effect))
        ).alias(name),
        coalesce("_restart", "_before._restart").alias("stretch_start"),
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    effect_columns: list[str],
    recurrence: Recurrence,
) -> DataFrame:
    """Compose effects cumulatively per key, resetting at each `_restart` and forward-filling it."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.zeros((len(effect_columns), 1))
        for batch in batches:
            effects = np.hstack(
                [carry, [batch[name].to_numpy() for name in effect_columns]]
            )
            is_start = np.append(True, batch["_opens"].to_numpy(zero_copy_only=False))
            positions = np.arange(len(is_start))
            rows_since_start = positions - np.maximum.accumulate(positions * is_start)
            stride = 1
            while len(idx := np.flatnonzero(rows_since_start >= stride)):
                effects[:, idx] = recurrence.compose(
                    effects[:, idx - stride], effects[:, idx]
                )
                stride *= 2
            carry = effects[:, -1:]
            columns = dict(zip(batch.schema.names, batch.columns)) | dict(
                zip(effect_columns, effects[:, 1:])
            )
            yield pa.record_batch(columns)

    window = Window.partitionBy(*keys).orderBy(order_by)
    is_start = (row_number().over(window) == 1) | isnotnull("_restart")
    flagged_df = df.withColumns(
        {
            "_opens": is_start,
            "_restart": F.max("_restart").over(cumulative_frame(window)),
        }
    )
    return (
        flagged_df.sortWithinPartitions(*keys, order_by)
        .mapInArrow(scan_batches, flagged_df.schema)
        .drop("_opens")
    )


def _least(a: Numbers, b: Numbers) -> Numbers:
    return np.minimum(a, b) if isinstance(a, np.ndarray) else least(a, b)


def _clamp(value: Numbers, low: Numbers, high: Numbers) -> Numbers:
    return _least(-_least(-value, -low), high)
