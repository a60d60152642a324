"""Deadband filter: hold a value until a reading differs from it by at least a threshold.

Each update depends on the full history, but a segment of a slice has few candidates for its first
update: it must be a new high or low, before the readings span twice the threshold. Each segment is
therefore scanned from every candidate, the results are chained per key, and the segment is scanned
again from its actual start value. Scans skip from one update to the next, and all scans in a batch
are vectorised together.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    isnull,
    row_number,
    sort_array,
    struct,
)

from orbitlake.series.neighbours import with_previous
from orbitlake.series.slices import SLICE, Series

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READINGS_PER_PIECE = 4096
_LOOK_AHEAD = 32


def hold(
    rows: DataFrame,
    series: Series,
    *,
    value: str,
    threshold: float,
    max_gap_s: int,
    name: str,
) -> DataFrame:
    """Apply a deadband filter and return the keys, time, `value` and the held value as `name`.

    A gap longer than `max_gap_s` forces an update. Values must be finite, and times must be unique
    within a key.
    """

    @arrow_udf("array<struct<value: double, forced: boolean, final: double>>")
    def find_candidates(segments: pa.Array) -> pa.Array:
        return _Segments(segments, threshold).entries()

    @arrow_udf("array<double>")
    def compute_start_values(histories: pa.Array) -> pa.Array:
        start_values = (
            _compute_segment_start_values(history.as_py(), threshold)
            for history in histories
        )
        return pa.array(start_values, pa.list_(pa.float64()))

    @arrow_udf("array<double>")
    def compute_held_values(segments: pa.Array, start_values: pa.Array) -> pa.Array:
        return _Segments(segments, threshold).held(start_values.to_numpy())

    keys = series.keys
    segment_key = [*series.keys, SLICE, "_piece"]
    lagged_df = with_previous(
        rows.select(*keys, series.time, value), series, (), max_gap_s
    )
    reading = struct(
        col(series.time).alias("time"),
        col(value).alias("value"),
        isnull("previous_time").alias("forced"),
    )
    segments_df = (
        series.spread(series.with_slice(lagged_df))
        .withColumn(
            "_piece", floor(row_number().over(series.in_slice) / _READINGS_PER_PIECE)
        )
        .groupBy(*segment_key)
        .agg(sort_array(collect_list(reading)).alias("readings"))
    )
    summary = struct(SLICE, "_piece", find_candidates("readings").alias("entries"))
    start_values_df = (
        segments_df.select(*keys, summary.alias("summary"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("summary")).alias("all"))
        .withColumn("opening", compute_start_values("all.entries"))
        .select(*keys, inline(arrays_zip(f"all.{SLICE}", "all._piece", "opening")))
    )
    return (
        segments_df.join(start_values_df, segment_key)
        .withColumn("held", compute_held_values("readings", "opening"))
        .select(*keys, inline(arrays_zip("readings.time", "readings.value", "held")))
        .toDF(*keys, series.time, value, name)
    )


def _compute_segment_start_values(
    segments: list[list[dict]], threshold: float
) -> list[float]:
    """Return the held value at the start of each of a key's segments."""
    held = [0.0]
    for candidates in segments:
        updates = (
            c
            for c in candidates
            if c["forced"] or abs(c["value"] - held[-1]) >= threshold
        )
        held.append(next((update["final"] for update in updates), held[-1]))
    return held[:-1]


class _Segments:
    """A batch of non-empty segments of readings, flattened into contiguous arrays."""

    def __init__(self, segments: pa.Array, threshold: float):
        readings = segments.flatten()
        self._threshold = threshold
        self._values = readings.field("value").to_numpy()
        self._forced = readings.field("forced").to_numpy(zero_copy_only=False)
        self._offsets = np.append(0, np.cumsum(segments.value_lengths().to_numpy()))
        self._piece = np.repeat(np.arange(len(segments)), np.diff(self._offsets))

    def entries(self) -> pa.Array:
        """Return each segment's candidate first updates and the final held value for each."""
        readings = pd.DataFrame({"value": self._values, "forced": self._forced})
        grouped = readings.groupby(self._piece)
        high = grouped["value"].cummax().to_numpy()
        low = grouped["value"].cummin().to_numpy()
        update_guaranteed = grouped["forced"].cummax().to_numpy() | (
            high - low > 2.001 * self._threshold
        )
        is_candidate = (
            (high != np.roll(high, 1)) | (low != np.roll(low, 1)) | self._forced
        )
        is_candidate &= ~np.roll(update_guaranteed, 1)
        is_candidate[self._offsets[:-1]] = True
        idx = np.flatnonzero(is_candidate)
        final_values, _ = self._walk(
            idx + 1, self._offsets[self._piece[idx] + 1], self._values[idx]
        )
        columns = [self._values[idx], self._forced[idx], final_values]
        candidates = pa.StructArray.from_arrays(columns, ["value", "forced", "final"])
        return pa.ListArray.from_arrays(np.searchsorted(idx, self._offsets), candidates)

    def held(self, start_values: np.ndarray) -> pa.Array:
        """Return the held value at each reading, given each segment's start value."""
        _, is_update = self._walk(self._offsets[:-1], self._offsets[1:], start_values)
        last_update_idx = np.maximum.accumulate(
            np.where(is_update, np.arange(len(is_update)), -1)
        )
        has_updated = last_update_idx >= self._offsets[self._piece]
        values = np.where(
            has_updated, self._values[last_update_idx], start_values[self._piece]
        )
        return pa.ListArray.from_arrays(self._offsets, values)

    def _walk(
        self, cursors: np.ndarray, ends: np.ndarray, held: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each scan's final held value and a mask of the readings where any scan updated."""
        cursors = cursors.copy()
        held = held.copy()
        is_update = np.zeros(len(self._values), bool)
        active = np.arange(len(cursors))
        while len(active := active[cursors[active] < ends[active]]):
            lookahead = np.minimum(
                cursors[active, None] + np.arange(_LOOK_AHEAD), ends[active, None] - 1
            )
            outside_band = (
                np.abs(self._values[lookahead] - held[active, None]) >= self._threshold
            )
            updates = outside_band | self._forced[lookahead]
            found = updates.any(axis=1)
            stop_idx = lookahead[
                np.arange(len(active)), np.where(found, updates.argmax(axis=1), -1)
            ]
            held[active[found]], is_update[stop_idx[found]] = (
                self._values[stop_idx[found]],
                True,
            )
            cursors[active] = stop_idx + 1
        return held, is_update
