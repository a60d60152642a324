"""Sliced time series operations match a per-key Python reference at any slice width."""

import math
import random
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import DoubleType, StringType, TimestampType

from orbitlake import series
from orbitlake.schemas import record
from orbitlake.series import Measure, Series, deadband
from orbitlake.series.recurrences import BoundedSum, ExponentialAverage
from tests.building import at, table
from tests.comparing import assert_same_rows, collect_sorted_rows

SCHEMA = record(
    key=StringType(), time=TimestampType(), label=StringType(), value=DoubleType()
)
# Maps each recurrence to a reference step function of (state, elapsed seconds, value).
RECURRENCES = {
    ExponentialAverage(60.0): lambda state, gap, value: value
    + (state - value) * math.exp(-gap / 60),
    BoundedSum(-2.0, 2.0): lambda state, gap, value: min(max(state + value, -2.0), 2.0),
}


def generate_rows(seed, count=400):
    """Generate rows sorted by key and time, with gaps both below and above 60 seconds."""
    rng, rows = random.Random(seed), []
    for key, size in (("hot", count), ("lone", 1), ("small", count // 10)):
        elapsed_s, label = 0, None
        for _ in range(size):
            elapsed_s += rng.choice([0.5, 1, 10, 20, 60] * 6 + [60.000001, 4000])
            label = rng.choice([label] * 6 + ["x", "y", None])
            value = rng.randint(-8, 8) / 4
            rows.append(
                {"key": key, "time": at(elapsed_s), "label": label, "value": value}
            )
    return rows


ROWS = generate_rows(5)
ROWS_BY_KEY = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row["key"])]


def seconds(earlier, later):
    return (later["time"] - earlier["time"]).total_seconds()


@pytest.fixture(params=[7, 200, 10**7], ids=["thin", "medium", "whole"])
def sliced(request):
    return Series(("key",), "time", slice_width=request.param)


@pytest.fixture
def rows(spark):
    return table(spark, random.Random(6).sample(ROWS, len(ROWS)), SCHEMA)


def test_with_previous(rows, sliced):
    expected = []
    for key_rows in ROWS_BY_KEY:
        for prev_row, row in zip([None, *key_rows], key_rows):
            within_gap = prev_row and seconds(prev_row, row) <= 60
            prev_values = (
                (prev_row["time"], prev_row["label"]) if within_gap else (None, None)
            )
            expected.append((*row.values(), *prev_values))
    assert_same_rows(
        collect_sorted_rows(series.with_previous(rows, sliced, ["label"], 60)), expected
    )


def test_running_aggregates(rows, sliced):
    value = col("value")
    result_df = series.sum_before(rows, sliced, value, "total")
    result_df = series.min_after(
        series.max_before(result_df, sliced, value, "high"), sliced, value, "low"
    )
    expected = []
    for key_rows in ROWS_BY_KEY:
        values = [row["value"] for row in key_rows]
        for index, row in enumerate(key_rows):
            preceding = values[:index]
            following = values[index + 1 :]
            extremes = max(preceding, default=None), min(following, default=None)
            expected.append((*row.values(), float(sum(preceding)), *extremes))
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("min_rows", [1, 3])
def test_runs(rows, sliced, min_rows):
    result_df = series.runs(
        rows,
        sliced,
        max_gap_s=60,
        same=["label"],
        watch=["value"],
        breaks=lambda previous, current: previous["value"] - current["value"] > 3,
        measures={"size": Measure.count(), "peak": Measure.greatest("value")},
        keep=col("peak") > -1,
        min_rows=min_rows,
    ).select(
        *(
            "key",
            "label",
            "start_time",
            "end_time",
            "size",
            "peak",
            "complete",
            "last.value",
        ),
        col("before.time").alias("before"),
        col("after.value").alias("after"),
    )

    def is_same_run(a, b):
        return (
            seconds(a, b) <= 60
            and a["label"] == b["label"]
            and a["value"] - b["value"] <= 3
        )

    expected = []
    for key_rows in ROWS_BY_KEY:
        boundaries = [
            n
            for n in range(1, len(key_rows))
            if not is_same_run(key_rows[n - 1], key_rows[n])
        ]
        padded = [None, *key_rows, None]
        for start, end in zip([0, *boundaries], [*boundaries, len(key_rows)]):
            before, first, last, after = (
                padded[start],
                key_rows[start],
                padded[end],
                padded[end + 1],
            )
            peak = max(row["value"] for row in key_rows[start:end])
            is_complete = all(
                a and b and seconds(a, b) <= 60
                for a, b in ((before, first), (last, after))
            )
            run = (
                first["key"],
                first["label"],
                first["time"],
                last["time"],
                end - start,
                peak,
            )
            boundary_values = (
                last["value"],
                before and before["time"],
                after and after["value"],
            )
            if peak > -1 and end - start >= min_rows:
                expected.append((*run, is_complete, *boundary_values))
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, rows, sliced, forward):
    right_rows = list(
        {(r["key"], r["time"]): r for r in generate_rows(8)[::9] + ROWS[::20]}.values()
    )
    result_df = series.asof_join(
        rows, table(spark, right_rows, SCHEMA), sliced, 500, forward=forward
    )
    expected = []
    for row in ROWS:
        candidates = {
            seconds(row, right_row)
            * (1 if forward else -1): (right_row["time"], right_row["value"])
            for right_row in right_rows
            if right_row["key"] == row["key"]
        }
        nearest = min(
            (distance for distance in candidates if 0 <= distance <= 500), default=None
        )
        expected.append(
            (row["key"], row["time"], *candidates.get(nearest, (None, None)))
        )
    matches_df = result_df.select(
        "key", "time", col("match.time").alias("at"), "match.value"
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def compute_expected_states(step):
    """Yield each row with its expected state and the start time of its contiguous run."""
    for key_rows in ROWS_BY_KEY:
        for prev_row, row in zip([None, *key_rows], key_rows):
            if prev_row is None or seconds(prev_row, row) > 60:
                state, run_start = row["value"], row["time"]
            else:
                state = step(state, seconds(prev_row, row), row["value"])
            yield (*row.values(), state, run_start)


@pytest.mark.parametrize("recurrence", RECURRENCES, ids=lambda r: type(r).__name__)
def test_follow_evaluates_recurrence(rows, sliced, recurrence, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    result_df = series.follow(
        rows,
        sliced,
        recurrence,
        start="value",
        value="value",
        max_gap_s=60,
        name="state",
    )
    assert_same_rows(
        collect_sorted_rows(result_df), compute_expected_states(RECURRENCES[recurrence])
    )


def test_hold_applies_deadband(rows, sliced, monkeypatch):
    monkeypatch.setattr(deadband, "_READINGS_PER_PIECE", 50)
    expected = compute_expected_states(
        lambda state, gap, value: value if abs(value - state) >= 2.5 else state
    )
    result_df = series.hold(
        rows, sliced, value="value", threshold=2.5, max_gap_s=60, name="state"
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [(*row[:2], *row[3:5]) for row in expected]
    )


READINGS_STRATEGY = st.fixed_dictionaries(
    {
        "value": st.integers(-16, 16).map(lambda n: n / 4),
        "forced": st.integers(0, 30).map(lambda n: n == 30),
    }
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(READINGS_STRATEGY, min_size=1, max_size=80), min_size=1, max_size=4
    )
)
def test_segmented_deadband_matches_sequential_scan(segment_readings):
    def step(held_value, reading):
        should_update = reading["forced"] or abs(reading["value"] - held_value) >= 2.5
        return reading["value"] if should_update else held_value

    segments = deadband._Segments(pa.array(segment_readings), 2.5)
    held_values = segments.held(
        np.array(
            deadband._compute_segment_start_values(segments.entries().to_pylist(), 2.5)
        )
    )
    assert [0.0, *held_values.flatten().to_pylist()] == list(
        accumulate(chain(*segment_readings), step, initial=0.0)
    )


def test_exact_percentiles(spark):
    rng = random.Random(9)
    groups = {
        "spread": [rng.gauss(0, 10.0 ** rng.randint(-300, 300)) for _ in range(500)],
        "tight": [1 + rng.random() * 1e-3 for _ in range(700)],
        "tied": [rng.choice([-1.0, 0.0, 0.0, 5e-324]) for _ in range(100)],
        "lone": [3.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = series.exact_percentiles(
        table(spark, rows, SCHEMA), ["key"], "value", percentiles
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_skewed_key_in_one_input_partition_is_spread_across_tasks(rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sliced = Series(("key",), "time", slice_width=60)
    lagged_df = series.with_previous(rows.repartition("key"), sliced, ["value"], 60)
    task_counts_df = lagged_df.groupBy(spark_partition_id().alias("task")).agg(
        F.count("previous_value")
    )
    assert max(size for _, size in collect_sorted_rows(task_counts_df)) < len(ROWS) / 4
