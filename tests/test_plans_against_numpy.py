"""Check plans with no SQL equivalent against brute force, error bounds or held-out accuracy."""

import math
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest

from orbitlake import schemas
from orbitlake.mission import STATES
from orbitlake.models.anomalies import anomaly_scores
from orbitlake.models.classifier import state_classifier
from orbitlake.models.clusters import operating_mode_clusters
from orbitlake.models.forecast import battery_forecast
from orbitlake.operators.messages import merge_messages
from orbitlake.plans import audits, models, reports, tables
from orbitlake.sources.datasets import Dataset
from tests.building import at, make_message, telemetry
from tests.comparing import assert_same_rows, collect_records, collect_sorted_rows

get_message_key = itemgetter(*schemas.MESSAGE_KEY)
TRAINING_CUTOFF = models.TRAINING_CUT


@pytest.fixture(params=["recorded", "awkward"])
def data(request, spark, data_root, awkward_data):
    data_dir = data_root / "sf0.01" if request.param == "recorded" else awkward_data
    return Dataset(spark, str(data_dir))


@pytest.fixture(params=["sf0.01", "sf0.1"])
def recorded(request, spark, data_root):
    return Dataset(spark, str(data_root / request.param))


def get_complete_messages(dataset, *required_cols):
    """Return merged messages with no null required readings, sorted by satellite and time."""
    merged_df = merge_messages(dataset.telemetry, "state", *required_cols)
    return sorted(
        (
            m
            for m in collect_records(merged_df)
            if None not in map(m.get, required_cols)
        ),
        key=get_message_key,
    )


def with_time_gaps(messages):
    """Yield each message with the seconds since the previous one, or None at a session start.

    A session starts at each satellite's first message and after any gap over 60 seconds.
    """
    for previous, current in pairwise([None, *messages]):
        gap = math.inf
        if previous and previous["satellite_id"] == current["satellite_id"]:
            gap = (current["timestamp_utc"] - previous["timestamp_utc"]).total_seconds()
        yield current, gap if gap <= 60 else None


def to_feature_matrix(messages, feature_cols):
    return np.array([[message[name] for name in feature_cols] for message in messages])


def test_thermal_smoothing(spark, data):
    expected, ranges = [], {}
    for current, gap in with_time_gaps(get_complete_messages(data, "cpu_temp_c")):
        value = current["cpu_temp_c"]
        if gap is None:
            smoothed = low = high = value
        else:
            smoothed += (1 - math.exp(-gap / 60)) * (value - smoothed)
        ranges[get_message_key(current)] = low, high = min(low, value), max(high, value)
        expected.append((*get_message_key(current), value, smoothed))
    actual = collect_sorted_rows(reports.thermal_smoothing(spark, data.folder))
    assert_same_rows(actual, expected)
    assert all(ranges[row[:2]][0] <= row[3] <= ranges[row[:2]][1] for row in actual)


def test_battery_deadband_compress(spark, data):
    expected = []
    for current, gap in with_time_gaps(get_complete_messages(data, "battery_v")):
        if gap is None or round(abs(current["battery_v"] - expected[-1][2]), 6) > 0.11:
            expected.append([*get_message_key(current), current["battery_v"], 0, None])
        expected[-1][3:] = expected[-1][3] + 1, current["timestamp_utc"]
    assert_same_rows(
        collect_sorted_rows(reports.battery_deadband_compress(spark, data.folder)),
        expected,
    )


def test_battery_model_drift(spark, data):
    rates = dict(collect_sorted_rows(data.profiles, "state", "battery_v_per_s"))
    tick_intervals = dict(
        collect_sorted_rows(data.fleet, "satellite_id", "tick_interval_s")
    )
    messages = [
        m for m in get_complete_messages(data, "battery_v") if m["state"] in rates
    ]
    expected = []
    for current, gap in with_time_gaps(messages):
        measured_v = current["battery_v"]
        if gap is None:
            start = current["timestamp_utc"]
            model_v = measured_v
        else:
            delta_v = rates[current["state"]] * tick_intervals.get(
                current["satellite_id"], 1
            )
            model_v = min(32.0, max(22.0, model_v + delta_v))
        drifted = round(abs(measured_v - model_v), 6) > 0.11
        expected.append(
            (*get_message_key(current), start, measured_v, model_v, drifted)
        )
    assert_same_rows(
        collect_sorted_rows(audits.battery_model_drift(spark, data.folder)), expected
    )


def test_state_markov_forecast(spark, data):
    messages = [m for m in get_complete_messages(data) if m["state"] in STATES]
    transition_counts = {}
    for (previous, _), (current, gap) in pairwise(with_time_gaps(messages)):
        if gap is not None:
            counts = transition_counts.setdefault(
                current["satellite_id"], np.zeros((4, 4))
            )
            counts[STATES.index(previous["state"]), STATES.index(current["state"])] += 1
    expected = []
    for satellite, counts in transition_counts.items():
        transition_matrix = np.array(
            [
                r / r.sum() if r.any() else self_loop
                for r, self_loop in zip(counts, np.eye(4))
            ]
        )
        probabilities = np.eye(4)[STATES.index("NOMINAL")]
        for horizon in range(1, 1001):
            probabilities = probabilities @ transition_matrix
            if horizon in (10, 100, 1000):
                expected += [
                    (satellite, horizon, *pair)
                    for pair in zip(STATES, probabilities.tolist())
                ]
    assert_same_rows(
        collect_sorted_rows(models.state_markov_forecast(spark, data.folder)), expected
    )


def test_anomaly_scores(spark, data):
    feature_cols = ("battery_v", *schemas.READING_GROUPS["thermal"])
    messages = get_complete_messages(data, *feature_cols)
    expected = []
    for state in STATES:
        samples = [m for m in messages if m["state"] == state]
        centred = to_feature_matrix(samples, feature_cols) - to_feature_matrix(
            samples, feature_cols
        ).mean(axis=0)
        scores = (
            centred * np.linalg.solve(np.cov(centred.T, bias=True), centred.T).T
        ).sum(axis=1)
        assert scores.mean() == pytest.approx(4)
        expected += [
            (*get_message_key(m), state, s, s > 18.467)
            for m, s in zip(samples, scores.tolist())
        ]
    assert_same_rows(
        collect_sorted_rows(models.telemetry_anomaly_scores(spark, data.folder)),
        expected,
    )


def test_states_with_few_samples_or_singular_covariance_are_not_scored(spark):
    noise = np.random.default_rng(0).normal(size=(40, 4)).tolist()
    samples = {
        "NOMINAL": noise[:29],
        "ECLIPSE": [[0.1, *rest] for _, *rest in noise],
        "SAFE_MODE": [[sum(rest), *rest] for _, *rest in noise],
        "DOWNLINK_PASS": noise[:30],
    }
    feature_cols = ("battery_v", *schemas.READING_GROUPS["thermal"])
    rows = [
        make_message(second, state, satellite=state, **dict(zip(feature_cols, values)))
        for state, readings in samples.items()
        for second, values in enumerate(readings)
    ]
    scored_df = anomaly_scores(telemetry(spark, rows))
    assert scored_df.count() == len(rows)
    assert collect_sorted_rows(scored_df.dropna(), "state") == [("DOWNLINK_PASS",)] * 30


def test_sensor_quantiles_are_within_rank_error_bound(spark, data):
    records = collect_records(data.telemetry.select("state", "power.*", "thermal.*"))
    actual = collect_sorted_rows(reports.sensor_quantiles_approx(spark, data.folder))
    assert len(actual) == 24
    for state, sensor, sample_count, *estimates in actual:
        values = np.array(
            [row[sensor] for row in records if row["state"] == state], dtype=float
        )
        values = np.sort(values[np.isfinite(values)])
        assert sample_count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * sample_count).min()
                <= 0.001 * sample_count + 1
            )


def test_ground_coverage_is_within_error_bound(spark, data):
    positions_df = data.telemetry.select(
        "timestamp_utc", "orbital.latitude_deg", "orbital.longitude_deg"
    )
    valid_positions = [
        p
        for p in collect_sorted_rows(positions_df.dropna())
        if abs(p[1]) <= 90 and abs(p[2]) <= 180
    ]
    actual = collect_sorted_rows(reports.ground_coverage_approx(spark, data.folder))
    seen_cells = set()
    days = [
        (day, list(rows))
        for day, rows in groupby(
            valid_positions, key=lambda position: position[0].date()
        )
    ]
    for (day, rows), estimate in zip(days, actual, strict=True):
        cells = {
            (latitude // 0.125, longitude // 0.125) for _, latitude, longitude in rows
        }
        seen_cells |= cells
        assert estimate[:2] == (day, len(rows))
        assert estimate[2:] == pytest.approx(
            (len(cells), len(seen_cells)), rel=0.05, abs=2
        )


def test_clusters_converge_with_inertia_no_higher_than_state_grouping(spark, data):
    check_clusters(spark, data)


def test_clustering_dispersed_readings_converges_or_raises(spark, tmp_path):
    values = np.random.default_rng(0).uniform(0, 9, (12_000, 6))
    values[:300] = values[:300] * 3 + 20
    states = ["SAFE_MODE"] * 300 + [
        "NOMINAL" if v < 4.5 else "ECLIPSE" for v in values[300:, 0]
    ]
    readings = (dict(zip(schemas.SENSOR_READINGS, row)) for row in values)
    df = telemetry(
        spark,
        [make_message(n, states[n], **fields) for n, fields in enumerate(readings)],
    )
    df.write.parquet(f"{tmp_path}/satellite_telemetry.parquet")
    check_clusters(spark, Dataset(spark, str(tmp_path)))
    with pytest.raises(RuntimeError, match="did not settle"):
        operating_mode_clusters(df, tolerance=0, max_passes=2)


def check_clusters(spark, dataset):
    messages = get_complete_messages(dataset, *schemas.SENSOR_READINGS)
    actual = collect_sorted_rows(models.operating_mode_clusters(spark, dataset.folder))
    assert [row[:2] for row in actual] == list(map(get_message_key, messages))
    points = to_feature_matrix(messages, schemas.SENSOR_READINGS)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        _, groups = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[groups == group].mean(axis=0) for group in np.unique(groups)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), groups], squared_distances.min(
            axis=1
        )

    assert {row[2] for row in actual} <= set(range(6))
    assigned_distances, min_distances = compute_squared_distances(
        [row[2] for row in actual]
    )
    state_distances, _ = compute_squared_distances(
        [m["state"] if m["state"] in STATES else "" for m in messages]
    )
    assert (assigned_distances <= min_distances).mean() >= 0.97
    assert assigned_distances.sum() <= state_distances.sum()


def test_identical_readings_form_one_cluster(spark):
    clusters_df = operating_mode_clusters(
        telemetry(spark, [make_message(second) for second in range(5)])
    )
    assert collect_sorted_rows(clusters_df, "cluster_id") == [(0,)] * 5


def test_classifier_is_accurate_on_held_out_messages(spark, recorded):
    messages = get_complete_messages(recorded, *schemas.SENSOR_READINGS)
    holdout = [m for m in messages if m["timestamp_utc"] >= TRAINING_CUTOFF]
    actual = collect_sorted_rows(models.state_classifier(spark, recorded.folder))
    assert [row[:3] for row in actual] == [
        (*get_message_key(m), m["state"]) for m in holdout
    ]

    feature_cols = ("solar_w", "consumption_w")
    training = [m for m in messages if m["timestamp_utc"] < TRAINING_CUTOFF]
    medians = [
        np.median(
            to_feature_matrix([m for m in training if m["state"] == s], feature_cols), 0
        )
        for s in STATES
    ]
    labelled = [m for m in holdout if m["state"] in STATES]
    nearest = (
        ((to_feature_matrix(labelled, feature_cols)[:, None] - medians) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    baseline_accuracy = np.mean(
        [STATES[index] == m["state"] for index, m in zip(nearest, labelled)]
    )
    accuracy = np.mean(
        [state == prediction for *_, state, prediction in actual if state in STATES]
    )
    assert accuracy >= max(baseline_accuracy - 0.02, 0.9)


def test_classifier_trains_only_on_data_before_cutoff(spark):
    df = telemetry(spark, [make_message(0), make_message(1, "ECLIPSE", solar_w=0.0)])
    assert collect_sorted_rows(state_classifier(df, at(1)), "predicted_state") == [
        ("NOMINAL",)
    ]
    assert collect_sorted_rows(state_classifier(df, at(0)), "predicted_state") == [
        (None,),
        (None,),
    ]


def test_battery_forecast_beats_persistence_baseline(spark, recorded):
    messages = get_complete_messages(recorded, "battery_v", "phase_rad")
    holdout = [m for m in messages if m["timestamp_utc"] >= TRAINING_CUTOFF]
    keys = list(map(get_message_key, holdout))
    expected = []
    for current, (satellite, timestamp) in zip(holdout, keys):
        index = bisect_left(keys, (satellite, timestamp + timedelta(seconds=600)))
        in_window = index < len(keys) and keys[index] <= (
            satellite,
            timestamp + timedelta(seconds=660),
        )
        target_v = holdout[index]["battery_v"] if in_window else None
        expected.append((satellite, timestamp, current["battery_v"], target_v))
    actual = collect_sorted_rows(models.battery_forecast(spark, recorded.folder))
    assert [row[:4] for row in actual] == expected
    assert all(22 <= row[4] <= 32 for row in actual)
    current_v, target_v, forecast_v = np.array(
        [row[2:] for row in actual if row[3] is not None]
    ).T
    assert np.abs(forecast_v - target_v).mean() < np.abs(current_v - target_v).mean()


def test_battery_forecast_does_not_use_future_data(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    truncated_df = dataset.telemetry.filter(
        "timestamp_utc < TIMESTAMP '2026-03-25 00:00:00Z'"
    )
    full_forecasts, truncated_forecasts = (
        set(
            collect_sorted_rows(
                battery_forecast(df, dataset.fleet, TRAINING_CUTOFF),
                *schemas.MESSAGE_KEY,
                "forecast_v",
            )
        )
        for df in (dataset.telemetry, truncated_df)
    )
    assert truncated_forecasts and truncated_forecasts < full_forecasts


def test_compaction_preserves_daily_totals(spark, data):
    rows_by_day = defaultdict(list)
    for row in collect_records(data.telemetry):
        size = sum(len(p["raw_data"] or b"") for p in row["payload_packets"] or () if p)
        rows_by_day[row["timestamp_utc"].date()].append((get_message_key(row), size))
    actual = collect_sorted_rows(tables.bronze_compaction(spark, data.folder))
    assert [row[:4] for row in actual] == [
        (day, len(rows), len(dict(rows)), sum(size for _, size in rows))
        for day, rows in sorted(rows_by_day.items())
    ]
    assert max(row[4] for row in actual) > 1
    assert {row[5] for row in actual} == {1}
