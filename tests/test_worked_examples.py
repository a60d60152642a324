"""Test plan thresholds and tie-breaking on small synthetic inputs with hand-computed results."""

import hashlib
import math
import struct
from datetime import date
from itertools import accumulate
from tempfile import mkdtemp

import pyarrow.parquet as pq
import pytest

from orbitlake import schemas
from orbitlake.cli import get_all_plans
from tests.building import (
    TOPIC,
    make_arrow_table,
    at,
    make_frame,
    make_message,
    make_packet,
    weather,
    wire,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# Test timestamps are offsets from 23:59 on March 31, one minute before the date boundary.
MARCH, APRIL = date(2026, 3, 31), date(2026, 4, 1)
EPSILON = 1e-6

TABLES = {
    "stored": ("satellite_telemetry", schemas.TELEMETRY),
    "sent": ("telemetry_frames", schemas.FRAME),
    "events": ("app_event_frames", schemas.FRAME),
    "fleet": ("satellite_fleet", schemas.FLEET),
    "climate": ("weather_readings", schemas.WEATHER),
    "batch": ("weather_batch", schemas.WEATHER),
}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a plan and asserts its output. Omitted input tables are empty."""

    def assert_plan_output(plan_name, expected, condition="true", **tables):
        input_dir = mkdtemp(dir=tmp_path)
        for alias, (name, schema) in TABLES.items():
            pq.write_table(
                make_arrow_table(tables.get(alias, []), schema),
                f"{input_dir}/{name}.parquet",
            )
        assert_same_rows(
            collect_sorted_rows(
                get_all_plans()[plan_name](spark, input_dir).filter(condition)
            ),
            expected,
        )

    return assert_plan_output


def make_fleet_row(
    satellite_id="A", name="Bird A", period=5760.0, tick=1.0, anomalies=0.005
):
    return dict(
        zip(
            schemas.FLEET.names,
            (satellite_id, name, 550.0, 53.0, period, tick, anomalies),
        )
    )


def to_frames(*messages):
    return [make_frame(offset, wire(row)) for offset, row in enumerate(messages)]


def make_science_packet(value, sequence_count=0):
    return make_packet(102, sequence_count, struct.pack(">f", value))


def test_app_events_require_int64_user_id_and_event(expect):
    values = [
        b'{"user_id": 9223372036854775807, "event": " Caf\\u00e9", "other": 1, "data": "d"}',
        b'{"user_id": 9223372036854775808, "event": "a"}',
        b'{"user_id": 1.0, "event": "a"}',
        b'{"user_id": "1", "event": "a"}',
        b'{"user_id": 1, "Event": "a"}',
        b'{"user_id": -1, "event": "", "status": "ok"}',
    ]
    expected = [
        (TOPIC, 0, 0, at(0), 2**63 - 1, " Café", None, "d"),
        (TOPIC, 0, 5, at(5), -1, "", "ok", None),
    ]
    events = [make_frame(offset, value) for offset, value in enumerate(values)]
    expect("app_events_stream_ingest", expected, events=events)


def test_sequence_delta_of_8192_is_packet_loss_and_8193_is_reset(expect):
    sequence_counts = {0: 16_383, 1: 0, 2: 3, 60: 8_195, 61: 4}
    rows = [
        make_message(second, packets=[make_packet(100, count)])
        for second, count in sequence_counts.items()
    ]
    rows[2]["payload_packets"][0]["raw_data"] = b"cut"
    rows.append(make_message(1, packets=[make_packet(100, 0) | {"raw_data": None}]))
    expected = [
        ("A", 100, MARCH, 3, 1, 2, 0, 0.4),
        ("A", 100, APRIL, 2, 0, 8191, 1, 8191 / 8193),
    ]
    expect("packet_loss_daily", expected, stored=rows)


def test_clock_skew_truncates_message_time_to_milliseconds(expect):
    time_pairs = [(0.000999, 0), (1, 1.001), (1, 1.001), (2, 1.5)]
    rows = [
        make_message(message_ts, packets=[make_packet(100, 0, seconds=packet_ts)])
        for message_ts, packet_ts in time_pairs
    ]
    expect("packet_clock_skew", [("A", MARCH, 3, 2, -500, 1)], stored=rows)


def test_thermal_excursions_exclude_readings_equal_to_limit(expect):
    temps = {0: 45.0, 1: 45.5, 61: 47.0, 121 + EPSILON: 46.0, 122: 29.0, 123: 30.0}
    rows = [make_message(second, cpu_temp_c=temp) for second, temp in temps.items()]
    rows += [
        make_message(124, "ECLIPSE", cpu_temp_c=0.0),
        make_message(125, battery_temp_c=14.9),
    ]
    expected = [
        ("A", "cpu", at(1), at(61), "high", 2, 47.0),
        ("A", "cpu", at(121 + EPSILON), at(121 + EPSILON), "high", 1, 46.0),
        ("A", "cpu", at(122), at(122), "low", 1, 29.0),
        ("A", "battery", at(125), at(125), "low", 1, 14.9),
    ]
    expect("thermal_limit_excursions", expected, stored=rows)


def test_stuck_sensor_requires_at_least_twenty_equal_readings(expect):
    def make_row(n):
        cpu_temp = None if n == 7 else 38.0
        battery_temp = 22.0 if n < 19 else 23.0
        return make_message(
            60 * n - 30 * (n > 6) - 30 * (n > 7),
            cpu_temp_c=cpu_temp,
            battery_temp_c=battery_temp,
        )

    rows = [make_row(n) for n in [*range(21), 0]]
    expected = [
        ("A", "cpu", at(0), at(1140), 20, 38.0),
        ("A", "structure", at(0), at(1140), 21, -5.0),
    ]
    expect("stuck_sensor_runs", expected, stored=rows)


def test_quality_profile_counts_null_and_non_finite_separately(expect):
    voltages = [
        ("A", 27.0),
        ("A", 27.0),
        ("A", math.nan),
        ("A", -math.inf),
        ("C", 29.0),
    ]
    rows = [
        make_message(satellite=satellite_id, battery_v=value)
        for satellite_id, value in voltages
    ]
    rows.append(make_message(satellite="B") | {"power": None})
    expected = [(MARCH, "battery_v", 6, 1, 2, 27.0, 29.0, 2)]
    expect("bronze_quality_profile", expected, "reading = 'battery_v'", stored=rows)


def test_message_conflicts_require_distinct_finite_values(expect):
    rows = [
        make_message(battery_v=26.0, solar_w=None),
        make_message(solar_w=math.inf),
        *[make_message(1)] * 2,
    ]
    expect("message_conflicts", [("A", at(0), "battery_v", 2, 26.0, 28.0)], stored=rows)


def test_frame_keys_are_audited_per_satellite(expect):
    frame_specs = [("A", b"A", 0), ("A", None, 0), ("B", b"b", 0), ("B", b"B", 1)]
    rows = [
        make_frame(offset, wire(satellite_id=satellite_id), partition=partition)
        | {"frame_key": key}
        for offset, (satellite_id, key, partition) in enumerate(frame_specs)
    ]
    expected = [("A", TOPIC, 2, 1, 0, 1, True), ("B", TOPIC, 2, 0, 1, 2, False)]
    expect("frame_key_audit", expected, sent=rows)


def test_offset_gaps_are_detected_per_partition(expect):
    rows = [
        make_frame(4, None),
        make_frame(5, None, 9),
        make_frame(7, b"", 2),
        make_frame(50_000, b""),
    ]
    rows.append(make_frame(6, b"", partition=1))
    expected = [
        (TOPIC, 0, 6, 6, 1, at(9), at(2)),
        (TOPIC, 0, 8, 49_999, 49_992, at(2), at(50_000)),
    ]
    expect("topic_offset_gaps", expected, sent=rows)


def test_roster_uses_latest_name_and_breaks_ties_alphabetically(expect):
    names = [
        (0, "A", "Aa"),
        (1, "A", "Z"),
        (1, "A", "New"),
        (2, "A", None),
        (0, "B", None),
    ]
    rows = [
        make_message(s, satellite=satellite_id) | {"satellite_name": name}
        for s, satellite_id, name in names
    ]
    expected = [
        ("A", "Old", "New", 3, at(0), at(2), "renamed"),
        ("B", "Old", None, 1, at(0), at(0), "ok"),
        ("C", "Old", None, 0, None, None, "silent"),
        ("a", None, "Bird a", 1, at(0), at(0), "unlisted"),
    ]
    fleet = [make_fleet_row(satellite_id, "Old") for satellite_id in "ABC"]
    expect(
        "fleet_roster_check",
        expected,
        stored=[*rows, make_message(satellite="a")],
        fleet=fleet,
    )


def test_daily_health_merges_duplicates_and_skips_missing_readings(expect):
    rows = [
        make_message(0, battery_v=30.0),
        make_message(0, "ECLIPSE", battery_v=24.0, cpu_temp_c=10.0),
        make_message(1, "nominal", battery_v=27.0),
        make_message(60 - EPSILON, "SAFE_MODE", battery_v=math.nan),
        make_message(60, None, battery_v=None),
    ]
    expected = [
        ("A", MARCH, 3, 0, 1, 1, 0, 1, 24.0, 25.5, 27.0, 10.0, 38.0),
        ("A", APRIL, 1, 0, 0, 0, 0, 1, None, None, None, 38.0, 38.0),
    ]
    expect("fleet_daily_health", expected, stored=rows)


def test_outage_requires_gap_longer_than_one_minute(expect):
    rows = [
        make_message(0),
        make_message(60, None, battery_v=25.0),
        make_message(120 + EPSILON, battery_v=None),
    ]
    expected = [
        ("A", at(60), at(120 + EPSILON), 60 + EPSILON, None, "NOMINAL", 25.0, None)
    ]
    expect("telemetry_outages", expected, stored=rows)


def test_reliability_counts_only_at_risk_ticks(expect):
    states = {
        0: "NOMINAL",
        5: "odd",
        10: "DOWNLINK_PASS",
        30: "SAFE_MODE",
        90: "NOMINAL",
    }
    states |= {100: "ECLIPSE", 160 + EPSILON: "SAFE_MODE"}
    rows = [make_message(*pair) for pair in states.items()]
    fleet = [make_fleet_row(anomalies=0.25)]
    expected = [("A", 2, 1, 0.5, 60.0, 40.0, 0.4, 40.0)]
    expect("safe_mode_reliability", expected, stored=rows, fleet=fleet)


def test_eclipse_bounds_are_inclusive_and_downlink_bounds_are_exclusive(expect):
    phases = [
        0.64 * math.pi,
        1.36 * math.pi,
        2.0,
        0.1,
        math.tau - 0.1,
        0.0999,
        7.0,
        -1.0,
        None,
    ]
    rows = [
        make_message(second, phase_rad=phase) for second, phase in enumerate(phases)
    ]
    expect("orbit_zone_shares", [("A", MARCH, 8, 2, 3, 0.25, 0.375)], stored=rows)


def test_revolution_starts_when_phase_decreases_by_more_than_pi(expect):
    phases = [6.0, 0.5, math.pi, 0.0, 4.0, 0.2]
    rows = [
        make_message(n, phase_rad=phase, battery_v=20.0 + n)
        for n, phase in enumerate(phases)
    ]
    expected = [
        ("A", at(0), at(0), 1, False, 1.5, 0.9, 20.0, 20.0, -5.0, -5.0),
        ("A", at(1), at(4), 4, True, 6.0, 3.6, 21.0, 24.0, -5.0, -5.0),
        ("A", at(5), at(5), 1, False, 1.5, 0.9, 25.0, 25.0, -5.0, -5.0),
    ]
    expect(
        "orbit_revolution_summary",
        expected,
        stored=rows,
        fleet=[make_fleet_row(tick=36.0)],
    )


def test_pass_report_excludes_messages_outside_downlink_arc(expect):
    rows = [
        make_message(0, "DOWNLINK_PASS", phase_rad=6.2, cpu_temp_c=50.0),
        make_message(30, "DOWNLINK_PASS", phase_rad=0.1, cpu_temp_c=99.0),
        make_message(60, "SAFE_MODE", phase_rad=0.05),
        make_message(120.5, phase_rad=0.0, cpu_temp_c=None),
    ]
    expected = [
        ("A", at(0), at(60), 2, 1, 1, 0.5, 50.0, None),
        ("A", at(120.5), at(120.5), 1, 0, 0, 0.0, None, 60.5),
    ]
    expect("downlink_pass_report", expected, stored=rows)


def test_zone_entries_are_predicted_from_latest_valid_phase(expect):
    # The phase advances at 1 rad/s, starting from 1 rad at t = 5 s.
    rows = [
        make_message(s, phase_rad=phase)
        for s, phase in ((0, 4.0), (5, 1.0), (5, 2.0), (9, 7.0))
    ]
    expected = [
        ("A", at(5), "eclipse", at(6.010619), at(8.272566)),
        ("A", at(5), "downlink", at(10.183185), at(10.383185)),
    ]
    expect(
        "next_zone_entries",
        expected,
        stored=rows,
        fleet=[make_fleet_row(period=math.tau)],
    )


def test_resampling_interpolates_gaps_up_to_one_minute(expect):
    rows = [
        make_message(15, None, battery_v=20.0, cpu_temp_c=0.0),
        make_message(30, battery_v=None),
        make_message(75, battery_v=24.0, cpu_temp_c=8.0),
        make_message(135 + EPSILON),
        make_message(150, "ECLIPSE"),
    ]
    expected = [
        ("A", at(30), None, 21.0, 2.0),
        ("A", at(60), None, 23.0, 6.0),
        ("A", at(150), "ECLIPSE", 28.0, 38.0),
    ]
    expect("telemetry_resample", expected, stored=rows)


def test_image_latency_uses_first_downlink_strictly_after_capture(expect):
    image_packets = [make_packet(101, 0, b"Delta")]
    rows = [
        make_message(second, packets=image_packets) for second in (0, 0, 5, 10, 90_000)
    ]
    rows += [
        make_message(second, "DOWNLINK_PASS", image_packets)
        for second in (10, 86_400.5)
    ]
    expected = [
        ("A", at(0), at(10), 10.0, 1),
        ("A", at(5), at(10), 5.0, 2),
        ("A", at(10), at(86_400.5), 86_390.5, 1),
        ("A", at(90_000), None, None, 1),
    ]
    expect(
        "image_downlink_latency",
        expected,
        stored=[*rows, make_message(7, "DOWNLINK_PASS")],
    )


def test_revisit_time_uses_strictly_earlier_capture_from_any_satellite(expect):
    captures = [
        (0, "A", b"Delta"),
        (0, "B", b"Delta"),
        (70, "A", b"Delta"),
        (70, "A", b"Delta"),
    ]
    captures += [
        (80, "A", b"Delta"),
        (81, "A", b"DOWNLINK:3"),
        (82, "A", b"\xff"),
        (83, "A", b""),
    ]
    rows = [
        make_message(s, satellite=satellite_id, packets=[make_packet(101, 0, payload)])
        for s, satellite_id, payload in captures
    ]
    expected = [
        ("Delta", MARCH, 2, 2, at(0), None),
        ("Delta", APRIL, 2, 1, at(80), 70.0),
    ]
    expect("target_revisit_times", expected, stored=rows)


def test_ground_map_floors_coordinates_and_drops_out_of_range_values(expect):
    packets = [
        make_science_packet(value) for value in (0.125, 0.125, 100.0, 100.5, 0.0625)
    ]
    rows = [
        make_message(packets=packets, latitude_deg=lat, longitude_deg=180.0)
        for lat in (-0.1, 90.1)
    ]
    expect("science_ground_map", [(-5, 180, 2, 1, 50.0625, 0.125, 100.0)], stored=rows)


def test_weather_summary_uses_most_frequent_cloud_coverage_and_breaks_ties_alphabetically(
    expect,
):
    coverages = [" Sunny", "SUNNY", "rain", "Rain ", "", "", " ", "cloudy"]
    rows = [
        weather(n, 60.0 + n, cloud_coverage=coverage, precip=0.25)
        for n, coverage in enumerate(coverages)
    ]
    rows += [weather(7, 99.0, cloud_coverage=None, precip=math.nan), weather(None)]
    expected = [(41.0, 44.0, MARCH, 8, 60.0, 67.0, 63.5, 2.0, 3.0, "rain")]
    expect("weather_daily_summary", expected, climate=rows)


def test_thermal_fit_requires_ten_pairs_with_nonzero_variance(expect):
    # Each pair moves halfway to 10 in one 2 s tick, with a residual of +1 or -1.
    rows = []
    for n in range(10):
        start_temp, residual = float(n // 2), (-1.0) ** n
        rows.append(
            make_message(
                200 * n, cpu_temp_c=start_temp, battery_temp_c=start_temp if n else None
            )
        )
        rows.append(
            make_message(200 * n + 60, cpu_temp_c=start_temp / 2 + 5 + residual)
        )
    expected = [
        ("NOMINAL", "cpu", 10, 0.25, 10.0, 1.0),
        ("NOMINAL", "battery", 9, None, None, None),
        ("NOMINAL", "structure", 10, None, None, None),
    ]
    expect("thermal_model_fit", expected, stored=rows, fleet=[make_fleet_row(tick=2.0)])


def test_orbit_fit_uses_lower_median_angular_speed(expect):
    phases = accumulate([0.125] * 5 + [0.5] * 5, initial=0.0)
    position = {"latitude_deg": 30.0, "longitude_deg": 90.0}
    rows = [
        make_message(10 * n, phase_rad=phase, **position)
        for n, phase in enumerate(phases)
    ]
    rows += [make_message(second, satellite="B") for second in range(9)]
    expect("orbit_parameter_fit", [("A", 11, 30.0, math.tau * 80)], stored=rows)


def test_drain_fit_uses_separate_intercept_per_long_eclipse(expect):
    def make_eclipse_messages(
        satellite_id, start, start_voltage, drain_rate, duration=300
    ):
        seconds = [*range(0, 300, 60), duration]
        voltages = {
            start + second: start_voltage - drain_rate * second / 3600
            for second in seconds
        }
        return [
            make_message(s, "ECLIPSE", (), satellite_id, battery_v=v)
            for s, v in voltages.items()
        ]

    rows = make_eclipse_messages("A", 0, 28.0, 2.71) + make_eclipse_messages(
        "A", 1000, 25.0, 2.71
    )
    rows += make_eclipse_messages("B", 0, 28.0, 2.69)
    rows += make_eclipse_messages(
        "B", 1000, 28.0, 50.0, 300 - EPSILON
    ) + make_eclipse_messages("B", 2000, 22.1, 0.0)
    expect(
        "battery_drain_fit",
        [("A", 2, 12, 2.71, True), ("B", 1, 6, 2.69, False)],
        stored=rows,
    )


def test_bundle_deduplicates_valid_packets_and_sorts_by_time_and_bytes(expect):
    low_packet = make_packet(7, 1, b"\x7f", 59)
    high_packet = make_packet(7, 1, b"\x80", 59)
    earliest_packet = make_packet(7, 9, b"", 3)
    rows = [make_message(100, packets=[high_packet, low_packet, earliest_packet])]
    rows.append(make_message(200, packets=[low_packet, low_packet | {"apid": 8}]))
    bundle_bytes = (
        earliest_packet["raw_data"] + low_packet["raw_data"] + high_packet["raw_data"]
    )
    expected = [
        (
            "A",
            7,
            MARCH,
            3,
            38,
            at(3),
            at(59),
            hashlib.sha256(bundle_bytes).hexdigest().upper(),
        )
    ]
    expect("packet_daily_bundles", expected, stored=rows)


def test_sql_script_counts_inserted_rows_within_range(expect):
    range_end = 60 + 18 * 3600
    batch = [
        weather(range_end - EPSILON, 80.0, lat=-0.1),
        weather(range_end, lat=-0.1),
        weather(60, lat=90.1),
    ]
    weather_rows = [weather(60, 70.0, lat=-10.0), weather(60, math.nan, lat=-5.0)]
    expected = [(APRIL, -10, 0, 0, 3, 75.0), (MARCH, 90, 2, 1, 0, None)]
    rows = [make_message(latitude_deg=90.0)] * 2
    expect(
        "notebook_sql_script", expected, stored=rows, climate=weather_rows, batch=batch
    )


def test_science_readings_require_finite_floats_in_valid_packets(expect):
    rejected_packets = [
        make_packet(100, 0, bytes(4)),
        make_science_packet(math.inf),
        make_science_packet(1.0) | {"sequence_count": 5},
    ]
    frames = to_frames(
        make_message(
            packets=[*rejected_packets, make_science_packet(-0.375, 9)],
            latitude_deg="north",
        )
    )
    expected = [(TOPIC, 0, 0, 3, "A", 9, at(0), None, 43.1454, -0.375)]
    expect("stream_silver_science", expected, sent=frames)


def test_late_packet_does_not_update_sequence_state(expect):
    arrivals = [(5, 16_383), (5, 0), (4, 9), (5, 0), (6, 8_192), (7, 1)]
    frames = to_frames(
        *(make_message(second, packets=[make_packet(100, n)]) for second, n in arrivals)
    )
    findings = [
        (2, at(4), 9, 0, "late", 0),
        (3, at(5), 0, 0, "duplicate", 0),
        (4, at(6), 8_192, 0, "gap", 8_191),
        (5, at(7), 1, 8_192, "reset", 0),
    ]
    expected = [(TOPIC, 0, offset, 0, "A", 100, *rest) for offset, *rest in findings]
    expect("stream_sequence_gaps", expected, sent=frames)


def test_latest_status_breaks_event_time_ties_by_last_arrival(expect):
    frames = to_frames(
        make_message(9, battery_v=30.0),
        make_message(9, None, battery_v=None),
        make_message(8),
    )
    expected = [("A", at(9), "Bird A", None, 42.2238, 43.1454, None, 38.0, 3)]
    expect("stream_latest_status", expected, sent=frames)


def test_health_windows_accept_frames_up_to_one_hour_late(expect):
    frames = [
        make_frame(
            0, wire(make_message(60 - EPSILON, "SAFE_MODE", battery_v=24.0)), 60
        ),
        make_frame(1, wire(make_message(60, cpu_temp_c=math.inf)), 3660),
        make_frame(2, wire(make_message(60, battery_v=1.0)), 3660 + EPSILON),
    ]
    expected = [
        ("A", at(-540), 1, 1, 24.0, 24.0, 38.0),
        ("A", at(-240), 2, 1, 24.0, 26.0, 38.0),
        ("A", at(60), 1, 0, 28.0, 28.0, None),
    ]
    expect("stream_window_health", expected, sent=frames)


def test_sessions_split_on_gaps_longer_than_one_minute(expect):
    frames = to_frames(
        make_message(120),
        make_message(0),
        make_message(180 + EPSILON),
        make_message(60, packets=[None] * 2),
    )
    sizes = [len(row["frame_value"]) for row in frames]
    expected = [
        ("A", at(0), at(120), 3, sum(sizes) - sizes[2], 2),
        ("A", at(180 + EPSILON), at(180 + EPSILON), 1, sizes[2], 0),
    ]
    expect("stream_contact_sessions", expected, sent=frames)
