"""Test that audits accept in-spec telemetry and report injected faults."""

import math

import pytest

from orbitlake import schemas
from orbitlake.operators import (
    fleet,
    imaging,
    orbits,
    power,
    proximity,
    signals,
    states,
    thermal,
)
from orbitlake.operators.messages import silver_telemetry
from tests.building import (
    STATE_PROFILES,
    at,
    make_message,
    make_packet,
    table,
    telemetry,
    weather,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def no_fleet(spark):
    """Return an empty fleet table so that every satellite uses the default configuration."""
    return table(spark, [], schemas.FLEET)


@pytest.fixture
def profiles(spark):
    return table(spark, STATE_PROFILES, schemas.STATE_PROFILE)


def test_duplicates_merge_to_minimum_valid_values(spark, no_fleet):
    duplicates = [
        make_message(state=None, battery_v=math.nan, solar_w=-math.inf),
        make_message(state="SAFE_MODE", battery_v=29.0, solar_w=None),
        make_message(state="NOMINAL", battery_v=27.0, solar_w=math.nan),
    ]
    silver_df = silver_telemetry(telemetry(spark, duplicates), no_fleet)
    columns = (
        "copies",
        "state",
        "battery_v",
        "solar_w",
        "fleet_name",
        "tick_interval_s",
    )
    assert collect_sorted_rows(silver_df, *columns) == [
        (3, "NOMINAL", 27.0, None, None, 1.0)
    ]


def test_orbit_residuals_flag_position_error_but_not_date_line_wraparound(
    spark, no_fleet
):
    rows = [
        make_message(0),
        make_message(1, latitude_deg=43.2238),
        make_message(2, phase_rad=math.pi, latitude_deg=0.0, longitude_deg=-180.0),
    ]
    residuals_df = orbits.orbit_residuals(telemetry(spark, rows), no_fleet)
    expected = [(at(1), "latitude_deg", pytest.approx(1, abs=1e-3))]
    assert (
        collect_sorted_rows(residuals_df, "timestamp_utc", "quantity", "residual")
        == expected
    )


def test_phase_audit_flags_missing_message_but_not_phase_wraparound(spark, no_fleet):
    rows = [
        make_message(n, phase_rad=round(n * math.tau / 5760 % math.tau, 6))
        for n in (-1, 0, 1, 3)
    ]
    audit_df = orbits.orbit_phase_step_audit(telemetry(spark, rows), no_fleet)
    assert collect_sorted_rows(audit_df, "timestamp_utc", "extra_ticks") == [
        (at(3), pytest.approx(1, abs=1e-2))
    ]


def test_state_transitions_are_validated_against_rules_and_orbit_zone(spark):
    cases = [
        ("NOMINAL", "ECLIPSE", math.pi, True, 0),
        ("DOWNLINK_PASS", "ECLIPSE", math.pi, True, 0),
        ("ECLIPSE", "NOMINAL", 0.0, True, 0),
        ("NOMINAL", "DOWNLINK_PASS", 0.05, True, 0),
        ("SAFE_MODE", "NOMINAL", math.pi, True, 0),
        ("NOMINAL", "NOMINAL", math.pi, True, 1),
        ("NOMINAL", "DOWNLINK_PASS", 0.1, True, 0),
        ("SAFE_MODE", "ECLIPSE", math.pi, False, 1),
        ("ECLIPSE", "SAFE_MODE", None, False, 0),
    ]
    rows = [
        make_message(second, state, satellite=str(index), phase_rad=case[2])
        for index, case in enumerate(cases)
        for second, state in enumerate(case[:2])
    ]
    audit_df = states.state_transition_audit(telemetry(spark, rows))
    findings = collect_sorted_rows(audit_df, "satellite_id", "legal", "misfits")
    assert [row[1:] for row in findings] == [case[3:] for case in cases]


def test_safe_mode_overruns_after_thirty_messages_across_midnight(spark):
    history = ["NOMINAL", *["SAFE_MODE"] * 30, "NOMINAL", *["SAFE_MODE"] * 31]
    telemetry_df = telemetry(
        spark, [make_message(second, state) for second, state in enumerate(history)]
    )
    episodes_df = states.state_episodes(telemetry_df)
    assert collect_sorted_rows(
        episodes_df, "start_time", "messages", "complete", "overrun"
    ) == [
        (at(0), 1, False, False),
        (at(1), 30, True, False),
        (at(31), 1, True, False),
        (at(32), 31, False, True),
    ]


def test_power_audit_expects_discharge_to_minimum_voltage_in_eclipse(
    spark, no_fleet, profiles
):
    def make_eclipse_messages(satellite, solar_w, voltage_fn):
        return [
            make_message(
                n,
                "ECLIPSE",
                satellite=satellite,
                solar_w=solar_w,
                battery_v=voltage_fn(n),
            )
            for n in range(1000)
        ]

    rows = make_eclipse_messages("good", 0.0, lambda n: max(22.3 - n * 0.0005, 22.0))
    rows += make_eclipse_messages("odd", 1.0, lambda n: 22.3)
    audit_df = power.power_audit(telemetry(spark, rows), no_fleet, profiles)
    assert_same_rows(
        collect_sorted_rows(
            audit_df,
            "satellite_id",
            "off_profile",
            "net_wh",
            "expected_v",
            "voltage_off",
        ),
        [("good", 0, -25.0, 22.0, False), ("odd", 1000, -89 / 3.6, 22.0, True)],
    )


def test_thermal_residuals_flag_only_deviations_from_model(spark, no_fleet, profiles):
    model_temps = [60 - 25 * 0.99**n for n in range(200)]
    rows = [
        make_message(n, "DOWNLINK_PASS", cpu_temp_c=round(temp, 1))
        for n, temp in enumerate(model_temps)
    ]
    rows.append(make_message(200, "DOWNLINK_PASS", cpu_temp_c=70.0))
    residuals_df = thermal.thermal_residuals(telemetry(spark, rows), no_fleet, profiles)
    assert collect_sorted_rows(residuals_df, "timestamp_utc", "sensor") == [
        (at(200), "cpu")
    ]


def test_extreme_outlier_does_not_corrupt_later_baselines(spark):
    voltage_spikes = {10: 1e15, 60: 28.5}
    rows = [
        make_message(10 * n, battery_v=voltage_spikes.get(n, 28.0)) for n in range(61)
    ]
    outliers_df = signals.sensor_rolling_outliers(telemetry(spark, rows))
    assert_same_rows(
        collect_sorted_rows(
            outliers_df, "timestamp_utc", "baseline_count", "deviation", "allowed"
        ),
        [(at(100), 10, 1e15 - 28, 0.3), (at(600), 30, 0.5, 0.3)],
    )


def test_counter_wraparound_is_not_reported_as_restart(spark, no_fleet):
    zero_count_packets = [make_packet(100, 0)]
    rows = [
        make_message(0, packets=zero_count_packets),
        make_message(9000, packets=zero_count_packets, phase_rad=0.001091),
    ]
    restarts_df = fleet.producer_restarts(
        telemetry(spark, [*rows, make_message(9001)]), no_fleet
    )
    assert collect_sorted_rows(restarts_df) == [("A", at(9000), at(0), 2, at(9001))]


def test_close_approaches_are_detected_across_date_line_and_midnight(spark):
    rows = [
        make_message(59.5, satellite="A", latitude_deg=0.0, longitude_deg=179.95),
        make_message(59.6, satellite="A", latitude_deg=0.0, longitude_deg=179.0),
        make_message(60.5, satellite="B", latitude_deg=0.0, longitude_deg=-179.95),
        make_message(61.500001, satellite="C", latitude_deg=0.0, longitude_deg=-179.95),
        make_message(60.0, satellite="D", altitude_km=1e300),
    ]
    chord_km = 2 * 6921 * math.sin(math.radians(0.05))
    expected = [("A", "B", at(0).date(), 1, at(59.5), chord_km)]
    assert_same_rows(
        collect_sorted_rows(proximity.close_approaches(telemetry(spark, rows))),
        expected,
    )


def test_weather_report_is_valid_for_exactly_twelve_hours(spark):
    rows = [
        make_message(second, packets=[make_packet(101, 0)])
        for second in (-1, 0, 43_200, 43_200.000001)
    ]
    weather_df = table(spark, [weather(0)], schemas.WEATHER)
    matched_df = imaging.capture_weather_match(telemetry(spark, rows), weather_df)
    cloud_coverage = [
        coverage
        for _, coverage in collect_sorted_rows(
            matched_df, "timestamp_utc", "cloud_coverage"
        )
    ]
    assert cloud_coverage == [None, "Sunny", "Sunny", None]
