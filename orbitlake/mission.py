"""Spacecraft design constants that the audits validate telemetry against."""

import math

# Operating states.
NOMINAL = "NOMINAL"
ECLIPSE = "ECLIPSE"
SAFE_MODE = "SAFE_MODE"
DOWNLINK_PASS = "DOWNLINK_PASS"
STATES = (NOMINAL, ECLIPSE, SAFE_MODE, DOWNLINK_PASS)

# Safe mode exits automatically after this many messages.
SAFE_MODE_MESSAGES = 30

# A longer gap indicates loss of contact, so messages are not compared across it.
MAX_GAP_S = 60

# The Earth's radius (km) and gravitational parameter (km^3/s^2).
EARTH_RADIUS_KM = 6371.0
EARTH_MU = 398600.0

# Orbital phase ranges in radians. The downlink range wraps around phase zero.
ECLIPSE_START_RAD = 0.64 * math.pi
ECLIPSE_END_RAD = 1.36 * math.pi
DOWNLINK_START_RAD = math.tau - 0.1
DOWNLINK_END_RAD = 0.1

# Default settings for satellites missing from the fleet table.
FLEET_DEFAULTS = {
    "altitude_km": 550.0,
    "inclination_deg": 53.0,
    "period_s": 5760.0,
    "tick_interval_s": 1.0,
    "anomaly_probability": 0.005,
}

# Battery voltage range and design drain rate in eclipse.
BATTERY_MIN_V = 22.0
BATTERY_MAX_V = 32.0
ECLIPSE_DRAIN_V_PER_H = 1.8

# Maximum deviation from the expected value attributable to sensor noise and rounding.
VOLTAGE_NOISE_V = 0.11
POWER_NOISE_W = 0.05
THERMAL_NOISE_C = {"cpu": 0.3, "battery": 0.3, "structure": 0.5}

# Column name for each temperature sensor, and operating limits in the nominal state.
THERMAL_SENSORS = {
    "cpu": "cpu_temp_c",
    "battery": "battery_temp_c",
    "structure": "structure_temp_c",
}
THERMAL_LIMITS_C = {"cpu": (30.0, 45.0), "battery": (15.0, 30.0)}

# Application IDs (APIDs) of the payload packets.
HOUSEKEEPING_APID = 100
IMAGING_APID = 101
SCIENCE_APID = 102

# Every tenth nominal message includes a science packet.
SCIENCE_CADENCE = 10
