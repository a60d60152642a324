"""A small synthetic test dataset with a high rate of invalid data and edge cases.

It covers message gaps of exactly or just over a minute, runs that cross midnight, data skew toward
one satellite, and conflicting duplicates. Packets and JSON are corrupted intentionally.
"""

import math
import random
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from orbitlake import mission, schemas
from tests import building
from tests.building import BASE_TIME, make_arrow_table, make_message, make_packet, wire

_SECONDS_PER_DAY = 86_400
_MESSAGE_COUNTS_BY_SATELLITE = {
    "HOT": 900,
    "B": 250,
    "b": 120,
    "": 60,
    "Ünlisted ": 120,
}
_STEPS_S = (0.02, 0.02, 1, 1, 1, 7.5, 15, 30, 30, 60)
_GAPS_S = (60.000001, 61, 300, 300.000001, 3600, _SECONDS_PER_DAY)
_TARGETS = (b"Delta", b"delta ", "Fjörd".encode(), b"", b"\xff\xfe", b"DOWNLINK:x")


def write_edge_case_data(output_dir: Path, seed: int = 7) -> Path:
    """Write each table as a directory of Parquet files, with rows in random order."""
    rng = random.Random(seed)
    rows = [
        row
        for name, count in _MESSAGE_COUNTS_BY_SATELLITE.items()
        for row in _generate_telemetry(rng, name, count)
    ]
    frames = list(_generate_frames(rng, rng.sample(rows, len(rows) * 9 // 10)))
    telemetry_rows = rng.sample(rows, len(rows) * 19 // 20)
    # Add history for earlier weeks: one message on each six-hour boundary and one just before it.
    telemetry_rows += [
        make_message(60 - hours * 3600 - offset_s, satellite="OLD")
        for hours in range(240, 720, 6)
        for offset_s in (0, 1e-6)
    ]
    fleet = [
        dict(zip(schemas.FLEET.names, values))
        for values in (
            ("HOT", "Bird HOT", 550, 53, 600, 10, 0.01),
            ("B", "Renamed", 700, 98, 900, 400, 0.02),
            ("b", "Bird b", 550, 53, 5760, 1, 0.005),
            ("SILENT", "Never heard", 400, 10, 5000, 1, 0.0),
        )
    ]
    tables = {
        "satellite_telemetry": (telemetry_rows, schemas.TELEMETRY),
        "telemetry_frames": (frames, schemas.FRAME),
        "relay_frames": (frames[::3], schemas.FRAME),
        "app_event_frames": (list(_generate_app_events()), schemas.FRAME),
        "satellite_fleet": (fleet, schemas.FLEET),
        "state_profiles": (list(building.STATE_PROFILES), schemas.STATE_PROFILE),
        "packet_inputs": (
            [_generate_payload(rng) for _ in range(400)],
            schemas.PACKET_INPUT,
        ),
        "weather_readings": (
            [_generate_weather_row(rng) for _ in range(600)],
            schemas.WEATHER,
        ),
        "weather_batch": (
            [_generate_weather_row(rng) for _ in range(200)],
            schemas.WEATHER,
        ),
    }
    for name, (table_rows, schema) in tables.items():
        rng.shuffle(table_rows)
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(table_rows[part::3], schema), path)
    return output_dir


def _generate_telemetry(
    rng: random.Random, satellite: str, count: int
) -> Iterator[dict]:
    seconds, phase, state = -_SECONDS_PER_DAY - 600.0, 0.0, mission.NOMINAL
    sequence_counts = {100: 16_370, 101: 0, 102: 8000}
    readings = dict(building.NOMINAL_READINGS, battery_v=rng.choice([22.3, 31.8]))
    image_count = 0
    for tick in range(count):
        seconds = round(
            seconds + rng.choice(_GAPS_S if rng.random() < 0.02 else _STEPS_S), 6
        )
        if rng.random() < 0.01:
            phase, sequence_counts, state = (
                0.0,
                dict.fromkeys(sequence_counts, 0),
                mission.NOMINAL,
            )
        elif rng.random() < 0.04:
            state = rng.choice((*mission.STATES, mission.NOMINAL))
        phase = (phase + math.tau / 60) % math.tau
        readings |= {
            "phase_rad": round(phase, 6),
            "latitude_deg": rng.choice([89.95, 90.0, -0.1, 0.0, 40.0, 91.0]),
            "longitude_deg": rng.choice([179.95, -179.95, 180.0, 45.0]),
            "battery_v": round(
                readings["battery_v"] + rng.choice([-0.11, -0.05, 0.04, 0.12]), 2
            ),
            "solar_w": rng.choice([150.0, 155.0, 155.1, 0.0, 120.0]),
            "consumption_w": rng.choice([90.0, 90.0, 105.0, 20.0]),
            "cpu_temp_c": rng.choice([44.9, 45.0, 45.2, 45.2] * 12 + [29.0, 80.0]),
            "battery_temp_c": 14.0 + tick // 25 % 3,
            "structure_temp_c": float(tick // 20),
        }
        payloads = {}
        if state in (mission.NOMINAL, mission.DOWNLINK_PASS) or rng.random() < 0.03:
            payloads[100] = image_count.to_bytes(2)
            if state == mission.DOWNLINK_PASS:
                payloads[101] = b"DOWNLINK:%d" % (image_count + (rng.random() < 0.1))
            elif rng.random() < 0.4:
                payloads[101], image_count = rng.choice(_TARGETS), image_count + 1
            if tick % 10 == 0:
                payloads[102] = struct.pack(
                    ">f", rng.choice([0.1, 42.5, 100, 101, math.nan])
                )
        packets = [
            make_packet(apid, sequence_counts[apid], data, seconds)
            for apid, data in payloads.items()
        ]
        for apid in payloads:
            sequence_counts[apid] = (
                sequence_counts[apid] + rng.choice([1] * 30 + [0, 2, 8192, 8193])
            ) % 16_384
        for _ in range(rng.choice([1] * 12 + [2, 5])):
            yield _corrupt_row(
                rng, make_message(seconds, state, packets, satellite, **readings)
            )


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    fault_type = rng.randrange(60)
    packets = row["payload_packets"]
    name = rng.choice(schemas.READINGS)
    if fault_type < 4:
        row[schemas.GROUP_OF_READING[name]][name] = (
            None,
            math.nan,
            math.inf,
            -math.inf,
        )[fault_type]
    elif fault_type == 4:
        row[
            rng.choice([*schemas.READING_GROUPS, "payload_packets", "satellite_name"])
        ] = None
    elif fault_type == 5:
        row["state"] = rng.choice([None, "", "BOOT", "nominal", "ECLIPSE"])
    elif fault_type < 10 and packets:
        data = packets[0]["raw_data"]
        corruptions = [
            {"raw_data": invalid_data}
            for invalid_data in (None, b"", data[:11], data + b"\0")
        ]
        corruptions += [{field: None} for field in schemas.PACKET_ENVELOPE]
        corruptions += [{"cds_ms": 2**31 - 1}, {"sequence_count": -(2**31)}]
        packets[0] = packets[0] | rng.choice(corruptions)
    elif fault_type == 10 and packets:
        packets.append(rng.choice([None, packets[0]]))
    elif fault_type == 11:
        row[schemas.GROUP_OF_READING[name]][name] += rng.choice([-0.5, 9.0])
    return row


def _generate_frames(rng: random.Random, rows: list[dict]) -> Iterator[dict]:
    delays = [0] * 40 + [-7200, 0.5, 90, 3600, 3600.001, 2 * _SECONDS_PER_DAY]
    arrivals = [
        ((r["timestamp_utc"] - BASE_TIME).total_seconds() + rng.choice(delays), r)
        for r in rows
    ]
    offsets = [16_000, 2**40, 0]
    for seconds, row in sorted(arrivals, key=lambda pair: pair[0]):
        value = wire(row)
        if rng.random() < 0.08:
            value = rng.choice(
                [
                    None,
                    b"",
                    b"[%s]" % value,
                    value[: rng.randrange(len(value))],
                    value + b" trailing",
                    wire(row, satellite_id=None),
                    wire(row, satellite_id=17),
                    wire(row, timestamp_utc="2026-02-30"),
                    wire(row, power="offline", firmware={"version": 2}),
                    wire(row, thermal={"cpu_temp_c": "38.5", "fan": True}),
                    wire(row, payload_packets={"apid": 100}),
                ]
            )
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 40 + [2, 40_000])
        yield building.make_frame(offsets[partition], value, seconds, partition)


def _generate_app_events() -> Iterator[dict]:
    users = (
        b"9223372036854775807",
        b"9223372036854775808",
        b"-1",
        b"1.0",
        b'"7"',
        b"null",
    )
    events = (b'"caf\\u00e9 "', b"12", b"null", b'""')
    values = [
        b'{"user_id": %s, "event": %s}' % (user, event)
        for user in users
        for event in events
    ]
    for offset, value in enumerate(
        [*values, None, b"ping", b'{"User_Id": 1, "event": "a"}']
    ):
        yield building.make_frame(offset, value, offset * 10)


def _generate_payload(rng: random.Random) -> dict:
    timestamps = [building.at(s) for s in (0, 59.9995, 60, 43_259.9999, 43_260, 7200)]
    choices = (
        ["HOT", "HOT", "HOT", "B", None],
        [100, 100, 2048 + 100, -1, None],
        [None] * 6 + [0, 16_380, 40_000, -5],
        [*timestamps, None, BASE_TIME.replace(year=1970), BASE_TIME.replace(year=2200)],
        [None, b"", b"\x00", b"\x7f", b"\x80", b"x" * 100] * 8
        + [b"y" * 65_530, b"y" * 65_531],
    )
    return dict(zip(schemas.PACKET_INPUT.names, map(rng.choice, choices)))


def _generate_weather_row(rng: random.Random) -> dict:
    return building.weather(
        rng.choice(
            [None, *range(-2 * _SECONDS_PER_DAY, 3 * _SECONDS_PER_DAY, 7 * 3600)]
        ),
        rng.choice([None, math.nan, math.inf, 50.0, 61.5, 70.0]),
        lat=rng.choice([None, math.nan, 40.0, 40.0, 49.9, -0.1, 0.0, 89.0]),
        long=rng.choice([math.inf, 45.0, 45.0, 41.0, 179.0, -171.0]),
        cloud_coverage=rng.choice(
            [None, "", "  ", "Sunny", " sunny ", "CLOUDY", "Éclaircies"]
        ),
        precip=rng.choice([None, 0.0, 0.25]),
        wind_speed=rng.choice([None, math.nan, 4.0, 9.5]),
    )
