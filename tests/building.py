"""Builders for small, synthetic test inputs."""

import base64
import json
import struct
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orbitlake import schemas

# One minute before midnight, so most series cross both a time slice and a day boundary.
BASE_TIME = datetime(2026, 3, 31, 23, 59, tzinfo=UTC)
CLOCK_EPOCH = datetime(2000, 1, 1, 12, tzinfo=UTC)
TOPIC = "satellite-telemetry"

NOMINAL_READINGS = {
    "altitude_km": 550.0,
    "latitude_deg": 42.2238,
    "longitude_deg": 43.1454,
    "velocity_km_s": 7.589,
    "phase_rad": 1.0,
    "battery_v": 28.0,
    "solar_w": 150.0,
    "consumption_w": 90.0,
    "cpu_temp_c": 38.0,
    "battery_temp_c": 22.0,
    "structure_temp_c": -5.0,
}

# Expected behaviour of each satellite state, as rows of the state profile table.
STATE_PROFILES = [
    dict(zip(schemas.STATE_PROFILE.names, values))
    for values in (
        ("NOMINAL", 150, 5, 90, 0.0005, 38, 0.005, 22, 0.001, -5, 0.001),
        ("ECLIPSE", 0, 0, 90, -0.0005, -20, 0.001, -20, 0.001, -40, 0.001),
        ("SAFE_MODE", 120, 0, 20, 0.001, 25, 0.005, 18, 0.001, 0, 0.001),
        ("DOWNLINK_PASS", 150, 5, 105, 0.0005, 60, 0.01, 25, 0.001, 10, 0.001),
    )
]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after BASE_TIME."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from rows. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def telemetry(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a bronze telemetry DataFrame from messages."""
    return table(spark, rows, schemas.TELEMETRY)


def make_packet(
    apid: int, sequence_count: int, data: bytes = b"", seconds: float = 0
) -> dict:
    """Build a valid packet, encoded independently of the library under test."""
    elapsed = at(seconds) - CLOCK_EPOCH
    millis = elapsed % timedelta(days=1) // timedelta(milliseconds=1)
    header = struct.pack(
        ">4HI", 2048 + apid, 49152 + sequence_count, len(data) + 5, elapsed.days, millis
    )
    envelope = (apid, sequence_count, "TM", elapsed.days, millis)
    return dict(zip(schemas.PACKET_ENVELOPE, envelope), raw_data=header + data)


def make_message(
    seconds: float = 0,
    state: str | None = "NOMINAL",
    packets: Iterable[dict | None] | None = (),
    satellite: str = "A",
    **readings: float | None,
) -> dict:
    """Build a bronze row, using nominal values for any readings not given."""
    values = NOMINAL_READINGS | readings
    return {
        "satellite_id": satellite,
        "satellite_name": f"Bird {satellite}",
        "timestamp_utc": at(seconds),
        "state": state,
        **{
            group: {n: values[n] for n in names}
            for group, names in schemas.READING_GROUPS.items()
        },
        "payload_packets": None if packets is None else list(packets),
    }


def wire(row: dict | None = None, **overrides: object) -> bytes:
    """Serialize a bronze row to a JSON message, applying any field overrides."""
    row = row or make_message()

    def encode_packet(packet: dict | None) -> dict | None:
        if packet is None:
            return None
        data = packet["raw_data"]
        raw_b64 = None if data is None else base64.b64encode(data).decode()
        return {name: packet[name] for name in schemas.PACKET_ENVELOPE} | {
            "raw_b64": raw_b64
        }

    packets = row["payload_packets"]
    encoded_fields = {
        "timestamp_utc": row["timestamp_utc"].isoformat(),
        "payload_packets": packets and [encode_packet(packet) for packet in packets],
    }
    return json.dumps(row | encoded_fields | overrides).encode()


def make_frame(
    offset: int, value: bytes | None, seconds: float | None = None, partition: int = 0
) -> dict:
    """Build a frame. Its timestamp defaults to `offset` seconds after BASE_TIME."""
    sent_at = at(offset if seconds is None else seconds)
    return dict(
        zip(schemas.FRAME.names, (b"key", value, TOPIC, partition, offset, sent_at, 0))
    )


def frames(
    spark: SparkSession, values: Iterable[bytes | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of frames with consecutive offsets in one topic partition."""
    rows = (
        make_frame(offset, value) for offset, value in enumerate(values, first_offset)
    )
    return table(spark, rows, schemas.FRAME)


def weather(
    seconds: float | None = 0, temp: float | None = 70.0, **overrides: object
) -> dict:
    """Build a weather reading, applying any field overrides."""
    time = None if seconds is None else at(seconds)
    return (
        dict(zip(schemas.WEATHER.names, (time, temp, 41.0, 44.0, "Sunny", 0.0, 3.0)))
        | overrides
    )
