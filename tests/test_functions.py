"""Tests for column functions, using Python's standard library codecs as the reference."""

import base64
import math
import random
import struct
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from orbitlake.functions import binary, numbers, orbit, packets, times
from orbitlake.schemas import record
from tests.building import table
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Return a helper that applies a column function to values, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def apply(column_fn, values, data_type):
        rows = [{"place": index, "value": value} for index, value in enumerate(values)]
        input_df = table(spark, rows, record(place=LongType(), value=data_type))
        result_df = input_df.select("place", column_fn(col("value")).alias("result"))
        return [result for _, result in collect_sorted_rows(result_df)]

    return apply


def test_valid_wire_times_parse_to_utc(evaluate):
    cases = {
        "2026-04-06T07:58:22.761949+00:00": datetime(
            2026, 4, 6, 7, 58, 22, 761949, UTC
        ),
        "2026-04-06 07:58:22.5Z": datetime(2026, 4, 6, 7, 58, 22, 500000, UTC),
        "2026-04-06T01:00:00+07:00": datetime(2026, 4, 5, 18, tzinfo=UTC),
        "2026-04-06T23:00:00-03:30": datetime(2026, 4, 7, 2, 30, tzinfo=UTC),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
    }
    assert evaluate(times.parse_wire_time, cases, StringType()) == list(cases.values())


def test_invalid_wire_times_parse_to_null(evaluate):
    texts = [
        None,
        "",
        "2026",
        "12:00:00",
        "now",
        "2026-4-6",
        "2026-02-30",
        "0000-01-01",
    ]
    texts += [" 2026-04-06", "2026-04-06\n", "2026-04-06T", "2026-04-06T12:00"]
    texts += [
        "2026-04-06T24:00:00Z",
        "2026-04-06T12:00:60Z",
        "2026-04-06T12:00:00.1234567Z",
    ]
    texts += [
        "2026-04-06T12:00:00 UTC",
        "2026-04-06T12:00:00+0700",
        "2026-04-06T12:00:00+99:00",
    ]
    assert set(evaluate(times.parse_wire_time, texts, StringType())) == {None}


def test_format_wire_time_matches_python_isoformat(evaluate):
    rng = random.Random(1)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch + timedelta(microseconds=rng.randint(-(2**53), 2**56)) for _ in range(300)
    ]
    # Cover both DST transitions in the session time zone.
    for start in (datetime(2026, 3, 8, tzinfo=UTC), datetime(2026, 11, 1, tzinfo=UTC)):
        timestamps += [start + timedelta(minutes=30 * step) for step in range(24)]
    formatted = evaluate(times.format_wire_time, [*timestamps, None], TimestampType())
    assert formatted == [*(timestamp.isoformat() for timestamp in timestamps), None]


def test_utc_day_handles_pre_epoch_timestamps(evaluate):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [epoch - timedelta(microseconds=1), epoch, None]
    expected = [date(1969, 12, 31), date(1970, 1, 1), None]
    assert evaluate(times.utc_day, timestamps, TimestampType()) == expected


def test_floats_are_decoded_exactly(evaluate):
    rng = random.Random(2)
    bit_patterns = [
        0,
        1,
        0x7FFFFF,
        0x800000,
        0x7F7FFFFF,
        0x7F800000,
        0xFF800000,
        0x7FC00000,
    ]
    bit_patterns += [rng.getrandbits(32) for _ in range(5000)]
    floats = [struct.unpack(">f", bits.to_bytes(4))[0] for bits in bit_patterns]
    expected = [value if math.isfinite(value) else None for value in floats]
    assert evaluate(binary.float32_from_bits, bit_patterns, LongType()) == expected


def test_encode_unsigned_returns_null_when_out_of_range(evaluate):
    encoded = evaluate(
        lambda n: binary.encode_unsigned(n, 2), [0, 65535, 65536, -1], LongType()
    )
    assert encoded == [b"\0\0", b"\xff\xff", None, None]


def test_base64_has_no_line_breaks(evaluate):
    blobs = [random.Random(size).randbytes(size) for size in (0, 1, 2, 3, 57, 58, 5000)]
    expected = [base64.b64encode(blob).decode() for blob in blobs]
    assert evaluate(binary.encode_base64, blobs, BinaryType()) == expected


def test_decode_base64_requires_valid_or_omitted_padding(evaluate):
    cases = {
        "": b"",
        "QQ==": b"A",
        "QQ": b"A",
        "QUI": b"AB",
        " QU\r\nJD\t": b"ABC",
        "QQ=\n=": b"A",
    }
    cases |= dict.fromkeys(
        [None, "A", "QQ=", "!!!!", "QQ==QQ==", "Q-_Q", "====", "QUJD="]
    )
    assert evaluate(binary.decode_base64, cases, StringType()) == list(cases.values())


def test_difference_equal_to_tolerance_is_not_flagged(evaluate):
    differences = [28.12 - 28.01, 22.01 - 22.12, 0.1100004, 0.1100006, -0.12]
    flags = evaluate(
        lambda d: numbers.exceeds_tolerance(d, 0.11), differences, DoubleType()
    )
    assert flags == [False, False, False, True, True]


def test_angles_wrap_into_a_half_open_range(evaluate):
    angles = [180.0, -180.0, 359.5, -725.0, 1e-13]
    wrapped = evaluate(
        lambda angle: numbers.wrap_angle(angle, 360.0), angles, DoubleType()
    )
    assert wrapped == [-180.0, -180.0, -0.5, -5.0, 1e-13]


def test_counter_steps_are_classified_across_wraparound(evaluate):
    def describe_step(count):
        step = packets.count_step(lit(16383), count)
        return concat_ws(
            " ", packets.classify_count_step(step), packets.count_missing_packets(step)
        )

    descriptions = evaluate(describe_step, [16383, 0, 1, 8191, 8192], LongType())
    assert descriptions == ["duplicate 0", "0", "gap 1", "gap 8191", "reset 0"]


def test_orbit_zones(evaluate):
    phases = [
        0.0,
        0.05,
        0.1,
        0.64 * math.pi,
        math.pi,
        1.36 * math.pi,
        math.tau - 0.1,
        6.2,
    ]
    assert evaluate(orbit.in_eclipse, phases, DoubleType()) == [0, 0, 0, 1, 1, 1, 0, 0]
    assert evaluate(orbit.in_downlink, phases, DoubleType()) == [1, 1, 0, 0, 0, 0, 0, 1]


def test_leo_speed_matches_reference_and_latitude_is_bounded_by_inclination(evaluate):
    assert evaluate(orbit.orbital_speed, [550.0], DoubleType()) == [
        pytest.approx(7.589, abs=1e-3)
    ]
    phases = [step / 10 for step in range(63)]
    latitudes = evaluate(
        lambda p: orbit.ground_track_latitude(p, lit(53.0)), phases, DoubleType()
    )
    assert 52.9 < max(map(abs, latitudes)) <= 53
