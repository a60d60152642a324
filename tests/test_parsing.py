"""Tests for parsing frames into bronze rows. Malformed payloads are synthetic test data."""

import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.types import ArrayType, StructType

from orbitlake import schemas
from orbitlake.operators import ingest
from orbitlake.operators.drift import message_schema_drift
from orbitlake.operators.parsing import parse_frames
from orbitlake.sources.datasets import Dataset
from tests.building import frames, make_message, make_packet, wire
from tests.comparing import assert_same_rows, collect_records, collect_sorted_rows

VALID_PAYLOAD = wire()
INVALID_PAYLOADS_BY_REASON = {
    "malformed_json": [
        None,
        b"",
        b"  ",
        b"null",
        b"17",
        b'"text"',
        b"[%s]" % VALID_PAYLOAD,
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + b"}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + b" and more",
        VALID_PAYLOAD + b',"x":1',
        b'17,"message":' + VALID_PAYLOAD,
        VALID_PAYLOAD + b',"closed":true} junk',
        VALID_PAYLOAD + b',"message":' + wire(satellite_id="B"),
        VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        VALID_PAYLOAD + b",{}]} junk",
        VALID_PAYLOAD + b',{}],"x":[1',
        VALID_PAYLOAD.replace(b"28.0", b"1NaN"),
        VALID_PAYLOAD.replace(b"28.0", b"-NaN"),
        VALID_PAYLOAD.replace(b"28.0", b"+Infinity"),
        VALID_PAYLOAD.replace(b'"A"', b"01.5"),
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"28.0", b"28.0x"),
        VALID_PAYLOAD.replace(b"28.0", b"oops"),
        VALID_PAYLOAD.replace(b"Bird", b"\xff\xfe"),
    ],
    "missing_id": [
        b"{}",
        wire(satellite_id=None),
        VALID_PAYLOAD.replace(b"satellite_id", b"Satellite_ID"),
    ],
    "bad_timestamp": [
        wire(timestamp_utc=timestamp)
        for timestamp in (None, "2026", "12:00:00", 1775000000)
    ],
}


def parse_to_row(spark, value):
    (row,) = collect_records(ingest.to_bronze(frames(spark, [value])))
    return row


def test_valid_message_round_trips(spark):
    message = make_message(
        0.761949,
        packets=[make_packet(100, 42, b"\0\1"), make_packet(101, 16383, b"Delta")],
    )
    assert parse_to_row(spark, wire(message)) == message


def test_bronze_rows_have_the_declared_schema(spark):
    schema = ingest.to_bronze(frames(spark, [])).schema
    assert schema.simpleString() == schemas.TELEMETRY.simpleString()


@pytest.mark.parametrize("reason", INVALID_PAYLOADS_BY_REASON)
def test_dead_letters_include_raw_bytes_and_reason(spark, reason):
    parsed_df = ingest.parse_telemetry(
        frames(spark, INVALID_PAYLOADS_BY_REASON[reason])
    )
    dead_letters = collect_sorted_rows(
        ingest.dead_letters(parsed_df), "frame_offset", "frame_value", "reason"
    )
    assert dead_letters == [
        (offset, value, reason)
        for offset, value in enumerate(INVALID_PAYLOADS_BY_REASON[reason])
    ]
    assert ingest.accepted(parsed_df).isEmpty()


def test_accepts_unusual_ids_states_and_json_formatting(spark):
    assert parse_to_row(spark, wire(satellite_id=61))["satellite_id"] == "61"
    assert parse_to_row(spark, wire(satellite_id=""))["satellite_id"] == ""
    assert parse_to_row(spark, wire(state=True))["state"] == "true"
    pretty_json = json.dumps(
        json.loads(wire(debug="x" * 200_000)), indent=2, sort_keys=True
    )
    assert parse_to_row(spark, f"\n {pretty_json} \n".encode()) == make_message()


@pytest.mark.parametrize(
    "wrong", ["28.0", "NaN", "-Infinity", "", True, [28.0], {"v": 28.0}]
)
def test_reading_type_mismatch_nulls_only_that_field(spark, wrong):
    packets = [make_packet(100, 1)]
    assert parse_to_row(
        spark, wire(make_message(packets=packets, battery_v=wrong))
    ) == make_message(packets=packets, battery_v=None)


@pytest.mark.parametrize("field", ["orbital", "payload_packets"])
@pytest.mark.parametrize("wrong", ["offline", 3, False])
def test_struct_or_array_type_mismatch_nulls_only_that_field(spark, field, wrong):
    assert parse_to_row(spark, wire(**{field: wrong})) == make_message() | {field: None}


def test_parses_unquoted_nan_and_infinity_from_python_producers(spark):
    message = make_message(battery_v=math.nan, solar_w=-math.inf, consumption_w="n/a")
    power = parse_to_row(spark, wire(message))["power"]
    assert math.isnan(power["battery_v"])
    assert (power["solar_w"], power["consumption_w"]) == (-math.inf, None)


def test_strings_are_not_coerced_when_payload_has_unquoted_nan(spark):
    row = parse_to_row(
        spark, wire(make_message(state="NaN", battery_v=math.nan, solar_w="Infinity"))
    )
    assert math.isnan(row["power"]["battery_v"])
    assert row["state"] == "NaN"
    assert (row["power"]["solar_w"], row["power"]["consumption_w"]) == (None, 90)


def test_numeric_literal_in_string_field_is_preserved(spark):
    literals = [
        "12345678.5",
        "1.50",
        "-0",
        "0",
        "1e3",
        "-1E-7",
        "1e999",
        "9" * 30,
        "NaN",
    ]
    payloads = [VALID_PAYLOAD.replace(b'"A"', literal.encode()) for literal in literals]
    rows = ingest.to_bronze(frames(spark, payloads)).collect()
    assert [row.satellite_id for row in rows] == literals


def test_numeric_literal_in_packet_string_field_does_not_affect_other_fields(spark):
    power = {"battery_v": "NaN", "solar_w": 2.50}
    packets = [None, {"packet_type": "?"}]
    payload = wire(state="1.50", power=power, payload_packets=packets)
    row = parse_to_row(spark, payload.replace(b'"?"', b"2.500"))
    assert [packet["packet_type"] for packet in row["payload_packets"]] == [
        None,
        "2.500",
    ]
    assert row["power"] == {"battery_v": None, "solar_w": 2.5, "consumption_w": None}
    assert row["state"] == "1.50"


def test_numeric_literals_are_preserved_in_nested_arrays_with_escaped_field_names(
    spark,
):
    schema = StructType.fromDDL("element array<array<struct<`a.b``c`: string>>>")
    payloads = [b'{"element": [null, [{"a.b`c": "x"}, {"a.b`c": 1.50}]]}', b"{}"]
    nested_row, empty_row = parse_frames(frames(spark, payloads), schema).collect()
    assert nested_row.element == [None, [("x",), ("1.50",)]]
    assert empty_row.is_object and empty_row.element is None


def test_null_and_invalid_packets_keep_their_array_positions(spark):
    invalid_packets = [None, {"apid": "1", "cds_ms": 2**31, "raw_b64": "QQ="}]
    row = parse_to_row(
        spark, wire(payload_packets=[*invalid_packets, {"apid": 100, "raw_b64": "QQ"}])
    )
    null_fields = dict.fromkeys([*schemas.PACKET_ENVELOPE, "raw_data"])
    assert row["payload_packets"] == [null_fields] * 2 + [
        null_fields | {"apid": 100, "raw_data": b"A"}
    ]


@pytest.mark.parametrize("wrong", [7, "", '{"apid": 1}', [], [{"apid": 1}], False])
def test_non_object_element_nulls_only_its_array(spark, wrong):
    fields = json.loads(
        wire(payload_packets=[{"apid": 1}, wrong, {"apid": 2, "state": "x"}])
    )
    expected = make_message(packets=None)
    assert parse_to_row(spark, json.dumps(fields, sort_keys=True).encode()) == expected


class RawJsonNumber(str):
    """The original text of a JSON numeric literal."""


def typed(value, data_type):
    """Convert a parsed JSON value to the value expected for a Spark data type."""
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            {f.name: typed(value.get(f.name), f.dataType) for f in data_type}
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        is_valid = isinstance(value, list) and all(
            isinstance(item, dict | None) for item in value
        )
        return (
            [typed(item, data_type.elementType) for item in value] if is_valid else None
        )
    if data_type.typeName() == "string":
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )
    if data_type.typeName() == "double":
        return float(value) if isinstance(value, RawJsonNumber) else None
    is_integer = isinstance(value, RawJsonNumber) and re.fullmatch(r"-?\d+", value)
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None


def test_relay_frame_parsing_matches_python_reference(spark, data_root):
    relay_df = Dataset(spark, str(data_root / "sf0.1")).relay_topic.read()
    for row in collect_records(parse_frames(relay_df, schemas.WIRE_MESSAGE)):
        message = as_object(row["frame_value"] or b"", RawJsonNumber)
        assert row["is_object"] == (message is not None)
        expected = typed(message or {}, schemas.WIRE_MESSAGE)
        assert_same_rows([[row[name] for name in expected]], [list(expected.values())])


def test_rejects_schema_that_collides_with_frame_columns(spark):
    with pytest.raises(ValueError, match="topic"):
        parse_frames(frames(spark, []), schemas.FRAME)


def generate_mutated_payloads():
    """Return every truncation of a valid payload, plus random and hand-picked mutations."""
    rng = random.Random(3)
    payload = wire(
        make_message(packets=[make_packet(100, 1, b"ab"), make_packet(101, 2)])
    )
    mutations = [payload[:length] for length in range(len(payload) + 1)]
    for _ in range(6000):
        offset = rng.randrange(len(payload))
        noise = bytes(rng.choices(b"{}[]\",:\\ \t\n0-.ex'\xc3", k=rng.randrange(3)))
        mutations.append(
            payload[:offset] + noise + payload[offset + rng.randrange(3) :]
        )
    for old, new in [
        (b'"apid": 100', b'"apid": 100, "apid": 100'),
        (b'"solar_w"', b'"battery_v"'),
        (b"28.0", b"NaN"),
        (b"28.0", b"1e999"),
        (b"28.0", b"9" * 50),
    ]:
        mutations += [
            payload.replace(old, new),
            payload.replace(old, new).replace(b"state", b"State"),
        ]
    return mutations


def as_object(value, number=None):
    """Parse bytes with Python's JSON parser, returning None unless they hold a valid object."""
    try:
        parsed = json.loads(
            value.decode(), parse_int=number, parse_float=number, parse_constant=number
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_is_object_matches_python_json_parser(spark):
    parsed_df = parse_frames(
        frames(spark, generate_mutated_payloads()), schemas.WIRE_MESSAGE
    )
    actual = collect_sorted_rows(parsed_df, "frame_value", "is_object")
    assert [
        value for value, is_object in actual if is_object == (as_object(value) is None)
    ] == []


def test_schema_drift_matches_python_reference(spark):
    def find_issues(fields, expected_types, prefix=""):
        for name in fields.keys() | expected_types.keys():
            if name not in expected_types:
                yield prefix + name, "unknown"
            elif fields.get(name) is None:
                yield prefix + name, "absent"
            elif type(fields[name]) not in expected_types[name]:
                yield prefix + name, "wrong_type"
            elif name in schemas.READING_GROUPS:
                reading_types = dict.fromkeys(
                    schemas.READING_GROUPS[name], (int, float)
                )
                yield from find_issues(fields[name], reading_types, f"{name}.")

    payloads = generate_mutated_payloads()
    top_level_types = {
        name: (type(value),) for name, value in json.loads(VALID_PAYLOAD).items()
    }
    objects = filter(None, map(as_object, payloads))
    expected = Counter(
        issue for fields in objects for issue in find_issues(fields, top_level_types)
    )
    drift_df = (
        message_schema_drift(frames(spark, payloads))
        .groupBy("field_path", "issue")
        .sum("frames")
    )
    assert {
        (path, issue): count for path, issue, count in collect_sorted_rows(drift_df)
    } == dict(expected)


def test_schema_drift_counts_each_issue_once_per_frame(spark):
    payloads = [
        VALID_PAYLOAD,
        VALID_PAYLOAD[:-1] + b', "extra": [], "extra": []}',
        wire(satellite_id=7, state=None, orbital=[1]),
        wire(power={"battery_v": "28", "solar_w": 1, "Consumption_W": 2}),
        b"[1]",
    ]
    actual = collect_sorted_rows(
        message_schema_drift(frames(spark, payloads)), "field_path", "issue", "frames"
    )
    assert actual == [
        ("extra", "unknown", 1),
        ("orbital", "wrong_type", 1),
        ("power.Consumption_W", "unknown", 1),
        ("power.battery_v", "wrong_type", 1),
        ("power.consumption_w", "absent", 1),
        ("satellite_id", "wrong_type", 1),
        ("state", "absent", 1),
    ]
