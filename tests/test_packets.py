"""Tests for the packet codec and payload audits. Corrupt packets are synthetic test data."""

import base64
import random
import struct
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import unbase64

from orbitlake import schemas
from orbitlake.operators import link, packets, payload_audits
from tests.building import CLOCK_EPOCH, at, make_message, make_packet, table, telemetry
from tests.comparing import collect_sorted_rows

NOON = datetime(2026, 4, 1, 12, tzinfo=UTC)


def payloads(spark, rows):
    columns = schemas.PACKET_INPUT.names
    return table(
        spark, (dict(zip(columns, ("A", *row))) for row in rows), schemas.PACKET_INPUT
    )


def test_encoding_matches_expected_bytes(spark):
    cases = {
        (100, 0, CLOCK_EPOCH, None): "0864C0000005000000000000",
        (100, 42, NOON, b"\0\1"): "0864C02A00072573000000000001",
        (101, 0, NOON - timedelta(microseconds=1), b"D"): "0865C0000006257205265BFF44",
        (
            2048 + 102,
            16384 + 5,
            NOON,
            struct.pack(">f", 42.5),
        ): "0866C0050009257300000000422A0000",
    }
    encoded_rows = collect_sorted_rows(
        packets.encode_packets(payloads(spark, cases)), "raw_b64"
    )
    assert {
        base64.b64decode(raw_b64).hex().upper() for (raw_b64,) in encoded_rows
    } == set(cases.values())


def test_unencodable_payloads_yield_rows_with_nulls(spark):
    rows = [
        (None, 1, NOON, b""),
        (1, 1, None, b""),
        (1, 1, CLOCK_EPOCH - timedelta(microseconds=1), b""),
        (1, 1, CLOCK_EPOCH + timedelta(days=65536), b""),
        (1, 1, NOON, bytes(65531)),
    ]
    encoded_df = packets.encode_packets(payloads(spark, rows))
    assert (
        collect_sorted_rows(encoded_df, "cds_day", "cds_ms", "raw_b64")
        == [(None, None, None)] * 5
    )


def test_encode_decode_round_trip(spark):
    rng = random.Random(4)
    rows = [
        (
            rng.randrange(2048),
            rng.randrange(16384),
            CLOCK_EPOCH + timedelta(milliseconds=rng.randrange(65536 * 86_400_000)),
            rng.randbytes(rng.choice([0, 1, 4, 100, 65530])),
        )
        for _ in range(200)
    ]
    encoded_df = packets.encode_packets(payloads(spark, rows))
    decoded_df = packets.with_headers(
        encoded_df.withColumn("raw_data", unbase64("raw_b64"))
    )
    columns = ("header_apid", "header_count", "packet_time", "user_data", "status")
    assert collect_sorted_rows(decoded_df, *columns) == sorted(
        (*row, "ok") for row in rows
    )


def test_many_duplicate_payloads_get_contiguous_sequence_counts(spark):
    rows = [
        (7, 16380, NOON, b""),
        *[(7, None, NOON, b"same")] * 25_000,
        (7, None, NOON, None),
    ]
    sequenced_df = packets.assign_sequence(payloads(spark, rows))
    expected = [(n, (16381 + n) % 16384, b"same" if n else None) for n in range(25_001)]
    assert (
        collect_sorted_rows(sequenced_df, "ordinal", "sequence_count", "user_data")
        == expected
    )


def test_packet_status_identifies_corruption_type(spark):
    valid_packet = make_packet(100, 5, b"\0\7")
    overrides = [{}, {"raw_data": None}, {"raw_data": valid_packet["raw_data"][:11]}]
    overrides += [
        {"raw_data": valid_packet["raw_data"][:13]},
        {"apid": 101},
        {"cds_ms": None},
    ]
    df = telemetry(
        spark,
        [make_message(packets=[valid_packet | override for override in overrides])],
    )
    statuses = [
        s
        for _, s in collect_sorted_rows(
            packets.packet_table(df), "packet_index", "status"
        )
    ]
    assert statuses == [
        "ok",
        "missing",
        "short",
        "bad_length",
        *["envelope_mismatch"] * 2,
    ]


def test_user_data_is_decoded_by_apid(spark):
    undecodable = ("undecodable", None, None, None, None)
    cases = {
        (100, b"\xff\xff"): ("housekeeping", 65535, None, None, None),
        (101, b"DOWNLINK:007"): ("downlink", None, 7, None, None),
        (101, " Fjörd".encode()): ("capture", None, None, " Fjörd", None),
        (102, struct.pack(">f", 42.5)): ("science", None, None, None, 42.5),
        (100, b"\0"): undecodable,
        (101, b"DOWNLINK:7\n"): undecodable,
        (101, b"DOWNLINK:" + b"1" * 19): undecodable,
        (101, b"\xc3"): undecodable,
        (101, b""): undecodable,
        (102, b"\x7f\x80\0\0"): undecodable,
        (103, b"ab"): undecodable,
    }
    df = telemetry(
        spark,
        [make_message(packets=[make_packet(apid, 0, data) for apid, data in cases])],
    )
    columns = (
        "packet_index",
        "kind",
        "image_count",
        "downlink_count",
        "target",
        "science_value",
    )
    assert [
        r[1:] for r in collect_sorted_rows(packets.payload_values(df), *columns)
    ] == list(cases.values())


def test_sequence_gaps_ignores_wraparound_and_detects_gaps_duplicates_and_resets(spark):
    sequence_counts = [16382, 16383, 0, 3, 3, 0]
    rows = [
        make_message(5000 * n, packets=[make_packet(100, count)])
        for n, count in enumerate(sequence_counts)
    ]
    gaps_df = link.sequence_gaps(telemetry(spark, rows + rows[:1] * 2))
    assert collect_sorted_rows(gaps_df, "timestamp_utc", "kind", "missing") == [
        (at(0), "duplicate", 0),
        (at(0), "duplicate", 0),
        (at(15_000), "gap", 2),
        (at(20_000), "duplicate", 0),
        (at(25_000), "reset", 0),
    ]


def test_payload_mix_audit_validates_packets_per_state(spark):
    cases = [
        ("ECLIPSE", [], None),
        ("NOMINAL", [100, 101, 102], None),
        ("DOWNLINK_PASS", [100, 101], None),
        ("BOOT", [5], None),
        ("SAFE_MODE", [100], "packets_while_idle"),
        ("NOMINAL", [], "missing_housekeeping"),
        ("DOWNLINK_PASS", [100], "missing_downlink"),
        ("NOMINAL", [100, 102, 101], "unexpected_packets"),
    ]
    rows = [
        make_message(n, s, [make_packet(a, 0) for a in apids])
        for n, (s, apids, _) in enumerate(cases)
    ]
    audit_df = payload_audits.payload_mix_audit(telemetry(spark, rows))
    expected = [(at(n), reason) for n, (_, _, reason) in enumerate(cases) if reason]
    assert collect_sorted_rows(audit_df, "timestamp_utc", "reason") == expected


def test_science_cadence_counts_only_nominal_messages(spark):
    schedule = "S" + "n" * 4 + "e" * 7 + "n" * 5 + "S" + "nnS"
    rows = [
        make_message(
            10 * n,
            "ECLIPSE" if step == "e" else "NOMINAL",
            [make_packet(102, 0)] * (step == "S"),
        )
        for n, step in enumerate(schedule)
    ]
    audit_df = payload_audits.science_cadence_audit(telemetry(spark, rows))
    assert collect_sorted_rows(audit_df) == [("A", at(200), at(170), 3, "early")]


def test_image_counter_audit_expects_increment_after_capture(spark):
    rows = [
        make_message(
            0, packets=[make_packet(100, 0, b"\0\4"), make_packet(101, 0, b"Delta")]
        ),
        make_message(1, packets=[make_packet(100, 1, b"\0\5")]),
        make_message(
            2,
            "DOWNLINK_PASS",
            [make_packet(100, 2, b"\0\6"), make_packet(101, 1, b"DOWNLINK:9")],
        ),
    ]
    assert collect_sorted_rows(
        payload_audits.image_counter_audit(telemetry(spark, rows))
    ) == [
        ("A", at(2), "counter_step", 5, 6),
        ("A", at(2), "downlink_count", 6, 9),
    ]
