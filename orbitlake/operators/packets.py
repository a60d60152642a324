"""Sequence, encode and decode space packets with DataFrame transforms that run in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    substring,
    timestamp_millis,
    try_validate_utf8,
    when,
)

from orbitlake import mission
from orbitlake.functions import packets as ccsds
from orbitlake.functions.binary import (
    extract_bit_field,
    encode_base64,
    float32_from_bits,
    read_unsigned,
)
from orbitlake.functions.copies import replicate_rows
from orbitlake.functions.numbers import is_true
from orbitlake.functions.rows import alias_columns, with_columns_computed_once
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import in_equal_slices, sum_before

INTACT = "ok"


def encode_packets(payloads: DataFrame) -> DataFrame:
    """Encode each payload that has a sequence count as a base64 packet with its wire envelope.

    Payloads that do not fit the packet format are retained with null clock fields and `raw_b64`.
    """
    apid = col("apid")
    sequence_count = col("sequence_count")
    timestamp = col("ts")
    packet = ccsds.build_packet(apid, sequence_count, timestamp, col("user_data"))
    day, millis = ccsds.to_packet_clock(timestamp)
    is_encoded = col("packet").isNotNull()
    return with_columns_computed_once(
        payloads.filter(sequence_count.isNotNull()), packet=packet
    ).select(
        "satellite_id",
        apid,
        sequence_count,
        timestamp,
        lit(ccsds.TELEMETRY_TYPE).alias("packet_type"),
        when(is_encoded, day).cast("int").alias("cds_day"),
        when(is_encoded, millis).cast("int").alias("cds_ms"),
        encode_base64(col("packet")).alias("raw_b64"),
    )


def assign_sequence(payloads: DataFrame) -> DataFrame:
    """Assign missing sequence counts per satellite and APID, ordered by timestamp, then content.

    Counts continue after the highest existing count, or start at 0. `ordinal` is the position in
    that order, and `sequence_count` the wrapped count. The result can be passed to `encode_packets`.
    """
    counter_key = ["satellite_id", "apid"]
    valid_payloads = payloads.dropna(subset=[*counter_key, "ts"])
    next_count = coalesce(F.max("sequence_count").cast("long") + 1, lit(0))
    start_counts = valid_payloads.groupBy(*counter_key).agg(next_count.alias("start"))
    distinct_payloads = (
        valid_payloads.filter(isnull("sequence_count"))
        .groupBy(*counter_key, "ts", "user_data")
        .agg(count("*").alias("copies"))
    )
    # Slicing by time would skew: a sender with an unset clock gives all payloads one timestamp.
    sliced, series = in_equal_slices(
        distinct_payloads, counter_key, ("ts", "user_data")
    )
    # Replicate the start count per slice so that this join has no hot key either.
    slice_key = [*counter_key, series.time]
    start_counts = sliced.select(*slice_key).distinct().join(start_counts, counter_key)
    with_offsets = sum_before(sliced, series, col("copies"), "earlier").join(
        start_counts, slice_key
    )
    ordinal = col("earlier") + col("copy")
    return replicate_rows(with_offsets, col("copies")).select(
        *counter_key,
        ordinal.alias("ordinal"),
        ccsds.wrap_count(col("start") + ordinal).alias("sequence_count"),
        "ts",
        "user_data",
    )


def prune_packet_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Prune the `payload_packets` structs to `fields`, so that scans skip the other packet fields.

    Catalyst only prunes an exploded array automatically when a single nested field is used.
    """
    field_arrays = (col("payload_packets")[name].alias(name) for name in fields)
    return messages.withColumn("payload_packets", arrays_zip(*field_arrays))


def explode_packets(messages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode `payload_packets` into one row per packet, with a zero-based `packet_index`.

    With `keep_empty`, a message without packets produces one row with null packet columns.
    """
    message_columns = [name for name in messages.columns if name != "payload_packets"]
    # For an inner explode, Catalyst would infer a non-empty filter that evaluates the array twice more.
    indexed_packet = posexplode_outer("payload_packets").alias("packet_index", "packet")
    packets = messages.select(*message_columns, indexed_packet).select(
        *message_columns, "packet_index", "packet.*"
    )
    return packets if keep_empty else packets.dropna(subset="packet_index")


def with_headers(packets: DataFrame) -> DataFrame:
    """Add each packet's decoded header, user data and a `status` validated against the envelope.

    The status is 'missing', 'short', 'bad_length', 'envelope_mismatch' or, if intact, 'ok'.
    """
    data = col("raw_data")
    size = F.length(data)
    has_full_header = size >= ccsds.HEADER_BYTES
    df = with_columns_computed_once(
        packets,
        _primary=when(has_full_header, read_unsigned(data, 0, 6)),
        _secondary=when(has_full_header, read_unsigned(data, 6, 6)),
    )
    primary = col("_primary")
    secondary = col("_secondary")
    apid = extract_bit_field(primary, 32, ccsds.APID_BITS)
    sequence_count = extract_bit_field(primary, 16, ccsds.COUNT_BITS)
    length = extract_bit_field(primary, 0, 16)
    day = extract_bit_field(secondary, 32, 16)
    millis = extract_bit_field(secondary, 0, 32)
    matches_envelope = (
        (apid == col("apid"))
        & (sequence_count == col("sequence_count"))
        & (day == col("cds_day"))
        & (millis == col("cds_ms"))
    )
    status = (
        when(data.isNull(), "missing")
        .when(~has_full_header, "short")
        .when(size != length + ccsds.LENGTH_BIAS, "bad_length")
        .when(is_true(matches_envelope), INTACT)
        .otherwise("envelope_mismatch")
    )
    return df.select(
        *packets.columns,
        status.alias("status"),
        apid.cast("int").alias("header_apid"),
        sequence_count.cast("int").alias("header_count"),
        length.cast("int").alias("length_field"),
        timestamp_millis(ccsds.packet_clock_to_unix_millis(day, millis)).alias(
            "packet_time"
        ),
        when(has_full_header, substring(data, ccsds.HEADER_BYTES + 1, size)).alias(
            "user_data"
        ),
    )


def with_payload_values(packets: DataFrame) -> DataFrame:
    """Add the payload `kind` and its decoded value to each packet from `with_headers`.

    Damaged packets, and those whose user data is invalid for their APID, are 'undecodable'.
    """
    data = col("user_data")

    def is_intact_with_apid(apid: int) -> Column:
        return (col("apid") == apid) & (col("status") == INTACT)

    df = with_columns_computed_once(
        packets,
        _count=when(
            is_intact_with_apid(mission.HOUSEKEEPING_APID) & (F.length(data) == 2),
            read_unsigned(data, 0, 2),
        ),
        _text=when(
            is_intact_with_apid(mission.IMAGING_APID),
            try_validate_utf8(data.cast("string")),
        ),
        _bits=when(
            is_intact_with_apid(mission.SCIENCE_APID) & (F.length(data) == 4),
            read_unsigned(data, 0, 4),
        ),
    )
    text = col("_text")
    is_downlink_report = text.startswith(ccsds.DOWNLINK_PREFIX)
    digits = regexp_extract(text, rf"\A{ccsds.DOWNLINK_PREFIX}([0-9]{{1,18}})\z", 1)
    values = {
        "image_count": col("_count").cast("int"),
        "downlink_count": when(is_downlink_report, digits.try_cast("long")),
        "target": when(~is_downlink_report & (text != ""), text),
        "science_value": float32_from_bits(col("_bits")),
    }
    kind = (
        when(isnotnull("image_count"), "housekeeping")
        .when(isnotnull("downlink_count"), "downlink")
        .when(isnotnull("target"), "capture")
        .when(isnotnull("science_value"), "science")
        .otherwise("undecodable")
    )
    return df.select(*packets.columns, *alias_columns(values)).withColumn("kind", kind)


def decode_payloads(messages: DataFrame, apid: int | None = None) -> DataFrame:
    """Return each intact packet with its message, header and values, optionally filtered by APID."""
    packets = explode_packets(messages)
    if apid is not None:
        packets = packets.filter(col("apid") == apid)
    return with_payload_values(with_headers(packets).filter(col("status") == INTACT))


def packet_table(telemetry: DataFrame) -> DataFrame:
    """Build the silver packet table: every packet with its status, header and user data."""
    return with_headers(explode_packets(telemetry)).select(
        *MESSAGE_KEY,
        "packet_index",
        "status",
        "header_apid",
        "header_count",
        "length_field",
        "packet_time",
        "user_data",
    )


def payload_values(telemetry: DataFrame) -> DataFrame:
    """Build the silver value table: the decoded payload of each intact packet."""
    return decode_payloads(telemetry).select(
        *MESSAGE_KEY,
        "packet_index",
        "apid",
        "kind",
        "image_count",
        "downlink_count",
        "target",
        "science_value",
    )
