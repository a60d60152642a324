"""Parse raw telemetry frames into bronze rows, and rejected frames into dead-letter records.

Nothing here shuffles or keeps state, so each function supports both batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    isnull,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from orbitlake import schemas
from orbitlake.functions.binary import decode_base64
from orbitlake.functions.rows import with_columns_computed_once
from orbitlake.functions.times import parse_wire_time
from orbitlake.operators.parsing import filter_complete_records, parse_frames


def parse_telemetry(
    frames: DataFrame, *fields: str, message: StructType = schemas.WIRE_MESSAGE
) -> DataFrame:
    """Add typed message columns to every frame, including rejected frames.

    The raw timestamp string is preserved in `timestamp_text`. Pass `fields` to reduce parsing
    cost: only those fields, the satellite ID and the timestamp are converted.
    """
    selected_fields = {*schemas.MESSAGE_KEY, *(fields or message.names)}
    schema = StructType([field for field in message if field.name in selected_fields])
    parsed = parse_frames(frames, schema).withColumnRenamed(
        "timestamp_utc", "timestamp_text"
    )
    parsed = with_columns_computed_once(
        parsed, timestamp_utc=parse_wire_time(col("timestamp_text"))
    )
    if "payload_packets" in selected_fields:
        parsed = parsed.withColumn(
            "payload_packets", decode_packet_list(col("payload_packets"))
        )
    return parsed


def decode_packet_list(packets: Column) -> Column:
    """Replace each packet's `raw_b64` with decoded `raw_data`, which is null for invalid base64."""
    return transform(
        packets,
        lambda packet: struct(
            *(packet[name].alias(name) for name in schemas.PACKET_ENVELOPE),
            decode_base64(packet["raw_b64"]).alias("raw_data"),
        ),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed frames that have a satellite ID and a valid timestamp."""
    return filter_complete_records(parsed, schemas.MESSAGE_KEY)


def parse_accepted_frames(frames: DataFrame, *fields: str) -> DataFrame:
    """Parse frames with `parse_telemetry` and drop the rejected ones."""
    return accepted(parse_telemetry(frames, *fields))


def to_bronze(frames: DataFrame) -> DataFrame:
    """Return one bronze row per accepted frame, dropping the raw frame columns."""
    return parse_accepted_frames(frames).select(*schemas.TELEMETRY.names)


def deduplicate_by_arrival(messages: DataFrame) -> DataFrame:
    """Deduplicate accepted frames by message key, keeping the earliest arrival."""
    non_key_columns = [
        name for name in messages.columns if name not in schemas.MESSAGE_KEY
    ]
    earliest = min_by(struct(*non_key_columns), struct(*schemas.ARRIVAL_ORDER)).alias(
        "first"
    )
    return (
        messages.groupBy(*schemas.MESSAGE_KEY)
        .agg(earliest)
        .select(*schemas.MESSAGE_KEY, "first.*")
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a parsed frame, or null if it is accepted."""
    return (
        when(~col("is_object"), "malformed_json")
        .when(isnull("satellite_id"), "missing_id")
        .when(isnull("timestamp_utc"), "bad_timestamp")
    )


def dead_letters(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected frames with their original bytes, a `reason` and any `extra_columns`."""
    with_reason = parsed.select(
        *schemas.FRAME.names, rejection_reason().alias("reason"), *extra_columns
    )
    return with_reason.dropna(subset="reason")


def flatten_bronze(telemetry: DataFrame) -> DataFrame:
    """Flatten bronze rows into one column per reading, with packets as comma-separated hex."""
    packets = col("payload_packets")
    return telemetry.select(
        "satellite_id",
        "satellite_name",
        "timestamp_utc",
        "state",
        *(f"{group}.*" for group in schemas.READING_GROUPS),
        array_size(packets).alias("packet_count"),
        array_join(transform(packets["raw_data"], F.hex), ",", "-").alias(
            "packets_hex"
        ),
    )
