"""Helpers for the CCSDS space packets that carry payloads. Packet layout:

bytes 0-1   version (3 bits), type (1), secondary-header flag (1), APID (11)
bytes 2-3   sequence flags (2 bits), sequence count (14)
bytes 4-5   length field: the packet's length minus 7
bytes 6-7   whole days since 2000-01-01 12:00 UTC
bytes 8-11  milliseconds into that day
bytes 12-   user data
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    length,
    lit,
    pmod,
    unix_millis,
    when,
)

from orbitlake.functions.binary import encode_unsigned

HEADER_BYTES = 12
LENGTH_BIAS = 7
TELEMETRY_TYPE = "TM"
APID_BITS = 11
COUNT_BITS = 14
COUNT_MODULUS = 1 << COUNT_BITS

# Imaging packets whose text starts with this prefix report the number of images to downlink.
DOWNLINK_PREFIX = "DOWNLINK:"

_SECONDARY_HEADER_FLAG = 0x0800
_STANDALONE_FLAGS = 0xC000
_CLOCK_EPOCH_MS = 946_728_000_000
_MS_PER_DAY = 86_400_000


def to_packet_clock(time: Column | str) -> tuple[Column, Column]:
    """Convert a timestamp to packet clock (day, milliseconds). Days roll over at noon UTC."""
    elapsed_ms = unix_millis(time) - _CLOCK_EPOCH_MS
    return floor(elapsed_ms / _MS_PER_DAY), pmod(elapsed_ms, lit(_MS_PER_DAY))


def packet_clock_to_unix_millis(day: Column, millis: Column) -> Column:
    """Convert a packet clock value to milliseconds since the Unix epoch."""
    return day.cast("long") * _MS_PER_DAY + millis + _CLOCK_EPOCH_MS


def build_packet(
    apid: Column, sequence_count: Column, time: Column, user_data: Column
) -> Column:
    """Encode a packet, returning null if a header field is null or time or length is out of range.

    The APID and sequence count wrap to their bit widths. Null user data is treated as empty.
    """
    payload = coalesce(user_data, lit(b""))
    day, millis = to_packet_clock(time)
    return concat(
        encode_unsigned(pmod(apid, lit(1 << APID_BITS)) + _SECONDARY_HEADER_FLAG, 2),
        encode_unsigned(wrap_count(sequence_count) + _STANDALONE_FLAGS, 2),
        encode_unsigned(length(payload) + (HEADER_BYTES - LENGTH_BIAS), 2),
        encode_unsigned(day, 2),
        encode_unsigned(millis, 4),
        payload,
    )


def wrap_count(sequence_count: Column) -> Column:
    """Wrap a sequence count to the 14-bit counter range."""
    return pmod(sequence_count, lit(COUNT_MODULUS)).cast("int")


def count_step(previous_count: Column, current_count: Column) -> Column:
    """Return the counter increment; 1 means consecutive, including the 16383 to 0 wraparound."""
    return wrap_count(current_count.cast("long") - previous_count)


def classify_count_step(step: Column) -> Column:
    """Classify a counter step as 'duplicate', 'gap' or 'reset' (over half the counter range).

    Returns null for a step of 1.
    """
    return (
        when(step == 0, "duplicate")
        .when(step > COUNT_MODULUS // 2, "reset")
        .when(step > 1, "gap")
    )


def count_missing_packets(step: Column) -> Column:
    """Return the number of packets lost in a counter step, or 0 if the step is not a gap."""
    return when(step.between(2, COUNT_MODULUS // 2), step - 1).otherwise(0)
