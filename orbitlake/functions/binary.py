"""Big-endian number and base64 codecs for binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    conv,
    lit,
    lpad,
    regexp_replace,
    replace,
    shiftright,
    substring,
    try_to_binary,
    unhex,
    when,
)


def read_unsigned(data: Column, offset: int, num_bytes: int) -> Column:
    """Read an unsigned integer of `num_bytes` bytes (at most 7) at the zero-based `offset`."""
    return conv(F.hex(substring(data, offset + 1, num_bytes)), 16, 10).cast("long")


def encode_unsigned(value: Column, num_bytes: int) -> Column:
    """Encode an integer in `num_bytes` bytes (at most 7); null if it is negative or overflows."""
    in_range = value.between(0, 256**num_bytes - 1)
    return when(in_range, unhex(lpad(F.hex(value), 2 * num_bytes, "0")))


def extract_bit_field(value: Column, shift: int, width: int) -> Column:
    """Extract `width` bits starting at bit `shift`, where bit 0 is the least significant."""
    return shiftright(value, shift).bitwiseAND((1 << width) - 1)


def float32_from_bits(bits: Column) -> Column:
    """Decode an IEEE 754 single-precision float exactly, returning null for NaN and infinities."""
    sign = 1 - 2 * extract_bit_field(bits, 31, 1)
    exponent = extract_bit_field(bits, 23, 8)
    fraction = extract_bit_field(bits, 0, 23)
    subnormal = fraction * 2.0**-149
    normal = (fraction + (1 << 23)) * F.pow(lit(2.0), exponent - 150)
    return sign * when(exponent == 0, subnormal).when(exponent < 255, normal)


def encode_base64(data: Column) -> Column:
    """Encode as padded standard base64, removing the line breaks Spark inserts in long values."""
    return replace(base64(data), lit("\r\n"), lit(""))


def decode_base64(text: Column) -> Column:
    """Decode correctly padded or unpadded standard base64, returning null for anything else.

    Whitespace is ignored. Spark already ignores it everywhere except inside the padding.
    """
    candidates = (text, regexp_replace(text, r"\s", ""))
    return coalesce(
        *(try_to_binary(candidate, lit("base64")) for candidate in candidates)
    )
