"""Serialisation of table rows to keyed UTF-8 JSON records for publishing to a topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from orbitlake import schemas
from orbitlake.functions.binary import encode_base64
from orbitlake.functions.numbers import finite_or_null
from orbitlake.functions.times import format_wire_time

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
}


def to_keyed_records(df: DataFrame, key_column: str) -> DataFrame:
    """Serialise each row to a `key` (`key_column` as text) and a `value` (the row as JSON).

    Null fields are included. NaN and infinities become null because JSON cannot represent them.
    Timestamps are in UTC with microsecond precision.
    """
    return df.select(*_key_and_value(key_column, df.schema))


def to_wire_records(telemetry: DataFrame) -> DataFrame:
    """Serialise bronze rows to wire messages, keyed by satellite, that round-trip on ingestion.

    Each record's `timestamp` is the message time, so replaying from a directory keeps time order.
    """
    packets = transform(
        "payload_packets",
        lambda p: p.withField("raw_b64", encode_base64(p["raw_data"])).dropFields(
            "raw_data"
        ),
    )
    messages = telemetry.select(*schemas.TELEMETRY.names).withColumns(
        {
            "timestamp": col("timestamp_utc"),
            "timestamp_utc": format_wire_time("timestamp_utc"),
            "payload_packets": packets,
        }
    )
    message_schema = messages.drop("timestamp").schema
    return messages.select(*_key_and_value("satellite_id", message_schema), "timestamp")


def _key_and_value(key_column: str, schema: StructType) -> tuple[Column, Column]:
    fields = [_json_safe(col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema]
    return (
        col(key_column).cast("string").cast("binary").alias("key"),
        to_json(struct(*fields), _JSON_OPTIONS).cast("binary").alias("value"),
    )


def _json_safe(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DoubleType | FloatType):
        return finite_or_null(value)
    if not _contains_floats(dtype):
        return value
    if isinstance(dtype, ArrayType):
        return transform(value, lambda element: _json_safe(element, dtype.elementType))
    if isinstance(dtype, MapType):
        return transform_values(value, lambda _, v: _json_safe(v, dtype.valueType))
    fields = [_json_safe(value[f.name], f.dataType).alias(f.name) for f in dtype]
    return when(value.isNotNull(), struct(*fields))


def _contains_floats(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_contains_floats(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _contains_floats(dtype.elementType)
    if isinstance(dtype, MapType):
        return _contains_floats(dtype.valueType)
    return isinstance(dtype, DoubleType | FloatType)
