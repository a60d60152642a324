"""Explicit schemas for all lakehouse records, declared once and never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map field names to data types in schema order, limited to `names` if any are given."""
    return {
        field.name: field.dataType
        for field in schema
        if not names or field.name in names
    }


def with_field(schema: DataType, path: str, data_type: DataType) -> StructType:
    """Return the schema with a field added, if missing, at a dotted path such as `power.bus_a`."""
    name, _, subpath = path.partition(".")
    if not isinstance(schema, StructType):
        raise ValueError(f"there is no struct to hold the field {path}")
    fields = get_field_types(schema)
    new_type = (
        with_field(fields.get(name), subpath, data_type) if subpath else data_type
    )
    if not subpath and fields.get(name, data_type) != data_type:
        raise ValueError(f"the field {name} exists with another type")
    return (
        schema if fields.get(name) == new_type else record(**fields | {name: new_type})
    )


def missing_fields(
    schema: StructType, target_schema: StructType
) -> dict[str, DataType]:
    """Return the dotted paths and types of the fields in `target_schema` but not in `schema`."""
    missing = {}
    for name, data_type in get_field_types(target_schema).items():
        if name not in schema.names:
            missing[name] = data_type
        elif isinstance(data_type, StructType):
            nested_missing = missing_fields(schema[name].dataType, data_type)
            missing |= {
                f"{name}.{path}": nested_missing[path] for path in nested_missing
            }
    return missing


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


READING_GROUPS = {
    "orbital": (
        "altitude_km",
        "latitude_deg",
        "longitude_deg",
        "velocity_km_s",
        "phase_rad",
    ),
    "power": ("battery_v", "solar_w", "consumption_w"),
    "thermal": ("cpu_temp_c", "battery_temp_c", "structure_temp_c"),
}
GROUP_OF_READING = {
    name: group for group, names in READING_GROUPS.items() for name in names
}
READINGS = tuple(GROUP_OF_READING)
SENSOR_READINGS = READING_GROUPS["power"] + READING_GROUPS["thermal"]

# Deduplication key: rows that match on it are duplicates or retransmissions of one message.
MESSAGE_KEY = ("satellite_id", "timestamp_utc")

# A frame's position in its topic, and the order in which frames reach a consumer.
FRAME_POSITION = ("topic", "frame_partition", "frame_offset")
ARRIVAL_ORDER = ("frame_time", *FRAME_POSITION)

PACKET_ENVELOPE = {
    "apid": IntegerType(),
    "sequence_count": IntegerType(),
    "packet_type": StringType(),
    "cds_day": IntegerType(),
    "cds_ms": IntegerType(),
}


def _build_telemetry_schema(
    time_type: DataType, **raw_packet_fields: DataType
) -> StructType:
    return record(
        satellite_id=StringType(),
        satellite_name=StringType(),
        timestamp_utc=time_type,
        state=StringType(),
        **{
            group: record(**_double_fields(*names))
            for group, names in READING_GROUPS.items()
        },
        payload_packets=ArrayType(record(**PACKET_ENVELOPE, **raw_packet_fields)),
    )


# Message schemas: the JSON wire format on the topic, and the bronze table row.
WIRE_MESSAGE = _build_telemetry_schema(StringType(), raw_b64=StringType())
TELEMETRY = _build_telemetry_schema(TimestampType(), raw_data=BinaryType())


def to_wire_schema(bronze_schema: StructType) -> StructType:
    """Derive the JSON message schema from a bronze table schema, including any added fields."""
    encoded_fields = get_field_types(WIRE_MESSAGE, "timestamp_utc", "payload_packets")
    fields = {
        name: data_type
        for name, data_type in get_field_types(bronze_schema).items()
        if name not in FRAME.names
    }
    return record(**fields | encoded_fields)


# A raw record read from a topic.
FRAME = record(
    frame_key=BinaryType(),
    frame_value=BinaryType(),
    topic=StringType(),
    frame_partition=IntegerType(),
    frame_offset=LongType(),
    frame_time=TimestampType(),
    time_type=IntegerType(),
)

APP_EVENT = record(
    user_id=LongType(), event=StringType(), status=StringType(), data=StringType()
)

WEATHER = record(
    datetime=TimestampType(),
    **_double_fields("temp", "lat", "long"),
    cloud_coverage=StringType(),
    **_double_fields("precip", "wind_speed"),
)

FLEET = record(
    satellite_id=StringType(),
    satellite_name=StringType(),
    **_double_fields(
        "altitude_km",
        "inclination_deg",
        "period_s",
        "tick_interval_s",
        "anomaly_probability",
    ),
)

STATE_PROFILE = record(
    state=StringType(),
    **_double_fields("solar_w", "solar_spread_w", "consumption_w", "battery_v_per_s"),
    **_double_fields("cpu_target_c", "cpu_rate"),
    **_double_fields("battery_target_c", "battery_rate"),
    **_double_fields("structure_target_c", "structure_rate"),
)

# A payload that is not yet framed as a packet.
PACKET_INPUT = record(
    satellite_id=StringType(),
    apid=IntegerType(),
    sequence_count=IntegerType(),
    ts=TimestampType(),
    user_data=BinaryType(),
)
