"""Schema drift detection for fields that lenient ingestion silently drops or sets to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from orbitlake import schemas
from orbitlake.functions.rows import lookup
from orbitlake.functions.times import utc_day
from orbitlake.operators.parsing import parse_objects

# Holds any JSON object, with values as JSON text. Unlike VARIANT, it accepts duplicate keys.
_JSON_OBJECT_TYPE = MapType(StringType(), StringType())

# Parsing into that map strips quotes, so strings are first prefixed with an identifying marker.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# Maps the first character of a parsed value to its JSON type. Anything else is a number.
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Regular expressions matching the simplest form of each JSON type.
_VALUE_PATTERNS = {
    "string": _STRING_PATTERN,
    "number": r"-?[0-9][0-9.eE+-]*+",
    "boolean": "(?:true|false)",
    "array": r"\[[^\]]*+\]",
    "object": r"\{\}",
}


def message_schema_drift(
    frames: DataFrame, schema: StructType = schemas.WIRE_MESSAGE
) -> DataFrame:
    """Count JSON objects by day, field and issue ('unknown', 'absent' or 'wrong_type').

    Checks top-level fields and one level of nested objects. Frames are first grouped by shape
    (field names and types), so each shape is validated only once per day.
    """
    # Most frames match the schema exactly. Filter them out with a regex to avoid parsing them.
    text = col("frame_value").cast("string")
    candidates = frames.filter(~text.rlike(rf"\A{_build_json_pattern(schema)}\z"))
    marked = regexp_replace(
        try_validate_utf8(text), _STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    parsed = parse_objects(
        candidates.withColumn("frame_value", marked), _JSON_OBJECT_TYPE
    )
    objects = parsed.dropna(subset="message")

    by_prefix = {"": (col("message"), schema)}
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested = _last_value(
                map_entries("message"), lit(_STRING_MARKER + field.name)
            )
            by_prefix[f"{field.name}."] = (
                from_json(nested, _JSON_OBJECT_TYPE),
                field.dataType,
            )
    shape = array(*(_field_types(fields) for fields, _ in by_prefix.values())).alias(
        "shape"
    )
    shapes = objects.groupBy(utc_day("frame_time").alias("day"), shape).agg(
        count("*").alias("frames"), F.min("frame_time").alias("first_seen")
    )

    issues = [
        _find_schema_issues(get("shape", i), expected_schema, prefix)
        for i, (prefix, (_, expected_schema)) in enumerate(by_prefix.items())
    ]
    distinct_issues = array_distinct(flatten(array_compact(array(*issues))))
    return (
        shapes.select("day", "frames", "first_seen", inline(distinct_issues))
        .dropna(subset="issue")
        .groupBy("day", "field_path", "issue")
        .agg(F.sum("frames").alias("frames"), F.min("first_seen").alias("first_seen"))
    )


def _field_types(fields: Column) -> Column:
    """Convert a parsed object to an array of (field name, JSON type) entries."""

    def to_type_entry(entry: Column) -> Column:
        dtype = coalesce(
            lookup(substring(entry["value"], 1, 1), _JSON_TYPES), lit("number")
        )
        return struct(
            substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("key"),
            when(entry["value"].isNotNull(), dtype).alias("value"),
        )

    return transform(map_entries(fields), to_type_entry)


def _last_value(entries: Column, key: Column) -> Column:
    """Return the last value for `key`, matching how ingestion resolves duplicate keys."""
    return try_element_at(F.filter(entries, lambda e: e["key"] == key), lit(-1))[
        "value"
    ]


def _find_schema_issues(
    actual_types: Column, schema: StructType, prefix: str
) -> Column:
    """Return a `field_path` and `issue` (null if valid) for each actual or expected field."""
    expected_types = {field.name: _json_type(field.dataType) for field in schema}

    def validate_field(name: Column) -> Column:
        actual = _last_value(actual_types, name)
        expected = lookup(name, expected_types)
        issue = (
            when(expected.isNull(), "unknown")
            .when(actual.isNull(), "absent")
            .when(actual != expected, "wrong_type")
        )
        return struct(
            concat(lit(prefix), name).alias("field_path"), issue.alias("issue")
        )

    return transform(
        array_union(actual_types["key"], lit(schema.names)), validate_field
    )


def _json_type(dtype: DataType) -> str:
    if isinstance(dtype, StructType | MapType):
        return "object"
    if isinstance(dtype, ArrayType):
        return "array"
    return dtype.typeName() if dtype.typeName() in ("string", "boolean") else "number"


def _build_json_pattern(dtype: DataType) -> str:
    if not isinstance(dtype, StructType):
        return _VALUE_PATTERNS[_json_type(dtype)]
    fields = (
        rf'"\Q{field.name}\E": ?{_build_json_pattern(field.dataType)}'
        for field in dtype
    )
    return r"\{" + ", ?".join(fields) + r"\}"
