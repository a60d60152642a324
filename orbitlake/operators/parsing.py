"""Lenient parsing of JSON topics for any message schema. Supports batch and streaming input."""

import secrets
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from orbitlake.schemas import get_field_types, record

_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_STRICT_JSON_OPTIONS = _LENIENT_JSON_OPTIONS | {"allowNonNumericNumbers": "false"}

# A random field name that producers cannot predict.
_SENTINEL = f"seal{secrets.token_hex(16)}"
_WRAPPED_COLUMN = f"{_SENTINEL}_text"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"NaN|-?(?:Infinity|(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
# Matches numbers Spark may have normalised when reading them as strings: 1.50 to 1.5, -0 to 0.
_NORMALISED_NUMBER_PATTERN = r'\A(?:0|-?\d++\.\d++(?:E-?\d++)?|"?-?Infinity"?)\z'
_UNQUOTED_NON_FINITE_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"NI-]++|-(?!I))*+)(?:NaN|-?Infinity)'
)


def parse_objects(frames: DataFrame, schema: DataType) -> DataFrame:
    """Add `message`: `frame_value` parsed as `schema`, or null unless it is one UTF-8 JSON object.

    `from_json` ignores trailing content after the first object. To detect it, each value is
    wrapped in an array with a trailing sentinel and accepted only if the array has exactly those
    two elements. The array's key and the sentinel cannot be forged, which prevents JSON injection.
    Valid values are parsed once; only type mismatches, syntax errors and numbers in string fields
    trigger a second pass.
    """
    text = try_validate_utf8(col("frame_value").cast("string"))
    wrap_expr = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    wrapped_frames = frames.withColumn(_WRAPPED_COLUMN, wrap_expr)
    wrapped_json = col(_WRAPPED_COLUMN)
    element_schema = schema
    if isinstance(schema, StructType):
        element_schema = record(**get_field_types(schema), **{_SENTINEL: StringType()})
    wrapper_schema = record(
        **{_SENTINEL: ArrayType(element_schema)}, flawed=StringType()
    )
    parsed = wrapped_frames.select(
        "*",
        inline(array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )

    quoted_json = _replace_values(
        wrapped_json, schema, StringType, rf"({_NUMBER_PATTERN})(?=\s*[,}}])", '"$2"'
    )
    needs_quoting = expr(
        _any_string_matches_sql(
            _NORMALISED_NUMBER_PATTERN, f"get({_SENTINEL}, 0)", schema
        )
    )
    needs_quoting &= octet_length(quoted_json) > octet_length(wrapped_json)
    is_valid_json = isnull("flawed") | _is_json(col("flawed"))

    # Python producers write unquoted NaN and Infinity. `allowNonNumericNumbers` would also parse the
    # string "NaN" as a number, so use it only as a fallback, after invalidating such strings.
    is_valid_lenient_json = _is_json(
        regexp_replace(wrapped_json, _UNQUOTED_NON_FINITE_PATTERN, "$1 0 ")
    )
    sanitised_json = _replace_values(
        quoted_json, schema, DoubleType, _STRING_PATTERN, "[$2]"
    )
    parsed_array = when(is_valid_json & ~needs_quoting, col(_SENTINEL)).when(
        is_valid_lenient_json,
        from_json(sanitised_json, wrapper_schema, _LENIENT_JSON_OPTIONS)[_SENTINEL],
    )
    validated = parsed.select(
        *frames.columns, explode(array(parsed_array)).alias(_SENTINEL)
    )
    is_single_object = (array_size(_SENTINEL) == 2) & get(_SENTINEL, 1)[
        _SENTINEL
    ].isNotNull()
    return validated.select(
        *frames.columns, when(is_single_object, get(_SENTINEL, 0)).alias("message")
    )


def parse_frames(frames: DataFrame, schema: StructType) -> DataFrame:
    """Add `is_object` and the parsed message fields to each frame.

    Field names are case-sensitive and unknown fields are ignored. A missing or wrongly typed field
    becomes null without affecting the others. An array with a wrongly typed element becomes null
    as a whole. Malformed input never fails the job.
    """
    if conflicts := sorted({*frames.columns, "is_object"}.intersection(schema.names)):
        raise ValueError(
            f"these message fields clash with columns of the frames: {conflicts}"
        )
    message = col("message")
    return parse_objects(frames, schema).select(
        *frames.columns,
        message.isNotNull().alias("is_object"),
        *(message[name].alias(name) for name in schema.names),
    )


def filter_complete_records(
    parsed: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Return the parsed rows that are JSON objects with all required fields."""
    return parsed.filter("is_object").dropna(subset=list(required_fields))


def _is_json(wrapped_json: Column) -> Column:
    return json_object_keys(wrapped_json).isNotNull()


def _any_string_matches_sql(pattern: str, value_sql: str, data_type: DataType) -> str:
    """Build a non-nullable SQL predicate for whether any string in `value_sql` matches `pattern`."""
    if isinstance(data_type, StructType):
        field_types = {
            f"{value_sql}.`{field.name.replace('`', '``')}`": field.dataType
            for field in data_type
        }
        return " OR ".join(
            [
                "false",
                *(
                    _any_string_matches_sql(pattern, *pair)
                    for pair in field_types.items()
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_predicate = _any_string_matches_sql(
            pattern, "element", data_type.elementType
        )
        return f"exists({value_sql}, element -> {element_predicate}) IS TRUE"
    return (
        f"rlike({value_sql}, r'{pattern}') IS TRUE"
        if isinstance(data_type, StringType)
        else "false"
    )


def _replace_values(
    text: Column, schema: DataType, target_type: type, pattern: str, replacement: str
) -> Column:
    """Replace matching JSON values of fields whose names the schema uses only for `target_type`."""
    fields = list(_all_fields(schema))
    names = {name for name, _ in fields} - {
        name for name, field_type in fields if type(field_type) is not target_type
    }
    if not names:
        return text
    name_pattern = "|".join(rf"\Q{name}\E" for name in sorted(names))
    return regexp_replace(
        text, rf'("(?:{name_pattern})"\s*+:\s*+)({pattern})', f"$1{replacement}"
    )


def _all_fields(data_type: DataType) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, ArrayType):
        yield from _all_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field.name, field.dataType
            yield from _all_fields(field.dataType)
