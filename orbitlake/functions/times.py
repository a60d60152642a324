"""UTC date arithmetic, and timestamp parsing and formatting for wire messages."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, not system local time."""
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def timestamp_literal(time: datetime) -> Column:
    """Create a timestamp literal from a datetime, normalized with `as_utc`."""
    return lit(as_utc(time))


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing `time`, from the Unix epoch."""
    return floor(unix_seconds(time) / seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the Unix epoch."""
    return timestamp_seconds(time_bucket(time, seconds) * seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def second_of_day(time: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(time), lit(SECONDS_PER_DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_wire_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, returning null if invalid. The default time zone is UTC.

    A plain Spark cast also accepts year-only and time-only strings. The latter resolve to the
    current date, which would make replays non-deterministic.
    """
    text_with_zone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp_ltz")


def format_wire_time(time: Column | str) -> Column:
    """An instant as `2026-04-06T07:58:22.761949+00:00`; a fraction of zero is left out."""
    seconds = second_of_day(time)
    micros = pmod(unix_micros(time), lit(MICROS_PER_SECOND))
    time_parts = (
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds / 60) % 60,
        seconds % 60,
    )
    return concat(
        utc_day(time).cast("string"),
        lit("T"),
        concat_ws(":", *(_zero_pad(part, 2) for part in time_parts)),
        when(micros == 0, "").otherwise(concat(lit("."), _zero_pad(micros, 6))),
        lit("+00:00"),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
