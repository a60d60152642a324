"""Numeric helpers for sensor readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, when

_INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, returning null for null input.

    NaN fails the check because Spark orders it above infinity.
    """
    return F.abs(value) < _INFINITY


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def wrap_angle(angle: Column, period: float) -> Column:
    """Wrap an angle to [-period / 2, period / 2). Angles already in range lose no precision."""
    remainder = angle % period
    return remainder - period * floor((remainder + period / 2) / period)


def noise_threshold(tolerance: float) -> float:
    """Return the smallest difference that exceeds `tolerance` when rounded to six decimals."""
    return round(tolerance + 5e-7, 7)


def exceeds_tolerance(difference: Column, tolerance: float) -> Column:
    """Check whether the absolute difference, rounded to six decimals, exceeds the tolerance.

    Readings are decimal, so floating-point error must not cause a difference equal to the
    tolerance to be flagged.
    """
    return F.abs(difference) >= noise_threshold(tolerance)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))
