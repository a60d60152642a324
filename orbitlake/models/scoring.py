"""Column expressions shared by the models."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, lit, struct


def square(value: Column) -> Column:
    """Return the square of a column."""
    return value * value


def argmin(costs: Mapping[str | int, Column]) -> Column:
    """Return the label with the lowest cost, breaking ties by the smallest label."""
    entries = [
        struct(costs[label].alias("cost"), lit(label).alias("label")) for label in costs
    ]
    return array_min(array(*entries))["label"]
