"""Helpers for reshaping rows without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, create_map, inline, lit, struct, try_element_at


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumn`, Catalyst inlines the expression into every downstream filter that uses it.
    Filters on a generator's output cannot be pushed down, so a single-row generator prevents this.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))


def one_row_each(
    rows: DataFrame,
    keep: Sequence[str],
    label: str,
    variants: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each input row into one row per variant.

    The output has the `keep` columns, the variant name in `label`, and the variant's columns.
    """
    values = [
        struct(*alias_columns(columns)).alias(name)
        for name, columns in variants.items()
    ]
    return rows.unpivot(list(keep), values, label, "_variant").select(
        *keep, label, "_variant.*"
    )


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small, non-empty Python mapping, returning null if it is missing."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), key)
