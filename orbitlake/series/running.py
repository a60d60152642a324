"""Running aggregates over a key's entire history.

Each slice is aggregated independently, the slice totals are accumulated per key, and the result
is joined back to the slices. The input is read twice, so materialise it if it is expensive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit

from orbitlake.series.slices import SLICE, Series, preceding_frame

_MIN_SLICE_SENTINEL = -(2**63)


def sum_before(rows: DataFrame, series: Series, value: Column, name: str) -> DataFrame:
    """Add column `name` with the sum of `value` over all preceding rows (0 for the first row)."""

    def add_null_safe(carry: Column, local: Column) -> Column:
        return coalesce(carry, lit(0)) + coalesce(local, lit(0))

    return _accumulate(rows, series, value, name, F.sum, add_null_safe)


def max_before(
    rows: DataFrame,
    series: Series,
    value: Column,
    name: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with the maximum `value` over all preceding rows (null for the first row).

    `initial` has the key columns and `name`, and seeds the result with history no longer in `rows`.
    """
    return _accumulate(rows, series, value, name, F.max, greatest, initial=initial)


def min_after(rows: DataFrame, series: Series, value: Column, name: str) -> DataFrame:
    """Add column `name` with the minimum `value` over all later rows (null for the last row)."""
    return _accumulate(rows, series, value, name, F.min, least, direction=desc)


def _accumulate(
    rows: DataFrame,
    series: Series,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    direction: Callable[[str], Column] = asc,
    initial: DataFrame | None = None,
) -> DataFrame:
    slice_key = [*series.keys, SLICE]
    sliced_df = series.with_slice(rows)

    totals_df = sliced_df.groupBy(*slice_key).agg(aggregate(value).alias(name))
    if initial is not None:
        seed_df = initial.select(
            *series.keys, lit(_MIN_SLICE_SENTINEL).alias(SLICE), name
        )
        totals_df = totals_df.unionByName(seed_df)
    key_window = preceding_frame(
        Window.partitionBy(*series.keys).orderBy(direction(SLICE))
    )
    carry_df = totals_df.select(
        *slice_key, aggregate(col(name)).over(key_window).alias("_carried")
    )

    order_by = [direction(column) for column in (series.time, *series.ties)]
    slice_window = preceding_frame(Window.partitionBy(*slice_key).orderBy(*order_by))
    local_df = series.spread(sliced_df).withColumn(
        "_local", aggregate(value).over(slice_window)
    )
    return local_df.join(carry_df, slice_key, "left").select(
        *rows.columns, combine(col("_carried"), col("_local")).alias(name)
    )
