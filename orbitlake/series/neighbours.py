"""Lag and as-of join operations with a bounded time tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lag,
    last,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from orbitlake.functions.rows import alias_columns
from orbitlake.functions.times import seconds_between
from orbitlake.series.slices import SLICE, Series, cumulative_frame


def with_previous(
    df: DataFrame, series: Series, columns: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Add `previous_time` and `previous_<column>` from the preceding row.

    They are null unless that row is at most `max_gap_s` older. Rows near the end of a slice are
    replicated into the next one, so a single shuffle is enough.
    """
    spark = df.sparkSession
    own_slice = series.slice_at(spark)
    replicated_df = df.withColumn(
        SLICE, explode(sequence(own_slice, series.slice_at(spark, max_gap_s)))
    )
    window = series.in_slice
    within_gap = (
        seconds_between(lag(series.time).over(window), series.time) <= max_gap_s
    )
    source_columns = {"time": series.time} | {name: name for name in columns}
    lag_columns = {
        f"previous_{name}": when(within_gap, lag(source).over(window))
        for name, source in source_columns.items()
    }
    return (
        series.spread(replicated_df)
        .select("*", *alias_columns(lag_columns))
        .filter(col(SLICE) == own_slice)
        .drop(SLICE)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    series: Series,
    tolerance_s: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same key at or before its time.

    With `forward`, match the earliest row at or after it. `match` is a struct of the right row's
    non-key columns, or null if no row lies within `tolerance_s`. The right side must be unique by
    key and time. Both sides are unioned and sorted instead of joined, so the work stays linear
    however many right rows fall within the tolerance.
    """
    spark = left.sparkSession
    keys, time = series.keys, series.time
    value_columns = [name for name in right.columns if name not in keys]
    candidates_df = series.with_slice(
        right.select(*keys, time, struct(*value_columns).alias("match"))
    )

    # Only a slice's last row (its first, with `forward`) can match a row in another slice.
    step, boundary_agg = (-1, min_by) if forward else (1, max_by)
    boundary_df = candidates_df.groupBy(*keys, SLICE).agg(
        boundary_agg("match", time).alias("match")
    )
    furthest_slice = series.slice_at(spark, step * tolerance_s)
    replicated_df = (
        boundary_df.withColumn(time, col("match")[time])
        .filter(furthest_slice != col(SLICE))
        .withColumn(SLICE, explode(sequence(col(SLICE) + step, furthest_slice)))
    )

    union_df = series.with_slice(left).unionByName(
        candidates_df.unionByName(replicated_df), allowMissingColumns=True
    )
    union_df = series.spread(union_df.withColumn("_is_left", isnull("match")))
    window = Window.partitionBy(*keys, SLICE).orderBy(
        desc(time) if forward else time, "_is_left"
    )
    within_tolerance = F.abs(seconds_between(col("match")[time], time)) <= tolerance_s
    return (
        union_df.withColumn(
            "match", last("match", ignorenulls=True).over(cumulative_frame(window))
        )
        .filter("_is_left")
        .select(*left.columns, when(within_tolerance, col("match")).alias("match"))
    )
