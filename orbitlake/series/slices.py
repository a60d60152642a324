"""Grouping, ordering and partitioning of series into slices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, floor, lit, spark_partition_id

from orbitlake.functions.times import SECONDS_PER_HOUR
from orbitlake.sources.scratch import materialise

SLICE = "_slice"

# Session config key for the slice width. The one-hour default holds 180,000 messages at 50 Hz.
SLICE_SETTING = "spark.orbitlake.sliceSeconds"


@dataclass(frozen=True)
class Series:
    """A series of rows grouped by `keys` and ordered by `time`, with `ties` as tie-breakers.

    Keys and time must not be null. The time column is a timestamp or, for logs, an integer such as
    an offset. `slice_width` is in seconds, or in that integer's unit, and defaults to the session
    config.
    """

    keys: tuple[str, ...] = ("satellite_id",)
    time: str = "timestamp_utc"
    ties: tuple[str, ...] = ()
    slice_width: int | None = None

    def slice_at(self, spark: SparkSession, shift: int = 0) -> Column:
        """Return the ID of the slice containing a row's time plus `shift`."""
        width = self.slice_width or int(
            spark.conf.get(SLICE_SETTING, str(SECONDS_PER_HOUR))
        )
        if width <= 0:
            raise ValueError("the slice width must be positive")
        # Spark infers no null filters on a non-nullable column, so its shuffle can be reused.
        return coalesce(floor((col(self.time).cast("long") + shift) / width), lit(0))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column."""
        return df.withColumn(SLICE, self.slice_at(df.sparkSession))

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by key and slice.

        Without an explicit repartition, Spark would reuse an existing partitioning by key alone.
        """
        return sliced_df.repartition(*self.keys, SLICE)

    @property
    def in_slice(self) -> WindowSpec:
        """The window partitioned by key and slice, ordered by time and tie-breakers."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.time, *self.ties)


PER_SATELLITE = Series()

# A topic partition's frames by offset. Offsets are unique, so the width caps a slice's row count.
PER_PARTITION = Series(("topic", "frame_partition"), "frame_offset", slice_width=16_384)


def in_equal_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Series]:
    """Range-partition the rows into similarly sized slices and return them with their `Series`.

    Use this when any number of rows can share a time. The range boundaries are sampled and would
    change if recomputed, so the result is materialised.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialise(partitioned_df), Series(
        tuple(keys), "_range", tuple(order_by), slice_width=1
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
