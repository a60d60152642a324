"""Exact percentiles of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    signum,
    when,
)

from orbitlake.functions.rows import alias_columns
from orbitlake.series.slices import cumulative_frame

# Each log-scale bucket spans a factor of e ** (1 / 4096), about 0.02%.
_BUCKETS_PER_LOG_UNIT = 4096
# Greater than -log(smallest positive double), so a bucket ID has the same sign as its values.
_LOG_SHIFT = 750


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, with one column per entry in `percentiles`.

    Each result is the value at ascending rank ceil(percent * n / 100). Keys must not be null, and
    values must be finite. A fine-grained histogram locates the bucket containing each rank, so
    only the distinct values in those buckets are sorted.
    """
    double_value = col(value).cast("double")
    magnitude = floor((log(F.abs(double_value)) + _LOG_SHIFT) * _BUCKETS_PER_LOG_UNIT)
    bucket = coalesce(signum(double_value).cast("long") * magnitude, lit(0))
    bucket_key = [*keys, "_band"]
    counts_df = (
        df.groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
        .withColumn("_band", bucket)
    )

    key_window = Window.partitionBy(*keys).orderBy("_band")
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = (
        counts_df.groupBy(*bucket_key)
        .agg(F.sum("_copies").alias("_in_band"))
        .select(
            "*",
            (
                F.sum("_in_band").over(cumulative_frame(key_window)) - col("_in_band")
            ).alias("_below"),
            F.sum("_in_band").over(full_frame).alias("_size"),
        )
    )
    ranks_in_bucket = {
        name: _rank(col("_size"), percent) - col("_below")
        for name, percent in percentiles.items()
    }
    contains_rank = reduce(
        or_, (rank.between(1, col("_in_band")) for rank in ranks_in_bucket.values())
    )

    running_count = F.sum("_copies").over(
        cumulative_frame(Window.partitionBy(*bucket_key).orderBy(value))
    )
    percentile_aggs = {
        name: F.min(when(rank.between(1, col("_reached")), col(value)))
        for name, rank in ranks_in_bucket.items()
    }
    return (
        counts_df.join(histogram_df.filter(contains_rank), bucket_key)
        .withColumn("_reached", running_count)
        .groupBy(*keys)
        .agg(*alias_columns(percentile_aggs))
    )


def _rank(row_count: Column, percent: int) -> Column:
    return greatest(ceil(row_count * percent / 100), lit(1))
