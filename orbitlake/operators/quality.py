"""Data quality checks for the topic and bronze table: offset gaps, lag and invalid readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from orbitlake.functions.numbers import finite_or_null, is_finite
from orbitlake.functions.times import micros_between, utc_day
from orbitlake.operators.ingest import parse_accepted_frames
from orbitlake.operators.messages import merge_messages, message_day, reading
from orbitlake.schemas import ARRIVAL_ORDER, MESSAGE_KEY, READINGS
from orbitlake.series import (
    PER_PARTITION,
    exact_percentiles,
    in_equal_slices,
    max_before,
    runs,
)
from orbitlake.sources.scratch import cached


def bronze_quality_profile(telemetry: DataFrame) -> DataFrame:
    """Profile nulls, non-finite values, value range and affected satellites per reading and day."""
    aggregations = [
        struct(
            count_if(reading(name).isNull()).alias("nulls"),
            count_if(~is_finite(reading(name))).alias("non_finite"),
            F.min(finite_or_null(reading(name))).alias("low"),
            F.max(finite_or_null(reading(name))).alias("high"),
        ).alias(name)
        for name in READINGS
    ]
    # Aggregate to one row per satellite and day first, so there are fewer rows to unpivot.
    by_satellite = (
        telemetry.groupBy(message_day(), "satellite_id")
        .agg(count("*").alias("rows"), *aggregations)
        .unpivot(["day", "rows"], list(READINGS), "reading", "seen")
    )
    stats = col("seen")
    return by_satellite.groupBy("day", "reading").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(stats["nulls"]).alias("null_values"),
        F.sum(stats["non_finite"]).alias("non_finite"),
        F.min(stats["low"]).alias("min_value"),
        F.max(stats["high"]).alias("max_value"),
        count_if(stats["nulls"] + stats["non_finite"] > 0).alias("satellites_affected"),
    )


def message_conflicts(telemetry: DataFrame) -> DataFrame:
    """Return the readings that differ between duplicates of a message, with their value range.

    All other jobs resolve these conflicts by taking the minimum. This shows where that mattered.
    """
    ranges = {
        name: struct(
            F.min(finite_or_null(reading(name))).alias("least"),
            F.max(finite_or_null(reading(name))).alias("greatest"),
        )
        for name in READINGS
    }
    return (
        merge_messages(telemetry, copies=count("*"), **ranges)
        .filter(col("copies") > 1)
        .unpivot([*MESSAGE_KEY, "copies"], list(READINGS), "reading", "range")
        .select(*MESSAGE_KEY, "reading", "copies", "range.*")
        .filter(col("least") < col("greatest"))
    )


def frame_key_audit(frames: DataFrame) -> DataFrame:
    """Count frames not keyed by satellite ID, and partitions used, per satellite and topic.

    The broker partitions by key and preserves order only within a partition, so a satellite's
    messages are guaranteed to arrive in order only if it uses a single partition (`ordered`).
    """
    key = col("frame_key")
    by_partition = (
        parse_accepted_frames(frames, *MESSAGE_KEY)
        .groupBy("satellite_id", "topic", "frame_partition")
        .agg(
            count("*").alias("frames"),
            count_if(key.isNull()).alias("unkeyed"),
            count_if(key != col("satellite_id").cast("binary")).alias("miskeyed"),
        )
    )
    return by_partition.groupBy("satellite_id", "topic").agg(
        *(F.sum(name).alias(name) for name in ("frames", "unkeyed", "miskeyed")),
        count("*").alias("partitions"),
        (count("*") == 1).alias("ordered"),
    )


def topic_offset_gaps(frames: DataFrame) -> DataFrame:
    """Find gaps in each partition's offsets, which show data loss tolerated by the ingest job."""
    contiguous_ranges = runs(
        frames.select(*ARRIVAL_ORDER),
        PER_PARTITION,
        watch=("frame_time",),
        breaks=lambda previous, current: current["frame_offset"] - 1
        > previous["frame_offset"],
    )
    last_offset = col("last.frame_offset")
    next_offset = col("after.frame_offset")
    return contiguous_ranges.filter(next_offset.isNotNull()).select(
        *PER_PARTITION.keys,
        (last_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - last_offset - 1).alias("missing"),
        col("last.frame_time").alias("time_before"),
        col("after.frame_time").alias("time_after"),
    )


def ingest_lag_report(frames: DataFrame) -> DataFrame:
    """Report ingest lag, duplicates and out-of-order messages per satellite and day."""
    keys = ["satellite_id", "day"]
    accepted = parse_accepted_frames(frames, *MESSAGE_KEY).select(
        *MESSAGE_KEY, *ARRIVAL_ORDER
    )
    # A replay can give any number of frames the same timestamp, so slicing by time could skew.
    with cached(accepted):
        sliced, order = in_equal_slices(accepted, ["satellite_id"], ARRIVAL_ORDER)
    arrivals = sliced.withColumns(
        {
            "day": utc_day("frame_time"),
            "lag_us": micros_between("timestamp_utc", "frame_time"),
        }
    )
    event_time = col("timestamp_utc")
    counts = (
        max_before(arrivals, order, event_time, "newest")
        .groupBy(*keys)
        .agg(
            count("*").alias("frames"),
            count_if(event_time < col("newest")).alias("out_of_order"),
            F.max("lag_us").alias("max_lag_us"),
        )
    )
    new_message_counts = (
        arrivals.groupBy(*MESSAGE_KEY)
        .agg(F.min("day").alias("day"))
        .groupBy(*keys)
        .agg(count("*").alias("new"))
    )
    lags = exact_percentiles(
        arrivals, keys, "lag_us", {"median_lag_us": 50, "p99_lag_us": 99}
    )
    return (
        counts.join(new_message_counts, keys, "left")
        .join(lags, keys)
        .select(
            *keys,
            "frames",
            (col("frames") - coalesce("new", lit(0))).alias("repeated"),
            "out_of_order",
            "median_lag_us",
            "p99_lag_us",
            "max_lag_us",
        )
    )
