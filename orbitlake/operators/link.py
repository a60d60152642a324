"""Link quality metrics: packet loss and clock drift from sequence counts and packet clocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, unix_millis

from orbitlake.functions.copies import replicate_rows
from orbitlake.functions.packets import (
    packet_clock_to_unix_millis,
    count_step,
    count_missing_packets,
    classify_count_step,
)
from orbitlake.functions.rows import one_row_each
from orbitlake.operators.messages import message_day
from orbitlake.operators.packets import (
    INTACT,
    prune_packet_fields,
    explode_packets,
    with_headers,
)
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import Measure, Series, runs
from orbitlake.series.runs import Point

# Each satellite keeps a separate sequence counter per APID.
COUNTER_KEY = ("satellite_id", "apid")


def extract_sequenced_packets(messages: DataFrame) -> DataFrame:
    """Return the packets that have an APID and a sequence count, without validating their bytes."""
    return explode_packets(messages).dropna(subset=["apid", "sequence_count"])


def sequence_gaps(telemetry: DataFrame) -> DataFrame:
    """Return one row per out-of-sequence packet, classified as a duplicate, gap or reset."""
    by_counter = Series(COUNTER_KEY, ties=("packet_index", "sequence_count"))
    packets = (
        extract_sequenced_packets(
            prune_packet_fields(telemetry, "apid", "sequence_count")
        )
        .groupBy(*COUNTER_KEY, by_counter.time, *by_counter.ties)
        .agg((count("*") - 1).alias("repeats"))
    )
    sequence_runs = runs(
        packets,
        by_counter,
        watch=("sequence_count", "repeats"),
        breaks=lambda previous, current: _is_out_of_sequence(previous, current)
        | (current["repeats"] > 0),
    )
    # Compare each run's first packet with the preceding packet and with its own duplicates.
    comparisons = {
        "head": {"previous_count": col("before.sequence_count"), "times": lit(1)},
        "repeats": {"previous_count": col("sequence_count"), "times": col("repeats")},
    }
    packet_columns = (*COUNTER_KEY, "timestamp_utc", "sequence_count")
    pairs = one_row_each(
        sequence_runs.select(*COUNTER_KEY, "first.*", "before"),
        packet_columns,
        "of",
        comparisons,
    )
    previous_count = col("previous_count")
    step = count_step(previous_count, col("sequence_count"))
    anomalies = pairs.filter((step != 1) & (col("times") > 0))
    return replicate_rows(anomalies, col("times")).select(
        *packet_columns,
        previous_count,
        classify_count_step(step).alias("kind"),
        count_missing_packets(step).alias("missing")
    )


def packet_loss_daily(telemetry: DataFrame) -> DataFrame:
    """Count received, damaged and lost packets and counter resets per satellite, APID and day.

    Duplicates are counted once. A packet is damaged only if none of its copies is intact.
    """
    packets = (
        with_headers(extract_sequenced_packets(telemetry))
        .groupBy(*COUNTER_KEY, "timestamp_utc", "sequence_count")
        .agg(bool_or(col("status") == INTACT).alias("intact"))
        .select("*", message_day())
    )
    sequence_runs = runs(
        packets,
        Series(COUNTER_KEY, ties=("sequence_count",)),
        same=("day",),
        watch=("sequence_count",),
        breaks=_is_out_of_sequence,
        measures={
            "received": Measure.count(),
            "damaged": Measure.count(~col("intact")),
        },
    )
    step = count_step(col("before.sequence_count"), col("first.sequence_count"))
    daily = sequence_runs.groupBy(*COUNTER_KEY, "day").agg(
        F.sum("received").alias("received"),
        F.sum("damaged").alias("damaged"),
        F.sum(count_missing_packets(step)).alias("missing"),
        count_if(classify_count_step(step) == "reset").alias("resets"),
    )
    return daily.withColumn(
        "loss_ratio", col("missing") / (col("received") + col("missing"))
    )


def packet_clock_skew(telemetry: DataFrame) -> DataFrame:
    """Summarise clock skew (packet time minus message time) per satellite and day."""
    clock_columns = ["cds_day", "cds_ms"]
    packets = explode_packets(prune_packet_fields(telemetry, *clock_columns))
    samples = (
        packets.select(*MESSAGE_KEY, *clock_columns)
        .dropna(subset=clock_columns)
        .distinct()
    )
    skew = packet_clock_to_unix_millis(col("cds_day"), col("cds_ms")) - unix_millis(
        "timestamp_utc"
    )
    return samples.groupBy("satellite_id", message_day()).agg(
        count("*").alias("samples"),
        count_if(skew != 0).alias("skewed"),
        F.min(skew).alias("min_skew_ms"),
        F.max(skew).alias("max_skew_ms"),
    )


def _is_out_of_sequence(previous: Point, current: Point) -> Column:
    return count_step(previous["sequence_count"], current["sequence_count"]) != 1
