"""Streaming dashboard tables: fleet status, health, contact sessions and throughput."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, window
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from orbitlake import mission
from orbitlake.functions.numbers import finite_or_null, is_true
from orbitlake.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    time_bucket,
)
from orbitlake.operators.ingest import parse_accepted_frames
from orbitlake.operators.messages import in_state, reading
from orbitlake.schemas import ARRIVAL_ORDER, FRAME, get_field_types, record
from orbitlake.streaming.batches import MicroBatch, StreamJob
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.summaries import Summary, SummarySpec, build_max_per_key_sql

_STATUS_READINGS = ("latitude_deg", "longitude_deg", "battery_v", "cpu_temp_c")

FLEET_STATUS = SummarySpec(
    "silver",
    "fleet_status",
    record(
        satellite_id=StringType(),
        timestamp_utc=TimestampType(),
        satellite_name=StringType(),
        state=StringType(),
        **dict.fromkeys(_STATUS_READINGS, DoubleType()),
        frames=LongType(),
        **get_field_types(FRAME, *ARRIVAL_ORDER),
    ),
    "timestamp_utc",
    merge=build_max_per_key_sql(
        ["satellite_id"],
        ["timestamp_utc", *ARRIVAL_ORDER, "satellite_name", "state", *_STATUS_READINGS],
        totals="sum(frames) AS frames",
    ),
    by_day=False,
)
HEALTH_WINDOWS = SummarySpec(
    "silver",
    "health_windows",
    record(
        satellite_id=StringType(),
        window_start=TimestampType(),
        frames=LongType(),
        safe_mode_frames=LongType(),
        min_battery_v=DoubleType(),
        mean_battery_v=DoubleType(),
        max_cpu_temp_c=DoubleType(),
        battery_readings=LongType(),
    ),
    "window_start",
    merge="""
        SELECT satellite_id, window_start,
               sum(frames) AS frames,
               sum(safe_mode_frames) AS safe_mode_frames,
               min(min_battery_v) AS min_battery_v,
               try_divide(sum(mean_battery_v * battery_readings), sum(battery_readings))
                   AS mean_battery_v,
               max(max_cpu_temp_c) AS max_cpu_temp_c,
               sum(battery_readings) AS battery_readings
        FROM {parts} GROUP BY satellite_id, window_start
    """,
)
CONTACT_SESSIONS = SummarySpec(
    "silver",
    "contact_sessions",
    record(
        satellite_id=StringType(),
        start_time=TimestampType(),
        end_time=TimestampType(),
        frames=LongType(),
        value_bytes=LongType(),
        packets=LongType(),
    ),
    "end_time",
    # Each satellite has at most a few intervals per minute, regardless of its message rate.
    merge=f"""
        SELECT satellite_id, session AS start_time, max(end_time) AS end_time,
               sum(frames) AS frames, sum(value_bytes) AS value_bytes, sum(packets) AS packets
        FROM (
            SELECT *, max(if(continues, null, start_time)) OVER (
                PARTITION BY satellite_id ORDER BY start_time, end_time) AS session
            FROM (
                SELECT *, unix_micros(start_time) - unix_micros(max(end_time) OVER (
                    PARTITION BY satellite_id ORDER BY start_time, end_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                )) <= {mission.MAX_GAP_S} * 1000000 AS continues
                FROM {{parts}}
            )
        )
        GROUP BY satellite_id, session
    """,
)
TOPIC_THROUGHPUT = SummarySpec(
    "silver",
    "topic_throughput",
    record(
        **get_field_types(FRAME, "topic", "frame_partition"),
        window_start=TimestampType(),
        **dict.fromkeys(
            ("frames", "value_bytes", "first_offset", "last_offset"), LongType()
        ),
    ),
    "window_start",
    merge="""
        SELECT topic, frame_partition, window_start,
               sum(frames) AS frames, sum(value_bytes) AS value_bytes,
               min(first_offset) AS first_offset, max(last_offset) AS last_offset
        FROM {parts} GROUP BY topic, frame_partition, window_start
    """,
)


def start_fleet_status(consumer: Consumer, status: Summary) -> StreamJob:
    """Update `FLEET_STATUS` with the latest message for each satellite.

    Late messages only increment `frames`.
    """

    def transform(frames: DataFrame) -> DataFrame:
        messages = parse_accepted_frames(
            frames, "satellite_name", "state", "orbital", "power", "thermal"
        )
        readings = {name: reading(name) for name in _STATUS_READINGS}
        return messages.withColumns(readings | {"frames": lit(1)})[
            FLEET_STATUS.schema.names
        ]

    return consumer.consume(transform, lambda batch: status.add(batch.rows, batch))


def start_topic_throughput(
    consumer: Consumer, throughput: Summary, window_s: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Update `TOPIC_THROUGHPUT` with frames, bytes and offsets per partition and arrival window.

    Every frame is counted, no matter how far out of order its timestamp is.
    """

    def transform(frames: DataFrame) -> DataFrame:
        return frames.select(
            "topic",
            "frame_partition",
            floor_time("frame_time", window_s).alias("window_start"),
            lit(1).alias("frames"),
            coalesce(F.length("frame_value"), lit(0)).alias("value_bytes"),
            col("frame_offset").alias("first_offset"),
            col("frame_offset").alias("last_offset"),
        )

    return consumer.consume(transform, lambda batch: throughput.add(batch.rows, batch))


def start_health_windows(
    consumer: Consumer,
    windows: Summary,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    max_delay_s: int = SECONDS_PER_HOUR,
) -> StreamJob:
    """Update the sliding event-time windows in `HEALTH_WINDOWS`, including open windows.

    Lateness is evaluated per frame from its own arrival time. An event-time watermark would let
    one satellite with a fast clock close the windows of all satellites.
    """

    def transform(frames: DataFrame) -> DataFrame:
        battery_v = finite_or_null(reading("battery_v"))
        on_time_df = _filter_late_messages(
            parse_accepted_frames(frames, "state", "power", "thermal"), max_delay_s
        )
        return on_time_df.select(
            "satellite_id",
            window("timestamp_utc", length, slide)["start"].alias("window_start"),
            lit(1).alias("frames"),
            is_true(in_state(mission.SAFE_MODE)).cast("int").alias("safe_mode_frames"),
            battery_v.alias("min_battery_v"),
            battery_v.alias("mean_battery_v"),
            finite_or_null(reading("cpu_temp_c")).alias("max_cpu_temp_c"),
            battery_v.isNotNull().cast("int").alias("battery_readings"),
        )

    return consumer.consume(transform, lambda batch: windows.add(batch.rows, batch))


def start_contact_sessions(
    consumer: Consumer, sessions: Summary, max_delay_s: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Sessionize each satellite's messages into `CONTACT_SESSIONS`, including open sessions.

    A delayed frame can extend a stored session or merge two sessions. Spark's session windows
    would emit a session only after it has closed.
    """

    def transform(frames: DataFrame) -> DataFrame:
        return _filter_late_messages(
            parse_accepted_frames(frames, "payload_packets"), max_delay_s
        ).select(
            "satellite_id",
            col("timestamp_utc").alias("start_time"),
            col("timestamp_utc").alias("end_time"),
            lit(1).alias("frames"),
            F.length("frame_value").alias("value_bytes"),
            coalesce(array_size("payload_packets"), lit(0)).alias("packets"),
        )

    def write_batch(batch: MicroBatch) -> None:
        # All frames in a MAX_GAP_S bucket belong to one session, so they can be pre-aggregated.
        buckets = batch.rows.groupBy(
            "satellite_id", time_bucket("start_time", mission.MAX_GAP_S)
        )
        intervals = buckets.agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in ("frames", "value_bytes", "packets")),
        )
        sessions.add(intervals, batch)

    return consumer.consume(transform, write_batch)


def _filter_late_messages(messages: DataFrame, max_delay_s: int) -> DataFrame:
    return messages.filter(
        seconds_between("timestamp_utc", "frame_time") <= max_delay_s
    )
