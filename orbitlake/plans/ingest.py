"""Plans that read from a topic: the ingestion modes and views of the raw frames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, shiftright
from pyspark.sql.types import DataType, DoubleType, StringType

from orbitlake import maintenance, schemas
from orbitlake.functions.times import utc_day
from orbitlake.operators import ingest
from orbitlake.operators.messages import (
    merge_messages,
    message_day,
    daily_storage_stats,
)
from orbitlake.operators.packets import explode_packets
from orbitlake.plans.sandbox import Sandbox
from orbitlake.schemas import MESSAGE_KEY, FRAME_POSITION
from orbitlake.sources import offsets
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY
from orbitlake.sources.scratch import materialise
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming import ingest as streams
from orbitlake.streaming.consumer import DEFAULT_MAX_FRAMES
from orbitlake.streaming.sinks import get_snapshot_table_spec, start_snapshot_ingest

# Fields that newer satellites send.
NEW_FIELDS = {"firmware": StringType(), "power.bus_a": DoubleType()}


def telemetry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry topic into the bronze table and return its flattened rows.

    `python -m orbitlake ingest` runs the same job as a service, configured from the environment.
    """
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY)
        consumer = sandbox.consumer(Dataset(spark, data_dir).telemetry_topic)
        streams.start_telemetry_ingest(consumer, bronze).wait()
        return sandbox.keep(ingest.flatten_bronze(bronze.read()))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingestion and return the flattened bronze rows without writing a table."""
    return ingest.flatten_bronze(ingest.to_bronze(Dataset(spark, data_dir).frames))


def bronze_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with the table format's native sink and return storage stats per satellite and day.

    `python -m orbitlake ingest --snapshot-sink` runs the same job as a service.
    """
    with Sandbox(spark) as sandbox:
        consumer = sandbox.consumer(Dataset(spark, data_dir).telemetry_topic)
        start_snapshot_ingest(consumer, sandbox.lakehouse).wait()
        table_name = sandbox.lakehouse.name_of(
            get_snapshot_table_spec(sandbox.lakehouse)
        )
        spark.catalog.refreshTable(f"{table_name}_days")
        return sandbox.keep(daily_storage_stats(spark.table(table_name)))


def telemetry_backfill_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole topic to a populated table and return daily row counts before and after."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        before_df = materialise(bronze.read().groupBy(message_day()).count())
        streams.start_telemetry_ingest(
            sandbox.consumer(dataset.telemetry_topic), bronze
        ).wait()
        after_df = (
            merge_messages(bronze.read(), copies=count("*"))
            .groupBy(message_day())
            .agg(
                F.sum("copies").alias("rows_after"),
                count("*").alias("distinct_messages"),
            )
        )
        rows_before = coalesce("count", lit(0)).alias("rows_before")
        daily_df = after_df.join(before_df, "day", "left")
        return sandbox.keep(
            daily_df.select("day", rows_before, "rows_after", "distinct_messages")
        )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, fields: Mapping[str, DataType] = NEW_FIELDS
) -> DataFrame:
    """Add fields to a populated table's schema, ingest into it, and return old and new rows."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        for _ in range(2):
            bronze.add_fields(fields)
        streams.start_telemetry_ingest(
            sandbox.consumer(dataset.telemetry_topic), bronze
        ).wait()
        cols = sorted(
            dict.fromkeys(["state", "power.battery_v", *fields]), key=lambda c: "." in c
        )
        return sandbox.keep(spark.table(bronze.name).select(*MESSAGE_KEY, *cols))


def telemetry_replay_from_offsets(
    spark: SparkSession, data_dir: str, start: str | None = None
) -> DataFrame:
    """Replay the topic from a JSON map of offsets, defaulting to each partition's midpoint."""
    topic = Dataset(spark, data_dir).telemetry_topic
    if start is None:
        start = offsets.format_offsets(
            offsets.offsets_by_partition(topic.read(), _middle_offset())
        )
    with Sandbox(spark) as sandbox:
        replay_table = sandbox.table(streams.REPLAYED_TELEMETRY)
        streams.start_telemetry_ingest(
            sandbox.consumer(topic, start=start), replay_table
        ).wait()
        return sandbox.keep(
            replay_table.read().select(*FRAME_POSITION, *MESSAGE_KEY, "state")
        )


def telemetry_paced_ingest(
    spark: SparkSession, data_dir: str, max_frames_per_batch: int = DEFAULT_MAX_FRAMES
) -> DataFrame:
    """Ingest in size-limited micro-batches and return the batch ID for each frame."""
    topic = Dataset(spark, data_dir).telemetry_topic
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY)
        ledger = sandbox.table(streams.FRAME_LEDGER)
        consumer = sandbox.consumer(topic, max_frames_per_batch=max_frames_per_batch)
        streams.start_telemetry_ingest(consumer, bronze, ledger=ledger).wait()
        return sandbox.keep(
            ledger.read().select(*FRAME_POSITION, "accepted", "batch_id")
        )


def stream_ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a dead-letter table and count all frames by outcome and day."""
    return _ingest_and_count_outcomes(Dataset(spark, data_dir).telemetry_topic)


def relay_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the relay topic, which has much dirtier data, and count frames by outcome and day."""
    return _ingest_and_count_outcomes(Dataset(spark, data_dir).relay_topic)


def app_events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application event topic into a dedicated table and return the stored rows."""
    with Sandbox(spark) as sandbox:
        table = sandbox.table(
            streams.build_json_table_spec("app_events", schemas.APP_EVENT)
        )
        consumer = sandbox.consumer(Dataset(spark, data_dir).app_event_topic)
        streams.start_json_ingest(
            consumer, table, schemas.APP_EVENT, ("user_id", "event")
        ).wait()
        return sandbox.keep(table.read())


def frame_parse_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and parseable fields of every frame, including rejected frames."""
    parsed_df = ingest.parse_telemetry(
        Dataset(spark, data_dir).frames, "state", "power"
    )
    return parsed_df.select(
        *FRAME_POSITION,
        "frame_time",
        "satellite_id",
        "state",
        "power.battery_v",
        "timestamp_text",
        "timestamp_utc",
    )


def frame_packet_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded packets of accepted frames, each with its source frame's position."""
    messages_df = ingest.parse_accepted_frames(
        Dataset(spark, data_dir).frames, "payload_packets"
    )
    return explode_packets(messages_df).select(
        *FRAME_POSITION,
        "packet_index",
        *MESSAGE_KEY,
        *schemas.PACKET_ENVELOPE,
        F.hex("raw_data").alias("raw_hex"),
    )


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected frames in a table and return them with hex-encoded keys and values."""
    key = F.hex("frame_key").alias("key_hex")
    value = F.hex("frame_value").alias("value_hex")
    with Sandbox(spark) as sandbox:
        quarantine = sandbox.table(streams.DEAD_LETTERS)
        maintenance.quarantine_frames(quarantine, Dataset(spark, data_dir).frames)
        return sandbox.keep(
            quarantine.read().select(
                *FRAME_POSITION, "frame_time", "reason", key, value
            )
        )


def _ingest_and_count_outcomes(topic: FolderTopic) -> DataFrame:
    with Sandbox(topic.spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY)
        dead_letters = sandbox.table(streams.DEAD_LETTERS)
        streams.start_telemetry_ingest(
            sandbox.consumer(topic), bronze, dead_letters
        ).wait()
        stored_df = bronze.read().select(lit("stored").alias("outcome"), message_day())
        outcomes_df = stored_df.union(
            dead_letters.read().select("reason", utc_day("frame_time"))
        )
        return sandbox.keep(
            outcomes_df.groupBy("outcome", "day").agg(count("*").alias("frames"))
        )


def _middle_offset() -> Column:
    min_offset = F.min("frame_offset")
    max_offset = F.max("frame_offset")
    return min_offset + shiftright(max_offset - min_offset, 1)
