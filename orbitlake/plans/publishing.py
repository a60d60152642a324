"""Plans that publish tables to topics and read back the published records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from orbitlake import maintenance, schemas
from orbitlake.operators.export import to_keyed_records, to_wire_records
from orbitlake.operators.messages import message_day, packets_size, reading
from orbitlake.operators.parsing import parse_frames
from orbitlake.plans.sandbox import Sandbox
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY
from orbitlake.sources.topics import FolderTopic, repartition_single_file
from orbitlake.streaming.ingest import start_publishing, start_telemetry_ingest

_EVENT_RECORD = schemas.record(
    event_id=LongType(),
    ts=StringType(),
    event_type=StringType(),
    value=DoubleType(),
    props=StringType(),
)


def events_publish_keyed(
    spark: SparkSession,
    data_dir: str,
    topic_name: str = "events",
    key_column: str = "user_id",
) -> DataFrame:
    """Publish the events table as keyed JSON and return the records with their parsed fields."""
    events_df = repartition_single_file(
        Dataset(spark, data_dir).table("events"), "event_id"
    )
    with Sandbox(spark) as sandbox:
        topic = sandbox.topic(topic_name)
        topic.publish(to_keyed_records(events_df, key_column))
        return sandbox.keep(
            _read_published_records(topic, _EVENT_RECORD).withColumnRenamed(
                "ts", "ts_text"
            )
        )


def telemetry_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze history as wire messages and return the records with selected fields."""
    telemetry_df = repartition_single_file(
        Dataset(spark, data_dir).telemetry, *schemas.MESSAGE_KEY
    )
    with Sandbox(spark) as sandbox:
        topic = sandbox.topic("telemetry-export")
        topic.publish(to_wire_records(telemetry_df))
        records_df = _read_published_records(topic, schemas.WIRE_MESSAGE).select(
            "record_key",
            "record_value",
            col("timestamp_utc").alias("timestamp_text"),
            "satellite_name",
            "state",
            "power.battery_v",
            array_join("payload_packets.raw_b64", ",", "-").alias("packets_b64"),
        )
        return sandbox.keep(records_df)


def telemetry_republish_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bronze history through a topic, verify the copy, and summarise it."""
    dataset = Dataset(spark, data_dir)
    packet_count = array_size("payload_packets.raw_data")
    with Sandbox(spark) as sandbox:
        topic = sandbox.topic("telemetry-copy")
        target_table = sandbox.table(BRONZE_TELEMETRY)
        records_df = to_wire_records(
            dataset.stream("satellite_telemetry", schemas.TELEMETRY)
        )
        start_publishing(records_df, topic, sandbox.checkpoint("publisher")).wait()
        start_telemetry_ingest(sandbox.consumer(topic), target_table).wait()
        maintenance.verify_copy(dataset.telemetry, target_table.read())
        return sandbox.keep(
            target_table.read()
            .groupBy("satellite_id", message_day())
            .agg(
                count("*").alias("stored_rows"),
                F.max("timestamp_utc").alias("last_time"),
                F.sum(coalesce(packet_count, lit(0))).alias("packets"),
                F.sum(packets_size()).alias("packet_bytes"),
                count_if(packet_count.isNull()).alias("null_lists"),
                F.min(reading("battery_v")).alias("min_battery_v"),
            )
        )


def _read_published_records(topic: FolderTopic, schema: StructType) -> DataFrame:
    return parse_frames(topic.read(), schema).select(
        col("frame_key").cast("string").alias("record_key"),
        col("frame_value").cast("string").alias("record_value"),
        *schema.names,
    )
