"""Plans that run a monitoring stream over the recorded topic and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitlake.operators.parsing import parse_frames
from orbitlake.plans.sandbox import Sandbox
from orbitlake.schemas import ARRIVAL_ORDER, MESSAGE_KEY, FRAME_POSITION
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import TableSpec
from orbitlake.streaming import alerts, counters, dashboards, ingest
from orbitlake.streaming.batches import StreamJob
from orbitlake.streaming.summaries import open_target


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first arrival of each with its frame position."""
    df = _run(spark, data_dir, ingest.start_deduplication, ingest.FIRST_ARRIVALS)
    return df.select(
        *MESSAGE_KEY, *FRAME_POSITION, "state", "power.battery_v", "thermal.cpu_temp_c"
    )


def stream_silver_science(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode science readings from the topic and return them with their locations."""
    return _run(spark, data_dir, ingest.start_science_ingest, ingest.SCIENCE_READINGS)


def stream_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect packets that are late, duplicated, or follow a sequence gap or counter reset."""
    specs = counters.SEQUENCE_FINDINGS, counters.PACKET_COUNTERS
    return _run(spark, data_dir, counters.start_sequence_watch, *specs)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message and the frame count for each satellite."""
    df = _run(spark, data_dir, dashboards.start_fleet_status, dashboards.FLEET_STATUS)
    return df.drop(*ARRIVAL_ORDER)


def stream_window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each satellite's health over ten-minute windows sliding every five minutes."""
    df = _run(
        spark, data_dir, dashboards.start_health_windows, dashboards.HEALTH_WINDOWS
    )
    return df.drop("battery_readings")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each satellite's messages into sessions of continuous contact."""
    return _run(
        spark, data_dir, dashboards.start_contact_sessions, dashboards.CONTACT_SESSIONS
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly frame and byte counts for each topic partition."""
    return _run(
        spark, data_dir, dashboards.start_topic_throughput, dashboards.TOPIC_THROUGHPUT
    )


def stream_safe_mode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for every safe-mode entry, overrun and recovery."""
    specs = alerts.SAFE_MODE_ALERTS, alerts.SAFE_MODE_RUNS
    return _run(spark, data_dir, alerts.start_safe_mode_alerts, *specs)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for telemetry outages longer than five minutes and their recoveries."""
    specs = alerts.SILENCE_ALERTS, alerts.LAST_HEARD
    return _run(spark, data_dir, alerts.start_silence_alerts, *specs)


def stream_power_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish power alerts to a topic and return the alerts read back from it."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        consumer = sandbox.consumer(dataset.telemetry_topic)
        topic = sandbox.topic("power-alerts")
        alerts.start_power_alerts(consumer, dataset.profiles, topic).wait()
        published_df = parse_frames(
            topic.read().select("frame_value"), alerts.POWER_ALERT
        )
        return sandbox.keep(published_df.select(*alerts.POWER_ALERT.names))


def _run(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamJob],
    *specs: TableSpec
) -> DataFrame:
    """Run a streaming job on new tables until the topic is consumed, and return the first table."""
    with Sandbox(spark) as sandbox:
        tables = [open_target(sandbox.lakehouse, spec) for spec in specs]
        start(
            sandbox.consumer(Dataset(spark, data_dir).telemetry_topic), *tables
        ).wait()
        return sandbox.keep(tables[0].read())
