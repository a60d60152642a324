"""Recovery drills: simulate restarts, data loss and concurrent reads using recorded frames.

Each drill replays the recorded frames, unchanged, into an isolated topic and runs the real ingest
job against it. Run them to validate a new cluster or storage system before ingesting live data.
"""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from orbitlake.functions.times import timestamp_literal
from orbitlake.operators.messages import daily_storage_stats
from orbitlake.plans.sandbox import Sandbox
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.sources import offsets
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY
from orbitlake.sources.storage import TemporaryFolder
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming.batches import MicroBatch, StreamJob
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.ingest import FRAME_LEDGER, start_telemetry_ingest
from orbitlake.streaming.supervisor import RestartPolicy, supervise

# Default cutoff timestamps for the drills.
MARCH_31 = datetime(2026, 3, 31, tzinfo=UTC)
APRIL_1 = datetime(2026, 4, 1, tzinfo=UTC)
APRIL_2 = datetime(2026, 4, 2, tzinfo=UTC)

_PAUSE_S = 0.1
_LONG_INTERVAL_S = 10**9


def telemetry_ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = APRIL_1
) -> DataFrame:
    """Stop the ingest job with a backlog pending, resume it, then restart it with no new data.

    The restarts request 'latest' offsets, which the checkpoint must override. Returns the stored
    row counts per satellite and day.
    """
    frames = Dataset(spark, data_dir).telemetry_topic.read()
    with Sandbox(spark) as sandbox:
        harness = _IngestHarness(sandbox)
        harness.topic.deliver(frames.filter(_sent_before(stop_at)))
        # The first trigger fires immediately; the job is stopped long before the second.
        slow_consumer = sandbox.consumer(
            harness.topic, trigger_seconds=_LONG_INTERVAL_S
        )
        with start_telemetry_ingest(slow_consumer, harness.bronze) as job:
            while job.query.lastProgress is None:
                job.query.awaitTermination(_PAUSE_S)
            harness.topic.deliver(frames.filter(~_sent_before(stop_at)))
        harness.ingest(offsets.LATEST)
        harness.ingest(offsets.LATEST)
        return sandbox.keep(daily_storage_stats(harness.bronze.read()))


def telemetry_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the supervised ingest job on a timed trigger, as in production, injecting two failures.

    The job fails once before and once after writing a batch, and stops when idle. Returns the
    stored row counts per satellite and day, with `restarts`. `python -m orbitlake ingest` runs
    the same job indefinitely, without fault injection, on any topic and catalog.
    """
    topic = Dataset(spark, data_dir).telemetry_topic
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY)
        consumer = _FaultInjectingConsumer.backfill(
            topic, sandbox.checkpoint("live"), trigger_seconds=_PAUSE_S
        )
        restarts = supervise(
            lambda: start_telemetry_ingest(consumer, bronze),
            RestartPolicy(max_restarts=3, first_pause_s=_PAUSE_S),
            until_caught_up=True,
        )
        return sandbox.keep(
            daily_storage_stats(bronze.read()).withColumn("restarts", lit(restarts))
        )


def telemetry_ingest_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = APRIL_1
) -> DataFrame:
    """Start from 'latest' on a topic with a backlog, stop, and resume after new frames arrive.

    Returns the stored messages, which are those that arrived after the first start.
    """
    frames = Dataset(spark, data_dir).telemetry_topic.read()
    is_new = offsets.at_or_after(
        offsets.end_offsets(frames.filter(_sent_before(first_start)))
    )
    with Sandbox(spark) as sandbox:
        harness = _IngestHarness(sandbox)
        harness.topic.deliver(frames.filter(~is_new))
        harness.ingest(offsets.LATEST)
        harness.topic.deliver(frames.filter(is_new))
        harness.ingest(offsets.LATEST)
        return sandbox.keep(
            harness.bronze.read().select(*MESSAGE_KEY, "state", "power.battery_v")
        )


def telemetry_ingest_after_expiry(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = MARCH_31,
    expired_before: datetime = APRIL_2,
) -> DataFrame:
    """Resume the ingest job after older frames, both read and unread, expire from the topic.

    Returns the stored row counts per satellite and day.
    """
    frames = Dataset(spark, data_dir).telemetry_topic.read()
    unread = frames.filter(~_sent_before(stop_at))
    with Sandbox(spark) as sandbox:
        harness = _IngestHarness(sandbox)
        with TemporaryFolder(harness.topic.folder) as folder:
            expiring_topic = FolderTopic(spark, str(folder))
            expiring_topic.deliver(frames.filter(_sent_before(stop_at)))
            harness.ingest()
            expiring_topic.deliver(unread.filter(_sent_before(expired_before)))
            harness.topic.deliver(unread.filter(~_sent_before(expired_before)))
        harness.ingest()
        return sandbox.keep(
            daily_storage_stats(harness.bronze.read()).drop("distinct_times")
        )


def bronze_read_during_ingest(
    spark: SparkSession,
    data_dir: str,
    delivery_cutoffs: Sequence[datetime] = (MARCH_31, APRIL_2),
) -> DataFrame:
    """Poll the bronze table's row count from a second session while the ingest job appends to it.

    Returns the row counts before and after each delivery of frames, and whether a concurrent read
    took place (`read_meanwhile`). `partial_reads` is the number of distinct counts that match no
    commit in the ingest ledger. It must be 0.
    """
    dataset = Dataset(spark, data_dir)
    reader_session = spark.newSession()
    with Sandbox(spark) as sandbox, ThreadPoolExecutor(1) as pool:
        harness = _IngestHarness(sandbox)
        ledger = sandbox.table(FRAME_LEDGER)
        harness.bronze.append(dataset.telemetry)

        def count_rows() -> int:
            return reader_session.sql(
                f"SELECT count(*) FROM {harness.bronze.name}"
            ).first()[0]

        def ingest_once(reader_started: threading.Event) -> None:
            reader_started.wait()
            start_telemetry_ingest(
                sandbox.consumer(harness.topic), harness.bronze, None, ledger
            ).wait()

        unsent, counts_by_delivery = dataset.telemetry_topic.read(), []
        for is_due in (*map(_sent_before, delivery_cutoffs), lit(True)):
            harness.topic.deliver(unsent.filter(is_due))
            unsent, counts, reader_started = (
                unsent.filter(~is_due),
                [count_rows()],
                threading.Event(),
            )
            ingest_future = pool.submit(ingest_once, reader_started)
            while not ingest_future.done():
                reader_started.set()
                counts.append(count_rows())
            ingest_future.result()
            counts_by_delivery.append([*counts, count_rows()])

        batches = sorted(
            ledger.read().groupBy("batch_id").agg(count_if("accepted")).collect()
        )
        committed_counts = set(
            accumulate((rows for _, rows in batches), initial=dataset.telemetry.count())
        )
    report = [
        (
            delivery,
            counts[0],
            counts[-1],
            len(counts) > 2,
            len(set(counts) - committed_counts),
        )
        for delivery, counts in enumerate(counts_by_delivery, 1)
    ]
    base_schema = "delivery int, rows_before long, rows_after long"
    return spark.createDataFrame(
        report, f"{base_schema}, read_meanwhile boolean, partial_reads int"
    )


class _IngestHarness:
    """Test harness with an empty topic, an empty bronze table and an ingest checkpoint."""

    def __init__(self, sandbox: Sandbox):
        self.topic = FolderTopic(sandbox.spark, f"{sandbox.folder}/topic")
        self.bronze = sandbox.table(BRONZE_TELEMETRY)
        self._sandbox = sandbox

    def ingest(self, start: str = offsets.EARLIEST) -> None:
        """Run the ingest job until it has consumed all available frames."""
        start_telemetry_ingest(
            self._sandbox.consumer(self.topic, start=start), self.bronze
        ).wait()


@dataclass(frozen=True)
class _FaultInjectingConsumer(Consumer):
    """A consumer whose job fails once before and once after writing a batch."""

    crashes: set[str] = field(default_factory=lambda: {"before", "after"})

    def consume(
        self, prepare: Callable, store: Callable, **options: object
    ) -> StreamJob:
        def inject_fault(stage: str) -> None:
            if stage in self.crashes:
                self.crashes.remove(stage)
                raise OSError(f"this drill crashes the job {stage} it stores a batch")

        def store_with_faults(batch: MicroBatch) -> None:
            inject_fault("before")
            store(batch)
            inject_fault("after")

        # Disable drafts, as drafted batches would be committed without hitting the injected faults.
        return super().consume(prepare, store_with_faults, **options | {"draft": None})


def _sent_before(time: datetime) -> Column:
    return col("frame_time") < timestamp_literal(time)
