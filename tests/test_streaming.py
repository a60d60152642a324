"""Streaming jobs write the same rows regardless of batch boundaries and crashes."""

import threading
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile

from orbitlake import schemas
from orbitlake.cli import MONITOR_JOBS
from orbitlake.plans import sql
from orbitlake.plans.ingest import telemetry_paced_ingest
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY
from orbitlake.sources.parquet_tables import ParquetTable
from orbitlake.sources.storage import StoragePath
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming import alerts, dashboards, ingest, summaries
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.summaries import open_target
from orbitlake.streaming.supervisor import RestartPolicy, supervise
from tests.building import (
    STATE_PROFILES,
    TOPIC,
    at,
    make_frame,
    frames,
    make_message,
    make_packet,
    table,
    wire,
)
from tests.comparing import assert_same_table, query_duckdb, collect_sorted_rows

NO_BACKOFF_POLICY = RestartPolicy(max_restarts=5, first_pause_s=0)

# Maps each monitor to the plan whose SQL defines its expected final table.
PLAN_BY_MONITOR = {
    "first-arrivals": "stream_dedup_messages",
    "science": "stream_silver_science",
    "sequence": "stream_sequence_gaps",
    "status": "stream_latest_status",
    "health": "stream_window_health",
    "sessions": "stream_contact_sessions",
    "throughput": "stream_topic_throughput",
    "safe-mode": "stream_safe_mode_alerts",
    "silence": "stream_silence_alerts",
}


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), TOPIC)


@pytest.fixture
def consumer(topic, tmp_path):
    return lambda **overrides: Consumer.backfill(
        topic, str(tmp_path / "checkpoint"), **overrides
    )


@pytest.fixture
def bronze(lakehouse):
    return lakehouse.create(BRONZE_TELEMETRY)


@pytest.fixture
def crashes(monkeypatch):
    """Return an event that, while set, crashes the job after each load's first commit to a table."""
    crash_enabled = threading.Event()
    crashed_loads = set()
    original_insert = ParquetTable._insert

    def insert_then_crash(table, df, generation, load_id):
        original_insert(table, df, generation, load_id)
        if crash_enabled.is_set() and (table.name, load_id) not in crashed_loads:
            crashed_loads.add((table.name, load_id))
            raise OSError("made-up crash")

    monkeypatch.setattr(ParquetTable, "_insert", insert_then_crash)
    return crash_enabled


def send(topic, *offsets):
    """Publish one frame per offset, with its message timestamped `offset` seconds after the origin."""
    rows = [make_frame(offset, wire(make_message(offset))) for offset in offsets]
    topic.deliver(table(topic.spark, rows, schemas.FRAME))


def open_targets(lakehouse, *specs):
    return [open_target(lakehouse, spec) for spec in specs]


def read_stored_offsets(bronze):
    return [
        (event_time - at(0)).seconds
        for (event_time,) in collect_sorted_rows(bronze.read(), "timestamp_utc")
    ]


@pytest.mark.parametrize("name", MONITOR_JOBS)
def test_monitors_match_reference_sql_across_batches_and_crashes(
    spark, awkward_data, lakehouse, topic, consumer, crashes, name
):
    start_job, *specs = MONITOR_JOBS[name]
    tables = open_targets(lakehouse, *specs)
    frames_df = Dataset(spark, str(awkward_data)).telemetry_topic.read()
    parts_df = frames_df.withColumn(
        "part", ntile(4).over(Window.orderBy(*schemas.ARRIVAL_ORDER))
    )
    restarts = 0
    # The last delivery is a backlog that does not fit in one batch, with its files out of order.
    limited_consumer = consumer(max_frames_per_batch=frames_df.count() // 3)
    for delivery in ([0], [1], [2], [4, 0, 3]):
        for part in delivery:
            topic.deliver(parts_df.filter(col("part") == part))
        if delivery == [2]:
            crashes.set()
        restarts += supervise(
            lambda: start_job(limited_consumer, *tables), NO_BACKOFF_POLICY
        )
        crashes.clear()
    assert restarts == len(tables)

    expected = query_duckdb(sql.build_statement(PLAN_BY_MONITOR[name]), awkward_data)
    result_df = tables[0].read()
    nested_columns = [
        f"{group}.*" for group in schemas.READING_GROUPS if group in result_df.columns
    ]
    assert_same_table(
        result_df.select("*", *nested_columns).select(*expected.column_names), expected
    )


@pytest.mark.parametrize("name", MONITOR_JOBS)
def test_monitors_handle_extreme_timestamps(spark, lakehouse, topic, consumer, name):
    start_job, *specs = MONITOR_JOBS[name]
    tables = open_targets(lakehouse, *specs)
    message = make_message(state="SAFE_MODE", packets=[make_packet(102, 0, bytes(4))])
    for offset, timestamp in enumerate(
        ("9999-12-31T23:59:59-08:00", "0001-01-01T00:00:00+08:00")
    ):
        topic.deliver(
            frames(spark, [wire(message, timestamp_utc=timestamp)], offset * 1000)
        )
        start_job(consumer(), *tables).wait()
    assert tables[0].read().count() > 0


def test_crash_between_table_commits_does_not_duplicate_rows(
    spark, lakehouse, topic, consumer, bronze, crashes
):
    other_tables = [
        lakehouse.create(spec) for spec in (ingest.DEAD_LETTERS, ingest.FRAME_LEDGER)
    ]
    topic.deliver(frames(spark, [wire(), wire(), None]))
    crashes.set()
    start_job = partial(
        ingest.start_telemetry_ingest, consumer(), bronze, *other_tables
    )
    assert supervise(start_job, NO_BACKOFF_POLICY) == 3
    assert [target.read().count() for target in (bronze, *other_tables)] == [2, 1, 3]


def test_stop_waits_for_in_flight_batch(topic, consumer):
    batch_started, counts = threading.Event(), []

    def process_batch_slowly(batch):
        batch_started.set()
        time.sleep(1)
        counts.append(batch.rows.count())

    send(topic, 0, 1)
    with consumer(trigger_seconds=60).consume(
        lambda df: df, process_batch_slowly
    ) as job:
        assert batch_started.wait(60)
    assert counts == [2] and job.query.exception() is None


def test_supervisor_raises_after_max_restarts(topic, consumer, bronze, crashes):
    send(topic, 0)
    crashes.set()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        supervise(
            lambda: ingest.start_telemetry_ingest(consumer(), bronze), RestartPolicy(0)
        )


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("earliest", [0, 1, 5, 6]),
        ("latest", [6]),
        ('{"satellite-telemetry": {"0": 3}}', [5, 6]),
        ('{"satellite-telemetry": {"0": -1}}', [6]),
        ('{"satellite-telemetry": {"0": -2, "1": 9}}', [0, 1, 5, 6]),
    ],
)
def test_starting_offsets_apply_only_to_first_run(
    topic, consumer, bronze, start, expected
):
    send(topic, 0, 1, 5)
    ingest.start_telemetry_ingest(consumer(start=start), bronze).wait()
    send(topic, 6)
    ingest.start_telemetry_ingest(consumer(start="latest"), bronze).wait()
    assert read_stored_offsets(bronze) == expected


@pytest.mark.parametrize(
    "start",
    [
        "",
        "newest",
        "[]",
        '{"t": 1}',
        '{"t": {"a": 1}}',
        '{"t": {"0": "1"}}',
        '{"t": {"0": -3}}',
    ],
)
def test_rejects_malformed_starting_offsets(consumer, start):
    with pytest.raises(ValueError):
        consumer(start=start)


def test_restart_tolerates_expired_files_of_failed_batch(
    topic, consumer, bronze, tmp_path
):
    def fail_batch(batch):
        raise OSError("made-up crash")

    send(topic, 0)
    with pytest.raises(StreamingQueryException):
        consumer().consume(lambda df: df, fail_batch).wait()
    for file in (tmp_path / "topic").rglob("*.parquet"):
        file.unlink()
    send(topic, 1)
    ingest.start_telemetry_ingest(consumer(), bronze).wait()
    assert read_stored_offsets(bronze) == [1]


def test_rate_limited_job_with_interval_trigger_runs_until_stopped(
    topic, consumer, bronze
):
    limited_consumer = consumer(max_frames_per_batch=2, trigger_seconds=0.1)
    with ingest.start_telemetry_ingest(limited_consumer, bronze) as job:
        for offsets in ((0, 1, 2), (3, 4)):
            send(topic, *offsets)
            job.catch_up()
        assert job.query.isActive
    assert not topic.spark.streams.active
    assert read_stored_offsets(bronze) == [0, 1, 2, 3, 4]
    assert len(bronze.partitions()) == 3


def test_backlog_resumes_at_failed_batch_after_batch_limit_changes(topic, consumer):
    batches = []

    def process_batch(batch):
        batches.append(
            (batch.number, sorted(row.frame_offset for row in batch.rows.collect()))
        )
        if len(batches) == 2:
            raise OSError("made-up crash")

    send(topic, *range(9))
    with pytest.raises(StreamingQueryException):
        consumer(max_frames_per_batch=2).consume(lambda df: df, process_batch).wait()
    consumer(max_frames_per_batch=4).consume(lambda df: df, process_batch).wait()
    assert batches == [
        (0, [0, 1]),
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [4, 5, 6, 7]),
        (3, [8]),
    ]


def test_batch_prunes_files_and_pushes_down_offset_filter(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "it's 100% odd"), TOPIC)
    scans = []

    def record_scan(batch):
        plan = batch.rows._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
        scans.append(
            (len(batch.rows.inputFiles()), "LessThanOrEqual(frame_offset" in plan)
        )

    for offsets in ((4, 5), (0, 1), (2, 3)):
        topic.deliver(frames(spark, [wire()] * 2, offsets[0]).coalesce(1))
    limited_consumer = Consumer.backfill(
        topic, str(tmp_path / "checkpoint"), max_frames_per_batch=2
    )
    limited_consumer.consume(lambda df: df, record_scan).wait()
    assert scans == [(1, True)] * 3


def test_rate_limiting_keeps_offset_order_regardless_of_timestamps(
    spark, lakehouse, topic, consumer, bronze
):
    ledger = lakehouse.create(ingest.FRAME_LEDGER)
    reverse_time_rows = [
        make_frame(offset * 10_000, wire(), seconds=-offset) for offset in range(30)
    ]
    topic.deliver(table(spark, reverse_time_rows, schemas.FRAME))
    ingest.start_telemetry_ingest(
        consumer(max_frames_per_batch=8), bronze, ledger=ledger
    ).wait()
    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(
            ledger.read(), "frame_offset", "batch_id"
        )
    ]
    assert batch_ids == [index // 8 for index in range(30)]


def test_ordered_backlog_is_batched_in_arrival_order(spark, topic, consumer):
    arrival_times = [5, 0, 5, 9, 5, 1, 5, 5, -40 * 86_400]
    rows = [
        make_frame(offset, b"", seconds, offset % 2)
        for offset, seconds in enumerate(arrival_times)
    ]
    topic.deliver(table(spark, rows, schemas.FRAME))
    batches = []

    def record_offsets(batch):
        batches.append({row.frame_offset for row in batch.rows.collect()})

    consumer(max_frames_per_batch=2).consume(
        lambda df: df, record_offsets, in_order=True
    ).wait()
    expected_offsets = iter([8, 1, 5, 0, 2, 4, 6, 7, 3])
    assert all(batch == {next(expected_offsets) for _ in batch} for batch in batches)
    assert max(map(len, batches)) == 2 and sum(map(len, batches)) == len(arrival_times)


def test_paced_ingest_reads_each_frame_once_within_batch_limit(spark, awkward_data):
    ledger_rows = collect_sorted_rows(
        telemetry_paced_ingest(spark, str(awkward_data), 400)
    )
    reference = query_duckdb(
        sql.build_statement("frame_parse_permissive"), awkward_data
    )
    parsed_rows = collect_sorted_rows(
        reference, *schemas.FRAME_POSITION, *schemas.MESSAGE_KEY
    )
    assert [row[:4] for row in ledger_rows] == [
        (*row[:3], None not in row) for row in parsed_rows
    ]
    assert 300 < max(Counter(row[-1] for row in ledger_rows).values()) <= 400
    assert all(a[-1] <= b[-1] for a, b in pairwise(ledger_rows) if a[:2] == b[:2])


def test_small_batches_share_spark_jobs_but_commit_individually(
    spark, lakehouse, topic, consumer, bronze, monkeypatch
):
    ledger = lakehouse.create(ingest.FRAME_LEDGER)
    partition_counts = []
    original_sql = spark.sql

    def run_sql_and_count_partitions(statement):
        result = original_sql(statement)
        if statement.startswith(f"ALTER TABLE {bronze.stored_name}"):
            partition_counts.append(len(bronze.partitions()))
        return result

    # Each batch of two messages spans two days.
    topic.deliver(
        frames(spark, [wire(make_message(n % 2 * 86_400 + n)) for n in range(40)])
    )
    monkeypatch.setattr(spark, "sql", run_sql_and_count_partitions)
    job = ingest.start_telemetry_ingest(
        consumer(max_frames_per_batch=2), bronze, ledger=ledger
    )
    job.wait()
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job.query.runId))
        < 20
    )
    assert partition_counts == list(range(2, 42, 2))
    assert collect_sorted_rows(ledger.read(), "frame_offset", "batch_id") == [
        (n, n // 2) for n in range(40)
    ]
    assert sorted(read_stored_offsets(bronze)) == list(range(40))


@pytest.mark.parametrize("failing", ["satellite_telemetry", "frame_ledger"])
def test_crash_within_batch_group_does_not_lose_or_duplicate_rows(
    spark, lakehouse, topic, consumer, monkeypatch, tmp_path, failing
):
    lakehouse = replace(lakehouse, warehouse=str(tmp_path / "it's 100% odd"))
    specs = (BRONZE_TELEMETRY, ingest.DEAD_LETTERS, ingest.FRAME_LEDGER)
    bronze, dead_letters, ledger = tables = [lakehouse.create(spec) for spec in specs]
    original_move = StoragePath.move_to

    def move_then_crash(path, target):
        original_move(path, target)
        if f"/{failing}_days/" in str(target) and str(target).endswith(".0000000001"):
            raise OSError("made-up crash")

    topic.deliver(
        frames(spark, [wire(make_message(n)) if n % 3 else None for n in range(24)])
    )
    monkeypatch.setattr("orbitlake.streaming.consumer._GROUP_BATCHES", 4)
    monkeypatch.setattr(StoragePath, "move_to", move_then_crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest.start_telemetry_ingest(consumer(max_frames_per_batch=3), *tables).wait()
    assert read_stored_offsets(bronze) == (
        [1, 2, 4, 5] if failing == "frame_ledger" else [1, 2]
    )
    assert ledger.read().count() == 3

    bronze.compact()
    ingest.start_telemetry_ingest(consumer(max_frames_per_batch=2), *tables).wait()
    assert read_stored_offsets(bronze) == [n for n in range(24) if n % 3]
    assert collect_sorted_rows(dead_letters.read(), "frame_offset") == [
        (n,) for n in range(0, 24, 3)
    ]
    assert collect_sorted_rows(
        ledger.read(), "frame_offset", "accepted", "batch_id"
    ) == [(n, n % 3 > 0, n // 3 if n < 6 else n // 2 - 1) for n in range(24)]
    assert not list(tmp_path.rglob("_drafts-*"))


def test_silence_alert_opens_on_timeout_and_closes_when_satellite_resumes(
    spark, lakehouse, topic, consumer
):
    tables = open_targets(lakehouse, alerts.SILENCE_ALERTS, alerts.LAST_HEARD)

    def send_and_collect_alerts(*arrivals):
        rows = [
            make_frame(second, wire(satellite_id=satellite))
            for satellite, second in arrivals
        ]
        topic.deliver(table(spark, rows, schemas.FRAME))
        alerts.start_silence_alerts(consumer(), *tables).wait()
        return collect_sorted_rows(tables[0].read())

    assert send_and_collect_alerts(("A", 0), ("B", 300)) == []
    assert send_and_collect_alerts(("B", 301)) == [("A", at(0), at(300), None)]
    assert send_and_collect_alerts(("A", 500)) == [("A", at(0), at(300), at(500))]


def test_late_frames_from_lagging_partition_retract_and_split_silence_alerts(
    spark, lakehouse, topic, consumer
):
    tables = open_targets(lakehouse, alerts.SILENCE_ALERTS, alerts.LAST_HEARD)

    def send_and_collect_alerts(satellite, *seconds):
        value = wire(satellite_id=satellite)
        rows = [
            make_frame(second + 1000, value, second, ord(satellite))
            for second in seconds
        ]
        topic.deliver(table(spark, rows, schemas.FRAME))
        alerts.start_silence_alerts(consumer(), *tables).wait()
        return collect_sorted_rows(
            tables[0].read(), "satellite_id", "last_heard", "resumed_at"
        )

    assert send_and_collect_alerts("A", 0) == []
    assert send_and_collect_alerts("B", 0, 1000) == [
        ("A", at(0), None),
        ("B", at(0), at(1000)),
    ]
    assert send_and_collect_alerts("A", *range(100, 1000, 100)) == [
        ("B", at(0), at(1000))
    ]
    assert send_and_collect_alerts("B", -400, 300, 650) == [
        ("B", at(-400), at(0)),
        ("B", at(300), at(650)),
        ("B", at(650), at(1000)),
    ]


@pytest.mark.parametrize("cap", [12, 2])
def test_throughput_counts_all_frames_despite_future_timestamp(
    spark, lakehouse, topic, consumer, cap
):
    rows = [make_frame(n, b"abc", 30 * 86_400 if n == 1 else 54 + n) for n in range(12)]
    topic.deliver(table(spark, rows, schemas.FRAME))
    (throughput,) = open_targets(lakehouse, dashboards.TOPIC_THROUGHPUT)
    dashboards.start_topic_throughput(
        consumer(max_frames_per_batch=cap), throughput
    ).wait()
    assert [row[2:] for row in collect_sorted_rows(throughput.read())] == [
        (at(-3540), 5, 15, 0, 5),
        (at(60), 6, 18, 6, 11),
        (at(30 * 86_400 - 3540), 1, 3, 1, 1),
    ]


@pytest.mark.parametrize(
    ("name", "per_batch"), [("status", 1), ("health", 2), ("sessions", 1)]
)
def test_monitor_write_amplification_is_bounded(
    spark, lakehouse, topic, consumer, monkeypatch, name, per_batch
):
    monkeypatch.setattr(summaries, "FOLD_EVERY_BATCHES", 6)
    start_job, spec = MONITOR_JOBS[name]
    (summary,) = open_targets(lakehouse, spec)
    send(topic, *range(60, 60 * 21, 60))
    start_job(consumer(max_frames_per_batch=1), summary).wait()
    assert summary.read().agg(F.sum("frames")).first()[0] == 20 * per_batch
    assert summary.parts.read().count() <= 10 * per_batch
    assert (
        20 * per_batch
        < spark.table(summary.parts.stored_name).count()
        <= 30 * per_batch
    )


def test_safe_mode_run_is_counted_across_batches(spark, lakehouse, topic, consumer):
    tables = open_targets(lakehouse, alerts.SAFE_MODE_ALERTS, alerts.SAFE_MODE_RUNS)
    values = [
        wire(make_message(n, "SAFE_MODE" if n < 33 else "NOMINAL")) for n in range(34)
    ]
    for start, end in pairwise((0, 30, 31, 33, 34)):
        topic.deliver(frames(spark, values[start:end], first_offset=start))
        alerts.start_safe_mode_alerts(consumer(), *tables).wait()
    assert collect_sorted_rows(tables[0].read()) == [
        ("A", at(0), "entered", at(0), 1),
        ("A", at(30), "overrun", at(0), 31),
        ("A", at(33), "recovered", at(0), 33),
    ]


def test_power_alerts_are_keyed_by_satellite_and_published_once(
    spark, topic, consumer, tmp_path
):
    alerts_topic = FolderTopic(spark, str(tmp_path / "alerts"), "alerts")
    profiles_df = table(spark, STATE_PROFILES, schemas.STATE_PROFILE)
    for offset, satellite in enumerate("AB"):
        topic.deliver(
            frames(
                spark, [wire(make_message(satellite=satellite, solar_w=1.0))], offset
            )
        )
        alerts.start_power_alerts(consumer(), profiles_df, alerts_topic).wait()
    assert collect_sorted_rows(alerts_topic.read(), "frame_key", "frame_offset") == [
        (b"A", 0),
        (b"B", 1),
    ]
