"""Tests for publishing tables as keyed JSON records, verified with Python's JSON parser."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    count_distinct,
    create_map,
    lit,
    spark_partition_id,
)

from orbitlake import maintenance, schemas
from orbitlake.operators.export import to_keyed_records, to_wire_records
from orbitlake.operators.ingest import to_bronze
from orbitlake.operators.quality import frame_key_audit, ingest_lag_report
from orbitlake.plans import publishing
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.topics import DeliveryError, FolderTopic
from orbitlake.streaming.consumer import Consumer
from tests.building import at, make_message, make_packet, telemetry, wire
from tests.comparing import assert_same_rows, collect_records, collect_sorted_rows


def canonicalize_json(text):
    """Re-serialize JSON with sorted keys, replacing Python's NaN and Infinity tokens with null."""
    return json.dumps(json.loads(text, parse_constant=lambda _: None), sort_keys=True)


def test_exported_messages_match_python_producer_output(spark, awkward_data):
    source_records = collect_records(Dataset(spark, str(awkward_data)).telemetry)
    exported_records = collect_records(
        publishing.telemetry_json_export(spark, str(awkward_data))
    )
    assert sorted(
        (r["record_key"], canonicalize_json(r["record_value"]))
        for r in exported_records
    ) == sorted(
        (row["satellite_id"], canonicalize_json(wire(row))) for row in source_records
    )
    for record in exported_records:
        message = json.loads(record["record_value"], parse_constant=pytest.fail)
        packets = message["payload_packets"]
        encoded_packets = [packet and packet["raw_b64"] for packet in packets or ()]
        expected_b64 = ",".join(
            "-" if raw_b64 is None else raw_b64 for raw_b64 in encoded_packets
        )
        assert record["packets_b64"] == (None if packets is None else expected_b64)
        assert record["timestamp_text"] == message["timestamp_utc"]
        assert record["battery_v"] == (message["power"] or {}).get("battery_v")


def test_publishing_preserves_all_events(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            str(event["user_id"]),
            event["event_id"],
            event["ts"].isoformat(timespec="microseconds"),
            *(event[name] for name in ("event_type", "value", "props")),
        )
        for event in collect_records(Dataset(spark, data_dir).table("events"))
    ]
    published_df = publishing.events_publish_keyed(spark, data_dir)
    assert_same_rows(collect_sorted_rows(published_df.drop("record_value")), expected)


def test_arbitrary_schema_serializes_to_strict_json(spark):
    df = spark.range(1).select(
        lit(None).cast("long").alias("user"),
        lit(at(0)).alias("time"),
        array(lit(1.5), lit(math.nan)).alias("list"),
        create_map(lit("é"), lit(math.inf)).alias("odd.name"),
    )
    ((key, value),) = collect_sorted_rows(to_keyed_records(df, "user"))
    assert key is None
    assert json.loads(value) == {
        "user": None,
        "time": "2026-03-31T23:59:00.000000+00:00",
        "list": [1.5, None],
        "odd.name": {"é": None},
    }


def test_export_ingest_round_trip(spark, tmp_path):
    df = telemetry(
        spark,
        [
            make_message(
                0.000001,
                packets=[make_packet(101, 1, bytes(range(256)))],
                satellite='"Ü"\n',
            ),
            make_message(1, None, None, battery_v=0.1 + 0.2) | {"thermal": None},
            *[make_message(2)] * 2,
        ],
    )
    topic = FolderTopic(spark, str(tmp_path), "copy")
    topic.publish(to_wire_records(df))
    assert collect_sorted_rows(to_bronze(topic.read())) == collect_sorted_rows(df)


def test_verify_copy_requires_matching_rows_and_duplicate_counts(spark):
    source_df = telemetry(spark, [make_message(packets=[make_packet(100, 1)])] * 2)
    maintenance.verify_copy(source_df, source_df)
    for rows in (
        [make_message(packets=[make_packet(100, 1)])],
        [make_message(packets=[make_packet(100, 2)])] * 2,
    ):
        with pytest.raises(maintenance.CopyMismatchError):
            maintenance.verify_copy(source_df, telemetry(spark, rows))


def test_verify_copy_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "_COMPARED_ROWS_PER_TASK", 4, raising=False)
    tracker = spark.sparkContext.statusTracker()

    def measure_max_stage_tasks(row_count):
        df = telemetry(
            spark, [make_message(second) for second in range(row_count)]
        ).coalesce(1)
        previous_job_ids = set(tracker.getJobIdsForGroup())
        maintenance.verify_copy(df, df)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    assert [measure_max_stage_tasks(20), measure_max_stage_tasks(60)] == [10, 30]


def test_verify_copy_counts_skewed_duplicates_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(maintenance, "_COMPARED_ROWS_PER_TASK", 10)
    rows = [make_message(solar_w=0.0)] * 30 + [make_message(1)]
    source_df = telemetry(spark, [make_message(solar_w=-0.0), *rows[1:]]).repartition(5)
    maintenance.verify_copy(source_df, telemetry(spark, rows).coalesce(1))
    maintenance.verify_copy(source_df.limit(0), source_df.limit(0))
    with pytest.raises(maintenance.CopyMismatchError, match="^2 distinct rows"):
        maintenance.verify_copy(source_df, telemetry(spark, rows[1:-1]))


def test_large_delivery_is_read_in_bounded_partitions(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(
        "orbitlake.sources.topics._ROW_GROUP_BYTES", 2048, raising=False
    )
    monkeypatch.setattr(
        "orbitlake.streaming.backlog._FRAMES_PER_SCAN", 2000, raising=False
    )
    configure("spark.sql.files.minPartitionNum", 1)
    topic = FolderTopic(spark, str(tmp_path / "topic"), "numbers")
    partition_sizes = []

    def record_partition_sizes(batch):
        partition_sizes.extend(
            collect_sorted_rows(
                batch.rows.groupBy(spark_partition_id()).count(), "count"
            )
        )

    topic.publish(to_keyed_records(spark.range(0, 6000, numPartitions=6), "id"))
    Consumer.backfill(topic, str(tmp_path / "checkpoint")).consume(
        lambda df: df, record_partition_sizes
    ).wait()
    assert partition_sizes == [(2000,)] * 3
    assert all(
        pq.ParquetFile(file).num_row_groups > 1 for file in tmp_path.rglob("*.parquet")
    )


def test_publish_assigns_unique_offsets_and_is_idempotent_on_retry(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "numbers")
    for delivery_id in ("first", "first", "second"):
        topic.publish(
            to_keyed_records(spark.range(0, 10, numPartitions=3), "id"), delivery_id
        )
    positions = collect_sorted_rows(topic.read(), *schemas.FRAME_POSITION)
    assert len(positions) == len(set(positions)) == 20


def test_export_keeps_each_satellite_ordered_in_one_partition(
    spark, data_root, tmp_path
):
    telemetry_df = Dataset(spark, str(data_root / "sf0.1")).telemetry
    topic = FolderTopic(spark, str(tmp_path), "export")
    topic.publish(to_wire_records(telemetry_df.repartition(6)))
    assert collect_sorted_rows(
        frame_key_audit(topic.read()).select("ordered").distinct()
    ) == [(True,)]
    assert ingest_lag_report(topic.read()).filter("out_of_order > 0").isEmpty()
    files_per_key_df = (
        topic.read().groupBy("frame_key").agg(count_distinct("_metadata.file_path"))
    )
    assert max(file_count for _, file_count in files_per_key_df.collect()) == 6


def test_failed_publish_raises_delivery_error(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    topic = FolderTopic(spark, str(tmp_path / "file" / "topic"), "numbers")
    with pytest.raises(DeliveryError, match="numbers"):
        topic.publish(to_keyed_records(spark.range(1), "id"))
