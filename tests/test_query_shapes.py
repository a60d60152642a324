"""Tests for the physical plan properties that queries rely on to scale."""

import math
import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from orbitlake.cli import get_all_plans
from orbitlake.functions.copies import join_skewed
from orbitlake.operators import ingest, proximity, quality
from orbitlake.series import in_equal_slices, sum_before
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.topics import FolderTopic, repartition_frames
from tests.building import at, frames, make_message, telemetry, wire


@pytest.fixture
def plan_text(spark, data_root, configure):
    """Provide a function that runs a DataFrame or named plan and returns its final physical plan."""
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(query):
        if isinstance(query, str):
            query = get_all_plans()[query](spark, str(data_root / "sf0.001"))
        query.collect()
        return (
            query._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial")[0]
        )

    return explain


def test_ingest_does_not_shuffle_or_parse_in_filters(spark, data_root, plan_text):
    frames_df = Dataset(spark, str(data_root / "sf0.001")).telemetry_topic.read()
    plan = plan_text(ingest.to_bronze(frames_df))
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        plan.count('{"seal') == 2
    ), "the value is wrapped, and so parsed, in one place"
    assert not re.search(r"Filter .*(from_json|RLIKE)", plan)


def test_archive_with_many_files_is_not_repartitioned(spark, data_root, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    recorded_df = Dataset(spark, str(data_root / "sf0.1")).telemetry_topic.read()
    topic.deliver(recorded_df.repartition(spark.sparkContext.defaultParallelism))
    frames_df = topic.read()
    assert repartition_frames(frames_df) is frames_df


@pytest.mark.parametrize("name", ["packet_encode", "frame_packet_decode"])
def test_codecs_stay_in_the_jvm_and_do_not_shuffle(
    spark, data_root, tmp_path, plan_text, name
):
    for table in ("telemetry_frames", "packet_inputs"):
        df = Dataset(spark, str(data_root / "sf0.001")).table(table)
        df.repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
    assert not re.search(
        "Exchange|Python|Pandas", plan_text(get_all_plans()[name](spark, tmp_path))
    )


def test_scans_prune_unused_nested_fields(plan_text):
    assert "orbital:struct<phase_rad:double>>" in plan_text("orbit_zone_shares")
    assert "raw_data" not in plan_text("sequence_gaps")
    assert "raw_data" not in plan_text("producer_restarts")
    assert "raw_data" not in plan_text("packet_clock_skew")
    assert "frame_value" not in plan_text("topic_offset_gaps")


@pytest.mark.parametrize(
    "name",
    [
        "image_counter_audit",
        "orbit_revolution_summary",
        "packet_loss_daily",
        "power_audit",
        "sensor_rolling_outliers",
        "state_transition_audit",
        "telemetry_outages",
        "thermal_residuals",
    ],
)
def test_windows_are_not_partitioned_by_satellite_alone(plan_text, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_text(name)
    windows = re.findall(r"windowspecdefinition\((.*?)(?: ASC| DESC)", plan)
    assert windows and all(re.search(r"(_slice|_lane|block)#\w+, ", w) for w in windows)
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)
    # Only the state profiles are broadcast, and their size is checked first.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {"state"}


def test_payloads_with_same_timestamp_are_numbered_in_parallel(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8000).withColumns({"key": lit("hot"), "ts": lit(0)})
    sliced_df, order = in_equal_slices(df, ["key"], ["ts", "id"])
    assert (
        max(size for _, size in sliced_df.groupBy(order.time).count().collect()) < 2000
    )
    assert sum_before(sliced_df, order, lit(1), "place").where("place <> id").isEmpty()


def test_frames_with_same_timestamp_are_ordered_in_parallel(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    slice_sizes = []
    original_max_before = quality.max_before

    def record_slice_sizes(df, order, *args):
        slice_sizes.extend(
            n for _, n in df.groupBy(order.slice_at(spark)).count().collect()
        )
        return original_max_before(df, order, *args)

    monkeypatch.setattr(quality, "max_before", record_slice_sizes)
    replay_df = frames(spark, [wire(make_message(n ^ 1)) for n in range(2000)])
    report_df = quality.ingest_lag_report(
        replay_df.withColumn("frame_time", lit(at(0)))
    )
    assert report_df.first().out_of_order == 1000
    assert len(slice_sizes) == 8 and max(slice_sizes) < 500


def test_skewed_join_distributes_hot_key_and_duplicate_rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    value = when(col("id") < 200_000, -0.0).otherwise(col("id") - 200_000.0)
    skewed_df = spark.range(210_000).select(lit(1).alias("key"), value.alias("value"))
    joined_df = join_skewed(
        skewed_df, spark.sql("SELECT 1 AS key, 'x' AS tag"), ["key"], "left"
    )
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 70_000
    )
    assert joined_df.where("tag = 'x' AND string(value) = '-0.0'").count() == 200_000
    assert joined_df.count() == 210_000


def test_salting_dense_cell_does_not_drop_or_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_TRACKS_PER_SALT", 4)
    messages = [
        make_message(satellite=f"S{n}", altitude_km=550.0 + n) for n in range(20)
    ]
    actual = proximity.close_approaches(telemetry(spark, messages)).collect()
    assert [row.encounters for row in actual] == [1] * math.comb(20, 2)


def test_close_approaches_is_an_equi_join(plan_text):
    assert not re.search("Cartesian|NestedLoop", plan_text("close_approaches"))


@pytest.mark.parametrize("name", ["thermal_smoothing", "battery_model_drift"])
def test_recurrences_scan_their_input_once(plan_text, name):
    assert len(re.findall(r"FileScan.*satellite_telemetry", plan_text(name))) == 1
