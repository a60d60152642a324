"""Tests for settings, the CLI, and calls to the Kafka and Iceberg connectors.

All addresses and credentials are fake. The broker and catalog are mocked, so these tests verify
the calls made to the connectors, not the behaviour of the connectors themselves.
"""

import os
import signal
import subprocess
import sys
import time
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.types import DoubleType

import orbitlake
from orbitlake import cli, schemas
from orbitlake.settings import Settings
from orbitlake.sources.iceberg_tables import IcebergTable
from orbitlake.sources.lakehouse import CLIMATE_WEATHER, NAMESPACES, Lakehouse
from orbitlake.sources.scratch import shared_folder
from orbitlake.sources.topics import BrokerTopic, FolderTopic
from orbitlake.streaming import sinks
from tests.building import TOPIC, frames, make_message, table, weather, wire
from tests.comparing import collect_sorted_rows


def test_defaults_use_latest_kafka_offsets_and_thirty_second_trigger(spark):
    settings = Settings.from_environment({"KAFKA_TOPIC": ""})
    consumer = settings.consumer(spark)
    assert consumer.topic == BrokerTopic(spark, "localhost:9092", TOPIC)
    assert (consumer.start, consumer.trigger_seconds) == ("latest", 30)
    assert consumer.max_frames_per_batch == 10_000
    assert set(settings.spark_options()) == {
        "spark.app.name",
        "spark.sql.session.timeZone",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "spark.sql.parquet.outputTimestampType",
        "spark.cleaner.referenceTracking.cleanCheckpoints",
    }


def test_catalog_and_storage_are_configured_from_environment():
    settings = Settings.from_environment(
        {
            "ICEBERG_CATALOG_URI": "http://catalog.example:8181",
            "MINIO_ENDPOINT": "http://storage.example:9000",
            "MINIO_ACCESS_KEY": "made-up-id",
            "MINIO_SECRET_KEY": "made-up-secret",
        }
    )
    options = settings.spark_options()
    assert options["spark.sql.defaultCatalog"] == "iceberg"
    assert options["spark.sql.catalog.iceberg.uri"] == "http://catalog.example:8181"
    assert options["spark.sql.catalog.iceberg.s3.secret-access-key"] == "made-up-secret"
    assert options["spark.hadoop.fs.s3a.endpoint"] == "http://storage.example:9000"
    assert "made-up" not in repr(settings)

    session = MagicMock()
    session.conf.get = options.get
    assert isinstance(settings.lakehouse(session).table(CLIMATE_WEATHER), IcebergTable)
    checkpoint = f"s3a://warehouse/checkpoints/{TOPIC}"
    assert settings.consumer(session).checkpoint == checkpoint
    assert settings.consumer(session, "status").checkpoint == f"{checkpoint}-status"


@pytest.mark.parametrize(
    "variable",
    ["TRIGGER_INTERVAL_SECONDS", "KAFKA_STARTING_OFFSETS", "MINIO_ACCESS_KEY"],
)
def test_invalid_or_incomplete_settings_are_rejected(variable):
    with pytest.raises(ValueError):
        Settings.from_environment({variable: "word"})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_kafka_source_is_rate_limited_and_tolerates_data_loss():
    session = MagicMock()
    BrokerTopic(session, "broker.example:9092", TOPIC).stream("earliest", 500_000)
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": TOPIC,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500000",
        "maxRecordsPerPartition": "50000",
    }


def test_iceberg_tables_are_created_with_hidden_day_partitions(spark):
    session = MagicMock()
    Lakehouse(session).set_up()
    weather_table = Lakehouse(session).table(CLIMATE_WEATHER)
    weather_table.schema = schemas.WEATHER
    weather_table.compact()
    weather_table.expire()
    weather_table.add_fields({"gusts": DoubleType()})
    statements = [call.args[0] for call in session.sql.call_args_list]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    (bronze_ddl,) = (
        text for text in statements if "bronze.satellite_telemetry" in text
    )
    assert "USING iceberg PARTITIONED BY (days(timestamp_utc))" in bronze_ddl
    assert "'write.parquet.compression-codec' = 'zstd'" in bronze_ddl


def test_published_records_include_delivery_id_header(spark):
    records = MagicMock()
    BrokerTopic(spark, "broker.example:9092", TOPIC).publish(records, "job.7")
    sample_df = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, now() AS timestamp"
    )
    assert sample_df.select(*records.select.call_args.args).first() == (
        (b"k", b"v", [("delivery_id", b"job.7")])
    )
    options = records.select().write.format().options.call_args.kwargs
    assert (options["topic"], options["kafka.acks"]) == (TOPIC, "all")


def make_fluent_writer_mock(*methods):
    """Return a mock writer on which the given methods can be chained."""
    writer = MagicMock()
    for name in methods:
        getattr(writer, name).return_value = writer
    return writer


def test_iceberg_appends_are_idempotent_by_load_id_and_overwrites_are_validated(
    spark, monkeypatch
):
    weather_df = table(spark, [weather(0), weather(60)], schemas.WEATHER)
    writer = make_fluent_writer_mock("option")
    metadata_sql = "SELECT 41 AS snapshot_id, 'main' AS name, map('orbitlake-load-id', 'job.1') AS summary"
    weather_table = IcebergTable(spark, "climate.weather", "datetime")
    weather_table.schema = schemas.WEATHER
    monkeypatch.setattr(
        weather_table, "_metadata", lambda kind: spark.sql(metadata_sql)
    )
    monkeypatch.setattr(
        "orbitlake.sources.iceberg_tables.table_properties", lambda *_: {}
    )
    monkeypatch.setattr(type(weather_df), "writeTo", lambda *_: writer)

    weather_table.append(weather_df, "job.1")
    weather_table.append(weather_df, "job.2")
    writer.append.assert_called_once()
    writer.option.assert_called_once_with(
        "snapshot-property.orbitlake-load-id", "job.2"
    )
    weather_table.replace_days(weather_df.limit(0), ["2026-04-01"])
    writer.option.assert_called_with("validate-from-snapshot-id", 41)
    assert (
        weather_df.filter(*writer.overwrite.call_args.args).collect()
        == weather_df.collect()[1:]
    )


def test_snapshot_ingest_uses_native_sink_for_iceberg_catalog(spark, monkeypatch):
    consumer = MagicMock()
    writer = make_fluent_writer_mock("format", "option")
    consumer.stream.return_value = frames(spark, [wire()])
    monkeypatch.setattr(sinks, "triggered", lambda df, *_: writer)
    sinks.start_snapshot_ingest(consumer, Lakehouse(MagicMock()))
    writer.format.assert_called_once_with("iceberg")
    writer.toTable.assert_called_once_with("bronze.satellite_telemetry")


def test_iceberg_read_days_filters_by_utc_time_range(spark):
    rows = [
        weather(59, 1.0),
        weather(60, 2.0),
        weather(86_460, 3.0),
        weather(None, 4.0),
    ]
    table(spark, rows, schemas.WEATHER).createOrReplaceTempView("stand_in")
    result_df = IcebergTable(spark, "stand_in", "datetime").read_days(
        ["2026-04-01", None]
    )
    assert collect_sorted_rows(result_df, "temp") == [(2.0,), (4.0,)]


@pytest.fixture
def environment(tmp_path):
    return {
        "TOPIC_FOLDER": str(tmp_path / "topic"),
        "PARQUET_WAREHOUSE": str(tmp_path / "warehouse"),
        "KAFKA_STARTING_OFFSETS": "earliest",
        "MAX_FRAMES_PER_BATCH": "0",
        "TRIGGER_INTERVAL_SECONDS": "0.2",
    }


@pytest.fixture
def command(spark, environment, capsys):
    """Yield a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*argv):
        arguments = cli.build_parser().parse_args(list(map(str, argv)))
        cli.run(arguments, Settings.from_environment(environment), spark)
        return capsys.readouterr().out

    yield run
    for namespace in NAMESPACES:
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


def test_weather_commands(spark, command, data_root):
    data_dir = data_root / "sf0.001"
    command("setup")
    command("append", "climate.weather", data_dir / "weather_readings.parquet")
    assert "inserted" in command("merge-weather", data_dir / "weather_batch.parquet")
    assert "only showing top 20 rows" in command("scan")
    expected_count = spark.table("climate.weather").filter("temp > 60").count()
    statement = "SELECT count(*) FROM climate.weather WHERE temp > :limit"
    assert f"|{expected_count} " in command("sql", statement, "--set", "limit=60")
    command("add-field", "climate.weather", "gusts", "double")
    insert_sql = "INSERT INTO climate.weather (datetime, gusts) VALUES (TIMESTAMP '2030-01-02', 77)"
    assert "|77.0" in command(
        "sql", insert_sql, "FROM climate.weather", "--since", "2030-01-01"
    )
    assert "only showing" not in command(
        "sql", "FROM climate.weather LIMIT 30", "--rows", 30
    )


def test_telemetry_commands(spark, command, environment, data_root, tmp_path):
    FolderTopic(spark, environment["TOPIC_FOLDER"]).deliver(
        frames(spark, [wire(), None])
    )
    FolderTopic(spark, str(tmp_path / "archive")).deliver(
        frames(spark, [wire(), wire(make_message(1))])
    )
    command("ingest", "--backlog-only", "--dead-letters")
    command("backfill", tmp_path / "archive")
    command("compact")
    command("build", "hourly_rollup", "2026-03-31")
    command(
        "build",
        "telemetry",
        "--fleet",
        data_root / "sf0.001" / "satellite_fleet.parquet",
    )
    command("publish", "bronze.satellite_telemetry", TOPIC)
    command("monitor", "status", "--backlog-only")
    assert spark.table("bronze.dead_letters").count() == 1
    assert spark.table("silver.telemetry").count() == 2
    assert collect_sorted_rows(spark.table("silver.hourly_rollup"), "messages") == [
        (2,)
    ]
    assert collect_sorted_rows(spark.table("silver.fleet_status"), "frames") == [(3,)]
    command("bundles")
    command("archive", "2026-04-01")
    assert command("expire", "--older-than-s", 0) == ""
    assert spark.table("bronze.satellite_telemetry_days").isEmpty()
    assert spark.table("bronze.telemetry_archive").count() == 2


def test_snapshot_sink_resumes_after_catalog_entries_are_dropped(
    spark, command, environment
):
    for offset in range(2):
        FolderTopic(spark, environment["TOPIC_FOLDER"]).deliver(
            frames(spark, [wire()], offset)
        )
        command("ingest", "--backlog-only", "--snapshot-sink")
        spark.sql("DROP VIEW bronze.streamed_telemetry")
        spark.sql("DROP TABLE bronze.streamed_telemetry_days")
    assert "|2 " in command("sql", "SELECT count(*) FROM bronze.streamed_telemetry")
    assert spark.table("bronze.streamed_telemetry").columns == schemas.TELEMETRY.names


def test_run_command_executes_plan_by_name(spark, command, data_root, tmp_path):
    command(
        "run",
        "fleet_roster_check",
        data_root / "sf0.001",
        "--output",
        tmp_path / "roster",
    )
    assert "status" in spark.read.parquet(str(tmp_path / "roster")).columns


def test_ingest_shuts_down_gracefully_and_resumes_in_another_process(
    spark, command, environment, tmp_path
):
    topic = FolderTopic(spark, environment["TOPIC_FOLDER"])
    topic.deliver(frames(spark, [wire()]))
    source_root = str(Path(orbitlake.__file__).parents[1])
    env_vars = (
        os.environ
        | environment
        | {"SPARK_MASTER": "local[2]", "PYTHONPATH": source_root}
    )
    env_vars["PYSPARK_SUBMIT_ARGS"] = "--conf spark.ui.enabled=false pyspark-shell"
    argv = [sys.executable, "-m", "orbitlake", "ingest"]
    with subprocess.Popen(argv, cwd=tmp_path, env=env_vars) as service:
        try:
            deadline = time.monotonic() + 180
            while not list(tmp_path.glob("warehouse/checkpoints/*/commits/0")):
                assert service.poll() is None and time.monotonic() < deadline
                time.sleep(0.2)
            service.send_signal(signal.SIGTERM)
            assert service.wait(60) == 0
        finally:
            service.kill()
    topic.deliver(frames(spark, [wire(make_message(1))], first_offset=1))
    command("ingest", "--backlog-only")
    assert spark.table("bronze.satellite_telemetry").count() == 2
