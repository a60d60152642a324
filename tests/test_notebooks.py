"""Tests for user SQL against the standard table names, and for sandbox cleanup."""

import re
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import orbitlake
from orbitlake import schemas
from orbitlake.plans import notebooks, streams
from orbitlake.plans.sandbox import Sandbox
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import CLIMATE_WEATHER
from orbitlake.sources.scratch import SHARED_FOLDER_SETTING, shared_folder
from orbitlake.sources.scripts import run_script
from orbitlake.sources.storage import StoragePath
from tests.building import at, table, weather
from tests.comparing import collect_sorted_rows

LOW_BATTERY_COUNT_SQL = (
    "SELECT count(*) FROM bronze.satellite_telemetry WHERE power.battery_v < :volts"
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_parameterized_sql_resolves_bronze_table(spark, data_dir):
    expected = Dataset(spark, data_dir).telemetry.filter("power.battery_v < 27").count()
    result_df = notebooks.adhoc_sql_state_summary(
        spark, data_dir, LOW_BATTERY_COUNT_SQL, {"volts": 27}
    )
    assert result_df.first()[0] == expected > 0


def test_existing_user_table_is_queried_but_not_modified(spark, data_dir):
    spark.sql("CREATE NAMESPACE bronze")
    try:
        seed_sql = "SELECT named_struct('battery_v', 1) AS power"
        spark.sql(f"CREATE TABLE bronze.satellite_telemetry AS {seed_sql}")
        result_df = notebooks.adhoc_sql_state_summary(
            spark, data_dir, LOW_BATTERY_COUNT_SQL, {"volts": 27}
        )
        assert result_df.first()[0] == 1
        with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
            notebooks.notebook_sql_script(spark, data_dir)
        assert not notebooks.notebook_remote_session(spark, data_dir).isEmpty()
        assert spark.table("bronze.satellite_telemetry").count() == 1
    finally:
        spark.sql("DROP NAMESPACE bronze CASCADE")


def test_plan_cleans_up_namespaces_tables_and_stream_directories(spark, data_dir):
    def list_resources():
        names = StoragePath(spark, shared_folder(spark)).names()
        return spark.catalog.listDatabases(), [
            name for name in names if "rdd-" not in name
        ]

    shared_folder(spark)
    resources_before = list_resources()
    result_df = streams.stream_latest_status(spark, data_dir)
    assert list_resources() == resources_before and not result_df.isEmpty()


def test_insert_partitions_by_day_and_time_range_prunes_partitions(spark):
    batch_df = table(
        spark, [weather(59, 1.0), weather(60, 2.0), weather(None, 3.0)], schemas.WEATHER
    )
    with Sandbox(spark, plain_names=True) as sandbox:
        weather_table = sandbox.table(CLIMATE_WEATHER)
        insert_sql = "-- FROM nowhere\ninsert into climate.weather SELECT * FROM batch"
        run_script(sandbox.lakehouse, [insert_sql], inputs={"batch": batch_df})
        assert {partition.day for partition in weather_table.partitions()} == {
            "2026-03-31",
            "2026-04-01",
            None,
        }

        namespace_dir = Path(
            sandbox.lakehouse.folder_of("climate").removeprefix("file:")
        )
        (out_of_range_file,) = namespace_dir.glob(
            "*/event_date=2026-03-31/*/*/*.parquet"
        )
        out_of_range_file.write_bytes(b"unreadable on purpose")
        query = "SELECT w.temp, 'FROM climate.weather' FROM climate.weather w"
        result_df = run_script(sandbox.lakehouse, [query], time_range=(at(60), at(90)))
        assert collect_sorted_rows(result_df) == [(2.0, "FROM climate.weather")]


def test_notebook_runs_without_spark_context_or_jvm_access(
    spark, data_dir, monkeypatch
):
    shared_dir = shared_folder(spark)
    spark_context = spark.sparkContext
    original_conf_get = spark.conf.get

    def get_guarded_spark_context(session):
        if sys._getframe(1).f_globals["__name__"].startswith("orbitlake"):
            raise AttributeError("a remote session has no context")
        return spark_context

    def get_remote_conf(key, *default):
        return (
            shared_dir
            if key == SHARED_FOLDER_SETTING
            else original_conf_get(key, *default)
        )

    monkeypatch.setattr(
        SparkSession, "sparkContext", property(get_guarded_spark_context)
    )
    monkeypatch.setattr(spark.conf, "get", get_remote_conf)
    monkeypatch.delattr(StoragePath, "__init__")
    assert not notebooks.notebook_remote_session(spark, data_dir).isEmpty()


def test_operators_and_models_use_only_the_public_api():
    root = Path(orbitlake.__file__).parent
    for package in ("functions", "series", "operators", "models"):
        for file in (root / package).glob("*.py"):
            assert not re.search(
                r"sparkContext|\._j[a-z]+\b|\.rdd\b|StoragePath", file.read_text()
            )
