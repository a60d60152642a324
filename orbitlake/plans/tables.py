"""Plans that create, load, query and maintain catalog tables."""

from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, replace

from orbitlake import maintenance, silver
from orbitlake.functions.copies import join_skewed
from orbitlake.functions.numbers import finite_or_null
from orbitlake.functions.times import SECONDS_PER_DAY, second_of_day, utc_day
from orbitlake.operators import ingest
from orbitlake.operators.messages import (
    merge_messages,
    message_day,
    packets_size,
    reading,
)
from orbitlake.operators.weather import READING_KEY
from orbitlake.plans.sandbox import Sandbox
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, CLIMATE_WEATHER
from orbitlake.sources.scratch import materialise
from orbitlake.sources.tables import DEFAULT_FILE_BYTES, DayTable


def lakehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both base tables, rerun the setup, and list their day partitions."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        lakehouse = sandbox.lakehouse
        lakehouse.set_up()
        weather, bronze = map(lakehouse.table, (CLIMATE_WEATHER, BRONZE_TELEMETRY))
        weather.append(dataset.weather)
        bronze.append(dataset.telemetry)
        lakehouse.set_up()
        try:
            lakehouse.create(BRONZE_TELEMETRY)
        except AnalysisException as exc:
            if exc.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
        else:
            raise RuntimeError(
                "the catalog let the bronze table be created a second time"
            )
        partitions_df = _summarise_day_partitions(weather).union(
            _summarise_day_partitions(bronze)
        )
        unsuffixed_name = replace("table_name", lit(lakehouse.suffix))
        return sandbox.keep(partitions_df.withColumn("table_name", unsuffixed_name))


def weather_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history, then the same batch twice to simulate a rerun, and return the table."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        table = sandbox.lakehouse.ensure(CLIMATE_WEATHER)
        for df in (dataset.weather, dataset.weather_batch, dataset.weather_batch):
            table.append(df)
        return sandbox.keep(table.read().withColumn("day", utc_day(table.time_column)))


def weather_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole weather table by its catalog name, and print its first 20 rows.

    `python -m orbitlake scan` does the same against the session's configured catalog.
    """
    with Sandbox(spark) as sandbox:
        table = sandbox.table(CLIMATE_WEATHER, Dataset(spark, data_dir).weather)
        weather_df = sandbox.keep(spark.sql(f"SELECT * FROM {table.name}"))
    weather_df.show(20)
    return weather_df


def bronze_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 7, 18, tzinfo=UTC),
    end: datetime = datetime(2026, 3, 16, 6, tzinfo=UTC),
) -> DataFrame:
    """Read state, position and voltage for a time range, using partition pruning by day."""
    readings = map(reading, ("latitude_deg", "longitude_deg", "battery_v"))
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, Dataset(spark, data_dir).telemetry)
        return sandbox.keep(
            bronze.read_range(start, end).select(*MESSAGE_KEY, "state", *readings)
        )


def silver_telemetry_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `silver.telemetry`, one flat row per message, and return it."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        table = silver.TELEMETRY.build(
            sandbox.lakehouse, dataset.telemetry, dataset.fleet
        )
        return sandbox.keep(table.read())


def packet_daily_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each satellite's packets as daily bundles per APID, and return their manifest."""
    with Sandbox(spark) as sandbox:
        manifest = silver.write_bundles(
            sandbox.lakehouse, Dataset(spark, data_dir).telemetry
        )
        return sandbox.keep(manifest.read())


def telemetry_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the bronze table twice and count inserted rows per satellite and day."""
    dataset = Dataset(spark, data_dir)
    rows_before = coalesce("count", lit(0))
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        before_df = materialise(
            bronze.read().groupBy("satellite_id", message_day()).count()
        )
        for _ in range(2):
            maintenance.backfill_missing(bronze, dataset.frames)
        min_battery_v = F.min(finite_or_null(reading("battery_v"))).alias(
            "min_battery_v"
        )
        grouped = bronze.read().groupBy("satellite_id", message_day())
        after_df = sandbox.keep(
            grouped.agg(count("*").alias("rows_after"), min_battery_v)
        )
    return after_df.join(before_df, ["satellite_id", "day"], "left").select(
        "satellite_id",
        "day",
        rows_before.alias("rows_before"),
        (col("rows_after") - rows_before).alias("inserted"),
        "rows_after",
        "min_battery_v",
    )


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch into the weather table and return the table with each row's `origin`."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        table = sandbox.table(CLIMATE_WEATHER, dataset.weather)
        quarantine = sandbox.table(maintenance.WEATHER_QUARANTINE)
        origins_df = maintenance.merge_weather(table, dataset.weather_batch, quarantine)
        merged_df = join_skewed(table.read(), origins_df, READING_KEY, "left")
        return sandbox.keep(
            merged_df.select(*table.schema.names, "origin").fillna("kept", "origin")
        )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    appends_per_day: int = 3,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Append the history in time-of-day buckets, compact the table, and return daily stats."""
    telemetry_df = Dataset(spark, data_dir).telemetry
    time_bucket = floor(
        second_of_day("timestamp_utc") * appends_per_day / SECONDS_PER_DAY
    )
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY)
        for bucket_index in range(appends_per_day):
            bronze.append(telemetry_df.filter(time_bucket == bucket_index))

        before_df = materialise(
            bronze.files_per_day().selectExpr("day", "files AS files_before")
        )
        bronze.compact(target_file_bytes)
        bronze.expire(older_than_s=0)
        after_df = bronze.files_per_day().selectExpr("day", "files AS files_after")
        daily_df = (
            merge_messages(bronze.read(), copies=count("*"), size=F.sum(packets_size()))
            .groupBy(message_day())
            .agg(
                F.sum("copies").alias("stored_rows"),
                count("*").alias("distinct_messages"),
                F.sum("size").alias("packet_bytes"),
            )
        )
        return sandbox.keep(daily_df.join(before_df, "day").join(after_df, "day"))


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2026, 3, 30),
    second_cutoff: date = date(2026, 4, 1),
) -> DataFrame:
    """Archive old partitions, ingest the topic, archive twice more, and summarise both tiers."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        archive = sandbox.table(maintenance.TELEMETRY_ARCHIVE)

        def apply_retention(cutoff: date) -> None:
            maintenance.archive_old_days(bronze, archive, cutoff)
            bronze.expire(older_than_s=0)

        apply_retention(first_cutoff)
        bronze.append(ingest.to_bronze(dataset.frames), cluster=False)
        apply_retention(second_cutoff)
        apply_retention(second_cutoff)
        return sandbox.keep(
            _summarise_tier(bronze, "bronze").union(_summarise_tier(archive, "archive"))
        )


def hourly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup, append the topic to bronze, and refresh only the affected days."""
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        bronze = sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        silver.HOURLY_ROLLUP.refresh(sandbox.lakehouse)
        bronze.append(ingest.to_bronze(dataset.frames), "arrivals", cluster=False)
        affected_days = bronze.days_of_load("arrivals")
        return sandbox.keep(
            silver.HOURLY_ROLLUP.refresh(sandbox.lakehouse, days=affected_days).read()
        )


def _count_and_time_range(time: str) -> list[Column]:
    row_count = count("*").alias("stored_rows")
    return [row_count, F.min(time).alias("first_time"), F.max(time).alias("last_time")]


def _summarise_day_partitions(table: DayTable) -> DataFrame:
    table_name = lit(table.name).alias("table_name")
    day = utc_day(table.time_column).alias("day")
    return (
        table.read()
        .groupBy(table_name, day)
        .agg(*_count_and_time_range(table.time_column))
    )


def _summarise_tier(table: DayTable, name: str) -> DataFrame:
    grouped = table.read().groupBy(
        lit(name).alias("tier"), "satellite_id", message_day()
    )
    return grouped.agg(
        *_count_and_time_range(table.time_column),
        F.sum(packets_size()).alias("packet_bytes"),
    )
