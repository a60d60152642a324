"""Plans for notebook workflows that run SQL and reports against catalog tables by name.

They use only the public DataFrame and SQL API, so they work in both local and remote sessions.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orbitlake.functions.times import as_utc, utc_day
from orbitlake.operators.states import state_episodes
from orbitlake.plans.sandbox import Sandbox
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, CLIMATE_WEATHER
from orbitlake.sources.scripts import run_script

STATE_SUMMARY_STATEMENT = """
SELECT date_from_unix_date(int(floor(unix_seconds(timestamp_utc) / 86400))) AS day,
       state,
       count(*) AS stored_rows,
       count(DISTINCT satellite_id) AS satellites,
       count_if(power.battery_v > double('-inf') AND power.battery_v < :low_v) AS low_battery_rows,
       max(thermal.cpu_temp_c)
           FILTER (WHERE abs(thermal.cpu_temp_c) < double('inf')) AS max_cpu_temp_c,
       sum(coalesce(array_size(payload_packets.apid), 0)) AS packets
FROM bronze.satellite_telemetry
GROUP BY ALL
"""
STATE_SUMMARY_PARAMETERS = {"low_v": 24.0}

LATITUDE_BANDS_SCRIPT = (
    """
    INSERT INTO climate.weather
    SELECT datetime, temp, lat, long, cloud_coverage, precip, wind_speed FROM weather_batch
    """,
    """
    CREATE TABLE silver.latitude_bands AS
    SELECT date_from_unix_date(int(floor(unix_seconds(taken_at) / 86400))) AS day,
           int(floor(floor(latitude) / 10) * 10) AS band,
           count_if(in_orbit) AS telemetry_rows,
           count(DISTINCT satellite_id) AS satellites,
           count_if(NOT in_orbit) AS weather_rows,
           avg(temp) FILTER (WHERE abs(temp) < double('inf')) AS mean_temp
    FROM (
        SELECT true AS in_orbit, timestamp_utc AS taken_at, orbital.latitude_deg AS latitude,
               satellite_id, null AS temp
        FROM bronze.satellite_telemetry
        UNION ALL
        SELECT false, datetime, lat, null, temp FROM climate.weather
    )
    WHERE taken_at >= :start AND taken_at < :end AND latitude BETWEEN -90 AND 90
    GROUP BY ALL
    """,
    "SELECT * FROM silver.latitude_bands",
)
LATITUDE_BANDS_RANGE = {
    "start": datetime(2026, 3, 25, 6, tzinfo=UTC),
    "end": datetime(2026, 4, 1, 18, tzinfo=UTC),
}


def adhoc_sql_state_summary(
    spark: SparkSession,
    data_dir: str,
    statement: str = STATE_SUMMARY_STATEMENT,
    parameters: Mapping[str, Any] = STATE_SUMMARY_PARAMETERS,
) -> DataFrame:
    """Run SQL with parameters on `bronze.satellite_telemetry`; by default, a summary per state.

    If the session has that table already, it is queried as it is.
    """
    with Sandbox(spark, plain_names=True) as sandbox:
        if not spark.catalog.tableExists(str(BRONZE_TELEMETRY)):
            sandbox.table(BRONZE_TELEMETRY, Dataset(spark, data_dir).telemetry)
        return sandbox.keep(run_script(sandbox.lakehouse, [statement], parameters))


def notebook_sql_script(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = LATITUDE_BANDS_SCRIPT,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL script on both base tables and `weather_batch`, and return its last result.

    Table reads are limited to the time range from the `start` parameter up to `end`. The default
    script inserts the batch and counts both tables' rows per day and latitude band. Because this
    plan writes data, it fails if tables with those names already exist in the session.
    """
    dataset, sql_params = Dataset(spark, data_dir), LATITUDE_BANDS_RANGE | dict(
        parameters or {}
    )
    sql_params |= {name: as_utc(sql_params[name]) for name in LATITUDE_BANDS_RANGE}
    with Sandbox(spark, plain_names=True) as sandbox:
        sandbox.table(CLIMATE_WEATHER, dataset.weather)
        sandbox.table(BRONZE_TELEMETRY, dataset.telemetry)
        sandbox.lakehouse.create_namespace("silver")
        sandbox.lakehouse.expect("TABLE", "silver.latitude_bands")
        time_range = (sql_params["start"], sql_params["end"])
        inputs = {"weather_batch": dataset.weather_batch}
        return sandbox.keep(
            run_script(sandbox.lakehouse, statements, sql_params, time_range, inputs)
        )


def notebook_remote_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, scan and report on tables using only APIs available in a remote session.

    Returns daily counts of weather readings, telemetry rows, low-battery rows and state episodes
    started.
    """
    dataset = Dataset(spark, data_dir)
    with Sandbox(spark) as sandbox:
        sandbox.lakehouse.set_up()
        weather, bronze = map(
            sandbox.lakehouse.table, (CLIMATE_WEATHER, BRONZE_TELEMETRY)
        )
        weather.append(dataset.weather)
        weather.append(dataset.weather_batch)
        bronze.append(dataset.telemetry)

        statement = STATE_SUMMARY_STATEMENT.replace(str(BRONZE_TELEMETRY), bronze.name)
        state_summary_df = run_script(
            sandbox.lakehouse, [statement], STATE_SUMMARY_PARAMETERS
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("stored_rows", "low_battery_rows")
        )
        return sandbox.keep(
            _count_per_day(weather.read(), "datetime", "weather_readings")
            .join(state_summary_df.groupBy("day").agg(*sum_exprs), "day", "full")
            .join(
                _count_per_day(state_episodes(bronze.read()), "start_time", "episodes"),
                "day",
                "left",
            )
            .fillna(0)
        )


def _count_per_day(rows: DataFrame, time: str, name: str) -> DataFrame:
    return rows.groupBy(utc_day(time).alias("day")).agg(count("*").alias(name))
