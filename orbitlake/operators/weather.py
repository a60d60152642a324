"""Weather operators: daily summaries and deduplication of correction batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)

from orbitlake import schemas
from orbitlake.functions.numbers import finite_or_null, is_finite, is_true
from orbitlake.functions.times import utc_day

# A station is identified by its coordinates and reports one reading per timestamp.
READING_KEY = ("datetime", "lat", "long")

_MEASURES = ("temp", "precip", "wind_speed")


def has_station_and_time() -> Column:
    """Return whether a weather row has a valid key: a timestamp and finite coordinates."""
    return is_true(isnotnull("datetime") & is_finite("lat") & is_finite("long"))


def deduplicate_readings(batch: DataFrame) -> DataFrame:
    """Return one row per valid key, taking the maximum so the result is order-independent."""
    max_row = F.max(struct(*_MEASURES, "cloud_coverage", *READING_KEY)).alias("winner")
    deduplicated = (
        batch.filter(has_station_and_time()).groupBy(*READING_KEY).agg(max_row)
    )
    return deduplicated.select(*(f"winner.{name}" for name in schemas.WEATHER.names))


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Summarise temperature, precipitation, wind and modal cloud coverage per station and day."""
    readings = (
        weather.filter(has_station_and_time())
        .groupBy(*READING_KEY)
        .agg(
            *(F.min(finite_or_null(name)).alias(name) for name in _MEASURES),
            nullif(lower(trim(F.min("cloud_coverage"))), lit("")).alias("sky"),
        )
    )
    by_sky = readings.groupBy(
        "lat", "long", utc_day("datetime").alias("day"), "sky"
    ).agg(
        count("*").alias("reports"),
        count("temp").alias("temps"),
        F.sum("temp").alias("temp_sum"),
        F.min("temp").alias("coldest"),
        F.max("temp").alias("warmest"),
        F.sum("precip").alias("precip"),
        F.max("wind_speed").alias("wind_speed"),
    )
    frequency_sort_key = when(isnotnull("sky"), struct(-col("reports"), "sky"))
    return by_sky.groupBy("lat", "long", "day").agg(
        F.sum("reports").alias("readings"),
        F.min("coldest").alias("min_temp"),
        F.max("warmest").alias("max_temp"),
        try_divide(F.sum("temp_sum"), F.sum("temps")).alias("mean_temp"),
        F.sum("precip").alias("total_precip"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min(frequency_sort_key)["sky"].alias("sky"),
    )
