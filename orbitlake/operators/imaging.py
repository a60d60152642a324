"""Payload analytics: image captures, science readings and ground coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from orbitlake import mission
from orbitlake.functions.numbers import is_finite
from orbitlake.functions.orbit import is_valid_lat_lon
from orbitlake.functions.times import SECONDS_PER_HOUR, seconds_between
from orbitlake.operators.messages import (
    has_apid,
    in_state,
    merge_messages,
    message_day,
    reading,
)
from orbitlake.operators.packets import decode_payloads
from orbitlake.operators.weather import has_station_and_time
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import (
    PER_SATELLITE,
    Series,
    asof_join,
    max_before,
    min_after,
    sum_before,
)
from orbitlake.series.slices import cumulative_frame
from orbitlake.sources.scratch import materialise

# Valid measurement range of the science instrument.
_SCIENCE_RANGE = (0.1, 100.0)

# 2 ** 16 registers give a relative standard error of about 0.4%.
_SKETCH_BITS = 16


def image_downlink_latency(telemetry: DataFrame) -> DataFrame:
    """Compute each capture's queue position and latency to its satellite's next downlink."""
    imaging = telemetry.filter(
        in_state(mission.NOMINAL, mission.DOWNLINK_PASS)
        & has_apid(mission.IMAGING_APID)
    )
    events = merge_messages(
        imaging,
        capture=bool_or(in_state(mission.NOMINAL)),
        downlink=bool_or(in_state(mission.DOWNLINK_PASS)),
    )
    downlink_at = when(col("downlink"), col("timestamp_utc"))
    captures = min_after(events, PER_SATELLITE, downlink_at, "downlink_time").filter(
        "capture"
    )
    # Wrap the key in a struct so it is never null: captures with no later downlink form a queue too.
    queued = materialise(
        captures.select(*MESSAGE_KEY, struct("downlink_time").alias("queue"))
    )
    return sum_before(
        queued, Series(("satellite_id", "queue")), lit(1), "ahead"
    ).select(
        "satellite_id",
        col("timestamp_utc").alias("capture_time"),
        "queue.downlink_time",
        seconds_between("timestamp_utc", "queue.downlink_time").alias("wait_s"),
        (col("ahead") + 1).alias("queue_place"),
    )


def target_revisit_times(telemetry: DataFrame) -> DataFrame:
    """Compute fleet-wide capture counts and the longest revisit interval per target and day."""
    images = decode_payloads(telemetry, mission.IMAGING_APID).dropna(subset="target")
    captures = materialise(images.select("target", *MESSAGE_KEY).distinct())
    # The whole fleet shares a few targets, so use short time slices to limit skew.
    by_target = Series(("target",), slice_width=60)
    capture_time = col("timestamp_utc")
    previous_time = col("previous_time")
    return (
        max_before(captures, by_target, capture_time, "previous_time")
        .groupBy("target", message_day())
        .agg(
            count("*").alias("captures"),
            count_distinct("satellite_id").alias("satellites"),
            F.max(capture_time).alias("last_capture"),
            F.max(
                when(
                    previous_time < capture_time,
                    seconds_between(previous_time, capture_time),
                )
            ).alias("max_wait_s"),
        )
    )


def capture_weather_match(
    telemetry: DataFrame, weather: DataFrame, cell_deg: int = 10, within_h: int = 12
) -> DataFrame:
    """As-of join each capture to its grid cell's latest weather report within `within_h`, if any."""
    latitude = reading("latitude_deg")
    longitude = reading("longitude_deg")
    imaging = telemetry.filter(
        in_state(mission.NOMINAL) & has_apid(mission.IMAGING_APID)
    )
    captures = merge_messages(
        imaging.filter(is_finite(latitude) & is_finite(longitude)),
        place=F.min(struct(latitude.alias("lat"), longitude.alias("long"))),
    ).select(*MESSAGE_KEY, *_grid_cell(col("place.lat"), col("place.long"), cell_deg))
    reports = (
        weather.filter(has_station_and_time() & isnotnull("cloud_coverage"))
        .groupBy(
            *_grid_cell(col("lat"), col("long"), cell_deg),
            col("datetime").alias("timestamp_utc"),
        )
        .agg(F.min(struct("lat", "long", "cloud_coverage")).alias("report"))
    )
    by_cell = Series(("cell_lat", "cell_lon"))
    return asof_join(captures, reports, by_cell, within_h * SECONDS_PER_HOUR).select(
        *MESSAGE_KEY,
        col("match.timestamp_utc").alias("weather_time"),
        col("match.report.lat").alias("station_lat"),
        col("match.report.long").alias("station_long"),
        "match.report.cloud_coverage",
    )


def science_ground_map(telemetry: DataFrame, cell_deg: int = 5) -> DataFrame:
    """Aggregate science readings per ground grid cell, keyed by the cell's south-west corner."""
    geolocated = _filter_valid_positions(telemetry).select(
        *MESSAGE_KEY,
        reading("latitude_deg"),
        reading("longitude_deg"),
        "payload_packets",
    )
    value = col("science_value")
    samples = (
        decode_payloads(geolocated, mission.SCIENCE_APID)
        .filter(value.between(*_SCIENCE_RANGE))
        .select(*MESSAGE_KEY, "latitude_deg", "longitude_deg", value)
        .distinct()
    )
    cells = samples.groupBy(
        *_grid_cell(col("latitude_deg"), col("longitude_deg"), cell_deg)
    ).agg(
        count("*").alias("samples"),
        count_distinct("satellite_id").alias("satellites"),
        avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return cells.withColumns(
        {name: (col(name) * cell_deg).cast("int") for name in ("cell_lat", "cell_lon")}
    )


def ground_coverage(telemetry: DataFrame, cell_deg: float = 0.125) -> DataFrame:
    """Estimate the daily and cumulative number of distinct ground cells the fleet overflies.

    Only one HyperLogLog sketch per day and task is shuffled, and the window runs over daily rows.
    """
    cell_hash = xxhash64(
        *_grid_cell(reading("latitude_deg"), reading("longitude_deg"), cell_deg)
    )
    daily = (
        _filter_valid_positions(telemetry)
        .groupBy(message_day())
        .agg(
            count("*").alias("positions"),
            hll_sketch_agg(cell_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        cumulative_frame(Window.orderBy("day"))
    )
    return daily.select(
        "day",
        "positions",
        hll_sketch_estimate("sketch").alias("day_cells"),
        hll_sketch_estimate(cumulative_sketch).alias("cells_to_date"),
    )


def _filter_valid_positions(telemetry: DataFrame) -> DataFrame:
    return telemetry.filter(
        is_valid_lat_lon(reading("latitude_deg"), reading("longitude_deg"))
    )


def _grid_cell(latitude: Column, longitude: Column, cell_deg: float) -> list[Column]:
    return [
        floor(latitude / cell_deg).alias("cell_lat"),
        floor(longitude / cell_deg).alias("cell_lon"),
    ]
