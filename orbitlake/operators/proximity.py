"""Detect close approaches between satellites in the fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from orbitlake.functions.orbit import to_cartesian
from orbitlake.functions.rows import alias_columns
from orbitlake.functions.times import MICROS_PER_SECOND, utc_day
from orbitlake.operators.messages import merge_messages
from orbitlake.sources.scratch import materialise

_POSITION_READINGS = ("altitude_km", "latitude_deg", "longitude_deg")
_CARTESIAN_AXES = ("x", "y", "z")

# Cell size as a multiple of the search distance. Larger cells: fewer probes, more candidates.
_CELL_SIZE_FACTOR = 4

# Cells with more tracks than this, such as where all orbits cross, are salted to avoid join skew.
_TRACKS_PER_SALT = 128

# Prevents rounding error from dropping a pair at exactly the search distance.
_TOLERANCE_FACTOR = 1 + 1e-9


def close_approaches(
    telemetry: DataFrame, distance_km: float = 25.0, within_s: float = 1.0
) -> DataFrame:
    """Summarise encounters (messages close in both time and space) per satellite pair and day.

    Points are bucketed into a space-time grid in Earth-centred coordinates, so the poles, date
    line and midnight need no special handling. A satellite's messages in one cell form a track.
    Tracks are joined only to other satellites' tracks in cells within range, so a high-rate
    satellite is never paired with itself. Points are compared only if their tracks' bounding
    boxes are within range.
    """
    within_micros = within_s * MICROS_PER_SECOND
    margins = {
        "t": within_micros + 1,
        **dict.fromkeys(_CARTESIAN_AXES, distance_km * _TOLERANCE_FACTOR),
    }
    tracks = materialise(_build_tracks(telemetry, margins))

    probes = tracks
    for axis, margin in margins.items():
        low = col(f"low_{axis}") - margin
        high = col(f"high_{axis}") + margin
        cells = sequence(_cell_index(low, margin), _cell_index(high, margin))
        probes = probes.withColumn(f"cell_{axis}", explode(cells))

    cell = xxhash64(*(f"cell_{axis}" for axis in margins)).alias("cell")
    bbox_columns = [f"{bound}_{axis}" for axis in margins for bound in ("low", "high")]
    track = struct("satellite_id", "points", *bbox_columns)
    a, b = _salt_skewed_cells(
        probes.select(cell, track.alias("a")), tracks.select(cell, track.alias("b"))
    )
    bboxes_in_range = " AND ".join(
        f"a.low_{axis} - b.high_{axis} <= {margin}D AND b.low_{axis} - a.high_{axis} <= {margin}D"
        for axis, margin in margins.items()
    )
    points_in_window = F.filter(
        "b.points", lambda q: F.abs(col("p.t") - q["t"]) <= within_micros
    )
    # Force a sort-merge join instead of a broadcast: both sides grow with the fleet, and Spark
    # underestimates the size of exploded data.
    pairs = (
        a.join(b.hint("merge"), ["cell", "salt"])
        .filter(f"a.satellite_id < b.satellite_id AND {bboxes_in_range}")
        .withColumns({f"satellite_{side}": col(side)["satellite_id"] for side in "ab"})
        .withColumn("p", explode("a.points"))
        .withColumn("q", explode(points_in_window))
    )

    p, q = col("p"), col("q")
    distance = sqrt(
        sum((p[axis] - q[axis]) * (p[axis] - q[axis]) for axis in _CARTESIAN_AXES)
    )
    encounter_time = timestamp_micros(least(p["t"], q["t"]))
    return (
        pairs.filter(distance <= distance_km)
        .groupBy("satellite_a", "satellite_b", utc_day(encounter_time).alias("day"))
        .agg(
            count("*").alias("encounters"),
            F.min(encounter_time).alias("first_time"),
            F.min(distance).alias("closest_km"),
        )
    )


def _salt_skewed_cells(
    probes: DataFrame, tracks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the tracks in each skewed cell and replicate its probes for every salt value."""
    salts = ceil(count("*") / _TRACKS_PER_SALT).alias("salts")
    skewed_cells = materialise(tracks.groupBy("cell").agg(salts).filter("salts > 1"))
    if skewed_cells.isEmpty():
        return probes.withColumn("salt", lit(0)), tracks.withColumn("salt", lit(0))
    num_salts = coalesce("salts", lit(1))
    probe_salt = explode(sequence(lit(0), num_salts - 1))
    track_salt = pmod(F.hash("b.satellite_id"), num_salts)
    return tuple(
        df.join(skewed_cells, "cell", "left").withColumn("salt", salt).drop("salts")
        for df, salt in ((probes, probe_salt), (tracks, track_salt))
    )


def _build_tracks(telemetry: DataFrame, margins: dict[str, float]) -> DataFrame:
    """Group points by satellite and cell into short tracks, each with its bounding box."""
    messages = merge_messages(telemetry, *_POSITION_READINGS).dropna(
        subset=_POSITION_READINGS
    )
    points = messages.select(
        "satellite_id",
        unix_micros("timestamp_utc").alias("t"),
        *alias_columns(to_cartesian(*map(col, _POSITION_READINGS))),
    )
    cells = {
        f"cell_{axis}": _cell_index(col(axis), margin)
        for axis, margin in margins.items()
    }
    return points.groupBy("satellite_id", *alias_columns(cells)).agg(
        collect_list(struct(*margins)).alias("points"),
        *(F.min(axis).alias(f"low_{axis}") for axis in margins),
        *(F.max(axis).alias(f"high_{axis}") for axis in margins),
    )


def _cell_index(coordinate: Column, margin: float) -> Column:
    return coalesce(floor(coordinate / (margin * _CELL_SIZE_FACTOR)), lit(0))
