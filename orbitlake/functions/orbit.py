"""Geometry of a circular orbit around a non-rotating Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
)

from orbitlake import mission


def in_eclipse(phase: Column) -> Column:
    """Check whether an orbital phase is in the Earth's shadow."""
    return phase.between(mission.ECLIPSE_START_RAD, mission.ECLIPSE_END_RAD)


def in_downlink(phase: Column) -> Column:
    """Check whether an orbital phase is within range of the ground station."""
    return (phase < mission.DOWNLINK_END_RAD) | (phase > mission.DOWNLINK_START_RAD)


def distance_to_zone_edge(phase: Column) -> Column:
    """Return the distance, in radians, to the nearest eclipse or downlink boundary."""
    boundaries = (
        mission.DOWNLINK_END_RAD,
        mission.ECLIPSE_START_RAD,
        mission.ECLIPSE_END_RAD,
        mission.DOWNLINK_START_RAD,
    )
    return least(*(F.abs(phase - boundary) for boundary in boundaries))


def ground_track_latitude(phase: Column, inclination_deg: Column) -> Column:
    """Return the latitude of the subsatellite point, in degrees."""
    return degrees(asin(sin(radians(inclination_deg)) * sin(phase)))


def ground_track_longitude(phase: Column, inclination_deg: Column) -> Column:
    """Return the longitude of the subsatellite point, in degrees."""
    return degrees(atan2(cos(radians(inclination_deg)) * sin(phase), cos(phase)))


def orbital_speed(altitude_km: Column) -> Column:
    """Return the circular orbital speed at the given altitude, in km/s."""
    return sqrt(
        try_divide(lit(mission.EARTH_MU), altitude_km + mission.EARTH_RADIUS_KM)
    )


def is_valid_lat_lon(latitude_deg: Column, longitude_deg: Column) -> Column:
    """Check whether both coordinates are in range. NaN is treated as invalid."""
    return latitude_deg.between(-90, 90) & longitude_deg.between(-180, 180)


def to_cartesian(
    altitude_km: Column, latitude_deg: Column, longitude_deg: Column
) -> dict[str, Column]:
    """Convert a position to Earth-centred x, y and z coordinates, in kilometres."""
    radius = altitude_km + mission.EARTH_RADIUS_KM
    latitude = radians(latitude_deg)
    longitude = radians(longitude_deg)
    return {
        "x": radius * cos(latitude) * cos(longitude),
        "y": radius * cos(latitude) * sin(longitude),
        "z": radius * sin(latitude),
    }
