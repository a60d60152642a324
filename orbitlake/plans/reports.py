"""Plans that report on the fleet, its observations and data quality."""

from pyspark.sql import DataFrame, SparkSession

from orbitlake.operators import (
    drift,
    fleet,
    imaging,
    orbits,
    power,
    proximity,
    quality,
    signals,
    states,
    thermal,
    weather,
)
from orbitlake.sources.datasets import Dataset


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness and value range of every reading."""
    return quality.bronze_quality_profile(Dataset(spark, data_dir).telemetry)


def message_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that conflict between duplicates of the same message."""
    return quality.message_conflicts(Dataset(spark, data_dir).telemetry)


def frame_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each satellite's frames are keyed by its ID and stay in one partition."""
    return quality.frame_key_audit(Dataset(spark, data_dir).frames)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, missing fields and type mismatches on the telemetry topic per day."""
    return drift.message_schema_drift(Dataset(spark, data_dir).frames)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in each partition of the telemetry topic."""
    return quality.topic_offset_gaps(Dataset(spark, data_dir).telemetry_topic.read())


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag, duplicates and out-of-order messages per satellite and day."""
    return quality.ingest_lag_report(Dataset(spark, data_dir).frames)


def fleet_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the configured fleet with the satellites that send telemetry."""
    dataset = Dataset(spark, data_dir)
    return fleet.fleet_roster_check(dataset.telemetry, dataset.fleet)


def fleet_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each satellite's daily state distribution, battery and temperature range."""
    return fleet.fleet_daily_health(Dataset(spark, data_dir).telemetry)


def telemetry_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each telemetry outage with the satellite's condition before and after it."""
    return fleet.telemetry_outages(Dataset(spark, data_dir).telemetry)


def producer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite software restart with the run that followed it."""
    dataset = Dataset(spark, data_dir)
    return fleet.producer_restarts(dataset.telemetry, dataset.fleet)


def safe_mode_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each satellite's safe-mode entries, availability and mean time between failures."""
    dataset = Dataset(spark, data_dir)
    return states.safe_mode_reliability(dataset.telemetry, dataset.fleet)


def orbit_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each satellite's day spent in the eclipse and downlink arcs."""
    return orbits.orbit_zone_shares(Dataset(spark, data_dir).telemetry)


def orbit_revolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the energy budget and thermal cycle of every revolution."""
    dataset = Dataset(spark, data_dir)
    return orbits.orbit_revolution_summary(dataset.telemetry, dataset.fleet)


def downlink_pass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the utilisation of each pass through the downlink arc."""
    return orbits.downlink_pass_report(Dataset(spark, data_dir).telemetry)


def next_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each satellite's next eclipse and downlink window after its latest message."""
    dataset = Dataset(spark, data_dir)
    return orbits.next_zone_entries(dataset.telemetry, dataset.fleet)


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of satellites that came within 25 km of each other, per day."""
    return proximity.close_approaches(Dataset(spark, data_dir).telemetry)


def telemetry_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the voltage and CPU temperature of all satellites to a common 30-second grid."""
    return signals.telemetry_resample(Dataset(spark, data_dir).telemetry)


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide percentiles of the power and thermal readings per state."""
    return signals.sensor_quantiles(Dataset(spark, data_dir).telemetry)


def battery_deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deadband compression to the battery series, keeping changes above sensor noise."""
    return power.battery_deadband_compress(Dataset(spark, data_dir).telemetry)


def thermal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth CPU temperatures to filter out noise."""
    return thermal.thermal_smoothing(Dataset(spark, data_dir).telemetry)


def image_downlink_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each image capture to its satellite's next downlink."""
    return imaging.image_downlink_latency(Dataset(spark, data_dir).telemetry)


def target_revisit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's daily image count and longest revisit interval."""
    return imaging.target_revisit_times(Dataset(spark, data_dir).telemetry)


def capture_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each captured image to the latest weather observation from its region."""
    dataset = Dataset(spark, data_dir)
    return imaging.capture_weather_match(dataset.telemetry, dataset.weather)


def science_ground_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the science readings on a five-degree ground grid."""
    return imaging.science_ground_map(Dataset(spark, data_dir).telemetry)


def ground_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of ground cells overflown."""
    return imaging.ground_coverage(Dataset(spark, data_dir).telemetry)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily climate summary for each weather station."""
    return weather.weather_daily_summary(Dataset(spark, data_dir).weather)
