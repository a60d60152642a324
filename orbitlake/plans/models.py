"""Plans that fit models to historical bronze telemetry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orbitlake.models import anomalies, classifier, clusters, fits, forecast, markov
from orbitlake.sources.datasets import Dataset

# Models are trained on data before this cutoff and applied to data at or after it.
TRAINING_CUT = datetime(2026, 3, 22, tzinfo=UTC)


def state_markov_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per-satellite state probabilities 10, 100 and 1000 ticks after a nominal message."""
    return markov.state_markov_forecast(Dataset(spark, data_dir).telemetry)


def thermal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's target temperatures and settling rates from the readings."""
    dataset = Dataset(spark, data_dir)
    return fits.thermal_model_fit(dataset.telemetry, dataset.fleet)


def orbit_parameter_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each satellite's inclination and orbital period from its ground track."""
    return fits.orbit_parameter_fit(Dataset(spark, data_dir).telemetry)


def battery_drain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each battery's drain rate during eclipse and flag weak batteries."""
    return fits.battery_drain_fit(Dataset(spark, data_dir).telemetry)


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each message's voltage and temperatures, given its state."""
    return anomalies.anomaly_scores(Dataset(spark, data_dir).telemetry)


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster messages into operating modes using only their sensor readings."""
    return clusters.operating_mode_clusters(Dataset(spark, data_dir).telemetry)


def state_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Return the reported and predicted state of each message from the cutoff on."""
    return classifier.state_classifier(Dataset(spark, data_dir).telemetry, cutoff)


def battery_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Return the forecast and actual voltage ten minutes after each message from the cutoff on."""
    dataset = Dataset(spark, data_dir)
    return forecast.battery_forecast(dataset.telemetry, dataset.fleet, cutoff)
