"""Plans that validate orbit, state, power and thermal readings against the spacecraft's design."""

from pyspark.sql import DataFrame, SparkSession

from orbitlake import silver
from orbitlake.operators import orbits, power, signals, states, thermal
from orbitlake.plans.sandbox import Sandbox
from orbitlake.sources.datasets import Dataset


def orbit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions and speeds that deviate from the configured orbits."""
    dataset = Dataset(spark, data_dir)
    return orbits.orbit_residuals(dataset.telemetry, dataset.fleet)


def orbit_phase_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where the orbital phase did not advance by exactly one tick."""
    dataset = Dataset(spark, data_dir)
    return orbits.orbit_phase_step_audit(dataset.telemetry, dataset.fleet)


def state_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state transitions per satellite, flagging invalid ones and orbit zone mismatches."""
    return states.state_transition_audit(Dataset(spark, data_dir).telemetry)


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return `silver.state_episodes`, with one row per continuous period in a state."""
    telemetry = Dataset(spark, data_dir).telemetry
    return silver.STATE_EPISODES.build(Sandbox(spark).lakehouse, telemetry).read()


def power_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the power readings, net energy and battery voltage of each state episode."""
    dataset = Dataset(spark, data_dir)
    return power.power_audit(dataset.telemetry, dataset.fleet, dataset.profiles)


def battery_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each battery voltage with the charge model's prediction."""
    dataset = Dataset(spark, data_dir)
    return power.battery_model_drift(dataset.telemetry, dataset.fleet, dataset.profiles)


def thermal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that deviate from their one-step prediction."""
    dataset = Dataset(spark, data_dir)
    return thermal.thermal_residuals(dataset.telemetry, dataset.fleet, dataset.profiles)


def thermal_limit_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when satellites in the nominal state were outside their temperature limits."""
    return thermal.thermal_limit_excursions(Dataset(spark, data_dir).telemetry)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a temperature sensor reported a constant value."""
    return thermal.stuck_sensor_runs(Dataset(spark, data_dir).telemetry)


def sensor_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voltage and temperature outliers against each satellite's five-minute rolling mean."""
    return signals.sensor_rolling_outliers(Dataset(spark, data_dir).telemetry)
