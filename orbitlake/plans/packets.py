"""Plans that encode, decode and audit payload packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import silver
from orbitlake.operators import link, packets, payload_audits
from orbitlake.plans.sandbox import Sandbox
from orbitlake.sources.datasets import Dataset


def packet_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode payloads that have a sequence count as binary packets with their wire envelope."""
    return packets.encode_packets(Dataset(spark, data_dir).payloads)


def packet_assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence counts to payloads that lack one and return those payloads."""
    return _with_hex_data(packets.assign_sequence(Dataset(spark, data_dir).payloads))


def packet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return `silver.packets`, which holds every packet with its header and status."""
    table = silver.PACKETS.build(
        Sandbox(spark).lakehouse, Dataset(spark, data_dir).telemetry
    )
    return _with_hex_data(table.read())


def payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return `silver.payload_values`, which holds each intact packet's decoded values."""
    telemetry_df = Dataset(spark, data_dir).telemetry
    return silver.PAYLOAD_VALUES.build(Sandbox(spark).lakehouse, telemetry_df).read()


def payload_mix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose packets are inconsistent with the satellite's state."""
    return payload_audits.payload_mix_audit(Dataset(spark, data_dir).telemetry)


def science_cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find science packets that were not sent with the tenth nominal message."""
    return payload_audits.science_cadence_audit(Dataset(spark, data_dir).telemetry)


def image_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose image counter is inconsistent with the captures or a downlink report."""
    return payload_audits.image_counter_audit(Dataset(spark, data_dir).telemetry)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost packets, duplicates and counter resets in the bronze history."""
    return link.sequence_gaps(Dataset(spark, data_dir).telemetry)


def packet_loss_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily link quality per satellite and APID."""
    return link.packet_loss_daily(Dataset(spark, data_dir).telemetry)


def packet_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each satellite's packet clock relative to its message clock."""
    return link.packet_clock_skew(Dataset(spark, data_dir).telemetry)


def _with_hex_data(rows: DataFrame) -> DataFrame:
    return rows.withColumn("user_data_hex", F.hex("user_data")).drop("user_data")
