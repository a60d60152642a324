"""Build clean messages from bronze rows, which may be duplicated, conflicting or incomplete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    length,
    lit,
    transform,
)

from orbitlake import mission, schemas
from orbitlake.functions.numbers import finite_or_null, is_true
from orbitlake.functions.orbit import in_downlink, in_eclipse
from orbitlake.functions.rows import alias_columns
from orbitlake.functions.times import utc_day
from orbitlake.series import PER_SATELLITE, with_previous


def reading(name: str) -> Column:
    """Return the nested column for one of the eleven bronze readings, given its field name."""
    return col(f"{schemas.GROUP_OF_READING[name]}.{name}")


def has_apid(apid: int) -> Column:
    """Check whether a bronze row contains a packet with this APID, without validating its bytes."""
    return is_true(array_contains("payload_packets.apid", apid))


def packets_size() -> Column:
    """Return the total size in bytes of a bronze row's packets; null data and arrays count as 0."""
    zero = lit(0).cast("long")
    lengths = array_compact(transform("payload_packets.raw_data", length))
    return coalesce(aggregate(lengths, zero, lambda total, size: total + size), zero)


def in_state(*states: str) -> Column:
    """Check whether `state` exactly matches one of `states`."""
    return col("state").isin(*states)


def message_day() -> Column:
    """Return the UTC date of the message timestamp, aliased as `day`."""
    return utc_day("timestamp_utc").alias("day")


def merge_messages(
    telemetry: DataFrame, *fields: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by satellite and timestamp, selecting the state and readings named in `fields`.

    Each field takes its minimum non-null, finite value across duplicates. This rule is independent
    of row order and allows partial aggregation before the shuffle.
    """
    field_aggregates = {
        name: F.min(name if name == "state" else finite_or_null(reading(name)))
        for name in fields
    }
    return telemetry.groupBy(*schemas.MESSAGE_KEY).agg(
        *alias_columns(field_aggregates | aggregates)
    )


def consecutive_pairs(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the messages that follow another from the same satellite with no loss of contact.

    Adds the previous message's timestamp as `previous_time` and `columns` as `previous_<column>`.
    """
    paired = with_previous(messages, PER_SATELLITE, columns, mission.MAX_GAP_S)
    return paired.dropna(subset="previous_time")


def with_fleet_settings(df: DataFrame, fleet: DataFrame, *settings: str) -> DataFrame:
    """Left join `settings` from the fleet table, using mission defaults for unmatched satellites.

    The fleet table grows with the data, so there is no broadcast hint. Spark broadcasts it while
    it is under the session's broadcast threshold, and otherwise splits skewed join partitions.
    """
    joined = df.join(fleet.select("satellite_id", *settings), "satellite_id", "left")
    return joined.withColumns(
        {
            name: coalesce(name, lit(mission.FLEET_DEFAULTS.get(name)))
            for name in settings
        }
    )


def silver_telemetry(telemetry: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return one flat row per message, with its copy count, zone flags and fleet settings."""
    messages = merge_messages(telemetry, "state", *schemas.READINGS, copies=count("*"))
    fleet = fleet.withColumnRenamed("satellite_name", "fleet_name")
    return with_fleet_settings(messages, fleet, "fleet_name", "tick_interval_s").select(
        *schemas.MESSAGE_KEY,
        "copies",
        "state",
        is_true(in_state(*mission.STATES)).alias("known_state"),
        *schemas.READINGS,
        in_eclipse(col("phase_rad")).alias("in_eclipse"),
        in_downlink(col("phase_rad")).alias("in_downlink"),
        "fleet_name",
        "tick_interval_s",
    )


def daily_storage_stats(telemetry: DataFrame) -> DataFrame:
    """Compute the row count, distinct timestamp count and time range per satellite and day."""
    return (
        merge_messages(telemetry, copies=count("*"))
        .groupBy("satellite_id", message_day())
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("distinct_times"),
            F.min("timestamp_utc").alias("first_time"),
            F.max("timestamp_utc").alias("last_time"),
        )
    )
