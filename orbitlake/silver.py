"""Silver table definitions, built from bronze data by batch jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orbitlake.operators import bundles, fleet, messages, packets, states
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, Lakehouse, TableSpec
from orbitlake.sources.tables import Day, DayTable


@dataclass(frozen=True)
class SilverTable:
    """A silver table's transformation and whether it supports per-day refreshes."""

    name: str
    derive: Callable[..., DataFrame]
    time_column: str
    by_day: bool = True

    def build(
        self, lakehouse: Lakehouse, telemetry_df: DataFrame, *inputs: DataFrame
    ) -> DayTable:
        """Run the transformation and write the result, overwriting the affected day partitions.

        Creates the namespace and table if they do not exist. `inputs` are passed to `derive`.
        """
        silver_df = self.derive(telemetry_df, *inputs)
        table = lakehouse.ensure(
            TableSpec("silver", self.name, silver_df.schema, self.time_column)
        )
        # If rows span days, late-arriving data can remove a day's row and leave a stale partition.
        stale_days = (
            () if self.by_day or table.is_empty() else table.days_of(table.read())
        )
        table.replace_days(silver_df, stale_days)
        return table

    def refresh(
        self,
        lakehouse: Lakehouse,
        *inputs: DataFrame,
        days: Sequence[Day] | None = None,
    ) -> DayTable:
        """Rebuild the given days from the bronze table, or all days if `days` is None.

        A re-sent message can update stored values, so results cannot simply be appended. All
        duplicates of a message share a day, making it the smallest unit that is safe to recompute.
        """
        if days is not None and not self.by_day:
            raise ValueError(
                f"rows of {self.name} span days, so it can only be rebuilt as a whole"
            )
        bronze = lakehouse.table(BRONZE_TELEMETRY)
        telemetry_df = bronze.read() if days is None else bronze.read_days(days)
        return self.build(lakehouse, telemetry_df, *inputs)


# Takes the fleet table as a second input.
TELEMETRY = SilverTable("telemetry", messages.silver_telemetry, "timestamp_utc")
PACKETS = SilverTable("packets", packets.packet_table, "timestamp_utc")
PAYLOAD_VALUES = SilverTable("payload_values", packets.payload_values, "timestamp_utc")
HOURLY_ROLLUP = SilverTable("hourly_rollup", fleet.hourly_rollup, "hour_start")
STATE_EPISODES = SilverTable(
    "state_episodes", states.state_episodes, "start_time", by_day=False
)
# Packets are bundled by packet timestamp, which may fall on a different day than the message.
PACKET_BUNDLES = SilverTable(
    "packet_bundles", bundles.bundle_chunks, "first_time", by_day=False
)
# Derived from the bundles, not from bronze rows.
BUNDLE_MANIFEST = SilverTable(
    "bundle_manifest", bundles.bundle_manifest, "first_time", by_day=False
)

TABLES = {
    table.name: table
    for table in (TELEMETRY, PACKETS, PAYLOAD_VALUES, HOURLY_ROLLUP, STATE_EPISODES)
}


def write_bundles(lakehouse: Lakehouse, telemetry_df: DataFrame) -> DayTable:
    """Write the daily packet bundles, then write and return their manifest table."""
    return BUNDLE_MANIFEST.build(
        lakehouse, PACKET_BUNDLES.build(lakehouse, telemetry_df).read()
    )
