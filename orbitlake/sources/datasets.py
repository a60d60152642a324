"""Readers for a recorded dataset, with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orbitlake import schemas
from orbitlake.sources.topics import (
    FILE_BYTES_PER_BATCH,
    FolderTopic,
    repartition_frames,
)


@dataclass(frozen=True)
class Dataset:
    """The tables in `folder`, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.option("maxBytesPerTrigger", FILE_BYTES_PER_BATCH).parquet(
            self.path(name)
        )

    @property
    def telemetry(self) -> DataFrame:
        """Historical bronze telemetry."""
        return self.table("satellite_telemetry", schemas.TELEMETRY)

    @property
    def telemetry_topic(self) -> FolderTopic:
        """The archived telemetry topic."""
        return FolderTopic.existing(self.spark, self.path("telemetry_frames"))

    @property
    def frames(self) -> DataFrame:
        """Telemetry topic frames, repartitioned for parallel parsing."""
        return repartition_frames(self.telemetry_topic.read())

    @property
    def relay_topic(self) -> FolderTopic:
        """The archived relay station topic."""
        return FolderTopic.existing(self.spark, self.path("relay_frames"))

    @property
    def app_event_topic(self) -> FolderTopic:
        """The archived application event topic."""
        return FolderTopic.existing(self.spark, self.path("app_event_frames"))

    @property
    def fleet(self) -> DataFrame:
        """Per-satellite configuration."""
        return self.table("satellite_fleet", schemas.FLEET)

    @property
    def profiles(self) -> DataFrame:
        """The nominal power and thermal profile of each state."""
        return self.table("state_profiles", schemas.STATE_PROFILE)

    @property
    def payloads(self) -> DataFrame:
        """Payloads that are not yet framed as packets."""
        return self.table("packet_inputs", schemas.PACKET_INPUT)

    @property
    def weather(self) -> DataFrame:
        """Historical weather readings."""
        return self.table("weather_readings", schemas.WEATHER)

    @property
    def weather_batch(self) -> DataFrame:
        """New and corrected weather readings."""
        return self.table("weather_batch", schemas.WEATHER)
