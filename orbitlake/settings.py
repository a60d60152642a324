"""Deployment settings, read from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from orbitlake.sources import offsets
from orbitlake.sources.lakehouse import Lakehouse
from orbitlake.sources.topics import BrokerTopic, FolderTopic, Topic
from orbitlake.streaming.consumer import (
    BACKFILL_MAX_FRAMES,
    DEFAULT_MAX_FRAMES,
    DEFAULT_TRIGGER_SECONDS,
    Consumer,
)

# Maps each environment variable to its `Settings` field and type.
_ENV_VARIABLES = {
    "KAFKA_BOOTSTRAP": ("brokers", str),
    "KAFKA_TOPIC": ("topic_name", str),
    "KAFKA_STARTING_OFFSETS": ("start", str),
    "TOPIC_FOLDER": ("topic_folder", str),
    "MAX_FRAMES_PER_BATCH": ("max_frames_per_batch", int),
    "TRIGGER_INTERVAL_SECONDS": ("trigger_seconds", float),
    "CHECKPOINT_LOCATION": ("checkpoint", str),
    "PARQUET_WAREHOUSE": ("parquet_warehouse", str),
    "ICEBERG_CATALOG_URI": ("catalog_uri", str),
    "ICEBERG_WAREHOUSE": ("catalog_warehouse", str),
    "MINIO_ENDPOINT": ("storage_endpoint", str),
    "MINIO_ACCESS_KEY": ("access_key", str),
    "MINIO_SECRET_KEY": ("secret_key", str),
    "AWS_REGION": ("region", str),
    "SPARK_MASTER": ("master", str),
    "APP_NAME": ("app_name", str),
}

_CATALOG = "iceberg"


@dataclass(frozen=True)
class Settings:
    """Configuration for the topic, table and checkpoint locations, and the read rate.

    The topic is on the Kafka brokers unless `topic_folder` is set. Tables use Iceberg if the
    session's default catalog is an Iceberg catalog, which `catalog_uri` configures; otherwise they
    are plain Parquet. A `max_frames_per_batch` of 0 selects the larger backfill batch size.
    Credentials have no defaults, and the master is left to `spark-submit` unless it is set.
    """

    brokers: str = "localhost:9092"
    topic_name: str = "satellite-telemetry"
    start: str = offsets.LATEST
    topic_folder: str | None = None
    max_frames_per_batch: int = DEFAULT_MAX_FRAMES
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS
    checkpoint: str | None = None
    parquet_warehouse: str | None = None
    catalog_uri: str | None = None
    catalog_warehouse: str = "s3://warehouse/"
    storage_endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    region: str = "us-east-1"
    master: str | None = None
    app_name: str = "orbitlake"

    def __post_init__(self) -> None:
        offsets.validate_start(self.start)
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("the access key and the secret key must be given together")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from the environment, using defaults for unset or empty variables."""
        overrides = {}
        for env_var, (field_name, convert) in _ENV_VARIABLES.items():
            if raw_value := environment.get(env_var):
                try:
                    overrides[field_name] = convert(raw_value)
                except ValueError:
                    raise ValueError(
                        f"{env_var} must be a number, not {raw_value!r}"
                    ) from None
        return cls(**overrides)

    def spark_options(self) -> dict[str, str]:
        """Return the Spark session config, including catalog and object store access."""
        options = {
            "spark.app.name": self.app_name,
            "spark.master": self.master,
            "spark.sql.session.timeZone": "UTC",
            # Let AQE coalesce a small cached micro-batch into fewer partitions.
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            # Write timestamps with min/max statistics so filters can skip files.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Clean up checkpointed intermediate results, which a long-running monitor accumulates.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.hadoop.fs.s3a.endpoint": self.storage_endpoint,
            "spark.hadoop.fs.s3a.access.key": self.access_key,
            "spark.hadoop.fs.s3a.secret.key": self.secret_key,
        }
        if self.storage_endpoint:
            options["spark.hadoop.fs.s3a.endpoint.region"] = self.region
            options["spark.hadoop.fs.s3a.path.style.access"] = "true"
        if self.catalog_uri:
            options |= self._catalog_options()
        return {name: value for name, value in options.items() if value is not None}

    def session(self) -> SparkSession:
        """Get or create a Spark session with these settings."""
        return SparkSession.builder.config(map=self.spark_options()).getOrCreate()

    def lakehouse(self, spark: SparkSession) -> Lakehouse:
        """Return the lakehouse backed by the session's default catalog."""
        catalog = spark.conf.get("spark.sql.defaultCatalog")
        if "iceberg" in spark.conf.get(f"spark.sql.catalog.{catalog}", ""):
            return Lakehouse(spark)
        warehouse = self.parquet_warehouse or spark.conf.get("spark.sql.warehouse.dir")
        is_in_memory_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        return Lakehouse(spark, warehouse, reopenable=is_in_memory_catalog)

    def topic(self, spark: SparkSession, name: str | None = None) -> Topic:
        """Return the named topic on the configured backend, defaulting to the telemetry topic."""
        if self.topic_folder:
            return FolderTopic(spark, self.topic_folder, name or self.topic_name)
        return BrokerTopic(spark, self.brokers, name or self.topic_name)

    def consumer(
        self,
        spark: SparkSession,
        job_name: str | None = None,
        *,
        backlog_only: bool = False,
    ) -> Consumer:
        """Build a consumer for the telemetry topic.

        It uses the ingest checkpoint by default, or a sibling path suffixed with `job_name`.
        """
        checkpoint_path = self._checkpoint_folder(spark).rstrip("/")
        return Consumer(
            self.topic(spark),
            f"{checkpoint_path}-{job_name}" if job_name else checkpoint_path,
            self.start,
            self.max_frames_per_batch or BACKFILL_MAX_FRAMES,
            None if backlog_only else self.trigger_seconds,
        )

    def _checkpoint_folder(self, spark: SparkSession) -> str:
        if self.checkpoint:
            return self.checkpoint
        # Checkpoints are written through Hadoop, which uses s3a:// where Iceberg uses s3://.
        base_path = self.lakehouse(spark).warehouse or self.catalog_warehouse.replace(
            "s3:", "s3a:"
        )
        return f"{base_path.rstrip('/')}/checkpoints/{self.topic_name}"

    def _catalog_options(self) -> dict[str, str | None]:
        prefix = f"spark.sql.catalog.{_CATALOG}"
        properties = {
            "type": "rest",
            "uri": self.catalog_uri,
            "warehouse": self.catalog_warehouse,
            "client.region": self.region,
            "s3.endpoint": self.storage_endpoint,
            "s3.path-style-access": "true" if self.storage_endpoint else None,
            "s3.access-key-id": self.access_key,
            "s3.secret-access-key": self.secret_key,
        }
        package = "org.apache.iceberg.spark"
        return {
            "spark.sql.extensions": f"{package}.extensions.IcebergSparkSessionExtensions",
            "spark.sql.defaultCatalog": _CATALOG,
            prefix: f"{package}.SparkCatalog",
            **{f"{prefix}.{name}": value for name, value in properties.items()},
        }
