"""Topics of keyed records, backed by a Kafka broker or a directory of Parquet frames."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from orbitlake import schemas
from orbitlake.sources.storage import StoragePath

# The Kafka connector's columns, ordered to match the frame schema.
_BROKER_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)

# Keep adjacent offsets in the same task, so that each task writes to few day partitions.
_CHUNK_BITS = 11

_FRAMES_PER_TASK = 50_000

# A task reads whole row groups, and JSON takes over ten times its compressed size in memory.
_ROW_GROUP_BYTES = 8 << 20

# Micro-batch size for streams that read whole files in no particular order.
FILE_BYTES_PER_BATCH = 16 << 30


def repartition_single_file(
    df: DataFrame, *partition_columns: Column | str
) -> DataFrame:
    """Repartition single-file input, which may be one row group that only one task can read."""
    return df.repartition(*partition_columns) if len(df.inputFiles()) == 1 else df


def repartition_frames(frames_df: DataFrame) -> DataFrame:
    """Repartition a folder topic's frames for parallel parsing if they come from a single file."""
    return repartition_single_file(
        frames_df, "frame_partition", shiftright("frame_offset", _CHUNK_BITS)
    )


class DeliveryError(RuntimeError):
    """Records could not be written to their topic."""


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's Kafka connector in the session."""

    spark: SparkSession
    servers: str
    name: str

    def stream(self, start: str, max_frames_per_batch: int) -> DataFrame:
        """Stream the topic's frames, skipping expired offsets instead of failing."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(max_frames_per_batch),
            # Split a hot Kafka partition across multiple tasks.
            "maxRecordsPerPartition": str(_FRAMES_PER_TASK),
        }
        records_df = self.spark.readStream.format("kafka").options(**options).load()
        return records_df.select(*_BROKER_COLUMNS).toDF(*schemas.FRAME.names)

    def publish(self, records_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish `key` and `value` records with at-least-once delivery.

        Retries resend the records. Consumers can detect duplicates by the `delivery_id` header.
        """
        columns = ["key", "value"]
        if delivery_id:
            header = struct(
                lit("delivery_id").alias("key"),
                lit(delivery_id.encode()).alias("value"),
            )
            columns.append(array(header).alias("headers"))
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        try:
            records_df.select(*columns).write.format("kafka").options(**options).save()
        except (PySparkException, Py4JJavaError) as error:
            raise DeliveryError(
                f"delivery to {self.name} on {self.servers} failed"
            ) from error


@dataclass(frozen=True)
class FolderTopic:
    """Frames in a Parquet file or directory, used as a topic archive or a broker substitute.

    If `name` is set, reads are filtered to that topic, and records can be published to its
    `partitions`.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    partitions: int = 3

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Open an archive, raising on a missing path instead of treating it as an empty topic."""
        if not StoragePath(spark, path).exists():
            raise FileNotFoundError(path)
        return cls(spark, path)

    @property
    def folder(self) -> StoragePath:
        """The topic's storage location."""
        return StoragePath(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the topic's current frames. The read fails if a file is deleted while it runs."""
        self.folder.make_folder()
        reader = self.spark.read.schema(schemas.FRAME).option(
            "recursiveFileLookup", "true"
        )
        return self._own(reader.parquet(self.path))

    def read_files(self, urls: Sequence[str]) -> DataFrame:
        """The frames in some files, named as Spark's `_metadata.file_path` names them."""
        paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in urls)
        return self._own(self.spark.read.schema(schemas.FRAME).parquet(*paths))

    def stream(self, **rate_limits: int) -> DataFrame:
        """Stream the topic's existing and new frames, skipping expired files.

        `rate_limits` are Spark file source options, such as `maxBytesPerTrigger`.
        """
        self.folder.make_folder()
        # By default Spark stops tracking, and then skips, files a week older than the newest one.
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            "maxFileAge": "36500d",
        }
        reader = self.spark.readStream.schema(schemas.FRAME).options(
            **options, **rate_limits
        )
        return self._own(reader.parquet(self.path))

    def deliver(self, frames_df: DataFrame, delivery_id: str | None = None) -> None:
        """Atomically append frames with assigned partitions and offsets, once per `delivery_id`."""
        target_dir = self.folder / f"delivery-{delivery_id or uuid.uuid4().hex}"
        if target_dir.exists():
            return
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        writer = frames_df.select(*schemas.FRAME.names).write.option(
            "compression", "zstd"
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(staging_dir))
        staging_dir.move_to(target_dir)

    def publish(self, records_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish `key` and `value` records as frames, idempotently per `delivery_id`.

        Partitions are assigned by key hash. Offsets increase monotonically in record order but
        have gaps, which avoids a shuffle and keeps hot keys distributed across tasks. The
        `timestamp` column, if present, is used as the frame time.
        """
        if self.name is None:
            raise ValueError("records can only be published to a topic with a name")
        try:
            self.deliver(self._as_frames(records_df), delivery_id)
        except (PySparkException, Py4JJavaError, OSError) as error:
            raise DeliveryError(
                f"delivery to {self.name} in {self.path} failed"
            ) from error

    def _as_frames(self, records_df: DataFrame) -> DataFrame:
        max_offset = (
            self.read().agg(F.max("frame_offset")).first()[0]
            if self.folder.names()
            else None
        )
        return records_df.select(
            "key",
            "value",
            lit(self.name),
            pmod(F.hash("key"), lit(self.partitions)),
            monotonically_increasing_id()
            + (0 if max_offset is None else max_offset + 1),
            (
                col("timestamp")
                if "timestamp" in records_df.columns
                else current_timestamp()
            ),
            lit(0),
        ).toDF(*schemas.FRAME.names)

    def _own(self, frames_df: DataFrame) -> DataFrame:
        return (
            frames_df
            if self.name is None
            else frames_df.filter(col("topic") == self.name)
        )


Topic = BrokerTopic | FolderTopic
