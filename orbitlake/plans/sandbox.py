"""A temporary lakehouse scoped to a single plan run."""

import threading
import uuid
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orbitlake.sources.lakehouse import NAMESPACES, Lakehouse, TableSpec
from orbitlake.sources.scratch import materialise, shared_folder
from orbitlake.sources.storage import StoragePath, TemporaryFolder
from orbitlake.sources.tables import DayTable
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming.consumer import BACKFILL_MAX_FRAMES, Consumer

# Session config key for the maximum frames per micro-batch in a plan. Does not affect results.
BATCH_SETTING = "spark.orbitlake.framesPerBatch"

_unsuffixed_names_lock = threading.RLock()


@dataclass(frozen=True)
class _DisposableLakehouse(Lakehouse):
    """A lakehouse that registers cleanup for the objects it creates, but not pre-existing ones."""

    run: str = ""
    cleanup: ExitStack = field(default_factory=ExitStack)

    def folder_of(self, namespace: str) -> str:
        return f"{super().folder_of(namespace)}-{self.run}"

    def create_namespace(self, namespace: str) -> None:
        if not self.spark.catalog.databaseExists(name := namespace + self.suffix):
            super().create_namespace(namespace)
            self.cleanup.callback(self._drop_if_empty, name)

    def create(self, spec: TableSpec, *, if_missing: bool = False) -> DayTable:
        is_new = not self.spark.catalog.tableExists(self.name_of(spec))
        table = super().create(spec, if_missing=if_missing)
        if is_new:
            self.cleanup.callback(table.drop)
        return table

    def define(self, kind: str, name: str, definition: str) -> None:
        self.expect(kind, name)
        super().define(kind, name, definition)

    def expect(self, kind: str, name: str) -> None:
        """Register a table or view for cleanup ahead of its creation, unless it already exists."""
        if not self.spark.catalog.tableExists(name):
            self.cleanup.callback(self.spark.sql, f"DROP {kind} IF EXISTS {name}")

    def _drop_if_empty(self, namespace: str) -> None:
        if (
            self.spark.sql(f"SHOW TABLES IN {namespace}")
            .filter("NOT isTemporary")
            .isEmpty()
        ):
            self.spark.sql(f"DROP NAMESPACE {namespace}")


class Sandbox:
    """Context manager for temporary tables, topics and checkpoints in the cluster's shared folder.

    Tables use unsuffixed names, such as `bronze.satellite_telemetry`. If those namespaces are in
    use, the sandbox creates suffixed ones. With `plain_names` it reuses the existing namespaces
    instead, and creating a table that already exists fails. On exit it drops only what it created.
    """

    def __init__(self, spark: SparkSession, *, plain_names: bool = False):
        self.spark, self._cleanup = spark, ExitStack()
        run_id = uuid.uuid4().hex[:12]
        folder = shared_folder(spark)
        has_conflict = not plain_names and any(
            map(spark.catalog.databaseExists, NAMESPACES)
        )
        if has_lock := not has_conflict and _unsuffixed_names_lock.acquire(
            blocking=plain_names
        ):
            self._cleanup.callback(_unsuffixed_names_lock.release)
        suffix = "" if has_lock else f"_{run_id}"
        self.lakehouse = _DisposableLakehouse(
            spark, folder, suffix, run=run_id, cleanup=self._cleanup
        )

    def __enter__(self) -> "Sandbox":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    @cached_property
    def folder(self) -> StoragePath:
        """The temporary folder for topics and checkpoints."""
        shared_path = StoragePath(self.spark, shared_folder(self.spark))
        return self._cleanup.enter_context(TemporaryFolder(shared_path))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame so it remains readable after sandbox cleanup."""
        return materialise(df)

    def table(self, spec: TableSpec, df: DataFrame | None = None) -> DayTable:
        """Create a table and load `df` into it, if given."""
        table = self.lakehouse.create(spec)
        if df is not None:
            table.append(df)
        return table

    def topic(self, name: str) -> FolderTopic:
        """Return a folder-backed topic in the sandbox."""
        return FolderTopic(self.spark, f"{self.folder}/topics/{name}", name)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.folder}/checkpoints/{job_name}"

    def consumer(self, topic: FolderTopic, **settings: object) -> Consumer:
        """Create a backfill consumer for a topic. All calls share one checkpoint."""
        max_frames = int(self.spark.conf.get(BATCH_SETTING, str(BACKFILL_MAX_FRAMES)))
        settings.setdefault("max_frames_per_batch", max_frames)
        return Consumer.backfill(topic, self.checkpoint("consumer"), **settings)
