"""Micro-batch stream execution with support for exactly-once writes."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, lpad
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orbitlake.sources.storage import StoragePath
from orbitlake.sources.tables import LOAD_COLUMN, Commit

# The column holding each row's batch ID when several micro-batches are read as a group.
BATCH_COLUMN = "_batch"

# Stages a group of batches without committing them. `LOAD_COLUMN` holds each row's load ID.
StagedWrite = Callable[[DataFrame], AbstractContextManager[Commit]]

_POLL_SECONDS = 0.5
_BATCH_NUMBER_DIGITS = 10


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. `load_id` is stable across retries and differs between checkpoints."""

    rows: DataFrame
    number: int
    load_id: str


def triggered(
    stream_df: DataFrame, checkpoint: str, trigger_seconds: float | None
) -> DataStreamWriter:
    """Build a writer that triggers every `trigger_seconds`, or uses `availableNow` if None."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
    )


class StreamJob:
    """A running streaming query. As a context manager, it stops the query on exit."""

    def __init__(self, query: StreamingQuery):
        self.query = query

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until the job terminates or `stop_event` is set. Raise if the query fails."""
        while not (stop_event and stop_event.is_set()):
            if self.query.awaitTermination(_POLL_SECONDS):
                return

    def catch_up(self) -> None:
        """Block until all available source data is written. The job keeps running."""
        # The first call may be unblocked by a trigger that had already polled the source.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job."""
        self.query.stop()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def _as_single_batch(
    trigger_df: DataFrame, trigger: int
) -> Iterator[tuple[DataFrame, Iterable[int]]]:
    yield trigger_df, [trigger]


class MicroBatchJob(StreamJob):
    """A streaming job that calls `write_batch` for each micro-batch.

    `split_batches` receives a trigger's data and ID, and may split the data into several batches
    with their own IDs. A DataFrame with a `BATCH_COLUMN` is a group of batches, which is staged
    by `draft` instead. Its batches are committed one at a time and in order, while the executors
    stage the next group.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[MicroBatch], None],
        checkpoint: str,
        trigger_seconds: float | None,
        split_batches: Callable[
            [DataFrame, int], Iterable[tuple[DataFrame, Iterable[int]]]
        ] = _as_single_batch,
        draft: StagedWrite | None = None,
    ):
        self._store = write_batch
        self._cut = split_batches
        self._draft = draft
        self._storing = threading.Lock()
        self._stopping = False
        writer_id_path = StoragePath(stream_df.sparkSession, checkpoint) / "writer-id"
        self._writer_id = writer_id_path.remember(lambda: uuid.uuid4().hex[:16])
        writer = triggered(stream_df, checkpoint, trigger_seconds)
        super().__init__(writer.foreachBatch(self._handle).start())

    def stop(self) -> None:
        """Stop gracefully once the in-flight micro-batch finishes."""
        self._stopping = True
        with self._storing:
            self.query.stop()

    def _handle(self, trigger_df: DataFrame, trigger: int) -> None:
        pending_commit: Future[None] = Future()
        pending_commit.set_result(None)
        with ThreadPoolExecutor(1) as commit_pool:
            for df, batch_ids in self._cut(trigger_df, trigger):
                if self._draft and BATCH_COLUMN in df.columns:
                    with ExitStack() as exit_stack:
                        commit = exit_stack.enter_context(
                            self._draft(self._with_load_ids(df))
                        )
                        pending_commit.result()
                        pending_commit = commit_pool.submit(
                            self._commit, batch_ids, commit, exit_stack.pop_all()
                        )
                else:
                    pending_commit.result()
                    (batch_id,) = batch_ids
                    with self._uninterrupted():
                        self._store(MicroBatch(df, batch_id, self._load_id(batch_id)))
        pending_commit.result()

    def _commit(
        self, batch_ids: Iterable[int], commit: Commit, exit_stack: ExitStack
    ) -> None:
        with exit_stack:
            for batch_id in batch_ids:
                with self._uninterrupted():
                    commit(self._load_id(batch_id))

    @contextmanager
    def _uninterrupted(self) -> Iterator[None]:
        if self._stopping or not self._storing.acquire(blocking=False):
            raise InterruptedError(
                "the job is stopping; this batch is left to its next start"
            )
        try:
            yield
        finally:
            self._storing.release()

    def _load_id(self, batch_id: int) -> str:
        return f"{self._writer_id}.{batch_id:0{_BATCH_NUMBER_DIGITS}d}"

    def _with_load_ids(self, df: DataFrame) -> DataFrame:
        padded_batch_id = lpad(
            col(BATCH_COLUMN).cast("string"), _BATCH_NUMBER_DIGITS, "0"
        )
        return df.withColumn(
            LOAD_COLUMN, concat(lit(f"{self._writer_id}."), padded_batch_id)
        )
