"""Topic consumer with configurable starting offsets, rate limit and checkpoint location."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orbitlake.schemas import ARRIVAL_ORDER, FRAME_POSITION
from orbitlake.sources import offsets
from orbitlake.sources.storage import StoragePath
from orbitlake.sources.topics import BrokerTopic, Topic, repartition_frames
from orbitlake.streaming.backlog import Backlog, Key
from orbitlake.streaming.batches import (
    StagedWrite,
    MicroBatch,
    MicroBatchJob,
    StreamJob,
)

DEFAULT_MAX_FRAMES = 10_000
BACKFILL_MAX_FRAMES = 20_000_000
DEFAULT_TRIGGER_SECONDS = 30

# Planning time exceeds execution time for batches this small, so a backlog is read in groups.
_SMALL_BATCH_FRAMES = 50_000
_GROUP_FRAMES = 1_000_000
_GROUP_BATCHES = 96


@dataclass(frozen=True)
class Consumer:
    """Topic read settings for a single job. Each job needs its own `checkpoint`.

    `start` is 'latest', 'earliest' or a JSON map of offsets. It applies only to the first run;
    later runs resume from the checkpoint. `max_frames_per_batch` affects only the batch size and
    may change between runs. If `trigger_seconds` is None, the job stops once it has processed
    the backlog.
    """

    topic: Topic
    checkpoint: str
    start: str = offsets.LATEST
    max_frames_per_batch: int = DEFAULT_MAX_FRAMES
    trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS

    def __post_init__(self) -> None:
        offsets.validate_start(self.start)
        if self.max_frames_per_batch < 1:
            raise ValueError("a micro-batch must hold at least one frame")
        if self.trigger_seconds is not None and self.trigger_seconds < 0:
            raise ValueError("the trigger interval cannot be negative")

    @classmethod
    def backfill(cls, topic: Topic, checkpoint: str, **overrides: object) -> "Consumer":
        """Create a consumer that reads the entire topic in large batches and then stops."""
        backfill_consumer = cls(
            topic, checkpoint, offsets.EARLIEST, BACKFILL_MAX_FRAMES, None
        )
        return replace(backfill_consumer, **overrides)

    def stream(self, **file_limits: int) -> DataFrame:
        """Stream frames from the starting offsets.

        File-based topics are read in whole files, subject to `file_limits`.
        """
        if isinstance(self.topic, BrokerTopic):
            return self.topic.stream(self.start, self.max_frames_per_batch)
        return self.topic.stream(**file_limits).filter(self._from_start())

    def consume(
        self,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[MicroBatch], None],
        *,
        in_order: bool = False,
        draft: StagedWrite | None = None,
    ) -> StreamJob:
        """Start a job that applies a row-wise `transform` and passes each batch to `write_batch`.

        Batches follow offset order within each partition. For file-based topics, `in_order` uses
        arrival order across all partitions instead; a broker only guarantees order per key.

        If `draft` is given, it receives a file-based topic's backlog of small batches in groups of
        bounded size. `transform` must then preserve `BATCH_COLUMN` when it is present.
        """
        frames = self.stream()
        query_settings = (self.checkpoint, self.trigger_seconds)
        if isinstance(self.topic, BrokerTopic):
            return MicroBatchJob(transform(frames), write_batch, *query_settings)
        sort_columns = ARRIVAL_ORDER if in_order else FRAME_POSITION
        start_filter = self._from_start()
        group_size = 1
        if draft and self.max_frames_per_batch <= _SMALL_BATCH_FRAMES:
            group_size = min(_GROUP_BATCHES, _GROUP_FRAMES // self.max_frames_per_batch)

        def split_backlog(
            listing_df: DataFrame, trigger_id: int
        ) -> Iterator[tuple[DataFrame, Iterable[int]]]:
            backlog = Backlog(self.topic, listing_df, sort_columns, start_filter)
            for df, batch_ids in self._batches(backlog, trigger_id, group_size):
                yield transform(df), batch_ids

        listing_df = frames.select(
            col("_metadata.file_path").alias("file"), *sort_columns
        )
        return MicroBatchJob(
            listing_df, write_batch, *query_settings, split_backlog, draft
        )

    def _from_start(self) -> Column:
        """Return the starting-offset filter for a file-based topic.

        The offsets are resolved on the first run and saved in the checkpoint.
        """

        def resolve_offsets() -> str:
            return offsets.format_offsets(
                offsets.resolve_start(self.start, self.topic.read)
            )

        offsets_path = (
            StoragePath(self.topic.spark, self.checkpoint) / "first-offsets.json"
        )
        return offsets.at_or_after(
            offsets.parse_offsets(offsets_path.remember(resolve_offsets))
        )

    def _batches(
        self, backlog: Backlog, trigger_id: int, group_size: int
    ) -> Iterator[tuple[DataFrame, Iterable[int]]]:
        """Yield the frames and batch IDs for groups of up to `group_size` batches.

        Consuming an ID marks its batch as started, so a restart replays that batch and continues.
        A group's ranges are checkpointed together, and the name of a single empty marker directory
        tracks progress within the group.
        """
        checkpoint = StoragePath(self.topic.spark, self.checkpoint)
        range_path = checkpoint / "range.json"
        marker_dir = checkpoint / "begun"

        def track_batch_ids(
            first_id: int, bounds: Sequence[Key | None]
        ) -> Iterator[int]:
            range_path.replace_text(json.dumps([trigger_id, first_id, *bounds]))
            yield first_id
            for batch_id in range(first_id + 1, first_id + len(bounds) - 1):
                if markers := marker_dir.names():
                    (marker_dir / markers[0]).move_to(marker_dir / str(batch_id))
                else:
                    (marker_dir / str(batch_id)).make_folder()
                yield batch_id

        last_id, last_key = -1, None
        if range_path.exists():
            last_trigger_id, first_id, *bounds = json.loads(range_path.read_text())
            last_id = max([first_id, *map(int, marker_dir.names())])
            if last_trigger_id == trigger_id:
                start_key = bounds[last_id - first_id]
                last_key = tuple(bounds[last_id - first_id + 1])
                yield repartition_frames(
                    backlog.read(start_key and tuple(start_key), last_key)
                ), [last_id]
        remaining_end_keys = backlog.batch_ends(last_key, self.max_frames_per_batch)
        while end_keys := list(islice(remaining_end_keys, group_size)):
            if len(end_keys) == 1:
                frames = repartition_frames(backlog.read(last_key, end_keys[0]))
            else:
                frames = backlog.read_group(last_key, end_keys, last_id + 1)
            yield frames, track_batch_ids(last_id + 1, [last_key, *end_keys])
            last_id = last_id + len(end_keys)
            last_key = end_keys[-1]
