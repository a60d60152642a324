"""Split a folder topic's new files into key ranges with a bounded number of frames.

Spark's file source can only limit batches by files or bytes, and ignores topic order. New files
are therefore read one offset or arrival range at a time, using predicate pushdown. Only per-file
and per-range statistics are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, lit, struct, unix_micros, when
from pyspark.sql.types import ArrayType

from orbitlake.schemas import FRAME_POSITION
from orbitlake.sources.tables import to_sql_literal
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming.batches import BATCH_COLUMN

# A frame's sort key. Timestamps are epoch microseconds, which can represent any year.
Key = tuple[int | str, ...]

_RANGES_PER_BATCH = 16
_MAX_RANGES_PER_STEP = 4096
_TASKS_PER_GROUP = 24
_FRAMES_PER_SCAN = 2_000_000
_MAX_SCANS = 32


class _KeyRange(NamedTuple):
    first: Key
    last: Key
    frames: int


class Backlog:
    """Unprocessed frames, ordered by `sort_columns`. `index_df` has each frame's key and `file`."""

    def __init__(
        self,
        topic: FolderTopic,
        index_df: DataFrame,
        sort_columns: Sequence[str],
        predicate: Column,
    ):
        self._topic = topic
        self._order = sort_columns
        self._wanted = predicate
        self._files = self._summarise(index_df, col("file"))

    def batch_ends(self, after_key: Key | None, max_frames: int) -> Iterator[Key]:
        """Yield the end key of each batch that follows `after_key`."""
        if after_key is None and self._files:
            min_keys, max_keys, counts = zip(*self._files.values())
            pending_ranges = [_KeyRange(min(min_keys), max(max_keys), sum(counts))]
        else:
            pending_ranges = self._summarise(
                self.read(after_key, None), lit(True)
            ).values()
        end_key, frame_count = after_key, 0
        for key_range in pending_ranges:
            for subrange in self._cut(after_key, key_range, max_frames):
                if frame_count and frame_count + subrange.frames > max_frames:
                    yield end_key
                    frame_count = 0
                end_key = subrange.last
                frame_count = frame_count + subrange.frames
            yield end_key

    def read(self, after_key: Key | None, end_key: Key | None) -> DataFrame:
        """Read the frames in the range `(after_key, end_key]`, pruning files outside it."""
        files = [
            file
            for file, key_range in self._files.items()
            if (after_key is None or after_key < key_range.last)
            and (end_key is None or key_range.first <= end_key)
        ]
        lower_filter = "true" if after_key is None else self._beyond(after_key)
        upper_filter = "true" if end_key is None else f"NOT {self._beyond(end_key)}"
        return (
            self._scan(files)
            .filter(self._wanted)
            .filter(f"{lower_filter} AND {upper_filter}")
        )

    def read_group(
        self, after_key: Key | None, end_keys: Sequence[Key], first_batch_id: int
    ) -> DataFrame:
        """Read consecutive batches in one scan, numbered and partitioned by `BATCH_COLUMN`."""
        df = self.read(after_key, end_keys[-1]).withColumn(
            "key", struct(*self._key_columns())
        )
        bounds_sql = ", ".join(
            f"struct({', '.join(map(_literal, key))})" for key in end_keys
        )
        bounds = expr(f"array({bounds_sql})").cast(ArrayType(df.schema["key"].dataType))
        # Use binary search to count the batches that end before each frame.
        df = df.withColumn(BATCH_COLUMN, lit(0))
        batch_index = col(BATCH_COLUMN)
        for step in (1 << bit for bit in reversed(range(len(end_keys).bit_length()))):
            exceeds_bound = col("key") > get(bounds, batch_index + (step - 1))
            df = df.withColumn(
                BATCH_COLUMN,
                when(exceeds_bound, batch_index + step).otherwise(batch_index),
            )
        partitioned_df = df.drop("key").repartitionById(
            min(len(end_keys), _TASKS_PER_GROUP), batch_index
        )
        return partitioned_df.withColumn(
            BATCH_COLUMN, batch_index.cast("long") + first_batch_id
        )

    def _scan(self, files: Sequence[str]) -> DataFrame:
        """Read files, splitting large inputs into several scans that each use all cores.

        A single scan sizes tasks only by compressed bytes, so a task could get millions of frames.
        """
        total_frames = sum(self._files[file].frames for file in files)
        frames_per_scan = max(_FRAMES_PER_SCAN, math.ceil(total_frames / _MAX_SCANS))
        files_by_scan = defaultdict(list)
        cumulative_frames = 0
        for file in sorted(files):
            files_by_scan[cumulative_frames // frames_per_scan].append(file)
            cumulative_frames += self._files[file].frames
        return reduce(
            DataFrame.union, map(self._topic.read_files, files_by_scan.values() or [[]])
        )

    def _cut(
        self, after_key: Key | None, key_range: _KeyRange, max_frames: int
    ) -> Iterator[_KeyRange]:
        """Split a range evenly on its first varying column until the subranges fit `max_frames`."""
        if key_range.frames <= max_frames or key_range.first == key_range.last:
            yield key_range
            return
        bounds = zip(self._key_columns(), key_range.first, key_range.last)
        split_expr, low, high = next(bound for bound in bounds if bound[1] != bound[2])
        df = self.read(after_key, key_range.last)
        fine_split_expr = None
        if isinstance(low, int):
            target_buckets = _RANGES_PER_BATCH * math.ceil(
                key_range.frames / max_frames
            )
            num_buckets = min(target_buckets, _MAX_RANGES_PER_STEP)
            scaled_value = (split_expr - low) / (high - low) * num_buckets
            split_expr = floor(scaled_value)
            fine_split_expr = (
                floor(scaled_value * _RANGES_PER_BATCH)
                if high - low > num_buckets
                else None
            )
        ranges_by_bucket = self._summarise(df, split_expr)
        subranges = list(ranges_by_bucket.values())
        oversized_buckets = [
            bucket
            for bucket, subrange in ranges_by_bucket.items()
            if subrange.frames > max_frames
        ]
        if fine_split_expr is not None and len(oversized_buckets) > 1:
            # Split all oversized buckets in one pass to avoid a Spark job per bucket.
            subranges = [
                subrange for subrange in subranges if subrange.frames <= max_frames
            ]
            subranges += self._summarise(
                df.filter(split_expr.isin(oversized_buckets)), fine_split_expr
            ).values()
        for subrange in sorted(subranges):
            yield from self._cut(after_key, subrange, max_frames)
            after_key = subrange.last

    def _summarise(self, df: DataFrame, group_key: Column) -> dict[object, _KeyRange]:
        min_key = max_key = struct(*self._key_columns())
        df = df.withColumn("part", group_key)
        count = F.count("*")
        if self._order == FRAME_POSITION:
            # Pre-aggregate offsets: Spark sorts its input for a struct min, but not a numeric one.
            df = df.groupBy("part", "topic", "frame_partition").agg(
                struct("topic", "frame_partition", F.min("frame_offset")).alias("low"),
                struct("topic", "frame_partition", F.max("frame_offset")).alias("high"),
                count.alias("frames"),
            )
            min_key = col("low")
            max_key = col("high")
            count = F.sum("frames")
        stats = df.groupBy("part").agg(F.min(min_key), F.max(max_key), count).collect()
        return {
            group: _KeyRange(tuple(first), tuple(last), n)
            for group, first, last, n in stats
        }

    def _key_columns(self) -> list[Column]:
        return [
            (unix_micros if name == "frame_time" else col)(name) for name in self._order
        ]

    def _beyond(self, key: Key) -> str:
        """Build a predicate for keys after `key`, using simple comparisons for Parquet pushdown."""
        condition = "false"
        for name, value in reversed(list(zip(self._order, key))):
            literal = _literal(value)
            literal = (
                f"timestamp_micros({literal})" if name == "frame_time" else literal
            )
            condition = f"({name} > {literal} OR {name} = {literal} AND {condition})"
        return condition


def _literal(value: int | str) -> str:
    return to_sql_literal(value) if isinstance(value, str) else str(value)
