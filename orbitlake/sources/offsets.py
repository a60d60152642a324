"""Parse and resolve starting offsets for topic consumers."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from orbitlake.functions.rows import lookup

EARLIEST = "earliest"
LATEST = "latest"

# Sentinel values in an offset map, matching the broker's convention.
_LATEST_OFFSET = -1
_EARLIEST_OFFSET = -2

# The first offset to read, keyed by topic and partition.
Offsets = dict[tuple[str, int], int]


def parse_offsets(text: str) -> Offsets:
    """Parse JSON such as `{"telemetry": {"0": 23, "1": -2}}`; raise `ValueError` if malformed."""
    try:
        topics = json.loads(text)
    except ValueError as error:
        raise ValueError(
            f"start offsets must be earliest, latest or JSON: {text!r}"
        ) from error
    if not isinstance(topics, dict) or not all(
        isinstance(v, dict) for v in topics.values()
    ):
        raise ValueError(
            f"start offsets must map topics to partitions to offsets: {text!r}"
        )
    offsets = {}
    for topic, partitions in topics.items():
        for partition, offset in partitions.items():
            if not (partition.isascii() and partition.isdigit()):
                raise ValueError(
                    f"{partition!r} is not a partition number of {topic!r}"
                )
            if type(offset) is not int or not _EARLIEST_OFFSET <= offset < 2**63:
                raise ValueError(
                    f"{offset!r} is not an offset for {topic!r}, {partition}"
                )
            offsets[topic, int(partition)] = offset
    return offsets


def format_offsets(offsets: Offsets) -> str:
    """Serialise offsets to the JSON format used by `parse_offsets` and the broker's connector."""
    topics: dict[str, dict[int, int]] = {}
    for (topic, partition), offset in sorted(offsets.items()):
        topics.setdefault(topic, {})[partition] = offset
    return json.dumps(topics)


def validate_start(starting_offsets: str) -> None:
    """Raise `ValueError` unless `starting_offsets` is 'earliest', 'latest' or an offset map."""
    if starting_offsets not in (EARLIEST, LATEST):
        parse_offsets(starting_offsets)


def offsets_by_partition(frames_df: DataFrame, offset_agg: Column) -> Offsets:
    """Compute the aggregate `offset_agg` for each topic partition."""
    rows = frames_df.groupBy("topic", "frame_partition").agg(offset_agg).collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def end_offsets(frames_df: DataFrame) -> Offsets:
    """Return each partition's end offset (its highest offset plus one)."""
    return offsets_by_partition(frames_df, F.max("frame_offset") + 1)


def resolve_start(
    starting_offsets: str, read_backlog: Callable[[], DataFrame]
) -> Offsets:
    """Resolve the setting to concrete offsets. Omitted partitions are read from the beginning."""
    if starting_offsets == EARLIEST:
        return {}
    if starting_offsets == LATEST:
        return end_offsets(read_backlog())
    offsets = parse_offsets(starting_offsets)
    latest_offsets = (
        end_offsets(read_backlog()) if _LATEST_OFFSET in offsets.values() else {}
    )
    return {
        partition: (
            latest_offsets.get(partition, 0) if offset == _LATEST_OFFSET else offset
        )
        for partition, offset in offsets.items()
        if offset != _EARLIEST_OFFSET
    }


def at_or_after(offsets: Offsets) -> Column:
    """Build a predicate for frames at or after `offsets`. Unlisted partitions always match."""
    if not offsets:
        return lit(True)
    offsets_by_key = {
        f"{partition}:{topic}": offset for (topic, partition), offset in offsets.items()
    }
    start_offset = lookup(concat_ws(":", "frame_partition", "topic"), offsets_by_key)
    return coalesce(col("frame_offset") >= start_offset, lit(True))
