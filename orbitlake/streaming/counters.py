"""Streaming detection of lost, duplicate and late packets and sequence counter resets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import IntegerType, StringType, TimestampType

from orbitlake.functions.packets import (
    count_step,
    count_missing_packets,
    classify_count_step,
)
from orbitlake.operators.ingest import parse_accepted_frames
from orbitlake.operators.link import COUNTER_KEY, extract_sequenced_packets
from orbitlake.schemas import (
    ARRIVAL_ORDER,
    FRAME,
    FRAME_POSITION,
    get_field_types,
    record,
)
from orbitlake.series import Series, in_equal_slices, max_before
from orbitlake.sources.lakehouse import TableSpec
from orbitlake.sources.scratch import cached
from orbitlake.sources.tables import DayTable
from orbitlake.streaming.batches import MicroBatch, StreamJob
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.summaries import Summary, SummarySpec, build_max_per_key_sql

_PACKET_FIELDS = {
    "packet_index": IntegerType(),
    "satellite_id": StringType(),
    "apid": IntegerType(),
    "timestamp_utc": TimestampType(),
    "sequence_count": IntegerType(),
}

SEQUENCE_FINDINGS = TableSpec(
    "silver",
    "sequence_findings",
    record(
        **get_field_types(FRAME, *FRAME_POSITION),
        **_PACKET_FIELDS,
        previous_count=IntegerType(),
        kind=StringType(),
        missing=IntegerType(),
    ),
    "timestamp_utc",
)
_RECENCY_ORDER = ("timestamp_utc", *ARRIVAL_ORDER, "packet_index", "sequence_count")

# The latest packet for each satellite and APID.
PACKET_COUNTERS = SummarySpec(
    "silver",
    "packet_counters",
    record(**get_field_types(FRAME, *ARRIVAL_ORDER), **_PACKET_FIELDS),
    "frame_time",
    merge=build_max_per_key_sql(COUNTER_KEY, _RECENCY_ORDER),
    by_day=False,
)


def start_sequence_watch(
    consumer: Consumer, findings: DayTable, counters: Summary
) -> StreamJob:
    """Compare each incoming packet with the latest one seen for its satellite and APID.

    Older packets are flagged as 'late' and do not advance the counter.
    """

    def transform(frames: DataFrame) -> DataFrame:
        packets = extract_sequenced_packets(
            parse_accepted_frames(frames, "payload_packets")
        )
        return packets.select(*PACKET_COUNTERS.schema.names)

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            packets, arrival_series = in_equal_slices(
                batch.rows, COUNTER_KEY, (*ARRIVAL_ORDER, "packet_index")
            )
        previous_counters = counters.before(batch, packets.select(*COUNTER_KEY))
        findings.append(
            _find_sequence_anomalies(packets, arrival_series, previous_counters),
            batch.load_id,
        )
        counters.add(packets, batch)

    return consumer.consume(transform, write_batch, in_order=True)


def _find_sequence_anomalies(
    packets: DataFrame, arrival_series: Series, counters: DataFrame
) -> DataFrame:
    recency_key = struct(*_RECENCY_ORDER)
    initial_state_df = counters.select(*COUNTER_KEY, recency_key.alias("newest"))
    is_late = col("timestamp_utc") < col("newest.timestamp_utc")
    previous_count = col("newest.sequence_count")
    step = count_step(previous_count, col("sequence_count"))
    classified_df = max_before(
        packets, arrival_series, recency_key, "newest", initial_state_df
    ).withColumns(
        {
            "previous_count": previous_count,
            "kind": when(is_late, "late").otherwise(classify_count_step(step)),
            "missing": when(is_late, 0).otherwise(count_missing_packets(step)),
        }
    )
    return classified_df.dropna(subset="kind")
