"""Streaming jobs that ingest topics into append-only tables or publish records to a topic."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from orbitlake import mission
from orbitlake.operators import ingest
from orbitlake.operators.packets import decode_payloads
from orbitlake.operators.parsing import filter_complete_records, parse_frames
from orbitlake.schemas import (
    ARRIVAL_ORDER,
    FRAME,
    MESSAGE_KEY,
    FRAME_POSITION,
    TELEMETRY,
    get_field_types,
    record,
    to_wire_schema,
)
from orbitlake.sources.lakehouse import TableSpec
from orbitlake.sources.scratch import cached
from orbitlake.sources.tables import LOAD_COLUMN, Commit, DayTable
from orbitlake.sources.topics import Topic
from orbitlake.streaming.batches import (
    BATCH_COLUMN,
    MicroBatch,
    MicroBatchJob,
    StreamJob,
)
from orbitlake.streaming.consumer import Consumer

_TELEMETRY_WITH_POSITION_SCHEMA = record(
    **get_field_types(TELEMETRY), **get_field_types(FRAME, *FRAME_POSITION)
)

REPLAYED_TELEMETRY = TableSpec(
    "bronze", "replayed_telemetry", _TELEMETRY_WITH_POSITION_SCHEMA, "timestamp_utc"
)
FIRST_ARRIVALS = TableSpec(
    "silver", "first_arrivals", _TELEMETRY_WITH_POSITION_SCHEMA, "timestamp_utc"
)
DEAD_LETTERS = TableSpec(
    "bronze",
    "dead_letters",
    record(**get_field_types(FRAME), reason=StringType()),
    "frame_time",
)
FRAME_LEDGER = TableSpec(
    "bronze",
    "frame_ledger",
    record(
        **get_field_types(FRAME, *ARRIVAL_ORDER),
        accepted=BooleanType(),
        batch_id=LongType(),
    ),
    "frame_time",
)
SCIENCE_READINGS = TableSpec(
    "silver",
    "science_readings",
    record(
        **get_field_types(FRAME, *FRAME_POSITION),
        packet_index=IntegerType(),
        satellite_id=StringType(),
        sequence_count=IntegerType(),
        packet_time=TimestampType(),
        latitude_deg=DoubleType(),
        longitude_deg=DoubleType(),
        science_value=DoubleType(),
    ),
    "packet_time",
)


def start_telemetry_ingest(
    consumer: Consumer,
    bronze: DayTable,
    dead_letters: DayTable | None = None,
    ledger: DayTable | None = None,
) -> StreamJob:
    """Start the main ingest job, which appends every accepted message to the bronze table.

    Rejected frames go to `dead_letters` if given and are dropped otherwise. The optional `ledger`
    records which micro-batch read each frame. Frames are parsed once for all three tables, and
    retries are idempotent per table. Columns added to the bronze table are also populated.
    """
    parse = partial(ingest.parse_telemetry, message=to_wire_schema(bronze.schema))
    is_accepted = ingest.rejection_reason().isNull()

    def parse_accepted_messages(frames: DataFrame) -> DataFrame:
        return ingest.accepted(parse(frames)).select(
            *bronze.schema.names, *_get_batch_columns(frames)
        )

    if dead_letters is None and ledger is None:
        return _start_append_job(
            consumer, parse_accepted_messages, {bronze: lambda df: df}
        )

    def transform(frames: DataFrame) -> DataFrame:
        # The raw bytes are only needed downstream for rejected frames.
        rejected_value = when(~is_accepted, col("frame_value"))
        return (
            parse(frames)
            .withColumn("frame_value", rejected_value)
            .drop("timestamp_text")
        )

    outputs = {bronze: ingest.accepted}
    if dead_letters is not None:
        outputs[dead_letters] = lambda df: ingest.dead_letters(
            df, *_get_batch_columns(df)
        )
    if ledger is not None:
        ledger_columns = {"accepted": is_accepted, "batch_id": col(BATCH_COLUMN)}
        outputs[ledger] = lambda df: df.withColumns(ledger_columns)
    return _start_append_job(consumer, transform, outputs)


def build_json_table_spec(name: str, schema: StructType) -> TableSpec:
    """Build a bronze table spec for a JSON topic: frame position and time, then `schema` fields."""
    table_schema = record(
        **get_field_types(FRAME, *ARRIVAL_ORDER), **get_field_types(schema)
    )
    return TableSpec("bronze", name, table_schema, "frame_time")


def start_json_ingest(
    consumer: Consumer,
    table: DayTable,
    schema: StructType,
    required_fields: Sequence[str],
) -> StreamJob:
    """Append JSON objects that have all `required_fields` to a `build_json_table_spec` table."""
    return consumer.consume(
        lambda frames: table.typed(
            filter_complete_records(parse_frames(frames, schema), required_fields)
        ),
        lambda batch: _append_batch(table, batch.rows, batch),
    )


def start_science_ingest(consumer: Consumer, readings: DayTable) -> StreamJob:
    """Decode valid science packets from incoming messages into `SCIENCE_READINGS`."""

    def transform(frames: DataFrame) -> DataFrame:
        messages = ingest.parse_accepted_frames(frames, "orbital", "payload_packets")
        flattened_df = messages.select(
            *FRAME_POSITION, "satellite_id", "orbital.*", "payload_packets"
        )
        packets = decode_payloads(flattened_df, mission.SCIENCE_APID)
        return readings.typed(packets.dropna(subset="science_value"))

    return consumer.consume(
        transform, lambda batch: _append_batch(readings, batch.rows, batch)
    )


def start_deduplication(consumer: Consumer, table: DayTable) -> StreamJob:
    """Deduplicate messages into `FIRST_ARRIVALS`, keeping the first arrival of each.

    Duplicates can arrive days later, so a watermark could not bound the state store. Instead, each
    batch is checked against the keys already in the table, within the batch's time range only.
    """
    columns = dict.fromkeys((*table.schema.names, *ARRIVAL_ORDER))
    return consumer.consume(
        lambda frames: ingest.parse_accepted_frames(frames).select(*columns),
        lambda batch: table.insert_missing(
            ingest.deduplicate_by_arrival(batch.rows), MESSAGE_KEY, batch.load_id
        ),
        in_order=True,
    )


def start_publishing(
    records: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger_seconds: float | None = None,
) -> StreamJob:
    """Publish a stream of `key` and `value` records to a topic. A failed delivery fails the job."""
    return MicroBatchJob(
        records,
        lambda batch: topic.publish(batch.rows, batch.load_id),
        checkpoint,
        trigger_seconds,
    )


def _start_append_job(
    consumer: Consumer,
    transform: Callable[[DataFrame], DataFrame],
    outputs: Mapping[DayTable, Callable[[DataFrame], DataFrame]],
) -> StreamJob:
    """Start a job that appends to each table in `outputs`, with one commit per table and batch.

    `outputs` maps each table to a function that builds its rows from the result of `transform`.
    """

    @contextmanager
    def stage_writes(df: DataFrame) -> Iterator[Commit]:
        with cached(df), ExitStack() as stack:
            commits = [
                stack.enter_context(table.drafts(build_output(df)))
                for table, build_output in outputs.items()
            ]

            def commit_all(load_id: str) -> None:
                for commit in commits:
                    commit(load_id)

            yield commit_all

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) if len(outputs) > 1 else nullcontext():
            df = batch.rows.withColumn(BATCH_COLUMN, lit(batch.number).cast("long"))
            for table, build_output in outputs.items():
                _append_batch(table, build_output(df), batch)

    return consumer.consume(transform, write_batch, draft=stage_writes)


def _get_batch_columns(df: DataFrame) -> list[str]:
    return [name for name in (BATCH_COLUMN, LOAD_COLUMN) if name in df.columns]


def _append_batch(table: DayTable, df: DataFrame, batch: MicroBatch) -> None:
    table.append(df, batch.load_id, cluster=False)
