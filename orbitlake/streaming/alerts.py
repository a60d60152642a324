"""Streaming alerts for power profile deviations, safe mode, and satellite silence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from orbitlake import mission
from orbitlake.functions.numbers import finite_or_null
from orbitlake.functions.rows import one_row_each
from orbitlake.functions.times import MICROS_PER_SECOND, time_bucket
from orbitlake.operators.export import to_keyed_records
from orbitlake.operators.ingest import parse_accepted_frames
from orbitlake.operators.messages import in_state, reading
from orbitlake.operators.power import off_profile, with_profile
from orbitlake.schemas import (
    ARRIVAL_ORDER,
    FRAME,
    MESSAGE_KEY,
    FRAME_POSITION,
    TELEMETRY,
    get_field_types,
    record,
)
from orbitlake.series import (
    PER_SATELLITE,
    Measure,
    Series,
    in_equal_slices,
    max_before,
    runs,
)
from orbitlake.series.slices import cumulative_frame
from orbitlake.sources.lakehouse import TableSpec
from orbitlake.sources.scratch import cached, materialise
from orbitlake.sources.tables import DayTable
from orbitlake.sources.topics import Topic
from orbitlake.streaming.batches import MicroBatch, StreamJob
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.summaries import Summary, SummarySpec, build_max_per_key_sql

_MESSAGE_KEY_FIELDS = get_field_types(TELEMETRY, *MESSAGE_KEY)
_SAFE_RUN_FIELDS = {"entered_at": TimestampType(), "safe_messages": LongType()}
_LAST_HEARD_FIELDS = {"satellite_id": StringType(), "last_heard": TimestampType()}

# Schema of the JSON records on the power alert topic.
POWER_ALERT = record(
    **get_field_types(FRAME, *FRAME_POSITION),
    reading=StringType(),
    **_MESSAGE_KEY_FIELDS,
    state=StringType(),
    observed=DoubleType(),
    expected=DoubleType(),
)
SAFE_MODE_ALERTS = TableSpec(
    "silver",
    "safe_mode_alerts",
    record(**_MESSAGE_KEY_FIELDS, alert=StringType(), **_SAFE_RUN_FIELDS),
    "timestamp_utc",
)
# Each satellite's latest message, and the safe-mode run that it belongs to, if any.
SAFE_MODE_RUNS = SummarySpec(
    "silver",
    "safe_mode_runs",
    record(**_MESSAGE_KEY_FIELDS, **_SAFE_RUN_FIELDS),
    "timestamp_utc",
    merge=build_max_per_key_sql(["satellite_id"], ["timestamp_utc", *_SAFE_RUN_FIELDS]),
    by_day=False,
)
# A silence ends at the earliest known `resumed_at`. Those ending by `alert_time` are filtered out.
SILENCE_ALERTS = SummarySpec(
    "silver",
    "silence_alerts",
    record(
        **_LAST_HEARD_FIELDS, alert_time=TimestampType(), resumed_at=TimestampType()
    ),
    "last_heard",
    merge="""
        SELECT satellite_id, last_heard, alert_time, min(resumed_at) AS resumed_at
        FROM {parts} GROUP BY satellite_id, last_heard, alert_time
    """,
    shown="resumed_at IS NULL OR resumed_at > alert_time",
)
LAST_HEARD = SummarySpec(
    "silver",
    "last_heard",
    record(**_LAST_HEARD_FIELDS, first_heard=TimestampType()),
    "last_heard",
    merge="""
        SELECT satellite_id, max(last_heard) AS last_heard, min(first_heard) AS first_heard
        FROM {parts} GROUP BY satellite_id
    """,
    by_day=False,
)

_OVERRUN_THRESHOLD = mission.SAFE_MODE_MESSAGES + 1


def start_power_alerts(
    consumer: Consumer, profiles: DataFrame, alerts: Topic
) -> StreamJob:
    """Publish a `POWER_ALERT`, keyed by satellite, for each deviation from a state's profile."""
    checks = {
        name: {
            "observed": reading(name),
            "expected": col("profile")[name],
            "off": off_profile(name, finite_or_null(reading(name))),
        }
        for name in ("solar_w", "consumption_w")
    }

    def transform_frames(frames_df: DataFrame) -> DataFrame:
        messages_df = with_profile(
            parse_accepted_frames(frames_df, "state", "power"), profiles
        )
        readings_df = one_row_each(
            messages_df, (*FRAME_POSITION, *MESSAGE_KEY, "state"), "reading", checks
        )
        return to_keyed_records(
            readings_df.filter("off").select(*POWER_ALERT.names), "satellite_id"
        )

    return consumer.consume(
        transform_frames, lambda batch: alerts.publish(batch.rows, batch.load_id)
    )


def start_safe_mode_alerts(
    consumer: Consumer, alerts: DayTable, open_runs: Summary
) -> StreamJob:
    """Alert when a satellite has 'entered' safe mode, has 'overrun' it, or has 'recovered'.

    A frame is used only if it is newer than all earlier arrivals from its satellite, so duplicate
    and late frames are ignored.
    """

    def transform_frames(frames_df: DataFrame) -> DataFrame:
        valid_df = parse_accepted_frames(frames_df, "state").filter(
            in_state(*mission.STATES)
        )
        return valid_df.select(
            *MESSAGE_KEY, *ARRIVAL_ORDER, in_state(mission.SAFE_MODE).alias("safe")
        )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            frames_df, arrival_series = in_equal_slices(
                batch.rows, ["satellite_id"], ARRIVAL_ORDER
            )
        state_df = open_runs.before(batch, frames_df.select("satellite_id"))
        runs_df = materialise(_compute_mode_runs(frames_df, arrival_series, state_df))
        alerts.append(_build_safe_mode_alerts(runs_df), batch.load_id)
        open_runs_df = runs_df.filter(isnull("left_at"))
        open_runs.add(
            open_runs_df.withColumnRenamed("end_time", "timestamp_utc"), batch
        )

    return consumer.consume(transform_frames, write_batch, in_order=True)


def start_silence_alerts(
    consumer: Consumer, alerts: Summary, last_heard: Summary, silence_s: int = 300
) -> StreamJob:
    """Open an alert when a satellite sends nothing for `silence_s`; close it when data resumes.

    Time is measured by the latest arrival from any satellite, so a replay raises the same alerts.
    Late frames from a lagging partition shorten or retract the alerts that they invalidate.
    """

    def transform_frames(frames_df: DataFrame) -> DataFrame:
        return parse_accepted_frames(frames_df, *MESSAGE_KEY).select(
            "satellite_id", "frame_time"
        )

    def write_batch(batch: MicroBatch) -> None:
        # No gap within a bucket can exceed `silence_s`, so only its first and last frames matter.
        buckets = batch.rows.groupBy(
            "satellite_id", time_bucket("frame_time", silence_s)
        )
        bounds_df = buckets.agg(
            F.min("frame_time").alias("first_heard"),
            F.max("frame_time").alias("last_heard"),
        )
        with cached(
            bounds_df.select("satellite_id", "first_heard", "last_heard")
        ) as intervals_df:
            state_df = last_heard.before(batch)
            alerts_df = alerts.before(batch, intervals_df[["satellite_id"]])
            alerts.add(
                _compute_silence_alert_changes(
                    intervals_df, state_df, alerts_df, silence_s * MICROS_PER_SECOND
                ),
                batch,
            )
            last_heard.add(intervals_df, batch)

    return consumer.consume(transform_frames, write_batch, in_order=True)


def _compute_mode_runs(
    frames_df: DataFrame, arrival_series: Series, state_df: DataFrame
) -> DataFrame:
    """Group a batch into runs in and out of safe mode, continuing the open runs in `state_df`."""
    event_time = col("timestamp_utc")
    in_order_df = max_before(
        frames_df,
        arrival_series,
        event_time,
        "newest",
        state_df.withColumn("newest", event_time),
    )
    in_order_df = in_order_df.filter(
        isnull("newest") | (event_time > col("newest"))
    ).select(*MESSAGE_KEY, "safe")

    def take_earliest(timestamps: Column) -> Column:
        return F.slice(sort_array(timestamps), 1, _OVERRUN_THRESHOLD)

    initial_state_df = state_df.withColumn("safe", isnotnull("entered_at"))
    runs_df = runs(
        initial_state_df.unionByName(in_order_df, allowMissingColumns=True),
        PER_SATELLITE,
        same=("safe",),
        measures={
            "new_messages": Measure.count(isnull("safe_messages")),
            "old_messages": Measure.total(coalesce("safe_messages", lit(0))),
            "old_entry": Measure.least("entered_at"),
            "new_times": Measure(
                take_earliest(
                    collect_list(
                        when(col("safe") & isnull("safe_messages"), event_time)
                    )
                ),
                lambda timestamps: take_earliest(flatten(collect_list(timestamps))),
            ),
        },
    )
    is_safe_mode = col("safe")
    return runs_df.select(
        "satellite_id",
        "end_time",
        "old_messages",
        "new_times",
        when(is_safe_mode, coalesce("old_entry", "start_time")).alias("entered_at"),
        when(is_safe_mode, col("old_messages") + col("new_messages"))
        .otherwise(0)
        .alias("safe_messages"),
        col("after.timestamp_utc").alias("left_at"),
    )


def _build_safe_mode_alerts(runs_df: DataFrame) -> DataFrame:
    def build_alert_fields(message_number: int) -> dict[str, Column]:
        index = greatest(message_number - 1 - col("old_messages"), lit(-1)).cast("int")
        return {
            "timestamp_utc": get("new_times", index),
            "safe_messages": lit(message_number),
        }

    fields_by_alert = {
        "entered": build_alert_fields(1),
        "overrun": build_alert_fields(_OVERRUN_THRESHOLD),
        "recovered": {
            "timestamp_utc": col("left_at"),
            "safe_messages": col("safe_messages"),
        },
    }
    return (
        runs_df.dropna(subset="entered_at")
        .transform(
            one_row_each, ["satellite_id", "entered_at"], "alert", fields_by_alert
        )
        .dropna(subset="timestamp_utc")
    )


def _compute_silence_alert_changes(
    intervals_df: DataFrame,
    state_df: DataFrame,
    alerts_df: DataFrame,
    silence_micros: int,
) -> DataFrame:
    """Return the alerts that a batch's activity intervals open, close, shorten or retract."""
    last_micros = unix_micros("last_heard")
    first_micros = unix_micros("first_heard")
    state_max_micros = state_df.agg(F.max(last_micros)).first()[0]
    batch_start, batch_end = intervals_df.agg(
        F.min(first_micros), F.max(last_micros)
    ).first()
    previous_gaps_df = state_df.withColumn("resumed_at", lit(None).cast("timestamp"))
    if None not in (state_max_micros, batch_start) and batch_start < state_max_micros:
        candidate_gaps_df = alerts_df.filter(
            unix_micros("resumed_at") > batch_start
        ).drop("alert_time")
        previous_gaps_df = previous_gaps_df.unionByName(
            candidate_gaps_df, allowMissingColumns=True
        )

    # Each satellite has one interval per time bucket here, regardless of its frame count.
    satellite_window = Window.partitionBy("satellite_id")
    interval_start = coalesce(
        lag("resumed_at").over(satellite_window.orderBy(last_micros)),
        F.min("first_heard").over(satellite_window),
    )
    all_intervals_df = previous_gaps_df.select(
        *_LAST_HEARD_FIELDS, interval_start.alias("first_heard")
    ).unionByName(intervals_df)
    ordered_window = satellite_window.orderBy("first_heard", "last_heard")
    gaps_df = all_intervals_df.select(
        "satellite_id",
        F.max("last_heard").over(cumulative_frame(ordered_window)).alias("last_heard"),
        lead("first_heard").over(ordered_window).alias("resumed_at"),
    )

    def select_long_gaps(df: DataFrame, as_of: Column, alias: str) -> DataFrame:
        exceeds_threshold = last_micros + silence_micros < coalesce(
            unix_micros("resumed_at"), as_of
        )
        return df.filter(exceeds_threshold).select(
            *_LAST_HEARD_FIELDS, struct("resumed_at").alias(alias)
        )

    previous_as_of = lit(state_max_micros).cast("long")
    previous_df = select_long_gaps(previous_gaps_df, previous_as_of, "was")
    current_df = select_long_gaps(
        gaps_df, greatest(previous_as_of, lit(batch_end)), "now"
    )
    resumed_at = when(isnull("now"), col("last_heard")).otherwise(col("now.resumed_at"))
    return (
        current_df.join(previous_df, list(_LAST_HEARD_FIELDS), "full")
        .filter(~col("now").eqNullSafe(col("was")))
        .withColumns(
            {
                "alert_time": timestamp_micros(last_micros + silence_micros),
                "resumed_at": resumed_at,
            }
        )
    )
