"""Idempotent table maintenance: backfills, corrections, retention and validation."""

import math
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from orbitlake import schemas
from orbitlake.functions.numbers import finite_or_null
from orbitlake.operators import ingest, weather
from orbitlake.operators.messages import reading
from orbitlake.sources.lakehouse import TableSpec
from orbitlake.sources.scratch import materialise
from orbitlake.sources.tables import DayTable

WEATHER_QUARANTINE = TableSpec(
    "climate", "weather_quarantine", schemas.WEATHER, "datetime"
)
TELEMETRY_ARCHIVE = TableSpec(
    "bronze",
    "telemetry_archive",
    schemas.record(
        **schemas.get_field_types(schemas.TELEMETRY), archive_run=IntegerType()
    ),
    "timestamp_utc",
)

_COMPARED_ROWS_PER_TASK = 200_000


class CopyMismatchError(RuntimeError):
    """Raised when a table copy does not contain the same rows as its source."""


def backfill_missing(bronze: DayTable, frames: DataFrame) -> None:
    """Insert the earliest arrival of each missing message, leaving existing rows unchanged."""
    parsed_df = ingest.parse_telemetry(
        frames, message=schemas.to_wire_schema(bronze.schema)
    )
    messages_df = ingest.accepted(parsed_df).select(
        *bronze.schema.names, *schemas.ARRIVAL_ORDER
    )
    bronze.insert_missing(
        ingest.deduplicate_by_arrival(messages_df), schemas.MESSAGE_KEY
    )


def quarantine_frames(quarantine: DayTable, frames: DataFrame) -> None:
    """Quarantine each frame rejected by ingestion once, with its raw bytes and rejection reason."""
    rejected_df = ingest.dead_letters(
        ingest.parse_telemetry(frames, *schemas.MESSAGE_KEY)
    )
    quarantine.insert_missing(rejected_df, schemas.ARRIVAL_ORDER)


def merge_weather(table: DayTable, batch: DataFrame, quarantine: DayTable) -> DataFrame:
    """Upsert new and corrected readings; return their keys and `origin` ('updated' or 'inserted').

    Rows without a valid key are quarantined. They cannot be deduplicated by key, so the batch
    fingerprint is used as the load id to ensure that each batch is quarantined only once.
    """
    batch = table.typed(batch)
    invalid_df = batch.filter(~weather.has_station_and_time())
    quarantine.append(invalid_df, load_id=_fingerprint(batch))

    keys = list(weather.READING_KEY)
    deduped_df = materialise(weather.deduplicate_readings(batch))
    existing_df = table.read_days(table.days_of(deduped_df)).select(
        *keys, lit("updated").alias("origin")
    )
    origins_df = deduped_df.select(*keys).join(existing_df.distinct(), keys, "left")
    report_df = materialise(origins_df.fillna("inserted", "origin"))
    table.upsert(deduped_df, keys)
    return report_df


def archive_old_days(bronze: DayTable, archive: DayTable, cutoff: date) -> None:
    """Move all UTC day partitions before `cutoff` to a `TELEMETRY_ARCHIVE` table.

    Archived rows are tagged with a run id, and a run completes when its partitions are dropped
    from bronze. An incomplete run is resumed, copying only the missing rows. Late-arriving rows
    for an archived day are moved by a later run. Call `bronze.expire` afterwards to delete the
    old files.
    """
    archive.add_fields(schemas.missing_fields(archive.schema, bronze.schema))
    run_id = archive.read().agg(F.max("archive_run")).first()[0] or 0
    is_resuming = run_id > 0 and not bronze.has_load(f"archive.{run_id:010d}")
    run_id += not is_resuming

    def read_copied_rows() -> DataFrame:
        return (
            archive.read()
            .filter(col("archive_run") == run_id)
            .select(*bronze.schema.names)
        )

    days = set(
        bronze.days_of(bronze.read_range(None, datetime.combine(cutoff, time())))
    )
    days = sorted(
        days.union(archive.days_of(read_copied_rows()) if is_resuming else ())
    )
    if not days:
        return
    eligible_df = bronze.read_days(days)
    missing_df = (
        eligible_df.exceptAll(read_copied_rows()) if is_resuming else eligible_df
    )
    archive.append(missing_df.withColumn("archive_run", lit(run_id)))

    def verify_archive() -> None:
        if _fingerprint(bronze.read_days(days)) != _fingerprint(read_copied_rows()):
            raise CopyMismatchError(
                f"the archive lacks rows before {cutoff}; run this again"
            )

    bronze.replace_days(
        eligible_df.limit(0), days, f"archive.{run_id:010d}", verify_archive
    )


def verify_copy(source: DataFrame, copy: DataFrame) -> None:
    """Raise unless a copy made through a topic has the source's bronze rows, including duplicates.

    Serialization turns NaN and infinities into null, and a null packet into a struct of null
    fields. Full rows are compared, with the partition count scaled to bound the rows per task.
    """

    def to_weighted_rows(rows: DataFrame, weight: int) -> DataFrame:
        normalized = struct(
            *schemas.MESSAGE_KEY,
            "satellite_name",
            "state",
            *(isnull(group).alias(group) for group in schemas.READING_GROUPS),
            *(finite_or_null(reading(name)).alias(name) for name in schemas.READINGS),
            *(
                f"payload_packets.{name}"
                for name in (*schemas.PACKET_ENVELOPE, "raw_data")
            ),
        )
        return rows.select(normalized.alias("row")).select(
            "row.*", lit(weight).alias("surplus")
        )

    union_df = to_weighted_rows(copy, 1).unionByName(to_weighted_rows(source, -1))
    cols = union_df.columns[:-1]
    n_tasks = math.ceil(union_df.count() / _COMPARED_ROWS_PER_TASK) or 1

    def find_count_mismatches(rows: DataFrame, *salt: Column) -> DataFrame:
        # Nearly all rows are distinct, so map-side aggregation would buffer a whole file split.
        shuffled_df = rows.withColumn("lot", xxhash64(*cols, *salt)).repartition(
            n_tasks, "lot"
        )
        net_counts_df = shuffled_df.groupBy("lot", *cols).agg(
            F.sum("surplus").alias("surplus")
        )
        return net_counts_df.filter(col("surplus") != 0)

    # Salt hot message keys so they are pre-aggregated across several tasks, avoiding skew.
    key_hash = xxhash64(*schemas.MESSAGE_KEY).alias("message")
    (hot_keys,) = (
        union_df.select(key_hash)
        .freqItems(["message"], max(0.5 / n_tasks, 1e-4))
        .first()
    )
    salt = when(key_hash.isin(hot_keys), spark_partition_id())
    if mismatch_count := find_count_mismatches(
        find_count_mismatches(union_df, salt)
    ).count():
        raise CopyMismatchError(
            f"{mismatch_count} distinct rows differ between source and copy"
        )


def _fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, including duplicates."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row_hash = xxhash64(to_json(struct("*"), options)).cast("decimal(38, 0)")
    count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"batch-{count}-{int(hash_sum or 0) % 2**64:016x}"
