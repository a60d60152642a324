"""Ingestion through a table format's native streaming sink, which commits each micro-batch."""

from dataclasses import replace

from orbitlake.functions.times import utc_day
from orbitlake.operators.ingest import to_bronze
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, Lakehouse, TableSpec
from orbitlake.sources.parquet_tables import DAY_COLUMN
from orbitlake.sources.storage import StoragePath
from orbitlake.sources.tables import to_sql_literal
from orbitlake.sources.topics import FILE_BYTES_PER_BATCH
from orbitlake.streaming.batches import StreamJob, triggered
from orbitlake.streaming.consumer import Consumer

# Spark's file sink hides files from other writers, so it needs a dedicated table.
FILE_SINK_TELEMETRY = replace(BRONZE_TELEMETRY, name="streamed_telemetry")


def get_snapshot_table_spec(lakehouse: Lakehouse) -> TableSpec:
    """Return the spec of the table that `start_snapshot_ingest` writes to in this lakehouse."""
    return FILE_SINK_TELEMETRY if lakehouse.warehouse else BRONZE_TELEMETRY


def start_snapshot_ingest(consumer: Consumer, lakehouse: Lakehouse) -> StreamJob:
    """Append every accepted message, with one snapshot per micro-batch and hidden day partitioning.

    An Iceberg catalog uses Iceberg's sink. Plain Parquet uses Spark's file sink, exposed through a
    view that omits the day column. The Parquet table cannot be compacted, is tied to a single
    checkpoint, and needs `REFRESH TABLE` in any session that has already read it.
    """
    bronze_df = to_bronze(consumer.stream(maxBytesPerTrigger=FILE_BYTES_PER_BATCH))
    if not lakehouse.warehouse:
        writer = triggered(
            bronze_df, consumer.checkpoint, consumer.trigger_seconds
        ).format("iceberg")
        table_name = lakehouse.ensure(BRONZE_TELEMETRY).name
        return StreamJob(writer.option("fanout-enabled", "true").toTable(table_name))

    with_day_df = bronze_df.withColumn(
        DAY_COLUMN, utc_day(FILE_SINK_TELEMETRY.time_column)
    )
    writer = triggered(
        with_day_df, consumer.checkpoint, consumer.trigger_seconds
    ).partitionBy(DAY_COLUMN)
    return StreamJob(
        writer.toTable(
            _register_file_sink(lakehouse), format="parquet", compression="zstd"
        )
    )


def register_existing_file_sink(lakehouse: Lakehouse) -> None:
    """Register the file sink table in the catalog if a previous process created it."""
    if (
        lakehouse.reopenable
        and StoragePath(lakehouse.spark, _get_sink_path(lakehouse)).exists()
    ):
        _register_file_sink(lakehouse)


def _get_sink_path(lakehouse: Lakehouse) -> str:
    return f"{lakehouse.folder_of(FILE_SINK_TELEMETRY.namespace)}/{FILE_SINK_TELEMETRY.name}_days"


def _register_file_sink(lakehouse: Lakehouse) -> str:
    """Register the sink table and its view, and return the table name."""
    name = lakehouse.name_of(FILE_SINK_TELEMETRY)
    columns_ddl = FILE_SINK_TELEMETRY.schema.toDDL()
    table_ddl = f"({columns_ddl}, {DAY_COLUMN} DATE) USING parquet PARTITIONED BY ({DAY_COLUMN})"
    location = (
        f" LOCATION {to_sql_literal(_get_sink_path(lakehouse))}"
        if lakehouse.reopenable
        else ""
    )
    lakehouse.create_namespace(FILE_SINK_TELEMETRY.namespace)
    lakehouse.define("TABLE", f"{name}_days", table_ddl + location)
    lakehouse.define(
        "VIEW", name, f"AS SELECT * EXCEPT ({DAY_COLUMN}) FROM {name}_days"
    )
    return f"{name}_days"
