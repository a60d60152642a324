"""Command-line interface. Connections and paths are read from the environment; see `Settings`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from orbitlake import maintenance, schemas, silver
from orbitlake.operators.export import to_keyed_records, to_wire_records
from orbitlake.plans import (
    audits,
    drills,
    models,
    notebooks,
    packets,
    publishing,
    reports,
    streams,
    tables,
)
from orbitlake.plans import ingest as ingest_plans
from orbitlake.settings import Settings
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, CLIMATE_WEATHER, Lakehouse
from orbitlake.sources.scripts import run_script
from orbitlake.sources.tables import DEFAULT_FILE_BYTES, REPLACED_RETENTION_SECONDS
from orbitlake.sources.topics import FolderTopic
from orbitlake.streaming import alerts, counters, dashboards, ingest
from orbitlake.streaming.batches import StreamJob
from orbitlake.streaming.consumer import Consumer
from orbitlake.streaming.sinks import register_existing_file_sink, start_snapshot_ingest
from orbitlake.streaming.summaries import SummarySpec, open_target
from orbitlake.streaming.supervisor import RestartPolicy, interrupt_signals, supervise

Arguments = argparse.Namespace

PREVIEW_ROWS = 20

# Maps each monitoring job's name to its start function and target table specs.
MONITOR_JOBS = {
    "first-arrivals": (ingest.start_deduplication, ingest.FIRST_ARRIVALS),
    "science": (ingest.start_science_ingest, ingest.SCIENCE_READINGS),
    "sequence": (
        counters.start_sequence_watch,
        counters.SEQUENCE_FINDINGS,
        counters.PACKET_COUNTERS,
    ),
    "status": (dashboards.start_fleet_status, dashboards.FLEET_STATUS),
    "health": (dashboards.start_health_windows, dashboards.HEALTH_WINDOWS),
    "sessions": (dashboards.start_contact_sessions, dashboards.CONTACT_SESSIONS),
    "throughput": (dashboards.start_topic_throughput, dashboards.TOPIC_THROUGHPUT),
    "safe-mode": (
        alerts.start_safe_mode_alerts,
        alerts.SAFE_MODE_ALERTS,
        alerts.SAFE_MODE_RUNS,
    ),
    "silence": (alerts.start_silence_alerts, alerts.SILENCE_ALERTS, alerts.LAST_HEARD),
}

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orbitlake").setLevel(logging.INFO)
    settings = Settings.from_environment()
    with settings.session() as spark:
        run(args, settings, spark)


def run(args: Arguments, settings: Settings, spark: SparkSession) -> None:
    """Run a parsed command in an existing Spark session."""
    lakehouse = settings.lakehouse(spark)
    lakehouse.reopen()
    register_existing_file_sink(lakehouse)
    for spec in (spec for _, *specs in MONITOR_JOBS.values() for spec in specs):
        if isinstance(spec, SummarySpec) and spark.catalog.tableExists(str(spec.parts)):
            open_target(lakehouse, spec)
    args.command(args, settings, lakehouse)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="orbitlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *, streaming: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if streaming:
            subparser.add_argument(
                "--backlog-only", action="store_true", help="end when caught up"
            )
            subparser.add_argument(
                "--max-restarts", type=int, help="limit on failures in a row"
            )
        return subparser.add_argument

    add_command("setup", _setup)

    add_arg = add_command("ingest", _ingest, streaming=True)
    add_arg(
        "--dead-letters", action="store_true", help="keep rejected frames in a table"
    )
    add_arg(
        "--ledger", action="store_true", help="record which micro-batch read each frame"
    )
    add_arg(
        "--snapshot-sink",
        action="store_true",
        help="write through the table format's own sink",
    )

    add_arg = add_command("monitor", _monitor, streaming=True)
    add_arg("name", choices=MONITOR_JOBS)

    add_arg = add_command("power-alerts", _power_alerts, streaming=True)
    add_arg("profiles", help="Parquet file or folder of state profiles")
    add_arg("--topic", default="power-alerts")

    add_arg = add_command("scan", _scan)
    add_arg("table", nargs="?", default=str(CLIMATE_WEATHER))

    add_arg = add_command("sql", _sql)
    add_arg(
        "statements",
        nargs="+",
        metavar="statement",
        help="SQL text, or @ and a file's name",
    )
    add_arg("--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE")
    add_arg(
        "--input",
        action="append",
        default=[],
        type=_parameter,
        metavar="TABLE=PARQUET_PATH",
    )
    add_arg(
        "--since", type=datetime.fromisoformat, help="read day tables from this time on"
    )
    add_arg(
        "--until", type=datetime.fromisoformat, help="read day tables up to this time"
    )
    add_arg("--rows", type=int, default=PREVIEW_ROWS, help="how many rows to print")
    add_arg("--output", help="a new folder for the whole result, as Parquet")

    add_arg = add_command("add-field", _add_field)
    add_arg("table")
    add_arg("path", help="a column, or a field such as power.bus_a")
    add_arg("type", help="its SQL type")

    add_arg = add_command("append", _append)
    add_arg("table")
    add_arg("path", help="Parquet file or folder")

    add_arg = add_command("publish", _publish)
    add_arg("table")
    add_arg("topic")
    add_arg(
        "--key", help="key column; without it, bronze rows are sent as wire messages"
    )

    add_arg = add_command("backfill", _backfill)
    add_arg("path", help="Parquet file or folder of frames")

    add_arg = add_command("merge-weather", _merge_weather)
    add_arg("path", help="Parquet file or folder of new and corrected readings")

    add_arg = add_command("compact", _compact)
    add_arg("table", nargs="?", default=str(BRONZE_TELEMETRY))
    add_arg("--target-file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    add_arg = add_command("archive", _archive)
    add_arg(
        "cutoff", type=date.fromisoformat, help="the first day to keep, as yyyy-MM-dd"
    )

    add_arg = add_command("expire", _expire)
    add_arg("table", nargs="?", default=str(BRONZE_TELEMETRY))
    add_arg("--older-than-s", type=float, default=REPLACED_RETENTION_SECONDS)

    add_command("bundles", _bundles)

    add_arg = add_command("build", _build)
    add_arg("table", choices=silver.TABLES)
    add_arg(
        "days", nargs="*", metavar="yyyy-MM-dd", help="the days to redo; all by default"
    )
    add_arg(
        "--fleet",
        help="Parquet file or folder of fleet settings, which `telemetry` needs",
    )

    add_arg = add_command("run", _run_plan)
    add_arg(
        "plan",
        choices=sorted(get_all_plans()),
        metavar="plan",
        help="one of: %(choices)s",
    )
    add_arg("data_dir")
    add_arg("--rows", type=int, default=PREVIEW_ROWS, help="how many rows to print")
    add_arg("--output", help="a new folder for the whole result, as Parquet")
    return parser


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in plans, keyed by name."""
    writer_modules = (ingest_plans, drills, tables, notebooks, publishing, streams)
    return {
        name: plan
        for module in (*writer_modules, packets, audits, reports, models)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Create any missing namespaces and base tables."""
    lakehouse.set_up()


def _ingest(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Stream the telemetry topic into the bronze table."""
    job_name = "snapshots" if args.snapshot_sink else None
    consumer = settings.consumer(
        lakehouse.spark, job_name, backlog_only=args.backlog_only
    )
    if args.snapshot_sink:
        if args.dead_letters or args.ledger:
            raise ValueError("a table format's own sink writes the bronze table only")
        _run_streaming_job(args, start_snapshot_ingest, consumer, lakehouse)
        return
    bronze = lakehouse.ensure(BRONZE_TELEMETRY)
    dead_letters = lakehouse.ensure(ingest.DEAD_LETTERS) if args.dead_letters else None
    ledger = lakehouse.ensure(ingest.FRAME_LEDGER) if args.ledger else None
    _run_streaming_job(
        args, ingest.start_telemetry_ingest, consumer, bronze, dead_letters, ledger
    )


def _monitor(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Incrementally update a silver table from the telemetry topic."""
    job_name = args.name
    start_job, *specs = MONITOR_JOBS[job_name]
    consumer = settings.consumer(
        lakehouse.spark, job_name, backlog_only=args.backlog_only
    )
    _run_streaming_job(
        args, start_job, consumer, *(open_target(lakehouse, spec) for spec in specs)
    )


def _power_alerts(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Publish an alert for each power reading that deviates from its state's profile."""
    spark = lakehouse.spark
    profiles_df = spark.read.schema(schemas.STATE_PROFILE).parquet(args.profiles)
    consumer = settings.consumer(spark, "power-alerts", backlog_only=args.backlog_only)
    topic = settings.topic(spark, args.topic)
    _run_streaming_job(args, alerts.start_power_alerts, consumer, profiles_df, topic)


def _scan(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Print the first rows of a table."""
    lakehouse.spark.table(args.table).show(PREVIEW_ROWS)


def _sql(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Run SQL statements in order, binding :NAME parameters, and output the last result."""
    sql_texts = [
        Path(s[1:]).read_text() if s.startswith("@") else s for s in args.statements
    ]
    inputs = {name: lakehouse.spark.read.parquet(path) for name, path in args.input}
    time_range = (args.since, args.until) if args.since or args.until else None
    _output_result(
        args, run_script(lakehouse, sql_texts, dict(args.set), time_range, inputs)
    )


def _add_field(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Add a field to a table's schema. Ingestion populates new bronze fields after a restart."""
    lakehouse.open(args.table).add_fields({args.path: DataType.fromDDL(args.type)})


def _append(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Append rows to a table, casting them to its schema."""
    lakehouse.open(args.table).append(lakehouse.spark.read.parquet(args.path))


def _publish(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Publish a table's rows to a topic as keyed JSON records."""
    df = lakehouse.spark.table(args.table)
    records_df = to_keyed_records(df, args.key) if args.key else to_wire_records(df)
    settings.topic(lakehouse.spark, args.topic).publish(records_df)


def _backfill(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Backfill the bronze table with missing messages from archived frames."""
    archive = FolderTopic.existing(lakehouse.spark, args.path)
    maintenance.backfill_missing(lakehouse.ensure(BRONZE_TELEMETRY), archive.read())


def _merge_weather(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Merge a batch of readings into the weather table."""
    batch_df = lakehouse.spark.read.parquet(args.path)
    table, quarantine = map(
        lakehouse.ensure, (CLIMATE_WEATHER, maintenance.WEATHER_QUARANTINE)
    )
    maintenance.merge_weather(table, batch_df, quarantine).groupBy(
        "origin"
    ).count().show()


def _compact(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Compact small files in a table's fragmented daily partitions."""
    lakehouse.open(args.table).compact(args.target_file_bytes)


def _archive(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Move bronze rows older than the cutoff date to the archive table."""
    bronze, archive = map(
        lakehouse.ensure, (BRONZE_TELEMETRY, maintenance.TELEMETRY_ARCHIVE)
    )
    maintenance.archive_old_days(bronze, archive, args.cutoff)


def _expire(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Expire a table's replaced and archived data, and print the directories left to delete."""
    for directory in lakehouse.open(args.table).expire(args.older_than_s):
        print(directory)


def _bundles(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Write the bronze table's packets as daily bundles with a manifest."""
    silver.write_bundles(lakehouse, lakehouse.table(BRONZE_TELEMETRY).read())


def _build(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Rebuild a silver table, or selected daily partitions, from the bronze table."""
    table, inputs = silver.TABLES[args.table], []
    if table is silver.TELEMETRY:
        if not args.fleet:
            raise ValueError("silver.telemetry needs --fleet")
        inputs.append(lakehouse.spark.read.schema(schemas.FLEET).parquet(args.fleet))
    table.refresh(lakehouse, *inputs, days=args.days or None)


def _run_plan(args: Arguments, settings: Settings, lakehouse: Lakehouse) -> None:
    """Run a built-in plan on a directory of recorded data."""
    _output_result(args, get_all_plans()[args.plan](lakehouse.spark, args.data_dir))


def _output_result(args: Arguments, result_df: DataFrame) -> None:
    if args.output:
        result_df.write.parquet(args.output, compression="zstd")
    else:
        result_df.show(args.rows, truncate=False)


def _run_streaming_job(
    args: Arguments,
    start_job: Callable[..., StreamJob],
    consumer: Consumer,
    *targets: object,
) -> None:
    """Run a streaming job until it ends or is interrupted, restarting it after failures."""
    _log.info(
        "reading %s, with the checkpoint in %s",
        consumer.topic.name,
        consumer.checkpoint,
    )
    policy = RestartPolicy(args.max_restarts)
    with interrupt_signals() as interrupted:
        supervise(lambda: start_job(consumer, *targets), policy, interrupted)
    _log.info("stopped")


def _parameter(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
