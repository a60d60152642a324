"""Day-partitioned Parquet tables: schema enforcement, pruning, atomic replacement and recovery."""

import os
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    array,
    col,
    explode,
    input_file_name,
    isnull,
    lit,
    raise_error,
    rand,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from orbitlake import maintenance, schemas, silver
from orbitlake.sources.lakehouse import BRONZE_TELEMETRY, CLIMATE_WEATHER, TableSpec
from orbitlake.sources.scripts import run_script
from orbitlake.sources.storage import StoragePath
from orbitlake.sources.tables import ConcurrentWriteError
from orbitlake.streaming.ingest import DEAD_LETTERS
from tests.building import at, frames, make_message, table, telemetry, weather, wire
from tests.comparing import collect_sorted_rows

SECONDS_PER_DAY = 86_400


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def climate(lakehouse):
    return lakehouse.create(CLIMATE_WEATHER)


@pytest.fixture
def readings(spark):
    return lambda *rows: table(spark, rows, schemas.WEATHER)


def collect_temperatures(df):
    return [temp for (temp,) in collect_sorted_rows(df, "temp")]


def list_data_files(day_table):
    file_uris_df = day_table.read().select(input_file_name()).distinct()
    return {Path(unquote(urlparse(uri).path)) for (uri,) in file_uris_df.collect()}


def get_day_partition(file):
    return file.parents[2].name


def test_setup_is_idempotent_and_create_rejects_existing_table(spark, lakehouse):
    lakehouse.set_up()
    lakehouse.open("bronze.satellite_telemetry").append(
        telemetry(spark, [make_message()])
    )
    lakehouse.set_up()
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        lakehouse.create(BRONZE_TELEMETRY)
    assert lakehouse.table(BRONZE_TELEMETRY).read().count() == 1
    assert spark.catalog.databaseExists(f"silver{lakehouse.suffix}")


def test_append_casts_to_schema_and_writes_zstd_partitioned_by_utc_day(spark, climate):
    climate.append(climate.typed([(at(59), 76.2, 41.0, 44.0, "Sunny", 0.0, 3.5)]))
    int_columns = dict.fromkeys(("wind_speed", "precip", "long", "lat", "temp"), lit(1))
    other_columns = {"cloud_coverage": lit(None), "datetime": lit(at(60))}
    climate.append(spark.range(1).withColumns(int_columns | other_columns))
    assert climate.read().schema == schemas.WEATHER
    assert collect_temperatures(climate.read()) == [1.0, 76.2]
    files = list_data_files(climate)
    assert {get_day_partition(f) for f in files} == {
        "event_date=2026-03-31",
        "event_date=2026-04-01",
    }
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {
        "ZSTD"
    }


def test_append_rejects_schema_mismatch(climate, readings):
    with pytest.raises(AnalysisException):
        climate.append(readings(weather()).drop("temp"))
    with pytest.raises(AnalysisException):
        climate.append(readings(weather()).withColumn("temp", lit("warm")))
    assert climate.is_empty()


def test_append_with_load_id_is_idempotent_across_compaction(climate, readings):
    for load_id in ("one", "one", "two", None):
        climate.append(readings(weather()), load_id)
    climate.compact()
    climate.append(readings(weather()), "two")
    assert climate.read().count() == 3


def test_retry_completes_partial_load(climate, readings):
    climate.append(readings(weather(0, 1.0)), "job.1")
    climate.append(
        readings(weather(0, 1.0), weather(SECONDS_PER_DAY, 2.0), weather(None, 3.0)),
        "job.1",
    )
    assert collect_temperatures(climate.read()) == [1.0, 2.0, 3.0]


def test_failed_write_leaves_no_visible_rows(climate, readings):
    df = readings(
        *(weather(day * SECONDS_PER_DAY, float(day)) for day in range(8))
    ).repartition(4)
    failing_column = when(col("temp") == 7, raise_error("made-up failure")).otherwise(
        col("temp")
    )
    with pytest.raises(Exception, match="made-up failure"):
        climate.append(df.withColumn("temp", failing_column), "batch", cluster=False)
    assert climate.read().isEmpty()
    climate.append(df, "batch")
    assert climate.read().count() == 8


def test_range_and_day_reads_prune_partitions(climate, readings):
    climate.append(
        readings(weather(59, 1.0), weather(60, 2.0), weather(60 + SECONDS_PER_DAY, 3.0))
    )
    climate.append(readings(weather(None, 4.0)))
    for file in list_data_files(climate):
        if get_day_partition(file).endswith(("03-31", "04-02")):
            file.write_bytes(b"unreadable on purpose")
    assert collect_temperatures(
        climate.read_range(at(60), at(60 + SECONDS_PER_DAY))
    ) == [2.0]
    assert collect_temperatures(
        climate.read_range(datetime(2026, 4, 1), datetime(2026, 4, 2))
    ) == [2.0]
    assert collect_temperatures(climate.read_days(["2026-04-01", None])) == [2.0, 4.0]
    assert collect_temperatures(climate.read_days([])) == []


def test_replace_days_overwrites_only_listed_or_written_partitions(climate, readings):
    climate.append(
        readings(
            *(weather(s, 1.0) for s in (0, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY, None))
        )
    )
    files_before = list_data_files(climate)
    climate.replace_days(
        readings(weather(0, 2.0), weather(None, 3.0)), days=["2026-04-01"]
    )
    assert collect_temperatures(climate.read()) == [1.0, 2.0, 3.0]
    assert [
        get_day_partition(file) for file in files_before & list_data_files(climate)
    ] == ["event_date=2026-04-02"]
    assert climate.expire() == [] and all(file.exists() for file in files_before)
    assert climate.expire(older_than_s=0) == []
    assert {
        file for file in files_before if file.exists()
    } == files_before & list_data_files(climate)
    assert collect_temperatures(climate.read()) == [1.0, 2.0, 3.0]


def test_append_and_upsert_handle_extreme_dates(climate, readings):
    timestamps = [
        lit(datetime(1, 1, 2, tzinfo=UTC)),
        timestamp_seconds(lit(253_402_300_800)),
    ]
    df = readings(weather()).withColumn("datetime", explode(array(*timestamps)))
    climate.append(df)
    climate.upsert(df.withColumn("temp", lit(5.0)), ["datetime"])
    climate.expire(older_than_s=0)
    assert collect_temperatures(climate.read().drop("datetime")) == [5.0, 5.0]


def test_upsert_can_move_row_to_another_partition(climate, readings):
    climate.upsert(
        readings(weather(0, 1.0, lat=1.0), weather(SECONDS_PER_DAY, 2.0, lat=2.0)),
        ["lat"],
    )
    climate.upsert(readings(weather(2 * SECONDS_PER_DAY, 3.0, lat=1.0)), ["lat"])
    assert collect_temperatures(climate.read()) == [2.0, 3.0]


def test_compaction_uses_target_file_size(spark, climate, readings):
    for seed in range(6):
        batch_df = readings(weather()).withColumn(
            "n", explode(sequence(lit(1), lit(5000)))
        )
        climate.append(batch_df.withColumn("temp", rand(seed)))
    rows_before = collect_sorted_rows(climate.read())
    ((_, file_count, total_bytes),) = collect_sorted_rows(climate.files_per_day())
    assert file_count == 6
    climate.compact(target_file_bytes=total_bytes // 3 + 1)
    file_sizes = [file.stat().st_size for file in list_data_files(climate)]
    assert len(file_sizes) == 3 and max(file_sizes) < 1.1 * min(file_sizes)
    assert collect_sorted_rows(climate.read()) == rows_before


@pytest.fixture
def fragmented(climate, readings):
    for temp in (1.0, 2.0):
        climate.append(readings(weather(0, temp), weather(None, temp)))
    return climate


@pytest.fixture
def meanwhile(monkeypatch):
    """Provide a one-time hook that runs after a new generation is written but before it is committed."""

    def install_hook(day_table, action):
        original_write = day_table._new_generation

        def write_then_run_action(*args):
            result = original_write(*args)
            monkeypatch.undo()
            action()
            return result

        monkeypatch.setattr(day_table, "_new_generation", write_then_run_action)

    return install_hook


def crash():
    raise SimulatedCrash


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, meanwhile
):
    meanwhile(fragmented, crash)
    with pytest.raises(SimulatedCrash):
        fragmented.compact()
    fragmented.expire(older_than_s=0)
    assert collect_temperatures(fragmented.read()) == [1.0, 1.0, 2.0, 2.0]
    fragmented.compact()
    fragmented.expire(older_than_s=0)
    assert collect_temperatures(spark.table(fragmented.stored_name)) == [
        1.0,
        1.0,
        2.0,
        2.0,
    ]
    assert len(list_data_files(fragmented)) == 2


def test_concurrent_compactions_do_not_lose_or_duplicate_rows(
    lakehouse, fragmented, meanwhile
):
    other_writer = lakehouse.table(CLIMATE_WEATHER)
    meanwhile(
        fragmented,
        lambda: (other_writer.compact(), other_writer.expire(older_than_s=0)),
    )
    fragmented.compact()
    assert collect_temperatures(fragmented.read()) == [1.0, 1.0, 2.0, 2.0]
    assert len(list_data_files(fragmented)) == 2


def test_old_and_new_readers_stay_consistent_during_generation_swap(
    spark, fragmented, monkeypatch
):
    pre_swap_df = fragmented.read()
    original_sql = spark.sql
    counts = []

    def run_sql_and_count_rows(statement):
        result = original_sql(statement)
        counts.extend(
            [pre_swap_df.count(), spark.newSession().table(fragmented.name).count()]
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_count_rows)
    fragmented.compact()
    assert set(counts) == {4} and len(list_data_files(fragmented)) == 2


def test_rewrite_preserves_concurrent_appends(
    fragmented, lakehouse, readings, meanwhile
):
    def append_row():
        lakehouse.table(CLIMATE_WEATHER).append(readings(weather(0, 3.0)))

    meanwhile(fragmented, append_row)
    fragmented.compact()
    meanwhile(fragmented, append_row)
    with pytest.raises(ConcurrentWriteError, match="2026-03-31"):
        fragmented.upsert(readings(weather(1, 9.0)), ["datetime"])
    assert collect_temperatures(fragmented.read()) == [1.0, 1.0, 2.0, 2.0, 3.0, 3.0]


def test_new_catalog_recovers_table_state_from_storage(
    spark, lakehouse, climate, readings
):
    for batch_id in range(6):
        climate.append(
            readings(weather(0, 1.0), weather(SECONDS_PER_DAY, 2.0)), f"job.{batch_id}"
        )
    climate.compact()
    climate.expire(older_than_s=0)
    climate.replace_days(readings(weather(0, 3.0)))

    new_lakehouse = replace(lakehouse, suffix=f"{lakehouse.suffix}_later")
    shutil.copytree(lakehouse.folder_of("climate"), new_lakehouse.folder_of("climate"))
    remaining_paths = Path(new_lakehouse.folder_of("climate")).rglob("[!._]*")
    assert (
        len([path for path in remaining_paths if path.is_file()]) == 4
    ), "past batches must leave nothing"
    new_lakehouse.reopen()
    reopened = new_lakehouse.open("climate.weather")
    assert collect_temperatures(reopened.read()) == [2.0] * 6 + [3.0]
    assert reopened.has_load("job.5") and not reopened.has_load("job.6")
    (unowned_path,) = reopened.expire(older_than_s=0)
    assert StoragePath(spark, unowned_path).names()


def test_rename_over_replaces_existing_file(spark, tmp_path):
    target, source = (
        StoragePath(spark, str(tmp_path / name)) for name in ("target", "draft")
    )
    target.replace_text("old")
    source.replace_text("newer")
    target._rename_over(source._path)
    assert target.read_text() == "newer" and not source.exists()


def test_schema_evolution_reads_null_for_old_rows_without_rewriting_files(
    spark, lakehouse
):
    bronze = lakehouse.create(BRONZE_TELEMETRY)
    fields = {"power.bus_a": DoubleType()}
    bronze.append(
        telemetry(spark, [make_message(0), make_message(1) | {"power": None}])
    )
    files_before = list_data_files(bronze)
    bronze.add_fields(fields | {"firmware": StringType()})
    bronze.add_fields(fields)
    evolved_payload = wire(
        make_message(2), firmware=2.10, power={"battery_v": 1, "bus_a": 3.5}
    )
    maintenance.backfill_missing(bronze, frames(spark, [evolved_payload]))
    assert files_before < list_data_files(bronze)
    bronze.compact()
    result_df = bronze.read().select(
        "timestamp_utc", "firmware", "power.bus_a", isnull("power")
    )
    assert collect_sorted_rows(result_df) == [
        (at(0), None, None, False),
        (at(1), None, None, True),
        (at(2), "2.1", 3.5, False),
    ]
    for path in (
        "power.bus_a",
        "state.inner",
        "nowhere.inner",
        "payload_packets.inner",
    ):
        with pytest.raises(ValueError):
            bronze.add_fields({path: StringType()})


def test_interrupted_archive_run_does_not_lose_or_duplicate_rows(
    spark, lakehouse, meanwhile
):
    bronze, archive = map(
        lakehouse.create, (BRONZE_TELEMETRY, maintenance.TELEMETRY_ARCHIVE)
    )
    old_df = telemetry(spark, [make_message(59)])
    cutoff = date(2026, 4, 1)
    bronze.append(
        telemetry(spark, [make_message(59), make_message(59), make_message(60)])
    )
    files_before = list_data_files(bronze)
    meanwhile(bronze, crash)
    with pytest.raises(SimulatedCrash):
        maintenance.archive_old_days(bronze, archive, cutoff)
    for copies in (3, 4):
        bronze.append(old_df)
        maintenance.archive_old_days(bronze, archive, cutoff)
        maintenance.archive_old_days(bronze, archive, cutoff)
        assert (
            collect_sorted_rows(archive.read().drop("archive_run"))
            == collect_sorted_rows(old_df) * copies
        )
    bronze.expire(older_than_s=0)
    assert collect_sorted_rows(bronze.read(), "timestamp_utc") == [(at(60),)]
    assert {file for file in files_before if file.exists()} == list_data_files(bronze)


def test_bronze_partitions_are_retained_on_archive_mismatch(
    spark, lakehouse, monkeypatch
):
    bronze, archive = map(
        lakehouse.create, (BRONZE_TELEMETRY, maintenance.TELEMETRY_ARCHIVE)
    )
    bronze.append(telemetry(spark, [make_message()]))
    monkeypatch.setattr(archive, "append", lambda df: None)
    with pytest.raises(maintenance.CopyMismatchError):
        maintenance.archive_old_days(bronze, archive, date(2026, 4, 1))
    assert bronze.read().count() == 1


def test_warehouse_supports_relative_path_with_special_characters(
    lakehouse, readings, tmp_path
):
    relative_lakehouse = replace(
        lakehouse, warehouse=os.path.relpath(tmp_path / "it's 100% odd")
    )
    climate = relative_lakehouse.create(CLIMATE_WEATHER)
    climate.append(readings(weather()))
    assert collect_temperatures(climate.read()) == [70.0]


def test_sql_parameters_are_bound_not_interpolated(lakehouse, climate, readings):
    climate.append(readings(weather()))
    statement = f"SELECT temp FROM {climate.name} WHERE cloud_coverage = :sky"
    assert collect_temperatures(
        run_script(lakehouse, [statement], {"sky": "Sunny"})
    ) == [70.0]
    assert (
        collect_temperatures(run_script(lakehouse, [statement], {"sky": "' OR '' = '"}))
        == []
    )


def test_silver_rerun_overwrites_its_partitions(spark, lakehouse):
    for volts in (27.0, 26.0):
        rollup = silver.HOURLY_ROLLUP.build(
            lakehouse, telemetry(spark, [make_message(battery_v=volts)])
        )
    assert collect_sorted_rows(rollup.read(), "min_battery_v") == [(26.0,)]


def test_late_message_merges_episodes_across_days(spark, lakehouse):
    rows = [make_message(0), make_message(100)]
    assert (
        silver.STATE_EPISODES.build(lakehouse, telemetry(spark, rows)).read().count()
        == 2
    )
    episodes = silver.STATE_EPISODES.build(
        lakehouse, telemetry(spark, [*rows, make_message(50)])
    )
    assert collect_sorted_rows(episodes.read(), "messages") == [(3,)]
    with pytest.raises(ValueError, match="as a whole"):
        silver.STATE_EPISODES.refresh(lakehouse, days=["2026-04-01"])


def test_backfill_adds_only_missing_rows_without_rewriting_files(spark, lakehouse):
    bronze = lakehouse.create(BRONZE_TELEMETRY)
    bronze.append(telemetry(spark, [make_message(0)] * 2))
    files_before = list_data_files(bronze)
    messages = [
        make_message(0, battery_v=1.0),
        make_message(1, battery_v=3.0),
        make_message(1, battery_v=2.0),
    ]
    for _ in range(2):
        maintenance.backfill_missing(bronze, frames(spark, map(wire, messages)))
    assert collect_sorted_rows(bronze.read().select("power.battery_v")) == [
        (3.0,),
        (28.0,),
        (28.0,),
    ]
    assert (
        files_before < list_data_files(bronze)
        and len(list_data_files(bronze)) == len(files_before) + 1
    )


def test_quarantine_rerun_adds_only_new_frames(spark, lakehouse):
    quarantine = lakehouse.create(DEAD_LETTERS)
    maintenance.quarantine_frames(quarantine, frames(spark, [b"", wire()]))
    maintenance.quarantine_frames(quarantine, frames(spark, [b"", wire(), b"{}"]))
    assert collect_sorted_rows(quarantine.read(), "frame_offset") == [(0,), (2,)]


def test_merge_weather_is_idempotent(lakehouse, climate, readings):
    quarantine = lakehouse.create(maintenance.WEATHER_QUARANTINE)
    climate.append(
        readings(weather(0, 1.0), weather(0, 2.0), weather(SECONDS_PER_DAY, 3.0))
    )
    untouched_files = {
        file for file in list_data_files(climate) if "04-01" in get_day_partition(file)
    }
    batch_df = readings(
        weather(0, 4.0), weather(0, None), weather(1, 5.0), *[weather(None, 6.0)] * 2
    )
    changes_df = maintenance.merge_weather(climate, batch_df, quarantine)
    maintenance.merge_weather(climate, batch_df.repartition(3), quarantine)
    assert collect_sorted_rows(changes_df, "datetime", "origin") == [
        (at(0), "updated"),
        (at(1), "inserted"),
    ]
    assert collect_temperatures(climate.read()) == [3.0, 4.0, 5.0]
    assert collect_temperatures(quarantine.read()) == [6.0, 6.0]
    assert untouched_files < list_data_files(climate)


def test_rollup_refresh_recomputes_only_requested_days(spark, lakehouse):
    bronze = lakehouse.create(BRONZE_TELEMETRY)
    bronze.append(telemetry(spark, [make_message(0), make_message(SECONDS_PER_DAY)]))
    files_before = list_data_files(silver.HOURLY_ROLLUP.refresh(lakehouse))
    bronze.append(
        telemetry(
            spark, [make_message(0, battery_v=26.0), make_message(1, battery_v=27.0)]
        )
    )
    for _ in range(2):
        rollup = silver.HOURLY_ROLLUP.refresh(lakehouse, days=["2026-03-31"])
    assert collect_sorted_rows(rollup.read(), "messages", "mean_battery_v") == [
        (1, 28.0),
        (2, 26.5),
    ]
    assert [
        get_day_partition(file) for file in files_before & list_data_files(rollup)
    ] == ["event_date=2026-04-01"]


def test_staged_load_is_visible_only_after_commit_and_is_idempotent(spark, lakehouse):
    spec = TableSpec("bronze", "ticks", schemas.record(time=TimestampType()), "time")
    ticks = lakehouse.create(spec)
    rows = [(None, "a=1"), (-62_135_600_000, "a=1"), (253_402_400_000, "a=1"), (0, "b")]
    df = spark.createDataFrame(rows, "second long, load_id string")
    for _ in range(2):
        with ticks.drafts(df.withColumn("time", timestamp_seconds("second"))) as commit:
            commit("a=1")
            commit("without-rows")
            stored_seconds = [
                second
                for (second,) in ticks.read().select(unix_seconds("time")).collect()
            ]
        assert len(stored_seconds) == 3 and set(stored_seconds) == {
            second for second, _ in rows[:3]
        }
    assert ticks.has_load("a=1") and not ticks.has_load("b")
