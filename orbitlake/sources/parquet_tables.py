"""Day-partitioned session catalog tables, for clusters without a transactional table format.

Data is stored in a backing table, `<name>_days`, partitioned by day, generation and load ID. A load
becomes visible when its partitions are added to the catalog, by a single `INSERT` or, for staged
files, a single `ADD PARTITION`. Readers query the view `<name>`, which hides the three partition
columns and exposes only the active generation of each day.

A day is overwritten by inserting a complete new generation and redefining the view. Readers never
see a mix of old and new rows, and a query keeps reading the generations it was planned against
until they are expired.
"""

import json
import math
import threading
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType

from orbitlake.functions.rows import lookup
from orbitlake.functions.times import as_utc, utc_day
from orbitlake.sources.storage import StoragePath, TemporaryFolder
from orbitlake.sources.tables import (
    DEFAULT_FILE_BYTES,
    REPLACED_RETENTION_SECONDS,
    LOAD_COLUMN,
    TIME_PROPERTY,
    Commit,
    ConcurrentWriteError,
    Day,
    DayTable,
    sql_name,
    to_sql_literal,
    table_properties,
)

DAY_COLUMN = "event_date"

_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_DAY_STRING_SQL = f"coalesce(CAST({DAY_COLUMN} AS STRING), '{_NULL_DAY}')"
_FIRST_GENERATION = "0"
_VIEW_PROPERTY = "orbitlake.view"
_ALREADY_EXISTS_ERROR = "TABLE_OR_VIEW_ALREADY_EXISTS"
_PARTITION_BATCH_SIZE_SETTING = "spark.sql.addPartitionInBatch.size"

_commit_locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)

# Process-local version counter per view. A cached definition is only reloaded when this changes.
_definitions: Counter[str] = Counter()


class Partition(NamedTuple):
    """A backing table partition, identified by day, generation and load ID."""

    day: Day
    generation: str
    load_id: str

    @classmethod
    def at(cls, path: str) -> "Partition":
        """Parse a partition path relative to the table directory."""
        day, *rest = map(_parse_partition_value, path.split("/"))
        return cls(None if day == _NULL_DAY else day, *rest)

    def spec(self) -> str:
        """Return the `PARTITION (...)` clause for use in DDL."""
        pairs = zip((DAY_COLUMN, "generation", LOAD_COLUMN), self)
        return f"PARTITION ({', '.join(f'{name} = {to_sql_literal(value)}' for name, value in pairs)})"


@dataclass(frozen=True)
class _ViewDefinition:
    """The schema and active generations exposed by a table's view.

    `columns` is the original schema. Spark cannot add fields to a stored struct, so each `added`
    field is stored as a top-level column. `rewritten` maps each writer to its latest load that was
    rewritten into a later generation, since only that load can still be retried.
    """

    columns: dict
    time_column: str
    added: dict[str, str] = field(default_factory=dict)
    generations: dict[str, str] = field(default_factory=dict)
    rewritten: dict[str, str] = field(default_factory=dict)

    def generation_of(self, day: Day) -> str:
        return self.generations.get(day or _NULL_DAY, _FIRST_GENERATION)

    def generation_sql(self) -> str:
        pairs = ", ".join(
            to_sql_literal(item) for pair in self.generations.items() for item in pair
        )
        default = to_sql_literal(_FIRST_GENERATION)
        return (
            f"coalesce(try_element_at(map({pairs}), {_DAY_STRING_SQL}), {default})"
            if pairs
            else default
        )

    def stored_columns(self) -> list[Column]:
        """Return the projection from the view schema to the backing table's data columns."""
        columns = {
            name: col(sql_name(name))
            for name in StructType.fromJson(self.columns).names
        }
        for root, _, nested_path in (path.partition(".") for path in self.added):
            if nested_path:
                columns[root] = columns[root].dropFields(nested_path).alias(root)
        return [
            *columns.values(),
            *(col(path).alias(_flatten_field_path(path)) for path in self.added),
        ]

    def shown_columns(self) -> list[str]:
        """Return the view's SQL select expressions, nesting added fields back into their structs."""

        def build_field_exprs(schema: StructType, *parents: str) -> dict[str, str]:
            exprs = {}
            for struct_field in schema:
                path = (*parents, struct_field.name)
                exprs[struct_field.name] = field_sql = ".".join(map(sql_name, path))
                if any(
                    added_path.startswith(".".join(path) + ".")
                    for added_path in self.added
                ):
                    nested_sql = ", ".join(
                        alias_exprs(build_field_exprs(struct_field.dataType, *path))
                    )
                    exprs[struct_field.name] = (
                        f"if({field_sql} IS NULL, null, struct({nested_sql}))"
                    )
            added_children = (
                path for path in self.added if tuple(path.split(".")[:-1]) == parents
            )
            return exprs | {
                path.split(".")[-1]: sql_name(_flatten_field_path(path))
                for path in added_children
            }

        def alias_exprs(exprs: dict[str, str]) -> list[str]:
            return [f"{expr} AS {sql_name(name)}" for name, expr in exprs.items()]

        return alias_exprs(build_field_exprs(StructType.fromJson(self.columns)))


class ParquetTable(DayTable):
    """A `DayTable` backed by plain Parquet files.

    Spark's default catalog is in-memory. If `definition_file` is set, the view definition is also
    persisted there so that a later process can register the table in its own catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        time_column: str,
        definition_file: str | None = None,
    ):
        super().__init__(spark, name, time_column)
        self.stored_name = f"{name}_days"
        self._definition = definition_file and StoragePath(spark, definition_file)

    def create(self, schema: StructType, *, if_missing: bool = False) -> None:
        self.reopen()
        if not self.spark.catalog.tableExists(self.name):
            view = _ViewDefinition(schema.jsonValue(), self.time_column)
            self._create_stored_table(view)
            self._define(view, "CREATE")
        elif not if_missing:
            error_params = {"relationName": self.name}
            message = f"[{_ALREADY_EXISTS_ERROR}] The table {self.name} exists already."
            raise AnalysisException(
                message,
                errorClass=_ALREADY_EXISTS_ERROR,
                messageParameters=error_params,
            )

    def reopen(self) -> None:
        """Register the table from its persisted definition, if any, as an external table."""
        if self._definition and self._definition.exists():
            if not self.spark.catalog.tableExists(self.name):
                view = _ViewDefinition(**json.loads(self._definition.read_text()))
                table_dir = self._definition.absolute.removesuffix(".json") + "_days"
                self._create_stored_table(view, f"LOCATION {to_sql_literal(table_dir)}")
                self.spark.sql(f"ALTER TABLE {self.stored_name} RECOVER PARTITIONS")
                self.spark.sql(self._view_ddl(view, "CREATE"))

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.stored_name}")

    def has_load(self, load_id: str) -> bool:
        return load_id in self._view().rewritten.values() or bool(
            self.partitions(load_id)
        )

    def days_of_load(self, load_id: str) -> list[Day]:
        return [partition.day for partition in self.partitions(load_id)]

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_days(self, days: Sequence[Day]) -> DataFrame:
        view = self._view()
        return (
            self._stored(view).filter(_on_days(days)).selectExpr(*view.shown_columns())
        )

    def read_range(
        self, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        view, partition_filter = self._view(), lit(True)
        if start is not None:
            partition_filter &= col(DAY_COLUMN) >= as_utc(start).date()
        if end is not None:
            partition_filter &= (
                col(DAY_COLUMN) <= (as_utc(end) - timedelta(microseconds=1)).date()
            )
        filtered_df = self._stored(view).filter(
            partition_filter & self._between(start, end)
        )
        return filtered_df.selectExpr(*view.shown_columns())

    def append(
        self, df: DataFrame, load_id: str | None = None, *, cluster: bool = True
    ) -> None:
        with _commit_locks[self.name]:
            view = self._view()
            if load_id in view.rewritten.values():
                return
            dated_df = self._dated(df, view, cluster)
            # A process killed mid-commit may have committed only some days; skip those on retry.
            if load_id and (committed_days := self.days_of_load(load_id)):
                dated_df = dated_df.filter(~_on_days(committed_days).eqNullSafe(True))
            load_id = load_id or _generate_load_id()
            self._insert(dated_df, F.expr(view.generation_sql()), load_id)
            self._check_shown(load_id, view)

    @contextmanager
    def drafts(self, df: DataFrame) -> Iterator[Commit]:
        """Stage all loads in a hidden directory in one job, so commits read and write no rows."""
        table_dir = StoragePath(self.spark, self._described()["location"])
        view, view_version = self._view(), None
        dated_df = self._dated(df, view, False, LOAD_COLUMN)
        with TemporaryFolder(table_dir, "_drafts") as staging_dir, super().drafts(
            df
        ) as fallback_commit:
            dated_df.write.parquet(
                str(staging_dir), "append", [LOAD_COLUMN, DAY_COLUMN], "zstd"
            )
            load_dirs = {
                _parse_partition_value(name): name for name in staging_dir.names()
            }

            def commit(load_id: str) -> None:
                nonlocal view, view_version
                with _commit_locks[self.name]:
                    if view_version != _definitions[self.name]:
                        view_version, view = _definitions[self.name], self._view()
                    if load_id not in load_dirs or load_id in view.rewritten.values():
                        return
                    if not self._adopt(
                        staging_dir, load_dirs[load_id], table_dir, view
                    ):
                        fallback_commit(load_id)
                    view = self._check_shown(load_id, view)

            yield commit

    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[Day] = (),
        load_id: str | None = None,
        check: Callable[[], None] = lambda: None,
    ) -> None:
        if load_id and self.has_load(load_id):
            return
        view = self._view()
        base_partitions = self.partitions()
        load_id = load_id or _generate_load_id()
        check()
        generation, written_days = self._new_generation(
            self._dated(df, view, True), view, load_id
        )
        with _commit_locks[self.name]:
            if conflicting_days := self._changed_since(base_partitions) & {
                *days,
                *written_days,
            }:
                raise ConcurrentWriteError(self.name, conflicting_days)
            self._show({*days, *written_days}, generation, base_partitions, load_id)

    def files_per_day(self) -> DataFrame:
        stored_df = self._stored(self._view())
        files_df = stored_df.select(
            DAY_COLUMN, "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        return files_df.groupBy(col(DAY_COLUMN).alias("day")).agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        if target_file_bytes <= 0:
            raise ValueError("the target file size must be positive")
        with _commit_locks[self.name]:
            view = self._view()
            base_partitions = self.partitions()
        file_stats = (
            self.files_per_day().withColumn("day", col("day").cast("string")).collect()
        )
        file_counts = {
            day: (math.ceil(size / target_file_bytes), count)
            for day, count, size in file_stats
        }
        target_counts = {
            day: target
            for day, (target, current) in file_counts.items()
            if target < current
        }
        if not target_counts:
            return
        compacted_df = (
            self._stored(view)
            .filter(_on_days(target_counts))
            .repartitionById(
                sum(target_counts.values()), _assign_file_number(target_counts)
            )
            .sortWithinPartitions(DAY_COLUMN, self.time_column)
            .drop("generation", LOAD_COLUMN)
        )
        load_id = _generate_load_id()
        generation, written_days = self._new_generation(compacted_df, view, load_id)
        with _commit_locks[self.name]:
            self._show(
                written_days - self._changed_since(base_partitions),
                generation,
                base_partitions,
                load_id,
            )

    def expire(self, older_than_s: float = REPLACED_RETENTION_SECONDS) -> list[str]:
        view = self._view()
        cutoff = _generation_at(time.time() - older_than_s + 0.001)
        expired = [
            p
            for p in self._listed()
            if p.generation < view.generation_of(p.day) < cutoff
        ]
        if not expired:
            return []
        specs = ", ".join(partition.spec() for partition in expired)
        self.spark.sql(f"ALTER TABLE {self.stored_name} DROP IF EXISTS {specs}")
        metadata = self._described()
        expired_dirs = {
            f"{DAY_COLUMN}={p.day or _NULL_DAY}/generation={p.generation}"
            for p in expired
        }
        orphan_paths = sorted(
            f"{metadata['location']}/{directory}" for directory in expired_dirs
        )
        return [] if metadata["type"] == "MANAGED" else orphan_paths

    def partitions(self, load_id: str | None = None) -> list[Partition]:
        """Return the partitions visible to readers, optionally filtered by load ID."""
        partitions = self._listed(LOAD_COLUMN, load_id) if load_id else self._listed()
        view = partitions and self._view()
        return [
            part
            for part in partitions
            if part.generation == view.generation_of(part.day)
        ]

    def _add_field(self, path: str, data_type: DataType) -> None:
        view = self._view()
        if any(path.startswith(f"{added_path}.") for added_path in view.added):
            raise ValueError(f"{path} lies inside a field that was itself added")
        if _flatten_field_path(path) not in self.spark.table(self.stored_name).columns:
            column_ddl = (
                f"{sql_name(_flatten_field_path(path))} {data_type.simpleString()}"
            )
            self.spark.sql(f"ALTER TABLE {self.stored_name} ADD COLUMN {column_ddl}")
        self._define(replace(view, added=view.added | {path: data_type.simpleString()}))

    def _create_stored_table(
        self, view: _ViewDefinition, location_clause: str = ""
    ) -> None:
        added_ddl = "".join(
            f"{sql_name(_flatten_field_path(path))} {data_type}, "
            for path, data_type in view.added.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.stored_name} "
            f"({self._column_ddl(StructType.fromJson(view.columns))}, {added_ddl}"
            f"{DAY_COLUMN} DATE, generation STRING, {LOAD_COLUMN} STRING) "
            "USING parquet OPTIONS (compression 'zstd', partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({DAY_COLUMN}, generation, {LOAD_COLUMN}) {location_clause}"
        )

    def _described(self) -> dict:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.stored_name} AS JSON"
        ).first()
        return json.loads(metadata_json)

    def _view(self) -> _ViewDefinition:
        return _ViewDefinition(
            **json.loads(table_properties(self.spark, self.name)[_VIEW_PROPERTY])
        )

    def _view_ddl(self, view: _ViewDefinition, create_clause: str) -> str:
        return (
            f"{create_clause} VIEW {self.name} "
            f"TBLPROPERTIES ('{TIME_PROPERTY}' = {to_sql_literal(view.time_column)}, "
            f"'{_VIEW_PROPERTY}' = {to_sql_literal(json.dumps(asdict(view)))}) "
            f"AS SELECT {', '.join(view.shown_columns())} FROM {self.stored_name} "
            f"WHERE generation = {view.generation_sql()}"
        )

    def _define(
        self, view: _ViewDefinition, create_clause: str = "CREATE OR REPLACE"
    ) -> None:
        self.spark.sql(self._view_ddl(view, create_clause))
        _definitions[self.name] += 1
        if self._definition:
            self._definition.replace_text(json.dumps(asdict(view)))

    def _stored(self, view: _ViewDefinition) -> DataFrame:
        return self.spark.table(self.stored_name).filter(
            f"generation = {view.generation_sql()}"
        )

    def _dated(
        self, df: DataFrame, view: _ViewDefinition, cluster: bool, *extra_columns: str
    ) -> DataFrame:
        day = utc_day(self.time_column).alias(DAY_COLUMN)
        dated_df = self.typed(df, *extra_columns).select(
            *view.stored_columns(), day, *extra_columns
        )
        # Unlike a repartition, a rebalance splits a skewed day across multiple tasks.
        return dated_df.hint("rebalance", DAY_COLUMN) if cluster else dated_df

    def _insert(self, dated_df: DataFrame, generation: Column, load_id: str) -> None:
        """Insert a load. Dynamic partition overwrite only replaces output from its failed attempts."""
        _configure_atomic_partition_add(dated_df.sparkSession)
        output_df = dated_df.withColumns(
            {"generation": generation, LOAD_COLUMN: lit(load_id)}
        )
        output_df.write.insertInto(self.stored_name, overwrite=True)

    def _adopt(
        self,
        staging_dir: StoragePath,
        name: str,
        table_dir: StoragePath,
        view: _ViewDefinition,
    ) -> bool:
        """Move and commit a staged load. Return False if a prior attempt left a target directory."""
        load_dir, specs = staging_dir / name, []
        for day_dir in load_dir.names():
            generation_dir = f"{day_dir}/generation={view.generation_of(_parse_partition_value(day_dir))}"
            if (target := table_dir / f"{generation_dir}/{name}").exists():
                return False
            (table_dir / generation_dir).make_folder()
            (load_dir / day_dir).move_to(target)
            specs.append(Partition.at(f"{generation_dir}/{name}").spec())
        _configure_atomic_partition_add(self.spark)
        self.spark.sql(
            f"ALTER TABLE {self.stored_name} ADD IF NOT EXISTS {' '.join(specs)}"
        )
        return True

    def _check_shown(self, load_id: str, view: _ViewDefinition) -> _ViewDefinition:
        """Return the latest view. Raise if an overwrite since `view` dropped this load's rows."""
        if (
            latest_view := self._view()
        ) != view and load_id not in latest_view.rewritten.values():
            written_days = {
                partition.day for partition in self._listed(LOAD_COLUMN, load_id)
            }
            if conflicting_days := written_days.difference(self.days_of_load(load_id)):
                raise ConcurrentWriteError(self.name, conflicting_days)
        return latest_view

    def _new_generation(
        self, dated_df: DataFrame, view: _ViewDefinition, load_id: str
    ) -> tuple[str, set[Day]]:
        """Write a new generation, not yet visible to readers, and return its ID and days."""
        latest_time = max(
            map(_parse_generation_time, view.generations.values()), default=0
        )
        generation = f"{_generation_at(max(time.time(), latest_time + 0.002))}-{uuid.uuid4().hex[:8]}"
        self._insert(dated_df, lit(generation), load_id)
        return generation, {
            partition.day for partition in self._listed("generation", generation)
        }

    def _changed_since(self, base_partitions: Sequence[Partition]) -> set[Day]:
        return {
            partition.day for partition in {*base_partitions} ^ {*self.partitions()}
        }

    def _show(
        self,
        days: set[Day],
        generation: str,
        base_partitions: list[Partition],
        load_id: str,
    ) -> None:
        view = self._view()
        load_ids = {
            load_id,
            *view.rewritten.values(),
            *(p.load_id for p in base_partitions if p.day in days),
        }
        generations = view.generations | {day or _NULL_DAY: generation for day in days}
        rewritten = {load.partition(".")[0]: load for load in sorted(load_ids)}
        self._define(replace(view, generations=generations, rewritten=rewritten))

    def _listed(
        self, column: str | None = None, value: str | None = None
    ) -> list[Partition]:
        partition_clause = (
            f" PARTITION ({column} = {to_sql_literal(value)})" if column else ""
        )
        paths = self.spark.sql(
            f"SHOW PARTITIONS {self.stored_name}{partition_clause}"
        ).collect()
        return [Partition.at(path) for (path,) in paths]


def _configure_atomic_partition_add(spark: SparkSession) -> None:
    """Disable batching of partition adds, since each batch would become visible separately."""
    spark.conf.set(_PARTITION_BATCH_SIZE_SETTING, 2**31 - 1)


def _parse_partition_value(dir_name: str) -> str:
    """Extract the value from a `column=value` partition directory name."""
    return unquote(dir_name.partition("=")[2])


def _flatten_field_path(path: str) -> str:
    return path.replace(".", "__")


def _generate_load_id() -> str:
    return f"unnamed.{uuid.uuid4().hex}"


def _generation_at(epoch_seconds: float) -> str:
    """Format the timestamp prefix that makes generation IDs sort chronologically."""
    return f"{int(epoch_seconds * 1000):014d}"


def _parse_generation_time(generation: str) -> float:
    return int(generation.partition("-")[0]) / 1000


def _on_days(days: Iterable[Day]) -> Column:
    days = set(days)
    date_literals = ", ".join(
        f"DATE {to_sql_literal(day)}" for day in sorted(days - {None})
    )
    predicate = (
        F.expr(f"{DAY_COLUMN} IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | isnull(DAY_COLUMN) if None in days else predicate


def _assign_file_number(file_counts: dict[Day, int]) -> Column:
    """Hash-partition each day's rows evenly across its files. Deterministic across task retries."""
    counts = {day or _NULL_DAY: count for day, count in file_counts.items()}
    start_indices = dict(zip(counts, accumulate(counts.values(), initial=0)))
    day = F.expr(_DAY_STRING_SQL)
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    return (lookup(day, start_indices) + pmod(row_hash, lookup(day, counts))).cast(
        "int"
    )
