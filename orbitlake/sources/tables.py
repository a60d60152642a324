"""The common interface for lakehouse tables, independent of table format."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DataType, StructType

from orbitlake.functions.copies import join_skewed
from orbitlake.functions.times import SECONDS_PER_HOUR, timestamp_literal, utc_day
from orbitlake.schemas import with_field
from orbitlake.sources.scratch import cached

# A UTC date as `yyyy-MM-dd`; None is the partition for rows with a null timestamp.
Day = str | None

# The column holding a row's load ID, and a callback that commits a staged load by its ID.
LOAD_COLUMN = "load_id"
Commit = Callable[[str], None]

DEFAULT_FILE_BYTES = 512 * 1024 * 1024

# Retention period for replaced rows, so that running queries can finish reading them.
REPLACED_RETENTION_SECONDS = 6 * SECONDS_PER_HOUR

# The table property that names the timestamp column used for daily partitioning.
TIME_PROPERTY = "orbitlake.time-column"


class ConcurrentWriteError(RuntimeError):
    """A write to some day partitions was rejected because they were modified concurrently."""

    def __init__(self, table: str, days: Iterable[Day]):
        super().__init__(f"another job changed {table} on {sorted(map(str, days))}")


def sql_name(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str | None) -> str:
    """Format a string as a SQL literal for DDL, which does not support bound parameters."""
    if value is None:
        return "null"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


class DayTable(ABC):
    """A catalog table of zstd Parquet files, partitioned by the UTC day of `time_column`.

    Each write is an atomic *load*. Loads with a `load_id` are idempotent, so retries do not create
    duplicates. A writer that makes multiple loads uses IDs of the form `<writer>.<number>`, in
    ascending order, and may retry only its latest. Any number of jobs may append concurrently.
    If two concurrent writes overwrite the same day partition, the second is rejected.
    """

    def __init__(self, spark: SparkSession, name: str, time_column: str):
        self.spark = spark
        self.name = name
        self.time_column = time_column

    @abstractmethod
    def create(self, schema: StructType, *, if_missing: bool = False) -> None:
        """Create the table. Raise `AnalysisException` if it exists, unless `if_missing` is set."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table from the catalog."""

    @abstractmethod
    def has_load(self, load_id: str) -> bool:
        """Return whether the load was committed."""

    @abstractmethod
    def days_of_load(self, load_id: str) -> list[Day]:
        """Return the day partitions a load wrote to, until they are compacted or overwritten."""

    @abstractmethod
    def is_empty(self) -> bool:
        """Return whether the table has no rows."""

    @abstractmethod
    def append(
        self, df: DataFrame, load_id: str | None = None, *, cluster: bool = True
    ) -> None:
        """Append rows to the table.

        With `cluster`, rows are first shuffled to produce well-sized files for each day. Data that
        spans only a few days, such as a micro-batch, is better written without that shuffle.
        """

    @abstractmethod
    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[Day] = (),
        load_id: str | None = None,
        check: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite the day partitions in `df`, plus `days` even if `df` has no rows for them.

        `check` may validate the table and raise. It sees the same snapshot that is overwritten.
        """

    @abstractmethod
    def files_per_day(self) -> DataFrame:
        """Return the data file count (`files`) and total size (`bytes`) for each `day`."""

    @abstractmethod
    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact fragmented partitions into files of about the target size, keeping every row.

        Partitions modified concurrently by another job may be skipped.
        """

    @abstractmethod
    def expire(self, older_than_s: float = REPLACED_RETENTION_SECONDS) -> list[str]:
        """Expire replaced data from the catalog and return the directories it does not manage.

        These directories are no longer referenced, but their owner is responsible for deletion.
        """

    @abstractmethod
    def _add_field(self, path: str, data_type: DataType) -> None:
        """Add one missing field to the table schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows, resolving the table by name."""

    @abstractmethod
    def read_days(self, days: Sequence[Day]) -> DataFrame:
        """Read the given day partitions, pruning all others."""

    def read_range(
        self, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from `start` (inclusive) to `end` (exclusive), with partition pruning."""
        return self.read().filter(self._between(start, end))

    @contextmanager
    def drafts(self, df: DataFrame) -> Iterator[Commit]:
        """Stage multiple small loads and yield a callback that commits them individually.

        `LOAD_COLUMN` holds each row's load ID. A load is invisible to readers until it is
        committed. `df` may be scanned again for each load, so it should be cached.
        """

        def commit(load_id: str) -> None:
            self.append(df.filter(col(LOAD_COLUMN) == load_id), load_id, cluster=False)

        yield commit

    @cached_property
    def schema(self) -> StructType:
        """The table schema from the catalog."""
        return self.read().schema

    def add_fields(self, fields: Mapping[str, DataType]) -> None:
        """Add columns, or nested fields by paths such as `power.bus_a`, without rewriting data.

        New fields are null in existing rows. Fields that exist with the same type are skipped.
        """
        for path, data_type in fields.items():
            if with_field(self.schema, path, data_type) != self.schema:
                self._add_field(path, data_type)
                del self.schema

    def typed(
        self, rows: DataFrame | Iterable[tuple], *extra_columns: str
    ) -> DataFrame:
        """Conform rows to the table schema: a DataFrame by name, tuples by position.

        For a DataFrame, `extra_columns` are passed through unchanged after the table's columns.
        """
        if not isinstance(rows, DataFrame):
            return self.spark.createDataFrame(rows, self.schema)
        rows = rows.select(*self.schema.names, *extra_columns)
        schema = StructType(
            [*self.schema, *(rows.schema[name] for name in extra_columns)]
        )
        if rows.schema.simpleString() == schema.simpleString():
            return rows
        return rows.to(schema)

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the distinct day partitions in `df`."""
        days_df = df.select(utc_day(self.time_column).cast("string")).distinct()
        return [day for (day,) in days_df.collect()]

    def read_keys(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the rows whose key appears in `df`. Duplicate keys in `df` have no effect."""
        if self.is_empty():
            return self.read_days([])
        return self.read().join(df.select(*keys).distinct(), list(keys), "left_semi")

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], load_id: str | None = None
    ) -> None:
        """Append only rows with new keys. Keys must be unique and include the time column."""
        if self.is_empty():
            self.append(df, load_id)
            return
        with cached(df):
            existing_keys_df = self._read_around(df).select(*keys).distinct()
            # If `df` is small, Spark applies this join at the scan and avoids shuffling table data.
            matched_keys_df = existing_keys_df.join(df, list(keys), "left_semi")
            self.append(df.join(matched_keys_df, list(keys), "left_anti"), load_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load_id: str | None = None
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys. Only affected days are rewritten."""
        with cached(self.typed(df)) as updates_df:
            affected_df = updates_df
            if self.time_column not in keys and not self.is_empty():
                affected_df = self.read_keys(updates_df, keys).unionByName(updates_df)
            days = self.days_of(affected_df)
            unchanged_df = join_skewed(
                self.read_days(days), updates_df.select(*keys), keys, "left_anti"
            )
            self.replace_days(unchanged_df.unionByName(updates_df), days, load_id)

    def _read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows between the min and max timestamps of each day in `df`."""
        micros = unix_micros(self.time_column)
        day = utc_day(self.time_column).cast("string")
        bounds_df = (
            df.dropna(subset=self.time_column)
            .groupBy(day)
            .agg(F.min(micros), F.max(micros))
        )
        predicates = {
            day: f"{self.time_column} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
            for day, low, high in bounds_df.collect()
        }
        return self.read_days(list(predicates)).filter(
            " OR ".join(predicates.values()) or "false"
        )

    def _between(self, start: datetime | None, end: datetime | None) -> Column:
        time = col(self.time_column)
        start_filter = (
            time.isNotNull() if start is None else time >= timestamp_literal(start)
        )
        return (
            start_filter
            if end is None
            else start_filter & (time < timestamp_literal(end))
        )

    @staticmethod
    def _column_ddl(schema: StructType) -> str:
        return ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
