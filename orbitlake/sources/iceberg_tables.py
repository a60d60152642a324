"""Day-partitioned Apache Iceberg tables. Each load is committed as a snapshot."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriterV2
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_date
from pyspark.sql.types import DataType, StructType

from orbitlake.functions.times import SECONDS_PER_DAY
from orbitlake.sources.scratch import cached
from orbitlake.sources.tables import (
    DEFAULT_FILE_BYTES,
    REPLACED_RETENTION_SECONDS,
    TIME_PROPERTY,
    Day,
    DayTable,
    sql_name,
    to_sql_literal,
    table_properties,
)

_LOAD_PROPERTY = "orbitlake-load-id"


class IcebergTable(DayTable):
    """A `DayTable` with hidden partitioning. Requires Iceberg as the session's default catalog."""

    def create(self, schema: StructType, *, if_missing: bool = False) -> None:
        self.spark.sql(
            f"CREATE TABLE {'IF NOT EXISTS ' if if_missing else ''}{self.name} "
            f"({self._column_ddl(schema)}) USING iceberg "
            f"PARTITIONED BY (days({self.time_column})) "
            f"TBLPROPERTIES ('{TIME_PROPERTY}' = {to_sql_literal(self.time_column)}, "
            "'write.format.default' = 'parquet', 'write.parquet.compression-codec' = 'zstd')"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def has_load(self, load_id: str) -> bool:
        recorded_load_id = table_properties(self.spark, self.name).get(
            _property_for(load_id)
        )
        return recorded_load_id == load_id or not self._snapshots_of(load_id).isEmpty()

    def days_of_load(self, load_id: str) -> list[Day]:
        snapshots_df = self._snapshots_of(load_id)
        entries_df = self._metadata("entries").join(
            snapshots_df, "snapshot_id", "left_semi"
        )
        days_df = entries_df.select(
            col(f"data_file.partition.{self.time_column}_day").cast("string")
        )
        return [day for (day,) in days_df.distinct().collect()]

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        # Micro-batches commit in a separate session, so this session's table cache may be stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_days(self, days: Sequence[Day]) -> DataFrame:
        return self.read().filter(self._on_days(days))

    def append(
        self, df: DataFrame, load_id: str | None = None, *, cluster: bool = True
    ) -> None:
        if load_id and self.has_load(load_id):
            return
        writer = self._writer(df, load_id)
        if not cluster:
            writer = writer.option("distribution-mode", "none").option(
                "fanout-enabled", "true"
            )
        writer.append()

    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[Day] = (),
        load_id: str | None = None,
        check: Callable[[], None] = lambda: None,
    ) -> None:
        if load_id and self.has_load(load_id):
            return
        writer = self._writer(df, load_id).option("isolation-level", "serializable")
        if main_ref := self._metadata("refs").filter("name = 'main'").first():
            writer = writer.option("validate-from-snapshot-id", main_ref.snapshot_id)
        check()
        with cached(df):
            writer.overwrite(self._on_days([*days, *self.days_of(df)]))
        if load_id:
            property_sql = (
                f"{to_sql_literal(_property_for(load_id))} = {to_sql_literal(load_id)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({property_sql})"
            )

    def files_per_day(self) -> DataFrame:
        files_df = self._metadata("data_files")
        return files_df.groupBy(
            col(f"partition.{self.time_column}_day").alias("day")
        ).agg(count("*").alias("files"), F.sum("file_size_in_bytes").alias("bytes"))

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        self.spark.sql(
            f"CALL system.rewrite_data_files(table => {to_sql_literal(self.name)}, options => "
            f"map('target-file-size-bytes', '{target_file_bytes:d}', 'min-input-files', '2'))"
        )

    def expire(self, older_than_s: float = REPLACED_RETENTION_SECONDS) -> list[str]:
        cutoff = datetime.now(UTC) - timedelta(seconds=older_than_s)
        self.spark.sql(
            f"CALL system.expire_snapshots(table => {to_sql_literal(self.name)}, "
            f"older_than => TIMESTAMP '{cutoff.isoformat()}')"
        )
        return []

    def _add_field(self, path: str, data_type: DataType) -> None:
        column = ".".join(map(sql_name, path.split(".")))
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMN {column} {data_type.simpleString()}"
        )

    def _metadata(self, metadata_table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.{metadata_table}")

    def _snapshots_of(self, load_id: str) -> DataFrame:
        return self._metadata("snapshots").filter(
            col("summary")[_LOAD_PROPERTY] == load_id
        )

    def _writer(self, df: DataFrame, load_id: str | None) -> DataFrameWriterV2:
        writer = self.typed(df).writeTo(self.name)
        return (
            writer.option(f"snapshot-property.{_LOAD_PROPERTY}", load_id)
            if load_id
            else writer
        )

    def _on_days(self, days: Sequence[Day]) -> Column:
        """Build a time range predicate for whole days, which Iceberg maps to its partitions."""
        return reduce(or_, map(self._on_day, dict.fromkeys(days)), lit(False))

    def _on_day(self, day: Day) -> Column:
        time_col = col(self.time_column)
        if day is None:
            return time_col.isNull()
        midnight = unix_date(lit(day).cast("date")).cast("long") * SECONDS_PER_DAY
        start = timestamp_seconds(midnight)
        end = timestamp_seconds(midnight + SECONDS_PER_DAY)
        return (time_col >= start) & (time_col < end)


def _property_for(load_id: str) -> str:
    """Return the table property key that tracks a writer's last overwrite past snapshot expiry."""
    return f"{_LOAD_PROPERTY}.{load_id.partition('.')[0]}"
