"""Namespace and table management for a lakehouse."""

import os
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orbitlake import schemas
from orbitlake.sources.iceberg_tables import IcebergTable
from orbitlake.sources.parquet_tables import ParquetTable
from orbitlake.sources.storage import StoragePath
from orbitlake.sources.tables import (
    TIME_PROPERTY,
    DayTable,
    to_sql_literal,
    table_properties,
)

NAMESPACES = ("climate", "bronze", "silver")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and the time column used to partition it by UTC day."""

    namespace: str
    name: str
    schema: StructType
    time_column: str

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"


BRONZE_TELEMETRY = TableSpec(
    "bronze", "satellite_telemetry", schemas.TELEMETRY, "timestamp_utc"
)
CLIMATE_WEATHER = TableSpec("climate", "weather", schemas.WEATHER, "datetime")
BASE_TABLES = (CLIMATE_WEATHER, BRONZE_TELEMETRY)


@dataclass(frozen=True)
class Lakehouse:
    """Creates and opens tables in the session's catalog.

    If `warehouse` is set, tables are plain Parquet under that directory. Otherwise they are Iceberg
    tables in catalog-managed locations. A namespace `suffix`, as in `bronze_staging`, lets several
    lakehouses share a catalog. `reopenable` persists Parquet table definitions to files so that
    later processes can register them; only this option requires a session with a local JVM.
    """

    spark: SparkSession
    warehouse: str | None = None
    suffix: str = ""
    reopenable: bool = False

    def name_of(self, spec: TableSpec) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{spec.namespace}{self.suffix}.{spec.name}"

    def folder_of(self, namespace: str) -> str:
        """Return a Parquet namespace's absolute location, as catalogs misresolve relative paths."""
        is_url = bool(urlparse(self.warehouse).scheme)
        root = self.warehouse if is_url else os.path.abspath(self.warehouse)
        return f"{root.rstrip('/')}/{namespace}{self.suffix}"

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        location = (
            f" LOCATION {to_sql_literal(self.folder_of(namespace))}"
            if self.warehouse
            else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace}{self.suffix}{location}"
        )

    def table(self, spec: TableSpec) -> DayTable:
        """Return a table handle without creating the table or checking that it exists."""
        return self._handle(spec.namespace, spec.name, spec.time_column)

    def create(self, spec: TableSpec, *, if_missing: bool = False) -> DayTable:
        """Create a table in its namespace. Raise if the table exists, unless `if_missing` is set."""
        self.create_namespace(spec.namespace)
        table = self.table(spec)
        table.create(spec.schema, if_missing=if_missing)
        return table

    def ensure(self, spec: TableSpec) -> DayTable:
        """Return a table, creating it if it does not exist."""
        return self.create(spec, if_missing=True)

    def define(self, object_type: str, name: str, definition: str) -> None:
        """Create a `TABLE` or `VIEW` from a SQL definition if it does not exist."""
        self.spark.sql(f"CREATE {object_type} IF NOT EXISTS {name} {definition}")

    def set_up(self) -> None:
        """Create any missing namespaces and base tables."""
        self.create_namespace("silver")
        for spec in BASE_TABLES:
            self.ensure(spec)

    def reopen(self) -> None:
        """Register the warehouse's Parquet tables that are not yet in the catalog."""
        for namespace in NAMESPACES if self.warehouse and self.reopenable else ():
            for filename in StoragePath(self.spark, self.folder_of(namespace)).names():
                if filename.endswith(".json"):
                    self.create_namespace(namespace)
                    self._handle(namespace, filename.removesuffix(".json"), "").reopen()

    def find(self, name: str) -> DayTable | None:
        """The day table with a name such as `climate.weather`, if there is one."""
        namespace, _, table_name = name.lower().partition(".")
        if not self.spark.catalog.tableExists(
            qualified_name := f"{namespace}{self.suffix}.{table_name}"
        ):
            return None
        # Iceberg base tables created by other tools may lack the time column property.
        defaults = (
            {}
            if self.warehouse
            else {str(spec): spec.time_column for spec in BASE_TABLES}
        )
        time_column = table_properties(self.spark, qualified_name).get(
            TIME_PROPERTY, defaults.get(name)
        )
        return time_column and self._handle(namespace, table_name, time_column)

    def open(self, name: str) -> DayTable:
        """Look up a `DayTable` by name. Raise `ValueError` if not found."""
        if table := self.find(name):
            return table
        raise ValueError(
            f"{name} is missing, or lacks the table property {TIME_PROPERTY}"
        )

    def _handle(self, namespace: str, table_name: str, time_column: str) -> DayTable:
        qualified_name = f"{namespace}{self.suffix}.{table_name}"
        if not self.warehouse:
            return IcebergTable(self.spark, qualified_name, time_column)
        definition_file = (
            f"{self.folder_of(namespace)}/{table_name}.json"
            if self.reopenable
            else None
        )
        return ParquetTable(self.spark, qualified_name, time_column, definition_file)
