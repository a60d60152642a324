"""Run user SQL scripts consistently across table formats.

Iceberg derives day partitions on insert and prunes them by time range. Plain Parquet tables cannot,
so both are handled here. Spark still parses every statement; only table names are rewritten.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from orbitlake.sources.lakehouse import NAMESPACES, Lakehouse
from orbitlake.sources.parquet_tables import ParquetTable

# Also match string literals and comments so that table names inside them are skipped.
_TABLE_NAME_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
    r"|\b(?:(?P<insert>INSERT\s+INTO\s+(?:TABLE\s+)?)|(?P<read>(?:FROM|JOIN)\s+))"
    r"(?P<name>\w+(?:\.\w+)*)",
    re.IGNORECASE | re.DOTALL,
)


def run_script(
    lakehouse: Lakehouse,
    statements: Sequence[str],
    parameters: Mapping[str, Any] | None = None,
    time_range: tuple[datetime | None, datetime | None] | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL statements in order and return the last result.

    `parameters` are bound to `:name` markers, never interpolated. `INSERT INTO` a `DayTable` takes
    only its data columns; day partitions are derived. `time_range` filters each `DayTable` after
    `FROM` or `JOIN` and prunes other partitions. `inputs` maps extra table names to DataFrames.
    """
    if isinstance(statements, str) or not statements:
        raise ValueError("a script is a list of one or more statements")
    for statement in statements:
        result_df = _run_statement(
            lakehouse, statement, dict(parameters or {}), time_range, inputs or {}
        )
    return result_df


def _run_statement(
    lakehouse: Lakehouse,
    statement: str,
    parameters: dict[str, Any],
    time_range: tuple[datetime | None, datetime | None] | None,
    inputs: Mapping[str, DataFrame],
) -> DataFrame:
    spark, staged_inserts = lakehouse.spark, {}

    def rewrite_table_reference(match: re.Match) -> str:
        name = (match["name"] or "").lower()
        temp_name = f"script_{uuid.uuid4().hex}"
        table = lakehouse.find(name) if name.rpartition(".")[0] in NAMESPACES else None
        if match["insert"] and isinstance(table, ParquetTable):
            staging_table = f"{table.name}_{temp_name}"
            spark.catalog.createTable(
                staging_table, source="parquet", schema=table.schema
            )
            cleanup.callback(spark.sql, f"DROP TABLE {staging_table}")
            staged_inserts[staging_table] = table
            return match["insert"] + staging_table
        source_df = (
            table.read_range(*time_range) if table and time_range else inputs.get(name)
        )
        if not match["read"] or source_df is None:
            return match[0]
        source_df.createTempView(temp_name)
        cleanup.callback(spark.catalog.dropTempView, temp_name)
        return match["read"] + temp_name

    with ExitStack() as cleanup:
        result_df = spark.sql(
            _TABLE_NAME_PATTERN.sub(rewrite_table_reference, statement), args=parameters
        )
        for staging_table, table in staged_inserts.items():
            table.append(spark.table(staging_table))
        return result_df
