"""Merge-on-read summary tables, updated incrementally by each micro-batch.

Each batch appends partial aggregates (counts, min/max values or intervals) to the table
`<name>_parts`, and the view `<name>` merges them. The merge is order-independent, so late frames
need no watermark and are never dropped. The partial aggregates are compacted periodically, but only
if that at least halves the row count. This limits write amplification to 2x.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from orbitlake.schemas import get_field_types, record
from orbitlake.sources.lakehouse import Lakehouse, TableSpec
from orbitlake.sources.tables import DayTable
from orbitlake.streaming.batches import MicroBatch

FOLD_EVERY_BATCHES = 16


@dataclass(frozen=True)
class SummarySpec(TableSpec):
    """Specification of a merge-on-read summary table.

    `merge` is a SQL query that aggregates `{parts}` into rows with the same columns. If `by_day` is
    set, rows that merge together are in the same or adjacent day partitions; otherwise they can be
    in any partition. `shown` is a SQL predicate that selects the merged rows visible to readers.
    """

    merge: str
    by_day: bool = True
    shown: str = "true"

    @property
    def parts(self) -> TableSpec:
        """Spec of the partial aggregates table. Rows record their source batch until compacted."""
        parts_schema = record(**get_field_types(self.schema), batch=StringType())
        return TableSpec(
            self.namespace, f"{self.name}_parts", parts_schema, self.time_column
        )


def build_max_per_key_sql(
    keys: Sequence[str], sort_columns: Sequence[str], totals: str = ""
) -> str:
    """Build a `merge` query for the maximum row per key by `sort_columns`, plus any `totals`."""
    keys_sql = ", ".join(keys)
    max_expr = f"max(struct({', '.join(sort_columns)})) AS greatest"
    grouped_sql = f"SELECT {keys_sql}, {max_expr}{totals and ', '}{totals} FROM {{parts}} GROUP BY {keys_sql}"
    return f"SELECT *, greatest.* FROM ({grouped_sql})"


class Summary:
    """A summary view and its partial aggregates table, created if missing. Single writer only."""

    def __init__(self, lakehouse: Lakehouse, spec: SummarySpec):
        self.name = lakehouse.name_of(spec)
        self.parts = lakehouse.ensure(spec.parts)
        self._spec = spec
        self._merge = f"SELECT {', '.join(spec.schema.names)} FROM ({spec.merge})"
        merge_sql = self._merge.format(parts=self.parts.name)
        lakehouse.define("VIEW", self.name, f"AS {merge_sql} WHERE {spec.shown}")

    def read(self) -> DataFrame:
        """Read the merged rows, resolving the view by name."""
        return self.parts.spark.table(self.name)

    def before(self, batch: MicroBatch, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged state before `batch`, even on retry, optionally filtered to `keys`."""
        parts = self.parts.read().filter(~col("batch").eqNullSafe(batch.load_id))
        if keys is not None:
            parts = parts.join(keys.distinct(), keys.columns, "left_semi")
        return self._merged(parts).filter(self._spec.shown)

    def add(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Idempotently merge a batch's rows into the summary."""
        if batch.number and batch.number % FOLD_EVERY_BATCHES == 0:
            if not self.parts.has_load(batch.load_id):
                self._fold(rows if self._spec.by_day else self.parts.read())
        aggregated_df = self._merged(rows).withColumn("batch", lit(batch.load_id))
        self.parts.append(aggregated_df, batch.load_id)

    def _merged(self, parts: DataFrame) -> DataFrame:
        projected_df = parts.select(*self._spec.schema.names).withColumn(
            "batch", lit(None)
        )
        return parts.sparkSession.sql(self._merge, parts=projected_df)

    def _fold(self, affected_df: DataFrame) -> None:
        days = self.parts.days_of(affected_df)
        parts = self.parts.read_days(days)
        compacted_df = self._merged(parts).withColumn("batch", lit(None).cast("string"))
        if days and 2 * compacted_df.count() <= parts.count():
            self.parts.replace_days(compacted_df, days)
            self.parts.expire()


def open_target(lakehouse: Lakehouse, spec: TableSpec) -> DayTable | Summary:
    """Return a job's target table or summary, creating it if it does not exist."""
    return (
        Summary(lakehouse, spec)
        if isinstance(spec, SummarySpec)
        else lakehouse.ensure(spec)
    )
