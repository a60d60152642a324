"""Collapse consecutive rows into runs, also known as gaps and islands."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from orbitlake.functions.numbers import is_true
from orbitlake.functions.rows import alias_columns
from orbitlake.functions.times import seconds_between
from orbitlake.series.slices import SLICE, Series

# A subset of one row's columns, keyed by name.
Point = Mapping[str, Column]

# A run's first and last rows, and the adjacent rows outside it.
_BOUNDARIES = ("before", "first", "last", "after")


@dataclass(frozen=True)
class Measure:
    """A two-phase run aggregate: `partial` is computed per slice and combined with `merge`."""

    partial: Column
    merge: Callable[[Column], Column]

    @classmethod
    def count(cls, condition: Column | None = None) -> "Measure":
        """Count all rows, or only those matching `condition`."""
        return cls(F.count("*") if condition is None else count_if(condition), F.sum)

    @classmethod
    def total(cls, value: Column | str) -> "Measure":
        """Sum the non-null values."""
        return cls(F.sum(value), F.sum)

    @classmethod
    def least(cls, value: Column | str) -> "Measure":
        """Take the minimum non-null value."""
        return cls(F.min(value), F.min)

    @classmethod
    def greatest(cls, value: Column | str) -> "Measure":
        """Take the maximum non-null value."""
        return cls(F.max(value), F.max)


def runs(
    df: DataFrame,
    series: Series,
    *,
    max_gap_s: int | None = None,
    same: Sequence[str] = (),
    watch: Sequence[str] = (),
    breaks: Callable[[Point, Point], Column] | None = None,
    measures: Mapping[str, Measure] | None = None,
    keep: Column | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in a series.

    A run ends between two rows that are more than `max_gap_s` apart, differ in a `same` column, or
    satisfy `breaks(previous, current)`, which receives the time and the `watch` columns.
    `keep` filters runs by their `same` columns and measures, and `min_rows` by their row count.

    The result has the keys, the `same` columns, the measures, and:

    - `start_time` and `end_time`;
    - `first` and `last`: structs of the time and `watch` columns of the run's first and last rows;
    - `before` and `after`: the same structs for the adjacent rows, regardless of the gap, with
      null fields at the start and end of the series;
    - `complete`: whether both adjacent rows exist and lie within `max_gap_s`.

    Runs are first detected within each slice. Only segments that touch a slice boundary, at most
    two per slice, are then grouped by key and merged.
    """
    measures = measures or {}
    rule = _RunBoundaryRule(series.time, max_gap_s, tuple(same), tuple(watch), breaks)
    all_measures = {**measures, "_rows": Measure.count()}
    run_filter = lit(True) if keep is None else keep
    if min_rows > 1:
        run_filter &= col("_rows") >= min_rows

    # Within a slice, each row starts as a single-row segment.
    slice_key = (*series.keys, SLICE)
    row_segments_df = rule.as_pieces(series.spread(series.with_slice(df)))
    row_segments_df = rule.number_runs(
        row_segments_df, slice_key, (series.time, *series.ties), rule.starts
    )
    if min_rows > 1:
        row_segments_df = row_segments_df.filter(
            ~(rule.inner & F.expr("_starts AND _ends"))
        )
    elif not measures:
        row_segments_df = row_segments_df.filter("_starts OR _ends")
    partial_aggs = {name: measure.partial for name, measure in all_measures.items()}
    segments_df = rule.collapse(
        row_segments_df, slice_key, partial_aggs
    ).withColumnRenamed("_run", "_piece")

    # Interior segments are already whole runs and stay partitioned by slice. A key's boundary
    # segments share a null `_lane`, where only a slice's first segment can extend the previous run.
    merge_key = (*series.keys, "_lane")
    segments_df = segments_df.filter(~rule.inner | run_filter)
    segments_df = segments_df.withColumn("_lane", when(rule.inner, col(SLICE)))
    is_run_start = F.expr("_piece > 1") | rule.starts
    segments_df = rule.number_runs(
        segments_df, merge_key, (SLICE, "_piece"), is_run_start
    )
    merge_aggs = {
        name: measure.merge(col(name)) for name, measure in all_measures.items()
    }
    runs_df = rule.collapse(segments_df, (*merge_key, "start_time"), merge_aggs).filter(
        run_filter
    )
    return runs_df.select(
        *series.keys, *same, *measures, "start_time", *rule.describe_ends()
    )


@dataclass(frozen=True)
class _RunBoundaryRule:
    """Run boundary detection over *segments* (pieces): consecutive rows within a single run.

    A segment has a `_<boundary>_<column>` column for each of the four boundaries and each watched
    column. These stay flat until the final projection, so Catalyst can prune the unused ones and
    use hash aggregation.
    """

    time: str
    max_gap_s: int | None
    same: tuple[str, ...]
    watch: tuple[str, ...]
    breaks: Callable[[Point, Point], Column] | None

    @property
    def fields(self) -> tuple[str, ...]:
        """The columns tracked at each boundary."""
        return (self.time, *self.watch)

    @cached_property
    def inner(self) -> Column:
        """Whether a segment has an adjacent row on both sides."""
        return F.expr(
            f"_before_{self.time} IS NOT NULL AND _after_{self.time} IS NOT NULL"
        )

    @cached_property
    def starts(self) -> Column:
        """Whether a segment starts a new run."""
        is_run_start = ~self._in_contact("before", "first")
        for name in self.same:
            is_run_start |= F.expr(f"_before_{name} IS DISTINCT FROM {name}")
        if self.breaks is not None:
            is_run_start |= is_true(
                self.breaks(self._point("before"), self._point("first"))
            )
        return is_run_start

    def as_pieces(self, df: DataFrame) -> DataFrame:
        """Convert each row to a single-row segment."""
        boundary_exprs = (
            f"{name} AS _{boundary}_{name}"
            for boundary in ("first", "last")
            for name in self.fields
        )
        return df.selectExpr("*", *boundary_exprs)

    def number_runs(
        self,
        segments_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        is_run_start: Column,
    ) -> DataFrame:
        """Fill in each segment's missing neighbours, and add its run number and run start time."""
        window = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
        )
        neighbour_exprs = {
            f"_before_{name}": f"lag({name}) OVER ({window})" for name in self.same
        }
        for side, window_func, boundary in (
            ("before", "lag", "last"),
            ("after", "lead", "first"),
        ):
            neighbour_time = f"_{side}_{self.time}"
            for name in self.fields:
                expr = f"{window_func}(_{boundary}_{name}) OVER ({window})"
                if neighbour_time in segments_df.columns:
                    expr = f"if({neighbour_time} IS NULL, {expr}, _{side}_{name})"
                neighbour_exprs[f"_{side}_{name}"] = expr
        cumulative_window = f"{window} ROWS UNBOUNDED PRECEDING"
        return (
            segments_df.withColumns(
                {name: F.expr(expr) for name, expr in neighbour_exprs.items()}
            )
            .withColumn("_starts", is_run_start)
            .selectExpr(
                "*",
                f"lead(_starts, 1, true) OVER ({window}) AS _ends",
                f"sum(int(_starts)) OVER ({cumulative_window}) AS _run",
                f"max(if(_starts, _first_{self.time}, NULL)) OVER ({cumulative_window}) AS start_time",
            )
        )

    def collapse(
        self,
        segments_df: DataFrame,
        partition_by: Sequence[str],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Merge each run's segments, taking its boundaries from the first and last segment."""
        boundary_flags = dict(
            zip(_BOUNDARIES, ("_starts", "_starts", "_ends", "_ends"))
        )
        boundary_aggs = [
            F.expr(f"max(if({flag}, _{boundary}_{name}, NULL)) AS _{boundary}_{name}")
            for boundary, flag in boundary_flags.items()
            for name in self.fields
        ]
        return segments_df.groupBy(*partition_by, "_run", *self.same).agg(
            *boundary_aggs, *alias_columns(aggregates)
        )

    def describe_ends(self) -> list[Column]:
        """Return the output columns for a run's `end_time`, boundary structs and `complete`."""
        struct_fields = {
            boundary: ", ".join(f"_{boundary}_{n} AS {n}" for n in self.fields)
            for boundary in _BOUNDARIES
        }
        is_complete = self._in_contact("before", "first") & self._in_contact(
            "last", "after"
        )
        return [
            F.expr(f"_last_{self.time} AS end_time"),
            *(
                F.expr(f"struct({columns}) AS {boundary}")
                for boundary, columns in struct_fields.items()
            ),
            is_complete.alias("complete"),
        ]

    def _point(self, boundary: str) -> Point:
        return {name: col(f"_{boundary}_{name}") for name in self.fields}

    def _in_contact(self, earlier_boundary: str, later_boundary: str) -> Column:
        earlier = f"_{earlier_boundary}_{self.time}"
        later = f"_{later_boundary}_{self.time}"
        if self.max_gap_s is None:
            return F.expr(f"{earlier} IS NOT NULL AND {later} IS NOT NULL")
        return is_true(seconds_between(earlier, later) <= self.max_gap_s)
