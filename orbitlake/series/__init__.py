"""Order-dependent operations that stay parallel on skewed keys.

`Window.partitionBy("satellite_id")` would send a high-rate satellite's entire history to one task.
These operations split each key's rows into time slices, process the slices in parallel, and
combine only one or two summary rows per slice in a single task. The results are exact and do not
depend on the slice width.
"""

from orbitlake.series.deadband import hold
from orbitlake.series.neighbours import asof_join, with_previous
from orbitlake.series.quantiles import exact_percentiles
from orbitlake.series.recurrences import follow
from orbitlake.series.running import max_before, min_after, sum_before
from orbitlake.series.runs import Measure, runs
from orbitlake.series.slices import (
    PER_PARTITION,
    PER_SATELLITE,
    SLICE_SETTING,
    Series,
    in_equal_slices,
)

__all__ = [
    "PER_PARTITION",
    "PER_SATELLITE",
    "SLICE_SETTING",
    "Measure",
    "Series",
    "asof_join",
    "exact_percentiles",
    "follow",
    "hold",
    "in_equal_slices",
    "max_before",
    "min_after",
    "runs",
    "sum_before",
    "with_previous",
]
