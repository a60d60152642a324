"""Skew mitigation helpers that spread heavily duplicated rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

_MAX_COPIES_PER_CHUNK = 10_000
_NUM_SALTS = 256


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row `num_copies` times (must be >= 1), adding a zero-based `copy` index.

    Large copy counts are first split into chunks and repartitioned across tasks to avoid skew.
    """
    chunk_start = col("_lot")
    chunks = df.withColumn(
        "_lot", explode(sequence(lit(0), num_copies - 1, lit(_MAX_COPIES_PER_CHUNK)))
    )
    indices = sequence(
        chunk_start, least(chunk_start + _MAX_COPIES_PER_CHUNK, num_copies) - 1
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy", explode(indices))
        .drop("_lot")
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `left` or `left_anti` join that handles hot keys and heavily duplicated rows in `df`.

    Identical rows are collapsed into one row with a count and expanded after the join. Distinct
    rows that share a join key are salted. `lookup_df` is expected to be unique on `keys`.
    """
    # Grouping treats -0.0 and 0.0 as equal, so also hash the row as a string to distinguish them.
    row_struct = struct(*df.columns)
    counts_df = (
        df.groupBy(
            row_struct.alias("_same"),
            xxhash64(row_struct.cast("string")).alias("_hash"),
        )
        .agg(first(row_struct).alias("_row"), count("*").alias("_copies"))
        .select("_row.*", "_copies", pmod("_hash", lit(_NUM_SALTS)).alias("_salt"))
    )
    salted_lookup_df = (
        counts_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    joined_df = counts_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
    return replicate_rows(joined_df, col("_copies")).drop("_copies", "copy")
