"""Fault-tolerant checkpointing and caching of intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Only local mode may fall back to a temporary directory. A Spark Connect session has no
    SparkContext; its server reads the directory from the same setting.
    """
    sc = getattr(spark, "sparkContext", None)
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or (
        sc and sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc or sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orbitlake-")
    if sc and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint to avoid recomputing it on repeated reads."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
