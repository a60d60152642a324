"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it with `spark-submit corpus_pipeline.py DATA OUTPUT`, or call `run`. The data directory must
contain `documents.parquet` and `benchmark.parquet`.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve their input columns, including
extra columns with arbitrary names. Nulls in those columns pass through, text is never truncated,
and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from orbitlake.llm.decontamination import drop_contaminated
from orbitlake.llm.near_duplicates import deduplicate_by_cluster
from orbitlake.llm.packing import tokenize_into_pieces, pack_pieces
from orbitlake.llm.personal_data import redact_personal_data
from orbitlake.llm.quality import filter_by_policy
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.scratch import shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the production quality filter to each row independently. Drops null and empty text."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Null and empty texts form a single cluster. Rows with a null ID are kept.
    """
    return deduplicate_by_cluster(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Null or empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into checksummed pieces and pack them into sequences.

    Null or empty text yields only the end-of-text token. Use `assemble_sequences` to get one row
    per sequence.
    """
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, writing to the shared scratch directory."""
    return run_pipeline(
        spark, sf_dir, f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    )


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run each stage and write its result to `output_dir/<stage>` for the next stage to read."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run_pipeline(SparkSession.builder.getOrCreate(), arguments.data, arguments.output)
