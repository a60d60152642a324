"""Queries that run each operator with production settings on the tables in a data directory.

Each query takes `(spark, data_dir)` and returns a compact, flat result, such as counts and
checksums instead of texts and ids. Call the operators directly for their full output.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from orbitlake.llm import quality
from orbitlake.llm.chat import format_conversations
from orbitlake.llm.decontamination import find_leaks
from orbitlake.llm.extraction import extract_main_text
from orbitlake.llm.near_duplicates import cluster_near_duplicates
from orbitlake.llm.packing import tokenize_into_pieces, pack_pieces
from orbitlake.llm.personal_data import PII_KINDS, find_personal_data
from orbitlake.llm.substrings import remove_repeated_words
from orbitlake.llm.suffixes import remove_repeated_bytes
from orbitlake.llm.token_store import read_token_store, write_token_store
from orbitlake.sources.datasets import Dataset
from orbitlake.sources.scratch import materialise, shared_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and policy result from the stored ledger."""
    ledger = materialise(quality.build_quality_ledger(_read_documents(spark, data_dir)))
    base_failed = ~quality.BASE_POLICY.accepts(col("failures"))
    evaluated_df = quality.apply_policy(ledger).withColumn("base_failed", base_failed)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy keeps and those recovered by disabling each of its rules."""
    return quality.rule_ablations(
        quality.build_quality_ledger(_read_documents(spark, data_dir))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(Dataset(spark, data_dir).table("pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs made to its role sequence."""
    formatted_df = format_conversations(Dataset(spark, data_dir).table("conversations"))
    return formatted_df.withColumn("roles", array_join("roles", ","))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    clusters_df = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return per-document counts and a hash of the kept text."""
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_spans"),
    )


def token_binary_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store under the shared folder, read it back and checksum each document."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_store(_read_documents(spark, data_dir), path)
    tokens_df = read_token_store(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum coverage and matched benchmark item ids."""
    benchmark_df = Dataset(spark, data_dir).table("benchmark")
    return find_leaks(
        _read_documents(spark, data_dir).select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_into_pieces(_read_documents(spark, data_dir))
    projected_df = pieces_df.select("doc_id", "start", "length", "ids", "doc_tokens")
    return pack_pieces(projected_df, digest=crc32).withColumnRenamed("ids", "ids_crc32")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's unobfuscated PII spans, plus all spans as text."""
    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
