"""End-to-end corpus pipeline tests. All documents, including the email address, are synthetic."""

import zlib

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
)


def write_data(spark, data_dir, rows):
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(30, 50))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return documents_df


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, generate_text(100, 1).replace(" ", "#### ", 3)),
        (2, generate_text(100, 1)),
        (3, generate_text(98, 1)),
        (4, f"{generate_text(60, 4)} {generate_text(30, 50)}"),
        (5, f"{generate_text(60, 5)} ann [at] example.org"),
    ]
    source_df = write_data(spark, tmp_path, rows + make_edge_case_documents())
    chunks = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in df.collect()) for df in stage_dfs[:-1]
    ]
    assert ids_by_stage == [
        [-(2**63), 0, 2, 3, 4, 5, 905, 906, 906, 907, 907],
        [-(2**63), 0, 2, 4, 5, 905, 906, 907],
        [-(2**63), 0, 2, 5, 905, 906, 907],
        [-(2**63), 0, 2, 5, 905, 906, 907],
    ]
    redacted = f"{generate_text(60, 5)} [EMAIL]"
    assert stage_dfs[3].filter("doc_id = 5").select("text", "n_chars").first() == (
        redacted,
        427,
    )
    checksum = zlib.crc32(np.array([*library_ids(redacted), 1], "<u4"))
    assert [chunk.ids_crc32 for chunk in chunks if chunk.doc_id == 5] == [checksum]
    assert sorted({chunk.doc_id or 0 for chunk in chunks}) == ids_by_stage[-1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_data(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
