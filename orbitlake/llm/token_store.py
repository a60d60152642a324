"""Store a corpus as one array of token ids with Elias-Fano encoded document boundaries.

The array is sorted by ascending `doc_id` and split into *segments* at document boundaries. A
segment stores token ids as little-endian bytes, and boundaries and document ids as Elias-Fano
codes, which avoids a 64-bit offset per document. Segments are rows of the Parquet table
`segments`, so Spark can commit them on any file system. Each write task produces one *shard*, and
the `shards` table records each shard's start offset in the array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from orbitlake.llm import arrays
from orbitlake.llm.elias_fano import EliasFano
from orbitlake.llm.texts import select_id_and_text
from orbitlake.llm.tokenizing import Encoder, broadcast_encoder

_SEGMENT_SCHEMA = (
    "shard long, start_in_shard long, first_doc_id long, last_doc_id long, n_tokens long, "
    "ids binary, boundaries binary, doc_ids binary"
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    segment_tokens: int = 1 << 18,
) -> None:
    """Tokenize each text, append `end_id`, and write the store to a new directory.

    Null text is treated as empty and encodes to just `end_id`. A long text is never split, so it
    produces a larger segment. Rows that share an id are all stored, ordered by text. Rows with a
    null id cannot be ordered and are dropped. Other columns are ignored, and empty input produces
    an empty store.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer, end_id)
    (
        select_id_and_text(documents)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _build_segments(batches, encoder.value, segment_tokens),
            _SEGMENT_SCHEMA,
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{path}/segments")
    )
    sizes_df = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] = (-(2**63), 2**63 - 1)
) -> DataFrame:
    """Read the documents whose ids are in the inclusive range `between`.

    Returns `doc_id`, `start`, `n_tokens` and `ids` for each document. `start` is its token offset
    in the corpus, and `ids` holds little-endian uint32 token ids. Segments outside the range are
    not read.
    """
    low, high = between

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _unpack_segment(batch.slice(i, 1).to_pylist()[0], low, high)

    # Small enough to broadcast: there is one shard per write task, regardless of data volume.
    shards_df = spark.read.schema("shard long, shard_start long").parquet(
        f"{path}/shards"
    )
    return (
        _read_segments(spark, path)
        .filter((col("last_doc_id") >= low) & (col("first_doc_id") <= high))
        .join(broadcast(shards_df), "shard")
        .mapInArrow(
            unpack_segments, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _build_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode a sorted partition into the segments of one shard, keyed by its first `doc_id`."""
    shard_id, tokens_written = None, 0
    for doc_id_col, ids, offsets in encoder.encode_rows(batches):
        for first, count in zip(*arrays.runs(offsets[:-1] // segment_tokens)):
            doc_ids = doc_id_col.to_numpy()[first:][:count]
            bounds = offsets[first:][: count + 1]
            tokens = ids[bounds[0] : bounds[-1]]
            shard_id = doc_ids[0] if shard_id is None else shard_id
            segment = {
                "shard": shard_id,
                "start_in_shard": tokens_written,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_tokens": len(tokens),
                "ids": tokens.astype(
                    "<u2" if tokens.max() < 1 << 16 else "<u4"
                ).tobytes(),
                "boundaries": EliasFano.of(bounds - bounds[0]).to_bytes(),
                "doc_ids": EliasFano.of(doc_ids).to_bytes(),
            }
            tokens_written += len(tokens)
            yield pa.RecordBatch.from_pylist([segment])


def _unpack_segment(segment: dict, low: int, high: int) -> pa.RecordBatch:
    encoded_doc_ids = EliasFano.from_bytes(segment["doc_ids"])
    boundaries = EliasFano.from_bytes(segment["boundaries"])
    doc_ids = encoded_doc_ids.select(np.arange(encoded_doc_ids.count))
    first = np.searchsorted(doc_ids, low)
    end = np.searchsorted(doc_ids, high, "right")
    bounds = boundaries.select(np.arange(first, end + 1))
    ids = np.frombuffer(
        segment["ids"], f"<u{len(segment['ids']) // segment['n_tokens']}"
    )
    selected_ids = ids[bounds[0] : bounds[-1]].astype("<u4")
    return pa.record_batch(
        {
            "doc_id": doc_ids[first:end],
            "start": segment["shard_start"] + segment["start_in_shard"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": arrays.to_binary_array(selected_ids, bounds - bounds[0]),
        }
    )
