"""Utilities for passing text to NumPy kernels in size-bounded chunks, as bytes or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from orbitlake.llm.arrays import lengths_to_offsets, runs

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch is copied several times outside the executor heap, and Spark's default is large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for the kernels: replace null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid collisions with intermediate columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def iter_chunk_slices(*columns: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about `size` bytes of text each. Rows are never split."""
    ends = sum(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        for texts in columns
    )
    for start, count in zip(*runs(ends // size)):
        yield slice(int(start), int(start + count))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to chunks of non-null texts."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield kernel(texts[chunk])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with the row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, as a ragged array of vocabulary indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]
