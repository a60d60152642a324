"""Byte-level substring deduplication across documents, using one suffix array per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orbitlake.llm import arrays
from orbitlake.llm.passages import (
    Passages,
    RemovalMask,
    RepeatSearch,
    PartitionSizing,
    remove_repeats,
)
from orbitlake.llm.suffix_sort import suffix_ranks
from orbitlake.llm.texts import utf8_bytes


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Remove every window of `min_bytes` UTF-8 bytes also found in a document with a smaller id.

    Windows are matched against the original input and never span documents. For each row, returns
    `doc_id`, `n_bytes`, the `removed` spans of byte offsets, and `kept_bytes`. A span may end
    inside a character, so pass `kept_bytes` through `make_valid_utf8` to use it as text.

    Each shard applies deep-shallow sorting to the suffixes of its distinct passages. Equal windows
    then form one interval of the suffix array, and are kept only in its lowest-id document.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last. Rows
    that share an id are not deduplicated against each other, so duplicate rows get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    search = RepeatSearch(
        window=min_bytes,
        gram=(min_bytes + 1) // 2,
        within_documents=False,
        symbol_type="u1",
        symbols=utf8_bytes,
        find=_find_repeats,
    )
    schema = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    )
    return remove_repeats(documents, search, _remove_bytes, schema, sizing)


def _find_repeats(passages: Passages, window: int) -> np.ndarray:
    width = passages.symbols.shape[1]
    padded_ids = arrays.factorize(passages.symbols)
    content_ids = arrays.factorize(padded_ids * width + passages.lengths - 1)
    distinct = arrays.first_occurrence_indices(content_ids)
    window_counts = passages.lengths[distinct] - window + 1
    starts = arrays.concat_ranges(np.arange(len(distinct)) * width, window_counts)
    ranks = suffix_ranks(passages.symbols[distinct].ravel(), starts, window)

    doc_codes = arrays.factorize(passages.doc_ids).astype(np.int32)
    min_doc_by_rank = np.full(len(starts), len(doc_codes), np.int32)
    np.minimum.at(min_doc_by_rank, ranks, np.repeat(doc_codes[distinct], window_counts))
    min_doc_by_pos = np.full(len(distinct) * width, len(doc_codes), np.int32)
    min_doc_by_pos[starts] = min_doc_by_rank[ranks]
    return (
        min_doc_by_pos.reshape(-1, width)[content_ids, : width - window + 1]
        < doc_codes[:, None]
    )


def _remove_bytes(texts: pa.Array, mask: RemovalMask) -> dict[str, pa.Array]:
    data, offsets = utf8_bytes(texts)
    return {
        "n_bytes": pa.array(np.diff(offsets)),
        "removed": mask.spans(),
        "kept_bytes": arrays.to_binary_array(data[~mask.flags], mask.kept_offsets()),
    }
