"""Word-level substring deduplication using one FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orbitlake.llm import arrays
from orbitlake.llm.fm_index import FmIndex
from orbitlake.llm.passages import (
    Passages,
    RemovalMask,
    RepeatSearch,
    PartitionSizing,
    remove_repeats,
)
from orbitlake.llm.texts import Words

_PATTERNS_PER_BATCH = 8192


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 20,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in
    the same document. Windows are matched against the original input. For each row, returns
    `doc_id`, `n_words`, the `removed` spans of word offsets, and `kept_text`, the remaining words
    joined by single spaces.

    Each shard builds a compressed FM-index of its distinct passages, queries it with all its
    passages, and reports the positions whose matching statistic reaches `min_words`. Words are
    split on ASCII whitespace and compared by their 64-bit hashes.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last. Rows
    that share an id are treated as one document ordered only by word offset, so duplicate rows
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    search = RepeatSearch(
        window=min_words,
        gram=(min_words + 2) // 3,
        within_documents=True,
        symbol_type="<u8",
        symbols=_word_hashes,
        find=_find_repeats,
    )
    schema = (
        "n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    )
    return remove_repeats(documents, search, _remove_words, schema, sizing)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes(), words.offsets


def _find_repeats(passages: Passages, window: int) -> np.ndarray:
    is_word = np.arange(passages.symbols.shape[1]) < passages.lengths[:, None]
    words = np.zeros(is_word.shape, np.int32)
    words[is_word] = arrays.factorize(passages.symbols[is_word]) + 1
    positions = arrays.factorize(passages.doc_ids) << 32 | passages.starts

    distinct = arrays.first_occurrence_indices(arrays.factorize(words))
    index = FmIndex(words[distinct], positions[distinct])
    slices = (
        slice(i, i + _PATTERNS_PER_BATCH)
        for i in range(0, len(words), _PATTERNS_PER_BATCH)
    )
    return np.vstack(
        [index.matching_statistics(words[s], positions[s]) >= window for s in slices]
    )


def _remove_words(texts: pa.Array, mask: RemovalMask) -> dict[str, pa.Array]:
    words = Words.of(texts)
    kept_words = words.vocabulary.take(words.codes[~mask.flags]).cast(pa.string())
    return {
        "n_words": pa.array(np.diff(words.offsets)),
        "removed": mask.spans(),
        "kept_text": pc.binary_join(
            arrays.to_list_array(kept_words, mask.kept_offsets()), " "
        ),
    }
