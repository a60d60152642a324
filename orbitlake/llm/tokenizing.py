"""Batch tokenization using a tokenizer file from the `tokenizers` library.

Byte-level BPE encodes each word independently, and most words recur. Texts are therefore split at
pre-tokenizer boundaries, and only fragments missing from the per-process cache are passed to the
library. The token ids match those of encoding the whole text. Other tokenizers get unsplit texts.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from orbitlake.llm import arrays
from orbitlake.llm.sharing import broadcast_with_code
from orbitlake.llm.texts import iter_chunk_slices, limit_arrow_batch_size, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 5 << 20
_FRAGMENTS_PER_CALL = 128
_CACHE_BYTES = 64 << 20


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> "Broadcast[Encoder]":
    """Broadcast an encoder to executors, defaulting to the byte-level BPE in `$TOKENIZER_DIR`."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    limit_arrow_batch_size(spark)
    return broadcast_with_code(spark, Encoder(file.read_text(encoding="utf-8"), end_id))


class Encoder:
    """Encodes texts without special tokens and appends `end_id` to each."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets for each chunk of (`doc_id`, `text`) rows."""
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], size=_CHUNK_BYTES):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])
                pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of uint32 token ids and its row offsets."""
        data, offsets = utf8_bytes(texts)
        if self._token_bytes is None:
            ids, bounds = self._library_ids(texts)
        else:
            split_mask = _safe_split_mask(data)
            split_mask[offsets] = True
            split_offsets = np.flatnonzero(split_mask)
            fragments = arrays.to_binary_array(data, split_offsets).dictionary_encode()
            token_lists = self._ids_of(fragments.dictionary).take(fragments.indices)
            ids = token_lists.flatten().to_numpy()
            bounds = token_lists.offsets.to_numpy()[
                np.searchsorted(split_offsets, offsets)
            ]
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None if splitting is unsafe for this tokenizer."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            return None
        vocabulary = tokenizer.get_vocab()
        covers_all_bytes = vocabulary.keys() >= set(pre_tokenizer.alphabet())
        if not covers_all_bytes or not isinstance(tokenizer.model, models.BPE):
            return None
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = np.frombuffer(token.content.encode(), np.uint8)
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or _safe_split_mask(content).any()
            ):
                return None
            byte_lengths[token_id] = len(content)
        return byte_lengths

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return token ids for distinct fragments, encoding any cache misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        cache_idx = np.full(len(fragments), -1)
        hits = pc.index_in(self._known, fragments)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        keys = pa.concat_arrays([self._known, misses])
        token_lists = pa.concat_arrays([self._known_ids, self._encode_new(misses)])
        n_keep = (
            len(keys)
            if keys.nbytes + token_lists.nbytes < _CACHE_BYTES
            else len(keys) // 2
        )
        self._known, self._known_ids = keys[:n_keep], token_lists[:n_keep]
        return token_lists.take(cache_idx)

    def _encode_new(self, fragments: pa.Array) -> pa.ListArray:
        """Encode uncached fragments, concatenating those whose boundary is a safe split point."""
        data, offsets = utf8_bytes(fragments)
        is_break = ~_safe_split_mask(data)[offsets]
        is_break[::_FRAGMENTS_PER_CALL] = True
        ids, _ = self._library_ids(
            arrays.to_binary_array(data, offsets[is_break]).cast(pa.string())
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_list_array(ids, np.searchsorted(token_offsets, offsets))

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(len(encoding))
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a byte-level tokenizer splits regardless of context.

    Splits occur before a space or newline that follows a visible character, and before a comma or
    period that follows an ASCII letter. Unicode spaces begin with the byte C2, E1, E2 or E3.
    """
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    lowercase, next_byte = data[:-1] | 0x20, data[1:]
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    split_mask[1:-1] |= is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    return split_mask
