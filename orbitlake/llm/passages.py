"""Corpus-wide duplicate window detection using sharded indexes that each fit in one task.

Querying every shard's index with every document would be quadratic, so shards are partitioned by
content. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Identical windows
have the same anchor, and adjacent windows usually share one, so a text splits into short
overlapping *passages*, one per anchor. Only passages with the same anchor need to be compared.

1. Hash-partition documents into *blocks* of a few megabytes. This is the only full-text shuffle.
2. Count the anchors in each block. An anchor that is unique in the corpus cannot be in a duplicate.
3. Send the remaining passages to their anchors' *shards*.
4. Index each shard's passages, and report to the blocks which windows have an earlier occurrence.
5. Edit the documents in each block.

Two measures limit skew. For each distinct passage, a block sends only the first occurrence and one
representative of all later ones. The windows of a hot anchor are routed individually by their own
hashes. Hashes are used only for routing: the index compares the actual symbols, so a collision
adds work but does not affect results.

Records sent between a block and a shard are batched into one row, a *payload* of NumPy records.
More shards mean fewer records per payload, possibly just one, so only payloads large enough to
benefit are compressed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from orbitlake.llm import arrays
from orbitlake.llm.texts import select_id_and_text, utf8_bytes

_SHUFFLE_PAYLOAD_SCHEMA = "receiver int, sender int, compressed boolean, records binary"
_MIN_COMPRESSED_BYTES = 256
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4")])
_MATCH_RESULT_DTYPE = np.dtype([("number", "<u4"), ("repeats", "<u4")])
_MAX_WINDOWS_PER_PASSAGE = 32
_CACHE_SYMBOLS = 1 << 15
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PartitionSizing:
    """Partition sizes and the skew threshold. These affect performance, not results."""

    block_bytes: int = 4 << 20
    corpus_bytes_per_shard: int = 2 << 20
    hot_anchor_count: int = 20_000


@dataclass(frozen=True)
class Passages:
    """A shard's passages, sorted by document and start. `symbols[i]` is padded after `lengths[i]`."""

    symbols: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Matching criteria and search function for duplicate windows.

    `symbols` encodes texts as ragged rows of `symbol_type`. `find(passages, window)` returns, for
    each passage and offset, whether that window has an earlier occurrence: in a document with a
    smaller id or, if `within_documents` is set, earlier in the same document.
    """

    window: int
    gram: int
    within_documents: bool
    symbol_type: str
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    find: Callable[[Passages, int], np.ndarray]

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("a window must hold at least one symbol, and a whole gram")

    @property
    def windows_per_passage(self) -> int:
        """The maximum number of windows in one passage."""
        return min(self.window - self.gram + 1, _MAX_WINDOWS_PER_PASSAGE)

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a serialized passage."""
        symbols_field = (
            "symbols",
            self.symbol_type,
            (self.window + self.windows_per_passage - 1,),
        )
        origin_fields = [("doc_id", "<i8"), ("start", "<u4")]
        return np.dtype(
            [("number", "<u4"), *origin_fields, ("windows", "u1"), symbols_field]
        )


@dataclass(frozen=True)
class RemovalMask:
    """A ragged boolean mask of the symbols in a block that are covered by a duplicate window."""

    flags: np.ndarray
    offsets: np.ndarray

    def kept_offsets(self) -> np.ndarray:
        """Return the row offsets after removing the flagged symbols."""
        return self.offsets - np.searchsorted(np.flatnonzero(self.flags), self.offsets)

    def spans(self) -> pa.ListArray:
        """Return each text's maximal runs of flagged symbols, with exclusive ends."""
        boundaries = np.union1d(arrays.runs(self.flags)[0], self.offsets)
        flagged = self.flags[boundaries[:-1]]
        starts = boundaries[:-1][flagged]
        ends = boundaries[1:][flagged]
        span_offsets = np.searchsorted(starts, self.offsets)
        base = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        return arrays.to_list_array(
            arrays.to_struct_array(start=starts - base, end=ends - base), span_offsets
        )


def remove_repeats(
    documents: DataFrame,
    search: RepeatSearch,
    edit_fn: Callable[[pa.Array, RemovalMask], dict[str, pa.Array]],
    edit_schema: str,
    sizing: PartitionSizing,
) -> DataFrame:
    """Return each row's `doc_id` and the columns `edit_fn` derives from its text and removal mask."""
    documents = select_id_and_text(documents)
    total_bytes = (
        documents.agg(F.sum(octet_length("text") + lit(64).cast("long"))).first()[0]
        or 1
    )
    router = _Router(
        search, math.ceil(total_bytes / sizing.corpus_bytes_per_shard), sizing
    )
    block_id = pmod(
        xxhash64("doc_id", "text"), lit(math.ceil(total_bytes / sizing.block_bytes))
    )
    partitioned_df = documents.withColumn("block", block_id.cast("int")).repartition(
        "block"
    )

    def apply_per_block(
        payloads_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        blocks = partitioned_df.toDF(*partitioned_df.columns).groupBy("block")
        return blocks.cogroup(payloads_df.groupBy("receiver")).applyInArrow(
            func, schema
        )

    def apply_per_shard(payloads_df: DataFrame, func: Callable) -> DataFrame:
        return payloads_df.groupBy("receiver").applyInArrow(
            func, _SHUFFLE_PAYLOAD_SCHEMA
        )

    def edit_block(rows: pa.Table, payloads: pa.Table) -> pa.Table:
        block = _Block.of(rows, search)
        anchors, matches = (
            payloads.filter(pc.field("verdict") == flag) for flag in (False, True)
        )
        removal_mask = router.removal(block, anchors, matches)
        return pa.table({"doc_id": block.doc_ids, **edit_fn(block.texts, removal_mask)})

    anchor_counts_df = partitioned_df.groupBy("block").applyInArrow(
        lambda rows: router.report(rows), _SHUFFLE_PAYLOAD_SCHEMA
    )
    shared_anchors_df = apply_per_shard(anchor_counts_df, _count_shared_anchors)
    passages_df = apply_per_block(
        shared_anchors_df,
        lambda rows, anchors: router.send(rows, anchors),
        _SHUFFLE_PAYLOAD_SCHEMA,
    )
    matches_df = apply_per_shard(passages_df, lambda payloads: router.answer(payloads))
    responses_df = shared_anchors_df.withColumn("verdict", lit(False)).unionByName(
        matches_df.withColumn("verdict", lit(True))
    )
    return apply_per_block(responses_df, edit_block, f"doc_id long, {edit_schema}")


@dataclass(frozen=True)
class _Block:
    """A block's documents, sorted deterministically so every stage derives the same passages."""

    doc_ids: pa.Array
    texts: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, search: RepeatSearch) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].combine_chunks()
        return cls(rows["doc_id"].combine_chunks(), texts, *search.symbols(texts))


@dataclass(frozen=True)
class _OutgoingPassages:
    """The passages a block sends, and a function mapping their matches to all duplicate windows."""

    starts: np.ndarray
    windows: np.ndarray
    shards: np.ndarray
    repeated_windows: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Router:
    """The executor-side steps of `remove_repeats`."""

    search: RepeatSearch
    shards: int
    sizing: PartitionSizing

    def report(self, rows: pa.Table) -> pa.Table:
        """Count this block's anchors and route each count to the anchor's shard."""
        _, _, routing_keys = self._anchored(_Block.of(rows, self.search))
        unique_keys, counts = np.unique(routing_keys, return_counts=True)
        records = np.rec.fromarrays(
            [unique_keys.astype(np.uint32), counts], dtype=_ANCHOR_COUNT_DTYPE
        )
        return _serialize_records(records, unique_keys >> 32, rows["block"][0].as_py())

    def send(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Route the block's passages that may contain a duplicate to their shards."""
        block = _Block.of(rows, self.search)
        outgoing = self._outgoing(block, anchors)
        records = np.zeros(len(outgoing.starts), self.search.record)
        records["number"], records["windows"] = (
            np.arange(len(records)),
            outgoing.windows,
        )
        records["doc_id"], records["start"] = self._origins(block, outgoing.starts)
        records["symbols"] = self._contents(block, outgoing.starts, outgoing.windows)
        return _serialize_records(records, outgoing.shards, rows["block"][0].as_py())

    def answer(self, payloads: pa.Table) -> pa.Table:
        """Search one shard and return bitmasks of the windows that have an earlier occurrence."""
        records, senders = _deserialize_records(payloads, self.search.record)
        order = np.lexsort((records["start"], records["doc_id"]))
        records, senders = records[order], senders[order]
        lengths = records["windows"].astype(np.int64) + self.search.window - 1
        passages = Passages(
            records["symbols"], lengths, records["doc_id"], records["start"]
        )
        is_duplicate = self.search.find(passages, self.search.window)
        bits = np.zeros((len(records), _MAX_WINDOWS_PER_PASSAGE), bool)
        bits[:, : self.search.windows_per_passage] = is_duplicate[
            :, : self.search.windows_per_passage
        ]
        bitmasks = np.packbits(bits, bitorder="little").view("<u4")
        matches = np.rec.fromarrays(
            [records["number"], bitmasks], dtype=_MATCH_RESULT_DTYPE
        )
        return _serialize_records(
            matches[bitmasks > 0],
            senders[bitmasks > 0],
            payloads["receiver"][0].as_py(),
        )

    def removal(
        self, block: _Block, anchors: pa.Table, matches: pa.Table
    ) -> RemovalMask:
        """Build the mask of symbols covered by the duplicate windows that the shards found."""
        outgoing, (records, _) = self._outgoing(block, anchors), _deserialize_records(
            matches, _MATCH_RESULT_DTYPE
        )
        bitmasks = np.zeros(len(outgoing.starts), np.int64)
        bitmasks[records["number"]] = records["repeats"]
        duplicate_starts = outgoing.repeated_windows(bitmasks)
        flags = arrays.window_coverage_mask(
            duplicate_starts, self.search.window, len(block.symbols)
        )
        return RemovalMask(flags, block.offsets)

    def _anchored(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's start, window count and anchor routing key."""
        window_size = self.search.window
        max_windows = self.search.windows_per_passage
        run_starts, anchors, tie_starts = _anchor_runs(
            block.symbols, window_size, self.search.gram
        )
        window_ends = np.maximum(
            block.offsets[1:] - window_size + 1, block.offsets[:-1]
        )
        boundaries = np.concatenate([run_starts, block.offsets, window_ends])
        # A passage with an anchor tie may repeat itself. Split it so its anchor counts as shared.
        next_tie = np.searchsorted(tie_starts, boundaries, "right")
        boundaries = np.append(
            boundaries, tie_starts[next_tie[next_tie < len(tie_starts)]]
        )
        boundaries.sort(kind="stable")
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        in_document = (
            starts < window_ends[np.searchsorted(block.offsets, starts, "right") - 1]
        )
        starts = starts[in_document]
        counts = counts[in_document]
        routing_keys = self._address(
            anchors[np.searchsorted(run_starts, starts, "right") - 1]
        )
        starts, counts, parent_idx = arrays.split(
            starts, counts, np.full(len(starts), max_windows)
        )
        return starts, counts, routing_keys[parent_idx]

    def _outgoing(self, block: _Block, anchors: pa.Table) -> _OutgoingPassages:
        """Select representative passages for shared anchors, or single windows for hot anchors."""
        shared_anchors, shards = _deserialize_records(anchors, _ANCHOR_COUNT_DTYPE)
        starts, window_counts, routing_keys = self._anchored(block)
        anchor_idx = pc.index_in(
            routing_keys, pa.array(shards << 32 | shared_anchors["tag"])
        )
        anchor_idx = anchor_idx.fill_null(-1).to_numpy()
        starts, window_counts, anchor_idx = (
            column[anchor_idx >= 0] for column in (starts, window_counts, anchor_idx)
        )
        passage_group_ids, selected_idx = self._stand_ins(block, starts, window_counts)

        is_hot = (
            shared_anchors["count"][anchor_idx[selected_idx]]
            >= self.sizing.hot_anchor_count
        )
        max_windows = np.where(is_hot, 1, window_counts[selected_idx])
        split_starts, counts, parent_idx = arrays.split(
            starts[selected_idx], window_counts[selected_idx], max_windows
        )
        shards = shards[anchor_idx[selected_idx]][parent_idx]
        is_hot = is_hot[parent_idx]
        shards[is_hot] = (
            self._address(
                _hashes_at(block.symbols, split_starts[is_hot], self.search.window)
            )
            >> 32
        )
        split_group_ids, send_idx = (
            self._stand_ins(block, split_starts, counts)
            if is_hot.any()
            else (parent_idx, parent_idx)
        )

        def get_duplicate_starts(match_bitmasks: np.ndarray) -> np.ndarray:
            bits = np.zeros(len(selected_idx), np.int64)
            np.add.at(
                bits,
                parent_idx,
                match_bitmasks[split_group_ids]
                << (split_starts - starts[selected_idx][parent_idx]),
            )
            bits, offsets = bits[passage_group_ids], range(
                self.search.windows_per_passage
            )
            return np.concatenate(
                [starts[(bits >> offset) & 1 > 0] + offset for offset in offsets]
            )

        return _OutgoingPassages(
            split_starts[send_idx],
            counts[send_idx],
            shards[send_idx],
            get_duplicate_starts,
        )

    def _stand_ins(
        self, block: _Block, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's group id and the index of each group's representative passage."""
        content_codes = self._content_codes(block, starts, window_counts)
        doc_ids, positions = self._origins(block, starts)
        order = np.lexsort((positions, doc_ids))
        first_idx = order[np.unique(content_codes[order], return_index=True)[1]][
            content_codes
        ]
        is_later_copy = (doc_ids != doc_ids[first_idx]) | (
            positions != positions[first_idx]
        )
        group_ids = arrays.factorize(2 * content_codes + is_later_copy)
        return group_ids, arrays.first_occurrence_indices(group_ids)

    def _content_codes(
        self, block: _Block, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Factorize passages so that identical ones get the same integer code."""
        padded_codes = arrays.factorize(self._contents(block, starts, window_counts))
        return arrays.factorize(
            padded_codes * _MAX_WINDOWS_PER_PASSAGE + window_counts - 1
        )

    def _contents(
        self, block: _Block, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        (width,) = self.search.record["symbols"].shape
        rows = sliding_window_view(np.pad(block.symbols, (0, width)), width)[starts]
        in_passage = (
            np.arange(1, self.search.windows_per_passage) < window_counts[:, None]
        )
        rows[:, self.search.window :] *= in_passage
        return rows

    def _origins(
        self, block: _Block, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.searchsorted(block.offsets, starts, "right") - 1
        doc_ids = block.doc_ids.fill_null(_MAX_ID).to_numpy()[row_idx]
        return doc_ids, (starts - block.offsets[row_idx]) * self.search.within_documents

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the shard id in the high 32 bits, an anchor tag in the low 32."""
        mixed = arrays.mix64(hashes)
        return ((mixed >> 32) % self.shards << 32 | mixed & 0xFFFFFFFF).astype(np.int64)


def _count_shared_anchors(payloads: pa.Table) -> pa.Table:
    """Send each block the corpus-wide counts of its anchors that occur more than once."""
    records, senders = _deserialize_records(payloads, _ANCHOR_COUNT_DTYPE)
    anchor_codes = arrays.factorize(records["tag"])
    totals = np.bincount(anchor_codes, records["count"])
    records["count"] = np.minimum(totals, np.iinfo(np.uint32).max)[anchor_codes]
    is_shared = records["count"] > 1
    return _serialize_records(
        records[is_shared], senders[is_shared], payloads["receiver"][0].as_py()
    )


def _iter_overlapping_chunks(
    symbols: np.ndarray, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield overlapping chunks that fit in the CPU cache and cover each window exactly once."""
    for start in range(0, len(symbols) - window_size + 1, _CACHE_SYMBOLS):
        yield start, symbols[start : start + _CACHE_SYMBOLS + window_size - 1]


def _anchor_runs(
    symbols: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, each run's anchor, and tie positions.

    At a tie, the anchor's n-gram has just left the window but another copy is still inside it.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start, chunk in _iter_overlapping_chunks(symbols, window_size):
        min_hashes = ngram_hashes = arrays.mix64(
            arrays.window_hashes(chunk, ngram_size)
        )
        width = 1
        while step := min(width, window_size - ngram_size + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts, _ = arrays.runs(min_hashes)
        tie_starts = 1 + np.flatnonzero(
            ngram_hashes[: len(min_hashes) - 1] == min_hashes[1:]
        )
        results.append((start + run_starts, min_hashes[run_starts], start + tie_starts))
    return tuple(map(np.concatenate, zip(*results)))


def _hashes_at(symbols: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the windows at `starts`, which must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for start, chunk in _iter_overlapping_chunks(symbols, window_size):
        low, high = np.searchsorted(starts, [start, start + _CACHE_SYMBOLS])
        if low < high:
            hashes[low:high] = arrays.window_hashes(chunk, window_size)[
                starts[low:high] - start
            ]
    return hashes


def _serialize_records(
    records: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    records = np.asarray(records).take(order)
    receivers = receivers[order]
    starts, counts = arrays.runs(receivers)
    sizes = counts * records.itemsize
    payloads = arrays.to_binary_array(
        records.view(np.uint8), arrays.lengths_to_offsets(sizes)
    )
    should_compress = pa.array(sizes >= _MIN_COMPRESSED_BYTES)
    return pa.table(
        {
            "receiver": pa.array(receivers[starts], pa.int32()),
            "sender": np.full(len(starts), sender, np.int32),
            "compressed": should_compress,
            "records": _transcode_payloads(
                payloads, should_compress, zstandard.ZstdCompressor(level=1).compress
            ),
        }
    )


def _deserialize_records(
    payloads: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all payloads and the sender of each record."""
    contents, is_compressed = (
        payloads[name].combine_chunks() for name in ("records", "compressed")
    )
    decompress = zstandard.ZstdDecompressor().decompress
    data, offsets = utf8_bytes(_transcode_payloads(contents, is_compressed, decompress))
    counts = np.diff(offsets) // dtype.itemsize
    return data.copy().view(dtype), np.repeat(
        payloads["sender"].to_numpy().astype(int), counts
    )


def _transcode_payloads(
    payloads: pa.Array, mask: pa.Array, codec: Callable[[bytes], bytes]
) -> pa.Array:
    transcoded = pa.array(map(codec, payloads.filter(mask).to_pylist()), payloads.type)
    return pc.replace_with_mask(payloads, mask, transcoded)
