"""Pack tokenised documents into fixed-length sequences using minimum bin slack.

Documents are initially split into pieces only where they exceed the sequence length. The packing
plan is built from the histogram of piece lengths, which has at most one row per length. Each piece
is then assigned a slot in the plan by its rank among pieces of the same length.

Some histograms cannot be packed efficiently: many copies of a text just over half a sequence long
leave each sequence nearly half empty. Pieces in such sequences are concatenated and split again.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from orbitlake.llm import arrays
from orbitlake.llm.bin_slack import (
    Pattern,
    dissolve_underfilled_patterns,
    minimum_bin_slack,
)
from orbitlake.llm.texts import select_id_and_text
from orbitlake.llm.tokenizing import broadcast_encoder
from orbitlake.sources.scratch import materialise

SEQUENCE_TOKENS = 2048
MAX_PADDING = 0.005

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "at",
)
_MIN_BUCKETS = 64
_PIECES_PER_BUCKET = 500


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, the piece's `start` in the document, its `length`, `doc_tokens`, and `ids`
    as little-endian unsigned 32-bit integers.

    A null text is treated as empty and yields only `end_id`. A long text yields full pieces plus a
    remainder. Every row is processed, including those with null or duplicate ids. Other columns
    are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.value.encode_rows(batches):
            sizes = np.diff(offsets)
            starts, lengths, rows = arrays.split(
                offsets[:-1], sizes, np.full(len(sizes), capacity)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "start": starts - offsets[rows],
                    "length": lengths,
                    "doc_tokens": sizes[rows],
                    "ids": arrays.to_binary_array(
                        token_ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(documents).mapInArrow(encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Both are zero-based and leave no gaps.

    Total padding is at most `max_padding` times the token count, plus one sequence. A piece is
    split in two only when needed to meet that bound. If `digest` is given (e.g. `F.crc32`), each
    output piece's `ids` are replaced by their digest. Token ids are then stored and shuffled only
    for pieces that may be split, at the cost of recomputing `pieces` if there are any.

    Requires `doc_id`, `start`, `length` and `ids`. Other columns pass through, except that existing
    `sequence_id` and `offset` columns are replaced. Pieces of equal length are placed in a fixed
    order, so results are deterministic.
    """
    if max_padding < 0:
        raise ValueError("the share of padding cannot be negative")

    def apply_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("ids", digest(col("ids"))) if digest else df

    pieces = pieces.drop("sequence_id", "offset")
    materialised = materialise(apply_digest(pieces))
    histogram = dict(materialised.groupBy("length").count().collect())
    n_buckets = max(
        math.ceil(max(histogram.values(), default=0) / _PIECES_PER_BUCKET), _MIN_BUCKETS
    )
    patterns, leftover = dissolve_underfilled_patterns(
        minimum_bin_slack(histogram, capacity), capacity, max_padding
    )
    # Pieces from underfilled patterns go last, in one oversized sequence that is split below.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table([*patterns, Pattern(leftover, 1)])
    )
    if not leftover:
        return _assign_slots(materialised, slots, n_buckets)

    may_be_split = col("length").isin(list(leftover))
    with_token_ids = (
        materialise(pieces.filter(may_be_split))
        if digest
        else materialised.filter(may_be_split)
    )
    split_pieces = _split_at_sequence_boundaries(
        _assign_slots(with_token_ids, slots, n_buckets), capacity
    )
    return _assign_slots(materialised.filter(~may_be_split), slots, n_buckets).union(
        apply_digest(split_pieces)
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each sequence's `n_tokens`, padded `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(patterns: Iterable[Pattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.counts.items():
            end_rank = next_rank[length] + count * pattern.windows
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + count * length
        sequence_id += pattern.windows
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _assign_slots(pieces: DataFrame, slots: DataFrame, n_buckets: int) -> DataFrame:
    """Join pieces to the slot table to assign `sequence_id` and `offset`.

    The slot table is broadcast, as its size is bounded by the sequence capacity. For each length
    it contains, `pieces` must include every piece of that length.
    """
    join_condition = "length = slot_length AND rank >= first_rank AND rank < end_rank"
    return (
        _rank_within_length(pieces, n_buckets)
        .join(broadcast(slots), expr(join_condition))
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "at + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _split_at_sequence_boundaries(packed_pieces: DataFrame, capacity: int) -> DataFrame:
    """Split an oversized sequence into consecutive sequences, leaving other pieces unchanged."""
    steps = expr(
        f"sequence(offset div {capacity}, (offset + length - 1) div {capacity})"
    )
    parts = packed_pieces.select(
        struct("*").alias("piece"), explode(steps).alias("step")
    )
    piece = col("piece")
    sequence_start = col("step") * capacity
    slice_start = greatest(sequence_start - piece["offset"], lit(0))
    length = (
        least(sequence_start + capacity - piece["offset"], piece["length"])
        - slice_start
    )
    overrides = {
        "start": piece["start"] + slice_start,
        "length": length,
        "ids": substring(
            piece["ids"], (4 * slice_start + 1).cast("int"), (4 * length).cast("int")
        ),
        "sequence_id": piece["sequence_id"] + col("step"),
        "offset": piece["offset"] + slice_start - sequence_start,
    }
    return parts.select(
        *(
            overrides.get(name, piece[name]).alias(name)
            for name in packed_pieces.columns
        )
    )


def _rank_within_length(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Rank pieces within each length, salting the window because lengths may be heavily skewed."""
    salt = pmod(xxhash64("doc_id", "start"), lit(n_buckets))
    salted = pieces.select("length", salt.alias("lot"), struct("*").alias("piece"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lot")
        .count()
        .withColumn("before", preceding_count)
        .drop("count")
    )
    sort_keys = ("piece.doc_id", "piece.start", xxhash64("piece"))
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy(*sort_keys)
    )
    rank = col("before") + rank_in_bucket - 1
    return salted.join(bucket_offsets, ["length", "lot"]).withColumn("rank", rank)
