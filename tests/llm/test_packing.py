"""Test minimum bin slack against brute force, and sequence packing with an exact round trip."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from orbitlake.llm import queries
from orbitlake.llm.bin_slack import (
    Pattern,
    dissolve_underfilled_patterns,
    max_subset_sum,
    minimum_bin_slack,
)
from orbitlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
)


def total(counts):
    return sum(length * count for length, count in counts.items())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 120),
)
def test_max_subset_sum_matches_brute_force(available, capacity):
    subset = max_subset_sum(available, capacity)
    candidates = itertools.product(*(range(count + 1) for count in available.values()))
    sums = (total(dict(zip(available, counts))) for counts in candidates)
    assert subset <= Counter(available)
    assert total(subset) == max(
        subset_sum for subset_sum in sums if subset_sum <= capacity
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packs_all_items_with_bounded_pattern_count(histogram):
    patterns = list(minimum_bin_slack(histogram, 64))
    packed_counts = Counter()
    for pattern in patterns:
        assert total(pattern.counts) <= 64
        packed_counts += {
            length: count * pattern.windows for length, count in pattern.counts.items()
        }
    assert packed_counts == histogram
    assert len(patterns) <= 8 * len(histogram)


def test_fills_windows_that_first_fit_decreasing_underfills():
    assert list(minimum_bin_slack({4: 2, 3: 4}, 10)) == [Pattern({4: 1, 3: 2}, 2)]
    with pytest.raises(ValueError):
        list(minimum_bin_slack({11: 1}, 10))


@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)),
    st.sampled_from([0, 0.005, 0.2]),
)
def test_dissolving_underfilled_patterns_bounds_padding(histogram, max_padding):
    retained_patterns, dissolved_counts = dissolve_underfilled_patterns(
        minimum_bin_slack(histogram, 64), 64, max_padding
    )
    packed_counts = Counter(dissolved_counts)
    for pattern in retained_patterns:
        packed_counts += {
            length: count * pattern.windows for length, count in pattern.counts.items()
        }
    num_windows = (
        sum(pattern.windows for pattern in retained_patterns)
        + (total(dissolved_counts) + 63) // 64
    )
    assert packed_counts == histogram
    assert 64 * num_windows - total(histogram) < max_padding * total(histogram) + 64


def test_dissolves_least_filled_patterns_only_when_it_saves_a_window():
    full = Pattern({5: 2}, 50)
    nearly_full = Pattern({9: 1}, 2)
    underfilled = Pattern({6: 1}, 3)
    assert dissolve_underfilled_patterns(
        [underfilled, full, nearly_full], 10, 0.01
    ) == ([full, nearly_full], {6: 3})
    assert dissolve_underfilled_patterns([Pattern({6: 1}, 2)], 10, 0) == (
        [Pattern({6: 1}, 2)],
        {},
    )


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_documents() + [
        (n, generate_text(n % 90, n % 150)) for n in range(400)
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), capacity=256
    ).selectExpr("*", "0 rank", "0 offset")
    packed_df = pack_pieces(pieces_df, 256)
    packed_pieces = packed_df.collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 1], "<u4")
        starts = range(0, len(ids), 256)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in starts
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, p.ids) for p in packed_pieces)
        == expected
    )

    lengths = get_validated_sequence_lengths(packed_pieces, 256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 256).collect()
    }
    for piece in packed_pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence_id, sequence in sequences.items():
        assert sequence.n_tokens == lengths[sequence_id]
        assert sequence.ids[4 * lengths[sequence_id] :] == b"\x09\0\0\0" * (
            256 - lengths[sequence_id]
        )


def test_splits_duplicates_just_over_half_capacity_to_limit_padding(spark):
    duplicate_text = generate_text(1, 40)
    capacity = 2 * len(library_ids(duplicate_text))
    texts = dict.fromkeys(range(300), duplicate_text) | {
        300 + n: generate_text(n, 3 * n) for n in range(40)
    }
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, list(texts.items())), capacity=capacity
    )
    pieces_df = pieces_df.selectExpr("*", "7 AS piece", "8 AS step")
    packed_pieces = pack_pieces(pieces_df, capacity).collect()

    lengths = get_validated_sequence_lengths(packed_pieces, capacity)
    assert capacity * (len(lengths) - 1) < 1.005 * lengths.total()
    rebuilt = dict.fromkeys(texts, b"")
    for part in sorted(packed_pieces, key=lambda part: part.start):
        assert (4 * part.start, 4 * part.length) == (
            len(rebuilt[part.doc_id]),
            len(part.ids),
        )
        assert part.length > 0 and (part.piece, part.step) == (7, 8)
        rebuilt[part.doc_id] += part.ids
    for doc_id, text in texts.items():
        assert rebuilt[doc_id] == np.array([*library_ids(text), 1], "<u4").tobytes()
    assert (
        max(
            Counter(part.doc_id for part in packed_pieces if part.doc_id < 300).values()
        )
        == 2
    )

    digests = pack_pieces(pieces_df, capacity, digest=crc32).collect()
    assert {(p.doc_id, p.start): (p.sequence_id, p.offset, p.ids) for p in digests} == {
        (p.doc_id, p.start): (p.sequence_id, p.offset, zlib.crc32(p.ids))
        for p in packed_pieces
    }
    assert pack_pieces(pieces_df, capacity, max_padding=1).count() == pieces_df.count()


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(make_documents_df(spark, [])))
    ).isEmpty()


def test_packs_recorded_documents_within_padding_limit(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in documents
    }
    pieces = queries.sequence_packing(spark, data_dir).collect()
    lengths = get_validated_sequence_lengths(pieces, 2048)
    assert lengths.total() == sum(map(len, ids.values())) > 0.995 * 2048 * len(lengths)
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
