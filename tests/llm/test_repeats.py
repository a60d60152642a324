"""Test word- and byte-level substring deduplication and their indexes against brute force."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitlake.llm import arrays, queries
from orbitlake.llm.fm_index import FmIndex, WaveletTree
from orbitlake.llm.passages import PartitionSizing
from orbitlake.llm.substrings import remove_repeated_words
from orbitlake.llm.suffix_sort import suffix_ranks
from orbitlake.llm.suffixes import remove_repeated_bytes
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

SIZING_CONFIGS = [
    PartitionSizing(),
    PartitionSizing(4_000, 3_000),
    PartitionSizing(9_000, 5_000, hot_anchor_count=3),
]


def compute_removal_flags(rows, window, within_documents):
    """Yield (doc_id, symbols, flags), flagging symbols in any window with an earlier occurrence."""

    def iter_windows(doc_id, symbols):
        for start in range(len(symbols) - window + 1):
            sort_key = (doc_id is None, doc_id or 0, start * within_documents)
            yield start, symbols[start : start + window], sort_key

    first_occurrence = {}
    for _, ngram, sort_key in itertools.chain.from_iterable(
        itertools.starmap(iter_windows, rows)
    ):
        first_occurrence[ngram] = min(sort_key, first_occurrence.get(ngram, sort_key))
    for doc_id, symbols in rows:
        flags = [False] * len(symbols)
        for start, ngram, sort_key in iter_windows(doc_id, symbols):
            if first_occurrence[ngram] < sort_key:
                flags[start : start + window] = [True] * window
        yield doc_id, symbols, flags


def build_expected_row(doc_id, symbols, flags, join_symbols):
    boundaries = [
        i
        for i, (a, b) in enumerate(itertools.pairwise([False, *flags, False]))
        if a != b
    ]
    deduplicated = join_symbols(
        symbol for symbol, flag in zip(symbols, flags) if not flag
    )
    return (
        doc_id,
        len(symbols),
        tuple(zip(boundaries[::2], boundaries[1::2])),
        deduplicated,
    )


def expected_word_results(rows, window=20):
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    return Counter(
        build_expected_row(*row, " ".join)
        for row in compute_removal_flags(rows, window, True)
    )


def expected_byte_results(rows, window=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return Counter(
        build_expected_row(*row, bytes)
        for row in compute_removal_flags(rows, window, False)
    )


def collect_results(df):
    return Counter(
        (doc_id, length, tuple(map(tuple, spans)), deduplicated)
        for doc_id, length, spans, deduplicated in df.collect()
    )


def make_overlapping_documents():
    """Build documents from shared source excerpts, plus periodic texts and exact duplicates."""
    rng = random.Random(5)
    sources = [generate_text(120, n).split() for n in range(3)] + [
        ["ab"] * 90,
        ["a", "b", "c"] * 40,
    ]
    sources.append(rng.choices(["x", "y"], [9, 1], k=300))

    def sample_excerpt():
        return " ".join(rng.choice(sources)[rng.randrange(80) :][: rng.randrange(45)])

    texts = [
        "\n".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(120)
    ]
    texts += [generate_text(30, 9)] * 40 + [
        f"once{n} " * (20 + n) + generate_text(n, 50 + n) for n in range(20)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("sizing", SIZING_CONFIGS)
def test_dedup_matches_brute_force_across_partition_sizes(spark, sizing):
    rows = make_overlapping_documents()
    documents_df = make_documents_df(spark, rows)
    assert collect_results(
        remove_repeated_words(documents_df, sizing=sizing)
    ) == expected_word_results(rows)
    assert collect_results(
        remove_repeated_bytes(documents_df, sizing=sizing)
    ) == expected_byte_results(rows)


@pytest.mark.parametrize("window", [1, 3, 13, 100])
def test_dedup_matches_brute_force_across_window_lengths(spark, window):
    rows = make_overlapping_documents() + [
        (600, generate_text(150, 0)),
        (601, generate_text(160, 0)),
    ]
    documents_df = make_documents_df(spark, rows)
    assert collect_results(
        remove_repeated_words(documents_df, window, SIZING_CONFIGS[1])
    ) == expected_word_results(rows, window)
    assert collect_results(
        remove_repeated_bytes(documents_df, window, SIZING_CONFIGS[1])
    ) == expected_byte_results(rows, window)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_dedup_handles_edge_cases(spark, rows):
    documents_df = make_documents_df(spark, rows)
    assert collect_results(
        remove_repeated_words(documents_df)
    ) == expected_word_results(rows)
    assert collect_results(
        remove_repeated_bytes(documents_df)
    ) == expected_byte_results(rows)


def test_query_digests_match_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for query, size_column, expected in (
        (queries.substring_dedup, "n_words", expected_word_results(rows)),
        (queries.suffix_array_dedup, "n_bytes", expected_byte_results(rows)),
    ):
        result_df = query(spark, data_dir).select(
            "doc_id", size_column, "n_removed", "n_spans", "kept_sha256"
        )
        for row, (doc_id, length, spans, deduplicated) in zip(
            sorted(result_df.collect()), sorted(expected)
        ):
            digest = hashlib.sha256(
                deduplicated.encode() if isinstance(deduplicated, str) else deduplicated
            ).hexdigest()
            assert row == (
                doc_id,
                length,
                sum(end - start for start, end in spans),
                len(spans),
                digest,
            )
        assert result_df.count() == len(rows)


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    sequence = arrays.factorize(np.random.default_rng(0).zipf(1.5, 20_000))
    tree = WaveletTree(sequence)
    probabilities = np.bincount(sequence) / len(sequence)
    assert (
        tree.size_in_bits / len(sequence)
        < -(probabilities * np.log2(probabilities)).sum() + 1.5
    )
    symbols = sequence[::97]
    ends = np.arange(0, 20_000, 97)[::-1]
    expected = [(sequence[:end] == symbol).sum() for symbol, end in zip(symbols, ends)]
    assert tree.rank(symbols, ends[None].copy()).tolist() == [expected]


def to_padded_matrix(rows):
    return np.array([[*row, *[0] * (14 - len(row))] for row in rows])


def symbol_rows_strategy(alphabet_size):
    return st.lists(
        st.lists(st.integers(1, alphabet_size), max_size=14), min_size=1, max_size=6
    )


@settings(deadline=None)
@given(symbol_rows_strategy(3), symbol_rows_strategy(4), st.integers(0, 700))
def test_matching_statistics_return_longest_earlier_matches(
    texts, patterns, pattern_start
):
    texts = [[1, 2, 3], *texts]
    index = FmIndex(to_padded_matrix(texts), 100 * np.arange(len(texts)))
    statistics = index.matching_statistics(
        to_padded_matrix(patterns), np.full(len(patterns), pattern_start)
    )
    suffixes = {
        100 * n + offset: text[offset:]
        for n, text in enumerate(texts)
        for offset in range(len(text))
    }

    def longest_match_length(pattern_suffix, cutoff):
        earlier_suffixes = [
            suffix for position, suffix in suffixes.items() if position < cutoff
        ]
        lengths = range(len(pattern_suffix) + 1)
        return max(
            (
                n
                for n in lengths
                for suffix in earlier_suffixes
                if suffix[:n] == pattern_suffix[:n]
            ),
            default=0,
        )

    expected = [
        [
            longest_match_length(row[offset:], pattern_start + offset)
            for offset in range(len(row))
        ]
        for row in patterns
    ]
    assert (statistics == to_padded_matrix(expected)).all()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 30, b"\x80"]), max_size=30
    ),
    st.integers(1, 50),
    st.integers(1, 24),
)
def test_deep_shallow_suffix_sort_matches_python_sort(fragments, depth, shallow_depth):
    text = b"".join(fragments) + b"z" * depth
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text, np.uint8)
    ranks = suffix_ranks(data, np.arange(len(prefixes)), depth, shallow_depth)
    assert ranks.tolist() == list(map(sorted(prefixes).index, prefixes))
