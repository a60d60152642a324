"""Test greedy string tiling against a reference, and both benchmark join strategies."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitlake.llm import queries
from orbitlake.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_leaks,
)
from orbitlake.llm.tiling import greedy_tiles
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "search",
    [ContaminationSettings(), ContaminationSettings(max_broadcast_tokens=-1)],
    ids=["small", "large"],
)


def reference_greedy_tiling(item, document, min_length):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        longest_match = (0, 0, min_length - 1)
        for a, b in itertools.product(range(len(item)), range(len(document))):
            pairs = zip(item[a:], document[b:])
            length = len(
                list(itertools.takewhile(lambda pair: pair[0] == pair[1], pairs))
            )
            longest_match = (
                (a, b, length) if length > longest_match[2] else longest_match
            )
        a, b, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        item[a : a + length], document[b : b + length] = ["item"] * length, [
            "text"
        ] * length


TOKEN_ARRAY_STRATEGY = st.lists(
    st.sampled_from([[0], [1], [2], [0] * 7, [0, 1, 2] * 4]), max_size=9
).map(lambda runs: np.array(sum(runs, []), np.uint64))


@settings(deadline=None, max_examples=200)
@given(TOKEN_ARRAY_STRATEGY, TOKEN_ARRAY_STRATEGY, st.integers(1, 6))
def test_greedy_tiles_match_reference(item, document, min_length):
    assert greedy_tiles(item, document, min_length) == reference_greedy_tiling(
        item, document, min_length
    )


def test_item_in_long_repetitive_text_matches_as_one_tile():
    item = np.array([7] * 60 + [8], np.uint64)
    document = np.full(500_000, 7, np.uint64)
    document[-1] = 8
    assert greedy_tiles(item, document, 5) == [(0, 500_000 - 61, 61)]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "0 AS tokens"
    )


def collect_leak_coverage(leaks_df):
    rows = leaks_df.orderBy("doc_id").collect()
    return [[(leak.item_id, leak.coverage) for leak in row.leaks] for row in rows]


@PARAMETRIZE_JOIN_STRATEGIES
def test_coverage_is_robust_to_reordering_and_reformatting(spark, search):
    words = generate_text(40, 1).split()
    chunks = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    texts = [
        f"{generate_text(9, 2)} {generate_text(40, 1)} {generate_text(9, 3)}",
        " filler ".join(reversed(chunks)).upper().replace(" ", "—, "),
        generate_text(20, 1),
        generate_text(19, 1),
        " and ".join([generate_text(12, 1)] * 9),
        " ".join(random.Random(0).sample(words, 40)),
        " x ".join(" ".join(words[start : start + 4]) for start in range(0, 40, 4)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(7, generate_text(40, 1)), (8, generate_text(40, 8))]
    )
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df, search
    )
    assert collect_leak_coverage(leaks_df) == [
        [(7, 1.0)],
        [(7, 1.0)],
        [(7, 0.5)],
        [],
        [],
        [],
        [],
    ]
    assert leaks_df.filter("doc_id = 0").first().leaks[0].tiles == [(0, 9, 40)]


@PARAMETRIZE_JOIN_STRATEGIES
def test_shared_template_counts_towards_coverage(spark, search):
    template = generate_text(10, 1)
    rows = [(n, f"{template} {generate_text(20, 100 + n)}") for n in range(30)] + [
        (99, f"{template} end")
    ]
    texts = [
        f"{generate_text(5, 103)} x {template}",
        f"{generate_text(4, 103)} x {template}",
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, rows),
        search,
    )
    assert collect_leak_coverage(leaks_df) == [
        [(3, 0.5), (99, 10 / 11)],
        [(99, 10 / 11)],
    ]


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_case_documents_and_benchmark_items(spark, search):
    rows = [(1, None), (2, ""), (3, "again again"), (None, generate_text(30, 906))]
    benchmark_df = make_benchmark_df(spark, rows + [(4, generate_text(30, 900))] * 2)
    docs_df = make_documents_df(spark, make_edge_case_documents())
    leaks_df = find_leaks(docs_df, benchmark_df, search).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    expected = {(-(2**63), 4): 1, (905, 4): 1, (906, None): 2, (None, None): 1}
    assert Counter(leaks_df.collect()) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == docs_df.count() - 5


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(9, 1))])
    benchmark_df = make_benchmark_df(spark, [(1, generate_text(9, 1))])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


def test_flags_exactly_the_recorded_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    items = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    results = queries.benchmark_decontamination(spark, data_dir).collect()
    assert len(results) == len(documents)
    assert {row.doc_id for row in results if row.contaminated} == expected_ids != set()
