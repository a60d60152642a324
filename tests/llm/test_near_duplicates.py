"""Test BagMinHash against exact weighted Jaccard, and clustering against an all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orbitlake.llm import arrays
from orbitlake.llm.bag_minhash import Bags, compute_signatures
from orbitlake.llm.components import connected_components
from orbitlake.llm.near_duplicates import (
    NearDuplicateSettings,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def bag_of(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [2]),
        ([3, 1, 7], [5, 1, 6]),
        ([1000, 1, 0], [700, 30, 2]),
        ([100_000], [81_000]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    trials, signature_size = 200, 64
    weights = np.tile(np.array([left, right]), (trials, 1))
    elements = (
        np.arange(trials * len(left), dtype=np.uint64)
        .reshape(trials, -1)
        .repeat(2, axis=0)
    )
    nonzero = weights > 0
    bags = Bags(
        arrays.mix64(elements[nonzero] + 1),
        weights[nonzero],
        arrays.lengths_to_offsets(nonzero.sum(axis=1)),
    )
    signatures = compute_signatures(bags, signature_size)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact_jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    expected_std = (exact_jaccard * (1 - exact_jaccard) / signature_size) ** 0.5
    assert match_rates.mean() == pytest.approx(
        exact_jaccard, abs=4 * expected_std / trials**0.5
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.25)


def test_signature_is_independent_of_batch():
    texts = pa.array(
        ["", "a", "again " * 99, *(generate_text(n * 7, n) for n in range(100))]
    )
    batch_signatures = compute_signatures(Bags.of(texts, 5), 160)
    for row in (0, 1, 2, 50, 102):
        assert (
            compute_signatures(Bags.of(texts[row : row + 1], 5), 160)
            == batch_signatures[row]
        ).all()


def test_exact_similarities_match_reference():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)]
    bags = Bags.of(pa.array(texts), 5)
    rows = np.arange(30)
    expected = np.array([[jaccard(bag_of(a), bag_of(b)) for b in texts] for a in texts])
    assert (bags.similarity_matrix(rows) == expected).all()
    assert (
        bags.paired_similarity(bags.take(rows[::-1])) == expected[rows, rows[::-1]]
    ).all()


def test_connected_components_of_path_and_star_graphs(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    nodes = random.Random(3).sample(range(-200, 200), 300)
    edges = [
        *itertools.pairwise(nodes[:100]),
        *((n, nodes[100]) for n in nodes[100:250]),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert {node: roots.get(node, node) for node in nodes} == find_connected_components(
        nodes, edges
    )


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateSettings(),
        NearDuplicateSettings(tile_documents=9, max_broadcast_ids=0),
    ],
)
def test_clusters_match_all_pairs_reference(spark, settings):
    rng = random.Random(4)
    boilerplate = generate_text(70, 1)
    texts = [
        apply_random_edits(generate_text(90, 2), rng.randrange(6), rng)
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng.randrange(5, 30), 100 + n)}"
        for n in range(50)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(text, 1, rng),
        initial=generate_text(80, 3),
    )
    texts += [generate_text(40, 200 + n % 20) for n in range(30)] + [
        "echo " * n for n in (50, 60, 200)
    ]
    rng.shuffle(texts)
    bags = list(map(bag_of, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if jaccard(bags[a], bags[b]) >= 0.8]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), settings
    )
    assert dict(clusters_df.collect()) == find_connected_components(
        range(len(texts)), edges
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    boundary_docs = [
        (1, generate_text(104, 1)),
        (2, generate_text(84, 1)),
        (3, generate_text(104, 3)),
        (4, generate_text(83, 3)),
    ]
    docs_df = make_documents_df(
        spark,
        boundary_docs
        + make_edge_case_documents()
        + [(999, generate_text(199_000, 905))],
    )
    duplicate_to_cluster = {2: 1, 902: 901, 903: 901, 999: 905}
    doc_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
    actual = Counter(map(tuple, cluster_near_duplicates(docs_df).collect()))
    assert actual == Counter(
        (doc_id, duplicate_to_cluster.get(doc_id, doc_id)) for doc_id in doc_ids
    )

    deduplicated_df = deduplicate_by_cluster(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter(set(doc_ids) - set(duplicate_to_cluster)) + Counter([None])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_deduplication_handles_empty_input(spark):
    assert deduplicate_by_cluster(make_documents_df(spark, [])).isEmpty()
