"""Distributed connected components for graphs that do not fit on one machine.

Large-star and small-star steps (Kiveris et al., 2014) alternate until each component is a star
centred on its minimum node. Both use only grouped minima and joins, so adjacency lists are never
collected. Between steps, each batch of edges is contracted locally, which saves most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from orbitlake.llm.skew import with_group_aggregates
from orbitlake.sources.scratch import materialise

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its component.

    `edges` has two columns of non-null ids, in either order. Self-loops and duplicate edges are
    allowed. Roots have no row of their own in the output.
    """
    # Materialise so that a task never needs two Python workers, to produce and contract edges.
    edges = materialise(edges.toDF("node", "root").distinct())
    while True:
        # Sort so that batches are deterministic across task retries.
        contracted = edges.sortWithinPartitions("root", "node").mapInArrow(
            _contract_batches, EDGE_SCHEMA
        )
        edges = materialise(contracted.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[parent[has_parent]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from contract_to_stars(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        ).to_batches()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    invalid = (F.min("root") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(invalid.alias("fault"))
        .filter("fault")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(least("node", "root"))
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "root", least=min_node
    )
    return (
        edges_with_min.filter("root > node")
        .selectExpr("root AS node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(edges, "node", "root", least=F.min("root"))
    src_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(src_node.alias("node"), col("least").alias("root"))
