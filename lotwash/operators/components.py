"""Connected components by randomised contraction.

Each iteration merges every node into its minimum neighbour under a new random ordering, which
shrinks the graph by a constant factor regardless of its diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each task also contracts whole components
within its own chunk of edges, so few iterations are needed in practice.
"""

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.operators.lookup import lookup
from lotwash.shipping import ship_package
from lotwash.workspace import Measured, measure

# Target number of edges that a task processes per chunk.
LINKS_AT_ONCE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for all nodes in an edge list of two bigint id columns.

    Each component is identified by the id of one of its nodes.
    """
    return connected_components_with_size(edges_df).frame


def connected_components_with_size(edges_df: DataFrame) -> Measured:
    """Return ``connected_components`` with the result's size statistics, for join planning."""
    ship_package(edges_df.sparkSession)
    rng = random.Random(0)
    remaining_df = _deduplicate_edges(edges_df.toDF("a", "b"))
    mappings: list[Measured] = []
    while True:
        find_representatives = partial(
            _find_local_representatives, rng.getrandbits(64) | 1, LINKS_AT_ONCE
        )
        merged = measure(
            remaining_df.mapInArrow(
                find_representatives, "node long, leader long, precedence long"
            )
            .groupBy("node")
            .agg(
                F.expr("min_by(leader, precedence) AS leader"),
                F.expr("min(leader) != max(leader) AS disputed"),
            ),
            n_disputed="count_if(disputed)",
        )
        representatives = merged.viewed(merged.frame.select("node", "leader"))
        mappings.append(representatives)
        # Converged: if all chunks give each node the same representative, no edges remain to contract.
        if not merged.metrics["n_disputed"]:
            break
        partly_contracted_df = measure(
            _replace_with_representatives(remaining_df, "a", representatives).distinct()
        ).frame
        remaining_df = _deduplicate_edges(
            _replace_with_representatives(
                partly_contracted_df, "b", representatives
            ).where("a != b")
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = measure(
            _replace_with_representatives(mapping.frame, "leader", components)
        )
    return components.renamed("node", "component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and coalesce, since larger partitions let tasks merge more."""
    distinct_edges = measure(
        edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    return distinct_edges.frame.coalesce(distinct_edges.n_rows // LINKS_AT_ONCE + 1)


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: Measured
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup_table = representatives.renamed(column, "_leader")
    replaced_df = lookup(df, lookup_table, [column]).withColumn(
        column, F.coalesce("_leader", column)
    )
    return replaced_df.select(df.columns)


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node below ``n_nodes``, return the smallest node reachable via edges ``a``-``b``."""
    parent = np.arange(n_nodes)
    while (parent[a] != parent[b]).any():
        min_root = np.minimum(parent[a], parent[b])
        max_root = np.maximum(parent[a], parent[b])
        np.minimum.at(parent, max_root, min_root)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _find_local_representatives(
    multiplier: int, links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the first node, in random order, reachable within its chunk of edges.

    The random order comes from multiplying by an odd number, which permutes the 64-bit ids.
    """
    for edges in _loads(batches, links_at_once):
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        permuted_ids = (endpoints.view(np.uint64) * np.uint64(multiplier)).view(
            np.int64
        )
        precedence, first_index, inverse = np.unique(
            permuted_ids, return_index=True, return_inverse=True
        )
        roots = min_reachable_nodes(*np.split(inverse, 2), len(precedence))
        nodes = endpoints[first_index]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "precedence": precedence[roots]}
        )


def _loads(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
