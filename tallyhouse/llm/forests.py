"""Connected components over 64-bit node ids, contracted as far as possible within each task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components

EDGES_PER_TASK = 1 << 20


def find_connected_components(
    links: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative of its ``component``.

    Each step hash-partitions the edges, about ``task_links`` per task. A node merges into the
    lowest-hash node reachable from it within any task, which converges in far fewer steps than
    merging into a direct neighbour.
    """

    def merge_nodes(edges: DataFrame, edge_count: int, step: int) -> DataFrame:
        partition_id = F.pmod(
            F.xxhash64("a", "b"), F.lit(max(1, math.ceil(edge_count / task_links)))
        )
        hash_columns = {
            f"lot_{endpoint}": F.xxhash64(endpoint, F.lit(step)) for endpoint in "ab"
        }
        return (
            edges.withColumns({"part": partition_id, **hash_columns})
            .groupBy("part")
            .applyInArrow(_find_component_roots, "node long, root long, lot long")
            .groupBy("node")
            .agg(F.expr("min_by(root, struct(lot, root)) AS component"))
        )

    return connected_components(links, merge_nodes)


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the smallest node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = _find_roots(endpoints, len(nodes))
    is_child = roots != np.arange(len(nodes))
    return nodes[roots[is_child]], nodes[is_child]


def _find_component_roots(links: pa.Table) -> pa.Table:
    nodes, hashes = (
        np.concatenate([links[f"{prefix}{endpoint}"] for endpoint in "ab"])
        for prefix in ("", "lot_")
    )
    nodes, first_indices, endpoints = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    roots = hash_order[_find_roots(np.argsort(hash_order)[endpoints], len(nodes))]
    return pa.table(
        {
            "node": nodes[hash_order],
            "root": nodes[roots],
            "lot": hashes[first_indices[roots]],
        }
    )


def _find_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node index reachable from each node.

    ``endpoints`` lists the source of every edge, followed by the destination of every edge.
    """
    roots = np.arange(node_count)
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
