"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and makes executor loss
cheap to recover from. The joins read materialized tables on both sides, which lets adaptive query
execution (AQE) handle skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``source`` to ``target`` edges to resolve each source to its terminal node.

    Sources must be unique. Returns ``source``, the terminal ``target`` and the number of ``hops``;
    the last two are null for a path that enters a cycle.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths. It is safe to
    stop when an iteration resolves nothing, because any unresolved finite path would pass through
    a node whose own path is just short enough to resolve in that iteration.
    """
    paths = materialize(
        edges.selectExpr("source", "target", "1L AS hops", "false AS ended")
    )
    step_results: list[DataFrame] = []
    while True:
        unresolved_paths = paths.where("NOT ended")
        all_paths = reduce(
            DataFrame.union,
            (df.where("ended") for df in step_results),
            unresolved_paths,
        )
        next_paths = all_paths.toDF("target", "next_target", "next_hops", "next_ended")
        paths, metrics = materialize_with_metrics(
            unresolved_paths.join(next_paths, "target", "left").selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            ),
            F.expr("count_if(ended) AS ended"),
        )
        step_results.append(paths)
        if metrics["ended"] in (0, metrics["row_count"]):
            break
    final_paths = reduce(
        DataFrame.union, (df.where("ended") for df in step_results[:-1]), paths
    )
    return final_paths.selectExpr(
        "source", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )


def _map_to_min_neighbour(edges: DataFrame, edge_count: int, step: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    min_neighbour_expr = f"min_by(neighbour, struct(xxhash64(neighbour, {step}), neighbour)) AS component"
    return neighbours.groupBy("node").agg(F.expr(min_neighbour_expr))


def connected_components(
    edges: DataFrame,
    merge_fn: Callable[[DataFrame, int, int], DataFrame] = _map_to_min_neighbour,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its connected ``component``.

    A component is identified by one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node maps to the node with
    the smallest hash among itself and its neighbours. The graph shrinks by a constant fraction per
    iteration, and neighbours are only ever aggregated, never collected.

    A custom ``merge_fn`` may assign each node any ``component`` it is connected to in that step.
    """
    mappings: list[DataFrame] = []
    edges, metrics = materialize_with_metrics(edges.select("a", "b"))
    for step in count():
        mappings.append(materialize(merge_fn(edges, metrics["row_count"], step)))
        edges, metrics = materialize_with_metrics(
            edges.join(mappings[-1].toDF("a", "to_a"), "a")
            .join(mappings[-1].toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
            .distinct()
        )
        if not metrics["row_count"]:
            break

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return earlier.join(
            later.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")

    return reduce(compose_mappings, reversed(mappings))
