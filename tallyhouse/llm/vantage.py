"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node splits its fingerprints at their median distance from a vantage point. By the triangle
inequality, matches within radius r of a fingerprint at distance d from that point lie between
d - r and d + r, so branches outside that range are pruned. A tree built on a sample assigns each
fingerprint to a primary shard, where it is a "resident", and replicates it as a probe ("visitor")
to other shards that its search radius overlaps. Each shard builds a local tree over its residents
and streams the probes through it.

Sampling only affects shard balance; the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.forests import spanning_forest
from tallyhouse.sources.scratch import materialize_with_metrics

FINGERPRINTS_PER_SHARD = 1 << 20

_MIN_SHARDS = 16
_SAMPLED_PER_SHARD = 64
_FINGERPRINTS_PER_LEAF = 128
_SEARCH_BATCH_SIZE = 4096

Pairs = tuple[np.ndarray, np.ndarray]


def find_pairs_within_distance(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    spanning: bool = False,
    shard_fingerprints: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct fingerprints within ``max_distance`` exactly once.

    Values are read from the long column ``fingerprint``. With ``spanning``, tasks reduce their
    pairs to spanning forests with the same connected components, so the output for a dense cluster
    grows linearly with its size instead of quadratically.
    """
    non_null_df = fingerprints.select("fingerprint").dropna()
    distinct_df, metrics = materialize_with_metrics(non_null_df.distinct())
    depth = _tree_depth(max(_MIN_SHARDS, metrics["row_count"] / shard_fingerprints))
    fraction = min(1.0, (_SAMPLED_PER_SHARD << depth) / max(metrics["row_count"], 1))
    sample = distinct_df.where(
        F.xxhash64("fingerprint") / 2.0**64 + 0.5 <= fraction
    ).toArrow()
    routing_tree = VantageTree.grow(_as_uint64(sample["fingerprint"]), depth)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in _split_into_batches(_as_uint64(batch["fingerprint"])):
                indices, shard_ids = routing_tree.overlapping(values, max_distance)
                primary_ids = routing_tree.home(values)[indices]
                mask = _is_build_side(shard_ids, primary_ids)
                yield pa.record_batch(
                    [
                        shard_ids[mask],
                        (shard_ids != primary_ids)[mask],
                        values[indices[mask]].view(np.int64),
                    ],
                    ["shard", "visitor", "fingerprint"],
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe), runs in groupby(
            _iter_shard_runs(batches), key=lambda run: run[0]
        ):
            chunks = (values for _, values in runs)
            if not is_probe:
                shard = _Shard(np.concatenate(list(chunks)), max_distance)
                chunks = [shard.residents]
            for values in (
                batch for chunk in chunks for batch in _split_into_batches(chunk)
            ):
                matches = shard.pairs(values, resident=not is_probe)
                for a, b in [_merge_spanning_forests(matches)] if spanning else matches:
                    yield pa.record_batch(
                        [a.view(np.int64), b.view(np.int64)], ["a", "b"]
                    )

    num_partitions = min(
        1 << depth,
        int(distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        distinct_df.mapInArrow(
            route_to_shards, "shard int, visitor boolean, fingerprint long"
        )
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(search_partition, "a long, b long")
    )


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Node n has inner child 2n and outer child 2n + 1."""

    points: np.ndarray
    radii: np.ndarray
    depth: int

    @classmethod
    def grow(cls, values: np.ndarray, depth: int) -> VantageTree:
        tree = cls(
            np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int16), depth
        )
        values = np.random.default_rng(0).permutation(np.sort(values))
        nodes = np.ones(len(values), np.int32)
        for width in (1 << level for level in range(depth)):
            tree.points[nodes] = values
            flat_idx = (nodes - width) * 65 + np.bitwise_count(
                values ^ tree.points[nodes]
            )
            cum_counts = (
                np.bincount(flat_idx, minlength=width * 65)
                .reshape(width, 65)
                .cumsum(axis=1)
            )
            tree.radii[width : 2 * width] = np.abs(
                2 * cum_counts - cum_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (tree._beyond(values, nodes) > 0)
        return tree

    def home(self, values: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that each value belongs to."""
        nodes = np.ones(len(values), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond(values, nodes) > 0)
        return nodes - (1 << self.depth)

    def overlapping(self, values: np.ndarray, max_distance: int) -> Pairs:
        """Return (value index, leaf) pairs for leaves that may hold a match within the distance."""
        indices = np.arange(len(values), dtype=np.int32)
        nodes = np.ones(len(values), np.int32)
        for _ in range(self.depth):
            margin = self._beyond(values[indices], nodes)
            inner_mask = margin <= max_distance
            outer_mask = margin > -max_distance
            indices = np.concatenate([indices[inner_mask], indices[outer_mask]])
            nodes = np.concatenate([2 * nodes[inner_mask], 2 * nodes[outer_mask] + 1])
        return indices, nodes - (1 << self.depth)

    def _beyond(self, values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(values ^ self.points[nodes]) - self.radii[nodes]


class _Shard:
    """A local vantage-point index over one shard's fingerprints, which are sorted by leaf."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self._max_distance = max_distance
        self._tree = VantageTree.grow(
            fingerprints, _tree_depth(len(fingerprints) / _FINGERPRINTS_PER_LEAF)
        )
        leaves = self._tree.home(fingerprints)
        self.residents = fingerprints[np.argsort(leaves)]
        self._bounds = np.append(
            0, np.bincount(leaves, minlength=1 << self._tree.depth).cumsum()
        )

    def pairs(self, values: np.ndarray, resident: bool) -> Iterator[Pairs]:
        """Yield matches between ``values`` and the indexed fingerprints, one leaf at a time.

        With ``resident``, the search is a self-join and each pair is emitted only once.
        """
        indices, leaves = self._tree.overlapping(values, self._max_distance)
        primary_leaves = self._tree.home(values)
        if resident:
            mask = _is_build_side(leaves, primary_leaves[indices])
            indices, leaves = indices[mask], leaves[mask]
        order = np.argsort(leaves)
        for leaf, probe_idx in _split_runs(leaves[order], indices[order]):
            candidates = self.residents[self._bounds[leaf] : self._bounds[leaf + 1]]
            is_match = (
                np.bitwise_count(values[probe_idx, None] ^ candidates)
                <= self._max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_match), len(candidates))
            a = values[probe_idx[rows]]
            b = candidates[columns]
            if resident:
                dedup_mask = (primary_leaves[probe_idx[rows]] != leaf) | (a < b)
                a, b = a[dedup_mask], b[dedup_mask]
            if len(a):
                yield a, b


def _merge_spanning_forests(matches: Iterator[Pairs]) -> Pairs:
    forests = [
        np.empty((2, 0), np.uint64),
        *(spanning_forest(a, b) for a, b in matches),
    ]
    return spanning_forest(*np.concatenate(forests, axis=1))


def _is_build_side(leaves: np.ndarray, primary_leaves: np.ndarray) -> np.ndarray:
    """Return whether each leaf is the build side for values from the corresponding primary leaf.

    A leaf is always the build side for its own values. Of two different leaves, exactly one is the
    build side, alternating by parity.
    """
    return (leaves >= primary_leaves) ^ ((leaves + primary_leaves) % 2 == 1)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Split sorted rows into runs by ``(shard, visitor)``, skipping shards with only probes."""
    build_shard = None
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["visitor"].to_numpy(
            zero_copy_only=False
        )
        for key, values in _split_runs(keys, _as_uint64(batch["fingerprint"])):
            shard, is_probe = divmod(key, 2)
            build_shard = build_shard if is_probe else shard
            if shard == build_shard:
                yield (shard, is_probe), values


def _split_runs(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for start, end in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
        yield int(keys[start]), values[start:end]


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_SEARCH_BATCH_SIZE, len(values), _SEARCH_BATCH_SIZE))


def _tree_depth(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
