"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

The index is a materialized table of vectors and their bucket in each hash table. It is searched
shard by shard, so each vector is stored once rather than once per table, and skewed buckets are
spread across all shards rather than capped. Each query retrieves candidates from its highest-ranked
buckets, and exact similarity is computed only for those candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, run_start_mask, normalize_rows
from tallyhouse.llm.cross_polytope import CrossPolytopeHash
from tallyhouse.llm.vectors import (
    VectorTable,
    as_matrix,
    top_k_per_query,
    search_result_schema,
    search_in_blocks,
)
from tallyhouse.sources.scratch import materialize

_RESULT_SCHEMA = search_result_schema(pa.float64())


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of the nonzero vectors accepted by ``VectorTable.of``. It may be empty."""

    vectors: VectorTable
    family: CrossPolytopeHash

    @classmethod
    def build(cls, df: DataFrame, tables: int = 24, seed: int = 0) -> NeighbourIndex:
        vectors = VectorTable.of(df, nonzero=True)
        family = CrossPolytopeHash.draw(vectors.dimension, tables, seed)

        @F.arrow_udf("array<int>")
        def assign_buckets(embeddings: pa.Array) -> pa.Array:
            bucket_ids = family.buckets(
                _normalize_embeddings(embeddings, family.dimension)
            )
            return pa.array(list(bucket_ids.astype(np.int32)), pa.list_(pa.int32()))

        hashed_df = materialize(
            vectors.rows.withColumn("buckets", assign_buckets("embedding"))
        )
        return cls(replace(vectors, rows=hashed_df), family)

    def probes_for(self, recall: float, k: int, sample_rows: int = 256) -> int:
        """Estimate the minimum number of probes per table needed to reach the given recall@k.

        Recall is measured against brute force for ``sample_rows`` indexed rows, sampled by hash.
        """
        index_df, family = self.vectors.rows, self.family
        sample = VectorTable.of(
            index_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows)
        )
        ground_truth_df = materialize(_brute_force_search(sample, self.vectors, k))
        pairs = (
            index_df.select("vec_id", "buckets")
            .join(F.broadcast(ground_truth_df), "vec_id")
            .join(
                F.broadcast(sample.rows.withColumnRenamed("vec_id", "query_id")),
                "query_id",
            )
            .toArrow()
        )
        required_probes = [
            family.probes_needed(family.projections(query_vector[None])[0], buckets)
            for query_vector, buckets in zip(
                _normalize_embeddings(pairs["embedding"], family.dimension),
                as_matrix(pairs["buckets"], family.tables, np.int64),
                strict=True,
            )
        ]
        return int(np.quantile(required_probes or [1], recall, method="higher"))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's approximate top k: ``query_id, rank, vec_id, score``.

        ``score`` is the exact cosine similarity. The row with the query's own id is excluded, and
        ties go to the smaller id. If a shard yields fewer than k rows, more buckets are probed, so
        all rows are returned when there are at most k.
        """
        query_table = VectorTable.of(queries, nonzero=True)
        family = self.family
        dimension = max(query_table.dimension, family.dimension)

        def probe_shard(query_block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
            shard_vectors = _ShardVectors(shard, dimension)
            hash_tables = _ShardHashTables(
                as_matrix(shard["buckets"], family.tables, np.int64), family
            )
            query_ids = query_block["vec_id"].to_numpy()
            query_vectors = _normalize_embeddings(query_block["embedding"], dimension)
            projections = (
                projection
                for batch in family.in_parts(query_vectors)
                for projection in family.projections(batch)
            )
            for query_id, query_vector, projection in zip(
                query_ids, query_vectors, projections, strict=True
            ):
                yield shard_vectors.nearest(
                    query_id,
                    query_vector,
                    k,
                    hash_tables.candidates(projection, probes, k + 1),
                )

        return top_k_per_query(
            search_in_blocks(query_table, self.vectors, probe_shard, _RESULT_SCHEMA), k
        )


def find_exact_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find the exact top k by brute force, equivalent to ``NeighbourIndex.search`` at recall 1."""
    return _brute_force_search(
        VectorTable.of(queries, nonzero=True),
        VectorTable.of(candidates, nonzero=True),
        k,
    )


def _brute_force_search(
    queries: VectorTable, candidates: VectorTable, k: int
) -> DataFrame:
    dimension = max(queries.dimension, candidates.dimension)

    def scan_shard(query_block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        shard_vectors = _ShardVectors(shard, dimension)
        query_vectors = _normalize_embeddings(query_block["embedding"], dimension)
        for query_id, query_vector in zip(
            query_block["vec_id"].to_numpy(), query_vectors, strict=True
        ):
            yield shard_vectors.nearest(query_id, query_vector, k, slice(None))

    return top_k_per_query(
        search_in_blocks(queries, candidates, scan_shard, _RESULT_SCHEMA), k
    )


class _ShardHashTables:
    """One shard's hash tables, stored as row indices sorted by table and bucket."""

    def __init__(self, buckets: np.ndarray, family: CrossPolytopeHash):
        self._family = family
        self._row_count = len(buckets)
        self._firsts = np.arange(family.tables) * family.buckets_per_table
        keys = (buckets + self._firsts).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order // family.tables

    def candidates(
        self, projections: np.ndarray, probes: int, min_candidates: int
    ) -> np.ndarray:
        """Return the row indices in a query's probed buckets.

        Increases the probe count until ``min_candidates`` rows are found, falling back to a full
        scan once that is cheaper.
        """
        while (
            len(row_indices := self._rows_in(self._family.probes(projections, probes)))
            < min_candidates
        ):
            if probes >= self._row_count:
                return np.arange(self._row_count)
            probes *= 4
        return row_indices

    def _rows_in(self, probes: np.ndarray) -> np.ndarray:
        keys = np.sort(probes + self._firsts[:, None]).ravel()
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        row_indices = np.sort(self._rows[concat_ranges(starts, ends - starts)])
        return row_indices[run_start_mask(row_indices)]


class _ShardVectors:
    """One shard's normalized vectors, sorted by id."""

    def __init__(self, shard: pa.Table, dimension: int):
        self._ids = shard["vec_id"].to_numpy()
        self._units = _normalize_embeddings(shard["embedding"], dimension)

    def nearest(
        self,
        query_id: int,
        query_vector: np.ndarray,
        k: int,
        candidates: np.ndarray | slice,
    ) -> tuple:
        # Unlike matmul, einsum rounds every row the same way, so identical vectors tie exactly.
        ids = self._ids[candidates]
        scores = np.einsum("rd,d->r", self._units[candidates], query_vector)
        indices = np.flatnonzero(ids != query_id)
        if len(indices) > k:
            indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
        top_k = indices[np.argsort(-scores[indices], kind="stable")[:k]]
        return np.full(len(top_k), query_id), ids[top_k], scores[top_k]


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """L2-normalize embeddings, first scaling by a power of two to avoid overflow when squaring."""
    matrix = as_matrix(embeddings, dimension)
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )
