"""Exact top-k search by integer inner product, using distributed histogram-based radix selection.

Every query is scored against every candidate, but the full score matrix is never shuffled. In each
round, the shards emit histograms of the next few bits of the scores that could still be a query's
kth highest. The merged histograms determine those bits. Once the kth score is fully resolved, a
final pass selects the rows above it and enough tied rows to reach k. Between rounds, the state per
query is just the resolved prefix and the number of results still needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.vectors import (
    VectorTable,
    as_matrix,
    top_k_per_query,
    search_result_schema,
    search_in_blocks,
    query_slices,
)
from tallyhouse.sources.scratch import materialize

_LONG_BITS = 63
_HISTOGRAM_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "bin": pa.int64(), "scores": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if x is not finite.

    The results stay doubles, which represent them exactly even where a long would overflow.
    """

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        overflow_error = F.raise_error(
            F.lit("a scaled component does not fit a double")
        )
        return (
            F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
            .when(F.abs(scaled) < math.inf, scaled)
            .when(F.abs(x.cast("double")) < math.inf, overflow_error)
        )

    return F.transform(embedding, quantize_component)


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, bits_per_round: int = 10
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must hold integer-valued vectors. A query is not scored against the candidate with
    the same id, and ties go to the smaller id. See ``VectorTable.of`` for how rows are filtered.
    A score that overflows 64 bits fails the job with an error naming both ids. The result is empty
    if either input is empty.
    """
    query_table = VectorTable.of(queries)
    candidate_table = VectorTable.of(candidates)
    # By the Cauchy-Schwarz inequality, the product of the norms bounds every score's magnitude.
    score_bound = _max_norm(query_table) * _max_norm(candidate_table) * 1.001
    size_bits = (
        math.ceil(score_bound).bit_length()
        if score_bound < 2**_LONG_BITS
        else _LONG_BITS
    )
    scorer = _Scorer(max(query_table.dimension, candidate_table.dimension), size_bits)

    state = query_table.rows.withColumns(
        {"prefix": F.lit(0).cast("long"), "missing": F.lit(k)}
    )
    for remaining_bits in range(scorer.size_bits + 1, 0, -bits_per_round):
        bits = min(bits_per_round, remaining_bits)
        histograms = search_in_blocks(
            replace(query_table, rows=state),
            candidate_table,
            scorer.histograms(remaining_bits, bits),
            _HISTOGRAM_SCHEMA,
        )
        state = materialize(_refine_prefixes(state, histograms, bits))
    matches = search_in_blocks(
        replace(query_table, rows=state),
        candidate_table,
        scorer.select,
        search_result_schema(pa.int64()),
    )
    return top_k_per_query(matches, k)


def _max_norm(vectors: VectorTable) -> float:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return math.sqrt(vectors.rows.agg(F.max(squared_norm)).first()[0] or 0)


def _refine_prefixes(state: DataFrame, histograms: DataFrame, bits: int) -> DataFrame:
    """Append the kth score's bin to ``prefix`` and deduct rows in higher bins from ``missing``."""
    bin_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    kth_bins = (
        histograms.groupBy("vec_id", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bin_window) - F.col("scores"))
        .join(state.select("vec_id", "missing"), "vec_id")
        .where("above < missing")
        .groupBy("vec_id")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return state.join(kth_bins, "vec_id").select(
        "vec_id",
        "embedding",
        (F.shiftleft("prefix", bits) + F.col("bin")).alias("prefix"),
        (F.col("missing") - F.col("above")).alias("missing"),
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores a query block against a shard, adding ``2 ** size_bits`` to make scores unsigned."""

    dimension: int
    size_bits: int

    def histograms(self, remaining_bits: int, bits: int):
        def compute_histograms(block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
            for batch, scores, non_self_mask in self._scores(block, shard):
                query_idx, row_idx = np.nonzero(
                    non_self_mask & (scores >> remaining_bits == _get_prefixes(batch))
                )
                next_bits = (
                    scores[query_idx, row_idx] >> (remaining_bits - bits)
                    & (1 << bits) - 1
                )
                flat_idx = query_idx << bits | next_bits.astype(np.int64)
                counts = np.bincount(flat_idx, minlength=len(batch) << bits).reshape(
                    len(batch), -1
                )
                # The global kth score is at least this shard's kth, so lower bins are not emitted.
                count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
                query_idx, bins = np.nonzero(
                    (counts > 0) & (count_above < _get_column_vector(batch, "missing"))
                )
                yield batch["vec_id"].to_numpy()[query_idx], bins, counts[
                    query_idx, bins
                ]

        return compute_histograms

    def select(self, block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        candidate_ids = shard["vec_id"].to_numpy()
        for batch, scores, non_self_mask in self._scores(block, shard):
            kth_score = _get_prefixes(batch)
            above = non_self_mask & (scores > kth_score)
            tied = non_self_mask & (scores == kth_score)
            # Rows are sorted by id, so only the first tied rows can make the top k.
            selected = above | tied & (
                tied.cumsum(axis=1) <= _get_column_vector(batch, "missing")
            )
            query_idx, row_idx = np.nonzero(selected)
            signed_scores = (scores[query_idx, row_idx] - (1 << self.size_bits)).view(
                np.int64
            )
            yield batch["vec_id"].to_numpy()[query_idx], candidate_ids[
                row_idx
            ], signed_scores

    def _scores(self, block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        """Yield each query batch with its score matrix and a mask that excludes self-matches."""
        # Matrix multiplication is much faster on doubles, and exact for sums of up to 53 bits.
        dtype = np.float64 if self.size_bits <= 53 else np.int64
        candidate_matrix = self._matrix(shard, dtype)
        candidate_ids = shard["vec_id"].to_numpy()
        norms = self._norms(shard) if self.size_bits == _LONG_BITS else None
        for batch in query_slices(block, shard):
            products = (self._matrix(batch, dtype) @ candidate_matrix.T).astype(
                np.int64
            )
            non_self_mask = _get_column_vector(batch, "vec_id") != candidate_ids
            if norms is not None:
                may_overflow = np.outer(self._norms(batch), norms) >= 2.0 ** (
                    _LONG_BITS - 1
                )
                for query_idx, row_idx in np.argwhere(non_self_mask & may_overflow):
                    products[query_idx, row_idx] = _checked_score(
                        batch.slice(query_idx, 1), shard.slice(row_idx, 1)
                    )
            yield batch, products.view(np.uint64) + (1 << self.size_bits), non_self_mask

    def _matrix(self, table: pa.Table, dtype: type) -> np.ndarray:
        # A component that overflows a long is either multiplied by a zero vector or has its scores
        # recomputed with an overflow check.
        with np.errstate(invalid="ignore"):
            return as_matrix(table["embedding"], self.dimension, dtype)

    def _norms(self, table: pa.Table) -> np.ndarray:
        """Compute L2 norms, clipping components to the range of a long to keep the norms finite."""
        magnitudes = np.abs(self._matrix(table, np.float64))
        return np.linalg.norm(np.minimum(magnitudes, 2.0**_LONG_BITS), axis=1)


def _checked_score(query: pa.Table, candidate: pa.Table) -> int:
    """Score two single-row tables with arbitrary precision, raising on 64-bit overflow."""
    (query_row,), (candidate_row,) = query.to_pylist(), candidate.to_pylist()
    score = sum(
        int(x) * int(y)
        for x, y in zip(query_row["embedding"], candidate_row["embedding"])
    )
    if not -(2**_LONG_BITS) <= score < 2**_LONG_BITS:
        pair = f"{query_row['vec_id']} and {candidate_row['vec_id']}"
        raise OverflowError(f"the score of vectors {pair} does not fit 64 bits")
    return score


def _get_prefixes(table: pa.Table) -> np.ndarray:
    return _get_column_vector(table, "prefix").astype(np.uint64)


def _get_column_vector(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()[:, None]
