"""Shared vector search utilities: input cleaning and blocked search over all candidates.

A vector table has an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
Rows are hash-partitioned into shards by id, so duplicate vectors cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.scratch import materialize_with_metrics

# Approximate sizes, in vector components, of the candidate shard and query block held by one task.
COMPONENTS_PER_SHARD = 1 << 22
BLOCK_COMPONENTS = 1 << 20

_MIN_SHARDS = 6
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class VectorTable:
    """A materialized table of valid vectors, with its row count and maximum dimension."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, df: DataFrame, nonzero: bool = False) -> VectorTable:
        """Build a table, dropping rows with a null id, null vector or null or non-finite component.

        With ``nonzero``, zero vectors are dropped too. Rows are deduplicated by id, keeping the
        lexicographically smallest vector. Shorter vectors are treated as zero-padded.
        """
        is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
        valid_df = df.where(F.col("vec_id").isNotNull() & is_finite)
        if nonzero:
            valid_df = valid_df.where(F.exists("embedding", lambda x: x != 0))
        rows, metrics = materialize_with_metrics(
            valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
                F.min("embedding").alias("embedding")
            ),
            F.max(F.size("embedding")).alias("dimension"),
        )
        return cls(rows, metrics["row_count"], metrics["dimension"] or 1)


def search_in_blocks(
    queries: VectorTable,
    candidates: VectorTable,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``search_fn``, which yields result columns, to every (query block, shard) pair."""
    dimension = max(queries.dimension, candidates.dimension)
    num_blocks = max(1, math.ceil(queries.count * dimension / BLOCK_COMPONENTS))
    num_shards = max(
        _MIN_SHARDS, math.ceil(candidates.count * dimension / COMPONENTS_PER_SHARD)
    )

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            search_fn(block, shard.sort_by("vec_id"))
            if len(block) and len(shard)
            else ()
        )
        columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
        return pa.table(columns, schema=schema) if columns else schema.empty_table()

    query_df = queries.rows.withColumn("block", hash_bucket(num_blocks)).withColumn(
        "shard", explode_buckets(num_shards)
    )
    candidate_df = candidates.rows.withColumn(
        "shard", hash_bucket(num_shards)
    ).withColumn("block", explode_buckets(num_blocks))
    # Re-alias the columns to avoid ambiguous references when a table is searched against itself.
    candidate_df = candidate_df.select(
        *(F.col(name).alias(name) for name in candidate_df.columns)
    )
    return (
        query_df.groupBy("block", "shard")
        .cogroup(candidate_df.groupBy("block", "shard"))
        .applyInArrow(search_shard, from_arrow_schema(schema))
    )


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-shard matches into the top k for each query, breaking ties by smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_result_schema(score_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, dtype=np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), dimension), dtype)
    value_mask = (
        np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def query_slices(block: pa.Table, shard: pa.Table) -> Iterator[pa.Table]:
    """Slice a query block so that each score matrix against the shard takes a few megabytes."""
    batch_size = max(1, _SCORES_PER_BATCH // len(shard))
    return (
        block.slice(start, batch_size) for start in range(0, len(block), batch_size)
    )
