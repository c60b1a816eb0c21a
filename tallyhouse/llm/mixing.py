"""Weighted mixing of sources into shuffled, equally sized shards.

Each source's documents are permuted by a seeded hash and sampled in that order, over as many epochs
as it takes to reach the source's target word count. That sequence is split into blocks, and the
block count is the source's exact quota. A tree of multivariate hypergeometric draws distributes the
quotas across shards as a global shuffle of all blocks would. Each shard takes a contiguous range of
each source's blocks and shuffles locally, so earlier shards hold a source's earlier epochs.

Planning uses only ids and sizes and proceeds range by range, so sources can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    with_document_key,
    deduplicate_documents,
)
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.scratch import materialize

# Cap the number of sources, because one row per source is collected to the driver and broadcast.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of fewer than 10**9 items.
_MAX_BLOCKS = 10**9 - MAX_SOURCES - 1
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

Source = str | None


@dataclass(frozen=True)
class Mix:
    """A sampling and sharding plan for the input DataFrame ``rows``.

    ``documents`` has one row per document: its ``doc_id``, ``size`` in words, ``source_size`` and
    the source's ``target``. ``draws`` has one row per sampled occurrence: its ``epoch``, number of
    ``words`` and ``shard``. Both include the ``DOCUMENT_KEY`` columns.
    """

    rows: DataFrame
    documents: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count (``taken``) and ``shards``."""
        usage_df = self.draws.groupBy(*DOCUMENT_KEY).agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return (
            self.documents.join(usage_df, list(DOCUMENT_KEY), "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)))
            .withColumn("shards", F.coalesce("shards", F.array()))
            .drop(*DOCUMENT_KEY)
        )

    def shuffled(self, shard_column: str = "shard") -> DataFrame:
        """Return the sampled rows in training order, keeping each shard within one partition.

        The shard id is written to ``shard_column``, which overwrites any column of that name.
        """
        text = F.col("row.text")
        truncated_text = F.array_join(
            F.slice(F.split(text, _WORD_END), 1, F.col("words")), ""
        )
        shuffle_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            deduplicate_documents(with_document_key(self.rows, "source"))
            .join(self.draws, list(DOCUMENT_KEY))
            .repartitionById(min(self.shards, shuffle_partitions), "shard")
            .sortWithinPartitions(
                "shard", F.xxhash64(*DOCUMENT_KEY, "epoch", F.lit(self.seed))
            )
            .select(
                F.col("row")
                .withField(
                    "text", F.when(F.col("trimmed"), truncated_text).otherwise(text)
                )
                .withField(shard_column, F.col("shard"))
                .alias("row")
            )
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float],
    *,
    total_share: float = 1.0,
    max_epochs: float = 3,
    trim: bool = False,
    shard_words: int = 4_000_000,
    block_documents: int = 8,
    seed: int = 0,
) -> Mix:
    """Plan a mix that allocates ``total_share`` of the total word count across ``source`` values.

    See ``compute_source_targets`` for the allocation. Documents are sampled whole, so a source
    misses its target by at most half a document. With ``trim``, its last document is truncated to
    meet the target exactly. Shards hold about ``shard_words`` words. Blocks hold
    ``block_documents`` documents, or more if needed to keep the block count under a billion. The
    result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a weight are excluded, as are texts that
    are null or have no words. Rows are deduplicated by id, source and text.
    """
    word_count = (
        F.coalesce(F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    source = F.col("row.source").cast("string").alias("source")
    sizes_df = materialize(
        with_document_key(documents, "source")
        .select(*DOCUMENT_KEY, "row.doc_id", source, word_count)
        .distinct()
    )
    totals = _aggregate_by_source(
        sizes_df, F.sum("size").alias("words"), F.expr("count_if(size > 0) AS texts")
    )
    targets = _compute_epoch_targets(totals, weights, total_share, max_epochs)
    target_schema = StructType.fromDDL(
        "name string, colour int, source_size long, target double,"
        " texts long, epochs int, rest long"
    )
    with_targets_df = sizes_df.join(
        F.broadcast(
            create_small_dataframe(documents.sparkSession, targets, target_schema)
        ),
        F.col("source").eqNullSafe(F.col("name")),
    )

    sampled_df = materialize(
        _sample_documents(with_targets_df.where("size > 0"), trim, seed)
    )
    sample_counts = np.zeros(len(totals), np.int64)
    for source_index, count in sampled_df.groupBy("colour").count().collect():
        sample_counts[source_index] = count
    block_size = max(block_documents, math.ceil(sample_counts.sum() / _MAX_BLOCKS))
    shard_count = max(
        1, math.ceil(total_share * sum(row.words for row in totals) / shard_words)
    )
    tree = SplittingTree(-(-sample_counts // block_size), shard_count, seed)

    @F.arrow_udf("int")
    def assign_shards(source_indices: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            tree.shard_of(source_indices.to_numpy(), positions.to_numpy() // block_size)
        )

    return Mix(
        documents,
        with_targets_df.select(
            *DOCUMENT_KEY, "doc_id", "size", "source_size", "target"
        ),
        sampled_df.select(
            *DOCUMENT_KEY,
            "epoch",
            "words",
            "trimmed",
            assign_shards("colour", "turn").alias("shard"),
        ),
        shard_count,
        seed,
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: Iterable[float]
) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, null last."""
    sources = [row.source for row in _aggregate_by_source(documents, F.count("*"))]
    return dict(zip(sources, cycle(pattern), strict=False))


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the remaining sources. Sources are processed in the order they
    would reach their caps, so a single pass is enough.
    """
    limits = [size * Fraction(max_epochs) for size in sizes]
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: limits[index] / active_weights[index]
    ):
        targets[index] = min(
            limits[index], remaining_budget * active_weights[index] / remaining_weight
        )
        remaining_budget -= targets[index]
        remaining_weight -= active_weights[index]
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Distributes each source's block quota across shards whose sizes differ by at most one block.

    Each node covers a range of shards, and its left child samples from the node's blocks without
    replacement. Nodes are seeded by their range, so any task can recompute just the paths it needs
    without materializing a shard-by-source matrix.
    """

    quotas: np.ndarray
    shards: int
    seed: int

    def shard_of(
        self, source_indices: np.ndarray, block_indices: np.ndarray
    ) -> np.ndarray:
        """Return each block's shard id, given its source index and its index within that source."""
        shard_ids = np.empty(len(block_indices), np.int32)
        total_blocks = int(self.quotas.sum())
        stack = [
            (0, self.shards, self.quotas, np.arange(len(block_indices)), block_indices)
        ]
        while stack:
            start, end, quotas, rows, offsets = stack.pop()
            if end - start == 1 or not len(rows):
                shard_ids[rows] = start
                continue
            middle = (start + end) // 2
            left_capacity = (
                total_blocks * middle // self.shards
                - total_blocks * start // self.shards
            )
            rng = np.random.default_rng([self.seed, start, end])
            left_quotas = rng.multivariate_hypergeometric(quotas, left_capacity)
            right_offsets = offsets - left_quotas[source_indices[rows]]
            stack.append(
                (
                    start,
                    middle,
                    left_quotas,
                    rows[right_offsets < 0],
                    offsets[right_offsets < 0],
                )
            )
            stack.append(
                (
                    middle,
                    end,
                    quotas - left_quotas,
                    rows[right_offsets >= 0],
                    right_offsets[right_offsets >= 0],
                )
            )
        return shard_ids


def _aggregate_by_source(df: DataFrame, *aggregates: Column) -> list[Row]:
    source = F.col("source").cast("string").alias("source")
    totals_df = df.groupBy(source).agg(*aggregates).orderBy(F.asc_nulls_last("source"))
    totals = totals_df.take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return totals


def _compute_epoch_targets(
    totals: Sequence[Row],
    weights: Mapping[Source, float],
    total_share: float,
    max_epochs: float,
) -> Iterable[tuple]:
    """Yield each source's index and word target, also split into full epochs and a remainder."""
    sizes = [row.words for row in totals]
    source_weights = [weights.get(row.source, 0) for row in totals]
    targets = compute_source_targets(
        sizes, source_weights, Fraction(total_share) * sum(sizes), max_epochs
    )
    for source_index, (row, target) in enumerate(zip(totals, targets, strict=True)):
        full_epochs, remainder = divmod(round(target), max(row.words, 1))
        yield row.source, source_index, row.words, float(
            target
        ), row.texts, full_epochs, remainder


def _sample_documents(with_targets_df: DataFrame, trim: bool, seed: int) -> DataFrame:
    """Return one row per sampled occurrence; ``turn`` is its position in its source's sequence."""
    word_count = F.col("size")
    remaining_words = F.col("rest") - F.col("words_before")
    permuted_df = with_preceding_aggregates(
        with_targets_df.select(
            *DOCUMENT_KEY, "size", "colour", "texts", "epochs", "rest"
        ),
        ["colour"],
        [F.xxhash64(*DOCUMENT_KEY, F.lit(seed)), *DOCUMENT_KEY],
        {"texts_before": F.lit(1), "words_before": word_count},
    )
    last_epoch_words = (
        F.least(word_count, remaining_words)
        if trim
        else F.when(2 * remaining_words >= word_count, word_count)
    )
    sampled_words = F.when(F.col("epoch") < F.col("epochs"), word_count).otherwise(
        last_epoch_words
    )
    return (
        permuted_df.withColumn("epoch", F.explode(F.sequence(F.lit(0), "epochs")))
        .where(sampled_words > 0)
        .select(
            *DOCUMENT_KEY,
            "colour",
            "epoch",
            sampled_words.alias("words"),
            (sampled_words < word_count).alias("trimmed"),
            (F.col("epoch") * F.col("texts") + F.col("texts_before")).alias("turn"),
        )
    )
