"""Tests for mixing sources to their target word counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    SplittingTree,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    sources = ["B"] * 300 + ["a"] * 100 + ["é"] * 5 + [None] * 60
    records = [(generate_text(rng, rng.randint(1, 40)), source) for source in sources]
    records += [
        (None, "a"),
        (" \n", "a"),
        ("", "void"),
        (generate_text(rng, 9_000), "B"),
    ]
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


def size(text: str | None) -> int:
    return len((text or "").split())


def test_source_targets_are_capped_and_excess_is_redistributed():
    assert compute_source_targets([10, 100, 890], [3, 2, 1], 1000, 3) == [30, 300, 670]
    assert compute_source_targets([0, 50, 50], [1, 0, 2], 100, 3) == [0, 0, 100]
    assert compute_source_targets([10, 20], [1, 1], 1000, 3) == [30, 60]


def test_splitting_tree_produces_balanced_randomised_shards():
    quotas = np.array([60_000, 30_000, 10_001, 0])
    num_shards = 300
    sources = np.repeat(np.arange(4), quotas)
    blocks = np.concatenate([np.arange(quota) for quota in quotas])
    tree = SplittingTree(quotas, num_shards, seed=1)
    shard_ids = tree.shard_of(sources, blocks)
    assert set(np.bincount(shard_ids)) == {333, 334}
    assert np.bincount(shard_ids[sources == 0]).var() == pytest.approx(
        333 * 0.6 * 0.4, rel=0.25
    )
    assert (tree.shard_of(sources[::997], blocks[::997]) == shard_ids[::997]).all()


def test_trimmed_sources_meet_exact_word_targets(spark, at_scale, rows):
    df = with_colliding_columns(
        documents(spark, rows + rows[:9], "source string"), "shard"
    )
    weights = assign_cyclic_weights(df, (1, 2, 3))
    assert weights == {"B": 1, "a": 2, "void": 3, "é": 1, None: 2}
    mix = plan_mix(df, weights, trim=True, shard_words=3000)
    usage = sorted(mix.usage().collect())
    assert [(row.doc_id, row.size) for row in usage] == [
        (n, size(text)) for n, text, _ in rows
    ]
    assert all(0 <= row.taken <= 3 * row.size for row in usage)

    sizes = [
        sum(size(text) for _, text, source in rows if source == name)
        for name in weights
    ]
    for name, target in zip(
        weights, compute_source_targets(sizes, weights.values(), sum(sizes), 3)
    ):
        source_usage = [row for row in usage if rows[row.doc_id][2] == name]
        assert {row.target for row in source_usage} == {float(target)}
        assert sum(row.taken for row in source_usage) == round(target)

    sampled_rows = mix.shuffled().withColumn("task", F.spark_partition_id()).collect()
    words_by_doc = Counter()
    for row in sampled_rows:
        assert rows[row.doc_id][1].startswith(row.text)
        words_by_doc[row.doc_id] += size(row.text)
    assert words_by_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert len({(row.shard, row.task) for row in sampled_rows}) == mix.shards > 1
    assert (
        sum(a.source != b.source for a, b in zip(sampled_rows, sampled_rows[1:]))
        > len(sampled_rows) / 3
    )
    assert preserves_colliding_columns(sampled_rows)


def test_whole_document_sampling_is_independent_of_partitioning(spark, rows):
    df = documents(spark, [*rows[:-1], (None, "no id", "a")], "source string")
    baseline, repartitioned = (
        rows_of(plan_mix(input_df, {"a": 1, "B": 1}, shard_words=2000).shuffled())
        for input_df in (df, df.repartition(5))
    )
    assert baseline == repartitioned
    assert {row[:3] for row in baseline} <= {*rows, (None, "no id", "a")}
    half_total_words = (sum(size(text) for _, text, _ in rows[:-1]) + 2) / 2
    for source, target in {
        "a": half_total_words,
        "B": half_total_words,
        "é": 0,
        None: 0,
    }.items():
        assert (
            abs(sum(size(row[1]) for row in baseline if row[2] == source) - target)
            <= 21
        )


def test_empty_table(spark):
    mix = plan_mix(documents(spark, [], "source string"), {})
    assert mix.usage().collect() == mix.shuffled().collect() == []
