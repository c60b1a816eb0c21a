"""Tests for SimHash grouping and vantage-point tree search against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import xxhash

from tallyhouse.llm.forests import find_connected_components
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tallyhouse.llm.vantage import VantageTree, find_pairs_within_distance
from tests.llm.corpora import documents, preserves_colliding_columns, generate_text
from tests.support import create_dataframe, sort_rows, rows_of, override_spark_conf


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    set_bits = [
        b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def test_pairs_match_brute_force_and_spanning_mode_reduces_edges(spark, at_scale):
    rng = Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(2500)]
    for _ in range(2500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += range(512)
    df = create_dataframe(
        spark,
        "fingerprint long",
        [(None,), *((to_signed_int64(value),) for value in fingerprints)],
    )
    distinct = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    within_distance = (
        np.bitwise_count((distinct[:, None] ^ distinct).view(np.uint64)) <= 3
    )
    expected = distinct[np.argwhere(np.triu(within_distance, 1))].tolist()

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        assert (
            sorted(map(sorted, find_pairs_within_distance(df, 3).collect())) == expected
        )
    edges = find_pairs_within_distance(
        df, 3, spanning=True, shard_fingerprints=150
    ).collect()
    assert len(edges) < len(expected) / 2
    assert reference_connected_components(
        distinct, edges
    ) == reference_connected_components(distinct, expected)


def test_connected_components_merge_across_partitions(spark):
    edges = [(n, n + 1) for n in range(-300, 300) if n % 200] + [
        (999, n) for n in range(400, 600)
    ]
    actual = dict(
        find_connected_components(
            create_dataframe(spark, "a long, b long", edges), task_links=50
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        len({(actual[node], expected[node]) for node in expected})
        == len(set(actual.values()))
        == 5
    )


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    tree = VantageTree.grow(fingerprints, 10)
    assert len(tree.overlapping(fingerprints[:100], 3)[0]) < 100 * 2**10 / 8
    assert np.bincount(tree.home(fingerprints)).max() < 5 * len(fingerprints) / 2**10


def test_near_duplicate_groups_are_transitive(spark, at_scale):
    rng, texts = Random(1), [
        None,
        "",
        " \t",
        "One",
        "one",
        "ÉA b",
        "éa b",
        "a\u00a0b c\x1fd",
    ]
    for _ in range(5):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words)] * rng.randint(1, 3)
    texts.append(generate_text(rng, 70_000))
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(doc_ids, edges)
    assert any(
        hamming_distance(fingerprints[n], fingerprints[component_ids[n]]) > 3
        for n in doc_ids
    )

    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert rows_of(groups_df) == sort_rows(
        (n, fingerprints[n], component_ids[n]) for n in doc_ids
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (2, "A b"),
        (2, "A b"),
        (2, "c"),
        (None, "d"),
        (3, None),
        (4, ""),
    ]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(row[:2] for row in deduped_rows) == [
        (2, "A b"),
        (2, "c"),
        (3, None),
        (None, "d"),
    ]
    assert preserves_colliding_columns(deduped_rows)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
