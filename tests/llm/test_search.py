"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import vectors as blocks
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tallyhouse.llm.neighbours import NeighbourIndex, find_exact_neighbours
from tallyhouse.llm.queries import approximate_neighbours, exact_top_scores
from tallyhouse.llm.sql import EXACT_TOP_SCORES_SQL
from tallyhouse.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpora import vectors
from tests.support import sort_rows, rows_of

INVALID_VECTORS = [
    (None, [1.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
]


def brute_force_top_k(embeddings: dict, query_ids, k: int, score_fn) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-score_fn(embeddings[query_id], embeddings[vec_id]), vec_id)
            for vec_id in embeddings
            if vec_id != query_id
        )
        results += [
            (query_id, rank + 1, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(ranked[:k])
        ]
    return sort_rows(results)


def inner_product(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine_similarity(a, b):
    return inner_product(a, b) / math.hypot(*a) / math.hypot(*b)


def test_top_scores_match_reference_sql(spark, medium_archive):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{medium_archive}/embeddings.parquet'"
    )
    expected = sort_rows(connection.execute(EXACT_TOP_SCORES_SQL).fetchall())
    assert rows_of(exact_top_scores(spark, medium_archive)) == expected


@pytest.mark.parametrize(("size", "bits"), [(2, 2), (2**29, 16)])
def test_top_k_handles_ties_and_large_components(
    spark, at_scale, monkeypatch, size, bits
):
    monkeypatch.setattr(blocks, "BLOCK_COMPONENTS", 20)
    embeddings = dict(
        enumerate(np.random.default_rng(0).integers(-size, size, (200, 3)).tolist())
    )
    embeddings |= dict.fromkeys(range(200, 300), embeddings[0])
    df = vectors(spark, embeddings.items(), "long")
    result_df = top_k_inner_products(df.where("vec_id % 20 = 0"), df, 7, bits)
    assert rows_of(result_df) == brute_force_top_k(
        embeddings, range(0, 300, 20), 7, inner_product
    )


def test_top_k_handles_edge_cases(spark):
    rows = [
        (0, [1.0, -0.001]),
        *[(1, [-1.0, 1.0])] * 2,
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 1e30]),
    ]
    df = vectors(spark, rows + INVALID_VECTORS).withColumn(
        "embedding", quantize("embedding")
    )
    result_df = top_k_inner_products(df.where("vec_id IN (0, 90, 92)"), df, 5)
    assert rows_of(result_df) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 3, 0),
        (0, 3, 4, 0),
        (0, 4, 1, -256 * 256 - 256),
    ]


@pytest.mark.parametrize("large", [[256 * 7_000_000, 1], [2**63 - 1, -(2**63)]])
def test_top_k_handles_large_vector_as_query_and_candidate(spark, large):
    embeddings = {0: [1, 0], 1: [0, 1], 2: [1, 1], 3: [0, 0], 4: large}
    df = vectors(spark, embeddings.items(), "long")
    assert rows_of(top_k_inner_products(df, df, 4, 16)) == brute_force_top_k(
        embeddings, embeddings, 4, inner_product
    )


def test_top_k_raises_on_int64_score_overflow(spark):
    df = vectors(spark, [(0, [1.0, -0.001]), (4, [1e30])])
    df = df.withColumn("embedding", quantize("embedding"))
    with pytest.raises(PythonException, match="vectors 0 and 4 does not fit 64 bits"):
        top_k_inner_products(df.where("vec_id = 0"), df, 5).collect()


def test_hadamard_transform_is_orthogonal_and_probes_are_in_priority_order():
    assert np.allclose(hadamard_transform(hadamard_transform(np.eye(8))), 8 * np.eye(8))
    hash_family = CrossPolytopeHash.draw(16, tables=3, seed=0)
    points = np.random.default_rng(0).normal(size=(20, 16))
    query_projections = hash_family.projections(points)[0]
    buckets = hash_family.buckets(points)
    assert (hash_family.probes(query_projections, 1)[:, 0] == buckets[0]).all()
    for candidate_buckets in buckets[1:]:
        num_probes = hash_family.probes_needed(query_projections, candidate_buckets)
        assert (
            hash_family.probes(query_projections, num_probes)
            == candidate_buckets[:, None]
        ).any()
        assert not (
            hash_family.probes(query_projections, num_probes - 1)
            == candidate_buckets[:, None]
        ).any()


def test_neighbour_search_meets_recall_target_with_exact_scores(spark, medium_archive):
    df = read_table(spark, medium_archive, "embeddings")
    embeddings = dict(df.select("vec_id", "embedding").collect())
    expected = brute_force_top_k(
        embeddings,
        [vec_id for vec_id in embeddings if vec_id % 50 == 0],
        5,
        cosine_similarity,
    )
    actual = rows_of(approximate_neighbours(spark, medium_archive))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(s, cosine_similarity(embeddings[q], embeddings[v]), rel_tol=1e-12)
        for q, _, v, s in actual
    )
    exact_df = find_exact_neighbours(df.where("vec_id % 50 = 0"), df, 5)
    assert [row[:3] for row in rows_of(exact_df)] == [row[:3] for row in expected]


def test_clustered_vectors_need_one_probe_and_ties_break_by_id(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 20)), 10, axis=0) + rng.normal(
        0, 0.1, (400, 20)
    )
    df = vectors(spark, enumerate([*points.tolist(), *[[1.0] * 20] * 200]))
    index = NeighbourIndex.build(df)
    assert index.probes_for(0.98, 5) == 1
    result_df = index.search(df.where("vec_id = 402"), 4, probes=1)
    assert [row[2] for row in rows_of(result_df)] == [400, 401, 403, 404]


def test_neighbour_search_handles_edge_cases(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e-300]),
        (2, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (3, [0.0]),
    ]
    df = vectors(spark, rows + INVALID_VECTORS)
    result_df = NeighbourIndex.build(df).search(
        df.where("vec_id IN (0, 3, 91)"), 5, probes=1
    )
    assert rows_of(result_df) == [(0, 1, 2, pytest.approx(0.6)), (0, 2, 1, -1.0)]


def test_empty_tables(spark):
    empty_df = vectors(spark, [], "long")
    single_row_df = vectors(spark, [(0, [1])], "long")
    index = NeighbourIndex.build(empty_df)
    assert index.search(single_row_df, 5, index.probes_for(0.9, 5)).collect() == []
    assert top_k_inner_products(single_row_df, empty_df, 5).collect() == []
    assert top_k_inner_products(empty_df, empty_df, 5).collect() == []
