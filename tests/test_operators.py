"""Test the skew-aware operators against brute-force results on small datasets."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import baskets
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.graph import connected_components, resolve_chains
from tallyhouse.operators.referential import validate_key_changes
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.operators.skew import HOT_KEY_SETTING, HotKeys
from tests.support import create_dataframe, sort_rows, rows_of, override_spark_conf

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{rng.randrange(150)}" for _ in range(200)]
    rows = [(n, key, rng.choice([None, -1, 5])) for n, key in enumerate(keys)]
    return create_dataframe(
        spark, "id int, key string, value int", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = create_dataframe(
        spark, "key string, label int", [("hot", 1), ("k1", 2), (None, 3), ("none", 4)]
    )
    hot_keys = HotKeys("key", {"hot": 9, None: 4, "k1": 2})
    salted = hot_keys.join(skewed, lookup, how, spread_by=["id"])
    assert rows_of(salted) == rows_of(skewed.join(lookup, "key", how))


def test_hot_keys_are_detected_and_distributed_across_partitions(spark, skewed):
    with override_spark_conf(spark, {HOT_KEY_SETTING: "40"}):
        hot_keys = HotKeys.find(skewed, "key")
    assert list(hot_keys.lanes) == ["hot", None]
    joined = hot_keys.join(
        skewed,
        create_dataframe(spark, "key string", [("hot",)]),
        "left",
        spread_by=["id"],
    )
    partitions_per_key = (
        joined.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
    )
    assert {key for key, count in partitions_per_key.collect() if count > 1} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("groups", [["key"], []])
def test_preceding_aggregates_match_window_functions(spark, skewed, groups):
    order_by, value = [F.desc("id")], F.col("value")
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        F.count("id").over(window),
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window),
    )
    sums = {"n": F.lit(1), "sum": value}
    maxima = {"max": value}
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual = with_preceding_aggregates(skewed, groups, order_by, sums, maxima)
    assert rows_of(actual) == rows_of(expected)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(0)
    edges = {n: n + 1 for n in range(70)}
    edges |= {n: 100 + (n + 1) % 7 for n in range(100, 107)} | {110: 110, 111: 100}
    edges |= {n: rng.randrange(260) for n in range(200, 250)}

    def traverse_chain(node: int) -> tuple:
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved = resolve_chains(
        create_dataframe(spark, "source int, target int", edges.items())
    )
    assert rows_of(resolved) == sort_rows(
        (source, *traverse_chain(source)) for source in edges
    )


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(100, 140)]
        + [(150, 150)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    component_by_node: dict[int, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    labelled = connected_components(create_dataframe(spark, "a int, b int", edges))
    components = labelled.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, {*component_by_node.values()})
    )


@pytest.fixture
def contents(monkeypatch) -> list[list[str]]:
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(baskets, "FEW_SETS", 4)
    rng = random.Random(0)
    items = [f"p{n}" for n in range(14)]
    sizes = [1, 2, 2, 3, 4] * 8 + [7, 7, 12]
    return [sorted(rng.sample(items, size)) for size in sizes] + [["x", "y", "z"]] * 3


def make_baskets(spark, contents) -> Baskets:
    rows = [(f"b{n}", item) for n, items in enumerate(contents) for item in items]
    return Baskets(
        create_dataframe(spark, "cart string, thing string", rows + rows[:9]),
        "cart",
        "thing",
    )


@pytest.mark.parametrize("needed", [2, 4])
def test_frequent_pair_counts_are_exact(spark, contents, needed):
    item_counts = Counter(item for items in contents for item in items)
    pair_counts = Counter(pair for items in contents for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= needed
    ]
    assert rows_of(make_baskets(spark, contents).frequent_pairs(needed)) == sort_rows(
        expected
    )


def test_frequent_itemset_counts_are_exact(spark, contents):
    itemset_counts = Counter(
        s for items in contents for k in range(2, 13) for s in combinations(items, k)
    )
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 3
    ]
    assert rows_of(make_baskets(spark, contents).frequent_sets(3)) == sort_rows(
        expected
    )


def test_frequent_pairs_counts_full_catalogue_basket_without_enumerating_its_pairs(
    spark,
):
    items = spark.range(60_000).selectExpr(
        "string(id) AS item", "string(id DIV 2) AS basket"
    )
    df = items.union(items.withColumn("basket", F.lit("everything")))
    pairs = Baskets(df, "basket", "item").frequent_pairs(2)
    assert rows_of(pairs.groupBy("baskets").count()) == [(2, 30_000)]


def test_validate_key_changes_reports_rejection_reasons(spark):
    expected = [
        ("a", "x", None),
        ("b", "c", "new_id_taken"),
        ("c", "y", "old_id_contested"),
        ("c", "z", "old_id_contested"),
        ("d", "w", "new_id_contested"),
        ("q", "w", "old_id_unknown"),
    ]
    requests = [row[:2] for row in expected] + [("a", "x"), ("a", None), (None, "x")]
    existing_ids = create_dataframe(spark, "id string", [(key,) for key in "aabcd"])
    validated = validate_key_changes(
        create_dataframe(spark, "old_id string, new_id string", requests), existing_ids
    )
    assert rows_of(validated) == expected


def test_frequent_itemsets_avoid_quadratic_row_growth_for_large_basket(
    spark, monkeypatch
):
    products = [f"p{n:04}" for n in range(1000)]
    contents = [
        products,
        *([a, b] for a, b in zip(products, [*products[1:], products[0]])),
    ]
    contents += [[products[0], other] for other in products[2:-1]]
    row_counts = []

    def materialize_and_count(df):
        materialized, metrics = baskets.materialize_with_metrics(df)
        row_counts.append(metrics["row_count"])
        return materialized

    original_pairs_within = baskets._pairs_within
    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    monkeypatch.setattr(
        baskets,
        "_pairs_within",
        lambda *args: materialize_and_count(original_pairs_within(*args)),
    )
    assert make_baskets(spark, contents).frequent_sets(2).count() == len(contents) - 1
    assert max(row_counts) < 10_000
