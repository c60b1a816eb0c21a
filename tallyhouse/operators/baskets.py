"""Exact frequent itemset mining for baskets of any size.

Large baskets are split across tasks and never truncated. The joins read materialized tables,
which lets adaptive query execution (AQE) handle skew from a huge basket or a very popular item.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_with_metrics

BLOCK_ITEMS = 128
# Up to this many itemsets per basket and prefix are paired exhaustively. Affects performance only.
FEW_SETS = 16


class Baskets:
    """The distinct string items in each basket. ``count`` is the number of baskets."""

    def __init__(self, rows: DataFrame, basket_col: str, item_col: str):
        self.members = materialize(
            rows.select(basket_col, item_col).toDF("basket", "item").distinct()
        )
        self.sizes, metrics = materialize_with_metrics(
            self.members.groupBy("basket").agg(F.expr("count(1) AS size"))
        )
        self.count: int = metrics["row_count"]

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` found in at least ``min_baskets`` (>= 2) baskets.

        ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are each item's.

        Candidate generation skips each item's largest basket, so a bulk order does not produce a
        quadratic number of one-off pairs. Counts remain exact: a repeated pair is generated in all
        of its baskets except possibly the largest, which is then checked with a lookup.
        """
        if min_baskets < 2:
            raise ValueError("min_baskets must be at least 2")
        sized_members = self.members.join(self.sizes, "basket")
        basket_sort_key = "struct(size, basket)"
        frequent_items = materialize(
            sized_members.groupBy("item")
            .agg(
                F.expr("count(1) AS baskets"),
                F.expr(f"max({basket_sort_key}) AS largest"),
            )
            .where(f"baskets >= {min_baskets}")
        )
        members_to_pair = (
            sized_members.where("size > 1")
            .join(frequent_items, "item")
            .where(f"{basket_sort_key} < largest")
        )
        candidates = (
            _pairs_within(members_to_pair, ["basket"])
            .groupBy("item_a", "item_b")
            .agg(F.expr("count(1) AS seen"))
            .where(f"seen >= {min_baskets - 1}")
            .join(frequent_items.toDF("item_a", "baskets_a", "largest_a"), "item_a")
            .join(frequent_items.toDF("item_b", "baskets_b", "largest_b"), "item_b")
        )
        # Of the two items' largest baskets, only the smaller can contain both.
        skipped_basket_lookups = candidates.selectExpr(
            "*",
            "least(largest_a, largest_b).basket AS basket",
            "if(largest_a < largest_b, item_b, item_a) AS item",
        )
        return (
            skipped_basket_lookups.join(
                self.members.withColumn("held", F.lit(1)), ["basket", "item"], "left"
            )
            .withColumn("baskets", F.expr("seen + coalesce(held, 0)"))
            .where(f"baskets >= {min_baskets}")
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return itemsets of two or more items found in at least ``min_baskets`` baskets.

        ``items`` is the sorted itemset and ``baskets`` is its support count.

        As in Apriori, itemsets grow by one item per iteration, by joining two frequent itemsets in
        the same basket that differ only in their last item. Unlike an FP-tree, every iteration can
        spill to disk.
        """
        frequent_itemsets, metrics = materialize_with_metrics(
            self.frequent_pairs(min_baskets).selectExpr(
                "array(item_a) AS prefix", "item_b AS item", "baskets"
            )
        )
        frequent_pairs = frequent_itemsets.selectExpr(
            "prefix[0] AS item", "item AS partner"
        )
        levels = [frequent_itemsets]
        basket_itemsets = self._held_pairs(frequent_pairs)
        # A frequent itemset of size n requires n frequent subsets of size n - 1.
        while metrics["row_count"] >= len(levels) + 2:
            prefix_counts = frequent_itemsets.groupBy("prefix").agg(
                F.expr("count(1) AS choices")
            )
            extensible_itemsets = frequent_itemsets.join(
                prefix_counts.where("choices > 1"), "prefix"
            )
            basket_itemsets = materialize(
                _extend_itemsets(
                    basket_itemsets.join(extensible_itemsets, ["prefix", "item"]),
                    frequent_pairs,
                )
            )
            frequent_itemsets, metrics = materialize_with_metrics(
                basket_itemsets.groupBy("prefix", "item")
                .agg(F.expr("count(1) AS baskets"))
                .where(f"baskets >= {min_baskets}")
            )
            levels.append(frequent_itemsets)
        all_itemsets = reduce(DataFrame.union, levels)
        return all_itemsets.selectExpr("array_append(prefix, item) AS items", "baskets")

    def _held_pairs(self, frequent_pairs: DataFrame) -> DataFrame:
        """Return each basket's pairs of items that could belong to a frequent 3-itemset."""
        candidate_items, metrics = materialize_with_metrics(
            frequent_pairs.selectExpr("explode(array(item, partner)) AS item")
            .groupBy("item")
            .count()
            .where("count > 1")
        )
        return _extend_itemsets(
            self.members.join(candidate_items, "item")
            .join(self.sizes.where("size > 2"), "basket")
            .withColumn("prefix", F.expr("CAST(array() AS ARRAY<STRING>)"))
            .withColumn("choices", F.lit(metrics["row_count"])),
            frequent_pairs,
        )


def _extend_itemsets(itemsets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Extend itemsets by one item by pairing those that share a basket and ``prefix``.

    Each group has at most ``choices`` itemsets. Potentially large groups are matched only against
    ``frequent_pairs``, so the row count for a bulk order is proportional to its frequent pairs
    rather than quadratic in its size.
    """
    itemsets = materialize(
        itemsets.selectExpr("basket", "prefix", "item", "least(size, choices) AS size")
    )
    small_groups = itemsets.where(f"size <= {FEW_SETS}")
    large_groups = itemsets.where(f"size > {FEW_SETS}")
    large_group_pairs = (
        large_groups.join(frequent_pairs, "item")
        .join(
            large_groups.withColumnRenamed("item", "partner"),
            ["basket", "prefix", "partner"],
            "semi",
        )
        .select("basket", "prefix", "size", "item", "partner")
    )
    pairs = _pairs_within(small_groups, ["basket", "prefix"]).union(large_group_pairs)
    return pairs.selectExpr(
        "basket", "size", "array_append(prefix, item_a) AS prefix", "item_b AS item"
    )


def _pairs_within(members: DataFrame, group: Sequence[str]) -> DataFrame:
    """Generate all item pairs within each group of at most ``size`` items.

    Large groups are hashed into blocks, and each pair of blocks is processed independently.
    """
    block_count_expr = f"CAST(ceil(size / {BLOCK_ITEMS}) AS INT)"
    block_assignments = members.selectExpr(
        *group,
        "size",
        "item",
        f"CAST(pmod(xxhash64(item), {block_count_expr}) AS INT) AS own",
        f"explode(sequence(0, {block_count_expr} - 1)) AS other",
    ).selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
    return (
        block_assignments.groupBy(*group, "size", "low", "high")
        .agg(
            F.expr("collect_list(if(own = low, item, NULL)) AS low_items"),
            F.expr("collect_list(if(own > low, item, NULL)) AS high_items"),
        )
        .withColumn("one", F.explode("low_items"))
        .withColumn("two", F.explode(F.expr("if(low = high, low_items, high_items)")))
        .where("low < high OR one < two")
        .selectExpr(
            *group, "size", "least(one, two) AS item_a", "greatest(one, two) AS item_b"
        )
    )
