"""Recommend products that are frequently bought together with a customer's past purchases.

Customers are never scored against the whole catalogue. Candidates come from association rules,
falling back to the most popular products when the rules yield too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.operators.skew import HotKeys, estimate_task_count
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.current import HAS_PRODUCT
from tallyhouse.schemas import ITEM_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Minimum support (order count) and confidence (share of the antecedent's orders) for a rule.
MIN_RULE_ORDERS = 2
MIN_CONFIDENCE = 0.01
# Added to each product's order count so that rarely sold products do not yield overconfident rules.
SHRINKAGE_ORDERS = 5

_RANKS_PER_ROW = 1024


def recommend_products(
    batches: Batches, top_n: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each buyer's ``top_n`` recommendations among products only others have purchased.

    A product's ``score`` is the total confidence of the rules that lead to it from the customer's
    purchases. Products with no matching rule are scored by popularity, below any rule-based score.
    Rules below ``min_confidence``, which must be positive, are discarded as noise.
    """
    sales = materialize(
        batches.hot_orders.join(
            batches.items.where(HAS_PRODUCT),
            batches.orders.where("customer_id IS NOT NULL"),
            "inner",
            spread_by=ITEM_KEY,
            also_on=["batch_date"],
        ).select("customer_id", "order_id", "product_id")
    )
    spark = sales.sparkSession
    purchases, metrics = materialize_with_metrics(
        sales.select("customer_id", "product_id").distinct()
    )
    buyer_counts = materialize(purchases.groupBy("product_id").count())
    (rule_candidates, rule_row_count), (popular_candidates, popular_row_count) = (
        run_concurrently(
            spark,
            lambda: _get_rule_candidates(
                purchases, buyer_counts, _mine_association_rules(sales, min_confidence)
            ),
            lambda: _get_popular_candidates(purchases, buyer_counts, top_n),
        )
    )
    # Few rows within a task share a (customer, product) key, so map-side aggregation would only
    # buffer the entire join output in memory.
    num_partitions = estimate_task_count(
        spark, rule_row_count + popular_row_count + metrics["row_count"]
    )
    candidates = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(
            purchases.selectExpr("*", "true AS owned"), allowMissingColumns=True
        )
        .repartition(num_partitions, "customer_id", "product_id")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            F.expr("count(owned) AS owned"),
            F.expr(
                f"coalesce(double(sum(confidence)), {min_confidence}D / (2 + min(rank))) AS score"
            ),
        )
        .where("owned = 0")
        .withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {top_n}")
        .select("customer_id", "place", "product_id", "score")
    )


def _mine_association_rules(sales: DataFrame, min_confidence: float) -> DataFrame:
    pairs = Baskets(sales, "order_id", "product_id").frequent_pairs(MIN_RULE_ORDERS)
    return materialize(
        pairs.selectExpr(
            "baskets",
            "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b)"
            " AS (product_id, offer, orders)",
        )
        .selectExpr(
            "product_id",
            "offer",
            f"CAST(baskets / (orders + {SHRINKAGE_ORDERS}) AS DECIMAL(7, 6)) AS confidence",
        )
        .where(f"confidence >= {min_confidence}")
    )


def _get_rule_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, rules: DataFrame
) -> tuple[DataFrame, int]:
    """Join purchases to rules on the antecedent and return the candidates with their row count."""
    row_count = (
        rules.join(buyer_counts, "product_id").agg(F.sum("count")).first()[0] or 0
    )
    num_partitions = estimate_task_count(purchases.sparkSession, row_count)
    hot_products = HotKeys.find(purchases, "product_id")
    candidates = hot_products.join(
        purchases, rules, "inner", ["customer_id"], tasks=num_partitions
    )
    return (
        candidates.selectExpr("customer_id", "offer AS product_id", "confidence"),
        row_count,
    )


def _get_popular_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, top_n: int
) -> tuple[DataFrame, int]:
    """Return enough popular products per customer to include ``top_n`` they have not purchased.

    Also returns an upper bound on the row count.
    """
    ranked = with_preceding_aggregates(
        buyer_counts, [], [F.desc("count"), "product_id"], {"rank": F.lit(1)}
    )
    customer_ranks, metrics = materialize_with_metrics(
        purchases.groupBy("customer_id")
        .agg(F.expr(f"count(1) + {top_n - 1} AS last"))
        .selectExpr("*", f"explode(sequence(0L, last, {_RANKS_PER_ROW}L)) AS first")
        .selectExpr(
            "customer_id",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS rank",
        )
    )
    # Every customer joins to the top ranks, so the join key is skewed.
    hot_ranks = HotKeys.find(customer_ranks, "rank")
    num_partitions = estimate_task_count(purchases.sparkSession, metrics["row_count"])
    products = ranked.select("rank", "product_id")
    candidates = hot_ranks.join(
        customer_ranks, products, "inner", ["customer_id"], tasks=num_partitions
    )
    return candidates, metrics["row_count"]
