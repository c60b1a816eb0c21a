"""Product rankings and market basket analysis.

``items`` holds the current items that belong to a known order and have a product ID.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_or_zero
from tallyhouse.functions.times import month_start
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def find_monthly_top_products(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top products by revenue, with revenue share and previous month's rank.

    To avoid ranking a whole month, a top product's previous rank is computed as one plus the
    number of products that outranked it in that month.
    """
    monthly_sales = materialize(
        items.where("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(F.expr("count(1) AS units"), sum_or_zero("price").alias("revenue"))
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("revenue"), "product_id")
    # At most `top_n` rows per calendar month, so this is small enough to broadcast.
    top_products = materialize(
        monthly_sales.withColumn(
            "product_rank", F.row_number().over(rank_window)
        ).where(f"product_rank <= {top_n}")
    )
    prev_sales = monthly_sales.withColumn("month", F.add_months("month", 1))
    top_product_prev_sales = prev_sales.join(
        F.broadcast(top_products), ["month", "product_id"], "left_semi"
    )
    is_outranked = (
        "rival_revenue > revenue OR (rival_revenue = revenue AND rival < product_id)"
    )
    previous_ranks = (
        prev_sales.selectExpr(
            "month", "product_id AS rival", "revenue AS rival_revenue"
        )
        .join(F.broadcast(top_product_prev_sales), "month")
        .groupBy("month", "product_id")
        .agg(F.expr(f"CAST(1 + count_if({is_outranked}) AS INT) AS previous_rank"))
    )
    monthly_totals = monthly_sales.groupBy("month").agg(
        F.expr("sum(revenue) AS month_revenue")
    )
    return (
        top_products.join(monthly_totals, "month")
        .join(previous_ranks, ["month", "product_id"], "left")
        .select(
            "month",
            "product_rank",
            "product_id",
            "units",
            "revenue",
            safe_divide(F.col("revenue"), F.col("month_revenue")).alias(
                "revenue_share"
            ),
            "previous_rank",
        )
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of higher-ranked products.
    """
    products, metrics = materialize_with_metrics(
        items.groupBy("product_id")
        .agg(sum_or_zero("price").alias("revenue"))
        .where("revenue > 0"),
        sum_or_zero("revenue").alias("total"),
    )
    total = F.lit(metrics["total"])
    preceding_revenue = F.col("revenue_before")
    class_exprs = (
        F.when(preceding_revenue * 100 < total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return with_preceding_aggregates(
        products,
        [],
        [F.desc("revenue"), "product_id"],
        {"products_before": F.lit(1), "revenue_before": F.col("revenue")},
    ).select(
        "product_id",
        "revenue",
        F.expr("products_before + 1 AS product_rank"),
        safe_divide(preceding_revenue + F.col("revenue"), total).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def find_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find product pairs that are frequently ordered together, with confidence and lift."""
    baskets = Baskets(items, "order_id", "product_id")
    return (
        baskets.frequent_pairs(min_orders)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .selectExpr(
            "*",
            "pair_orders / orders_a AS confidence",
            f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b) AS lift",
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    baskets = Baskets(items, "order_id", "product_id")
    min_count = max(min_orders, math.ceil(min_support * baskets.count))
    return baskets.frequent_sets(min_count).selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "baskets AS order_count",
        f"baskets / {baskets.count} AS support",
    )
