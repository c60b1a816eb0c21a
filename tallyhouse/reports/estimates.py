"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from tallyhouse.functions.money import TOTAL
from tallyhouse.schemas import TableSpec

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KiB.
CUSTOMER_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# With this many counters, the count error for a frequent id is under 0.03% of all rows.
MAX_TRACKED_IDS = 10_000

DAILY_CUSTOMER_SKETCHES = TableSpec(
    "daily_customer_sketches",
    {"order_date": DateType(), "order_count": LongType(), "customers": BinaryType()},
    key=("order_date",),
)


def daily_customer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute each day's order count and a mergeable HyperLogLog sketch of its customers."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), CUSTOMER_SKETCH_BITS)
    return purchases.groupBy("order_date").agg(
        F.expr("count(1) AS order_count"), sketch.alias("customers")
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by day, month, year and overall by merging daily sketches."""
    periods_expr = (
        "stack(4, 'day', order_date, 'month', trunc(order_date, 'month'),"
        " 'year', trunc(order_date, 'year'), 'all', NULL) AS (grain, period_start)"
    )
    return (
        sketches.selectExpr(periods_expr, "order_count", "customers")
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(order_count) AS order_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
        )
    )


def estimate_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order revenue per ``customer_state``."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "order_revenue", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return orders.groupBy("customer_state").agg(
        F.expr("count(1) AS order_count"),
        *(estimates[i].cast(TOTAL).alias(name) for i, name in enumerate(percentiles)),
    )


def estimate_heavy_hitters(items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find products and sellers whose estimated share of all units is at least ``min_share``.

    The default returns every id with a true share of at least 0.5% and none below 0.4%.
    """
    top_k = int(1 / min_share) + 1
    return (
        items.selectExpr(
            "count(1) AS total_units",
            f"approx_top_k(product_id, {top_k}, {MAX_TRACKED_IDS}) AS products",
            f"approx_top_k(seller_id, {top_k}, {MAX_TRACKED_IDS}) AS sellers",
        )
        .selectExpr(
            "*", "stack(2, 'product', products, 'seller', sellers) AS (entity, top)"
        )
        .selectExpr("entity", "inline(top) AS (entity_id, approx_units)", "total_units")
        .where(f"entity_id <> '' AND approx_units >= {min_share} * total_units")
    )
