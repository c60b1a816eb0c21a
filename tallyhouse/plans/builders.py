"""Builders for the customer dimension, the order and item fact tables, and the order mart.

Revenue is the sum of item prices, excludes freight, and includes orders of every status. An order's
totals come from the items in the same batch. The builders return one row per key and batch and
preserve ``batch_date``; the loader decides which rows to persist. Sums keep a wide decimal type
until they are written, so reports do not fail on totals that would overflow a table column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, PRICE, coalesce_zero
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import FINAL_ORDERS, ITEM_KEY, ORDER_KEY

ORDER_BATCH_KEY = ["order_id", "batch_date"]
CUSTOMER_BATCH_KEY = ["customer_id", "batch_date"]


def with_order_dates(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``delivered_date`` from the purchase and delivery timestamps."""
    return orders.selectExpr(
        "*",
        "CAST(order_purchase_timestamp AS DATE) AS order_date",
        "CAST(order_delivered_customer_date AS DATE) AS delivered_date",
    )


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Compute the item count and price subtotal for each order and batch."""
    return items.groupBy(*ORDER_BATCH_KEY).agg(
        F.expr("count(1) AS num_items"), F.expr("sum(price) AS items_subtotal")
    )


def build_order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build order facts with dates, item count and revenue. Totals are 0 if there are no items."""
    return with_item_totals(orders, compute_item_totals(items))


def with_item_totals(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Build the same result as ``build_order_facts`` from precomputed item totals."""
    subtotal = coalesce_zero("items_subtotal", GRAND_TOTAL)
    return (
        with_order_dates(orders)
        .join(item_totals, ORDER_BATCH_KEY, "left")
        .withColumns(
            {
                "num_items": coalesce_zero("num_items", "int"),
                "items_subtotal": subtotal,
                "order_revenue": subtotal,
            }
        )
    )


def order_metric_exprs() -> list[Column]:
    """Return the aggregate expressions that summarise a group of order facts."""
    return [
        F.expr("min(order_date) AS first_order_date"),
        F.expr("max(order_date) AS last_order_date"),
        F.expr("count(1) AS total_orders"),
        F.expr("sum(order_revenue) AS total_revenue"),
    ]


def build_customer_dimension(customers: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Build the customer dimension with order metrics from the same batch.

    The metrics cover that batch only, not the customer's lifetime. Customers with no orders in
    the batch get null dates and zero totals.
    """
    metrics = order_facts.groupBy(*CUSTOMER_BATCH_KEY).agg(*order_metric_exprs())
    return customers.join(metrics, CUSTOMER_BATCH_KEY, "left").select(
        "customer_id",
        "customer_unique_id",
        F.expr("customer_city AS city"),
        F.expr("customer_state AS state"),
        "first_order_date",
        "last_order_date",
        coalesce_zero("total_orders", "int").alias("total_orders"),
        coalesce_zero("total_revenue", GRAND_TOTAL).alias("total_revenue"),
        "batch_date",
    )


def build_item_facts(items: DataFrame) -> DataFrame:
    """Build item facts with product, seller and price. Null prices default to 0."""
    return items.select(
        *ITEM_KEY,
        "product_id",
        "seller_id",
        coalesce_zero("price", PRICE).alias("price"),
        "batch_date",
    )


def build_order_mart(
    order_facts: DataFrame, customer_dim: DataFrame, hot_customers: HotKeys
) -> DataFrame:
    """Left join order facts to the customer dimension; customer columns are null if unmatched."""
    customers = customer_dim.withColumnsRenamed(
        {"city": "customer_city", "state": "customer_state"}
    )
    joined_df = hot_customers.join(order_facts, customers, "left", spread_by=ORDER_KEY)
    return joined_df.select(*FINAL_ORDERS.columns)
