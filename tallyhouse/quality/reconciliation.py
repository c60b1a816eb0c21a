"""Reconcile single-batch totals against the data received across all batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.money import TOTAL, coalesce_zero, sum_or_zero
from tallyhouse.operators.constraints import get_first_batch_dates
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import (
    CUSTOMER_BATCH_KEY,
    ORDER_BATCH_KEY,
    compute_item_totals,
    build_order_facts,
)
from tallyhouse.schemas import ITEM_KEY, ORDER_KEY


def find_order_total_mismatches(batches: Batches) -> DataFrame:
    """Find orders whose stored item count or revenue does not match their current items."""
    item_batches = (
        _with_is_latest(batches.items, ITEM_KEY)
        .groupBy(*ORDER_BATCH_KEY)
        .agg(
            F.expr("count(1) AS sent"),
            F.expr("sum(price) AS sent_amount"),
            F.expr("count_if(is_latest) AS current"),
            F.expr("sum(if(is_latest, price, 0)) AS current_amount"),
        )
    )
    orders = batches.orders.groupBy("order_id").agg(
        F.expr("max(batch_date) AS order_batch")
    )

    def sum_where(measure: str, condition: str, data_type: DataType | str) -> Column:
        return coalesce_zero(
            F.expr(f"sum({measure}) FILTER (WHERE {condition})"), data_type
        )

    stored_revenue = sum_where("sent_amount", "batch_date = order_batch", TOTAL)
    item_revenue = sum_or_zero("current_amount", TOTAL)
    return (
        item_batches.join(orders, "order_id")
        .groupBy("order_id")
        .agg(
            sum_where("sent", "batch_date = order_batch", "int").alias("num_items"),
            stored_revenue.alias("order_revenue"),
            F.sum("current").cast("int").alias("item_count"),
            item_revenue.alias("item_revenue"),
            (item_revenue - stored_revenue).cast(TOTAL).alias("revenue_gap"),
            sum_where("current", "batch_date > order_batch", "int").alias(
                "later_items"
            ),
            sum_where("current", "batch_date < order_batch", "int").alias(
                "earlier_items"
            ),
        )
        .where("num_items <> item_count OR revenue_gap <> 0")
    )


def find_customer_metric_mismatches(batches: Batches) -> DataFrame:
    """Find customers whose dimension metrics do not match the totals of all their current orders.

    ``stale`` is true if orders arrived after the customer's latest batch.
    """
    order_batches = (
        build_order_facts(_with_is_latest(batches.orders, ORDER_KEY), batches.items)
        .groupBy(*CUSTOMER_BATCH_KEY)
        .agg(
            F.expr("count(1) AS sent"),
            F.expr("sum(order_revenue) AS sent_amount"),
            F.expr("count_if(is_latest) AS current"),
            F.expr("sum(if(is_latest, order_revenue, 0)) AS current_amount"),
        )
    )
    customers = batches.customers.groupBy("customer_id").agg(
        F.expr("max(batch_date) AS dimension_batch")
    )
    in_dimension = "batch_date = dimension_batch"
    return (
        order_batches.join(customers, "customer_id")
        .groupBy("customer_id", "dimension_batch")
        .agg(
            F.expr(f"sum(if({in_dimension}, sent, 0)) AS total_orders"),
            sum_or_zero(F.expr(f"if({in_dimension}, sent_amount, 0)")).alias(
                "total_revenue"
            ),
            F.expr("sum(current) AS lifetime_orders"),
            sum_or_zero("current_amount").alias("lifetime_revenue"),
            F.expr("bool_or(current > 0 AND batch_date > dimension_batch) AS stale"),
        )
        .where("total_orders <> lifetime_orders OR total_revenue <> lifetime_revenue")
    )


def compute_control_totals(batches: Batches) -> DataFrame:
    """Compute each batch's item row counts and amounts by match status.

    An item is *matched* if its order is in the same batch, *late* if the order arrived earlier, and
    an *orphan* otherwise. Matched amounts count towards the customer dimension only if the batch
    also contains the customer.
    """
    batch_orders = batches.orders.selectExpr(
        *ORDER_BATCH_KEY, "customer_id", "true AS matched"
    )
    status_expr = (
        "if(matched, 'matched', if(first_batch < batch_date, 'late', 'orphan'))"
    )
    per_customer = (
        compute_item_totals(batches.items)
        .join(batch_orders, ORDER_BATCH_KEY, "left")
        .join(get_first_batch_dates(batches.orders, "order_id"), "order_id", "left")
        .groupBy(*CUSTOMER_BATCH_KEY, F.expr(status_expr).alias("kind"))
        .agg(F.expr("sum(num_items) AS items"), F.expr("sum(items_subtotal) AS amount"))
    )
    batch_customers = batches.customers.selectExpr(
        *CUSTOMER_BATCH_KEY, "true AS listed"
    )
    statuses = ("matched", "late", "orphan")
    return (
        per_customer.join(batch_customers, CUSTOMER_BATCH_KEY, "left")
        .groupBy("batch_date")
        .agg(
            F.expr("sum(items) AS item_rows"),
            *(F.expr(f"sum(if(kind = '{s}', items, 0)) AS {s}_rows") for s in statuses),
            sum_or_zero("amount").alias("staged_amount"),
            *(
                sum_or_zero(F.expr(f"if(kind = '{s}', amount, 0)")).alias(f"{s}_amount")
                for s in statuses
            ),
            sum_or_zero(F.expr("if(listed, amount, 0)")).alias("customer_amount"),
        )
    )


def _with_is_latest(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Flag each key's latest row. A key has at most one row per batch, which bounds its window."""
    latest_batch_date = F.max("batch_date").over(Window.partitionBy(*key_cols))
    return df.withColumn("is_latest", F.col("batch_date") == latest_batch_date)
