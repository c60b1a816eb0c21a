"""Propagate removal requests to the mart, which foreign key cascades do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import FACT_ORDER, FINAL_ORDERS, ORDER_KEY
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

CUSTOMER_COLUMNS = [
    name
    for name in FINAL_ORDERS.columns
    if name == "customer_id" or name not in FACT_ORDER.columns
]


def purge_mart(
    mart: Table, requests: DataFrame, known_customers: DataFrame
) -> DataFrame:
    """Delete the requested orders and null the customer columns on removed customers' orders.

    Return the affected rows, each with its ``action`` and earliest ``requested_at``.
    """
    mart_df = mart.read()
    order_requests = _get_earliest_requests(requests, "order")
    customer_requests = _get_earliest_requests(requests, "customer")
    removed_customers = customer_requests.join(
        known_customers, "customer_id", "left_semi"
    )
    hot_customers = mart.hot_keys("customer_id")
    affected_df = materialize(
        hot_customers.join(
            mart_df.join(order_requests, "order_id", "left"),
            removed_customers,
            "left",
            ORDER_KEY,
        )
        .selectExpr(
            "order_id",
            "if(order_requested_at IS NULL, 'detach', 'delete') AS action",
            "coalesce(order_requested_at, customer_requested_at) AS requested_at",
            "order_revenue",
        )
        .where("requested_at IS NOT NULL")
    )
    mart.replace(
        mart_df.join(affected_df.select("order_id", "action"), "order_id", "left")
        .where("action IS DISTINCT FROM 'delete'")
        .withColumns(
            {c: F.expr(f"if(action IS NULL, {c}, NULL)") for c in CUSTOMER_COLUMNS}
        )
    )
    return affected_df


def _get_earliest_requests(requests: DataFrame, entity: str) -> DataFrame:
    return (
        requests.where(F.col("entity") == entity)
        .groupBy(F.col("entity_id").alias(f"{entity}_id"))
        .agg(F.min("requested_at").alias(f"{entity}_requested_at"))
    )
