"""Referential integrity checks and date and status consistency checks for typed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import find_missing_parents
from tallyhouse.plans.batches import Batches

# Maps each rule to its violation condition. A comparison with a null timestamp is not a violation.
ORDER_RULES = {
    "missing_customer": "coalesce(customer_id, '') = ''",
    "missing_purchase": "order_purchase_timestamp IS NULL",
    "future_purchase": "order_date > batch_date",
    "approval_before_purchase": "order_approved_at < order_purchase_timestamp",
    "carrier_before_approval": "order_delivered_carrier_date < order_approved_at",
    "delivery_before_carrier": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivery_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "estimate_before_purchase": "CAST(order_estimated_delivery_date AS DATE) < order_date",
    "delivered_without_date": "lower(trim(order_status)) = 'delivered' AND delivered_date IS NULL",
}


def find_order_rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in ORDER_RULES.items()
    )
    checked = orders.selectExpr(
        "order_id", f"explode(array({rule_exprs})) AS rule", "batch_date"
    )
    return checked.where("rule IS NOT NULL")


def find_foreign_key_violations(batches: Batches) -> DataFrame:
    """Find referenced customers and orders that are missing or first arrived in a later batch."""

    def check_relation(
        relation: str, children: DataFrame, parents: DataFrame, key: str
    ) -> DataFrame:
        return find_missing_parents(children, parents, key).selectExpr(
            f"'{relation}' AS relation",
            "batch_date",
            f"{key} AS missing_id",
            "child_rows",
            "first_batch AS parent_first_batch",
        )

    return check_relation(
        "order_customer", batches.orders, batches.customers, "customer_id"
    ).union(check_relation("item_order", batches.items, batches.orders, "order_id"))
