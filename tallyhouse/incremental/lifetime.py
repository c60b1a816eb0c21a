"""Lifetime customer metrics. The customer dimension's metrics cover only a single batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.functions.money import GRAND_TOTAL
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import order_metric_exprs
from tallyhouse.plans.current import get_current_order_facts
from tallyhouse.schemas import CUSTOMER_KEY, ORDER_KEY, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.catalog import Warehouse

# Separate from the order fact table, which would reject large totals that these metrics can hold.
ORDER_VALUES = TableSpec(
    "order_values",
    {
        "order_id": StringType(),
        "customer_id": StringType(),
        "order_date": DateType(),
        "order_revenue": GRAND_TOTAL,
    },
    ORDER_KEY,
)

CUSTOMER_LIFETIME = TableSpec(
    "customer_lifetime",
    {
        "customer_id": StringType(),
        "first_order_date": DateType(),
        "last_order_date": DateType(),
        "total_orders": LongType(),
        "total_revenue": GRAND_TOTAL,
    },
    CUSTOMER_KEY,
)


def refresh_lifetime_metrics(warehouse: Warehouse, batches: Batches, run: str) -> int:
    """Upsert new orders, recompute lifetime metrics and return the number of affected customers.

    A customer is affected if they are in the batches, gain an order, or have one reassigned away.
    """
    facts = warehouse[ORDER_VALUES]
    lifetime = warehouse[CUSTOMER_LIFETIME]
    previous_orders = facts.read_matching(batches.orders, "order_id", before=run)
    customer_ids = batches.orders.select("customer_id").union(
        previous_orders.select("customer_id")
    )
    affected_customers = (
        customer_ids.distinct()
        .intersect(lifetime.keys(before=run, wanted=customer_ids))
        .union(batches.customers.select("customer_id"))
        .distinct()
    )
    affected_customers, _ = run_concurrently(
        warehouse.spark,
        partial(materialize, affected_customers),
        partial(facts.upsert, get_current_order_facts(batches), run, check_key=False),
    )

    orders = facts.read_matching(affected_customers, "customer_id")
    metrics = orders.groupBy("customer_id").agg(*order_metric_exprs())
    updates = affected_customers.join(metrics, "customer_id", "left").fillna(0)
    return lifetime.upsert(updates, run, check_key=False)
