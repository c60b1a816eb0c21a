"""Incremental refresh of the order mart, writing only new and changed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.keyed import (
    find_changed_rows,
    get_latest_records,
    upsert_rows,
)
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import (
    build_customer_dimension,
    build_order_facts,
    build_order_mart,
)
from tallyhouse.plans.current import get_current_customers
from tallyhouse.schemas import (
    CUSTOMER_KEY,
    DIM_CUSTOMER,
    FACT_ORDER,
    FINAL_ORDERS,
    ORDER_KEY,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.catalog import Warehouse


def apply_batches_to_mart(
    warehouse: Warehouse, batches: Batches, run: str
) -> DataFrame:
    """Ingest new batches without rejecting any, and return the inserted and updated mart rows."""
    return propagate_to_mart(
        warehouse, *build_current_dimension_and_facts(batches), run
    )


def build_current_dimension_and_facts(batches: Batches) -> tuple[DataFrame, DataFrame]:
    """Build the latest row for each customer and each order, joining orders to items only once."""
    facts = build_order_facts(batches.orders, batches.items)
    facts = materialize(facts.select(*FACT_ORDER.columns, "batch_date"))
    return build_customer_dimension(
        get_current_customers(batches), facts
    ), get_latest_records(facts, ORDER_KEY)


def propagate_to_mart(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame, run: str
) -> DataFrame:
    """Upsert dimension and fact rows, then upsert the mart rows that change as a result.

    Returns those mart rows with their ``change`` type. Existing orders are included if their
    customer's dimension row has changed.
    """
    dimension = warehouse[DIM_CUSTOMER]
    facts = warehouse[FACT_ORDER]
    mart = warehouse[FINAL_ORDERS]
    drafts = run_concurrently(
        warehouse.spark,
        partial(dimension.draft().write, customers),
        partial(facts.draft().write, orders),
    )
    for draft in drafts:
        draft.publish(snapshot=False, run=run)
    hot_keys = facts.hot_keys("customer_id")
    if mart.is_empty(before=run):
        mart.upsert(
            build_order_mart(facts.read(), dimension.read(), hot_keys),
            run,
            check_key=False,
        )
        return mart.read().selectExpr("*", "'insert' AS change")

    new_customers, new_orders = (draft.read() for draft in drafts)
    previous_customers = dimension.read_matching(
        new_customers, "customer_id", before=run
    )
    changed_customers = find_changed_rows(
        new_customers, previous_customers, CUSTOMER_KEY
    )
    previous_orders = facts.read_matching(changed_customers, "customer_id", before=run)
    affected_orders = materialize(upsert_rows(previous_orders, new_orders, ORDER_KEY))
    new_rows = build_order_mart(
        affected_orders,
        dimension.read_matching(affected_orders, "customer_id"),
        hot_keys,
    )
    previous_rows = mart.read_matching(affected_orders, "order_id", before=run)
    changes = materialize(find_changed_rows(new_rows, previous_rows, ORDER_KEY))
    mart.upsert(changes, run, check_key=False)
    return changes
