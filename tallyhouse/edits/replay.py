"""Rebuild the warehouse as of any date from its batches, removals and id changes.

The result is equivalent to replaying all events chronologically under these rules:

* A batch is loaded at the start of its date. For edits with the same timestamp, removals come
  first, and edits of the same kind are ordered by request number.
* Orphan rows are excluded: orders whose customer does not exist and items whose order does not.
* Removing a customer nulls the customer id on its orders. Removing an order cascades to its items.
  A later batch may reinsert either as a new row.
* An id change cascades to child rows. It is rejected if, at that time, the old id does not exist
  or the new id already does.

Rejected edits and orphan rows are stored with their reasons. Events are not actually applied one
at a time: ``EditOutcomes`` resolves the final state of all ingested rows in bulk.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tallyhouse.edits.fates import EditOutcomes, EditRequests
from tallyhouse.edits.rulings import REMOVED
from tallyhouse.operators.keyed import get_latest_records
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import (
    CUSTOMER_BATCH_KEY,
    build_customer_dimension,
    build_item_facts,
    build_order_facts,
)
from tallyhouse.schemas import (
    CUSTOMER_KEY,
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    ITEM_KEY,
    ORDER_KEY,
    TableSpec,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.batch_load import refresh_mart
from tallyhouse.warehouse.catalog import Warehouse

REJECTED_EDITS = TableSpec(
    "refused_edits",
    {
        "edit": StringType(),
        "number": LongType(),
        "entity": StringType(),
        "id": StringType(),
        "new_id": StringType(),
        "refusal": StringType(),
    },
)

ORPHAN_ROWS = TableSpec(
    "left_out_rows",
    {
        "batch_date": DateType(),
        "order_id": StringType(),
        "order_item_id": IntegerType(),
        "reason": StringType(),
    },
)


def replay(
    warehouse: Warehouse,
    batches: Batches,
    removals: DataFrame,
    key_changes: DataFrame,
    as_of: date = date.max,
) -> None:
    """Populate an empty warehouse with the dimension, facts and mart as of the end of a day."""
    batches = batches.through(as_of)
    facts = build_order_facts(batches.orders, batches.items).select(
        *FACT_ORDER.columns, "batch_date"
    )
    requests = EditRequests(removals, key_changes, as_of)
    facts, customer_outcomes = run_concurrently(
        warehouse.spark,
        partial(materialize, facts),
        partial(EditOutcomes, "customer", batches.customers, requests),
    )
    resolved_facts = customer_outcomes.of_children(
        facts, batches.hot_customers, ORDER_KEY
    )
    orders = materialize(
        resolved_facts.withColumn("customer_id", F.col("customer_fate.final_id"))
    )
    valid_orders = orders.where("has_parent")
    order_outcomes = EditOutcomes("order", valid_orders, requests)
    items = order_outcomes.of_children(
        build_item_facts(batches.items), batches.hot_orders, ITEM_KEY
    )
    items = materialize(items)

    customers = customer_outcomes.of(batches.customers)
    dimension = build_customer_dimension(batches.customers, facts).join(
        customers.select(*CUSTOMER_BATCH_KEY, "customer_fate"), CUSTOMER_BATCH_KEY
    )
    rejected_edits = (
        requests.incomplete.withColumn("refusal", F.lit("incomplete"))
        .unionByName(customer_outcomes.refusals())
        .unionByName(order_outcomes.refusals())
    )
    tables = {
        DIM_CUSTOMER: _get_latest_surviving_rows(dimension, "customer", CUSTOMER_KEY),
        FACT_ORDER: _get_latest_surviving_rows(
            order_outcomes.of(valid_orders), "order", ORDER_KEY
        ),
        FACT_ORDER_ITEM: _get_latest_surviving_rows(
            items.where("has_parent"), "order", ITEM_KEY
        ),
        REJECTED_EDITS: rejected_edits.selectExpr(
            "*", f"if(kind = {REMOVED}, 'removal', 'change') edit"
        ),
        ORPHAN_ROWS: _build_orphan_rows(orders, items),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse[spec].replace, df) for spec, df in tables.items()),
    )
    refresh_mart(warehouse)


def _build_orphan_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    orders, items = (df.where("NOT has_parent") for df in (orders, items))
    return items.selectExpr("batch_date", *ITEM_KEY, "'unknown_order' AS reason").union(
        orders.selectExpr("batch_date", *ORDER_KEY, "NULL", "'unknown_customer'")
    )


def _get_latest_surviving_rows(
    df: DataFrame, entity: str, key_columns: Sequence[str]
) -> DataFrame:
    rekeyed_df = df.withColumn(f"{entity}_id", F.col(f"{entity}_fate.final_id"))
    return get_latest_records(rekeyed_df.where(f"{entity}_id IS NOT NULL"), key_columns)
