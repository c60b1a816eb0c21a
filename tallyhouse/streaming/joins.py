"""Streaming jobs that join feeds regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.functions.money import GRAND_TOTAL, PRICE
from tallyhouse.incremental.mart import propagate_to_mart
from tallyhouse.operators.keyed import drop_stale_rows
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.builders import (
    CUSTOMER_BATCH_KEY,
    ORDER_BATCH_KEY,
    build_customer_dimension,
    build_item_facts,
    compute_item_totals,
    with_item_totals,
)
from tallyhouse.schemas import (
    CUSTOMER_KEY,
    CUSTOMERS,
    ITEM_KEY,
    ITEMS,
    ORDER_KEY,
    ORDERS,
    TableSpec,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import MicroBatch
from tallyhouse.warehouse.catalog import Warehouse

CUSTOMER_ROWS = TableSpec("customer_rows", CUSTOMERS.batch_columns)
ORDER_ROWS = TableSpec("order_rows", ORDERS.batch_columns)
PARTIAL_ITEM_TOTALS = TableSpec(
    "partial_item_totals",
    {
        "order_id": StringType(),
        "batch_date": DateType(),
        "num_items": LongType(),
        "items_subtotal": GRAND_TOTAL,
    },
)

_ITEM_COLUMNS = {
    "batch_date": DateType(),
    "order_id": StringType(),
    "order_item_id": ITEMS.columns["order_item_id"],
    "seller_id": StringType(),
    "price": PRICE,
}
_ORDER_COLUMNS = {"customer_id": StringType(), "order_status": StringType()}

MATCHABLE_ORDERS = TableSpec(
    "matchable_orders",
    {"order_id": StringType(), "batch_date": DateType(), **_ORDER_COLUMNS},
)
PENDING_ITEMS = TableSpec("early_items", _ITEM_COLUMNS)
MATCHED_ITEMS = TableSpec("matched_items", {**_ITEM_COLUMNS, **_ORDER_COLUMNS})


def match_items_to_orders(warehouse: Warehouse, arrived: MicroBatch) -> None:
    """Join items to orders on order ID and batch date, and append the new matches.

    An item that arrives before its order is buffered once and matched only against later arrivals.
    Each micro-batch therefore reads stored rows only for its own batch dates, and rewrites none.
    """
    arrived = arrived.stored()
    orders_table = warehouse[MATCHABLE_ORDERS]
    pending_table = warehouse[PENDING_ITEMS]
    run_id = arrived.run

    def union_with_stored(
        new_df: DataFrame, table: Table, flag_column: str
    ) -> DataFrame:
        stored_df = (
            table.read(before=run_id)
            .where(arrived.same_batches)
            .selectExpr("*", "false")
        )
        return new_df.selectExpr(*table.columns, f"true AS {flag_column}").union(
            stored_df
        )

    orders = union_with_stored(arrived.of(ORDERS), orders_table, "new_order")
    items = union_with_stored(
        build_item_facts(arrived.of(ITEMS)), pending_table, "new_item"
    )
    hot_keys = HotKeys.find(items, "order_id")
    joined_df = materialize(
        hot_keys.join(items, orders, "left", ITEM_KEY, also_on=["batch_date"])
    )
    matched_df = joined_df.where("new_order IS NOT NULL AND (new_order OR new_item)")
    run_concurrently(
        warehouse.spark,
        partial(orders_table.append, arrived.of(ORDERS), run_id),
        partial(warehouse[MATCHED_ITEMS].append, matched_df, run_id),
        partial(
            pending_table.append,
            joined_df.where("new_item AND new_order IS NULL"),
            run_id,
        ),
    )


def update_mart(warehouse: Warehouse, arrived: MicroBatch) -> None:
    """Store the micro-batch and rebuild the affected dimension, fact and mart rows.

    A new row affects only the order and customer rows of its own batch, and those are skipped if
    a later batch contains the same order or customer.
    """
    arrived = arrived.stored()
    new_customers, new_orders, new_items = map(arrived.of, (CUSTOMERS, ORDERS, ITEMS))
    run_concurrently(
        warehouse.spark,
        partial(warehouse[CUSTOMER_ROWS].append, new_customers, arrived.run),
        partial(warehouse[ORDER_ROWS].append, new_orders, arrived.run),
        partial(
            warehouse[PARTIAL_ITEM_TOTALS].append,
            compute_item_totals(new_items),
            arrived.run,
        ),
    )
    customer_rows = warehouse[CUSTOMER_ROWS].read().where(arrived.same_or_later_batches)
    order_rows = warehouse[ORDER_ROWS].read().where(arrived.same_or_later_batches)
    item_totals = (
        warehouse[PARTIAL_ITEM_TOTALS]
        .read()
        .where(arrived.same_batches)
        .groupBy(*ORDER_BATCH_KEY)
        .agg(
            F.expr("sum(num_items) AS num_items"),
            F.expr("sum(items_subtotal) AS items_subtotal"),
        )
    )
    affected_order_keys = (
        new_orders.select(*ORDER_BATCH_KEY)
        .union(new_items.select(*ORDER_BATCH_KEY))
        .distinct()
    )
    order_facts = materialize(
        with_item_totals(order_rows.where(arrived.same_batches), item_totals).join(
            affected_order_keys.withColumn("touched", F.lit(True)),
            ORDER_BATCH_KEY,
            "left",
        )
    )
    affected_orders = order_facts.where("touched")
    affected_customer_keys = affected_orders.select(*CUSTOMER_BATCH_KEY).union(
        new_customers.select(*CUSTOMER_BATCH_KEY)
    )
    affected_customers = customer_rows.join(
        affected_customer_keys.distinct(), CUSTOMER_BATCH_KEY, "left_semi"
    )
    propagate_to_mart(
        warehouse,
        build_customer_dimension(
            drop_stale_rows(affected_customers, customer_rows, CUSTOMER_KEY),
            order_facts,
        ),
        drop_stale_rows(affected_orders, order_rows, ORDER_KEY),
        arrived.run,
    )
