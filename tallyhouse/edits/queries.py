"""Jobs that load the current snapshot of an export archive and apply its edit requests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.edits.key_chains import resolve_final_ids
from tallyhouse.edits.mart_purge import purge_mart
from tallyhouse.edits.relations import CUSTOMER_ORDERS, ORDER_ITEMS, Relation
from tallyhouse.edits.replay import replay
from tallyhouse.incremental.mart import build_current_dimension_and_facts
from tallyhouse.plans.builders import build_item_facts, build_order_mart
from tallyhouse.plans.current import get_current_customers, current_orders, sold_items
from tallyhouse.schemas import (
    CUSTOMERS,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FINAL_ORDERS,
    TableSpec,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import read_batches, read_table
from tallyhouse.warehouse.catalog import Warehouse

# Edits do not involve aggregate columns, so these jobs store customers and orders without them.
_CUSTOMERS = TableSpec("customers", CUSTOMERS.columns, CUSTOMERS.key)
_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status")
_ORDERS = TableSpec(
    "orders", {c: FACT_ORDER.columns[c] for c in _ORDER_COLUMNS}, FACT_ORDER.key
)
_CUSTOMER_ORDERS = replace(CUSTOMER_ORDERS, parent=_CUSTOMERS, child=_ORDERS)
_ORDER_ITEMS = replace(ORDER_ITEMS, parent=_ORDERS)


def delete_customers_set_null(spark: SparkSession, archive: str) -> DataFrame:
    """Delete the requested customers, null their id on orders, and return all orders."""
    return _get_child_rows_after_removals(spark, archive, _CUSTOMER_ORDERS)


def delete_orders_cascade(spark: SparkSession, archive: str) -> DataFrame:
    """Delete the requested orders, cascade to their items, and return the remaining items."""
    return _get_child_rows_after_removals(spark, archive, _ORDER_ITEMS)


def rekey_customers_cascade(spark: SparkSession, archive: str) -> DataFrame:
    """Apply non-conflicting customer id changes, cascade to orders, and return the orders."""
    return _get_child_rows_after_key_changes(spark, archive, _CUSTOMER_ORDERS).drop(
        "order_date"
    )


def rekey_orders_cascade(spark: SparkSession, archive: str) -> DataFrame:
    """Apply non-conflicting order id changes, cascade to items, and return the items."""
    return _get_child_rows_after_key_changes(spark, archive, _ORDER_ITEMS)


def mart_removal_purge(spark: SparkSession, archive: str) -> DataFrame:
    """Purge the requested orders and customers from the mart and return the affected rows."""
    batches = read_batches(spark, archive)
    mart = Warehouse.temporary(spark)[FINAL_ORDERS]
    dimension, facts = build_current_dimension_and_facts(batches)
    mart.replace(build_order_mart(facts, dimension, batches.hot_customers))
    return purge_mart(
        mart, read_table(spark, archive, "removal_requests"), batches.customers
    )


def resolve_key_chains(spark: SparkSession, archive: str) -> DataFrame:
    """Map every changed id to the id at the end of its chain of changes."""
    return resolve_final_ids(read_table(spark, archive, "key_changes"))


def warehouse_replay_with_edits(
    spark: SparkSession, archive: str, as_of: date = date.max
) -> DataFrame:
    """Rebuild the warehouse from batches, removals and id changes as of a date; return its mart."""
    warehouse = Warehouse.temporary(spark)
    replay(
        warehouse,
        read_batches(spark, archive),
        read_table(spark, archive, "removal_requests"),
        read_table(spark, archive, "key_changes"),
        as_of,
    )
    return warehouse[FINAL_ORDERS].read()


def _get_child_rows_after_removals(
    spark: SparkSession, archive: str, relation: Relation
) -> DataFrame:
    warehouse = _build_snapshot_warehouse(spark, archive, relation)
    relation.delete(
        warehouse, read_table(spark, archive, "removal_requests"), run="removals"
    )
    return warehouse[relation.child].read()


def _get_child_rows_after_key_changes(
    spark: SparkSession, archive: str, relation: Relation
) -> DataFrame:
    warehouse = _build_snapshot_warehouse(spark, archive, relation)
    relation.rekey(
        warehouse, read_table(spark, archive, "key_changes"), run="key changes"
    )
    return warehouse[relation.child].read()


def _build_snapshot_warehouse(
    spark: SparkSession, archive: str, relation: Relation
) -> Warehouse:
    """Build a temporary warehouse with the latest row per key in the parent and child tables."""
    warehouse = Warehouse.temporary(spark)
    batches = read_batches(spark, archive)
    snapshot_builders = {
        _CUSTOMERS: get_current_customers,
        _ORDERS: current_orders,
        FACT_ORDER_ITEM: lambda batches: build_item_facts(sold_items(batches)),
    }

    def write_snapshot(spec: TableSpec) -> None:
        warehouse[spec].replace(snapshot_builders[spec](batches))

    run_concurrently(
        spark,
        partial(write_snapshot, relation.parent),
        partial(write_snapshot, relation.child),
    )
    return warehouse
