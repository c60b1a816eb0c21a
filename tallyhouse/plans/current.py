"""Current-state views over a series of batches, using the latest record for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import get_latest_records
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import build_order_facts, with_order_dates
from tallyhouse.schemas import CUSTOMER_KEY, ITEM_KEY, ORDER_KEY

HAS_CUSTOMER_AND_DATE = "customer_id IS NOT NULL AND order_date IS NOT NULL"
HAS_PRODUCT = "product_id <> ''"


def get_current_customers(batches: Batches) -> DataFrame:
    """Return the latest record for each customer."""
    return get_latest_records(batches.customers, CUSTOMER_KEY)


def current_orders(batches: Batches) -> DataFrame:
    """Return the latest record for each order, with its purchase and delivery dates."""
    return with_order_dates(get_latest_records(batches.orders, ORDER_KEY))


def get_current_order_facts(batches: Batches) -> DataFrame:
    """Return the latest record for each order, with totals from the items in the same batch."""
    return build_order_facts(
        get_latest_records(batches.orders, ORDER_KEY), batches.items
    )


def get_current_items(batches: Batches) -> DataFrame:
    """Return the latest record for each item, including items with no matching order."""
    return get_latest_records(batches.items, ITEM_KEY)


def sold_items(batches: Batches, *order_cols: str) -> DataFrame:
    """Return current items that have a matching order, with the current order's ``order_cols``."""
    if order_cols:
        orders = current_orders(batches).select("order_id", *order_cols)
        how = "inner"
    else:
        orders = batches.orders.select("order_id")
        how = "left_semi"
    return batches.hot_orders.join(
        get_current_items(batches), orders, how, spread_by=ITEM_KEY
    )


def with_current_customer(
    orders: DataFrame, batches: Batches, *customer_cols: str
) -> DataFrame:
    """Add ``customer_cols`` from each order's latest customer record, or nulls if unmatched."""
    customers = get_current_customers(batches).select("customer_id", *customer_cols)
    return batches.hot_customers.join(orders, customers, "left", spread_by=ORDER_KEY)


def with_sentinel_batch_date(existing_keys: DataFrame) -> DataFrame:
    """Add a sentinel ``batch_date`` so existing keys sort before those of any incoming batch."""
    return existing_keys.withColumn("batch_date", F.expr("DATE '0001-01-01'"))
