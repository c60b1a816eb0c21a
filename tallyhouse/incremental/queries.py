"""Incremental jobs over an export archive: load the earlier batches, then apply the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.address_history import ADDRESS_HISTORY, merge_addresses
from tallyhouse.incremental.change_feed import ORDER_CHANGES, detect_changes
from tallyhouse.incremental.lifetime import CUSTOMER_LIFETIME, refresh_lifetime_metrics
from tallyhouse.incremental.mart import apply_batches_to_mart
from tallyhouse.schemas import CUSTOMERS, ITEM_KEY, ITEMS, ORDER_KEY, ORDERS
from tallyhouse.sources.archive import read_batches, read_table
from tallyhouse.warehouse.catalog import Warehouse


def order_change_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Store the new and changed records of each order export, and report the changed columns."""
    feed = Warehouse.temporary(spark)[ORDER_CHANGES]
    feed.replace(detect_changes(read_table(spark, archive, "order_batches"), ORDER_KEY))
    return feed.read().select(
        "order_id",
        "batch_date",
        "change",
        "previous_batch",
        "changed_columns",
        "order_status",
    )


def customer_lifetime_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Compute lifetime orders and revenue, refreshing only customers the latest batch affects."""
    warehouse = Warehouse.temporary(spark)
    earlier_batches, latest_batch = read_batches(spark, archive).split_newest()
    refresh_lifetime_metrics(warehouse, earlier_batches, run="earlier")
    refresh_lifetime_metrics(warehouse, latest_batch, run="newest")
    return warehouse[CUSTOMER_LIFETIME].read()


def mart_incremental_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert and return the mart rows that the latest batch adds or changes."""
    warehouse = Warehouse.temporary(spark)
    earlier_batches, latest_batch = read_batches(spark, archive).split_newest()
    apply_batches_to_mart(warehouse, earlier_batches, run="earlier")
    return apply_batches_to_mart(warehouse, latest_batch, run="newest")


def customer_address_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build the SCD Type 2 history of customer addresses, which the dimension does not retain."""
    warehouse = Warehouse.temporary(spark)
    earlier_batches, latest_batch = read_batches(spark, archive).split_newest(
        [CUSTOMERS]
    )
    merge_addresses(warehouse, earlier_batches.customers, run="earlier")
    merge_addresses(warehouse, latest_batch.customers, run="newest")
    return warehouse[ADDRESS_HISTORY].read()
