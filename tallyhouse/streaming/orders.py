"""Streaming jobs for the order feed: file ingestion and upserts of current orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import DateType, StringType

from tallyhouse.operators.keyed import drop_stale_rows, find_new_rows
from tallyhouse.plans.builders import with_order_dates
from tallyhouse.schemas import ORDER_KEY, ORDERS, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import read_landed
from tallyhouse.streaming.runner import MicroBatch
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.screening import QUARANTINE, parse_records, to_quarantine_rows

LANDED_ORDERS = TableSpec("landed_orders", {"batch_date": DateType(), **ORDERS.columns})

CURRENT_ORDERS = TableSpec(
    "current_orders",
    {
        "order_id": StringType(),
        "customer_id": StringType(),
        "order_status": StringType(),
        "order_date": DateType(),
        "delivered_date": DateType(),
        "batch_date": DateType(),
    },
    ORDER_KEY,
)


def ingest_order_records(warehouse: Warehouse, arrived: MicroBatch) -> None:
    """Append new valid records from the landed files and quarantine malformed ones."""
    records = parse_records(read_landed(arrived.rows, ORDERS), ORDERS)
    arrived = MicroBatch(records, arrived.run).stored()
    landed_table = warehouse[LANDED_ORDERS]
    parsed_df = arrived.rows
    valid_df = parsed_df.where("faults = ''").select(*landed_table.columns)
    stored_df = landed_table.read(before=arrived.run).where(arrived.same_batches)
    quarantine_df = to_quarantine_rows(
        parsed_df.where("faults <> ''"), ORDERS, "ill_formed"
    )
    run_concurrently(
        warehouse.spark,
        partial(landed_table.append, find_new_rows(valid_df, stored_df), arrived.run),
        partial(warehouse[QUARANTINE].append, quarantine_df, arrived.run),
    )


def upsert_current_orders(warehouse: Warehouse, arrived: MicroBatch) -> None:
    """Upsert the latest row for each order, unless the stored row is from a later batch."""
    table = warehouse[CURRENT_ORDERS]
    stored_df = table.written_rows().where(arrived.same_or_later_batches)
    updates_df = drop_stale_rows(arrived.latest_of(ORDERS), stored_df, ORDER_KEY)
    table.upsert(with_order_dates(updates_df), arrived.run, check_key=False)
