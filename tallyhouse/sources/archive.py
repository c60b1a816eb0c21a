"""Readers for the export archive, a directory with one Parquet table per source record type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, LongType, StringType, TimestampNTZType

from tallyhouse.plans.batches import Batches
from tallyhouse.schemas import CUSTOMERS, ITEMS, ORDERS, Feed, build_schema

ARCHIVE_TABLES: Mapping[str, Mapping[str, DataType]] = {
    "landing_files": {
        "file_path": StringType(),
        "batch_date": DateType(),
        "file_name": StringType(),
        "arrived_at": TimestampNTZType(),
    },
    "raw_customers": {**CUSTOMERS.raw_columns, "batch_date": DateType()},
    "raw_orders": {**ORDERS.raw_columns, "batch_date": DateType()},
    "raw_order_items": {**ITEMS.raw_columns, "batch_date": DateType()},
    "customer_csv_files": {
        "file_id": LongType(),
        "uploaded_at": TimestampNTZType(),
        "content": StringType(),
    },
    "customer_batches": CUSTOMERS.batch_columns,
    "order_batches": ORDERS.batch_columns,
    "order_item_batches": ITEMS.batch_columns,
    "removal_requests": {
        "request_id": LongType(),
        "entity": StringType(),
        "entity_id": StringType(),
        "requested_at": TimestampNTZType(),
    },
    "key_changes": {
        "change_id": LongType(),
        "entity": StringType(),
        "old_id": StringType(),
        "new_id": StringType(),
        "changed_at": TimestampNTZType(),
    },
}

_BATCH_TABLES = {
    CUSTOMERS: "customer_batches",
    ORDERS: "order_batches",
    ITEMS: "order_item_batches",
}


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(build_schema(ARCHIVE_TABLES[name])).parquet(
        f"{archive}/{name}.parquet"
    )


def read_raw(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records, filling fields missing from short records with empty strings."""
    return read_table(spark, archive, f"raw_{feed.name}").fillna("")


def read_batches(spark: SparkSession, archive: str) -> Batches:
    """Read all typed batches in the archive."""
    return Batches(lambda feed: read_table(spark, archive, _BATCH_TABLES[feed]))
