"""Schemas for the three export feeds and the seven warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.forms import (
    INTEGER,
    MONEY,
    OPTIONAL_TIME,
    TIME,
    ZIP,
    FieldFormat,
    TextFormat,
)
from tallyhouse.functions.money import PRICE, TOTAL

CUSTOMER_KEY = ("customer_id",)
ORDER_KEY = ("order_id",)
ITEM_KEY = ("order_id", "order_item_id")


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a stored table. A table without a key is append-only.

    ``max_lengths`` sets the maximum length of string columns, in code points.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return build_schema(self.columns)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of one export feed in a batch: its file name, field formats and key."""

    name: str
    file_name: str
    forms: Mapping[str, FieldFormat]
    key: tuple[str, ...]

    @property
    def raw_columns(self) -> dict[str, DataType]:
        """The raw landing columns, all typed as strings."""
        return dict.fromkeys(self.forms, StringType())

    @property
    def columns(self) -> dict[str, DataType]:
        return {
            name: field_format.data_type for name, field_format in self.forms.items()
        }

    @property
    def batch_columns(self) -> dict[str, DataType]:
        """The typed columns plus ``batch_date``."""
        return {**self.columns, "batch_date": DateType()}

    @property
    def staging(self) -> TableSpec:
        return TableSpec(f"stg_{self.name}", self.columns, self.key)


# File names, field names and length limits match the source systems' exports.
CUSTOMERS = Feed(
    "customers",
    "customers_data.csv",
    {
        "customer_id": TextFormat(50),
        "customer_unique_id": TextFormat(50),
        "customer_zip_code_prefix": ZIP,
        "customer_city": TextFormat(255),
        "customer_state": TextFormat(10),
    },
    CUSTOMER_KEY,
)

ORDERS = Feed(
    "orders",
    "orders_data.csv",
    {
        "order_id": TextFormat(50),
        "customer_id": TextFormat(50),
        "order_status": TextFormat(50),
        "order_purchase_timestamp": TIME,
        "order_approved_at": OPTIONAL_TIME,
        "order_delivered_carrier_date": OPTIONAL_TIME,
        "order_delivered_customer_date": OPTIONAL_TIME,
        "order_estimated_delivery_date": OPTIONAL_TIME,
    },
    ORDER_KEY,
)

ITEMS = Feed(
    "order_items",
    "order_items_data.csv",
    {
        "order_id": TextFormat(50),
        "order_item_id": INTEGER,
        "product_id": TextFormat(50),
        "seller_id": TextFormat(50),
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    ITEM_KEY,
)

FEEDS = (CUSTOMERS, ORDERS, ITEMS)

# Warehouse tables. Columns are listed in the order they are returned to readers.
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {
        "customer_id": StringType(),
        "customer_unique_id": StringType(),
        "city": StringType(),
        "state": StringType(),
        "first_order_date": DateType(),
        "last_order_date": DateType(),
        "total_orders": IntegerType(),
        "total_revenue": TOTAL,
    },
    CUSTOMER_KEY,
    max_lengths={"customer_id": 50, "customer_unique_id": 50, "city": 255, "state": 10},
)

FACT_ORDER = TableSpec(
    "fact_order",
    {
        "order_id": StringType(),
        "customer_id": StringType(),
        "order_date": DateType(),
        "order_status": StringType(),
        "num_items": IntegerType(),
        "items_subtotal": TOTAL,
        "order_revenue": TOTAL,
        "delivered_date": DateType(),
    },
    ORDER_KEY,
    max_lengths={"order_id": 50, "customer_id": 50, "order_status": 50},
)

FACT_ORDER_ITEM = TableSpec(
    "fact_order_item",
    {
        "order_id": StringType(),
        "order_item_id": IntegerType(),
        "product_id": StringType(),
        "seller_id": StringType(),
        "price": PRICE,
    },
    ITEM_KEY,
    max_lengths={"order_id": 50, "product_id": 50, "seller_id": 50},
)

FINAL_ORDERS = TableSpec(
    "final_orders",
    {
        "order_id": StringType(),
        "order_date": DateType(),
        "order_status": StringType(),
        "num_items": IntegerType(),
        "items_subtotal": TOTAL,
        "order_revenue": TOTAL,
        "delivered_date": DateType(),
        "customer_id": StringType(),
        "customer_unique_id": StringType(),
        "customer_city": StringType(),
        "customer_state": StringType(),
        "first_order_date": DateType(),
        "last_order_date": DateType(),
        "total_orders": IntegerType(),
        "total_revenue": TOTAL,
    },
    ORDER_KEY,
    max_lengths={
        **FACT_ORDER.max_lengths,
        "customer_unique_id": 50,
        "customer_city": 255,
        "customer_state": 10,
    },
)

WAREHOUSE_TABLES = (
    *(feed.staging for feed in FEEDS),
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FINAL_ORDERS,
)
