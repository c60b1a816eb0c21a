"""Customer address history (SCD Type 2): one row per address validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType

from tallyhouse.schemas import CUSTOMERS, TableSpec
from tallyhouse.warehouse.catalog import Warehouse

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")

ADDRESS_HISTORY = TableSpec(
    "customer_address_history",
    {
        "customer_id": StringType(),
        "version": IntegerType(),
        **{name: CUSTOMERS.columns[name] for name in ADDRESS_COLUMNS},
        "valid_from": DateType(),
        "valid_to": DateType(),
        "is_current": BooleanType(),
    },
    key=("customer_id", "version"),
)


def get_changed_periods(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the periods opened by new customer rows and the current periods they close."""
    timeline = (
        history.where("is_current")
        .selectExpr(
            "customer_id", *ADDRESS_COLUMNS, "valid_from", "version AS stored_version"
        )
        .union(
            customers.selectExpr("customer_id", *ADDRESS_COLUMNS, "batch_date", "NULL")
        )
    )
    # A customer has at most one row per batch, which bounds the window partition size.
    window = Window.partitionBy("customer_id").orderBy(
        "valid_from", F.desc("stored_version")
    )
    address = F.struct(*ADDRESS_COLUMNS)
    first_version = F.coalesce(F.max("stored_version").over(window), F.lit(1))
    return (
        timeline.withColumn("moved", ~address.eqNullSafe(F.lag(address).over(window)))
        .where("moved")
        .withColumns(
            {
                "version": first_version + F.row_number().over(window) - 1,
                "valid_to": F.lead("valid_from").over(window),
            }
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .where("stored_version IS NULL OR NOT is_current")
        .select(*ADDRESS_HISTORY.columns)
    )


def merge_addresses(warehouse: Warehouse, customers: DataFrame, run: str) -> int:
    """Merge new customer rows into the stored history and return the number of periods written."""
    history = warehouse[ADDRESS_HISTORY]
    existing_periods = history.read_matching(customers, "customer_id", before=run)
    return history.upsert(
        get_changed_periods(existing_periods, customers), run, check_key=False
    )
