"""Validation that splits raw records into loadable and quarantined records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, MapType, StringType

from tallyhouse.functions.money import TOTAL
from tallyhouse.operators.constraints import (
    find_primary_key_violations,
    find_missing_parents,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.builders import CUSTOMER_BATCH_KEY, build_order_facts
from tallyhouse.plans.records import record_errors_expr, cast_raw_fields
from tallyhouse.schemas import ORDER_KEY, ORDERS, Feed, TableSpec
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

QUARANTINE = TableSpec(
    "quarantine",
    {
        "batch_date": DateType(),
        "file_name": StringType(),
        "reason": StringType(),
        "faults": StringType(),
        "raw_fields": MapType(StringType(), StringType()),
    },
)


class ValidationResult(NamedTuple):
    """Typed records that passed validation, and quarantine rows for those that failed."""

    kept: DataFrame
    set_aside: DataFrame


def parse_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Cast fields to their types, keeping the originals in ``raw`` and any errors in ``faults``."""
    return raw.select(
        "batch_date",
        *cast_raw_fields(feed),
        record_errors_expr(feed).alias("faults"),
        F.array(*feed.forms).alias("raw"),
    )


def to_quarantine_rows(records: DataFrame, feed: Feed, reason: str) -> DataFrame:
    """Convert parsed records to the quarantine table schema."""
    return records.select(
        "batch_date",
        F.lit(feed.file_name).alias("file_name"),
        F.lit(reason).alias("reason"),
        "faults",
        F.map_from_arrays(F.lit(list(feed.forms)), "raw").alias("raw_fields"),
    )


def validate_records(raw: DataFrame, feed: Feed) -> ValidationResult:
    """Quarantine malformed records, drop exact duplicates, and quarantine remaining key conflicts.

    Duplicate keys are detected from the key columns alone, and only their records are compared.
    """
    parsed, metrics = materialize_with_metrics(parse_records(raw, feed))
    valid = parsed.where("faults = ''")
    key = [*feed.key, "batch_date"]
    duplicate_keys = materialize(find_primary_key_violations(valid, key).select(*key))
    hot_keys = HotKeys.find(valid, key[0], metrics["row_count"])

    def filter_valid_records(keys_df: DataFrame, how: str) -> DataFrame:
        # Exact duplicates differ only by their row index in the materialized file.
        indexed = valid.withColumn("place", F.col("_metadata.row_index"))
        return hot_keys.join(indexed, keys_df, how, ["place"], also_on=key[1:]).select(
            *parsed.columns
        )

    values = F.struct(*(name for name in feed.forms if name not in key))
    duplicate_groups = materialize(
        filter_valid_records(duplicate_keys, "left_semi")
        .groupBy(*key)
        .agg(
            F.min(values).alias("low"),
            F.max(values).alias("high"),
            F.min("raw").alias("raw"),
        )
        .selectExpr(*key, "low.*", "'' AS faults", "raw", "low <> high AS conflicting")
    )
    deduplicated = duplicate_groups.where("NOT conflicting").select(*parsed.columns)
    conflicts = filter_valid_records(duplicate_groups.where("conflicting"), "left_semi")
    return ValidationResult(
        filter_valid_records(duplicate_keys, "left_anti").union(deduplicated),
        to_quarantine_rows(parsed.where("faults <> ''"), feed, "ill_formed").union(
            to_quarantine_rows(conflicts, feed, "conflicting_key")
        ),
    )


def validate_customer_references(
    orders: ValidationResult, known_customers: DataFrame
) -> ValidationResult:
    """Quarantine orders whose customer is unknown as of the order's batch date."""
    missing_customers = find_missing_parents(
        orders.kept, known_customers, "customer_id"
    )
    return _quarantine_customer_orders(orders, missing_customers, "unknown_customer")


def validate_totals(orders: ValidationResult, items: DataFrame) -> ValidationResult:
    """Quarantine orders whose own total, or else their customer's batch total, overflows ``TOTAL``."""
    reason = "total_out_of_range"
    overflows = F.col("order_revenue").try_cast(TOTAL).isNull()
    order_facts = materialize(build_order_facts(orders.kept, items))
    in_range = order_facts.where(~overflows)
    customer_totals = in_range.groupBy(*CUSTOMER_BATCH_KEY).agg(
        F.sum("order_revenue").alias("order_revenue")
    )
    quarantine_df = orders.set_aside.union(
        to_quarantine_rows(order_facts.where(overflows), ORDERS, reason)
    )
    result = ValidationResult(in_range.select(*orders.kept.columns), quarantine_df)
    return _quarantine_customer_orders(result, customer_totals.where(overflows), reason)


def _quarantine_customer_orders(
    orders: ValidationResult, customer_batch_keys: DataFrame, reason: str
) -> ValidationResult:
    customers = materialize(customer_batch_keys)
    hot_keys = HotKeys.find(orders.kept, "customer_id")
    valid, rejected = (
        hot_keys.join(orders.kept, customers, how, ORDER_KEY, also_on=["batch_date"])
        for how in ("left_anti", "left_semi")
    )
    return ValidationResult(
        valid, orders.set_aside.union(to_quarantine_rows(rejected, ORDERS, reason))
    )
