"""Dry run of the strict load that predicts which batches would load, without writing any table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import find_missing_parents
from tallyhouse.plans.records import record_errors_expr
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDERS, Feed
from tallyhouse.sources.landing import check_required_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.load_log import BAD_INPUT, SKIPPED, UNKNOWN_CUSTOMER

ACCEPTED = "accepted"


def run_preflight_checks(
    listing: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the expected ``verdict`` for each listed batch, assuming an empty warehouse.

    ``records`` maps each required file name to its raw records across all batches. The result
    includes a count for each error type. Customer references are checked only for batches whose
    files are valid.
    """
    missing_counts = (
        check_required_files(listing)
        .groupBy("batch_date")
        .agg(F.expr("count_if(NOT present) AS missing_files"))
    )
    error_counts = (
        reduce(
            DataFrame.union,
            (_count_key_errors(records[feed.file_name], feed) for feed in FEEDS),
        )
        .groupBy("batch_date")
        .agg(
            F.expr("sum(ill_formed) AS ill_formed_records"),
            F.expr("count_if(repeated) AS repeated_keys"),
        )
    )
    file_checks = materialize(
        missing_counts.join(error_counts, "batch_date", "left").fillna(0)
    )

    # Safe to broadcast: there is only one row per batch date.
    valid_batches = F.broadcast(
        file_checks.where("missing_files + ill_formed_records + repeated_keys = 0")
    )
    orders, customers = (
        records[feed.file_name].join(valid_batches, "batch_date", "left_semi")
        for feed in (ORDERS, CUSTOMERS)
    )
    orphan_counts = (
        find_missing_parents(orders, customers, "customer_id")
        .groupBy("batch_date")
        .agg(F.expr("sum(child_rows) AS unknown_customer_orders"))
    )
    verdict = (
        F.when(F.expr("missing_files > 0"), SKIPPED)
        .when(F.expr("ill_formed_records + repeated_keys > 0"), BAD_INPUT)
        .when(F.expr("unknown_customer_orders > 0"), UNKNOWN_CUSTOMER)
        .otherwise(ACCEPTED)
    )
    return (
        file_checks.join(orphan_counts, "batch_date", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def _count_key_errors(raw: DataFrame, feed: Feed) -> DataFrame:
    key_columns = [feed.forms[name].value(name).alias(name) for name in feed.key]
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in feed.key)
    return (
        raw.select("batch_date", *key_columns, record_errors_expr(feed).alias("faults"))
        .groupBy("batch_date", *feed.key)
        .agg(
            F.expr("count_if(faults <> '') AS ill_formed"),
            F.expr("count(1) AS records"),
        )
        .selectExpr(
            "batch_date", "ill_formed", f"records > 1 AND {key_not_null} AS repeated"
        )
    )
