"""Audits and reconciliations of an export archive."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.current import get_current_customers, current_orders
from tallyhouse.plans.records import parse_items_leniently
from tallyhouse.quality.consistency import (
    find_order_rule_violations,
    find_foreign_key_violations,
)
from tallyhouse.quality.matching import (
    find_case_collisions,
    resolve_identity_groups,
    standardise_city_names,
)
from tallyhouse.quality.raw_audit import (
    profile_columns,
    find_field_errors,
    find_key_violations,
)
from tallyhouse.quality.reconciliation import (
    compute_control_totals,
    find_customer_metric_mismatches,
    find_order_total_mismatches,
)
from tallyhouse.schemas import CUSTOMERS, FEEDS, ITEMS, Feed
from tallyhouse.sources.archive import read_batches, read_raw, read_table
from tallyhouse.sources.landing import check_required_files
from tallyhouse.sources.uploads import (
    REJECTED_UPLOADS,
    audit_headers,
    parse_records_by_header,
    find_rejected_files,
)
from tallyhouse.warehouse.catalog import Warehouse


def landing_file_check(spark: SparkSession, archive: str) -> DataFrame:
    """Report which of the three required files each batch has and whether it is ready to load."""
    return check_required_files(read_table(spark, archive, "landing_files"))


def read_csv_by_header(spark: SparkSession, archive: str) -> DataFrame:
    """Parse all uploaded customer CSV files, mapping columns by each file's header.

    Files with a missing column are skipped and reported as rejected.
    """
    files = read_table(spark, archive, "customer_csv_files")
    columns = list(CUSTOMERS.forms)
    Warehouse.temporary(spark).report(
        REJECTED_UPLOADS, find_rejected_files(files, columns)
    )
    return parse_records_by_header(files, columns)


def csv_header_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report missing columns, extra columns and ragged rows in each uploaded customer CSV file."""
    return audit_headers(
        read_table(spark, archive, "customer_csv_files"), list(CUSTOMERS.forms)
    )


def ill_formed_fields(spark: SparkSession, archive: str) -> DataFrame:
    """List every raw value that strict staging would reject, so all can be fixed at once."""
    return _audit_each_feed(spark, archive, find_field_errors)


def primary_key_violations(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate or incomplete primary keys within each raw file."""
    return _audit_each_feed(spark, archive, find_key_violations)


def raw_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each raw column's empty values, cardinality and length to detect export drift."""
    return _audit_each_feed(spark, archive, profile_columns)


def lenient_order_items(spark: SparkSession, archive: str) -> DataFrame:
    """Parse all raw items without failing: invalid prices become 0, other invalid values null."""
    return parse_items_leniently(read_raw(spark, archive, ITEMS))


def case_colliding_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find raw ids that differ only in case and would collide in a case-insensitive database."""
    id_dfs = (
        read_raw(spark, archive, feed).select(F.lit(entity), f"{entity}_id")
        for entity in ("customer", "order")
        for feed in FEEDS
        if f"{entity}_id" in feed.forms
    )
    return find_case_collisions(
        reduce(DataFrame.union, id_dfs).toDF("entity", "spelling")
    )


def foreign_key_violations(spark: SparkSession, archive: str) -> DataFrame:
    """Report the missing parents of orphaned orders and items, and when they arrived, if ever."""
    return find_foreign_key_violations(read_batches(spark, archive))


def order_consistency_checks(spark: SparkSession, archive: str) -> DataFrame:
    """Find current orders with missing values, impossible dates or an inconsistent status."""
    return find_order_rule_violations(current_orders(read_batches(spark, archive)))


def reconcile_order_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Find orders with mismatched totals due to late-arriving, dropped or repriced items."""
    return find_order_total_mismatches(read_batches(spark, archive))


def reconcile_customer_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Find customers whose single-batch dimension metrics differ from their lifetime totals."""
    return find_customer_metric_mismatches(read_batches(spark, archive))


def batch_control_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute row counts and amounts of matched, late and orphaned items for each batch."""
    return compute_control_totals(read_batches(spark, archive))


def city_name_cleanup(spark: SparkSession, archive: str) -> DataFrame:
    """Map each city spelling to its most common variant, so reports group them together."""
    return standardise_city_names(get_current_customers(read_batches(spark, archive)))


def customer_identity_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group accounts that belong to the same person, using current and historical person ids."""
    return resolve_identity_groups(read_table(spark, archive, "customer_batches"))


def _audit_each_feed(
    spark: SparkSession, archive: str, audit_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    audit_dfs = (
        audit_fn(read_raw(spark, archive, feed), feed).selectExpr(
            f"'raw_{feed.name}' AS table_name", "*"
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, audit_dfs)
