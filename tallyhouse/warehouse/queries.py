"""Load jobs that rebuild a warehouse from an export archive and return one of its tables.

Each job starts from an empty, temporary warehouse. To persist the result, use
``load_landing_area`` or ``BatchLoad`` with a ``Warehouse`` at your own location.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import QualityGateError, WarehouseError
from tallyhouse.operators.keyed import get_latest_records
from tallyhouse.plans.batches import is_latest_batch
from tallyhouse.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FEEDS,
    FINAL_ORDERS,
    ITEMS,
    ORDERS,
    Feed,
    TableSpec,
    build_schema,
)
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources.archive import read_batches, read_raw, read_table
from tallyhouse.sources.database import URL_SETTING, Database, embedded_database
from tallyhouse.sources.landing import REQUIRED_FILES, LandingArea
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Version
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.landing_load import LandingLoader, load_landing_area
from tallyhouse.warehouse.load_log import LOAD_LOG
from tallyhouse.warehouse.preflight import ACCEPTED, run_preflight_checks
from tallyhouse.warehouse.quarantine_load import QuarantineLoader
from tallyhouse.warehouse.screening import QUARANTINE
from tallyhouse.warehouse.staging import validate_files

log = logging.getLogger(__name__)


def warehouse_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load every landed batch through staging into the warehouse, and return the order mart."""
    return _run_landing_load(spark, archive)[FINAL_ORDERS].read()


def warehouse_load_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Load every landed batch, and return each batch's outcome and per-table row counts."""
    return _run_landing_load(spark, archive)[LOAD_LOG].read().drop("cause")


def warehouse_load_gated(spark: SparkSession, archive: str) -> DataFrame:
    """Load every landed batch with the quality gate enabled, and return the last published mart."""
    mart = _run_landing_load(spark, archive, gated=True)[FINAL_ORDERS]
    published = mart.last_version()
    return mart.read().select(
        "order_id",
        "customer_id",
        "order_date",
        "num_items",
        "order_revenue",
        F.lit(published.run if published else None)
        .cast("date")
        .alias("published_batch"),
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a load between two table writes."""


def warehouse_load_restart(spark: SparkSession, archive: str) -> DataFrame:
    """Simulate a failure between two fact table writes, restart, then rerun the last batch.

    Returns the order item fact table, which must match that of an uninterrupted load.
    """
    landing, verdicts = run_concurrently(
        spark,
        lambda: _restore_landing_area(spark, archive),
        lambda: load_preflight(spark, archive),
    )
    batches_with_orders = (
        read_raw(spark, archive, ORDERS).select("batch_date").distinct()
    )
    accepted = verdicts.where(F.col("verdict") == ACCEPTED).join(
        batches_with_orders, "batch_date"
    )
    interrupted = _load_and_fail_after_orders(
        landing, accepted.agg(F.max("batch_date")).collect()[0][0]
    )

    warehouse = Warehouse(spark, interrupted.uri)
    loader = LandingLoader(landing, warehouse)
    loader.run()
    loader.run(landing.batch_dates()[-1:])
    return warehouse[FACT_ORDER_ITEM].read()


def warehouse_load_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Load every landed batch, quarantining invalid records, and return the order fact table."""
    return _run_quarantine_load(spark, archive)[FACT_ORDER].read()


def quarantine_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Run a permissive load and count the quarantined records by batch, file and reason."""
    quarantine_df = _run_quarantine_load(spark, archive)[QUARANTINE].read()
    return quarantine_df.groupBy("batch_date", "file_name", "reason").agg(
        F.expr("count(1) AS record_count")
    )


def load_preflight(spark: SparkSession, archive: str) -> DataFrame:
    """Report which landed batches would be rejected and why, without loading anything."""
    return run_preflight_checks(
        read_table(spark, archive, "landing_files"), _read_raw_files(spark, archive)
    )


def stage_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Stage each customer export in order, and return the rows from all accepted exports."""
    return _stage_each_export(spark, archive, CUSTOMERS)


def stage_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Stage each order export in order, and return the rows from all accepted exports."""
    return _stage_each_export(spark, archive, ORDERS)


def stage_order_items(spark: SparkSession, archive: str) -> DataFrame:
    """Stage each item export in order, and return the rows from all accepted exports."""
    return _stage_each_export(spark, archive, ITEMS)


def staging_full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Fully refresh the staging tables for each batch, and report their state after each one."""
    landing = _restore_landing_area(spark, archive)
    warehouse = Warehouse.temporary(spark)
    batch_dates = landing.batch_dates()
    complete_dates = [day for day in batch_dates if not landing.missing_files(day)]
    files = validate_files(landing, warehouse, complete_dates, FEEDS)
    validated = {(file.batch_date, file.feed): file for file in files}

    def refresh_table(batch_date: date, feed: Feed) -> tuple:
        file = validated.get((batch_date, feed))
        table = warehouse[feed.staging]
        action = (
            "skipped" if file is None else "replaced" if file.stage() else "refused"
        )
        version = table.last_version()
        return (
            batch_date,
            table.name,
            action,
            table.count(),
            version and date.fromisoformat(version.run),
        )

    schema = "batch_date date, table_name string, action string, row_count bigint, held_batch date"
    report = [refresh_table(day, feed) for day in batch_dates for feed in FEEDS]
    return create_small_dataframe(spark, report, StructType.fromDDL(schema))


def create_warehouse_tables(spark: SparkSession, archive: str) -> DataFrame:
    """Create the seven tables, stage the latest exports, rerun creation, and describe each table."""
    warehouse = Warehouse.temporary(spark)
    batches = read_batches(spark, archive)
    warehouse.create_tables()

    def stage_latest_batch(feed: Feed) -> None:
        df = batches.rows_of(feed)
        warehouse[feed.staging].replace(df.where(is_latest_batch(df)))

    run_concurrently(spark, *(partial(stage_latest_batch, feed) for feed in FEEDS))
    table_summaries = [
        (table.name, len(table.columns), ",".join(table.key), table.count())
        for table in Warehouse(spark, warehouse.uri).create_tables()
    ]
    schema = "table_name string, column_count int, key_columns string, row_count bigint"
    return create_small_dataframe(spark, table_summaries, StructType.fromDDL(schema))


def sql_database_refresh(
    spark: SparkSession, archive: str, database: Database | None = None
) -> DataFrame:
    """Bulk-load item history into a SQL table, overwrite it with current items, and read it back."""
    items = read_table(spark, archive, "order_item_batches")
    spec = TableSpec("order_items", ITEMS.batch_columns)
    with _connect_database(spark, database) as target:
        target.create_if_absent(spec)
        target.refresh(spec.name, items)
        target.refresh(spec.name, get_latest_records(items, ITEMS.key))
        return materialize(target.read(spec.name, split_by="batch_date"))


def sql_database_upsert(
    spark: SparkSession, archive: str, database: Database | None = None
) -> DataFrame:
    """Seed a keyed SQL table with earlier customer batches, upsert the latest, and read it back."""
    customers = read_table(spark, archive, "customer_batches")
    is_latest = is_latest_batch(customers)
    spec = TableSpec("customers", CUSTOMERS.batch_columns, CUSTOMERS.key)
    with _connect_database(spark, database) as target:
        target.create_if_absent(spec)
        target.refresh(
            spec.name, get_latest_records(customers.where(~is_latest), CUSTOMERS.key)
        )
        target.upsert(spec.name, customers.where(is_latest))
        return materialize(target.read(spec.name, split_by="batch_date"))


def _load_and_fail_after_orders(
    landing: LandingArea, failure_date: date | None
) -> Warehouse:
    """Run a load and interrupt it after its last order write, expected in batch ``failure_date``."""

    def inject_failure(table_name: str, version: Version) -> None:
        if table_name == FACT_ORDER.name and version.run == str(failure_date):
            raise _SimulatedFailure

    spark = landing.spark
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), inject_failure
    )
    try:
        outcomes = LandingLoader(landing, warehouse).run()
    except _SimulatedFailure:
        return warehouse
    # A dry run cannot predict an overflowing total, so use the outcomes of this completed load.
    last_date = max(
        (entry.batch_date for entry in outcomes if entry.orders_written), default=None
    )
    if last_date and last_date == failure_date:
        raise WarehouseError(
            f"the load wrote the orders of {failure_date} without stopping"
        )
    return _load_and_fail_after_orders(landing, last_date) if last_date else warehouse


def _read_raw_files(spark: SparkSession, archive: str) -> dict[str, DataFrame]:
    return {feed.file_name: read_raw(spark, archive, feed) for feed in FEEDS}


def _restore_landing_area(spark: SparkSession, archive: str) -> LandingArea:
    """Restore the landing area from the archive listing. Extra files only register their batch."""
    required = F.when(F.col("file_name").isin(*REQUIRED_FILES), F.col("file_name"))
    files = (
        read_table(spark, archive, "landing_files")
        .select("batch_date", required)
        .distinct()
    )
    landing = LandingArea.temporary(spark)
    landing.restore(_read_raw_files(spark, archive), files.collect())
    return landing


def _run_landing_load(
    spark: SparkSession, archive: str, gated: bool = False
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load_landing_area(
        spark, _restore_landing_area(spark, archive).folder.uri, warehouse.uri, gated
    )
    return warehouse


def _run_quarantine_load(spark: SparkSession, archive: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    QuarantineLoader(_restore_landing_area(spark, archive), warehouse).run()
    return warehouse


def _stage_each_export(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    raw = read_raw(spark, archive, feed)
    warehouse = Warehouse.temporary(spark)
    landing = LandingArea.temporary(spark)
    landing.restore_feed(feed, raw)
    staged_dfs = [create_small_dataframe(spark, [], build_schema(feed.batch_columns))]
    for file in validate_files(landing, warehouse, landing.batch_dates(), [feed]):
        if file.stage():
            batch_df = warehouse[feed.staging].read()
            staged_dfs.append(batch_df.withColumn("batch_date", F.lit(file.batch_date)))
    return reduce(DataFrame.union, staged_dfs).select("batch_date", *feed.forms)


@contextmanager
def _connect_database(
    spark: SparkSession, database: Database | None
) -> Iterator[Database]:
    """Yield the given database, falling back to the session's configured one, then an embedded one."""
    url = spark.conf.get(URL_SETTING, None)
    if database or url:
        yield database or Database(spark, url)
    else:
        with embedded_database(spark) as embedded:
            yield embedded
