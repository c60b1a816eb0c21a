"""Queries that replay an export archive through the streaming jobs.

The earlier batches are delivered first, then the latest one. The stream stops in between and
resumes from its checkpoint. Each query returns the final state of its output table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.batches import is_latest_batch
from tallyhouse.schemas import FEEDS, FINAL_ORDERS, ITEMS, ORDERS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import read_batches, read_raw, read_table
from tallyhouse.sources.landing import LandingArea
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.streaming import joins, orders, sessions, tallies
from tallyhouse.streaming.runner import Inbox, StreamJob, start_stream
from tallyhouse.warehouse.catalog import Warehouse

# Maximum micro-batch size per feed when processing a backlog.
TRIGGER_BYTES_SETTING = "spark.tallyhouse.triggerBytes"
TRIGGER_BYTES = 64 * 2**30


def stream_landing_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest order files as they land: cast and deduplicate valid records, quarantine the rest."""
    raw_df = read_raw(spark, archive, ORDERS)
    checkpoint = create_scratch_folder(spark, "checkpoint")
    landing = LandingArea.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    is_latest = is_latest_batch(raw_df)
    for batch_filter in (~is_latest, is_latest):
        landing.restore_feed(ORDERS, raw_df.where(batch_filter))
        source = landing.watch(ORDERS)
        start_stream(
            source, orders.ingest_order_records, warehouse, checkpoint
        ).awaitTermination()
    return warehouse[orders.LANDED_ORDERS].read()


def stream_order_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the current orders table, tolerating out-of-order and duplicate exports."""
    warehouse = _replay(spark, archive, [ORDERS], orders.upsert_current_orders)
    return warehouse[orders.CURRENT_ORDERS].read()


def stream_final_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the order mart from customers, orders and items arriving in any order."""
    return _replay(spark, archive, FEEDS, joins.update_mart)[FINAL_ORDERS].read()


def stream_daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain daily revenue totals; a corrected order replaces its earlier contribution."""
    items = read_table(spark, archive, "order_item_batches")
    job = partial(tallies.update_daily_revenue, items=items)
    return _replay(spark, archive, [ORDERS], job)[tallies.DAILY_REVENUE].read()


def stream_item_order_match(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each item with its order's customer and status, regardless of arrival order."""
    warehouse = _replay(spark, archive, [ORDERS, ITEMS], joins.match_items_to_orders)
    return warehouse[joins.MATCHED_ITEMS].read()


def stream_quality_monitor(spark: SparkSession, archive: str) -> DataFrame:
    """Count the incoming orders in each batch that would fail the mart's quality gate."""
    items = read_table(spark, archive, "order_item_batches")
    job = partial(tallies.update_batch_quality, items=items)
    return _replay(spark, archive, [ORDERS], job)[tallies.BATCH_QUALITY].read()


def stream_order_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize purchases to help identify split and double-submitted orders."""
    return sessions.read_current_sessions(
        _replay(spark, archive, [ORDERS], sessions.update_sessions)
    )


def _replay(
    spark: SparkSession, archive: str, feeds: Sequence[Feed], job: StreamJob
) -> Warehouse:
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    warehouse = Warehouse.temporary(spark)
    checkpoint = create_scratch_folder(spark, "checkpoint")
    trigger_bytes = spark.conf.get(TRIGGER_BYTES_SETTING, str(TRIGGER_BYTES))
    for batches in read_batches(spark, archive).split_newest(feeds):
        run_concurrently(
            spark, *(partial(inbox.deliver, f, batches.rows_of(f)) for f in feeds)
        )
        source = inbox.watch(feeds, maxBytesPerTrigger=trigger_bytes)
        start_stream(source, job, warehouse, checkpoint).awaitTermination()
    return warehouse
