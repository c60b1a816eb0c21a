"""Test that streaming output is unaffected by micro-batch boundaries, arrival order and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.schemas import FACT_ORDER, FEEDS, FINAL_ORDERS, ITEMS, ORDERS
from tallyhouse.sources.archive import read_batches, read_raw
from tallyhouse.sources.landing import LandingArea
from tallyhouse.streaming import joins, orders, sessions, sql, tallies
from tallyhouse.streaming.runner import Inbox, start_stream
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.screening import QUARANTINE
from tests.awkward import MALFORMED_VALUES
from tests.support import assert_matches_sql, rows_of, crash_after_write

NUM_DELIVERIES = 3


@pytest.fixture
def batches(spark, awkward_archive):
    return read_batches(spark, awkward_archive)


@pytest.fixture
def drain(spark, warehouse, tmp_path, monkeypatch):
    """Run a stream until idle, optionally crashing after a write and restarting from the checkpoint."""
    monkeypatch.setattr("tallyhouse.sources.tables.MAX_UPSERTS_PER_SNAPSHOT", 0)

    def run(source, job, crash_after=None) -> None:
        checkpoint = str(tmp_path / "checkpoint")
        if crash_after:
            failing_warehouse = Warehouse(
                spark, warehouse.uri, crash_after_write(crash_after.name)
            )
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_stream(
                    source, job, failing_warehouse, checkpoint
                ).awaitTermination()
        start_stream(
            source, job, Warehouse(spark, warehouse.uri), checkpoint
        ).awaitTermination()

    return run


@pytest.fixture
def scramble(spark, batches, drain, tmp_path):
    """Hash-partition all rows into deliveries, ignoring batch boundaries, and stream them."""

    def run(feeds, job, crash_after, redeliver=False) -> None:
        inbox = Inbox(spark, str(tmp_path / "inbox"))
        for delivery in [*range(NUM_DELIVERIES), *[0] * redeliver]:
            for feed in feeds:
                bucket = F.pmod(F.xxhash64(*feed.batch_columns), F.lit(NUM_DELIVERIES))
                inbox.deliver(feed, batches.rows_of(feed).where(bucket == delivery))
            drain(inbox.watch(feeds), job, crash_after if delivery == 1 else None)

    return run


def test_current_orders(scramble, warehouse, awkward_archive):
    scramble(
        [ORDERS], orders.upsert_current_orders, orders.CURRENT_ORDERS, redeliver=True
    )
    table = warehouse[orders.CURRENT_ORDERS]
    assert_matches_sql(table.read(), sql.STREAM_ORDER_UPSERT_SQL, awkward_archive)


def test_mart(scramble, warehouse, awkward_archive):
    scramble(FEEDS, joins.update_mart, FACT_ORDER)
    assert_matches_sql(
        warehouse[FINAL_ORDERS].read(), sql.STREAM_FINAL_ORDERS_SQL, awkward_archive
    )


def test_matched_items(scramble, warehouse, awkward_archive):
    scramble([ORDERS, ITEMS], joins.match_items_to_orders, joins.MATCHED_ITEMS)
    table = warehouse[joins.MATCHED_ITEMS]
    assert_matches_sql(table.read(), sql.STREAM_ITEM_ORDER_MATCH_SQL, awkward_archive)


@pytest.mark.parametrize(
    "crash_after", [tallies.DAILY_REVENUE, tallies.ORDER_CONTRIBUTIONS]
)
def test_daily_revenue(scramble, batches, warehouse, awkward_archive, crash_after):
    job = partial(tallies.update_daily_revenue, items=batches.items)
    scramble([ORDERS], job, crash_after, redeliver=True)
    table = warehouse[tallies.DAILY_REVENUE]
    assert_matches_sql(table.read(), sql.STREAM_DAILY_REVENUE_SQL, awkward_archive)


def test_batch_quality_metrics(scramble, batches, warehouse, awkward_archive):
    job = partial(tallies.update_batch_quality, items=batches.items)
    scramble([ORDERS], job, tallies.BATCH_QUALITY)
    table = warehouse[tallies.BATCH_QUALITY]
    assert_matches_sql(table.read(), sql.STREAM_QUALITY_MONITOR_SQL, awkward_archive)


def test_sessions(scramble, warehouse, awkward_archive):
    scramble([ORDERS], sessions.update_sessions, sessions.SESSIONS, redeliver=True)
    current_sessions = sessions.read_current_sessions(warehouse)
    assert_matches_sql(current_sessions, sql.STREAM_ORDER_SESSIONS_SQL, awkward_archive)
    assert (
        warehouse[sessions.SESSIONS].count() > current_sessions.count()
    ), "no session was ever merged"


def test_running_stream_processes_one_file_per_trigger(
    spark, batches, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    newest_first = batches.split_newest()[::-1]
    source = inbox.watch([ORDERS], maxFilesPerTrigger="1")
    checkpoint = str(tmp_path / "checkpoint")
    query = start_stream(
        source, orders.upsert_current_orders, warehouse, checkpoint, "1 second"
    )
    try:
        for delivery in newest_first:
            inbox.deliver(ORDERS, delivery.orders)
        inbox.deliver(ORDERS, batches.orders.where("false"))
        query.processAllAvailable()
    finally:
        query.stop()
    actual = warehouse[orders.CURRENT_ORDERS].read().select("order_id", "batch_date")
    assert rows_of(actual) == rows_of(
        batches.orders.groupBy("order_id").agg(F.max("batch_date"))
    )


def test_redelivered_files_do_not_duplicate_orders(
    spark, drain, warehouse, awkward_archive, tmp_path
):
    landing = LandingArea(spark, str(tmp_path / "landing"))
    landing.restore_feed(ORDERS, read_raw(spark, awkward_archive, ORDERS))
    drain(landing.watch(ORDERS), orders.ingest_order_records, crash_after=QUARANTINE)
    assert warehouse[QUARANTINE].read().where("faults <> ''").count() == len(
        MALFORMED_VALUES["time"]
    )

    for part_file in list(tmp_path.glob("landing/*/*/part-*.csv")):
        part_file.with_name(f"again-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    drain(landing.watch(ORDERS), orders.ingest_order_records)
    assert warehouse[QUARANTINE].count() == 2 * len(MALFORMED_VALUES["time"])
    table = warehouse[orders.LANDED_ORDERS]
    assert_matches_sql(table.read(), sql.STREAM_LANDING_ORDERS_SQL, awkward_archive)
