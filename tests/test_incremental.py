"""Test that incremental jobs match a full recomputation across several runs, including a rerun."""

from pyspark.sql import functions as F

from tallyhouse.incremental import sql
from tallyhouse.incremental.address_history import ADDRESS_HISTORY, merge_addresses
from tallyhouse.incremental.lifetime import CUSTOMER_LIFETIME, refresh_lifetime_metrics
from tallyhouse.incremental.mart import apply_batches_to_mart
from tallyhouse.schemas import FINAL_ORDERS
from tallyhouse.sources.archive import read_batches
from tallyhouse.streaming.sql import STREAM_FINAL_ORDERS_SQL
from tests.awkward import BATCH_DATES
from tests.support import assert_matches_sql, rows_of


def runs(spark, archive):
    """Yield (batches, run ID) for three runs, repeating the second to test idempotency."""
    batches = read_batches(spark, archive)
    for batch_dates in (
        BATCH_DATES[:1],
        BATCH_DATES[1:4],
        BATCH_DATES[1:4],
        BATCH_DATES[4:],
    ):
        yield batches.where(F.col("batch_date").isin(batch_dates)), str(batch_dates[0])


def test_address_history(spark, warehouse, awkward_archive):
    for batches, run_id in runs(spark, awkward_archive):
        merge_addresses(warehouse, batches.customers, run_id)
    history_df = warehouse[ADDRESS_HISTORY].read()
    assert_matches_sql(history_df, sql.CUSTOMER_ADDRESS_HISTORY_SQL, awkward_archive)


def test_lifetime_metrics(spark, warehouse, awkward_archive):
    for batches, run_id in runs(spark, awkward_archive):
        refresh_lifetime_metrics(warehouse, batches, run_id)
    metrics_df = warehouse[CUSTOMER_LIFETIME].read()
    assert_matches_sql(metrics_df, sql.CUSTOMER_LIFETIME_REFRESH_SQL, awkward_archive)


def test_refresh_recomputes_only_affected_customers(spark, warehouse, small_archive):
    earlier_batches, latest_batch = read_batches(spark, small_archive).split_newest()
    initial_count = refresh_lifetime_metrics(warehouse, earlier_batches, "earlier")
    assert (
        0
        < refresh_lifetime_metrics(warehouse, latest_batch, "newest")
        < initial_count / 2
    )


def test_mart(spark, warehouse, awkward_archive):
    for batches, run_id in runs(spark, awkward_archive):
        changes_df = apply_batches_to_mart(warehouse, batches, run_id)
        assert warehouse[FINAL_ORDERS].last_version().row_count == changes_df.count()
    assert_matches_sql(
        warehouse[FINAL_ORDERS].read(), STREAM_FINAL_ORDERS_SQL, awkward_archive
    )
