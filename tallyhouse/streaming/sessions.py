"""Sessionization of each customer's purchases, using a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tallyhouse.functions.times import seconds_between, time_bucket
from tallyhouse.operators.keyed import find_new_rows
from tallyhouse.schemas import ORDERS, TableSpec
from tallyhouse.streaming.runner import MicroBatch
from tallyhouse.warehouse.catalog import Warehouse

SESSION_GAP_SECONDS = 30 * 60

PURCHASES = TableSpec(
    "purchases",
    {
        "order_id": StringType(),
        "customer_id": StringType(),
        "order_purchase_timestamp": TimestampNTZType(),
    },
)

# A session merged into an earlier one by a late purchase remains as a tombstone with a count of 0.
SESSIONS = TableSpec(
    "order_sessions",
    {
        "customer_id": StringType(),
        "session_start": TimestampNTZType(),
        "session_end": TimestampNTZType(),
        "purchase_count": LongType(),
    },
    key=("customer_id", "session_start"),
)
_IS_ACTIVE_SESSION = "purchase_count > 0"


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions, excluding tombstones left by merges."""
    return warehouse[SESSIONS].read().where(_IS_ACTIVE_SESSION)


def update_sessions(warehouse: Warehouse, arrived: MicroBatch) -> None:
    """Merge previously unseen purchases into the stored sessions, however late they arrive."""
    purchases_table = warehouse[PURCHASES]
    sessions_table = warehouse[SESSIONS]
    run_id = arrived.run
    incoming_purchases = arrived.of(ORDERS).select(*purchases_table.columns).dropna()
    stored_purchases = purchases_table.read_matching(
        incoming_purchases, "order_id", before=run_id
    )
    draft = purchases_table.draft().write(
        find_new_rows(incoming_purchases, stored_purchases)
    )
    stored_sessions = sessions_table.read_matching(
        draft.read(), "customer_id", before=run_id
    ).where(_IS_ACTIVE_SESSION)
    sessions_table.upsert(
        compute_session_changes(stored_sessions, draft.read()), run_id, check_key=False
    )
    draft.publish(snapshot=False, run=run_id)


def compute_session_changes(sessions: DataFrame, new_purchases: DataFrame) -> DataFrame:
    """Return new and extended sessions, plus zero-count tombstones for those merged into them.

    Purchases in the same gap-sized time bucket always share a session, so they are pre-aggregated.
    This bounds a customer's rows by the time range rather than by the number of orders.
    """
    timestamp_column = "order_purchase_timestamp"
    time_buckets = new_purchases.groupBy(
        "customer_id", time_bucket(timestamp_column, SESSION_GAP_SECONDS)
    ).agg(
        F.min(timestamp_column).alias("session_start"),
        F.max(timestamp_column).alias("session_end"),
        F.expr("count(1) AS purchase_count"),
    )
    intervals = sessions.selectExpr(*SESSIONS.columns, "false AS is_new").union(
        time_buckets.selectExpr(*SESSIONS.columns, "true")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "is_new"
    )
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    is_within_gap = seconds_between("reached", "session_start") <= SESSION_GAP_SECONDS
    session_window = Window.partitionBy("customer_id", "session")
    return (
        intervals.withColumn("reached", F.max("session_end").over(preceding_window))
        .withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(customer_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "purchase_count": F.sum("purchase_count").over(session_window),
                "changed": F.bool_or("is_new").over(session_window),
            }
        )
        .where("changed AND (opens OR NOT is_new)")
        .withColumn("purchase_count", F.expr("if(opens, purchase_count, 0)"))
    )
