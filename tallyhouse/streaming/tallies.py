"""Incremental aggregations over the order feed. ``items`` is a static table of all item rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tallyhouse.functions.money import GRAND_TOTAL
from tallyhouse.plans.builders import build_order_facts
from tallyhouse.schemas import ORDER_KEY, ORDERS, TableSpec
from tallyhouse.streaming.runner import MicroBatch
from tallyhouse.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

# Each order's current and previous contribution to the daily revenue table.
ORDER_CONTRIBUTIONS = TableSpec(
    "order_contributions",
    {
        "order_id": StringType(),
        "batch_date": DateType(),
        "order_date": DateType(),
        "order_revenue": GRAND_TOTAL,
        "former_date": DateType(),
        "former_revenue": GRAND_TOTAL,
    },
    ORDER_KEY,
)

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    {"order_date": DateType(), "order_count": LongType(), "revenue": GRAND_TOTAL},
    key=("order_date",),
)

BATCH_QUALITY = TableSpec(
    "batch_quality",
    {
        "batch_date": DateType(),
        "order_rows": LongType(),
        "null_customers": LongType(),
        "negative_orders": LongType(),
        "empty_orders": LongType(),
        "passed": BooleanType(),
    },
    key=("batch_date",),
)


def update_daily_revenue(
    warehouse: Warehouse, arrived: MicroBatch, items: DataFrame
) -> None:
    """Add each order's latest row to the daily totals and retract its previous contribution."""
    contributions_table = warehouse[ORDER_CONTRIBUTIONS]
    daily_table = warehouse[DAILY_REVENUE]
    run_id = arrived.run
    previous_df = contributions_table.read_matching(
        arrived.of(ORDERS), "order_id", before=run_id
    ).selectExpr(
        "order_id",
        "batch_date AS former_batch",
        "order_date AS former_date",
        "order_revenue AS former_revenue",
    )
    draft = contributions_table.draft().write(
        build_order_facts(arrived.latest_of(ORDERS), items.where(arrived.same_batches))
        .join(previous_df, "order_id", "left")
        .where("former_batch IS NULL OR former_batch < batch_date")
    )
    adjustments = draft.read().selectExpr(
        "stack(2, order_date, 1L, order_revenue, former_date, -1L, -former_revenue)"
    )
    totals = (
        daily_table.read(before=run_id)
        .union(adjustments)
        .groupBy("order_date")
        .agg(
            F.expr("sum(order_count) AS order_count"), F.expr("sum(revenue) AS revenue")
        )
    )
    daily_table.replace(
        totals.where("order_date IS NOT NULL AND order_count > 0"), run_id
    )
    draft.publish(snapshot=False, run=run_id)


def update_batch_quality(
    warehouse: Warehouse, arrived: MicroBatch, items: DataFrame
) -> None:
    """Count orders per batch that would fail the mart's quality gate; warn instead of raising."""
    table = warehouse[BATCH_QUALITY]
    quality_flags = build_order_facts(
        arrived.of(ORDERS), items.where(arrived.same_batches)
    ).selectExpr(
        "batch_date",
        "1 AS order_rows",
        "int(customer_id IS NULL) AS null_customers",
        "int(order_revenue < 0) AS negative_orders",
        "int(num_items = 0) AS empty_orders",
    )
    batch_metrics = (
        quality_flags.unionByName(table.read(before=arrived.run).drop("passed"))
        .groupBy("batch_date")
        .agg(*(F.sum(column).alias(column) for column in quality_flags.columns[1:]))
        .withColumn("passed", F.expr("null_customers = 0 AND negative_orders = 0"))
    )
    draft = table.draft().write(
        batch_metrics, F.expr("count_if(NOT passed) AS failing")
    )
    draft.publish(snapshot=True, run=arrived.run)
    if draft.measures["failing"]:
        log.warning(
            "%d batch(es) so far would fail the quality gate", draft.measures["failing"]
        )
