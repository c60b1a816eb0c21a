"""Revenue reports by date and region. ``orders`` holds order facts, one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    GRAND_TOTAL,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.operators.keyed import get_latest_records
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.builders import build_order_facts
from tallyhouse.schemas import ORDER_KEY
from tallyhouse.sources.scratch import materialize

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, items, revenue and distinct customers by order date."""
    return (
        orders.groupBy("order_date")
        .agg(
            F.expr("count(1) AS order_count"),
            F.expr("sum(num_items) AS item_count"),
            sum_or_zero("order_revenue").alias("revenue"),
            F.expr("count(DISTINCT customer_id) AS active_customers"),
        )
        .withColumn(
            "average_order_value", safe_divide(F.col("revenue"), F.col("order_count"))
        )
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily revenue, rolling sums and rolling distinct customers over a date spine.

    Each purchase date counts its customer until the window ends or their next purchase date, so
    the distinct count reduces to a sum. After that, row counts are bounded by the date range.
    """
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_to_next = F.datediff(next_date, "order_date")
    activity_intervals = materialize(
        orders.where("order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(F.expr("sum(order_revenue) AS amount"))
        .withColumn("days_held", F.least(days_to_next, F.lit(LONG_WINDOW_DAYS)))
        .groupBy("order_date", "days_held")
        .agg(F.expr("sum(amount) AS amount"), F.expr("count(customer_id) AS customers"))
    )
    rolling_totals = (
        activity_intervals.selectExpr(
            "*", f"explode(sequence(0, {LONG_WINDOW_DAYS - 1})) AS age"
        )
        .groupBy(F.expr("date_add(order_date, age)").alias("order_date"))
        .agg(
            F.expr("sum(if(age = 0, amount, 0)) AS revenue"),
            F.expr(f"sum(if(age < {SHORT_WINDOW_DAYS}, amount, 0)) AS revenue_7d"),
            F.expr("sum(amount) AS revenue_28d"),
            F.expr("sum(if(age < days_held, customers, 0)) AS customers_28d"),
        )
    )
    date_spine = activity_intervals.selectExpr(
        "explode(sequence(min(order_date), max(order_date))) AS order_date"
    )
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    return date_spine.join(rolling_totals, "order_date", "left").select(
        "order_date",
        *(
            coalesce_zero(c, GRAND_TOTAL).alias(c)
            for c in ("revenue", "revenue_7d", "revenue_28d")
        ),
        coalesce_zero(F.sum("revenue").over(ytd_window), GRAND_TOTAL).alias(
            "revenue_year_to_date"
        ),
        coalesce_zero("customers_28d", "long").alias("customers_28d"),
    )


def compute_regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue by city, by state and overall.

    Orders are pre-aggregated per customer to remove skew from large accounts. Each customer has
    one address, so distinct customer counts are then additive.
    """
    customer_totals = (
        orders.groupBy("customer_id")
        .agg(F.expr("count(1) AS orders"), F.expr("sum(order_revenue) AS amount"))
        .join(customers, "customer_id", "left")
    )
    # A rollup over empty input has no grand total; this placeholder row guarantees one.
    placeholder = orders.sparkSession.sql("SELECT 0L AS orders")
    return (
        customer_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("customer_state", "customer_city")
        .agg(
            F.expr("decode(grouping_id(), 0, 'city', 1, 'state', 'total') AS level"),
            F.expr("sum(orders) AS order_count"),
            F.expr("count(customer_id) AS customer_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .select(
            "level",
            "customer_state",
            "customer_city",
            "order_count",
            "customer_count",
            "revenue",
        )
        .where("order_count > 0 OR level = 'total'")
    )


def compute_revenue_by_state_at_order(batches: Batches) -> DataFrame:
    """Aggregate revenue by the customer's state as of the order's first batch.

    The ``moved`` columns cover orders whose customer now lives in a different state.
    """
    # Orders and customers have at most one row per batch, which bounds the rows per window
    # partition and join key.
    order_window = Window.partitionBy("order_id").orderBy("batch_date")
    order_history = batches.orders.withColumn(
        "sent_on", F.min("batch_date").over(order_window)
    )
    sales = (
        build_order_facts(get_latest_records(order_history, ORDER_KEY), batches.items)
        .groupBy(F.col("customer_id").alias("buyer_id"), "sent_on")
        .agg(F.expr("count(1) AS orders"), F.expr("sum(order_revenue) AS amount"))
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY batch_date DESC)"
    customer_history = batches.customers.selectExpr(
        "customer_id",
        "customer_state",
        "batch_date AS valid_from",
        f"lag(batch_date) {customer_window} AS valid_to",
        f"customer_state IS DISTINCT FROM first(customer_state) {customer_window} AS moved",
    )
    as_of_condition = (
        "buyer_id = customer_id AND sent_on >= valid_from"
        " AND (valid_to IS NULL OR sent_on < valid_to)"
    )
    return (
        sales.join(customer_history, F.expr(as_of_condition), "left")
        .groupBy("customer_state")
        .agg(
            F.expr("sum(orders) AS order_count"),
            sum_or_zero("amount").alias("revenue"),
            F.expr("sum(if(moved, orders, 0)) AS moved_orders"),
            sum_or_zero(F.expr("if(moved, amount, 0)")).alias("moved_revenue"),
        )
    )
