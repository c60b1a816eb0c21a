"""Order fulfilment reports: funnel, delivery times, status snapshots and seller performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, safe_divide, sum_or_zero
from tallyhouse.functions.times import month_start, seconds_between
from tallyhouse.sources.scratch import materialize_with_metrics


def compute_monthly_funnel(orders: DataFrame) -> DataFrame:
    """Compute order counts per stage and the mean hours between stages, by purchase month."""

    def mean_hours(start_col: str, end_col: str) -> Column:
        seconds = F.when(
            F.expr(f"{end_col} >= {start_col}"), seconds_between(start_col, end_col)
        )
        return safe_divide(F.sum(seconds), F.count(seconds)) / 3600

    purchase_col = "order_purchase_timestamp"
    approval_col = "order_approved_at"
    carrier_col = "order_delivered_carrier_date"
    delivery_col = "order_delivered_customer_date"
    return (
        orders.where("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.expr("count(1) AS order_count"),
            F.count(approval_col).alias("approved_orders"),
            F.count(carrier_col).alias("shipped_orders"),
            F.count(delivery_col).alias("delivered_orders"),
            mean_hours(purchase_col, approval_col).alias("hours_to_approve"),
            mean_hours(approval_col, carrier_col).alias("hours_to_ship"),
            mean_hours(carrier_col, delivery_col).alias("hours_in_transit"),
        )
    )


def compute_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Compute exact delivery-time percentiles and late deliveries by ``customer_state`` and month.

    Percentiles come from a histogram of whole days, which avoids sorting each group's orders.
    """
    group_cols = ["customer_state", "month"]
    histogram = (
        orders.where("order_delivered_customer_date >= order_purchase_timestamp")
        .withColumns(
            {
                "month": month_start("order_date"),
                "days": F.datediff("delivered_date", "order_date"),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            F.expr("count(1) AS orders"),
            F.expr("count(order_estimated_delivery_date) AS promised"),
            F.expr(
                "count_if(delivered_date > date(order_estimated_delivery_date)) AS late"
            ),
        )
    )
    window = Window.partitionBy(*group_cols)
    return (
        histogram.withColumns(
            {
                "place": F.sum("orders").over(window.orderBy("days")),
                "n": F.sum("orders").over(window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(orders) AS delivered_orders"),
            F.expr("min(days) FILTER (WHERE 2 * place >= n) AS median_days"),
            F.expr("min(days) FILTER (WHERE 10 * place >= 9 * n) AS p90_days"),
            F.expr("sum(late) AS late_orders"),
            safe_divide(F.sum("late"), F.sum("promised")).alias("late_rate"),
        )
    )


def build_status_snapshots(order_history: DataFrame) -> DataFrame:
    """Build per-batch snapshots of order count and revenue by status from all batches' facts.

    Each order version adds a positive delta to its status on arrival and a negative one when it
    is superseded. Running totals of the aggregated deltas give every snapshot without duplicating
    orders across snapshots.
    """
    next_batch_expr = (
        "lead(batch_date) OVER (PARTITION BY order_id ORDER BY batch_date)"
    )
    status_deltas, metrics = materialize_with_metrics(
        order_history.selectExpr("*", f"{next_batch_expr} AS replaced_on")
        .selectExpr(
            "order_status",
            "order_revenue",
            "stack(2, batch_date, 1, replaced_on, -1) AS (booked_on, sign)",
        )
        .where("booked_on IS NOT NULL")
        .groupBy("order_status", "booked_on")
        .agg(
            F.expr("sum(sign) AS orders"),
            F.expr("sum(sign * order_revenue) AS amount"),
            F.expr("count_if(sign > 0) AS arrivals"),
        ),
        F.expr("collect_set(booked_on) AS batch_dates"),
    )
    status_window = Window.partitionBy("order_status").orderBy("booked_on")
    validity_filter = (
        "day -> day >= booked_on AND (next_booking IS NULL OR day < next_booking)"
    )
    return (
        status_deltas.withColumns(
            {
                "order_count": F.sum("orders").over(status_window),
                "revenue": F.sum("amount").over(status_window).cast(GRAND_TOTAL),
                "next_booking": F.lead("booked_on").over(status_window),
            }
        )
        .where("order_count > 0")
        .withColumn("days", F.lit(list(metrics["batch_dates"])).cast("array<date>"))
        .selectExpr("*", f"explode(filter(days, {validity_filter})) AS snapshot_date")
        .selectExpr(
            "snapshot_date",
            "order_status",
            "order_count",
            "revenue",
            "order_count - if(snapshot_date = booked_on, arrivals, 0) AS carried_orders",
        )
    )


def compute_seller_metrics(items: DataFrame) -> DataFrame:
    """Compute sales, customer and late-shipment metrics per seller from items joined to orders."""
    is_late = "order_delivered_carrier_date > shipping_limit_date"
    return items.groupBy("seller_id").agg(
        F.expr("count(1) AS item_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr("count(DISTINCT product_id) AS product_count"),
        F.expr("count(DISTINCT customer_id) AS customer_count"),
        sum_or_zero("price").alias("revenue"),
        sum_or_zero("freight_value").alias("freight"),
        F.expr(f"count_if({is_late}) AS late_items"),
        safe_divide(F.expr(f"count_if({is_late})"), F.expr(f"count({is_late})")).alias(
            "late_rate"
        ),
    )
