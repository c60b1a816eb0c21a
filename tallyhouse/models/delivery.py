"""Predict delivery time and late-delivery risk from features available at purchase time."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.linear import fit_logistic_regression, fit_linear_regression
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.current import (
    get_current_items,
    current_orders,
    with_current_customer,
)
from tallyhouse.schemas import ORDER_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# A duration this many interquartile ranges from the median gets half weight.
OUTLIER_RANGE_MULTIPLIER = 5.0
# Order count at which a state's, seller's or week's mean delay is shrunk halfway toward zero.
SHRINKAGE_ORDERS = 10

FEATURES = (
    "expected_days",
    "ln(expected_days)",
    "atan(ln((greatest(promised_days, 0) + 1) / (2 * expected_days)))",
    "promised_days IS NULL",
    "week_delay",
    "week_delay * expected_days",
    "weekday(order_date) >= 4",
    "int(weekday(order_date) >= 4) / expected_days",
    "log1p(freight_per_item)",
    "freight_per_item IS NULL",
    "log1p(sellers)",
)

_STAGES = ("handling", "transit", "total")


def predict_delivery_days(batches: Batches, cutoff: date) -> DataFrame:
    """Train on orders purchased before the cutoff and predict delivery days for the rest."""
    orders = build_order_features(batches, cutoff)
    prediction = fit_linear_regression(
        orders.where("is_history"), FEATURES, "actual_days", "total_weight"
    )
    return orders.where("NOT is_history").select(
        "order_id",
        "actual_days",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_days"),
    )


def predict_late_delivery_risk(batches: Batches, cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and predict the late-delivery probability for the rest.

    Orders without a promised delivery date are excluded.
    """
    orders = build_order_features(batches, cutoff).where("promised_day IS NOT NULL")
    probability = fit_logistic_regression(
        orders.where("is_history"), FEATURES, "was_late"
    )
    return orders.where("NOT is_history").select(
        "order_id", "was_late", probability.alias("probability")
    )


def build_order_features(
    batches: Batches, cutoff: date, iqr_multiplier: float = OUTLIER_RANGE_MULTIPLIER
) -> DataFrame:
    """Build the labels and purchase-time features for each purchased order.

    ``expected_days`` is the typical handling time of the order's slowest seller plus the typical
    transit time to its state. These and the calendar-week delays are estimated only from orders
    before the cutoff. Outliers are down-weighted with Cauchy weights instead of being dropped: a
    slow delivery keeps nearly full weight, while a placeholder date decades off gets almost none.
    """
    orders = materialize(_get_orders_with_durations(batches, cutoff))
    quartiles = orders.agg(
        *(F.percentile(stage, [0.25, 0.5, 0.75]) for stage in _STAGES)
    ).first()
    for stage, (q1, median, q3) in zip(_STAGES, (q or [0.0] * 3 for q in quartiles)):
        distance = (F.col(stage) - median) / (iqr_multiplier * max(q3 - q1, 1))
        orders = orders.withColumn(f"{stage}_weight", 1 / (1 + distance * distance))
    weighted_mean_sql = "round(coalesce(try_divide(sum({0} * {0}_weight), sum({0}_weight)), 0), 6) AS {0}"
    stage_means = orders.selectExpr(*map(weighted_mean_sql.format, _STAGES)).first()
    shipments = materialize(
        get_current_items(batches)
        .groupBy("order_id", "seller_id")
        .agg(
            F.expr("sum(freight_value) AS freight"),
            F.expr("count(freight_value) AS items"),
        )
    )

    def estimate_delays(
        df: DataFrame, group_col: str, stage: str, output_col: str
    ) -> DataFrame:
        weight = F.col(f"{stage}_weight")
        residual_sum = F.sum(weight * (F.col(stage) - stage_means[stage]))
        delay = F.round(residual_sum / (F.sum(weight) + SHRINKAGE_ORDERS), 6)
        return materialize(df.groupBy(group_col).agg(delay.alias(output_col)))

    order_shipments = batches.hot_orders.join(
        shipments, orders, "inner", spread_by=["seller_id"]
    )
    seller_delays, state_delays, week_delays = run_concurrently(
        orders.sparkSession,
        partial(
            estimate_delays, order_shipments, "seller_id", "handling", "seller_delay"
        ),
        partial(estimate_delays, orders, "state", "transit", "state_delay"),
        partial(estimate_delays, orders, "week", "total", "week_delay"),
    )
    shipment_features = (
        HotKeys.find(shipments, "seller_id")
        .join(shipments, seller_delays, "left", spread_by=ORDER_KEY)
        .groupBy("order_id")
        .agg(
            F.expr("max(seller_delay) AS seller_delay"),
            F.expr("count(1) AS sellers"),
            F.expr("abs(try_divide(sum(freight), sum(items))) AS freight_per_item"),
        )
    )
    delay = F.expr("coalesce(seller_delay, 0) + coalesce(state_delay, 0)")
    return materialize(
        orders.join(state_delays, "state", "left")
        .join(week_delays, "week", "left")
        .join(shipment_features, "order_id", "left")
        .withColumn(
            "expected_days", F.greatest(delay + stage_means["total"], F.lit(1.0))
        )
    )


def _get_orders_with_durations(batches: Batches, cutoff: date) -> DataFrame:
    def training_duration_sql(start: str, end: str) -> str:
        return f"if(is_history, datediff(date({end}), date({start})), NULL)"

    carrier_date_col = "order_delivered_carrier_date"
    return (
        with_current_customer(current_orders(batches), batches, "customer_state")
        .where("order_date IS NOT NULL")
        .withColumns(
            {
                "is_history": F.col("order_date") < cutoff,
                "promised_day": F.expr("date(order_estimated_delivery_date)"),
                "arrived": F.expr(
                    "order_delivered_customer_date >= order_purchase_timestamp"
                ),
            }
        )
        .selectExpr(
            "order_id",
            "order_date",
            "is_history",
            "promised_day",
            "weekofyear(order_date) AS week",
            "upper(trim(customer_state)) AS state",
            "datediff(promised_day, order_date) AS promised_days",
            "if(arrived, datediff(delivered_date, order_date), NULL) AS actual_days",
            "if(arrived, delivered_date > promised_day, NULL) AS was_late",
            f"{training_duration_sql('order_date', carrier_date_col)} AS handling",
            f"{training_duration_sql(carrier_date_col, 'delivered_date')} AS transit",
            f"{training_duration_sql('order_date', 'delivered_date')} AS total",
        )
    )
