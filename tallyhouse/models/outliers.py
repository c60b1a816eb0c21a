"""Outlier scores for orders, to catch corrupt data that rule-based checks miss.

Each signal is log-scaled and given a robust z-score: its distance from the median, in units that
equal standard deviations for normally distributed data. The scale is estimated from percentiles,
so the outliers themselves do not inflate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import ITEM_KEY
from tallyhouse.sources.scratch import materialize

# The input signals for each of the three component scores.
SIGNALS = {
    "price_score": ("item_price", "order_value"),
    "size_score": ("item_count",),
    "timing_score": (
        "approval_time",
        "handover_time",
        "delivery_time",
        "promised_time",
    ),
}

# Lower bound on the log-scale spread, for low-variance signals such as list prices.
MIN_SPREAD = 0.1
MIN_PRODUCT_UNITS = 3

# The distance from the 5th to the 95th percentile of a standard normal distribution.
_NORMAL_RANGE = 3.29


def score_orders(
    orders: DataFrame, items: DataFrame, min_product_units: int = MIN_PRODUCT_UNITS
) -> DataFrame:
    """Return each order's component scores, the maximum as ``score`` and its signal as ``reason``.

    A price is compared with its product's median only if at least ``min_product_units`` were sold,
    since an outlier cannot be identified among fewer than three values. Prices of rarer products
    still contribute through the order value.
    """
    items = materialize(items.select(*ITEM_KEY, "product_id", "price"))
    signals = materialize(_compute_signals(orders, items, min_product_units))
    signal_names = [name for group in SIGNALS.values() for name in group]
    percentiles = signals.agg(
        *(F.percentile(n, [0.05, 0.5, 0.95]).alias(n) for n in signal_names)
    ).first()

    def robust_z_score(name: str) -> Column:
        p05, median, p95 = percentiles[name] or (0.0, 0.0, 0.0)
        spread = max((p95 - p05) / _NORMAL_RANGE, MIN_SPREAD)
        return F.coalesce(F.abs(F.col(name) - median) / spread, F.lit(0.0))

    def get_top_signal(group) -> Column:
        scored = (
            F.struct(F.col(n).alias("score"), F.lit(n).alias("reason")) for n in group
        )
        return F.array_max(F.array(*scored))

    return signals.withColumns(
        {name: robust_z_score(name) for name in signal_names}
    ).select(
        "order_id",
        *(
            get_top_signal(group)["score"].alias(score_col)
            for score_col, group in SIGNALS.items()
        ),
        get_top_signal(signal_names)["score"].alias("score"),
        get_top_signal(signal_names)["reason"].alias("reason"),
    )


def _compute_signals(
    orders: DataFrame, items: DataFrame, min_product_units: int
) -> DataFrame:
    item_prices = items.withColumn("log_price", _log_scale(F.col("price")))
    median_prices = (
        item_prices.where("product_id <> ''")
        .groupBy("product_id")
        .agg(
            F.expr("median(log_price) AS usual_price"), F.expr("count(price) AS units")
        )
        .where(f"units >= {min_product_units}")
    )
    item_signals = (
        HotKeys.find(items, "product_id")
        .join(item_prices, median_prices, "left", spread_by=ITEM_KEY)
        .groupBy("order_id")
        .agg(
            F.expr("round(max(abs(log_price - usual_price)), 2) AS item_price"),
            _log_scale(F.sum("price")).alias("order_value"),
            _log_scale(F.expr("count(1)")).alias("item_count"),
        )
    )

    def log_hours_until(timestamp_col: str) -> Column:
        return _log_scale(
            seconds_between("order_purchase_timestamp", timestamp_col) / 3600
        )

    return orders.select(
        "order_id",
        log_hours_until("order_approved_at").alias("approval_time"),
        log_hours_until("order_delivered_carrier_date").alias("handover_time"),
        log_hours_until("order_delivered_customer_date").alias("delivery_time"),
        log_hours_until("order_estimated_delivery_date").alias("promised_time"),
    ).join(item_signals, "order_id", "left")


def _log_scale(value: Column) -> Column:
    """Apply asinh, a log-like transform that is also defined for zero and negative values.

    Rounding leaves a few thousand distinct values, which bounds the state of an exact percentile.
    """
    return F.round(F.asinh(value.cast("double")), 2)
