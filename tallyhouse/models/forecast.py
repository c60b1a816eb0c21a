"""A top-down forecast of daily orders: a weekly trend, disaggregated by weekday and state.

Most states have too few daily orders to model separately, so all share the global trend and
seasonality.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.batches import Batches
from tallyhouse.plans.current import current_orders, with_current_customer
from tallyhouse.sources.scratch import materialize

HALF_LIFE_WEEKS = 26.0

_TREND_ITERATIONS = 100


def forecast_daily_orders(
    batches: Batches,
    cutoff: date,
    days: int = 28,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return daily forecast and actual orders from the cutoff on, for each state known by then.

    Training uses all orders before the cutoff, with weights that halve every ``half_life_weeks``.
    Batches after the cutoff are used only to populate ``actual_orders``.
    """
    training_batches = batches.through(cutoff)
    history = materialize(
        _count_orders_by_state_and_day(training_batches, F.col("order_date") < cutoff)
        .withColumn("age", F.datediff(F.lit(cutoff), "order_date"))
        .withColumn(
            "weighted", F.col("orders") * F.pow(0.5, F.col("age") / 7 / half_life_weeks)
        )
        .withColumn("weighted", F.col("weighted").cast("decimal(20, 6)"))
    )
    totals_by_age = history.groupBy("age").sum("orders", "weighted").collect()
    daily_counts = np.zeros(
        7 * math.ceil(max((age for age, *_ in totals_by_age), default=0) / 7)
    )
    for age, order_count, _ in totals_by_age:
        daily_counts[-age] = order_count
    weighted_total = float(sum(weighted for *_, weighted in totals_by_age)) or 1.0
    forecast_rates = (
        forecast_daily_series(daily_counts, days, half_life_weeks) / weighted_total
    )

    forecast = (
        training_batches.customers.selectExpr("customer_state", "0 AS weighted")
        .union(history.select("customer_state", "weighted"))
        .where("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(F.expr("sum(weighted) AS past_orders"))
        .select(
            "*", F.posexplode(F.lit(forecast_rates.tolist())).alias("ahead", "rate")
        )
        .withColumn("order_date", F.date_add(F.lit(cutoff), F.col("ahead")))
    )
    last_day = cutoff + timedelta(days - 1)
    actuals = _count_orders_by_state_and_day(
        batches, F.col("order_date").between(cutoff, last_day)
    )
    return forecast.join(actuals, ["customer_state", "order_date"], "left").selectExpr(
        "customer_state",
        "order_date",
        "coalesce(orders, 0) AS actual_orders",
        "past_orders * rate AS forecast_orders",
    )


def forecast_daily_series(
    daily_counts: np.ndarray, days: int, half_life_weeks: float = HALF_LIFE_WEEKS
) -> np.ndarray:
    """Forecast a daily series from whole weeks of history, weighting recent weeks more heavily.

    The trend is a least absolute deviations fit to the weekly totals, which is robust to a few
    promotional spikes. Weeks before the first order are excluded.
    """
    weeks = daily_counts.reshape(-1, 7)
    weeks = weeks[weeks.sum(axis=1).cumsum() > 0]
    if not len(weeks):
        return np.zeros(days)
    totals = weeks.sum(axis=1)
    week_offsets = np.arange(-len(weeks), 0)
    recency_weights = 0.5 ** (-week_offsets / half_life_weeks)
    design = np.column_stack([np.ones(len(week_offsets)), week_offsets])
    residuals = np.ones(len(week_offsets))
    for _ in range(_TREND_ITERATIONS):
        sqrt_weights = np.sqrt(recency_weights / np.maximum(residuals, 1e-9))
        level, slope = np.linalg.lstsq(
            design * sqrt_weights[:, None], totals * sqrt_weights
        )[0]
        residuals = np.abs(totals - level - slope * week_offsets)
    day_offsets = np.arange(days)
    seasonality = recency_weights @ weeks
    weekly_trend = (
        np.maximum(level + slope * (day_offsets // 7), 0)
        if len(weeks) > 1
        else totals[0]
    )
    return weekly_trend * (seasonality / (seasonality.sum() or 1))[day_offsets % 7]


def _count_orders_by_state_and_day(batches: Batches, date_filter: Column) -> DataFrame:
    orders = current_orders(batches).where(date_filter)
    return (
        with_current_customer(orders, batches, "customer_state")
        .groupBy("customer_state", "order_date")
        .agg(F.expr("count(1) AS orders"))
    )
