"""Predict which customers will make a repeat purchase in the next quarter."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.linear import fit_logistic_regression
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.current import get_current_order_facts, current_orders
from tallyhouse.sources.scratch import materialize

HORIZON_MONTHS = 3
TRAINING_PERIODS = 2

FEATURES = (
    "ln(prior_orders)",
    "prior_orders = 1",
    "log1p(orders_90d)",
    "log1p(orders_180d)",
    "log1p(days_since_last)",
    "days_since_last / 365",
    "log1p(days_since_first)",
    "log1p(prior_orders * days_since_last / (30 + days_since_first))",
    "log1p(greatest(revenue, 0) / prior_orders)",
)


def predict_repeat_purchases(
    batches: Batches, cutoff: date, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Predict each customer's ``probability`` of buying in the quarter starting at the cutoff.

    Training labels come from the ``training_periods`` quarters before the cutoff, with
    point-in-time features built from the full history as of the start of each quarter. Batches
    after the cutoff are used only to populate the actual outcome, ``bought_again``.
    """
    training_batches = batches.through(cutoff)
    period_starts = [
        F.add_months(F.lit(cutoff), -HORIZON_MONTHS * n)
        for n in range(training_periods + 1)
    ]
    training_df = materialize(
        reduce(
            DataFrame.union,
            (
                _build_period_examples(training_batches, start)
                for start in period_starts[1:]
            ),
        )
    )
    probability = fit_logistic_regression(training_df, FEATURES, "bought_again")
    return _build_period_examples(batches, period_starts[0]).select(
        "customer_id", "prior_orders", "bought_again", probability.alias("probability")
    )


def _build_period_examples(batches: Batches, period_start: Column) -> DataFrame:
    """Build each customer's features as of ``period_start`` and purchase label for the period."""
    history = (
        get_current_order_facts(batches.where(F.col("batch_date") <= period_start))
        .withColumn("age", F.datediff(period_start, "order_date"))
        .where("customer_id IS NOT NULL AND age > 0")
        .groupBy("customer_id")
        .agg(
            F.expr("count(1) AS prior_orders"),
            F.expr("count_if(age <= 90) AS orders_90d"),
            F.expr("count_if(age <= 180) AS orders_180d"),
            F.expr("min(age) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr("sum(order_revenue) AS revenue"),
        )
    )
    order_date = F.col("order_date")
    buyers = (
        current_orders(batches)
        .where(
            (order_date >= period_start)
            & (order_date < F.add_months(period_start, HORIZON_MONTHS))
        )
        .selectExpr("customer_id", "true AS bought_again")
        .distinct()
    )
    return history.join(buyers, "customer_id", "left").fillna({"bought_again": False})
