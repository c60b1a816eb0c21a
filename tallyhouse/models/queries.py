"""Models trained on the typed batches of an export archive.

The predictive models run as backtests: they train on data before a cutoff and return their
predictions alongside the actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.delivery import predict_late_delivery_risk, predict_delivery_days
from tallyhouse.models.forecast import forecast_daily_orders
from tallyhouse.models.outliers import score_orders
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.repeat_purchase import predict_repeat_purchases
from tallyhouse.models.segments import with_segments
from tallyhouse.plans.current import get_current_items, current_orders
from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.sources.archive import read_batches

SALES_CUTOFF = date(2024, 10, 1)
DELIVERY_CUTOFF = date(2024, 7, 1)


def customer_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each buyer to one of five segments learned from recency, frequency and revenue."""
    return with_segments(compute_rfm_metrics(read_batches(spark, archive)))


def repeat_purchase_model(
    spark: SparkSession, archive: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Return each customer's repeat-purchase probability and outcome in the post-cutoff quarter."""
    return predict_repeat_purchases(read_batches(spark, archive), cutoff)


def late_delivery_model(
    spark: SparkSession, archive: str, cutoff: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Predict each holdout order's late-delivery probability from purchase-time features."""
    return predict_late_delivery_risk(read_batches(spark, archive), cutoff)


def delivery_days_model(
    spark: SparkSession, archive: str, cutoff: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Predict each holdout order's delivery time in days, to improve promised delivery dates."""
    return predict_delivery_days(read_batches(spark, archive), cutoff)


def product_recommendations(
    spark: SparkSession, archive: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Recommend ten products for each customer, based on purchases up to the cutoff."""
    return recommend_products(read_batches(spark, archive).through(cutoff))


def daily_orders_forecast(
    spark: SparkSession, archive: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily orders by state for four weeks starting at the cutoff."""
    return forecast_daily_orders(read_batches(spark, archive), cutoff)


def unusual_order_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each order for price, size and timing anomalies, and report the main reason."""
    batches = read_batches(spark, archive)
    return score_orders(current_orders(batches), get_current_items(batches))
