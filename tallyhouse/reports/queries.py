"""Reports over the typed batches of an export archive.

Orders, items and customers are deduplicated to their latest record, and orders of every status
are included. An order's revenue is the sum of the item prices sent in the same batch as that
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.builders import build_order_facts
from tallyhouse.plans.current import (
    HAS_CUSTOMER_AND_DATE,
    HAS_PRODUCT,
    get_current_customers,
    get_current_items,
    get_current_order_facts,
    current_orders,
    sold_items,
    with_current_customer,
)
from tallyhouse.reports import customers, estimates, fulfilment, products, revenue
from tallyhouse.sources.archive import read_batches
from tallyhouse.warehouse.catalog import Warehouse


def daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily revenue, orders and active customers for the core dashboard table."""
    return revenue.compute_daily_revenue(
        get_current_order_facts(read_batches(spark, archive))
    )


def rolling_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Return 1-, 7-, 28-day and year-to-date revenue and 28-day customers per calendar day."""
    return revenue.compute_rolling_revenue(
        get_current_order_facts(read_batches(spark, archive))
    )


def revenue_by_region(spark: SparkSession, archive: str) -> DataFrame:
    """Return orders, customers and revenue by current city, with state and grand totals."""
    batches = read_batches(spark, archive)
    return revenue.compute_regional_revenue(
        get_current_order_facts(batches), get_current_customers(batches)
    )


def revenue_by_state_at_order(spark: SparkSession, archive: str) -> DataFrame:
    """Return revenue by the customer's state as of the order's first batch."""
    return revenue.compute_revenue_by_state_at_order(read_batches(spark, archive))


def monthly_customer_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    orders = current_orders(read_batches(spark, archive))
    return customers.compute_monthly_activity(orders.where(HAS_CUSTOMER_AND_DATE))


def cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase-month cohort."""
    orders = get_current_order_facts(read_batches(spark, archive))
    return customers.compute_cohort_retention(orders.where(HAS_CUSTOMER_AND_DATE))


def customer_rfm_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 against all buyers."""
    rfm_metrics = customers.compute_rfm_metrics(read_batches(spark, archive))
    return customers.with_rfm_scores(rfm_metrics)


def person_lifetime_value(spark: SparkSession, archive: str) -> DataFrame:
    """Return lifetime orders and revenue per person, across all of their accounts."""
    batches = read_batches(spark, archive)
    return customers.compute_person_lifetime_value(
        get_current_order_facts(batches), get_current_customers(batches)
    )


def customer_order_sequence(spark: SparkSession, archive: str) -> DataFrame:
    """Return each order with its customer's running order count and cumulative revenue."""
    orders = get_current_order_facts(read_batches(spark, archive))
    return customers.compute_order_sequence(orders.where(HAS_CUSTOMER_AND_DATE))


def order_fulfilment_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Return monthly approved, shipped and delivered order counts and mean stage durations."""
    return fulfilment.compute_monthly_funnel(
        current_orders(read_batches(spark, archive))
    )


def delivery_performance(spark: SparkSession, archive: str) -> DataFrame:
    """Return delivery times and the late-delivery rate by state and month."""
    batches = read_batches(spark, archive)
    orders = with_current_customer(current_orders(batches), batches, "customer_state")
    return fulfilment.compute_delivery_metrics(orders)


def order_status_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Return order count and revenue by status as of each batch."""
    batches = read_batches(spark, archive)
    return fulfilment.build_status_snapshots(
        build_order_facts(batches.orders, batches.items)
    )


def seller_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Return sales, customer, freight and late-shipment metrics per seller."""
    items = sold_items(
        read_batches(spark, archive), "customer_id", "order_delivered_carrier_date"
    )
    return fulfilment.compute_seller_metrics(items)


def top_products_by_month(spark: SparkSession, archive: str) -> DataFrame:
    """Return each month's top ten products by revenue, with revenue share and previous rank."""
    items = sold_items(read_batches(spark, archive), "order_date")
    return products.find_monthly_top_products(items.where(HAS_PRODUCT))


def product_abc_classes(spark: SparkSession, archive: str) -> DataFrame:
    """Rank and classify products by revenue: A for the first 80%, B the next 15%, C the rest."""
    return products.assign_abc_classes(
        sold_items(read_batches(spark, archive)).where(HAS_PRODUCT)
    )


def products_bought_together(spark: SparkSession, archive: str) -> DataFrame:
    """Return product pairs in at least two orders, with confidence and lift, for cross-selling."""
    return products.find_product_pairs(
        sold_items(read_batches(spark, archive)).where(HAS_PRODUCT)
    )


def frequent_product_sets(spark: SparkSession, archive: str) -> DataFrame:
    """Return frequent itemsets (at least 3 orders and 0.01% support) as bundle candidates."""
    return products.find_frequent_itemsets(
        sold_items(read_batches(spark, archive)).where(HAS_PRODUCT)
    )


def approx_active_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate active customers by day, month, year and overall from stored daily sketches."""
    purchases = current_orders(read_batches(spark, archive)).where(
        HAS_CUSTOMER_AND_DATE
    )
    sketch_table = Warehouse.temporary(spark)[estimates.DAILY_CUSTOMER_SKETCHES]
    sketch_table.replace(estimates.daily_customer_sketches(purchases))
    return estimates.estimate_customers_per_period(sketch_table.read())


def approx_order_value_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per state."""
    batches = read_batches(spark, archive)
    orders = with_current_customer(
        get_current_order_facts(batches), batches, "customer_state"
    )
    return estimates.estimate_order_value_percentiles(orders)


def approx_best_sellers(spark: SparkSession, archive: str) -> DataFrame:
    """Return products and sellers with at least 0.5% of all units, with estimated counts."""
    return estimates.estimate_heavy_hitters(
        get_current_items(read_batches(spark, archive))
    )
