"""Customer activity and value. ``purchases`` are current orders with a customer and order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, TOTAL, coalesce_zero, sum_or_zero
from tallyhouse.functions.times import month_start
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.plans.batches import Batches, get_latest_batch_date
from tallyhouse.plans.builders import order_metric_exprs
from tallyhouse.plans.current import HAS_CUSTOMER_AND_DATE, get_current_order_facts
from tallyhouse.sources.scratch import materialize_with_metrics

SCORE_LEVELS = 5

# Maps each score to its measure, negated where needed so that higher is better.
_RFM_SCORE_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "revenue",
}


def compute_monthly_activity(purchases: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per month."""
    # The size of collect_set is bounded by the number of calendar months.
    return (
        purchases.groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .withColumn(
            "next_months", F.expr("transform(months, month -> add_months(month, 1))")
        )
        .withColumn("month", F.explode(F.array_union("months", "next_months")))
        .selectExpr(
            "month",
            "array_contains(months, month) AS active",
            "array_contains(months, add_months(month, -1)) AS just_before",
            "month = array_min(months) AS is_first",
        )
        .groupBy("month")
        .agg(
            F.expr("count_if(active) AS active_customers"),
            F.expr("count_if(is_first) AS new_customers"),
            F.expr("count_if(active AND just_before) AS retained_customers"),
            F.expr(
                "count_if(active AND NOT just_before AND NOT is_first) AS returning_customers"
            ),
            F.expr("count_if(NOT active) AS lapsed_customers"),
        )
        .where("active_customers > 0")
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return (
        purchases.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.expr("sum(order_revenue) AS amount"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .selectExpr(
            "*",
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
            " AS months_since",
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.expr("count(1) AS active_customers"),
            sum_or_zero("amount").alias("revenue"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def compute_rfm_metrics(batches: Batches) -> DataFrame:
    """Compute each buyer's recency in days as of the latest batch, order count and revenue."""
    purchases = get_current_order_facts(batches).where(HAS_CUSTOMER_AND_DATE)
    as_of_date = get_latest_batch_date(batches.orders)
    return purchases.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
        F.expr("count(1) AS order_count"),
        sum_or_zero("order_revenue").alias("revenue"),
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the fraction of customers ranked strictly lower.

    Exact score thresholds are computed from a histogram of the distinct values. Customers are
    then compared with these few thresholds, which avoids sorting or joining the customer rows.
    """
    customers, metrics = materialize_with_metrics(customers)
    measure_exprs = {
        score: f"CAST({measure} AS DECIMAL(22, 2))"
        for score, measure in _RFM_SCORE_MEASURES.items()
    }
    stack_args = ", ".join(
        f"'{score}', {expr}" for score, expr in measure_exprs.items()
    )
    histogram = (
        customers.selectExpr(
            f"stack({len(measure_exprs)}, {stack_args}) AS (score, value)"
        )
        .groupBy("score", "value")
        .count()
    )
    thresholds = (
        with_preceding_aggregates(
            histogram, ["score"], ["value"], {"worse": F.col("count")}
        )
        .groupBy("score", F.expr(f"{SCORE_LEVELS} * worse DIV {metrics['row_count']}"))
        .agg(F.min("value"))
        .collect()
    )

    def build_score_expr(score: str) -> Column:
        candidate_scores = (
            F.when(F.expr(measure_exprs[score]) >= lower_bound, level + 1)
            for name, level, lower_bound in thresholds
            if name == score
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return customers.withColumns(
        {score: build_score_expr(score) for score in measure_exprs}
    )


def compute_person_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per person across all of their current accounts."""
    per_account = orders.groupBy("customer_id").agg(*order_metric_exprs())
    return (
        customers.where("customer_unique_id <> ''")
        .join(per_account, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.expr("count(1) AS account_count"),
            coalesce_zero(F.sum("total_orders"), "long").alias("order_count"),
            sum_or_zero("total_revenue").alias("revenue"),
            F.expr("min(first_order_date) AS first_order_date"),
            F.expr("max(last_order_date) AS last_order_date"),
        )
    )


def compute_order_sequence(purchases: DataFrame) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative revenue."""
    sort_cols = ["order_purchase_timestamp", "order_id"]
    return with_preceding_aggregates(
        purchases.select("customer_id", *sort_cols, "order_date", "order_revenue"),
        ["customer_id"],
        sort_cols,
        sums={"earlier_orders": F.lit(1), "earlier_revenue": F.col("order_revenue")},
        maxima={"previous_day": F.col("order_date")},
    ).select(
        "order_id",
        "customer_id",
        F.expr("earlier_orders + 1 AS order_number"),
        F.expr("datediff(order_date, previous_day) AS days_since_previous"),
        F.col("order_revenue").cast(TOTAL),
        F.expr("earlier_revenue + order_revenue")
        .cast(GRAND_TOTAL)
        .alias("revenue_to_date"),
    )
