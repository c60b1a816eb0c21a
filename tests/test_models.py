"""Test model accuracy on held-out data, absence of data leakage, and edge-case handling."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import discover_jobs
from tallyhouse.models import queries
from tallyhouse.models.delivery import predict_late_delivery_risk, predict_delivery_days
from tallyhouse.models.forecast import forecast_daily_orders, forecast_daily_series
from tallyhouse.models.queries import DELIVERY_CUTOFF, SALES_CUTOFF
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.repeat_purchase import predict_repeat_purchases
from tallyhouse.plans.batches import Batches
from tallyhouse.plans.sql import CURRENT_STATE_CTES
from tallyhouse.sources.archive import read_batches
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_dataframe,
    rows_of,
    override_spark_conf,
    write_archive,
)

DELIVERED_CONDITION = "order_delivered_customer_date >= order_purchase_timestamp"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (len(labels) - n)
    )


def relative_absolute_error(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual - predicted).abs().sum() / (actual - actual.median()).abs().sum()


@pytest.mark.parametrize("name", discover_jobs("models"))
def test_scores_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_archive, empty_archive, name
):
    job = discover_jobs("models")[name]
    result = job(spark, awkward_archive)
    scores = result.select(
        [c for c, dtype in result.dtypes if dtype == "double" or c == "segment"]
    )
    assert np.isfinite(np.array(scores.collect(), dtype=float)).all() and scores.count()
    assert rows_of(job(spark, empty_archive)) == []


def test_customer_segments_are_compact_and_non_empty(spark, medium_archive):
    customers = queries.customer_segments(spark, medium_archive).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].astype(float).clip(0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * (scaled**2).sum().sum()
    )


def test_repeat_purchases(spark, medium_archive):
    result = queries.repeat_purchase_model(spark, medium_archive)
    expected_sql = f"""
        WITH {CURRENT_STATE_CTES}
        SELECT customer_id, count(*) AS prior_orders,
               customer_id IN (SELECT customer_id FROM purchases
                               WHERE order_date BETWEEN '2024-10-01' AND '2024-12-31')
                   AS bought_again
        FROM (FROM order_rows WHERE batch_date <= '2024-10-01'
              QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id))
        WHERE customer_id IS NOT NULL AND order_date < '2024-10-01' GROUP BY customer_id"""
    assert_matches_sql(result.drop("probability"), expected_sql, medium_archive)

    predictions = result.toPandas()
    assert area_under_roc(predictions.bought_again, predictions.probability) >= 0.75
    brier_score = ((predictions.probability - predictions.bought_again) ** 2).mean()
    assert brier_score < predictions.bought_again.var(ddof=0)

    training_batches = read_batches(spark, medium_archive).through(SALES_CUTOFF)
    leakage_free_result = predict_repeat_purchases(training_batches, SALES_CUTOFF)
    assert rows_of(leakage_free_result.drop("bought_again")) == rows_of(
        result.drop("bought_again")
    )


def mask_future_outcomes(batches: Batches) -> Batches:
    before_cutoff = F.col("order_purchase_timestamp").cast("date") < DELIVERY_CUTOFF
    outcome_columns = (
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
    )
    masked_columns = {
        name: F.when(before_cutoff, F.col(name))
        for name in (*outcome_columns, DELIVERED_CONDITION.split()[0])
    }
    return Batches.of(
        batches.customers, batches.orders.withColumns(masked_columns), batches.items
    )


def test_late_deliveries(spark, medium_archive):
    result = queries.late_delivery_model(spark, medium_archive)
    expected_sql = f"""
        WITH {CURRENT_STATE_CTES}
        SELECT order_id,
               if({DELIVERED_CONDITION}, delivered_date > order_estimated_delivery_date::DATE, NULL) AS was_late
        FROM cur_orders
        WHERE order_date >= '2024-07-01' AND order_estimated_delivery_date IS NOT NULL"""
    assert_matches_sql(result.drop("probability"), expected_sql, medium_archive)

    predictions = result.dropna().toPandas()
    assert area_under_roc(predictions.was_late, predictions.probability) >= 0.75

    masked_batches = mask_future_outcomes(read_batches(spark, medium_archive))
    leakage_free_result = predict_late_delivery_risk(masked_batches, DELIVERY_CUTOFF)
    assert rows_of(leakage_free_result.drop("was_late")) == rows_of(
        result.drop("was_late")
    )


def test_delivery_days(spark, medium_archive):
    result = queries.delivery_days_model(spark, medium_archive)
    expected_sql = f"""
        WITH {CURRENT_STATE_CTES}
        SELECT order_id, if({DELIVERED_CONDITION}, delivered_date - order_date, NULL)::INT AS actual_days
        FROM cur_orders WHERE order_date >= '2024-07-01'"""
    assert_matches_sql(result.drop("predicted_days"), expected_sql, medium_archive)

    predictions = result.dropna().toPandas()
    assert (
        relative_absolute_error(predictions.actual_days, predictions.predicted_days)
        <= 0.8
    )

    masked_batches = mask_future_outcomes(read_batches(spark, medium_archive))
    leakage_free_result = predict_delivery_days(masked_batches, DELIVERY_CUTOFF)
    assert rows_of(leakage_free_result.drop("actual_days")) == rows_of(
        result.drop("actual_days")
    )


@pytest.mark.parametrize("which", ["awkward_archive", "medium_archive"])
def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    spark, request, which
):
    archive = request.getfixturevalue(which)
    first_purchases_sql = """
        SELECT customer_id, product_id, min(batch_date) <= '2024-10-01' AS learned
        FROM order_batches JOIN order_item_batches USING (order_id, batch_date)
        WHERE customer_id IS NOT NULL AND product_id <> '' GROUP BY ALL"""
    purchases = connect_duckdb(archive).execute(first_purchases_sql).df()
    train_products = (
        purchases[purchases.learned]
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    holdout_products = (
        purchases[~purchases.learned]
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    popular_products = (
        purchases[purchases.learned].product_id.value_counts().index.tolist()
    )

    recs = (
        queries.product_recommendations(spark, archive).toPandas().sort_values("place")
    )
    recs_by_customer = dict(list(recs.groupby("customer_id")))
    assert set(recs_by_customer) <= set(train_products)
    hits = baseline_hits = 0
    for customer, products in train_products.items():
        eligible = [product for product in popular_products if product not in products]
        customer_recs = recs_by_customer.get(customer, recs[:0])
        assert list(customer_recs.place) == list(range(1, min(len(eligible), 10) + 1))
        assert (
            customer_recs.product_id.is_unique
            and customer_recs.product_id.isin(eligible).all()
        )
        assert customer_recs.score.is_monotonic_decreasing
        hits += bool(
            holdout_products.get(customer, set()) & set(customer_recs.product_id)
        )
        baseline_hits += bool(
            holdout_products.get(customer, set()) & set(eligible[:10])
        )
    assert hits >= baseline_hits * (1.5 if len(popular_products) > 10 else 1)


@pytest.mark.parametrize(
    "joins",
    [
        {},
        {
            "spark.tallyhouse.hotKeyRows": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ],
    ids=["broadcast", "salted"],
)
def test_recommendation_parallelism_scales_with_candidate_count_not_input_size(
    spark, joins
):
    sc = spark.sparkContext
    batch_date = date(2024, 1, 1)
    rows_per_task = 100
    products = [f"p{n:02}" for n in range(21)]
    product_by_customer = {
        f"c{n}": products[n % 21] for n in range(21 * sc.defaultParallelism)
    }
    # Two orders contain every product, so each product co-occurs with the other 20.
    sales = [
        *product_by_customer.items(),
        *((buyer, product) for buyer in "ab" for product in products),
    ]
    items = create_dataframe(spark, "order_id string, product_id string", sales)
    items = items.withColumns(
        {"order_item_id": F.hash("product_id"), "batch_date": F.lit(batch_date)}
    )
    orders = items.selectExpr(
        "order_id", "order_id AS customer_id", "batch_date"
    ).distinct()

    with override_spark_conf(
        spark, joins | {"spark.tallyhouse.taskRows": str(rows_per_task)}
    ):
        result = recommend_products(Batches.of(None, orders, items))
        tracker = sc.statusTracker()
        previous_job_ids = set(tracker.getJobIdsForGroup())
        recs = sorted(map(tuple, result.collect()))
        job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids

    confidence = pytest.approx(2 / (sc.defaultParallelism + 2 + 5), abs=1e-6)
    assert recs == [
        (customer, rank, product, confidence)
        for customer, purchased in sorted(product_by_customer.items())
        for rank, product in enumerate(
            [other for other in products if other != purchased][:10], 1
        )
    ]
    # The last job lists all upstream stages. The two with the most tasks generate and aggregate the candidates.
    stage_ids = tracker.getJobInfo(max(job_ids)).stageIds
    task_counts = sorted(
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    )
    assert min(task_counts[-2:]) >= len(product_by_customer) * 20 / rows_per_task


def test_forecast(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    result = queries.daily_orders_forecast(spark, archive)
    expected_sql = f"""
        WITH {CURRENT_STATE_CTES}
        SELECT customer_state, order_date, count(order_id) AS actual_orders
        FROM (SELECT DISTINCT customer_state,
                     DATE '2024-10-01' + unnest(range(28))::INT AS order_date
              FROM customer_batches WHERE batch_date <= '2024-10-01' AND customer_state IS NOT NULL)
        LEFT JOIN (FROM cur_orders JOIN cur_customers USING (customer_id))
             USING (customer_state, order_date)
        GROUP BY ALL"""
    assert_matches_sql(result.drop("forecast_orders"), expected_sql, archive)

    daily_totals = result.toPandas().groupby("order_date").sum(numeric_only=True)
    assert (
        relative_absolute_error(
            daily_totals.actual_orders, daily_totals.forecast_orders
        )
        <= 0.8
    )

    leakage_free_result = forecast_daily_orders(
        read_batches(spark, archive).through(SALES_CUTOFF), SALES_CUTOFF
    )
    assert rows_of(leakage_free_result.drop("actual_orders")) == rows_of(
        result.drop("actual_orders")
    )


def test_forecast_trend_is_robust_to_outlier_week():
    weekday_shares = np.array([3, 2, 1, 1, 1, 1, 1]) / 10
    weekly_totals = np.array([0, 0, 100, 110, 120, 130, 140, 900, 160])
    forecast = forecast_daily_series(
        np.outer(weekly_totals, weekday_shares).ravel(), days=14
    )
    assert forecast == pytest.approx(np.outer([170, 180], weekday_shares).ravel())


def test_training_uses_old_orders_and_slow_deliveries_but_is_robust_to_placeholder_dates(
    spark, tmp_path
):
    batch_date = date(2024, 1, 1)
    purchase_times = [datetime(2023, 1, 1) + timedelta(n) for n in range(640)]
    delivery_times = [
        datetime(2099, 1, 1),
        *(time + timedelta(150) for time in purchase_times[1:]),
    ]
    orders = [
        (str(p), "c", "", p, p, p, d, d, batch_date)
        for p, d in zip(purchase_times, delivery_times)
    ]
    tables = {
        "order_batches": orders,
        "customer_batches": [("c", "u", 1, "", "SP", batch_date)],
    }
    batches = read_batches(spark, write_archive(tmp_path, tables))
    predicted = (
        predict_delivery_days(batches, DELIVERY_CUTOFF).toPandas().predicted_days
    )
    assert predicted.to_numpy() == pytest.approx(150, abs=1)

    # A state whose orders are all over a year old still gets a share of the forecast.
    masked_customer_id = F.expr(
        "if(order_purchase_timestamp < '2023-06-01', customer_id, NULL)"
    )
    masked_batches = Batches.of(
        batches.customers,
        batches.orders.withColumn("customer_id", masked_customer_id),
        None,
    )
    assert (
        0
        < forecast_daily_orders(masked_batches, SALES_CUTOFF).first().forecast_orders
        < 151 / 639
    )


def test_corrupt_orders_get_highest_anomaly_scores_with_correct_reasons(
    spark, tmp_path
):
    purchase_time = datetime(2024, 5, 1)
    batch_date = date(2024, 6, 1)

    def make_order(order_id, days=5):
        timestamps = (
            purchase_time + timedelta(hours) / 24
            for hours in (0, 1, 30, 24 * days, 300)
        )
        return (order_id, "c", "delivered", *timestamps, batch_date)

    def make_items(order_id, price, units=1):
        return [
            (
                order_id,
                n,
                "p",
                "s",
                purchase_time,
                Decimal(price),
                Decimal(1),
                batch_date,
            )
            for n in range(units)
        ]

    # Three orders are corrupted on purpose for this test.
    orders = [
        make_order("cents"),
        make_order("doubled"),
        make_order("backwards", days=-400),
    ]
    items = (
        make_items("cents", 2000)
        + make_items("doubled", 20, units=90)
        + make_items("backwards", 20)
    )
    for n in range(200):
        orders.append(make_order(str(n), days=3 + n % 9))
        items += make_items(str(n), 10 + n % 31, units=1 + n % 3)
    archive = write_archive(
        tmp_path, {"order_batches": orders, "order_item_batches": items}
    )

    scores = queries.unusual_order_scores(spark, archive)
    assert scores.count() == len(orders)
    assert dict(scores.where("score > 5").select("order_id", "reason").collect()) == {
        "cents": "item_price",
        "doubled": "item_count",
        "backwards": "delivery_time",
    }
