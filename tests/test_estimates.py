"""Test that approximate aggregates match exact results within their stated error bounds."""

import math

import pytest

from tallyhouse.plans.sql import CURRENT_STATE_CTES
from tallyhouse.reports import estimates, queries
from tests.support import connect_duckdb


@pytest.fixture(params=["awkward_archive", "medium_archive", "empty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(archive: str, statement: str) -> list[tuple]:
    return (
        connect_duckdb(archive)
        .execute(f"WITH {CURRENT_STATE_CTES} {statement}")
        .fetchall()
    )


def test_active_customers(spark, archive):
    rows = queries.approx_active_customers(spark, archive).collect()
    estimated = {row[:2]: row[2:] for row in rows}
    starts = {
        g: f"date_trunc('{g}', order_date)::DATE" for g in ("day", "month", "year")
    }
    for grain, start in {**starts, "all": "NULL::DATE"}.items():
        query = f"SELECT {start}, count(*), count(DISTINCT customer_id) FROM purchases GROUP BY 1"
        for period, orders, customers in run_exact_query(archive, query):
            assert estimated.pop((grain, period)) == (
                orders,
                pytest.approx(customers, 0.05, 1),
            )
    assert not estimated


def test_order_value_percentiles(spark, archive):
    values_by_state = dict(
        run_exact_query(
            archive,
            """SELECT customer_state, list(order_revenue ORDER BY order_revenue)
               FROM cur_orders LEFT JOIN cur_customers USING (customer_id) GROUP BY 1""",
        )
    )
    for state, n, *percentiles in queries.approx_order_value_percentiles(
        spark, archive
    ).collect():
        values = values_by_state.pop(state)
        assert n == len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = math.ceil((q + 0.002) * n)
            assert estimate in values[min_rank - 1 : max_rank]
    assert not values_by_state


def test_best_sellers(spark, archive):
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_best_sellers(spark, archive).collect()
    }
    [(n,)] = run_exact_query(archive, "SELECT count(*) FROM cur_items")
    for entity in ("product", "seller"):
        query = f"SELECT {entity}_id, count(*) FROM cur_items GROUP BY 1"
        for key, units in run_exact_query(archive, query):
            reported_within_tolerance = (
                entity,
                key,
            ) in estimated and units >= 0.004 * n
            if key and (units >= 0.005 * n or reported_within_tolerance):
                assert estimated.pop((entity, key)) == (
                    pytest.approx(units, abs=0.001 * n),
                    n,
                )
    assert not estimated


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    n = 400_000
    expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'less' ELSE string(id) END"
    df = spark.range(n).selectExpr(
        f"{expr} AS product_id",
        "'' AS seller_id",
        "string(id DIV 2) AS customer_id",
        "date_add(DATE '2024-01-01', int(id % 3)) AS order_date",
    )
    [heavy_hitter] = estimates.estimate_heavy_hitters(df).collect()
    assert tuple(heavy_hitter) == (
        "product",
        "often",
        pytest.approx(n / 200, abs=n / 1000),
        n,
    )
    periods_df = estimates.estimate_customers_per_period(
        estimates.daily_customer_sketches(df)
    )
    assert periods_df.where("grain = 'all'").first().approx_customers == pytest.approx(
        n / 2, 0.05
    )
