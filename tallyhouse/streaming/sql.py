"""DuckDB reference queries for the expected final state of each streaming job's table."""

from tallyhouse.plans.sql import CURRENT_STATE_CTES, MART_COLUMNS, RAW_RECORD_CTES

STREAM_LANDING_ORDERS_SQL = f"""
WITH {RAW_RECORD_CTES}
SELECT DISTINCT * EXCLUDE ok FROM typed_orders WHERE ok
"""

STREAM_ORDER_UPSERT_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT order_id, customer_id, order_status, order_date, delivered_date, batch_date FROM cur_orders
"""

STREAM_FINAL_ORDERS_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT {MART_COLUMNS} FROM cur_orders LEFT JOIN cur_customers USING (customer_id)
"""

STREAM_DAILY_REVENUE_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT order_date, count(*) AS order_count, sum(order_revenue)::DECIMAL(18, 2) AS revenue
FROM cur_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""

STREAM_ITEM_ORDER_MATCH_SQL = """
SELECT batch_date, order_id, order_item_id, seller_id, coalesce(price, 0)::DECIMAL(10, 2) AS price,
       customer_id, order_status
FROM order_item_batches JOIN order_batches USING (order_id, batch_date)
"""

STREAM_QUALITY_MONITOR_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT batch_date, count(*) AS order_rows, count(*) FILTER (customer_id IS NULL) AS null_customers,
       count(*) FILTER (order_revenue < 0) AS negative_orders,
       count(*) FILTER (num_items = 0) AS empty_orders,
       bool_and(customer_id IS NOT NULL AND order_revenue >= 0) AS passed
FROM order_rows GROUP BY batch_date
"""

STREAM_ORDER_SESSIONS_SQL = """
WITH purchases AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought_at
    FROM order_batches WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
marked AS (
    SELECT *, coalesce(bought_at > lag(bought_at) OVER w + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM purchases WINDOW w AS (PARTITION BY customer_id ORDER BY bought_at)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY bought_at) AS number FROM marked
)
SELECT customer_id, min(bought_at) AS session_start, max(bought_at) AS session_end,
       count(*) AS purchase_count
FROM numbered GROUP BY customer_id, number
"""
