"""DuckDB reference queries that define the expected results of the exact reports."""

from tallyhouse.plans.sql import CURRENT_STATE_CTES

DAILY_REVENUE_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT order_date, count(*) AS order_count, sum(num_items)::BIGINT AS item_count,
       sum(order_revenue)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT customer_id) AS active_customers,
       sum(order_revenue)::DOUBLE / count(*) AS average_order_value
FROM cur_orders GROUP BY order_date
"""

ROLLING_REVENUE_SQL = f"""
WITH {CURRENT_STATE_CTES},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM cur_orders
),
days AS (
    SELECT today, coalesce(sum(order_revenue), 0) AS amount
    FROM calendar LEFT JOIN cur_orders ON order_date = today GROUP BY today
)
SELECT today AS order_date, amount::DECIMAL(18, 2) AS revenue,
       (sum(amount) OVER (ORDER BY today ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
       (sum(amount) OVER (ORDER BY today ROWS 27 PRECEDING))::DECIMAL(18, 2) AS revenue_28d,
       (sum(amount) OVER (PARTITION BY year(today) ORDER BY today))::DECIMAL(18, 2)
           AS revenue_year_to_date,
       (SELECT count(DISTINCT customer_id) FROM cur_orders o
        WHERE o.order_date BETWEEN today - 27 AND today) AS customers_28d
FROM days
"""

REVENUE_BY_REGION_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            ELSE 'total' END AS level,
       customer_state, customer_city, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(order_revenue), 0)::DECIMAL(18, 2) AS revenue
FROM cur_orders LEFT JOIN cur_customers USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_city)
"""

REVENUE_BY_STATE_AT_ORDER_SQL = f"""
WITH {CURRENT_STATE_CTES},
placed AS (
    SELECT was.customer_state, order_revenue,
           was.customer_id IS NOT NULL AND was.customer_state IS DISTINCT FROM cur.customer_state
               AS moved
    FROM cur_orders o
    JOIN (SELECT order_id, min(batch_date) AS sent_on FROM order_batches GROUP BY ALL)
         USING (order_id)
    ASOF LEFT JOIN customer_batches was
         ON was.customer_id = o.customer_id AND was.batch_date <= sent_on
    LEFT JOIN cur_customers cur ON cur.customer_id = o.customer_id
)
SELECT customer_state, count(*) AS order_count, sum(order_revenue)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (moved) AS moved_orders,
       sum(if(moved, order_revenue, 0))::DECIMAL(18, 2) AS moved_revenue
FROM placed GROUP BY customer_state
"""

MONTHLY_CUSTOMER_ACTIVITY_SQL = f"""
WITH {CURRENT_STATE_CTES},
active AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY customer_id ORDER BY month), month)
                  AS gap
    FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
          FROM purchases)
),
months AS (
    SELECT month, count(*) AS active_customers, count(*) FILTER (gap IS NULL) AS new_customers,
           count(*) FILTER (gap = 1) AS retained_customers,
           count(*) FILTER (gap > 1) AS returning_customers
    FROM active GROUP BY month
)
SELECT m.*, coalesce(p.active_customers, 0) - m.retained_customers AS lapsed_customers
FROM months m LEFT JOIN months p ON p.month + INTERVAL 1 MONTH = m.month
"""

COHORT_RETENTION_SQL = f"""
WITH {CURRENT_STATE_CTES},
members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM purchases GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(order_revenue)::DECIMAL(18, 2) AS revenue
FROM purchases JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {CURRENT_STATE_CTES},
measures AS (
    SELECT customer_id,
           ((SELECT max(batch_date) FROM order_batches) - max(order_date))::INT AS recency_days,
           count(*) AS order_count, sum(order_revenue)::DECIMAL(18, 2) AS revenue
    FROM purchases GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures
"""

PERSON_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT customer_unique_id, count(DISTINCT customer_id) AS account_count,
       count(order_id) AS order_count, coalesce(sum(order_revenue), 0)::DECIMAL(18, 2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM cur_customers LEFT JOIN cur_orders USING (customer_id)
WHERE customer_unique_id <> '' GROUP BY customer_unique_id
"""

CUSTOMER_ORDER_SEQUENCE_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT order_id, customer_id, row_number() OVER w AS order_number,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous, order_revenue,
       (sum(order_revenue) OVER w)::DECIMAL(18, 2) AS revenue_to_date
FROM purchases WINDOW w AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id)
"""

ORDER_FULFILMENT_FUNNEL_SQL = f"""
WITH {CURRENT_STATE_CTES},
timed AS (
    SELECT *, epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approving,
           epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS shipping,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS moving
    FROM cur_orders WHERE order_date IS NOT NULL
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
       count(order_approved_at) AS approved_orders,
       count(order_delivered_carrier_date) AS shipped_orders,
       count(order_delivered_customer_date) AS delivered_orders,
       avg(approving) FILTER (approving >= 0) AS hours_to_approve,
       avg(shipping) FILTER (shipping >= 0) AS hours_to_ship,
       avg(moving) FILTER (moving >= 0) AS hours_in_transit
FROM timed GROUP BY ALL
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH {CURRENT_STATE_CTES},
grouped AS (
    SELECT customer_state, date_trunc('month', order_date)::DATE AS month, count(*) AS n,
           list_sort(list((delivered_date - order_date)::INT)) AS durations,
           count(*) FILTER (delivered_date > order_estimated_delivery_date::DATE) AS late_orders,
           count(order_estimated_delivery_date) AS promised
    FROM cur_orders LEFT JOIN cur_customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp GROUP BY ALL
)
SELECT customer_state, month, n AS delivered_orders, durations[(n + 1) // 2] AS median_days,
       durations[(9 * n + 9) // 10] AS p90_days, late_orders,
       late_orders / nullif(promised, 0) AS late_rate
FROM grouped
"""

ORDER_STATUS_SNAPSHOTS_SQL = f"""
WITH {CURRENT_STATE_CTES},
books AS (
    FROM (SELECT DISTINCT batch_date AS snapshot_date FROM order_batches)
    JOIN order_rows ON batch_date <= snapshot_date
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY snapshot_date, order_id)
)
SELECT snapshot_date, order_status, count(*) AS order_count,
       sum(order_revenue)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (batch_date < snapshot_date) AS carried_orders
FROM books GROUP BY ALL
"""

SELLER_SCORECARD_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS customer_count,
       sum(price)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items,
       avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_rate
FROM sold_items GROUP BY seller_id
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH {CURRENT_STATE_CTES},
sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_id, count(*) AS units,
           sum(price)::DECIMAL(18, 2) AS revenue
    FROM sold_items WHERE order_date IS NOT NULL AND product_id <> '' GROUP BY ALL
),
ranked AS (
    SELECT month,
           (row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id))::INT
               AS product_rank,
           product_id, units, revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE
               AS revenue_share
    FROM sales
)
SELECT r.*, p.product_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.product_id = r.product_id AND p.month + INTERVAL 1 MONTH = r.month
WHERE r.product_rank <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH {CURRENT_STATE_CTES},
ranked AS (
    SELECT *, row_number() OVER w AS product_rank, sum(revenue) OVER w AS so_far,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(price)::DECIMAL(18, 2) AS revenue
          FROM sold_items WHERE product_id <> '' GROUP BY ALL HAVING sum(price) > 0)
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, product_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

_BASKET_CTES = f"""{CURRENT_STATE_CTES},
members AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id <> ''
),
baskets AS (SELECT count(DISTINCT order_id) FROM members)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, pair_orders / orders_a AS confidence,
       pair_orders * (FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_CTES},
held AS (
    SELECT order_id, [product_id] AS products FROM members
    UNION ALL
    SELECT h.order_id, list_append(h.products, m.product_id)
    FROM held h JOIN members m ON m.order_id = h.order_id AND m.product_id > h.products[-1]
    QUALIFY count(*) OVER (PARTITION BY h.products, m.product_id)
            >= greatest(3, (FROM baskets) / 10000)
)
SELECT products, len(products)::INT AS set_size, count(*) AS order_count,
       count(*) / (FROM baskets) AS support
FROM held WHERE len(products) > 1 GROUP BY products
"""
