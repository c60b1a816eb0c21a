"""DuckDB reference queries that compute the incremental jobs' expected results from scratch."""

from tallyhouse.plans.sql import CURRENT_STATE_CTES, MART_COLUMNS

ORDER_CHANGE_FEED_SQL = """
WITH compared AS (
    SELECT n.order_id, n.batch_date, n.order_status, p.batch_date AS previous_batch,
           concat_ws(',',
               if(n.customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL),
               if(n.order_status IS DISTINCT FROM p.order_status, 'order_status', NULL),
               if(n.order_purchase_timestamp IS DISTINCT FROM p.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(n.order_approved_at IS DISTINCT FROM p.order_approved_at,
                  'order_approved_at', NULL),
               if(n.order_delivered_carrier_date IS DISTINCT FROM p.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(n.order_delivered_customer_date IS DISTINCT FROM p.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(n.order_estimated_delivery_date IS DISTINCT FROM p.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)) AS differing
    FROM order_batches n
    ASOF LEFT JOIN order_batches p ON p.order_id = n.order_id AND p.batch_date < n.batch_date
)
SELECT order_id, batch_date, if(previous_batch IS NULL, 'insert', 'update') AS change,
       previous_batch, if(previous_batch IS NULL, NULL, differing) AS changed_columns, order_status
FROM compared WHERE previous_batch IS NULL OR differing <> ''
"""

CUSTOMER_LIFETIME_REFRESH_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(order_id) AS total_orders,
       coalesce(sum(order_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM cur_customers LEFT JOIN cur_orders USING (customer_id)
GROUP BY customer_id
"""

MART_INCREMENTAL_REFRESH_SQL = f"""
WITH {CURRENT_STATE_CTES},
newest AS (
    SELECT max(batch_date) FROM (
        SELECT batch_date FROM customer_batches UNION SELECT batch_date FROM order_batches
        UNION SELECT batch_date FROM order_item_batches)
),
old_mart AS (
    SELECT {MART_COLUMNS}
    FROM (FROM order_rows WHERE batch_date < (FROM newest)
          QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id))
    LEFT JOIN (FROM customer_rows WHERE batch_date < (FROM newest)
               QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id))
         USING (customer_id)
),
new_mart AS (SELECT {MART_COLUMNS} FROM cur_orders LEFT JOIN cur_customers USING (customer_id))
SELECT *, if(order_id IN (SELECT order_id FROM old_mart), 'update', 'insert') AS change
FROM (FROM new_mart EXCEPT FROM old_mart)
"""

ORPHAN_ITEM_RETRY_SQL = """
WITH placed AS (
    SELECT *, coalesce(batch_date < released_on, true) AS early
    FROM order_item_batches
    LEFT JOIN (SELECT order_id, min(batch_date) AS released_on FROM order_batches GROUP BY ALL)
         USING (order_id)
)
SELECT order_id, order_item_id, min(batch_date) AS parked_on, released_on,
       (released_on - min(batch_date))::INT AS days_parked,
       (arg_max(coalesce(price, 0), batch_date) FILTER (early))::DECIMAL(10, 2) AS price,
       CASE WHEN released_on IS NULL THEN 'waiting'
            WHEN bool_or(batch_date = released_on) THEN 'superseded' ELSE 'released' END AS state
FROM placed GROUP BY order_id, order_item_id, released_on HAVING bool_or(early)
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH starts AS (
    FROM customer_batches
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
    QUALIFY row_number() OVER w = 1
         OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w
         OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
         OR customer_state IS DISTINCT FROM lag(customer_state) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version, customer_zip_code_prefix, customer_city,
       customer_state, batch_date AS valid_from, lead(batch_date) OVER w AS valid_to,
       lead(batch_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
"""
