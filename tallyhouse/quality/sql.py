"""DuckDB reference queries that define the expected audit and reconciliation results."""

from tallyhouse.plans.sql import CURRENT_STATE_CTES, RAW_RECORD_CTES

LANDING_FILE_CHECK_SQL = """
WITH required AS (
    SELECT DISTINCT batch_date,
           unnest(['customers_data.csv', 'orders_data.csv', 'order_items_data.csv']) AS file_name
    FROM landing_files
),
found AS (
    SELECT batch_date, file_name, count(file_path) > 0 AS present, max(arrived_at) AS arrived_at
    FROM required LEFT JOIN landing_files USING (batch_date, file_name) GROUP BY ALL
)
SELECT *, bool_and(present) OVER (PARTITION BY batch_date) AS batch_ready FROM found
"""

ILL_FORMED_FIELDS_SQL = f"""
WITH {RAW_RECORD_CTES}
SELECT table_name, batch_date, column_name, raw_value, reason, count(*) AS record_count
FROM fields WHERE reason IS NOT NULL GROUP BY ALL
"""

LENIENT_ORDER_ITEMS_SQL = f"""
WITH {RAW_RECORD_CTES}
SELECT batch_date, order_id, order_item_id, shipping_limit_date,
       shipping_limit_date::DATE AS shipping_limit_day,
       coalesce(price, 0)::DECIMAL(10, 2) AS price, price IS NULL AS price_defaulted, freight_value
FROM typed_items
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {RAW_RECORD_CTES},
records AS (
    SELECT table_name, batch_date, list(raw_value ORDER BY column_name) AS content,
           max(raw_value) FILTER (
               column_name = if(table_name = 'raw_customers', 'customer_id', 'order_id')) AS key_id,
           (max(raw_value) FILTER (column_name = 'order_item_id' AND reason IS NULL))::INT
               AS item_number
    FROM fields GROUP BY table_name, batch_date, record
)
SELECT table_name, batch_date, key_id, item_number, count(*) AS record_count,
       count(DISTINCT content) AS distinct_records
FROM records GROUP BY table_name, batch_date, key_id, item_number
HAVING count(*) > 1 OR (table_name = 'raw_order_items' AND item_number IS NULL)
"""

RAW_COLUMN_PROFILE_SQL = f"""
WITH {RAW_RECORD_CTES}
SELECT table_name, batch_date, column_name, count(*) AS record_count,
       count(*) FILTER (raw_value = '') AS empty_count,
       count(*) FILTER (raw_value = 'NULL') AS null_word_count,
       count(DISTINCT nullif(raw_value, '')) AS distinct_values,
       min(length(nullif(raw_value, '')))::INT AS min_length,
       max(length(nullif(raw_value, '')))::INT AS max_length
FROM cells GROUP BY ALL
"""

CASE_COLLIDING_KEYS_SQL = """
WITH ids (entity, spelling) AS (
    SELECT 'customer', customer_id FROM raw_customers
    UNION ALL SELECT 'customer', customer_id FROM raw_orders
    UNION ALL SELECT 'order', order_id FROM raw_orders
    UNION ALL SELECT 'order', order_id FROM raw_order_items
),
spellings AS (
    SELECT entity, spelling,
           translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded_id,
           count(*) AS record_count
    FROM ids WHERE spelling <> '' GROUP BY ALL
)
FROM spellings QUALIFY count(*) OVER (PARTITION BY entity, folded_id) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
WITH refs (relation, batch_date, missing_id, parent_first_batch) AS (
    SELECT 'order_customer', batch_date, customer_id,
           (SELECT min(batch_date) FROM customer_batches WHERE customer_id = o.customer_id)
    FROM order_batches o WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'item_order', batch_date, order_id,
           (SELECT min(batch_date) FROM order_batches WHERE order_id = i.order_id)
    FROM order_item_batches i
)
SELECT relation, batch_date, missing_id, count(*) AS child_rows, parent_first_batch
FROM refs WHERE coalesce(parent_first_batch > batch_date, true) GROUP BY ALL
"""

ORDER_CONSISTENCY_CHECKS_SQL = f"""
WITH {CURRENT_STATE_CTES},
checked AS (
    SELECT order_id, batch_date,
           customer_id IS NULL OR customer_id = '' AS missing_customer,
           order_date IS NULL AS missing_purchase,
           order_date > batch_date AS future_purchase,
           order_approved_at < order_purchase_timestamp AS approval_before_purchase,
           order_delivered_carrier_date < order_approved_at AS carrier_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivery_before_carrier,
           order_delivered_customer_date < order_purchase_timestamp AS delivery_before_purchase,
           order_estimated_delivery_date::DATE < order_date AS estimate_before_purchase,
           lower(trim(order_status, ' ')) = 'delivered' AND delivered_date IS NULL
               AS delivered_without_date
    FROM cur_orders
)
SELECT order_id, rule, batch_date
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (order_id, batch_date))))
WHERE broken
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH {CURRENT_STATE_CTES},
totals AS (
    SELECT order_id, num_items, order_revenue, count(*)::INT AS item_count,
           sum(price)::DECIMAL(12, 2) AS item_revenue,
           (sum(price) - order_revenue)::DECIMAL(12, 2) AS revenue_gap,
           count_if(i.batch_date > o.batch_date)::INT AS later_items,
           count_if(i.batch_date < o.batch_date)::INT AS earlier_items
    FROM cur_orders o JOIN sold_items i USING (order_id)
    GROUP BY order_id, num_items, order_revenue
)
FROM totals WHERE num_items <> item_count OR order_revenue <> item_revenue
"""

RECONCILE_CUSTOMER_METRICS_SQL = f"""
WITH {CURRENT_STATE_CTES},
totals AS (
    SELECT customer_id, c.batch_date AS dimension_batch, total_orders::BIGINT AS total_orders,
           total_revenue::DECIMAL(18, 2) AS total_revenue, count(order_id) AS lifetime_orders,
           coalesce(sum(order_revenue), 0)::DECIMAL(18, 2) AS lifetime_revenue,
           coalesce(bool_or(o.batch_date > c.batch_date), false) AS stale
    FROM cur_customers c LEFT JOIN cur_orders o USING (customer_id) GROUP BY ALL
)
FROM totals WHERE total_orders <> lifetime_orders OR total_revenue <> lifetime_revenue
"""

BATCH_CONTROL_TOTALS_SQL = """
WITH items AS (
    SELECT i.batch_date, coalesce(price, 0) AS price, c.customer_id IS NOT NULL AS listed,
           CASE WHEN o.order_id IS NOT NULL THEN 'matched'
                WHEN EXISTS (FROM order_batches
                             WHERE order_id = i.order_id AND batch_date < i.batch_date) THEN 'late'
                ELSE 'orphan' END AS kind
    FROM order_item_batches i
    LEFT JOIN order_batches o ON o.order_id = i.order_id AND o.batch_date = i.batch_date
    LEFT JOIN customer_batches c ON c.customer_id = o.customer_id AND c.batch_date = o.batch_date
)
SELECT batch_date, count(*) AS item_rows,
       count(*) FILTER (kind = 'matched') AS matched_rows,
       count(*) FILTER (kind = 'late') AS late_rows,
       count(*) FILTER (kind = 'orphan') AS orphan_rows,
       sum(price)::DECIMAL(18, 2) AS staged_amount,
       sum(if(kind = 'matched', price, 0))::DECIMAL(18, 2) AS matched_amount,
       sum(if(kind = 'late', price, 0))::DECIMAL(18, 2) AS late_amount,
       sum(if(kind = 'orphan', price, 0))::DECIMAL(18, 2) AS orphan_amount,
       sum(if(listed, price, 0))::DECIMAL(18, 2) AS customer_amount
FROM items GROUP BY batch_date
"""

CITY_NAME_CLEANUP_SQL = f"""
WITH {CURRENT_STATE_CTES},
spellings AS (
    SELECT customer_city, count(*) AS customer_count,
           lower(strip_accents(trim(customer_city, ' '))) AS folded
    FROM cur_customers WHERE trim(customer_city, ' ') <> '' GROUP BY ALL
)
SELECT customer_city,
       first(customer_city) OVER (PARTITION BY folded ORDER BY customer_count DESC, customer_city)
           AS standard_city,
       customer_count, (sum(customer_count) OVER (PARTITION BY folded))::BIGINT AS city_customers
FROM spellings
"""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE carried AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customer_batches
    WHERE customer_unique_id <> ''
),
reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customer_batches
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN carried a ON a.customer_id = r.other JOIN carried b USING (customer_unique_id)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
