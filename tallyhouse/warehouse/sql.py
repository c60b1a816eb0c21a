"""DuckDB reference queries that define the expected results of the load jobs."""

from tallyhouse.plans.sql import (
    CURRENT_STATE_CTES,
    FACT_COLUMNS,
    ITEM_COLUMNS,
    MART_COLUMNS,
    RAW_RECORD_CTES,
)

_LANDED_CTES = f"""{RAW_RECORD_CTES},
keys AS (
    SELECT 'stg_customers' AS table_name, batch_date, count(*) AS n, count_if(NOT ok) AS ill_formed,
           count(*) > 1 AS repeated
    FROM typed_customers GROUP BY batch_date, customer_id
    UNION ALL
    SELECT 'stg_orders', batch_date, count(*), count_if(NOT ok), count(*) > 1
    FROM typed_orders GROUP BY batch_date, order_id
    UNION ALL
    SELECT 'stg_order_items', batch_date, count(*), count_if(NOT ok), count(order_item_id) > 1
    FROM typed_items GROUP BY batch_date, order_id, order_item_id
),
files AS MATERIALIZED (
    SELECT table_name, batch_date, sum(n) AS records, sum(ill_formed) AS ill_formed,
           count_if(repeated) AS repeated, bool_or(ill_formed > 0 OR repeated) AS refused
    FROM keys GROUP BY table_name, batch_date
),
listed AS (
    SELECT batch_date, 3 - count(DISTINCT file_name) FILTER (file_name IN
               ('customers_data.csv', 'orders_data.csv', 'order_items_data.csv')) AS missing_files
    FROM landing_files GROUP BY ALL
)"""

_LOADED_CTES = f"""{_LANDED_CTES},
sound AS (
    SELECT batch_date FROM listed WHERE missing_files = 0
    EXCEPT SELECT batch_date FROM files WHERE refused
),
sound_customers AS (FROM typed_customers SEMI JOIN sound USING (batch_date)),
sound_orders AS (
    SELECT o.*, order_purchase_timestamp::DATE AS order_date,
           order_delivered_customer_date::DATE AS delivered_date,
           count(i.order_id)::INT AS num_items,
           coalesce(sum(price), 0)::DECIMAL(12, 2) AS items_subtotal,
           coalesce(sum(price), 0)::DECIMAL(12, 2) AS order_revenue
    FROM typed_orders o
    LEFT JOIN typed_items i ON i.order_id = o.order_id AND i.batch_date = o.batch_date
    WHERE o.batch_date IN (FROM sound)
    GROUP BY ALL
),
strays AS (
    SELECT o.batch_date, count(*) AS orders
    FROM sound_orders o
    ANTI JOIN sound_customers c ON c.customer_id = o.customer_id AND c.batch_date <= o.batch_date
    GROUP BY ALL
),
loaded AS (FROM sound EXCEPT SELECT batch_date FROM strays),
facts_after AS MATERIALIZED (
    SELECT l.batch_date AS after_batch, o.*
    FROM loaded l JOIN sound_orders o ON o.batch_date <= l.batch_date
    WHERE o.batch_date IN (FROM loaded)
    QUALIFY o.batch_date = max(o.batch_date) OVER (PARTITION BY l.batch_date, order_id)
),
passed AS (SELECT after_batch FROM facts_after GROUP BY ALL HAVING min(order_revenue) >= 0),
placed_items AS (
    SELECT i.*, f.order_id IS NOT NULL AS has_order
    FROM typed_items i
    LEFT JOIN facts_after f ON f.order_id = i.order_id AND f.after_batch = i.batch_date
    WHERE i.batch_date IN (FROM loaded)
)"""

WAREHOUSE_LOAD_SQL = f"""
WITH {_LOADED_CTES},
dimension AS (
    SELECT c.*, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(order_id)::INT AS total_orders,
           coalesce(sum(order_revenue), 0)::DECIMAL(12, 2) AS total_revenue
    FROM (FROM sound_customers WHERE batch_date <= (SELECT max(batch_date) FROM loaded)
          QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)) c
    LEFT JOIN sound_orders USING (customer_id, batch_date)
    GROUP BY ALL
)
SELECT {MART_COLUMNS}
FROM facts_after LEFT JOIN dimension USING (customer_id)
WHERE after_batch = (SELECT max(batch_date) FROM loaded)
"""

WAREHOUSE_LOAD_OUTCOMES_SQL = f"""
WITH {_LOADED_CTES}
SELECT b.batch_date,
       CASE WHEN missing_files > 0 THEN 'skipped'
            WHEN b.batch_date NOT IN (FROM sound) THEN 'bad_input'
            WHEN b.batch_date NOT IN (FROM loaded) THEN 'unknown_customer'
            WHEN b.batch_date NOT IN (FROM passed) THEN 'quality_failed'
            ELSE 'loaded' END AS outcome,
       (SELECT count(*) FROM sound_customers WHERE batch_date = b.batch_date) AS customers_written,
       (SELECT count(*) FROM facts_after
        WHERE batch_date = b.batch_date AND after_batch = b.batch_date) AS orders_written,
       (SELECT count(*) FROM placed_items
        WHERE batch_date = b.batch_date AND has_order) AS items_written,
       (SELECT count(*) FROM placed_items
        WHERE batch_date = b.batch_date AND NOT has_order) AS orphan_items,
       (SELECT count(DISTINCT order_id) FROM facts_after
        WHERE after_batch <= b.batch_date) AS mart_rows
FROM listed b
"""

WAREHOUSE_LOAD_RESTART_SQL = f"""
WITH {_LOADED_CTES}
SELECT {ITEM_COLUMNS} FROM placed_items WHERE has_order
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id, order_item_id)
"""

WAREHOUSE_LOAD_GATED_SQL = f"""
WITH {_LOADED_CTES}
SELECT order_id, customer_id, order_date, num_items, order_revenue, after_batch AS published_batch
FROM facts_after WHERE after_batch = (SELECT max(after_batch) FROM passed)
"""

LOAD_PREFLIGHT_SQL = f"""
WITH {_LOADED_CTES}
SELECT batch_date, missing_files,
       coalesce(sum(ill_formed), 0)::BIGINT AS ill_formed_records,
       coalesce(sum(repeated), 0)::BIGINT AS repeated_keys,
       coalesce(max(strays.orders), 0) AS unknown_customer_orders,
       CASE WHEN missing_files > 0 THEN 'skipped'
            WHEN bool_or(refused) THEN 'bad_input'
            WHEN max(strays.orders) > 0 THEN 'unknown_customer'
            ELSE 'accepted' END AS verdict
FROM listed LEFT JOIN files USING (batch_date) LEFT JOIN strays USING (batch_date)
GROUP BY batch_date, missing_files
"""

_VALIDATED_CTES = f"""{_LANDED_CTES},
complete AS (SELECT batch_date FROM listed WHERE missing_files = 0),
distinct_customers AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, customer_id) > 1 AS conflicting
    FROM (SELECT *, count(*) AS copies FROM typed_customers WHERE ok GROUP BY ALL)
    WHERE batch_date IN (FROM complete)
),
distinct_orders AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, order_id) > 1 AS conflicting,
           EXISTS (FROM distinct_customers c WHERE NOT c.conflicting
                   AND c.customer_id = o.customer_id AND c.batch_date <= o.batch_date) AS has_parent
    FROM (SELECT *, count(*) AS copies FROM typed_orders WHERE ok GROUP BY ALL) o
    WHERE batch_date IN (FROM complete)
),
kept_orders AS (FROM distinct_orders WHERE has_parent AND NOT conflicting),
distinct_items AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, order_id, order_item_id) > 1 AS conflicting,
           EXISTS (FROM kept_orders o
                   WHERE o.order_id = i.order_id AND o.batch_date <= i.batch_date) AS has_parent
    FROM (SELECT *, count(*) AS copies FROM typed_items WHERE ok GROUP BY ALL) i
    WHERE batch_date IN (FROM complete)
)"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_VALIDATED_CTES},
set_aside (batch_date, feed, reason, records) AS (
    SELECT batch_date, table_name[5:], 'ill_formed', count(DISTINCT record)
    FROM fields WHERE reason IS NOT NULL AND batch_date IN (FROM complete) GROUP BY ALL
    UNION ALL
    SELECT batch_date, 'customers', 'conflicting_key', copies
    FROM distinct_customers WHERE conflicting
    UNION ALL
    SELECT batch_date, 'orders', if(conflicting, 'conflicting_key', 'unknown_customer'),
           if(conflicting, copies, 1)
    FROM distinct_orders WHERE conflicting OR NOT has_parent
    UNION ALL
    SELECT batch_date, 'order_items', if(conflicting, 'conflicting_key', 'unknown_order'),
           if(conflicting, copies, 1)
    FROM distinct_items WHERE conflicting OR NOT has_parent
)
SELECT batch_date, feed || '_data.csv' AS file_name, reason, sum(records)::BIGINT AS record_count
FROM set_aside GROUP BY ALL
"""

WAREHOUSE_LOAD_QUARANTINE_SQL = f"""
WITH {_VALIDATED_CTES},
stored AS (FROM kept_orders QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id)),
kept_items AS (FROM distinct_items WHERE NOT conflicting)
SELECT order_id, customer_id, order_purchase_timestamp::DATE AS order_date, order_status,
       count(order_item_id)::INT AS num_items,
       coalesce(sum(price), 0)::DECIMAL(12, 2) AS items_subtotal,
       coalesce(sum(price), 0)::DECIMAL(12, 2) AS order_revenue,
       order_delivered_customer_date::DATE AS delivered_date
FROM stored LEFT JOIN kept_items USING (order_id, batch_date)
GROUP BY ALL
"""

STAGE_CUSTOMERS_SQL = f"""
WITH {_LANDED_CTES}
SELECT * EXCLUDE ok FROM typed_customers
WHERE batch_date IN (
    SELECT batch_date FROM files WHERE table_name = 'stg_customers' AND NOT refused)
"""

STAGE_ORDERS_SQL = f"""
WITH {_LANDED_CTES}
SELECT * EXCLUDE ok FROM typed_orders
WHERE batch_date IN (SELECT batch_date FROM files WHERE table_name = 'stg_orders' AND NOT refused)
"""

STAGE_ORDER_ITEMS_SQL = f"""
WITH {_LANDED_CTES}
SELECT * EXCLUDE ok FROM typed_items
WHERE batch_date IN (
    SELECT batch_date FROM files WHERE table_name = 'stg_order_items' AND NOT refused)
"""

STAGING_FULL_REFRESH_SQL = f"""
WITH {_LANDED_CTES},
actions AS (
    SELECT batch_date, table_name, coalesce(records, 0) AS records,
           CASE WHEN missing_files > 0 THEN 'skipped' WHEN refused THEN 'refused'
                ELSE 'replaced' END AS action
    FROM (SELECT *, unnest(['stg_customers', 'stg_orders', 'stg_order_items']) AS table_name
          FROM listed)
    LEFT JOIN files USING (batch_date, table_name)
)
SELECT a.batch_date, a.table_name, a.action, coalesce(held.records, 0)::BIGINT AS row_count,
       held.batch_date AS held_batch
FROM actions a ASOF LEFT JOIN (FROM actions WHERE action = 'replaced') held
     ON held.table_name = a.table_name AND held.batch_date <= a.batch_date
"""

CREATE_WAREHOUSE_TABLES_SQL = """
SELECT 'stg_customers' AS table_name, 5 AS column_count, 'customer_id' AS key_columns,
       count(*) AS row_count
FROM customer_batches WHERE batch_date = (SELECT max(batch_date) FROM customer_batches)
UNION ALL
SELECT 'stg_orders', 8, 'order_id', count(*)
FROM order_batches WHERE batch_date = (SELECT max(batch_date) FROM order_batches)
UNION ALL
SELECT 'stg_order_items', 7, 'order_id,order_item_id', count(*)
FROM order_item_batches WHERE batch_date = (SELECT max(batch_date) FROM order_item_batches)
UNION ALL
VALUES ('dim_customer', 8, 'customer_id', 0), ('fact_order', 8, 'order_id', 0),
       ('fact_order_item', 5, 'order_id,order_item_id', 0), ('final_orders', 15, 'order_id', 0)
"""

_STORED_CTES = f"""{CURRENT_STATE_CTES},
refused AS (
    SELECT DISTINCT o.batch_date
    FROM order_batches o
    ANTI JOIN customer_batches c ON c.customer_id = o.customer_id AND c.batch_date <= o.batch_date
    WHERE o.customer_id IS NOT NULL
),
accepted_orders AS (FROM order_rows WHERE batch_date NOT IN (FROM refused)),
fact AS (FROM accepted_orders QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id))"""

LOAD_DIM_CUSTOMER_SQL = f"""
WITH {CURRENT_STATE_CTES}
SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state,
       first_order_date, last_order_date, total_orders, total_revenue
FROM cur_customers
"""

LOAD_FACT_ORDER_SQL = f"WITH {_STORED_CTES} SELECT {FACT_COLUMNS} FROM fact"

LOAD_FACT_ORDER_ITEM_SQL = f"""
WITH {_STORED_CTES}
SELECT order_id, order_item_id, product_id, seller_id, coalesce(price, 0)::DECIMAL(10, 2) AS price
FROM order_item_batches i
SEMI JOIN accepted_orders o ON o.order_id = i.order_id AND o.batch_date <= i.batch_date
WHERE batch_date NOT IN (FROM refused)
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id, order_item_id)
"""

LOAD_FINAL_ORDERS_SQL = f"""
WITH {_STORED_CTES}
SELECT {MART_COLUMNS} FROM fact LEFT JOIN cur_customers USING (customer_id)
"""

PUBLISH_FINAL_ORDERS_SQL = LOAD_FINAL_ORDERS_SQL

VALIDATE_FINAL_ORDERS_SQL = f"""
WITH {_STORED_CTES},
rules (rule_no, rule, violations) AS (
    SELECT 1, 'not_empty', (count(*) = 0)::BIGINT FROM fact
    UNION ALL SELECT 2, 'null_order_id', count(*) FROM fact WHERE order_id IS NULL
    UNION ALL SELECT 3, 'null_customer_id', count(*) FROM fact WHERE customer_id IS NULL
    UNION ALL SELECT 4, 'negative_num_items', count(*) FROM fact WHERE num_items < 0
    UNION ALL SELECT 5, 'negative_order_revenue', count(*) FROM fact WHERE order_revenue < 0
)
SELECT *, violations = 0 AS passed,
       rule_no IS NOT DISTINCT FROM (SELECT min(rule_no) FROM rules WHERE violations > 0)
           AS first_failure
FROM rules
"""

SQL_DATABASE_REFRESH_SQL = f"WITH {CURRENT_STATE_CTES} FROM cur_items"

SQL_DATABASE_UPSERT_SQL = """
FROM customer_batches QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)
"""
