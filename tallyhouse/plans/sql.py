"""Common table expressions for the DuckDB reference queries that validate the Spark jobs.

Each package defines its jobs' expected results in its own ``sql`` module. The queries favour
clarity over performance and read views named after the archive's tables. The tests compare their
results with the Spark output.
"""

# order_rows: every order row with its totals. cur_*: the latest row for each key.
CURRENT_STATE_CTES = """
order_rows AS (
    SELECT o.*,
           o.order_purchase_timestamp::DATE AS order_date,
           o.order_delivered_customer_date::DATE AS delivered_date,
           coalesce(t.n, 0)::INT AS num_items,
           coalesce(t.amount, 0)::DECIMAL(12, 2) AS items_subtotal,
           coalesce(t.amount, 0)::DECIMAL(12, 2) AS order_revenue
    FROM order_batches o
    LEFT JOIN (SELECT order_id, batch_date, count(*) AS n, sum(price) AS amount
               FROM order_item_batches GROUP BY ALL) t USING (order_id, batch_date)
),
customer_rows AS (
    SELECT c.*,
           min(o.order_date) AS first_order_date,
           max(o.order_date) AS last_order_date,
           count(o.order_id)::INT AS total_orders,
           coalesce(sum(o.order_revenue), 0)::DECIMAL(12, 2) AS total_revenue
    FROM customer_batches c LEFT JOIN order_rows o USING (customer_id, batch_date)
    GROUP BY ALL
),
cur_orders AS (
    FROM order_rows QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id)
),
cur_customers AS (
    FROM customer_rows QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)
),
cur_items AS (
    FROM order_item_batches
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id, order_item_id)
),
sold_items AS (
    SELECT i.* REPLACE (coalesce(price, 0)::DECIMAL(10, 2) AS price),
           o.customer_id, o.order_date, o.order_delivered_carrier_date
    FROM cur_items i JOIN cur_orders o USING (order_id)
),
purchases AS (FROM cur_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"""

FACT_COLUMNS = """order_id, customer_id, order_date, order_status, num_items, items_subtotal,
       order_revenue, delivered_date"""

ITEM_COLUMNS = "order_id, order_item_id, product_id, seller_id, price"

MART_COLUMNS = """order_id, order_date, order_status, num_items, items_subtotal, order_revenue,
       delivered_date, customer_id, customer_unique_id, customer_city, customer_state,
       first_order_date, last_order_date, total_orders, total_revenue"""

# fields: every raw field with its validation failure reason, if any. typed_*: every raw record
# cast to its column types, with `ok` true if all of its fields are valid.
RAW_RECORD_CTES = r"""
text_customers AS MATERIALIZED (
    SELECT row_number() OVER () AS record, batch_date, coalesce(COLUMNS(* EXCLUDE batch_date), '')
    FROM raw_customers
),
text_orders AS MATERIALIZED (
    SELECT row_number() OVER () AS record, batch_date, coalesce(COLUMNS(* EXCLUDE batch_date), '')
    FROM raw_orders
),
text_items AS MATERIALIZED (
    SELECT row_number() OVER () AS record, batch_date, coalesce(COLUMNS(* EXCLUDE batch_date), '')
    FROM raw_order_items
),
cells AS (
    SELECT 'raw_customers' AS table_name, * FROM text_customers
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (record, batch_date))))
    UNION ALL
    SELECT 'raw_orders', * FROM text_orders
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (record, batch_date))))
    UNION ALL
    SELECT 'raw_order_items', * FROM text_items
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (record, batch_date))))
),
formed AS (
    SELECT *,
           CASE WHEN column_name IN ('order_item_id', 'customer_zip_code_prefix') THEN 'integer'
                WHEN column_name IN ('price', 'freight_value') THEN 'money'
                WHEN regexp_matches(column_name, '_(date|at|timestamp)$') THEN 'time'
                ELSE 'text' END AS form,
           CASE column_name WHEN 'customer_city' THEN 255 WHEN 'customer_state' THEN 10
                            ELSE 50 END AS max_length
    FROM cells
),
fields AS MATERIALIZED (
    SELECT *, CASE
        WHEN form = 'text' THEN CASE WHEN length(raw_value) > max_length THEN 'too_long' END
        WHEN column_name = 'customer_zip_code_prefix' AND raw_value IN ('', 'NULL') THEN NULL
        WHEN raw_value = '' AND form = 'time'
             AND column_name NOT IN ('order_purchase_timestamp', 'shipping_limit_date') THEN NULL
        WHEN raw_value = '' THEN 'missing'
        WHEN form = 'integer' THEN CASE
            WHEN NOT regexp_full_match(raw_value, ' *[-+]?[0-9]+ *') THEN 'malformed'
            WHEN try_cast(raw_value AS INT) IS NULL THEN 'out_of_range' END
        WHEN form = 'money' THEN CASE
            WHEN NOT regexp_full_match(
                raw_value, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
            THEN 'malformed'
            WHEN NOT coalesce(abs(try_cast(trim(raw_value) AS DECIMAL(30, 2))) < 1e8, false)
            THEN 'out_of_range' END
        WHEN NOT regexp_full_match(raw_value,
                 '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
             OR try_cast(raw_value AS TIMESTAMP) IS NULL THEN 'malformed'
        END AS reason
    FROM formed
),
bad AS (
    SELECT table_name, record, list(column_name) AS bad_columns
    FROM fields WHERE reason IS NOT NULL GROUP BY ALL
),
typed_customers AS (
    SELECT t.* EXCLUDE record
               REPLACE (try_cast(customer_zip_code_prefix AS INT) AS customer_zip_code_prefix),
           bad_columns IS NULL AS ok
    FROM text_customers t LEFT JOIN bad ON table_name = 'raw_customers' AND bad.record = t.record
),
typed_orders AS (
    SELECT batch_date, order_id, customer_id, order_status,
           try_cast(COLUMNS('^order_.*_(date|at|timestamp)$') AS TIMESTAMP),
           bad_columns IS NULL AS ok
    FROM text_orders t LEFT JOIN bad ON table_name = 'raw_orders' AND bad.record = t.record
),
typed_items AS (
    SELECT batch_date, order_id,
           if('order_item_id' IN bad_columns, NULL, try_cast(order_item_id AS INT))
               AS order_item_id,
           product_id, seller_id,
           if('shipping_limit_date' IN bad_columns, NULL,
              try_cast(shipping_limit_date AS TIMESTAMP)) AS shipping_limit_date,
           if('price' IN bad_columns, NULL, try_cast(trim(price) AS DECIMAL(10, 2))) AS price,
           if('freight_value' IN bad_columns, NULL,
              try_cast(trim(freight_value) AS DECIMAL(10, 2))) AS freight_value,
           bad_columns IS NULL AS ok
    FROM text_items t LEFT JOIN bad ON table_name = 'raw_order_items' AND bad.record = t.record
)"""
