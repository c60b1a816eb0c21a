"""DuckDB reference queries that define the expected output of the edit jobs."""

from tallyhouse.plans.sql import CURRENT_STATE_CTES, ITEM_COLUMNS

_REMOVAL_CTES = f"""{CURRENT_STATE_CTES},
removed_customers AS (
    SELECT entity_id AS customer_id, min(requested_at) AS detached_at
    FROM removal_requests
    WHERE entity = 'customer' AND entity_id IN (SELECT customer_id FROM customer_batches)
    GROUP BY ALL
),
removed_orders AS (
    SELECT entity_id AS order_id, min(requested_at) AS deleted_at
    FROM removal_requests WHERE entity = 'order' GROUP BY ALL
)"""

_REKEY_CTES = f"""{CURRENT_STATE_CTES},
stored AS (
    SELECT 'customer' AS entity, customer_id AS id FROM customer_batches
    UNION SELECT 'order', order_id FROM order_batches
),
uncontested AS (
    FROM (SELECT DISTINCT entity, old_id, new_id FROM key_changes
          WHERE old_id IS NOT NULL AND new_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY entity, old_id) = 1
        AND count(*) OVER (PARTITION BY entity, new_id) = 1
),
applied AS (
    FROM uncontested u
    WHERE EXISTS (FROM stored WHERE entity = u.entity AND id = u.old_id)
      AND NOT EXISTS (FROM stored WHERE entity = u.entity AND id = u.new_id)
)"""

DELETE_CUSTOMERS_SET_NULL_SQL = f"""
WITH {_REMOVAL_CTES}
SELECT order_id, if(detached_at IS NULL, customer_id, NULL) AS customer_id, order_date, order_status
FROM cur_orders LEFT JOIN removed_customers USING (customer_id)
"""

DELETE_ORDERS_CASCADE_SQL = f"""
WITH {_REMOVAL_CTES}
SELECT {ITEM_COLUMNS} FROM sold_items ANTI JOIN removed_orders USING (order_id)
"""

MART_REMOVAL_PURGE_SQL = f"""
WITH {_REMOVAL_CTES}
SELECT order_id, if(deleted_at IS NULL, 'detach', 'delete') AS action,
       coalesce(deleted_at, detached_at) AS requested_at, order_revenue
FROM cur_orders
LEFT JOIN removed_orders USING (order_id) LEFT JOIN removed_customers USING (customer_id)
WHERE coalesce(deleted_at, detached_at) IS NOT NULL
"""

REKEY_CUSTOMERS_CASCADE_SQL = f"""
WITH {_REKEY_CTES}
SELECT order_id, coalesce(new_id, customer_id) AS customer_id, order_status
FROM cur_orders LEFT JOIN applied ON entity = 'customer' AND old_id = customer_id
"""

REKEY_ORDERS_CASCADE_SQL = f"""
WITH {_REKEY_CTES}
SELECT coalesce(new_id, order_id) AS order_id, order_item_id, product_id, seller_id, price
FROM sold_items LEFT JOIN applied ON entity = 'order' AND old_id = order_id
"""

RESOLVE_KEY_CHAINS_SQL = """
WITH RECURSIVE links AS (
    FROM key_changes WHERE old_id <> new_id
    QUALIFY row_number() OVER (
        PARTITION BY entity, old_id ORDER BY changed_at DESC, change_id DESC) = 1
),
walks AS (
    SELECT entity, old_id, new_id AS reached, [old_id] AS passed FROM links
    UNION ALL
    SELECT w.entity, w.old_id, l.new_id, list_append(passed, reached)
    FROM walks w JOIN links l ON l.entity = w.entity AND l.old_id = w.reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT *, list_contains(passed, reached) AS cyclic FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY entity, old_id)
)
SELECT entity, old_id, if(cyclic, NULL, reached) AS final_id,
       if(cyclic, NULL, len(passed))::INT AS hops, cyclic
FROM ends
"""
