"""DuckDB reference queries for the order jobs."""

from hopfare.plans.master_data_sql import ORDERABLE_IDS
from hopfare.plans.shared_sql import FINAL_ORDERS, FIRST_REQUESTS, PARSED

PARSE_ORDER_MESSAGES = f"""
WITH {PARSED}
SELECT seq, task, malformed, id, date, id_user, id_store, id_product, quantity, state,
       claimed AS price
FROM parsed
"""

ENCODE_NEW_ORDERS = """
SELECT seq, id, strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date_text,
       'Criado' AS state,
       json_object('id', id, 'date', date_text, 'id_user', id_user, 'id_store', id_store,
                   'id_product', id_product, 'quantity', quantity, 'state', 'Criado', 'price', ''
       )::VARCHAR AS message
FROM order_requests
"""

ENRICH_ORDERS = """
SELECT o.seq, o.id, o.quantity, u.name AS user_name, u.last_name AS user_last_name,
       u.neighborhood_id AS user_neighborhood_id, home.name AS user_neighborhood_name,
       s.name AS store_name, s.neighborhood_id AS store_neighborhood_id,
       site.name AS store_neighborhood_name, s.weight_fee,
       p.name AS product_name, p.price AS unit_price, p.weight
FROM order_requests o
LEFT JOIN app_users u ON u.id = o.id_user
LEFT JOIN stores s ON s.id = o.id_store
LEFT JOIN products p ON p.id = o.id_product
LEFT JOIN neighborhoods home ON home.id = u.neighborhood_id
LEFT JOIN neighborhoods site ON site.id = s.neighborhood_id
"""

UNRESOLVED_ORDERS = " UNION ALL ".join(
    f"""SELECT seq, '{entity}' AS entity, o.id, id_{entity} AS referenced_id,
               if(id_{entity} IS NULL, 'missing', 'unknown') AS reason
        FROM order_requests o ANTI JOIN {table} listed ON listed.id = id_{entity}"""
    for entity, table in [
        ("user", "app_users"),
        ("store", "stores"),
        ("product", "products"),
    ]
)

DECISION_INTEGRITY_AUDIT = f"""
SELECT d.seq, d.id, r.seq IS NULL AS no_request,
       r.seq IS NOT NULL AND (d.id_user, d.id_store, d.id_product, d.quantity)
           IS DISTINCT FROM (r.id_user, r.id_store, r.id_product, r.quantity) AS altered,
       NOT coalesce(q.replied_at <= d.decided_at, false) AS unquoted,
       coalesce(d.state NOT IN ('Aprovado', 'Reprovado'), true) AS bad_state,
       row_number() OVER same_order > 1 AS repeated,
       d.state IS DISTINCT FROM first(d.state) OVER same_order AS contradicts
FROM order_decisions d
LEFT JOIN {FIRST_REQUESTS} r ON r.id = d.id
LEFT JOIN (SELECT id, min(replied_at) AS replied_at FROM quote_replies GROUP BY id) q ON q.id = d.id
WINDOW same_order AS (PARTITION BY d.id ORDER BY d.seq)
QUALIFY no_request OR altered OR unquoted OR bad_state OR repeated OR contradicts
"""

ORDER_LIFECYCLE = f"""
WITH RECURSIVE {FINAL_ORDERS}
SELECT * EXCLUDE (received_at) FROM final_orders
"""

APPLY_DECISIONS = f"""
WITH RECURSIVE {FINAL_ORDERS}
SELECT id, quote_status, price, state FROM decided
"""

REPAIR_ORDER_IDS = f"""
SELECT seq, u.entity, u.id, referenced_id, min(listed.id) AS likely_id
FROM ({UNRESOLVED_ORDERS}) u JOIN ({ORDERABLE_IDS}) listed
  ON listed.entity = u.entity
 AND nullif(ltrim(trim(listed.id), '0'), '') = ltrim(trim(referenced_id), '0')
GROUP BY ALL HAVING count(*) = 1
"""
