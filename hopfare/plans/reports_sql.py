"""DuckDB reference queries for the reports, including exact baselines for the approximate ones."""

from hopfare.plans.shared_sql import (
    FINAL_ORDERS,
    FIRST_DECISIONS,
    SETTLED_DECISIONS,
    millis_between,
    quoted,
    utc_day,
    utc_hour,
)

STORE_REVENUE_ROLLUP = f"""
WITH RECURSIVE {SETTLED_DECISIONS}, {quoted("(FROM settled WHERE outcome = 'fulfilled')")}
SELECT CASE grouping(id_store, day) WHEN 0 THEN 'store_day' WHEN 1 THEN 'store' ELSE 'all'
       END AS level,
       id_store, day, count(*) AS fulfilled_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (quote_status <> 'ok') AS unpriced_orders,
       coalesce(sum(base_price), 0) AS goods_revenue,
       coalesce(sum(delivery_fee), 0) AS delivery_revenue, coalesce(sum(price), 0) AS revenue
FROM (SELECT *, {utc_day("decided_at")} AS day FROM quotes)
GROUP BY ROLLUP (id_store, day)
"""

TOP_PRODUCTS_PER_STORE = f"""
WITH RECURSIVE {SETTLED_DECISIONS}
SELECT id_store,
       row_number() OVER (PARTITION BY id_store ORDER BY units DESC, id_product)::INT AS place,
       id_product, units, fulfilled_orders,
       units / sum(units) OVER (PARTITION BY id_store) AS unit_share
FROM (SELECT id_store, id_product, sum(quantity)::BIGINT AS units, count(*) AS fulfilled_orders
      FROM settled WHERE outcome = 'fulfilled' GROUP BY ALL)
QUALIFY place <= 5
"""

ORDER_FUNNEL = f"""
WITH RECURSIVE {FINAL_ORDERS}
SELECT id_store, date_trunc('week', {utc_day("received_at")})::DATE AS week, count(*) AS requested,
       requested - count(*) FILTER (outcome = 'not_quoted') AS quoted,
       quoted - count(*) FILTER (outcome = 'undecided') AS decided,
       decided - count(*) FILTER (outcome = 'declined') AS approved,
       count(*) FILTER (outcome = 'fulfilled') AS fulfilled,
       count(*) FILTER (outcome = 'insufficient_stock') AS cancelled,
       fulfilled / requested AS conversion
FROM final_orders WHERE id_store IN (SELECT id FROM stores)
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY = f"""
WITH RECURSIVE {FINAL_ORDERS},
usual AS (
    SELECT id_user, id_store FROM final_orders WHERE outcome = 'fulfilled'
    GROUP BY id_user, id_store
    QUALIFY row_number() OVER (PARTITION BY id_user ORDER BY count(*) DESC, id_store) = 1
)
SELECT u.id AS id_user, count(o.id) AS requested, count(*) FILTER (outcome = 'declined') AS declined,
       count(*) FILTER (outcome = 'insufficient_stock') AS cancelled,
       count(*) FILTER (outcome = 'fulfilled') AS fulfilled,
       coalesce(sum(price) FILTER (outcome = 'fulfilled'), 0) AS spent,
       min(received_at) AS first_order_at, max(received_at) AS last_order_at,
       min(usual.id_store) AS usual_store
FROM app_users u
LEFT JOIN final_orders o ON o.id_user = u.id
LEFT JOIN usual ON usual.id_user = u.id
GROUP BY u.id
"""

APPROVAL_BY_FEE_SHARE = f"""
WITH RECURSIVE {quoted(FIRST_DECISIONS)}
SELECT ((delivery_fee * 1000)::HUGEINT // (price * 100)::HUGEINT)::INT AS band,
       count(*) AS decisions, count(*) FILTER (state = 'Aprovado') AS approved,
       approved / decisions AS approval_rate
FROM quotes WHERE quote_status = 'ok' AND unit_price > 0 AND delivery_fee >= 0
GROUP BY band
"""

PRODUCTS_ORDERED_TOGETHER = f"""
WITH items AS (
    SELECT DISTINCT (id_user, id_store, {utc_day("received_at")}) AS basket, id_product
    FROM order_requests
    WHERE id_user IS NOT NULL AND id_store IS NOT NULL AND quantity > 0
      AND id_product IN (SELECT id FROM products)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY id_product) AS baskets FROM items)
SELECT a.id_product AS product_a, b.id_product AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.id_product < b.id_product
GROUP BY product_a, product_b, a.baskets, b.baskets HAVING count(*) >= 5
"""

_WAITS = """
waits AS (
    SELECT s.id, started_at, min(replied_at) AS answered_at
    FROM (SELECT id, min(received_at) AS started_at FROM order_requests GROUP BY id) s
    LEFT JOIN quote_replies r ON r.id = s.id AND replied_at >= started_at
    GROUP BY ALL
)"""

QUOTE_QUEUE_BACKLOG = f"""
WITH {_WAITS},
spans AS (SELECT *, least(answered_at, started_at + INTERVAL 60 SECOND) AS ended_at FROM waits),
crowds AS (
    SELECT s.id, s.started_at, s.answered_at IS DISTINCT FROM s.ended_at AS missed,
           count(o.id) AS waiting
    FROM spans s LEFT JOIN spans o ON o.started_at <= s.started_at AND s.started_at < o.ended_at
    GROUP BY ALL
)
SELECT {utc_hour("started_at")} AS hour_start, count(*) AS started,
       count(*) FILTER (missed) AS timed_out, max(waiting) AS peak_waiting
FROM crowds GROUP BY 1
"""

QUOTE_LATENCIES_BY_DAY = f"""
WITH {_WAITS}
SELECT {utc_day("started_at")} AS day, list({millis_between("started_at", "answered_at")})
FROM waits WHERE answered_at IS NOT NULL GROUP BY day
"""

QUOTED_PRICES_BY_STORE = f"""
WITH RECURSIVE {quoted("order_requests")}
SELECT id_store, list(price) FROM quotes WHERE quote_status = 'ok' GROUP BY id_store
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH visits AS (
    SELECT id_store, id_user, {utc_day("received_at")} AS day FROM order_requests
    WHERE id_store IS NOT NULL AND id_user IS NOT NULL
)
SELECT d.id_store, d.day, requests, count(DISTINCT id_user) AS customers_7d
FROM (SELECT id_store, day, count(*) AS requests FROM visits GROUP BY ALL) d
JOIN visits v ON v.id_store = d.id_store AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

APPROX_HOT_STOCK_KEYS = """
SELECT id_product, id_store, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM order_requests WHERE id_product IS NOT NULL AND id_store IS NOT NULL
GROUP BY id_product, id_store
QUALIFY requests * 1000 >= total_requests
"""
