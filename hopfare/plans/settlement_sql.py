"""DuckDB reference queries for the settlement jobs."""

from hopfare.plans.shared_sql import (
    ENTRIES,
    HOPS,
    PARSED,
    SETTLED_DECISIONS,
    quoted,
    settled,
    utc_day,
)

SETTLE_ORDERS = f"""
WITH RECURSIVE {SETTLED_DECISIONS}
SELECT seq, id, id_product, id_store, quantity, outcome, final_state AS state, stock_after
FROM settled
"""

SETTLE_MESSAGES = f"""
WITH RECURSIVE {PARSED}, {settled("(FROM parsed WHERE task = 'settle')")}
SELECT seq, id, if(malformed, 'malformed', outcome) AS outcome, final_state AS state, stock_after
FROM settled
"""

_CLOSED = f"""{SETTLED_DECISIONS},
closed AS (
    SELECT id_product, id_store, k.quantity AS opening_quantity,
           coalesce(sum(s.quantity) FILTER (outcome = 'fulfilled'), 0)::BIGINT AS units_taken,
           count(*) FILTER (outcome = 'fulfilled') AS fulfilled_orders,
           count(*) FILTER (outcome = 'insufficient_stock') AS cancelled_orders,
           coalesce(min(stock_after), k.quantity) AS quantity
    FROM stock k LEFT JOIN settled s USING (id_product, id_store)
    GROUP BY id_product, id_store, k.quantity
)"""

CLOSING_STOCK = f"WITH RECURSIVE {_CLOSED} SELECT * FROM closed"

INCREMENTAL_DAILY_SETTLEMENT = f"""
WITH RECURSIVE {settled("order_decisions", f"{utc_day('decided_at')}, seq")}
SELECT id_product, id_store, {utc_day("decided_at")} AS day,
       arg_min(on_hand, seq) AS opening_quantity, arg_max(stock_after, seq) AS closing_quantity,
       count(*) FILTER (outcome = 'fulfilled') AS fulfilled_orders,
       count(*) FILTER (outcome = 'insufficient_stock') AS cancelled_orders
FROM settled WHERE stock_after IS NOT NULL
GROUP BY ALL
"""

SETTLE_WITH_RECOUNTS = f"""
WITH RECURSIVE {ENTRIES},
approved AS (SELECT * FROM order_decisions WHERE state = 'Aprovado' AND quantity > 0),
events AS (
    SELECT *, row_number() OVER (
               PARTITION BY id_product, id_store ORDER BY happened_at, is_order, seq) AS turn
    FROM (SELECT id_product, id_store, written_at AS happened_at, false AS is_order, seq, quantity
          FROM counts
          UNION ALL SELECT id_product, id_store, decided_at, true, seq, quantity FROM approved)
),
steps AS (
    SELECT id_product, id_store, 0::BIGINT AS turn, NULL::BIGINT AS seq,
           k.quantity AS on_hand, k.quantity AS stock_after
    FROM events e LEFT JOIN stock k USING (id_product, id_store) WHERE e.turn = 1
    UNION ALL
    SELECT e.id_product, e.id_store, e.turn, if(is_order, e.seq, NULL), s.stock_after,
           CASE WHEN NOT is_order THEN e.quantity
                WHEN e.quantity <= s.stock_after THEN s.stock_after - e.quantity
                ELSE s.stock_after END
    FROM steps s JOIN events e
      ON e.id_product = s.id_product AND e.id_store = s.id_store AND e.turn = s.turn + 1
)
SELECT seq, id,
       CASE WHEN stock_after IS NULL THEN 'no_stock_row'
            WHEN stock_after = on_hand THEN 'insufficient_stock' ELSE 'fulfilled' END AS outcome,
       stock_after
FROM approved LEFT JOIN steps USING (seq)
"""

STOCK_CHECK = """
SELECT seq, id, k.quantity AS on_hand,
       CASE WHEN k.quantity IS NULL THEN 'no_stock_row'
            WHEN coalesce(d.quantity, 0) <= 0 THEN 'invalid_quantity'
            WHEN d.quantity > k.quantity THEN 'insufficient_stock' ELSE 'available' END AS outcome,
       CASE WHEN outcome = 'available' THEN k.quantity - d.quantity END AS remainder,
       if(outcome = 'insufficient_stock', 'Cancelado', 'Aprovado') AS state
FROM order_decisions d LEFT JOIN stock k USING (id_product, id_store)
WHERE d.state = 'Aprovado'
"""

ARRIVAL_RANK = """
SELECT seq, id_product, id_store, row_number() OVER queue AS queue_position,
       count(*) OVER (PARTITION BY id_product, id_store) AS queue_length,
       (sum(greatest(quantity, 0)) OVER queue - greatest(quantity, 0))::BIGINT AS units_ahead
FROM order_decisions
WHERE state = 'Aprovado' AND id_product IS NOT NULL AND id_store IS NOT NULL
WINDOW queue AS (PARTITION BY id_product, id_store ORDER BY seq)
"""

STOCKOUT_REPORT = f"""
WITH RECURSIVE {SETTLED_DECISIONS},
marked AS (
    SELECT *, outcome = 'insufficient_stock' AS cancelled,
           min(seq) FILTER (cancelled) OVER (PARTITION BY id_product, id_store) AS first_cancelled
    FROM settled WHERE stock_after IS NOT NULL
)
SELECT id_product, id_store, min(decided_at) FILTER (seq = first_cancelled) AS first_cancelled_at,
       count(*) FILTER (cancelled) AS cancelled_orders,
       (sum(m.quantity) FILTER (cancelled))::BIGINT AS cancelled_units,
       count(*) FILTER (NOT cancelled AND seq > first_cancelled) AS fulfilled_afterwards,
       (sum(m.quantity) - min(k.quantity))::BIGINT AS units_short,
       cancelled_units * min(p.price)::DECIMAL(38, 2) AS lost_goods_value
FROM marked m JOIN stock k USING (id_product, id_store) LEFT JOIN products p ON p.id = id_product
WHERE first_cancelled IS NOT NULL
GROUP BY id_product, id_store
"""

RESTOCK_PLAN = f"""
WITH RECURSIVE {SETTLED_DECISIONS},
dated AS (
    SELECT *, {utc_day("decided_at")} > max({utc_day("decided_at")}) OVER () - 14 AS recent
    FROM settled
)
SELECT id_product, id_store, arg_max(stock_after, seq) AS on_hand,
       sum(if(recent, quantity, 0))::BIGINT AS recent_demand,
       sum(if(recent AND outcome <> 'fulfilled', quantity, 0))::BIGINT AS recent_lost_units,
       recent_demand - arg_max(stock_after, seq) AS units_to_order
FROM dated WHERE stock_after IS NOT NULL
GROUP BY id_product, id_store HAVING recent_demand > 0 AND units_to_order > 0
"""

REDELIVERY_STOCK_IMPACT = f"""
WITH RECURSIVE claims AS (
    SELECT d.*, seq > min(seq) OVER (PARTITION BY id) AS again
    FROM order_decisions d JOIN stock k USING (id_product, id_store)
    WHERE state = 'Aprovado' AND d.quantity > 0 AND k.quantity IS NOT NULL
),
{settled("claims")}, {settled("(FROM claims WHERE NOT again)", name="clean")}
SELECT s.id_product, s.id_store, count(*) FILTER (s.again) AS repeats,
       sum(if(s.again AND s.outcome = 'fulfilled', s.quantity, 0))::BIGINT AS units_taken_again,
       arg_max(s.stock_after, seq) AS closing_with_repeats,
       (arg_min(s.on_hand, seq) - sum(if(c.outcome = 'fulfilled', c.quantity, 0)))::BIGINT
           AS closing_without_repeats,
       count(*) FILTER (s.outcome <> 'fulfilled' AND c.outcome = 'fulfilled') AS wrongly_cancelled
FROM settled s LEFT JOIN clean c USING (seq)
GROUP BY ALL HAVING repeats > 0
"""

REROUTE_CANCELLED_ORDERS = f"""
WITH RECURSIVE {HOPS}, {_CLOSED},
cancelled AS (SELECT * FROM settled WHERE outcome = 'insufficient_stock'),
options AS (
    SELECT c.seq, s.id AS alt_store, h.distance
    FROM cancelled c
    JOIN app_users u ON u.id = c.id_user
    JOIN hops h ON h.id = u.neighborhood_id
    JOIN stores s ON s.neighborhood_id = h.source AND s.id <> c.id_store
    JOIN closed k ON k.id_store = s.id AND k.id_product = c.id_product AND k.quantity >= c.quantity
)
SELECT seq, id, count(o.alt_store) AS candidates,
       first(o.alt_store ORDER BY distance, o.alt_store) AS alt_store, min(distance)::INT AS alt_hops
FROM cancelled LEFT JOIN options o USING (seq)
GROUP BY seq, id
"""

RECONCILE_SETTLED_PRICES = f"""
WITH RECURSIVE {PARSED},
{quoted("(FROM parsed WHERE task = 'quote')")},
{settled("(FROM parsed WHERE task = 'settle')")}
SELECT s.seq, s.id, s.id_store, s.claimed AS claimed_price, q.seq AS quote_seq, q.price AS quoted_price,
       try(s.claimed - q.price) AS difference,
       CASE WHEN q.seq IS NULL THEN 'unquoted'
            WHEN (s.id_user, s.id_store, s.id_product, s.quantity)
                 IS DISTINCT FROM (q.id_user, q.id_store, q.id_product, q.quantity) THEN 'altered'
            WHEN s.claimed IS NULL THEN 'no_price'
            WHEN s.claimed < q.price THEN 'under'
            WHEN s.claimed > q.price THEN 'over'
            ELSE 'matches' END AS verdict
FROM settled s LEFT JOIN (FROM quotes WHERE quote_status = 'ok') q ON q.id = s.id AND q.seq < s.seq
WHERE s.outcome = 'fulfilled'
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY q.seq DESC) = 1
"""
