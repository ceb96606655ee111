"""DuckDB reference queries for each streaming job's result after all input has been processed."""

from hopfare.plans.quoting_sql import QUOTE_ORDERS
from hopfare.plans.settlement_sql import SETTLE_ORDERS
from hopfare.plans.shared_sql import (
    ALL_HOPS,
    ENTRIES,
    PARSED,
    SETTLED_DECISIONS,
    millis_between,
    with_dimensions_as_of,
    quotes_cte,
    quoted,
    settled,
    utc_day,
    utc_hour,
)

STREAM_ORDER_INTAKE = f"""
WITH {PARSED}
SELECT seq, id, {utc_day("received_at")} AS day,
       CASE WHEN task IS NULL OR task NOT IN ('quote', 'settle') THEN 'unknown_task'
            WHEN malformed THEN 'malformed'
            WHEN list_count([id, id_user, id_store, id_product, state]) < 5 THEN 'incomplete'
            WHEN quantity > 0 THEN 'accepted' ELSE 'invalid_quantity' END AS verdict,
       coalesce(date < received_at - INTERVAL 60 SECOND, false) AS late
FROM parsed
"""

STREAM_QUOTES = f"SELECT seq, id, quote_status, state, price FROM ({QUOTE_ORDERS})"

STREAM_ORDER_WORKER = f"""
WITH RECURSIVE {PARSED},
{quoted("(FROM parsed WHERE task = 'quote')")},
{settled("(FROM parsed WHERE task = 'settle')")}
SELECT seq, task, id, if(malformed, 'malformed', quote_status) AS outcome,
       if(quote_status = 'ok', 'Pendente', state) AS state, price, NULL::BIGINT AS stock_after
FROM quotes
UNION ALL
SELECT seq, task, id, if(malformed, 'malformed', outcome), final_state, NULL, stock_after
FROM settled
UNION ALL
SELECT seq, task, id, 'unknown_task', NULL, NULL, NULL
FROM parsed WHERE task IS NULL OR task NOT IN ('quote', 'settle')
"""


def _known(entity: str, *attributes: str) -> str:
    """Build ``known_<entity>``: an id missing from master data is known once any attribute has a value."""
    has_attribute = " OR ".join(f"{name} IS NOT NULL" for name in attributes)
    is_registered = f"regexp_full_match(id_{entity}, '[^:]+') AND ({has_attribute})"
    return f"if({is_registered}, id_{entity}, known_{entity}) AS known_{entity}"


STREAM_LIVE_QUOTING = f"""
WITH RECURSIVE {PARSED}, {ENTRIES}, {ALL_HOPS},
arrivals AS (
    SELECT * REPLACE (
        {_known("user", "home")},
        {_known("store", "site", "weight_fee")},
        {_known("product", "unit_price", "weight")})
    FROM {with_dimensions_as_of("(FROM parsed WHERE task = 'quote')")}
),
{quotes_cte("arrivals")}
SELECT seq, id, if(malformed, 'malformed', quote_status) AS quote_status, hops, price FROM quotes
"""

STREAM_ORDER_ROUND_TRIP = f"""
WITH RECURSIVE {quoted("order_requests")},
sent AS (
    SELECT d.seq, d.id, d.state, q.id_product, q.id_store, q.quantity, q.price
    FROM order_decisions d JOIN quotes q ON q.id = d.id AND q.received_at <= d.decided_at
    WHERE d.state IN ('Aprovado', 'Reprovado') AND q.quote_status = 'ok'
    QUALIFY q.seq = max(q.seq) OVER (PARTITION BY d.seq)
),
{settled("sent")}
SELECT 'quote' AS task, seq, id, quote_status AS outcome,
       if(quote_status = 'ok', 'Pendente', 'Criado') AS state, price, NULL::BIGINT AS stock_after
FROM quotes
UNION ALL SELECT 'settle', seq, id, outcome, final_state, price, stock_after FROM settled
"""

STREAM_SETTLEMENT = (
    f"SELECT seq, id, outcome, state, stock_after FROM ({SETTLE_ORDERS})"
)

STREAM_LOW_STOCK_ALERTS = f"""
WITH RECURSIVE {SETTLED_DECISIONS}
SELECT id_product, id_store, 'low' AS alert, seq, decided_at, stock_after
FROM settled WHERE outcome = 'fulfilled' AND on_hand >= 10 AND stock_after < 10
UNION ALL
SELECT id_product, id_store, 'empty', seq, decided_at, stock_after
FROM settled WHERE outcome = 'fulfilled' AND stock_after = 0
"""

STREAM_FIRST_DELIVERIES = """
SELECT seq, id, id_user, id_store, id_product, quantity, state, decided_at
FROM order_decisions
QUALIFY seq = min(seq) OVER (PARTITION BY id, id_user, id_store, id_product, quantity, state)
"""

STREAM_DECISIONS = f"""
SELECT seq, replied_at, id, state, decided_at,
       {millis_between("replied_at", "decided_at")} AS wait_ms
FROM (SELECT DISTINCT id, replied_at FROM quote_replies) JOIN order_decisions USING (id)
WHERE state IN ('Aprovado', 'Reprovado')
  AND decided_at BETWEEN replied_at AND replied_at + INTERVAL 10 MINUTE
"""

STREAM_QUOTE_TIMEOUTS = f"""
SELECT seq, o.id, received_at, min(replied_at) IS NULL AS timed_out,
       {millis_between("received_at", "min(replied_at)")} AS latency_ms
FROM order_requests o LEFT JOIN quote_replies r
  ON r.id = o.id AND replied_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
GROUP BY seq, o.id, received_at
"""

STREAM_ORDER_STATUS = """
SELECT id,
       CASE WHEN answer IS NOT NULL THEN answer WHEN quoted_at IS NOT NULL THEN 'Pendente'
            WHEN requested_at IS NOT NULL THEN 'Criado' END AS state,
       requested_at, quoted_at, decided_at
FROM (SELECT id, min(received_at) AS requested_at FROM order_requests GROUP BY id)
FULL JOIN (SELECT id, min(replied_at) AS quoted_at FROM quote_replies GROUP BY id) USING (id)
FULL JOIN (
    SELECT id, arg_min(state, seq) FILTER (state IN ('Aprovado', 'Reprovado')) AS answer,
           arg_min(decided_at, seq) FILTER (state IN ('Aprovado', 'Reprovado')) AS decided_at
    FROM order_decisions GROUP BY id
) USING (id)
"""

STREAM_STORE_DEMAND = f"""
SELECT id_store, hour_start, count(*) AS requests, sum(quantity)::BIGINT AS units,
       count(*) FILTER (received_at >= hour_start + INTERVAL 1 HOUR) AS late_requests
FROM (SELECT *, {utc_hour("date")} AS hour_start FROM order_requests)
WHERE date IS NOT NULL AND id_store IS NOT NULL AND quantity > 0
GROUP BY id_store, hour_start
"""

STREAM_CUSTOMER_SESSIONS = """
WITH gaps AS (
    SELECT *, received_at - INTERVAL 30 MINUTE
              > lag(received_at) OVER (PARTITION BY id_user ORDER BY received_at, seq) AS after_gap
    FROM order_requests WHERE id_user IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap)
              OVER (PARTITION BY id_user ORDER BY received_at, seq) AS visit
    FROM gaps
)
SELECT id_user, min(received_at) AS visit_start, max(received_at) AS visit_end,
       count(*) AS requests, count(DISTINCT id) AS distinct_orders,
       count(DISTINCT id_store) AS distinct_stores
FROM numbered GROUP BY id_user, visit
"""

STREAM_CACHE_UPSERT = f"""
WITH {ENTRIES}
SELECT cache_key, map(list(field ORDER BY field), list(value ORDER BY field)) AS record,
       count(*)::INT AS field_count, max(seq) AS last_seq
FROM winners GROUP BY cache_key
"""
