"""DuckDB reference queries for the quoting jobs."""

from hopfare.plans.cache_sql import (
    MERGE_TARIFF_CHANGES,
    MERGE_USER_CHANGES,
    REBUILD_GRAPH_FROM_CACHE,
)
from hopfare.plans.shared_sql import (
    ALL_HOPS,
    ENTRIES,
    PARSED,
    ROAD_LENGTHS,
    with_dimensions_as_of,
    quotes_cte,
    quoted,
)

QUOTE_ORDERS = f"""
WITH RECURSIVE {quoted("order_requests")}
SELECT seq, id, quote_status, if(quote_status = 'ok', 'Pendente', 'Criado') AS state,
       hops, base_price, delivery_fee, price
FROM quotes
"""

MESSAGE_PRICES = f"""
WITH RECURSIVE {PARSED}, {quoted("(FROM parsed WHERE task = 'quote')")}
SELECT seq, id, if(malformed, 'malformed', quote_status) AS quote_status, price FROM quotes
"""

QUOTE_ORDERS_WEIGHTED = f"""
WITH RECURSIVE {quoted("order_requests")}, {ROAD_LENGTHS}
SELECT seq, q.id, hops, r.distance AS road_length, price AS hop_price,
       base_price + weight::DECIMAL(38, 1) * quantity * weight_fee * r.distance AS road_price,
       road_price - price AS difference
FROM quotes q LEFT JOIN road_lengths r ON r.source = site AND r.id = home
WHERE quote_status = 'ok'
"""

QUOTE_AS_OF_ARRIVAL = f"""
WITH RECURSIVE {ENTRIES}, {ALL_HOPS},
{quotes_cte(with_dimensions_as_of("order_requests"))}
SELECT seq, id, quote_status, hops, price FROM quotes
"""


def _with_tariff_changes(entity: str, **column_types: str) -> str:
    projections = [
        f"coalesce(text['{name}']::{dtype}, {name}) AS {name}"
        for name, dtype in column_types.items()
    ]
    return f"""(
    SELECT id, {", ".join(projections)}
    FROM {entity}s FULL JOIN (
        SELECT id, map(list(field), list(new_value)) AS text
        FROM tariff_changes WHERE entity = '{entity}' GROUP BY id) USING (id)
)"""


REFRESH_AND_REQUOTE = f"""
WITH {ENTRIES},
open_orders AS (
    SELECT * FROM order_requests
    WHERE id NOT IN (SELECT id FROM order_decisions WHERE state IN ('Aprovado', 'Reprovado'))
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
),
tariff_changes AS ({MERGE_TARIFF_CHANGES}),
new_users AS ({MERGE_USER_CHANGES}),
new_stores AS {_with_tariff_changes("store", neighborhood_id="VARCHAR", weight_fee="DECIMAL(4, 1)")},
new_products AS {_with_tariff_changes("product", price="DECIMAL(12, 2)", weight="DECIMAL(6, 1)")},
new_edges AS ({REBUILD_GRAPH_FROM_CACHE}),
new_vertices AS (
    SELECT id FROM neighborhoods
    UNION SELECT parts[2] FROM winners
    WHERE regexp_full_match(cache_key, 'neighborhood:[^:]+') AND field = 'name'
),
old_quotes AS (WITH RECURSIVE {quoted("open_orders")} FROM quotes),
new_quotes AS (
    WITH RECURSIVE app_users AS (FROM new_users), stores AS (FROM new_stores),
    products AS (FROM new_products), neighborhoods AS (FROM new_vertices),
    neighbors AS (SELECT src AS neighborhood1_id, dst AS neighborhood2_id, distance FROM new_edges),
    {quoted("open_orders")}
    FROM quotes
)
SELECT id, o.quote_status AS old_status, o.hops AS old_hops, o.price AS old_price,
       n.quote_status AS new_status, n.hops AS new_hops, n.price AS new_price,
       n.price - o.price AS difference
FROM old_quotes o JOIN new_quotes n USING (id)
"""

CHEAPEST_STORE_OFFER = f"""
WITH RECURSIVE {quoted("order_requests")},
offers AS (
    SELECT q.seq, q.price AS asked, s.id AS id_store,
           q.quantity * (unit_price + weight::DECIMAL(38, 1) * s.weight_fee * h.distance) AS price
    FROM quotes q
    JOIN hops h ON h.id = q.home
    JOIN stores s ON s.neighborhood_id = h.source
    JOIN stock k ON k.id_store = s.id AND k.id_product = q.id_product
    WHERE q.quantity BETWEEN 1 AND k.quantity
)
SELECT seq, count(*) OVER (PARTITION BY seq) AS offers, id_store AS best_store,
       price AS best_price, asked - price AS saving
FROM offers WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY price, id_store) = 1
"""
