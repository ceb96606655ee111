"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

EDGES = """
edges AS (
    SELECT src, dst, min(distance) FILTER (distance > 0) AS length
    FROM (SELECT neighborhood1_id AS src, neighborhood2_id AS dst, distance FROM neighbors
          UNION ALL SELECT neighborhood2_id, neighborhood1_id, distance FROM neighbors)
    WHERE src <> dst
      AND src IN (SELECT id FROM neighborhoods) AND dst IN (SELECT id FROM neighborhoods)
    GROUP BY src, dst
)"""

LANDMARKS = (
    "SELECT id FROM neighborhoods WHERE id IN (SELECT neighborhood_id FROM stores)"
)


def shortest_paths_cte(
    name: str, sources: str, edge_weight: str, edges: str = "edges"
) -> str:
    """Build the CTE ``name(source, id, distance)`` of shortest-path distances using ``edge_weight``."""
    return f"""
{name}(source, id, distance) USING KEY (source, id) AS (
    SELECT id, id, 0::BIGINT FROM ({sources})
    UNION ALL
    SELECT here.source, e.dst, min(here.distance + {edge_weight})
    FROM {name} here
    JOIN {edges} e ON e.src = here.id AND {edge_weight} IS NOT NULL
    LEFT JOIN recurring.{name} known ON known.source = here.source AND known.id = e.dst
    WHERE known.id IS NULL OR here.distance + {edge_weight} < known.distance
    GROUP BY here.source, e.dst
)"""


HOPS = f"{EDGES}, {shortest_paths_cte('hops', LANDMARKS, '1')}"
ALL_HOPS = f"{EDGES}, {shortest_paths_cte('hops', 'SELECT id FROM neighborhoods', '1')}"
ROAD_LENGTHS = shortest_paths_cte("road_lengths", LANDMARKS, "e.length")
AREAS = (
    f"{ALL_HOPS}, areas AS (SELECT id, min(source) AS component FROM hops GROUP BY id)"
)


def with_dimensions(orders: str) -> str:
    """Build a subquery that left-joins the orders to the customer, store and product dimensions."""
    return f"""(
    SELECT o.*, u.id AS known_user, s.id AS known_store, p.id AS known_product,
           u.neighborhood_id AS home, s.neighborhood_id AS site,
           p.price AS unit_price, p.weight, s.weight_fee
    FROM {orders} o
    LEFT JOIN app_users u ON u.id = o.id_user
    LEFT JOIN stores s ON s.id = o.id_store
    LEFT JOIN products p ON p.id = o.id_product
)"""


def quotes_cte(joined_orders: str) -> str:
    """Build the ``quotes`` CTE, which adds the quote status and amounts to each order.

    ``joined_orders`` must have the schema produced by :func:`with_dimensions`. Requires the ``hops`` CTE.
    """
    return f"""
quotes AS (
    SELECT o.*,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
                WHEN known_product IS NULL THEN 'unknown_product'
                WHEN known_user IS NULL THEN 'unknown_user'
                WHEN known_store IS NULL THEN 'unknown_store'
                WHEN h.distance IS NULL THEN 'unreachable'
                WHEN unit_price IS NULL OR weight IS NULL OR weight_fee IS NULL THEN 'missing_rate'
                ELSE 'ok' END AS quote_status,
           if(quote_status = 'ok', h.distance, NULL)::INT AS hops,
           if(quote_status = 'ok', unit_price::DECIMAL(38, 2) * quantity, NULL) AS base_price,
           weight::DECIMAL(38, 1) * quantity * weight_fee * hops AS delivery_fee,
           base_price + delivery_fee AS price
    FROM {joined_orders} o LEFT JOIN hops h ON h.source = o.site AND h.id = o.home
)"""


def quoted(orders: str) -> str:
    """Build the ``quotes`` CTE and its dependencies, pricing the orders from the master tables."""
    return f"{HOPS}, {quotes_cte(with_dimensions(orders))}"


def settled(orders: str, order_by: str = "seq", name: str = "settled") -> str:
    """Build the CTE ``name``, which settles the orders sequentially against stock.

    Adds the ``outcome``, ``on_hand``, ``stock_after`` and ``final_state`` columns.
    """
    return f"""
{name}_queue AS (
    SELECT seq, id_product, id_store, o.quantity,
           row_number() OVER (PARTITION BY id_product, id_store ORDER BY {order_by}) AS turn
    FROM {orders} o WHERE state = 'Aprovado' AND o.quantity > 0
),
{name}_steps AS (
    SELECT id_product, id_store, 0::BIGINT AS turn, NULL::BIGINT AS seq,
           quantity AS on_hand, quantity AS stock_after
    FROM stock WHERE quantity IS NOT NULL
    UNION ALL
    SELECT q.id_product, q.id_store, q.turn, q.seq, s.stock_after,
           s.stock_after - if(q.quantity <= s.stock_after, q.quantity, 0)
    FROM {name}_steps s JOIN {name}_queue q
      ON q.id_product = s.id_product AND q.id_store = s.id_store AND q.turn = s.turn + 1
),
{name} AS (
    SELECT o.*, step.on_hand, step.stock_after,
           CASE WHEN o.state IS DISTINCT FROM 'Aprovado' THEN 'not_approved'
                WHEN k.quantity IS NULL THEN 'no_stock_row'
                WHEN step.seq IS NULL THEN 'invalid_quantity'
                WHEN step.stock_after = step.on_hand THEN 'insufficient_stock'
                ELSE 'fulfilled' END AS outcome,
           if(outcome = 'insufficient_stock', 'Cancelado', o.state) AS final_state
    FROM {orders} o
    LEFT JOIN stock k ON k.id_product = o.id_product AND k.id_store = o.id_store
    LEFT JOIN {name}_steps step ON step.seq = o.seq
)"""


SETTLED_DECISIONS = settled("order_decisions")

FIRST_REQUESTS = (
    "(SELECT * FROM order_requests QUALIFY seq = min(seq) OVER (PARTITION BY id))"
)
FIRST_DECISIONS = """(
    SELECT * FROM order_decisions WHERE state IN ('Aprovado', 'Reprovado')
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
)"""

FINAL_ORDERS = f"""{quoted(FIRST_REQUESTS)},
decided AS (
    SELECT q.*, d.seq AS decision_seq,
           if(quote_status = 'ok', coalesce(d.state, 'Pendente'), 'Criado') AS state
    FROM quotes q LEFT JOIN {FIRST_DECISIONS} d ON d.id = q.id
),
{settled("decided", "decision_seq")},
final_orders AS (
    SELECT id, id_user, id_store, id_product, quantity, quote_status, price,
           CASE state WHEN 'Criado' THEN 'not_quoted' WHEN 'Pendente' THEN 'undecided'
                      WHEN 'Reprovado' THEN 'declined' ELSE outcome END AS outcome,
           final_state AS state, received_at
    FROM settled
)"""

ENTRIES = """
entries AS (
    SELECT DISTINCT seq, written_at, cache_key, string_split(cache_key, ':') AS parts, position,
           entry.name AS field, try(decode(entry.value)) AS value
    FROM (SELECT *, unnest(fields) AS entry, generate_subscripts(fields, 1) AS position
          FROM cache_writes)
    WHERE entry.name IS NOT NULL
),
last_entries AS (
    SELECT * FROM entries QUALIFY position = max(position) OVER (PARTITION BY seq, field)
),
winners AS (
    SELECT *, count(DISTINCT seq) OVER (PARTITION BY cache_key, field) AS writes
    FROM entries WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cache_key, field ORDER BY seq DESC, position DESC) = 1
),
counts AS (
    SELECT seq, written_at, parts[2] AS id_product, parts[3] AS id_store,
           try_cast(value AS BIGINT) AS quantity
    FROM last_entries
    WHERE parts[1] = 'stock' AND len(parts) = 3
      AND field = 'quantity' AND regexp_full_match(value, '[0-9]{1,18}')
),
rate_writes AS (
    SELECT seq, written_at, cache_key, field, try_cast(value AS DECIMAL(12, 2)) AS value
    FROM last_entries
    WHERE regexp_full_match(value, CASE field
        WHEN 'price' THEN '0*[0-9]{1,10}([.][0-9]{1,2}0*)?'
        WHEN 'weight' THEN '0*[0-9]{1,5}([.][0-9]0*)?'
        WHEN 'weight_fee' THEN '0*[0-9]{1,3}([.][0-9]0*)?' END)
)"""


def _value_as_of(
    fallback_column: str, writes_table: str, entity: str, field: str
) -> str:
    return f"""coalesce((
        SELECT arg_max(w.value, w.seq) FROM {writes_table} w
        WHERE w.cache_key = '{entity}:' || o.id_{entity} AND w.field = '{field}'
          AND w.value IS NOT NULL AND w.written_at <= o.received_at), {fallback_column})"""


def with_dimensions_as_of(orders: str) -> str:
    """Like :func:`with_dimensions`, but with values as of ``received_at``. Requires ``ENTRIES``."""
    return f"""(
    SELECT * REPLACE (
        {_value_as_of("unit_price", "rate_writes", "product", "price")} AS unit_price,
        {_value_as_of("weight", "rate_writes", "product", "weight")}::DECIMAL(6, 1) AS weight,
        {_value_as_of("weight_fee", "rate_writes", "store", "weight_fee")}::DECIMAL(4, 1) AS weight_fee,
        {_value_as_of("site", "last_entries", "store", "neighborhood_id")} AS site,
        {_value_as_of("home", "last_entries", "user", "neighborhood_id")} AS home)
    FROM {with_dimensions(orders)} o
)"""


_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"


def _extract_text_field(name: str) -> str:
    return f"max(text) FILTER (key = '{name}' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS {name}"


# DuckDB also accepts nan, inf and trailing commas, and parses long numbers as doubles. The tests check
# such message bodies against Python's JSON parser instead.
PARSED = f"""
objects AS (
    SELECT seq, body FROM queue_messages WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
),
members AS (
    SELECT o.seq, m.key, m.type, m.value ->> '$' AS text
    FROM objects o, json_each(try_cast(o.body AS JSON)) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY o.seq, m.key)
),
parsed AS (
    SELECT seq, task, received_at, seq NOT IN (SELECT seq FROM objects) AS malformed,
           {_extract_text_field("id")},
           max(try_strptime(text, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') FILTER (
               key = 'date'
               AND regexp_full_match(text, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')) AS date,
           {_extract_text_field("id_user")}, {_extract_text_field("id_store")}, {_extract_text_field("id_product")},
           max(try_cast(text AS INT)) FILTER (
               key = 'quantity' AND regexp_full_match(text, '{_INTEGER_PATTERN}')) AS quantity,
           {_extract_text_field("state")},
           max(try_cast(text AS DECIMAL(38, 2))) FILTER (
               key = 'price'
               AND regexp_full_match(text, '{_INTEGER_PATTERN}([.][0-9]+)?([eE][+-]?[0-9]+)?')) AS claimed
    FROM queue_messages LEFT JOIN members USING (seq)
    GROUP BY seq, task, received_at
)"""


def utc_day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_hour(timestamp: str) -> str:
    return f"(date_trunc('hour', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def millis_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000)"
