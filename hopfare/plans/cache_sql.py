"""DuckDB SQL reference queries for the cache jobs."""

from hopfare.plans.master_data_sql import PUBLISH_LOOKUP_CACHE
from hopfare.plans.shared_sql import ENTRIES


def _exact_decimal(expr: str, precision: int, scale: int) -> str:
    is_valid_decimal = (
        f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]{{1,{scale}}}0*)?')"
    )
    return f"if({is_valid_decimal}, try_cast({expr} AS DECIMAL({precision}, {scale})), NULL)"


UPSERT_CACHE_RECORDS = f"""
WITH {ENTRIES}
SELECT cache_key, field, value, seq AS last_seq, written_at, writes FROM winners
"""

SCAN_ENTITIES = f"""
WITH {ENTRIES},
cached AS (
    SELECT parts[2] AS id, map(list(field), list(value)) AS text FROM winners
    WHERE regexp_full_match(cache_key, 'store:[^:]+') GROUP BY 1
)
SELECT id, coalesce(text['cnpj'], cnpj) AS cnpj, coalesce(text['name'], name) AS name,
       coalesce(text['neighborhood_id'], neighborhood_id) AS neighborhood_id,
       {_exact_decimal("coalesce(text['weight_fee'], weight_fee::VARCHAR)", 4, 1)} AS weight_fee
FROM (FROM stores WHERE regexp_full_match(id, '[^:]+')) published FULL JOIN cached USING (id)
"""

MERGE_USER_CHANGES = f"""
WITH {ENTRIES},
cached AS (
    SELECT parts[2] AS id, map(list(field), list(value)) AS text FROM winners
    WHERE regexp_full_match(cache_key, 'user:[^:]+')
      AND field IN ('name', 'last_name', 'birth_date', 'neighborhood_id')
    GROUP BY 1
),
merged AS (
    SELECT id, coalesce(text['name'], name) AS name,
           coalesce(text['last_name'], last_name) AS last_name,
           CASE WHEN text['birth_date'] IS NULL THEN birth_date
                WHEN regexp_full_match(text['birth_date'], '\\d{{4}}-\\d\\d-\\d\\d')
                     AND text['birth_date'] >= '0001' THEN try_cast(text['birth_date'] AS DATE)
           END AS birth_date,
           coalesce(text['neighborhood_id'], neighborhood_id) AS neighborhood_id
    FROM app_users FULL JOIN cached USING (id)
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM app_users) THEN 'inserted'
               WHEN id IN (SELECT id FROM (FROM merged EXCEPT FROM app_users)) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM merged
"""

MERGE_STOCK_RECOUNTS = f"""
WITH {ENTRIES},
accepted AS (
    SELECT id_product, id_store, arg_max(quantity, seq) AS counted FROM counts
    WHERE id_product IN (SELECT id FROM products) AND id_store IN (SELECT id FROM stores)
    GROUP BY ALL
)
SELECT id_product, id_store, coalesce(counted, k.quantity) AS quantity,
       k.quantity AS previous_quantity,
       CASE WHEN k.id_store IS NULL THEN 'inserted'
            WHEN counted IS NULL OR counted = k.quantity THEN 'unchanged'
            ELSE 'updated' END AS change
FROM stock k FULL JOIN accepted USING (id_product, id_store)
"""

REBUILD_GRAPH_FROM_CACHE = f"""
WITH {ENTRIES},
vertices AS (
    SELECT id FROM neighborhoods
    UNION SELECT parts[2] FROM winners
    WHERE regexp_full_match(cache_key, 'neighborhood:[^:]+') AND field = 'name'
),
cached AS (
    SELECT parts[2] AS neighborhood1_id, parts[3] AS neighborhood2_id, value FROM winners
    WHERE regexp_full_match(cache_key, 'neighbors:[^:]+:[^:]+') AND field = 'distance'
),
links AS (
    SELECT neighborhood1_id AS one, neighborhood2_id AS other, value IS NOT NULL AS from_cache,
           CASE WHEN value IS NULL THEN distance
                WHEN regexp_full_match(value, '[0-9]{{1,9}}') THEN value::INT END AS length
    FROM neighbors FULL JOIN cached USING (neighborhood1_id, neighborhood2_id)
    WHERE one IN (FROM vertices) AND other IN (FROM vertices)
)
SELECT one AS src, other AS dst, false AS reversed, length AS distance, from_cache FROM links
UNION ALL SELECT other, one, true, length, from_cache FROM links
"""

TARIFF_HISTORY = f"""
WITH {ENTRIES},
opening AS (
    SELECT 'product' AS entity, id, 'price' AS field, price AS value FROM products
    UNION ALL SELECT 'product', id, 'weight', weight FROM products
    UNION ALL SELECT 'store', id, 'weight_fee', weight_fee FROM stores
),
log AS (
    SELECT *, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS written_at FROM opening
    UNION ALL
    SELECT o.entity, o.id, o.field, w.value, w.seq, w.written_at
    FROM opening o JOIN rate_writes w ON w.cache_key = o.entity || ':' || o.id AND w.field = o.field
),
changes AS (
    SELECT * FROM log
    QUALIFY seq IS NULL OR value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY entity, id, field ORDER BY seq NULLS FIRST)
)
SELECT entity, id, field, (row_number() OVER history - 1)::INT AS version, value,
       written_at AS valid_from, lead(written_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY entity, id, field ORDER BY seq NULLS FIRST)
"""

MERGE_TARIFF_CHANGES = f"WITH {ENTRIES} " + " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, cache_key[{len(entity) + 2}:] AS id, field,
               {column}::VARCHAR AS old_value, arg_max(value, seq)::{sql_type}::VARCHAR AS new_value
        FROM {writes_cte} LEFT JOIN {entity}s listed ON cache_key = '{entity}:' || listed.id
        WHERE field = '{column}' AND value IS NOT NULL
          AND (listed.id IS NOT NULL OR regexp_full_match(cache_key, '{entity}:[^:]+'))
        GROUP BY 1, 2, 3, 4 HAVING new_value IS DISTINCT FROM old_value"""
    for entity, column, sql_type, writes_cte in [
        ("product", "price", "DECIMAL(12, 2)", "rate_writes"),
        ("product", "weight", "DECIMAL(6, 1)", "rate_writes"),
        ("store", "weight_fee", "DECIMAL(4, 1)", "rate_writes"),
        ("store", "neighborhood_id", "VARCHAR", "last_entries"),
    ]
)

CACHE_DRIFT_AUDIT = f"""
WITH {ENTRIES}
SELECT cache_key, field, r.value AS stored_value, w.value AS cached_value, written_at
FROM winners w LEFT JOIN ({PUBLISH_LOOKUP_CACHE}) r USING (cache_key, field)
WHERE regexp_full_match(cache_key || ':' || field,
          'neighborhood:[^:]+:(id|name)|user:[^:]+:(id|name|last_name|birth_date|neighborhood_id)'
          || '|store:[^:]+:(id|cnpj|name|neighborhood_id|weight_fee)'
          || '|product:[^:]+:(id|name|price|weight)|stock:[^:]+:[^:]+:(id_product|id_store|quantity)'
          || '|neighbors:[^:]+:[^:]+:(neighborhood[12]_id|distance)')
  AND NOT contains(field, ':')
  AND (r.value = CASE
          WHEN field = 'price' THEN {_exact_decimal("w.value", 12, 2)}::VARCHAR
          WHEN field IN ('weight', 'weight_fee') THEN {_exact_decimal("w.value", 6, 1)}::VARCHAR
          WHEN field NOT IN ('quantity', 'distance') THEN w.value
          WHEN regexp_full_match(w.value, '-?[0-9]+') THEN try_cast(w.value AS BIGINT)::VARCHAR
      END) IS NOT TRUE
"""
