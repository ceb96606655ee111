"""DuckDB reference queries for the master data jobs."""

from hopfare.schemas import MASTER_KEYS, SCHEMAS

LOAD_MASTER_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table in MASTER_KEYS
    for column in SCHEMAS[table].names
)

_RECORD_KEYS = {
    "neighborhoods": "['neighborhood', id]",
    "app_users": "['user', id]",
    "stores": "['store', id]",
    "products": "['product', id]",
    "stock": "['stock', id_product, id_store]",
    "neighbors": "['neighbors', neighborhood1_id, neighborhood2_id]",
}

PUBLISH_LOOKUP_CACHE = " UNION ALL ".join(
    f"""SELECT array_to_string({key_parts}, ':') AS cache_key, '{column}' AS field,
               {column}::VARCHAR AS value
        FROM {table}
        WHERE {column} IS NOT NULL AND NOT list_contains({key_parts}, '')
          AND NOT contains(array_to_string({key_parts}, ''), ':')"""
    for table, key_parts in _RECORD_KEYS.items()
    for column in SCHEMAS[table].names
)

ORDERABLE_IDS = """
SELECT 'user' AS entity, id FROM app_users
UNION ALL SELECT 'store', id FROM stores
UNION ALL SELECT 'product', id FROM products
"""

OPENING_STOCK = """
SELECT unnest((SELECT list(id) FROM products)) AS id_product, id AS id_store, 200::BIGINT AS quantity
FROM stores
"""

_CHECKS = [
    ("stores", "id, ''", "weight_fee", "BETWEEN 0.5 AND 2"),
    ("products", "id, ''", "price", "BETWEEN 1 AND 1000"),
    ("products", "id, ''", "weight", "BETWEEN 0.5 AND 50"),
    ("neighbors", "neighborhood1_id, neighborhood2_id", "distance", "BETWEEN 1 AND 10"),
    ("stock", "id_product, id_store", "quantity", ">= 0"),
    ("app_users", "id, ''", "neighborhood_id", "IN (SELECT id FROM neighborhoods)"),
    ("stores", "id, ''", "neighborhood_id", "IN (SELECT id FROM neighborhoods)"),
    ("stock", "id_product, id_store", "id_product", "IN (SELECT id FROM products)"),
    ("stock", "id_product, id_store", "id_store", "IN (SELECT id FROM stores)"),
    *[
        (
            "neighbors",
            "neighborhood1_id, neighborhood2_id",
            endpoint,
            "IN (SELECT id FROM neighborhoods)",
        )
        for endpoint in ("neighborhood1_id", "neighborhood2_id")
    ],
]

VALIDATE_MASTER_DATA = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, id1, id2, '{column}' AS column_name,
               if(value IS NULL, 'missing',
                  '{"unknown_reference" if rule.startswith("IN") else "out_of_range"}') AS problem
        FROM (SELECT {key_columns}, {column} FROM {table}) checked(id1, id2, value)
        WHERE value IS NULL OR NOT (value {rule})"""
    for table, key_columns, column, rule in _CHECKS
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key_expr} AS key_value, count(*) AS row_count,
               count(DISTINCT row({value_columns})) AS variants
        FROM {table} WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for table, key_expr, value_columns in [
        ("order_requests", "id", "date, id_user, id_store, id_product, quantity"),
        (
            "order_decisions",
            "id",
            "date, id_user, id_store, id_product, quantity, state",
        ),
        ("quote_replies", "id", "replied_at, worker"),
        ("stores", "cnpj", "id, name, neighborhood_id, weight_fee"),
        (
            "new_links",
            "neighborhood1_id || ':' || neighborhood2_id",
            "neighborhood1_id, distance",
        ),
    ]
)
