"""DuckDB reference queries for the road graph jobs."""

from hopfare.plans.shared_sql import AREAS, EDGES

BUILD_ROUTE_GRAPH = """
SELECT src, dst, reversed, distance, a.name AS src_name, b.name AS dst_name
FROM (SELECT neighborhood1_id AS src, neighborhood2_id AS dst, false AS reversed, distance
      FROM neighbors
      UNION ALL SELECT neighborhood2_id, neighborhood1_id, true, distance FROM neighbors)
JOIN neighborhoods a ON a.id = src
JOIN neighborhoods b ON b.id = dst
"""

APPEND_NEW_LINKS = """
SELECT *, false AS appended FROM neighbors
UNION ALL
SELECT neighborhood1_id, neighborhood2_id, min(distance), true
FROM new_links ANTI JOIN neighbors USING (neighborhood1_id, neighborhood2_id)
WHERE neighborhood1_id IS NOT NULL AND neighborhood2_id IS NOT NULL
GROUP BY 1, 2
"""

CANONICAL_EDGES = """
SELECT least(neighborhood1_id, neighborhood2_id) AS low_id,
       greatest(neighborhood1_id, neighborhood2_id) AS high_id,
       min(distance) AS distance, count(*) AS stored_rows,
       count(DISTINCT distance) > 1 AS conflicting
FROM neighbors WHERE neighborhood1_id <> neighborhood2_id
GROUP BY 1, 2
"""

CHECK_PROPOSED_LINKS = """
SELECT one AS neighborhood1_id, other AS neighborhood2_id, proposals,
       same.distance AS stored_distance, turned.distance AS reverse_distance,
       CASE WHEN one = other THEN 'self_link'
            WHEN one NOT IN (SELECT id FROM neighborhoods)
              OR other NOT IN (SELECT id FROM neighborhoods) THEN 'unknown_neighborhood'
            WHEN coalesce(same.neighborhood1_id, turned.neighborhood1_id) IS NULL THEN 'not_linked'
            ELSE 'linked' END AS status
FROM (SELECT neighborhood1_id AS one, neighborhood2_id AS other, count(*) AS proposals
      FROM new_links WHERE one IS NOT NULL AND other IS NOT NULL GROUP BY 1, 2)
LEFT JOIN neighbors same ON same.neighborhood1_id = one AND same.neighborhood2_id = other
LEFT JOIN neighbors turned ON turned.neighborhood1_id = other AND turned.neighborhood2_id = one
"""

DEGREE_PROFILE = f"""
WITH {EDGES}
SELECT id, count(dst) AS degree,
       CASE WHEN degree = 0 THEN 'isolated' WHEN degree = 1 THEN 'low'
            WHEN degree <= 4 THEN 'normal' ELSE 'high' END AS band
FROM neighborhoods LEFT JOIN edges ON src = id
GROUP BY id
"""

EDGE_COUNT_AUDIT = f"""
WITH RECURSIVE {AREAS}
SELECT component, count(DISTINCT id) AS vertices, count(dst) // 2 AS links,
       round_even(1.5 * vertices, 0)::BIGINT AS min_links,
       vertices * (vertices - 1) // 2 AS max_links,
       links BETWEEN min_links AND max_links AS within_bounds
FROM areas LEFT JOIN edges ON src = id
GROUP BY component
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {AREAS}
SELECT id, component, component_size, store_count
FROM areas JOIN (
    SELECT component, count(DISTINCT a.id) AS component_size, count(s.id) AS store_count
    FROM areas a LEFT JOIN stores s ON s.neighborhood_id = a.id GROUP BY component
) USING (component)
"""

CRITICAL_LINKS = f"""
WITH RECURSIVE {EDGES},
reach(near, far, id) AS (
    SELECT src, dst, src FROM edges
    UNION
    SELECT near, far, dst FROM reach JOIN edges ON src = id
    WHERE id <> far AND NOT (src = near AND dst = far)
),
sides AS (
    SELECT near, far, count(*) AS places, coalesce(sum(u.n), 0)::BIGINT AS customers,
           count(s.n) > 0 AS served
    FROM reach
    LEFT JOIN (SELECT neighborhood_id AS id, count(*) AS n FROM app_users GROUP BY 1) u USING (id)
    LEFT JOIN (SELECT neighborhood_id AS id, count(*) AS n FROM stores GROUP BY 1) s USING (id)
    GROUP BY near, far HAVING NOT bool_or(id = far)
)
SELECT a.near AS low_id, a.far AS high_id, a.places AS low_side, b.places AS high_side,
       CASE WHEN a.served = b.served THEN 0 WHEN a.served THEN b.customers ELSE a.customers
       END AS customers_cut_off
FROM sides a JOIN sides b ON b.near = a.far AND b.far = a.near
WHERE a.near < a.far
"""
