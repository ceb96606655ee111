"""DuckDB reference queries for the distance and coverage jobs."""

from hopfare.plans.shared_sql import (
    ALL_HOPS,
    AREAS,
    EDGES,
    HOPS,
    LANDMARKS,
    ROAD_LENGTHS,
    shortest_paths_cte,
    with_dimensions,
)

LANDMARK_HOPS = f"""
WITH RECURSIVE {HOPS}
SELECT id, source AS landmark, distance::INT AS hops FROM hops
"""

LANDMARK_DISTANCE_MAP = f"""
WITH RECURSIVE {HOPS}
SELECT id, name,
       map_from_entries(coalesce(
           list((source, distance::INT) ORDER BY source) FILTER (source IS NOT NULL), []
       )) AS distances,
       count(source)::INT AS reachable, min(distance)::INT AS nearest_hops
FROM neighborhoods LEFT JOIN hops USING (id)
GROUP BY id, name
"""

LANDMARK_WEIGHTED = f"""
WITH RECURSIVE {EDGES}, {ROAD_LENGTHS}
SELECT id, source AS landmark, distance AS road_length FROM road_lengths
"""

REFRESH_HOPS_AFTER_NEW_LINKS = f"""
WITH RECURSIVE {HOPS},
proposed AS (
    SELECT neighborhood1_id AS src, neighborhood2_id AS dst FROM new_links
    WHERE src IN (SELECT id FROM neighborhoods) AND dst IN (SELECT id FROM neighborhoods)
),
all_edges AS (
    SELECT src, dst FROM edges UNION ALL FROM proposed UNION ALL SELECT dst, src FROM proposed
),
{shortest_paths_cte("fresh", LANDMARKS, "1", "all_edges")}
SELECT id, source AS landmark, hops.distance::INT AS old_hops, fresh.distance::INT AS new_hops
FROM fresh LEFT JOIN hops USING (source, id)
WHERE old_hops IS DISTINCT FROM new_hops
"""

ORDER_PAIR_DISTANCES = f"""
WITH RECURSIVE {HOPS}
SELECT home AS user_neighborhood_id, site AS store_neighborhood_id, count(*) AS requests,
       coalesce(min(h.distance)::DOUBLE, 'infinity'::DOUBLE) AS distance
FROM {with_dimensions("order_requests")} LEFT JOIN hops h ON h.source = site AND h.id = home
WHERE home IS NOT NULL AND site IS NOT NULL
GROUP BY home, site
"""

LINK_TRAFFIC = f"""
WITH RECURSIVE {ALL_HOPS},
routes AS (
    SELECT id AS source, id, 0 AS distance, 1::DOUBLE AS ways FROM neighborhoods
    UNION ALL
    SELECT r.source, e.dst, r.distance + 1, sum(r.ways)
    FROM routes r JOIN edges e ON e.src = r.id
    JOIN hops h ON h.source = r.source AND h.id = e.dst AND h.distance = r.distance + 1
    GROUP BY ALL
),
demand AS (
    SELECT site, home, count(*) AS trips FROM {with_dimensions("order_decisions")}
    WHERE state = 'Aprovado' GROUP BY ALL
),
shares AS (
    SELECT e.src, e.dst, d.trips * head.ways * tail.ways / whole.ways AS trips
    FROM demand d
    JOIN routes whole ON whole.source = d.site AND whole.id = d.home
    JOIN routes head ON head.source = d.site AND head.distance < whole.distance
    JOIN edges e ON e.src = head.id
    JOIN routes tail ON tail.source = d.home AND tail.id = e.dst
     AND head.distance + 1 + tail.distance = whole.distance
)
SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id, sum(trips) AS trips
FROM (FROM shares UNION ALL SELECT src, dst, 0 FROM edges)
GROUP BY ALL
"""

NEAREST_STORES = f"""
WITH RECURSIVE {HOPS}
SELECT h.id AS neighborhood_id,
       row_number() OVER (PARTITION BY h.id ORDER BY h.distance, s.id)::INT AS place,
       s.id AS id_store, h.distance::INT AS hops
FROM hops h JOIN stores s ON s.neighborhood_id = h.source
QUALIFY place <= 3
"""

STORE_CATCHMENT = f"""
WITH RECURSIVE {HOPS},
pairs AS (
    SELECT s.id AS id_store, h.distance,
           h.distance = min(h.distance) OVER (PARTITION BY u.id) AS nearest
    FROM stores s
    JOIN hops h ON h.source = s.neighborhood_id
    JOIN app_users u ON u.neighborhood_id = h.id
)
SELECT id_store, distance::INT AS hops, count(*) AS customers,
       (sum(count(*)) OVER (PARTITION BY id_store ORDER BY distance))::BIGINT AS customers_within,
       count(*) FILTER (nearest) AS nearest_for
FROM pairs GROUP BY id_store, distance
"""

BEST_NEW_STORE_SITE = f"""
WITH RECURSIVE {AREAS},
nearest AS (SELECT id, min(distance) AS now FROM hops WHERE source IN ({LANDMARKS}) GROUP BY id)
SELECT component, count(*) AS customers, sum(now)::BIGINT AS hops_before, h.source AS site,
       sum(least(now, h.distance))::BIGINT AS hops_after
FROM app_users u
JOIN areas a ON a.id = u.neighborhood_id
JOIN hops h ON h.id = a.id
LEFT JOIN nearest n ON n.id = a.id
GROUP BY component, site
QUALIFY row_number() OVER (PARTITION BY component ORDER BY hops_after, site) = 1
"""

EXACT_CUSTOMER_REACH = f"""
WITH RECURSIVE {ALL_HOPS}
SELECT source AS id, radius, count(u.id) AS customers
FROM (SELECT *, unnest(generate_series(greatest(distance, 1), 5)) AS radius FROM hops) h
LEFT JOIN app_users u ON u.neighborhood_id = h.id
GROUP BY source, radius
"""
