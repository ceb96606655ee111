"""Tests for graph topologies missing from the sample data and for graph jobs with no SQL equivalent."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from hopfare.graph import kernels, suppliers
from hopfare.graph.coverage import find_nearest_stores
from hopfare.graph.distances import (
    ROAD_LENGTH,
    compute_landmark_distances,
    compute_trip_distances,
)
from hopfare.graph.network import RoadNetwork
from hopfare.graph.routes import compute_link_traffic
from hopfare.graph.structure import find_bridges
from hopfare.graph.suppliers import find_best_suppliers
from hopfare.plans import routing, routing_sql
from hopfare.plans.shared_sql import EDGES
from hopfare.schemas import SCHEMAS
from tests.support import assert_rows_equal, fetch_sql_rows


def name(vertex: int) -> str:
    return f"{vertex:05d}"


def build_road_network(spark, num_vertices: int, edges) -> RoadNetwork:
    return RoadNetwork(
        spark.createDataFrame(
            [[name(vertex)] for vertex in range(num_vertices)], "id string"
        ),
        spark.createDataFrame(
            [(name(a), name(b), 2) for a, b in edges], SCHEMAS["neighbors"]
        ),
    )


def make_entities_at_vertices(spark, *vertices: int):
    """Create a DataFrame with one customer or store at each given vertex."""
    rows = [(f"at {vertex}", name(vertex)) for vertex in vertices]
    return spark.createDataFrame(rows, "id string, neighborhood_id string")


def compute_hop_distances(start, edges) -> dict:
    neighbors = defaultdict(list)
    for src, dst in edges:
        neighbors[src].append(dst)
        neighbors[dst].append(src)
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        for dst in neighbors[vertex]:
            if dst not in hops:
                hops[dst] = hops[vertex] + 1
                queue.append(dst)
    return hops


def read_stored_edges(directory: str) -> set[tuple]:
    return set(fetch_sql_rows(directory, f"WITH {EDGES} SELECT src, dst FROM edges"))


def test_path_graph_with_thousands_of_hops(spark):
    size = 3_000
    network = build_road_network(spark, size, pairwise(range(size)))
    stores_df = make_entities_at_vertices(spark, 0)
    expected_distances = [(name(n), name(0), 2 * n) for n in range(size)]
    assert_rows_equal(
        compute_landmark_distances(network, stores_df, ROAD_LENGTH), expected_distances
    )
    assert_rows_equal(
        find_nearest_stores(network, stores_df, 3),
        [(name(n), 1, "at 0", n) for n in range(size)],
    )
    expected_bridges = [
        (name(n - 1), name(n), n, size - n, int(n <= 2_000)) for n in range(1, size)
    ]
    assert_rows_equal(
        find_bridges(network, make_entities_at_vertices(spark, 2_000), stores_df),
        expected_bridges,
    )


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 60], ids=["seams fit a task", "seams are contracted"]
)
def test_connected_components_spanning_all_id_ranges(
    spark, configure, task_size, rows_per_task
):
    task_size(rows_per_task)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    vertices = list(range(1_500))
    random.Random(5).shuffle(vertices)
    edges = [
        *pairwise(vertices[:600]),
        *[(vertices[600], leaf) for leaf in vertices[601:1_100]],
        *zip(vertices[1_100:1_200], vertices[1_200:1_300]),
    ]
    expected = {}
    for vertex in range(1_500):
        if vertex not in expected:
            expected |= dict.fromkeys(compute_hop_distances(vertex, edges), vertex)
    components_df = build_road_network(spark, 1_500, edges).places
    assert_rows_equal(
        components_df,
        [(name(vertex), name(component)) for vertex, component in expected.items()],
    )


def test_component_with_many_sources_is_split_across_partitions(spark):
    size, rng = 1_500, random.Random(2)
    edges = [(n, rng.randrange(n)) for n in range(1, size) for _ in range(2)]
    sources = range(0, size, 2)
    result_df = compute_landmark_distances(
        build_road_network(spark, size, edges),
        make_entities_at_vertices(spark, *sources),
    )
    expected_totals = [
        (name(source), sum(compute_hop_distances(source, edges).values()))
        for source in sources
    ]
    assert_rows_equal(result_df.groupBy("landmark").sum("hops"), expected_totals)
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_skewed_source_is_split_across_partitions(spark, task_size):
    task_size(100)
    trips_df = spark.range(5_000).selectExpr(
        "'00000' AS source", "lpad(id % 20, 5, '0') AS id", "id AS n"
    )
    result_df = compute_trip_distances(
        build_road_network(spark, 20, pairwise(range(20))), trips_df
    )
    assert_rows_equal(
        result_df, [(name(0), name(n % 20), n % 20) for n in range(5_000)]
    )
    assert (
        max(Counter(result_df.selectExpr("spark_partition_id()").collect()).values())
        < 1_000
    )


def test_link_traffic_when_path_count_exceeds_float_range(spark):
    """Each of 1,100 chained diamonds doubles the shortest-path count, and each side carries half the trips."""
    diamond_starts = range(0, 3_300, 3)
    edges = [
        edge
        for n in diamond_starts
        for side in (1, 2)
        for edge in ((n, n + side), (n + side, n + 3))
    ]
    trips_df = spark.createDataFrame(
        [(name(0), name(3_300), 6)], "source string, id string, trips long"
    )
    traffic_rows = compute_link_traffic(
        build_road_network(spark, 3_301, edges), trips_df
    ).collect()
    assert [row.trips for row in traffic_rows] == pytest.approx([3.0] * len(edges))


@pytest.mark.parametrize(
    "rows_per_task", [1_000, 90, 30], ids=["whole", "in shares", "by joins"]
)
def test_best_suppliers_match_brute_force(spark, task_size, rows_per_task):
    task_size(rows_per_task)
    rng, size = random.Random(9), 30
    edges = [(n, rng.randrange(max(0, n - 6), n)) for n in range(1, size)]
    rates = {"tea": [1, 5, 20], "jam": [0, 3], "oil": [-2, 4]}
    offers = [
        (
            rng.randrange(size),
            f"s{store}",
            product,
            rng.randint(0, 9),
            rng.choice(choices),
        )
        for store in range(50)
        for product, choices in rates.items()
    ]
    demands = [
        (n, product, rng.randint(1, 11))
        for n in range(size)
        for product in [*rates, "ink"]
    ]
    expected = []
    for customer_vertex, product, quantity in demands:
        hops = compute_hop_distances(customer_vertex, edges)
        candidates = [
            (rate * hops[store_vertex], store, hops[store_vertex])
            for store_vertex, store, offered_product, on_hand, rate in offers
            if offered_product == product and on_hand >= quantity
        ]
        if candidates:
            expected.append(
                (
                    name(customer_vertex),
                    product,
                    quantity,
                    len(candidates),
                    *min(candidates)[1:],
                )
            )

    result_df = find_best_suppliers(
        build_road_network(spark, size, edges),
        spark.createDataFrame(
            [(name(customer_vertex), *rest) for customer_vertex, *rest in demands],
            "source string, id_product string, quantity int",
        ),
        spark.createDataFrame(
            [(name(store_vertex), *rest) for store_vertex, *rest in offers],
            "id string, id_store string, id_product string, on_hand bigint, rate int",
        ),
    )
    columns = [
        "source",
        "id_product",
        "quantity",
        "offers",
        "supplier",
        "supplier_hops",
    ]
    assert_rows_equal(result_df.select(*columns), expected)


DATASET_TASK_SIZE_CASES = [("sample", 10_000), ("awkward", 10_000), ("awkward", 25)]


@pytest.mark.parametrize("tables, rows_per_task", DATASET_TASK_SIZE_CASES)
def test_routes_are_valid_shortest_paths(
    spark, request, task_size, tables, rows_per_task
):
    task_size(rows_per_task)
    source = request.getfixturevalue(tables)
    routes = routing.delivery_routes(spark, source).collect()
    edges = read_stored_edges(source)
    pairs = fetch_sql_rows(source, routing_sql.ORDER_PAIR_DISTANCES)
    expected = [
        (origin, dest, count, int(hops))
        for dest, origin, count, hops in pairs
        if hops < math.inf
    ]
    assert_rows_equal([row[:4] for row in routes], expected)
    for origin, dest, _, hops, route in routes:
        assert (route[0], route[-1], len(route)) == (origin, dest, hops + 1)
        assert edges.issuperset(pairwise(route))


@pytest.mark.parametrize(
    "tables, rows_per_task", [*DATASET_TASK_SIZE_CASES, ("sample", 200)]
)
def test_customer_reach_is_within_tolerance_of_exact_count(
    spark, request, task_size, tables, rows_per_task
):
    task_size(rows_per_task)
    source = request.getfixturevalue(tables)
    estimates = sorted(routing.approx_customer_reach(spark, source).collect())
    exact = sorted(fetch_sql_rows(source, routing_sql.EXACT_CUSTOMER_REACH))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


@pytest.mark.parametrize(
    "tables, rows_per_task", [*DATASET_TASK_SIZE_CASES, ("sample", 200)]
)
def test_zones_cover_each_town_and_are_connected(
    spark, request, task_size, tables, rows_per_task
):
    task_size(rows_per_task)
    source = request.getfixturevalue(tables)
    assignments = routing.delivery_zones(spark, source).collect()
    edges = read_stored_edges(source)
    assert_rows_equal(
        [[row.id] for row in assignments],
        fetch_sql_rows(source, "SELECT id FROM neighborhoods"),
    )
    zone_by_vertex = {row.id: row.zone for row in assignments}
    intra_zone_edges = [
        (src, dst) for src, dst in edges if zone_by_vertex[src] == zone_by_vertex[dst]
    ]
    for zone, size in Counter(zone_by_vertex.values()).items():
        assert len(compute_hop_distances(zone, intra_zone_edges)) == size
    assert sum(row.border_links for row in assignments) == len(edges) - len(
        intra_zone_edges
    )


def test_zones_are_balanced_with_small_edge_cut(spark, data_dir):
    source = str(data_dir / "sf0.1")
    assignments = routing.delivery_zones(spark, source).collect()
    zone_orders_by_town = defaultdict(dict)
    for row in assignments:
        zone_orders_by_town[row.town][row.zone] = row.zone_orders
    load_ratios = [
        orders * len(zones) / sum(zones.values())
        for zones in zone_orders_by_town.values()
        if len(zones) > 1 and any(zones.values())
        for orders in zones.values()
    ]
    assert sum(0.7 <= ratio <= 1.3 for ratio in load_ratios) >= 0.9 * len(load_ratios)
    assert sum(row.border_links for row in assignments) <= 0.3 * len(
        read_stored_edges(source)
    )


@pytest.mark.parametrize("job", [routing.delivery_zones, routing.approx_customer_reach])
def test_zones_and_reach_are_independent_of_task_size(spark, awkward, task_size, job):
    baseline = job(spark, awkward).collect()
    task_size(25)
    assert_rows_equal(job(spark, awkward), baseline)


@pytest.mark.parametrize(
    ("stores", "products", "by_joins"),
    [(12, 30, False), (60, 1, True)],
    ids=["in lots", "crowded"],
)
def test_best_suppliers_use_radius_join_only_when_product_exceeds_task_size(
    spark, monkeypatch, task_size, stores, products, by_joins
):
    task_size(50)
    size = 6
    radii = []
    original_hops_within = suppliers.hops_within

    def record_radius(network, sources, radius):
        radii.append(radius)
        return original_hops_within(network, sources, radius)

    monkeypatch.setattr(suppliers, "hops_within", record_radius)
    monkeypatch.setattr(kernels, "PAIRS_AT_ONCE", 5, raising=False)
    offers = [
        (
            name((store + product) % size),
            f"s{store}",
            f"p{product}",
            store + 1,
            store + 1 - product % 4,
        )
        for store in range(stores)
        for product in range(products)
    ]
    demands = [
        (name(n), f"p{k}", 1 + n * (k + 1) % 12)
        for n in range(size)
        for k in range(products)
    ]
    expected = []
    for customer_vertex, product, quantity in demands:
        candidates = [
            (
                rate * abs(int(store_vertex) - int(customer_vertex)),
                store,
                rate,
                abs(int(store_vertex) - int(customer_vertex)),
            )
            for store_vertex, store, offered_product, on_hand, rate in offers
            if offered_product == product and on_hand >= quantity
        ]
        expected.append(
            (customer_vertex, product, quantity, len(candidates), *min(candidates)[1:])
        )

    result_df = find_best_suppliers(
        build_road_network(spark, size, pairwise(range(size))),
        spark.createDataFrame(
            demands, "source string, id_product string, quantity int"
        ),
        spark.createDataFrame(
            offers, ["id", "id_store", "id_product", "on_hand", "rate"]
        ),
    )
    assert_rows_equal(result_df, expected)
    assert bool(radii) == by_joins
