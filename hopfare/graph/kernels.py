"""NumPy graph kernels that run inside Spark tasks, each on a bounded subgraph of the road network.

Spark finds the areas (connected components), partitions the work and combines the results; see
``RoadNetwork.solve``. Each kernel takes an area and a table of rows with a ``source`` vertex in that
area, and yields result columns.

Searches are vectorized over a batch of sources. The state of vertex ``v`` in the search from the
``k``-th source is stored at index ``k * size + v`` of a flat array. That index is called a *cell*.
"""

import sys
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray]

UNREACHED = np.iinfo(np.int64).max
CELLS_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 250_000


class BfsLevel(NamedTuple):
    """One BFS level: the ``cells`` first visited at depth ``hops`` and the edges traversed to reach them."""

    hops: int
    cells: np.ndarray
    before: np.ndarray
    edge: np.ndarray
    after: np.ndarray


class AreaGraph:
    """An area's links stored as adjacency arrays, with vertices indexed in ascending id order."""

    def __init__(self, links: pa.Table):
        self.links = links
        self.ids = pc.unique(
            pa.chunked_array(links["src"].chunks + links["dst"].chunks)
        ).sort()
        self.size = len(self.ids)
        self.src, self.dst = self.index(links["src"]), self.index(links["dst"])
        non_loop_idx = np.flatnonzero(self.src != self.dst)
        tails = np.concatenate([self.src[non_loop_idx], self.dst[non_loop_idx]])
        heads = np.concatenate([self.dst[non_loop_idx], self.src[non_loop_idx]])
        sort_order = np.lexsort((heads, tails))
        self.head = heads[sort_order]
        self.link_of_edge = np.tile(non_loop_idx, 2)[sort_order]
        self.degree = np.bincount(tails, minlength=self.size)
        self.edges_end = np.cumsum(self.degree)

    def index(self, ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(ids, self.ids).to_numpy().astype(np.int64)

    def values(self, name: str) -> np.ndarray:
        """Return the vertex attribute in column ``name`` of the links table, defaulting to 0."""
        values = np.zeros(self.size, np.int64)
        np.add.at(values, self.src, self.links[name].fill_null(0).to_numpy())
        return values

    def step(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tail cell, edge index and head cell of every outgoing edge of ``cells``."""
        vertex = cells % self.size
        out_degree = self.degree[vertex]
        edge = _concat_ranges(self.edges_end[vertex], out_degree)
        return (
            np.repeat(cells, out_degree),
            edge,
            np.repeat(cells - vertex, out_degree) + self.head[edge],
        )

    def sweeps(
        self, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, pa.Table, np.ndarray]]:
        """Batch rows by source, yielding each batch's start cells, rows and per-row cell offsets."""
        rows = rows.sort_by("source")
        sources, source_idx = np.unique(self.index(rows["source"]), return_inverse=True)
        batch_size = max(1, CELLS_AT_ONCE // (self.size + len(self.head)))
        for offset in range(0, len(sources), batch_size):
            batch_sources = sources[offset : offset + batch_size]
            low, high = np.searchsorted(source_idx, [offset, offset + batch_size])
            starts = np.arange(len(batch_sources)) * self.size + batch_sources
            yield starts, rows.slice(low, high - low), (
                source_idx[low:high] - offset
            ) * self.size

    def levels(
        self,
        starts: np.ndarray,
        radius: np.ndarray | None = None,
        targets: np.ndarray | None = None,
    ) -> Iterator[BfsLevel]:
        """Yield BFS levels from each start cell, stopping at its ``radius`` or its last target cell."""
        visit_marker = np.zeros(len(starts) * self.size, np.int32)
        visit_marker[starts] = 1
        level = BfsLevel(0, starts, starts[:0], starts[:0], starts[:0])
        while len(level.cells):
            yield level
            frontier = level.cells
            if radius is not None:
                frontier = frontier[radius[frontier // self.size] > level.hops]
            if targets is not None:
                targets = targets[visit_marker[targets] == 0]
                num_remaining = np.bincount(targets // self.size, minlength=len(starts))
                frontier = frontier[num_remaining[frontier // self.size] > 0]
            tails, edge, heads = self.step(frontier)
            unvisited = np.flatnonzero(visit_marker[heads] == 0)
            heads = heads[unvisited]
            visit_marker[heads] = unvisited + 1
            unique_heads = heads[visit_marker[heads] == unvisited + 1]
            level = BfsLevel(
                level.hops + 1, unique_heads, tails[unvisited], edge[unvisited], heads
            )

    def hops(self, starts: np.ndarray, targets: np.ndarray | None = None) -> np.ndarray:
        """Return the minimum hop count to every cell, or at least to ``targets`` if given."""
        distance = np.full(len(starts) * self.size, UNREACHED)
        for level in self.levels(starts, targets=targets):
            distance[level.cells] = level.hops
        return distance

    def road_length(
        self, starts: np.ndarray, targets: np.ndarray | None = None
    ) -> np.ndarray:
        """Like ``hops``, but return the shortest weighted distance, ignoring links without a length."""
        length = self.links["length"].fill_null(0).to_numpy()[self.link_of_edge]
        distance = np.full(len(starts) * self.size, UNREACHED)
        distance[starts] = 0
        frontier = starts
        while len(frontier):
            tails, edge, heads = self.step(frontier)
            candidate = distance[tails] + length[edge]
            is_shorter = (length[edge] > 0) & (candidate < distance[heads])
            np.minimum.at(distance, heads[is_shorter], candidate[is_shorter])
            frontier = _sorted_unique(heads[is_shorter])
            if targets is not None:
                upper_bound = np.zeros(len(starts), np.int64)
                np.maximum.at(upper_bound, targets // self.size, distance[targets])
                frontier = frontier[
                    distance[frontier] < upper_bound[frontier // self.size]
                ]
        return distance


def _concat_ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(end - length, end)`` for each pair of ``ends`` and ``lengths``."""
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. For these arrays, sorting is faster than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _iter_matching_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join two key arrays, yielding the matching index pairs in bounded chunks."""
    ends = np.searchsorted(sorted_keys, probe_keys, "right")
    counts = ends - np.searchsorted(sorted_keys, probe_keys)
    split_points = np.searchsorted(
        np.cumsum(counts), np.arange(PAIRS_AT_ONCE, counts.sum(), PAIRS_AT_ONCE)
    )
    for chunk in np.split(np.arange(len(probe_keys)), split_points):
        yield np.repeat(chunk, counts[chunk]), _concat_ranges(
            ends[chunk], counts[chunk]
        )


def label_pieces(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """Label each link with its component's smallest id, within chunks of up to ``most_links`` links."""
    buffer = []
    for chunk in (
        b.slice(n, most_links) for b in batches for n in range(0, len(b), most_links)
    ):
        if sum(map(len, buffer)) + len(chunk) > most_links:
            yield from _label_components(buffer)
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield from _label_components(buffer)


def _label_components(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graph = AreaGraph(pa.Table.from_batches(batches))
    label = np.arange(graph.size)
    while (label[graph.src] != label[graph.dst]).any():
        endpoint_labels = label[graph.src], label[graph.dst]
        np.minimum.at(label, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels))
        while (label != label[label]).any():
            label = label[label]
    yield from graph.links.append_column(
        "area", graph.ids.take(label[graph.src])
    ).to_batches()


def all_distances(
    area: AreaGraph, sources: pa.Table, weighted: bool
) -> Iterator[Columns]:
    """Yield the shortest distance from each source to every reachable neighborhood."""
    for starts, _, _ in area.sweeps(sources):
        distance = area.road_length(starts) if weighted else area.hops(starts)
        reached = np.flatnonzero(distance != UNREACHED)
        yield {
            "source": area.ids.take(starts[reached // area.size] % area.size),
            "id": area.ids.take(reached % area.size),
            "distance": distance[reached],
        }


def surroundings(area: AreaGraph, sources: pa.Table) -> Iterator[Columns]:
    """Yield the neighborhoods within each source's ``radius``, with their hop counts."""
    for starts, rows, _ in area.sweeps(sources):
        for level in area.levels(starts, rows["radius"].to_numpy()):
            source_idx, vertex = np.divmod(level.cells, area.size)
            hops = np.full(len(source_idx), level.hops)
            yield {
                "source": rows["source"].take(source_idx),
                "id": area.ids.take(vertex),
                "hops": hops,
            }


def best_offers(area: AreaGraph, needs: pa.Table) -> Iterator[Columns]:
    """For each request in ``needs``, select the cheapest offer with enough ``on_hand`` stock.

    The cost is ``rate * hops``, with ties broken by store id. Offers are extra rows in the links table.
    A request's search stops once all of its ``contenders`` have been visited, or when even the
    ``least_rate`` would cost more at a greater distance.
    """
    products = pc.unique(needs["id_product"])

    def get_product_offsets(rows: pa.Table) -> np.ndarray:
        """Return each row's product offset. Adding a vertex index gives a (product, vertex) join key."""
        return (
            pc.index_in(rows["id_product"], products).to_numpy().astype(np.int64)
            * area.size
        )

    def to_int_arrays(rows: pa.Table, *names: str) -> list[np.ndarray]:
        return [rows[name].to_numpy().astype(np.int64) for name in names]

    offers = area.links.filter(area.links["on_hand"].is_valid())
    offers = offers.filter(pc.is_in(offers["id_product"], products))
    offers = offers.sort_by([("id_store", "ascending"), ("rate", "ascending")])
    offer_vertex, (on_hand, rate) = area.index(offers["src"]), to_int_arrays(
        offers, "on_hand", "rate"
    )
    has_offer, offer_keys = (
        np.bincount(offer_vertex, minlength=area.size) > 0,
        get_product_offsets(offers) + offer_vertex,
    )
    offer_keys, sort_order = np.sort(offer_keys), np.argsort(offer_keys)

    def match_offers(
        cells: np.ndarray, source_idx: np.ndarray, product_offset: np.ndarray
    ) -> Iterator[tuple]:
        """Join requests to the offers for their product in the cells that their search has reached."""
        cell_source_idx, vertices = np.divmod(
            np.sort(cells[has_offer[cells % area.size]]), area.size
        )
        for request_idx, cell_idx in _iter_matching_indices(
            source_idx, cell_source_idx
        ):
            for pair_idx, key_idx in _iter_matching_indices(
                product_offset[request_idx] + vertices[cell_idx], offer_keys
            ):
                yield request_idx[pair_idx], sort_order[key_idx]

    for starts, rows, cell_offsets in area.sweeps(needs):
        source_idx, product_offset = cell_offsets // area.size, get_product_offsets(
            rows
        )
        quantity, offers_left, min_rate = to_int_arrays(
            rows, "quantity", "contenders", "least_rate"
        )
        best_cost, best_offer, hops = np.full((3, len(rows)), UNREACHED)
        pending = np.arange(len(rows))
        radius = np.full(len(starts), UNREACHED)
        for level in area.levels(starts, radius):
            for pending_idx, offer in match_offers(
                level.cells, source_idx[pending], product_offset[pending]
            ):
                has_stock = on_hand[offer] >= quantity[pending[pending_idx]]
                request = pending[pending_idx[has_stock]]
                offer = offer[has_stock]
                np.subtract.at(offers_left, request, 1)
                cost = rate[offer] * level.hops
                best_offer[request[cost < best_cost[request]]] = UNREACHED
                np.minimum.at(best_cost, request, cost)
                np.minimum.at(
                    best_offer,
                    request,
                    np.where(cost == best_cost[request], offer, UNREACHED),
                )
                hops[request[best_offer[request] == offer]] = level.hops
            lower_bound = min_rate[pending] * (level.hops + 1)
            pending = pending[
                (offers_left[pending] > 0)
                & ((lower_bound <= 0) | (best_cost[pending] >= lower_bound))
            ]
            radius[np.bincount(source_idx[pending], minlength=len(starts)) == 0] = 0
        yield {name: rows[name] for name in rows.column_names} | {
            "supplier": offers["id_store"].take(best_offer),
            "rate": rate[best_offer],
            "supplier_hops": hops,
        }


def hops_by_place(area: AreaGraph, sources: pa.Table) -> Iterator[Columns]:
    """Yield every neighborhood with a list of its hop counts to the sources."""
    for starts, _, _ in area.sweeps(sources):
        hops = area.hops(starts).reshape(len(starts), area.size).T.ravel()
        source = area.ids.take(np.tile(starts % area.size, area.size))
        entries = pa.StructArray.from_arrays([source, hops], ["source", "hops"])
        offsets = np.arange(area.size + 1) * len(starts)
        yield {"id": area.ids, "entries": pa.ListArray.from_arrays(offsets, entries)}


def trip_distances(
    area: AreaGraph, trips: pa.Table, weighted: bool
) -> Iterator[Columns]:
    """Yield the shortest distance from ``source`` to ``id`` for each trip that has a route."""
    for starts, rows, cell_offsets in area.sweeps(trips):
        targets = cell_offsets + area.index(rows["id"])
        distance = (area.road_length if weighted else area.hops)(starts, targets)[
            targets
        ]
        rows = rows.filter(distance != UNREACHED)
        yield {
            "source": rows["source"],
            "id": rows["id"],
            "distance": distance[distance != UNREACHED],
        }


def _build_bfs_tree(
    area: AreaGraph, starts: np.ndarray, targets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's hop count and BFS parent, breaking ties by the lowest parent cell."""
    hops, parent = np.full((2, len(starts) * area.size), UNREACHED)
    parent[starts] = starts
    for level in area.levels(starts, targets=targets):
        hops[level.cells] = level.hops
        np.minimum.at(parent, level.after, level.before)
    return hops, parent


def spanning_tree(area: AreaGraph, root: pa.Table) -> Iterator[Columns]:
    """Yield every non-root neighborhood with its parent in the BFS spanning tree."""
    hops, parent = _build_bfs_tree(area, area.index(root["source"]))
    yield {"id": area.ids.filter(hops > 0), "parent": area.ids.take(parent[hops > 0])}


def trip_routes(area: AreaGraph, trips: pa.Table) -> Iterator[Columns]:
    """Yield each trip's shortest route, reconstructed by backtracking from its destination."""
    for starts, batch_trips, cell_offsets in area.sweeps(trips):
        targets = cell_offsets + area.index(batch_trips["id"])
        hops, parent = _build_bfs_tree(area, starts, targets)
        chunk_size = max(1, CELLS_AT_ONCE // (hops[targets].max() + 1))
        for offset in range(0, len(targets), chunk_size):
            rows, cells = (
                batch_trips.slice(offset, chunk_size),
                targets[offset : offset + chunk_size],
            )
            route_ends = np.cumsum(hops[cells] + 1)
            stops = np.empty(route_ends[-1], np.int64)
            write_idx = route_ends - 1
            while len(cells):
                stops[write_idx] = cells % area.size
                has_parent = hops[cells] > 0
                cells = parent[cells[has_parent]]
                write_idx = write_idx[has_parent] - 1
            route = pa.ListArray.from_arrays(
                np.append(0, route_ends), area.ids.take(stops)
            )
            yield {name: rows[name] for name in rows.column_names} | {"route": route}


def link_loads(area: AreaGraph, trips: pa.Table) -> Iterator[Columns]:
    """Yield the traffic on each used link, splitting every trip evenly across its shortest routes."""
    load = np.zeros(len(area.links))
    for starts, rows, cell_offsets in area.sweeps(trips):
        targets = cell_offsets + area.index(rows["id"])
        levels = list(area.levels(starts, targets=targets))
        log_route_counts = np.full(len(starts) * area.size, -np.inf)
        log_route_counts[starts] = 0
        for level in levels:
            np.logaddexp.at(
                log_route_counts, level.after, log_route_counts[level.before]
            )
        inflow = np.zeros(len(log_route_counts))
        np.add.at(inflow, targets, rows["trips"].to_numpy())
        for _, _, tails, edge, heads in reversed(levels):
            flow = inflow[heads] * np.exp(
                log_route_counts[tails] - log_route_counts[heads]
            )
            np.add.at(inflow, tails, flow)
            np.add.at(load, area.link_of_edge[edge], flow)
    used_links = area.links.filter(load > 0)
    yield {"src": used_links["src"], "dst": used_links["dst"], "trips": load[load > 0]}


def nearest_labels(area: AreaGraph, seeds: pa.Table, keep: int) -> Iterator[Columns]:
    """Propagate seed labels by BFS. Each neighborhood stores and forwards its ``keep`` nearest labels."""
    seeds = seeds.sort_by("label")
    top_labels = np.full((area.size, keep), -1)
    label_counts = np.zeros(area.size, np.int64)
    distance = np.zeros_like(top_labels)
    frontier = np.arange(len(seeds)) * area.size + area.index(seeds["source"])
    for hops in count():
        label, vertex = np.divmod(frontier, area.size)
        is_new = (top_labels[vertex] != label[:, None]).all(axis=1)
        vertex, label = np.divmod(
            _sorted_unique(vertex[is_new] * len(seeds) + label[is_new]), len(seeds)
        )
        rank = (
            label_counts[vertex]
            + np.arange(len(vertex))
            - np.searchsorted(vertex, vertex)
        )
        vertex = vertex[rank < keep]
        label = label[rank < keep]
        rank = rank[rank < keep]
        if not len(vertex):
            break
        top_labels[vertex, rank], distance[vertex, rank] = label, hops
        np.add.at(label_counts, vertex, 1)
        frontier = area.step(label * area.size + vertex)[2]
    vertex, rank = np.nonzero(top_labels >= 0)
    yield {
        "id": area.ids.take(vertex),
        "place": rank + 1,
        "label": seeds["label"].take(top_labels[vertex, rank]),
        "distance": distance[vertex, rank],
    }


def customer_rings(area: AreaGraph, sources: pa.Table) -> Iterator[Columns]:
    """Count customers per source and hop distance, and those whose nearest store is at that distance."""
    customers = area.values("customers")
    nearest_hops = area.values("nearest")
    for starts, rows, _ in area.sweeps(sources):
        level_counts = []
        for level in area.levels(
            starts, rows["radius"].fill_null(area.size).to_numpy()
        ):
            source_idx, vertex = np.divmod(level.cells, area.size)
            weights = customers[vertex], customers[vertex] * (
                nearest_hops[vertex] == level.hops
            )
            level_counts.append(
                [np.bincount(source_idx, weight, len(starts)) for weight in weights]
            )
        customer_counts, nearest_counts = np.array(level_counts, np.int64).transpose(
            1, 0, 2
        )
        hops, source_idx = np.nonzero(customer_counts)
        yield {
            "source": rows["source"].take(source_idx),
            "hops": hops,
            "customers": customer_counts[hops, source_idx],
            "nearest_for": nearest_counts[hops, source_idx],
        }


def site_savings(area: AreaGraph, homes: pa.Table) -> Iterator[Columns]:
    """Sum the hops a new store in each neighborhood would save customers whose ``radius`` covers it."""
    hops_saved = np.zeros(area.size, np.int64)
    for starts, rows, _ in area.sweeps(homes):
        customers = rows["customers"].to_numpy()
        radius = rows["radius"].to_numpy()
        for level in area.levels(starts, radius):
            source_idx, vertex = np.divmod(level.cells, area.size)
            np.add.at(
                hops_saved,
                vertex,
                customers[source_idx] * (radius[source_idx] + 1 - level.hops),
            )
    yield {"id": area.ids.filter(hops_saved > 0), "saved": hops_saved[hops_saved > 0]}
