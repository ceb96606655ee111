"""Count the reachable stores that can meet each need, and select the best supplier among them.

This avoids a full join of needs and offers. Offers are counted with a single sort by quantity. The
supplier search only considers offers that are not dominated within their neighborhood, and expands its
radius until all of those have been visited or no more distant offer could be cheaper.

Needs and offers are matched inside the tasks that search their area, so the pairs are never shuffled.
Areas too large for that fall back to a join-based search that doubles its radius on each iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.graph import kernels
from hopfare.graph.distances import hops_within
from hopfare.graph.network import RoadNetwork
from hopfare.operators.timeline import Timeline, as_of_join, running_min, running_sum
from hopfare.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)

NEED = ["source", "id_product", "quantity"]

_OFFER = ["id", "id_product", "id_store", "on_hand", "rate"]
_FIRST_RADIUS = 4


def find_best_suppliers(
    network: RoadNetwork, needs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Match each need to the cheapest offer in its area that has sufficient stock.

    ``needs`` has a neighborhood as ``source``, ``id_product`` and a positive ``quantity``. ``offers``
    has a neighborhood ``id``, ``id_store``, ``id_product``, ``on_hand`` and an integer ``rate`` per
    hop. Returns one row per distinct need that can be met, with the number of matching ``offers`` and
    the ``supplier``, ``rate`` and ``supplier_hops`` of the offer with the lowest ``rate * hops``. Ties
    are broken by the smallest store id.
    """
    distinct_needs = needs.select(*NEED).distinct()
    in_stock = offers.where("on_hand > 0")
    needs, offers = run_concurrently(
        needs.sparkSession,
        lambda: materialize(network.locate(distinct_needs, "source")),
        lambda: materialize(
            _flag_non_dominated_offers(materialize(network.locate(in_stock, "id")))
        ),
    )
    contenders = offers.where("contends").select("area", *_OFFER)
    counted_needs = materialize(_count_offers(needs, offers))
    supplier_df = offers.selectExpr(
        "id_store AS supplier", "rate", "0 AS supplier_hops"
    )
    schema = ", ".join(
        map(" ".join, counted_needs.select(*NEED, "offers").dtypes + supplier_df.dtypes)
    )

    def run_fallback(_: DataFrame, waiting: DataFrame) -> DataFrame:
        return _search_by_joins(
            network, network.locate(waiting, "source"), contenders.drop("area")
        )

    best = network.solve(
        counted_needs,
        schema,
        kernels.best_offers,
        run_fallback,
        contenders,
        topic="id_product",
    )
    return materialize(best)


def _search_by_joins(
    network: RoadNetwork, waiting: DataFrame, contenders: DataFrame
) -> DataFrame:
    offer_locations = contenders.select("id").distinct()
    resolved_dfs = []
    cheapest = F.expr(
        "min(struct(bigint(rate) * hops AS cost, id_store, rate, hops)) AS best"
    )
    for radius in (_FIRST_RADIUS << iteration for iteration in count()):
        nearby = hops_within(network, waiting, radius).join(
            offer_locations, "id", "left_semi"
        )
        best_in_radius = (
            waiting.join(nearby, "source")
            .join(contenders, ["id", "id_product"])
            .where("on_hand >= quantity")
            .groupBy(*NEED)
            .agg(cheapest, F.count("*").alias("seen"))
        )
        is_optimal = f"seen = contenders OR (least_rate > 0 AND best.cost < least_rate * {radius + 1}L)"
        flagged = waiting.join(best_in_radius, NEED, "left").withColumn(
            "certain", F.expr(f"({is_optimal}) IS TRUE")
        )
        flagged, metrics = materialize_with_metrics(
            flagged, waiting=F.count_if(~F.col("certain"))
        )
        resolved_dfs.append(flagged.where("certain"))
        waiting = flagged.where("NOT certain").select(*waiting.columns)
        if not metrics["waiting"]:
            supplier_cols = [
                "best.id_store AS supplier",
                "best.rate",
                "best.hops AS supplier_hops",
            ]
            return union_all(resolved_dfs).selectExpr(*NEED, "offers", *supplier_cols)


def _flag_non_dominated_offers(offers: DataFrame) -> DataFrame:
    """Add a ``contends`` flag that is true for offers not dominated within their neighborhood.

    An offer is dominated if others with at least as much stock outrank it at every distance. At one hop
    or more, the lower rate ranks first. At zero hops the cost is zero, so the smaller store id does.
    """
    rank_key = F.struct("rate", "id_store")
    with_size = offers.withColumn("size", -F.col("on_hand"))
    ranked = Timeline.of(with_size, ["id", "id_product"], ["size", "rate", "id_store"])
    with_minimums = ranked.with_earlier(
        afar=running_min(rank_key), on_the_spot=running_min("id_store")
    ).rows
    is_dominated = (F.col("afar") < rank_key) & (
        F.col("on_the_spot") < F.col("id_store")
    )
    return with_minimums.select(
        *with_size.columns, F.coalesce(~is_dominated, F.lit(True)).alias("contends")
    )


def _count_offers(needs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the needs that can be met, with their ``offers``, ``contenders`` and ``least_rate``."""
    counted_needs = as_of_join(
        needs.selectExpr("*", "-bigint(quantity) AS size", "source AS name"),
        offers.selectExpr(
            "area", "id_product", "rate", "contends", "size", "id_store AS name"
        ),
        ["area", "id_product"],
        at="size",
        tiebreak="name",
        offers=running_sum(F.isnotnull("rate").cast("int")),
        contenders=running_sum(F.col("contends").cast("int")),
        least_rate=running_min("rate"),
    )
    return counted_needs.where("offers > 0").drop("size", "name")
