"""Jobs that price orders.

``stored`` is an output folder of the merge, graph and distance jobs, or of ``refresh_and_requote``,
which runs them all. When it is set, its tables override the source tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.graph.distances import compute_landmark_distances
from hopfare.operators.lifecycle import ORDER_DETAIL_COLUMNS, open_orders
from hopfare.operators.messages import initialize_orders, parse_messages
from hopfare.operators.quoting import (
    answer_messages,
    compare_tariffs,
    is_priced,
    quote,
    requote_orders,
)
from hopfare.operators.sourcing import find_cheapest_offers
from hopfare.operators.tariffs import price_as_of_arrival
from hopfare.plans.cache import (
    merge_tariff_changes,
    merge_user_changes,
    rebuild_graph_from_cache,
)
from hopfare.plans.inputs import marketplace, load_road_network
from hopfare.plans.routing import landmark_hops
from hopfare.runtime import run_concurrently, materialize, repartition_to_cores
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables
from hopfare.states import QUOTE_TASK


def quote_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    orders: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Price each request and overwrite ``quotes``. Unpriced orders are kept, with the reason.

    ``orders`` is the path to the requests, if they are not stored with the master tables in ``source``.
    """
    tables = Tables(spark, source, order_requests=orders)
    quotes = quote(
        initialize_orders(tables["order_requests"]), marketplace(tables, stored)
    )
    columns = [
        "seq",
        "id",
        "quote_status",
        "state",
        "hops",
        "base_price",
        "delivery_fee",
        "price",
    ]
    return OutputFolder(spark, output).publish("quotes", quotes.select(*columns))


def quote_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    messages: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Price the queued quote requests and overwrite ``replies`` with the responses as JSON Lines.

    Unpriced requests are written to ``quarantine`` with their body and the reason. ``messages`` is
    the path to the queue, if it is not stored with the master tables in ``source``.
    """
    tables = Tables(spark, source, queue_messages=messages)
    folder = OutputFolder(spark, output)
    requests = parse_messages(
        repartition_to_cores(
            tables["queue_messages"].where(F.col("task") == QUOTE_TASK)
        )
    )
    market = marketplace(tables, stored)
    requests = materialize(requests)
    columns = ["seq", "id", "quote_status", "price", "reply"]
    rejected_body = F.when(~is_priced(), F.col("body")).alias("body")
    results = materialize(
        answer_messages(requests, market).select(*columns, rejected_body)
    )
    replies = results.where(is_priced()).selectExpr("reply AS value")
    rejected = results.where(~is_priced()).selectExpr(
        "seq", "body", "quote_status AS reason"
    )
    run_concurrently(
        spark,
        lambda: folder.lines("replies").replace(replies),
        lambda: folder.publish("quarantine", rejected),
    )
    return results.select(*columns)


def quote_orders_weighted(spark: SparkSession, source: str) -> DataFrame:
    """Compare the price by road length with the price by hop count for each order that can be priced."""
    tables = Tables(spark, source)
    comparison = compare_tariffs(tables["order_requests"], marketplace(tables))
    return comparison.select(
        "seq", "id", "hops", "road_length", "hop_price", "road_price", "difference"
    )


def quote_as_of_arrival(spark: SparkSession, source: str) -> DataFrame:
    """Price each request using the cached prices, fees and addresses as of its arrival time."""
    tables = Tables(spark, source)
    priced = price_as_of_arrival(
        tables["order_requests"], tables["cache_writes"], marketplace(tables)
    )
    return priced.select("seq", "id", "quote_status", "hops", "price")


def refresh_and_requote(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Refresh the quoting inputs from the cache and reprice every undecided order.

    Writes the merged ``app_users``, ``stores`` and ``products``, the graph's ``vertices`` and ``edges``,
    and its ``hops`` to every store. Hops for the source graph are written to ``before/hops``. Each open
    order's old and new quotes are then written to ``requotes``. If ``stored`` is set to the output of an
    earlier run, only this last step runs.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    undecided = open_orders(tables["order_requests"], tables["order_decisions"])
    tasks = [partial(materialize, undecided.select("seq", "id", *ORDER_DETAIL_COLUMNS))]
    after_path = stored or folder.folder
    before_path = f"{after_path}/before"
    if not stored:
        tasks += [
            partial(_refresh_quote_inputs, source, folder),
            partial(landmark_hops, spark, source, before_path),
        ]
    orders, *_ = run_concurrently(spark, *tasks)
    market_loaders = [
        partial(marketplace, tables, path) for path in (before_path, after_path)
    ]
    requotes = requote_orders(orders, *run_concurrently(spark, *market_loaders))
    return folder.publish("requotes", requotes.drop("seq", *ORDER_DETAIL_COLUMNS))


def _refresh_quote_inputs(source: str, folder: OutputFolder) -> None:
    jobs = [merge_user_changes, merge_tariff_changes, rebuild_graph_from_cache]
    run_concurrently(
        folder.spark,
        *[partial(job, folder.spark, source, folder.folder) for job in jobs],
    )
    network = load_road_network(Tables(folder.spark, source), folder.folder)
    folder.publish("hops", compute_landmark_distances(network, folder.read("stores")))


def cheapest_store_offer(spark: SparkSession, source: str) -> DataFrame:
    """For each request, find the store with sufficient stock and the lowest delivered price."""
    tables = Tables(spark, source)
    return find_cheapest_offers(
        tables["order_requests"], tables["stock"], marketplace(tables)
    )
