"""Track each order from request through quote, decision and settlement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.graph.distances import HOPS
from hopfare.operators.enrich import join_product
from hopfare.operators.messages import initialize_orders
from hopfare.operators.quoting import Marketplace, apply_tariff, mark_pending
from hopfare.operators.settlement import settle
from hopfare.operators.skew import with_join_hint, first_per_key
from hopfare.runtime import materialize, materialize_counted
from hopfare.schemas import STOCK_KEY
from hopfare.states import CREATED, DECISION_STATES, DECLINED, PENDING

ORDER_DETAIL_COLUMNS = ["id_user", "id_store", "id_product", "quantity"]


def is_valid_decision() -> Column:
    """Return whether a row's state is a valid decision on a quote."""
    return F.isnotnull("state") & F.col("state").isin(*DECISION_STATES)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest request for each order."""
    return first_per_key(requests, ["id"], ["seq"])


def deduplicate_decisions(decisions: DataFrame) -> DataFrame:
    """Return the earliest valid decision (approved or declined) for each order."""
    return first_per_key(decisions.where(is_valid_decision()), ["id"], ["seq"])


def open_orders(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the earliest request for each order that has been neither approved nor declined."""
    decided_ids = decisions.where(is_valid_decision()).select("id").distinct()
    return deduplicate_requests(requests).join(decided_ids, "id", "left_anti")


def apply_decisions(quotes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the customer's first decision to each pending quote and add its ``decision_seq``.

    ``quotes`` must have one row per order. Quotes without a decision stay pending.
    """
    first_decisions = deduplicate_decisions(decisions).selectExpr(
        "id", "state AS answer", "seq AS decision_seq"
    )
    state = F.coalesce(F.when(F.col("state") == PENDING, F.col("answer")), "state")
    return (
        quotes.join(first_decisions, "id", "left")
        .withColumn("state", state)
        .drop("answer")
    )


def _join_pricing_inputs(
    orders: DataFrame, requests: DataFrame, market: Marketplace
) -> DataFrame:
    """Join the pricing inputs to orders derived from ``requests``.

    The customer, store and distance joins each need a shuffle once their tables are large. They run on
    the distinct (customer, store) pairs only, and the orders are joined once to the resulting lookup.
    """
    pairs = materialize(
        requests.groupBy("id_user", "id_store").agg(F.min("seq").alias("seq"))
    )
    # Pairs have no product, so use a null placeholder. Products are joined per order below.
    enriched_pairs = market.join_to(
        pairs.withColumn("id_product", F.lit(None).cast("string")), HOPS
    )
    lookup_exprs = [
        "id_user AS _user",
        "id_store AS _store",
        "user_known",
        "store_known",
        "weight_fee",
        HOPS,
    ]
    lookup = with_join_hint(
        *materialize_counted(enriched_pairs.selectExpr(*lookup_exprs))
    )
    joined = orders.join(
        lookup, F.expr("id_user <=> _user AND id_store <=> _store"), "left"
    )
    return join_product(joined.drop("_user", "_store"), market.products)


def build_decided_orders(
    requests: DataFrame, decisions: DataFrame, market: Marketplace
) -> DataFrame:
    """Return one row per order id: its first request, quoted, with the customer's decision applied.

    Decisions are joined before pricing, while the requests are still partitioned by order id. This avoids
    another shuffle by id and lets Spark prune the long ids from later stages unless the caller uses them.
    """
    with_decisions = apply_decisions(
        deduplicate_requests(requests).withColumn("state", F.lit(PENDING)), decisions
    )
    orders = initialize_orders(
        with_decisions.withColumnRenamed("state", "state_if_quoted")
    )
    quotes = mark_pending(apply_tariff(_join_pricing_inputs(orders, requests, market)))
    state = F.when(F.col("state") == PENDING, F.col("state_if_quoted")).otherwise(
        F.col("state")
    )
    columns = [
        "id",
        *ORDER_DETAIL_COLUMNS,
        "received_at",
        "quote_status",
        "price",
        "state",
        "decision_seq",
    ]
    return quotes.withColumn("state", state).select(*columns)


def final_orders(
    requests: DataFrame,
    decisions: DataFrame,
    stock: DataFrame,
    market: Marketplace,
    keep: Sequence[str] = ("id", "id_user", "quote_status", "price"),
) -> DataFrame:
    """Return one row per order id with its product, store, quantity, final ``state`` and ``outcome``.

    Requests and decisions are deduplicated, so redelivered messages consume no stock. The outcome is
    ``not_quoted``, ``undecided``, ``declined``, or the settlement outcome. ``keep`` lists the other columns
    of :func:`build_decided_orders` to retain, since Spark can't prune columns through settlement.
    """
    decided = build_decided_orders(requests, decisions, market)
    decided = decided.select(*keep, *STOCK_KEY, "quantity", "state", "decision_seq")
    # Sorting by state clusters the approved claims into their own pages, so settlement can skip the rest.
    decided, row_count = materialize_counted(decided.sortWithinPartitions("state"))
    state = F.col("state")
    outcome = (
        F.when(state == CREATED, "not_quoted")
        .when(state == PENDING, "undecided")
        .when(state == DECLINED, "declined")
        .otherwise(F.col("outcome"))
    )
    return settle(decided, stock, ["decision_seq"], row_count).withColumn(
        "outcome", outcome
    )
