"""Settle approved orders against stock.

An approved order is either allocated its full quantity from its store's stock of the product, or is
cancelled and consumes nothing. Settlement preserves the orders' other columns and adds an ``outcome``,
the first of these that applies:

``not_approved``        the state doesn't exactly match the approved state
``no_stock_row``        the store has no known quantity of the product
``invalid_quantity``    the quantity is null or not positive
``insufficient_stock``  the quantity exceeds the remaining stock; the state becomes cancelled
``fulfilled``           the quantity is deducted from stock

``stock_after`` is the stock remaining after the order for the last two outcomes, and null otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.queues import (
    balance_after_claim,
    is_claim_fulfillable,
    allocate_in_order,
)
from hopfare.operators.timeline import as_of_join, running_max
from hopfare.runtime import materialize, union_all
from hopfare.schemas import STOCK_KEY
from hopfare.states import APPROVED, CANCELLED


def is_approved() -> Column:
    return F.col("state").eqNullSafe(APPROVED)


def has_valid_quantity() -> Column:
    return F.expr("quantity IS NOT NULL AND quantity > 0")


def has_stock_key() -> Column:
    return F.expr("id_product IS NOT NULL AND id_store IS NOT NULL")


def is_fulfilled() -> Column:
    return F.col("outcome") == "fulfilled"


def is_cancelled() -> Column:
    return F.col("outcome") == "insufficient_stock"


def sum_quantity_where(condition: Column) -> Column:
    """Sum ``quantity`` over the rows in a group that match the condition, or return 0 if none match."""
    return F.sum(F.when(condition, F.col("quantity")).otherwise(0))


def select_stock_on_hand(stock: DataFrame) -> DataFrame:
    return stock.select(*STOCK_KEY, F.col("quantity").cast("bigint").alias("on_hand"))


def join_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``on_hand``, the stock level of each order's product at its store."""
    return orders.join(select_stock_on_hand(stock), STOCK_KEY, "left")


def with_outcome(orders: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``stock_after``, and update ``state``, based on each order's ``on_hand``."""
    outcome = (
        F.when(~is_approved(), "not_approved")
        .when(F.isnull("on_hand"), "no_stock_row")
        .when(~has_valid_quantity(), "invalid_quantity")
        .when(is_claim_fulfillable(), "fulfilled")
        .otherwise("insufficient_stock")
    )
    return orders.withColumn("outcome", outcome).withColumns(
        {
            "state": F.when(is_cancelled(), CANCELLED).otherwise(F.col("state")),
            "stock_after": F.when(
                is_fulfilled() | is_cancelled(), balance_after_claim()
            ),
        }
    )


def check_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Check each order against stock independently of all other orders."""
    return with_outcome(join_stock(orders, stock))


def settle(
    orders: DataFrame,
    stock: DataFrame,
    order_by: Sequence[str] = ("seq",),
    count: float = math.inf,
) -> DataFrame:
    """Settle all orders sequentially, sorted by ``order_by``. Duplicate orders are each settled.

    ``count`` is an upper bound on the orders per stock key, such as the total. Passing it can save a scan.
    """
    is_eligible = is_approved() & has_stock_key()
    allocated = allocate_in_order(
        orders.where(is_eligible),
        select_stock_on_hand(stock),
        STOCK_KEY,
        order_by,
        count,
    )
    return with_outcome(union_all([allocated, orders.where(~is_eligible)]))


def settle_claims(
    orders: DataFrame,
    stock: DataFrame,
    order_by: Sequence[str] = ("seq",),
    count: float = math.inf,
) -> DataFrame:
    """Like :func:`settle`, but return only the fulfilled and the cancelled orders."""
    claims = orders.where(is_approved() & has_stock_key() & has_valid_quantity())
    allocated = allocate_in_order(
        claims, select_stock_on_hand(stock), STOCK_KEY, order_by, count
    )
    return with_outcome(allocated.where(F.isnotnull("on_hand")))


def settle_parsed_messages(
    messages: DataFrame,
    stock: DataFrame,
    count: float = math.inf,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Settle parsed queue messages. Messages that failed to parse get the outcome ``malformed``.

    Columns that settlement doesn't need are dropped unless listed in ``keep``.
    """
    orders = messages.select(
        "seq", "task", "malformed", "id", *STOCK_KEY, "quantity", "state", *keep
    )
    outcome = F.when(F.col("malformed"), "malformed").otherwise(F.col("outcome"))
    return settle(orders, stock, count=count).withColumn("outcome", outcome)


def settle_with_stock_counts(
    orders: DataFrame, stock: DataFrame, stock_counts: DataFrame, at: str = "decided_at"
) -> DataFrame:
    """Settle orders in timestamp order, resetting the on-hand quantity at each stock count.

    ``stock_counts`` has the stock key, a unique ``seq``, ``written_at`` and the counted ``quantity``. On
    timestamp ties, counts precede orders, then the lower ``seq`` goes first. Each count starts a new
    queue, so the intervals between counts are settled independently.
    """
    is_eligible = is_approved() & has_stock_key()
    count_version = F.struct("written_at", "seq").alias("stamp")
    count_events = stock_counts.select(
        *STOCK_KEY, "seq", F.col("written_at").alias(at), count_version
    )
    claims = as_of_join(
        orders.where(is_eligible),
        count_events,
        STOCK_KEY,
        at,
        "seq",
        count=running_max("stamp"),
    )
    interval_id = F.coalesce(F.col("count.seq").cast("string"), F.lit("opening"))
    claims = materialize(claims.withColumn("stretch", interval_id).drop("count"))

    counted_balances = stock_counts.selectExpr(
        *STOCK_KEY, "quantity AS on_hand", "string(seq) AS stretch"
    )
    opening_balances = counted_balances.unionByName(
        select_stock_on_hand(stock).withColumn("stretch", F.lit("opening"))
    )
    allocated = allocate_in_order(
        claims, opening_balances, [*STOCK_KEY, "stretch"], [at, "seq"]
    )
    return with_outcome(
        union_all([allocated.drop("stretch"), orders.where(~is_eligible)])
    )


def compute_remaining_stock(settled: DataFrame) -> DataFrame:
    """Return the remaining ``quantity`` for each stock key with at least one fulfilled order."""
    fulfilled_by_key = settled.where(is_fulfilled()).groupBy(*STOCK_KEY)
    return fulfilled_by_key.agg(F.min("stock_after").alias("quantity"))


def compute_closing_stock(stock: DataFrame, settled: DataFrame) -> DataFrame:
    """Return every stock row with its settlement totals and closing ``quantity``."""
    totals = {
        "units_taken": sum_quantity_where(is_fulfilled()),
        "fulfilled_orders": F.count_if(is_fulfilled()),
        "cancelled_orders": F.count_if(is_cancelled()),
    }
    movements = (
        settled.where(is_fulfilled() | is_cancelled())
        .groupBy(*STOCK_KEY)
        .agg(*[total.alias(name) for name, total in totals.items()])
    )
    return (
        stock.withColumnRenamed("quantity", "opening_quantity")
        .join(movements, STOCK_KEY, "left")
        .fillna(0, list(totals))
        .withColumn("quantity", F.col("opening_quantity") - F.col("units_taken"))
    )
