"""Reconcile the prices claimed in customer approvals against the quoted prices.

Settlement does not validate a message's price. This module assigns each fulfilled message a ``verdict``,
the first of these that applies:

``unquoted``  no earlier message with the same id was priced
``altered``   the customer, store, product or quantity differs from the latest such quote
``no_price``  the claimed price is missing or unparseable
``under``, ``over``, ``matches``  how the claimed price compares with the quoted price
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.operators.lifecycle import ORDER_DETAIL_COLUMNS
from hopfare.operators.quoting import Marketplace, is_priced, price_orders
from hopfare.operators.settlement import settle_claims, is_fulfilled
from hopfare.operators.timeline import as_of_join, running_max
from hopfare.runtime import (
    run_concurrently,
    materialize,
    materialize_counted,
    union_all,
)
from hopfare.states import QUOTE_TASK, SETTLE_TASK


def reconcile_prices(
    parsed: DataFrame, stock: DataFrame, market: Marketplace
) -> DataFrame:
    """Quote and settle parsed messages, and check the fulfilled ones with :func:`check_claimed_prices`."""
    spark = parsed.sparkSession
    columns = ["seq", "id", *ORDER_DETAIL_COLUMNS, "price"]
    task = F.col("task")
    messages, message_count = materialize_counted(
        parsed.select(task, "state", *columns)
    )

    def build_quotes() -> DataFrame:
        priced = price_orders(messages.where(task == QUOTE_TASK), market)
        return materialize(priced.where(is_priced()).select(*columns))

    def build_claims() -> DataFrame:
        settled = settle_claims(
            messages.where(task == SETTLE_TASK), stock, count=message_count
        )
        return materialize(settled.where(is_fulfilled()).select(*columns))

    return check_claimed_prices(*run_concurrently(spark, build_claims, build_quotes))


def check_claimed_prices(claims: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``quote_seq``, ``quoted_price``, ``difference`` and ``verdict`` to each claim.

    Both inputs have ``seq``, ``id``, the order detail columns and ``price``. The claim's price is renamed to
    ``claimed_price``. The as-of join sorts both sides together, avoiding many-to-many fan-out on repeated ids.
    ``difference`` is the claimed price minus the quoted price, or null on overflow.
    """
    quote_struct = F.struct("seq", "price", *ORDER_DETAIL_COLUMNS).alias("offer")
    quote_history = quotes.where("id IS NOT NULL").select("id", "seq", quote_struct)
    claims_with_id = claims.where("id IS NOT NULL")
    claims_without_id = claims.where("id IS NULL")
    joined = as_of_join(
        claims_with_id, quote_history, ["id"], "seq", "seq", quote=running_max("offer")
    )

    claimed_price = F.col("claimed_price")
    quoted_price = F.col("quote.price")
    details_match = F.expr(
        " AND ".join(f"{name} <=> quote.{name}" for name in ORDER_DETAIL_COLUMNS)
    )
    verdict = (
        F.when(F.isnull("quote"), "unquoted")
        .when(~details_match, "altered")
        .when(claimed_price.isNull(), "no_price")
        .when(claimed_price < quoted_price, "under")
        .when(claimed_price > quoted_price, "over")
        .otherwise("matches")
    )
    result_columns = {
        "quote_seq": F.col("quote.seq"),
        "quoted_price": quoted_price,
        "difference": F.try_subtract(claimed_price, quoted_price),
        "verdict": verdict,
    }
    all_claims = union_all([joined, claims_without_id]).withColumnRenamed(
        "price", "claimed_price"
    )
    return all_claims.withColumns(result_columns).drop("quote")
