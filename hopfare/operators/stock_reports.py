"""Stock contention reports: order queues, daily movements, stockouts and redelivered approvals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.money import base_price
from hopfare.functions.times import utc_day
from hopfare.operators.enrich import join_product
from hopfare.operators.settlement import (
    has_valid_quantity,
    is_approved,
    has_stock_key,
    settle_claims,
    sum_quantity_where,
    is_cancelled,
    is_fulfilled,
)
from hopfare.operators.timeline import Timeline, running_sum
from hopfare.runtime import materialize
from hopfare.schemas import STOCK_KEY

CLAIM_COLUMNS = ["seq", *STOCK_KEY, "quantity", "state"]


def compute_queue_positions(decisions: DataFrame) -> DataFrame:
    """Return each approved order's queue position per stock key and the units requested before it."""
    queued = decisions.where(is_approved() & has_stock_key()).select(
        "seq", *STOCK_KEY, "quantity"
    )
    queues = Timeline.of(queued, STOCK_KEY, ["seq"]).with_length("queue_length")
    running_totals = queues.with_earlier(
        orders=running_sum(F.lit(1)),
        units=running_sum(F.greatest("quantity", F.lit(0))),
    )
    return running_totals.rows.selectExpr(
        "seq",
        *STOCK_KEY,
        "ifnull(orders, 0) + 1 AS queue_position",
        "queue_length",
        "ifnull(units, 0) AS units_ahead",
    )


def build_daily_ledger(decisions: DataFrame, stock: DataFrame) -> DataFrame:
    """Settle claims in day order and aggregate stock movements per stock key and day with orders."""
    claims = decisions.select(*CLAIM_COLUMNS, utc_day("decided_at").alias("day"))
    return (
        settle_claims(claims, stock, ["day", "seq"])
        .groupBy(*STOCK_KEY, "day")
        .agg(
            F.max("on_hand").alias("opening_quantity"),
            F.min("stock_after").alias("closing_quantity"),
            F.count_if(is_fulfilled()).alias("fulfilled_orders"),
            F.count_if(is_cancelled()).alias("cancelled_orders"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_late_claims(
    decisions: DataFrame, stock: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Given decisions for closed days, return claims that arrived after their day's last settled claim."""
    last_seq_by_day = ledger.groupBy("day").agg(F.max("last_seq").alias("last_seq"))
    return (
        decisions.where(is_approved() & has_valid_quantity())
        .withColumn("day", utc_day("decided_at"))
        .join(F.broadcast(last_seq_by_day), "day", "left")
        .where("last_seq IS NULL OR seq > last_seq")
        .join(stock.where("quantity IS NOT NULL"), STOCK_KEY, "left_semi")
        .selectExpr(*decisions.columns, "'day_already_settled' AS reason")
    )


def summarize_stockouts(
    decisions: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first cancellation time and lost sales for each stock key with a cancelled order."""
    settled = materialize(
        settle_claims(decisions.select(*CLAIM_COLUMNS, "decided_at"), stock)
    )
    first_cancelled = F.min(F.struct("seq", "decided_at")).alias("first_cancelled")
    stockouts = materialize(
        settled.where(is_cancelled()).groupBy(*STOCK_KEY).agg(first_cancelled)
    )
    fulfilled_after_stockout = is_fulfilled() & (
        F.col("seq") > F.col("first_cancelled.seq")
    )
    # Group by a struct instead of the join keys so that AQE can still split skewed join partitions.
    report = (
        settled.join(stockouts, STOCK_KEY)
        .groupBy(F.struct(*STOCK_KEY).alias("stock_row"))
        .agg(
            F.min("first_cancelled.decided_at").alias("first_cancelled_at"),
            F.count_if(is_cancelled()).alias("cancelled_orders"),
            sum_quantity_where(is_cancelled()).alias("cancelled_units"),
            F.count_if(fulfilled_after_stockout).alias("fulfilled_afterwards"),
            (F.sum("quantity") - F.max("on_hand")).alias("units_short"),
        )
    )
    report = report.select("stock_row.*", *report.columns[1:])
    lost_value = base_price(F.col("unit_price"), F.col("cancelled_units")).alias(
        "lost_goods_value"
    )
    return join_product(report, products).select(*report.columns, lost_value)


def compute_restock_needs(
    decisions: DataFrame, stock: DataFrame, is_recent: Column
) -> DataFrame:
    """Return stock rows whose closing quantity is below the approved demand matching ``is_recent``.

    Cancelled orders count as demand, since sales alone would understate it for out-of-stock rows. A
    negative balance adds to the units to order, because settlement fulfills nothing until it is cleared.
    """
    return (
        settle_claims(
            decisions.select(*CLAIM_COLUMNS, is_recent.alias("recent")), stock
        )
        .groupBy(*STOCK_KEY)
        .agg(
            F.min("stock_after").alias("on_hand"),
            sum_quantity_where(F.col("recent")).alias("recent_demand"),
            sum_quantity_where(F.col("recent") & is_cancelled()).alias(
                "recent_lost_units"
            ),
        )
        .withColumn("units_to_order", F.col("recent_demand") - F.col("on_hand"))
        .where("recent_demand > 0 AND units_to_order > 0")
    )


def compute_redelivery_impact(decisions: DataFrame, stock: DataFrame) -> DataFrame:
    """Compare settlement with and without duplicate approvals for the affected stock keys."""
    known_stock = stock.where("quantity IS NOT NULL")
    claims = decisions.where(is_approved() & has_valid_quantity()).select(
        "id", *CLAIM_COLUMNS
    )
    claims = claims.join(known_stock, STOCK_KEY, "left_semi")
    first_claims = claims.groupBy("id").agg(F.min("seq").alias("seq"))
    first_claims = first_claims.selectExpr("seq", "false AS repeat")
    claims = materialize(
        claims.drop("id").join(first_claims, "seq", "left").fillna(True, "repeat")
    )

    affected_keys = claims.where("repeat").select(*STOCK_KEY).distinct()
    affected_stock = materialize(
        known_stock.join(affected_keys, STOCK_KEY, "left_semi")
    )
    claims = claims.join(affected_stock, STOCK_KEY, "left_semi")
    deduplicated = settle_claims(claims.where("NOT repeat"), affected_stock).select(
        "seq",
        is_fulfilled().alias("fits_without"),
        F.col("stock_after").alias("left_without"),
    )
    is_duplicate = F.col("repeat")
    return (
        settle_claims(claims, affected_stock)
        .join(deduplicated, "seq", "left")
        .groupBy(*STOCK_KEY)
        .agg(
            F.count_if(is_duplicate).alias("repeats"),
            sum_quantity_where(is_duplicate & is_fulfilled()).alias(
                "units_taken_again"
            ),
            F.min("stock_after").alias("closing_with_repeats"),
            F.coalesce(F.min("left_without"), F.max("on_hand")).alias(
                "closing_without_repeats"
            ),
            F.count_if(is_cancelled() & F.col("fits_without")).alias(
                "wrongly_cancelled"
            ),
        )
    )
