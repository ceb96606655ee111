"""Maintain the operations dashboard tables: hourly queue and cache metrics, and current stock levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.cache import get_key_part
from hopfare.functions.times import utc_hour
from hopfare.operators.cache import extract_stock_counts
from hopfare.operators.messages import parse_messages, validate_messages
from hopfare.operators.settlement import (
    is_approved,
    settle_with_stock_counts,
    is_fulfilled,
)
from hopfare.runtime import run_concurrently, materialize, union_all
from hopfare.schemas import STOCK_KEY
from hopfare.sources.stored import OutputFolder
from hopfare.states import APPROVED, DECLINED, QUOTE_TASK, SETTLE_TASK
from hopfare.streaming.runner import StreamJob, for_each_version
from hopfare.streaming.settlement import LOW_STOCK_THRESHOLD, VersionedStockTable

# SQL expressions for what each message, settled order and cache write adds to the hourly metrics.
MESSAGE_METRICS = {
    "messages": "true",
    "quote_requests": f"task = '{QUOTE_TASK}'",
    "approvals": f"task = '{SETTLE_TASK}' AND state = '{APPROVED}'",
    "declines": f"task = '{SETTLE_TASK}' AND state = '{DECLINED}'",
    "faulty_messages": "verdict <> 'accepted'",
    "late_messages": "late",
}
ORDER_METRICS = {
    "fulfilled_orders": "outcome = 'fulfilled'",
    "cancelled_orders": "outcome = 'insufficient_stock'",
    "units_sold": "on_hand - stock_after",
    "stock_rows_turned_low": f"on_hand >= {LOW_STOCK_THRESHOLD} AND stock_after < {LOW_STOCK_THRESHOLD}",
    "stock_rows_emptied": "on_hand > 0 AND stock_after = 0",
}
CACHE_METRICS = {
    "cache_writes": "true",
    "stock_writes": "entity = 'stock'",
    "tariff_writes": "entity IN ('product', 'store')",
    "customer_writes": "entity = 'user'",
}
METRIC_NAMES = [*MESSAGE_METRICS, *ORDER_METRICS, *CACHE_METRICS]

STOCK_ORDERING_KEYS_SCHEMA = "id_product string, id_store string, stamp struct<at: timestamp, turn: int, seq: bigint>"


def build_operations_log(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Union queue messages and cache writes into one batch or streaming log with event time ``at``."""
    sources = [
        messages.selectExpr("*", "received_at AS at"),
        writes.selectExpr("*", "written_at AS at"),
    ]
    return union_all(sources)


def _select_hourly_metrics(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
    metric_cols = [
        F.expr(f"bigint({expression}) AS {name}")
        for name, expression in metrics.items()
    ]
    return df.select(utc_hour("at").alias("hour_start"), *metric_cols)


def _get_latest_stock_changes(
    settled_orders: DataFrame, counts: DataFrame, ordering_keys: DataFrame
) -> DataFrame:
    """Return each stock row's quantity after its last order or count, and its highest ``stamp`` so far."""
    sales = settled_orders.where(is_fulfilled()).select(
        *STOCK_KEY, _event_ordering_key("at", turn=1), "stock_after"
    )
    resets = counts.select(
        *STOCK_KEY, _event_ordering_key("written_at", turn=0), "quantity"
    )
    latest_aggs = [
        F.max_by("quantity", "stamp").alias("quantity"),
        F.max("stamp").alias("newest"),
    ]
    changes = resets.union(sales).groupBy(*STOCK_KEY).agg(*latest_aggs)
    return changes.join(ordering_keys, STOCK_KEY, "left").withColumn(
        "stamp", F.greatest("stamp", "newest")
    )


def _event_ordering_key(time_col: str, turn: int) -> Column:
    """Build the sort key for stock events: event time, then counts before orders, then ``seq``."""
    return F.struct(
        F.col(time_col).alias("at"), F.lit(turn).alias("turn"), "seq"
    ).alias("stamp")


def start_dashboard(
    events: DataFrame,
    stock: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``hourly`` and ``stock`` tables from the output of :func:`build_operations_log`.

    Fulfilled orders decrement stock, and stock counts written to the cache reset it. Redelivered writes
    are ignored. A count that arrives after a newer order or count has been applied to the same stock
    row is included in the metrics but does not reset the stock.
    """
    stock_table = VersionedStockTable(output, stock)
    applied_writes_table = output.table("applied_writes", "seq bigint", keys=["seq"])
    ordering_keys_table = output.table(
        "stock_clocks", STOCK_ORDERING_KEYS_SCHEMA, keys=STOCK_KEY
    )
    schema = ", ".join(
        ["hour_start timestamp", *[f"{name} bigint" for name in METRIC_NAMES]]
    )
    hourly_table = output.table("hourly", schema, keys=["hour_start"])
    metric_sums = [F.expr(f"ifnull(sum({name}), 0) AS {name}") for name in METRIC_NAMES]

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        messages = batch_df.where("cache_key IS NULL")
        writes = batch_df.where("cache_key IS NOT NULL")
        writes = materialize(
            writes.join(
                applied_writes_table.lookup(writes, version - 1), "seq", "left_anti"
            )
        )
        counts = extract_stock_counts(writes)
        orders = messages.where((F.col("task") == SETTLE_TASK) & is_approved())
        orders = orders.select("seq", "at", *STOCK_KEY, "quantity", "state")
        ordering_keys = materialize(
            ordering_keys_table.lookup(union_all([orders, counts]), version - 1)
        )
        is_stale = F.coalesce(
            _event_ordering_key("written_at", turn=0) < F.col("stamp"), F.lit(False)
        )
        counts = (
            counts.join(ordering_keys, STOCK_KEY, "left").where(~is_stale).drop("stamp")
        )
        opening_stock = stock_table.before(version, orders)
        settled_orders = materialize(
            settle_with_stock_counts(orders, opening_stock, counts, at="at")
        )

        distinct_writes = writes.select(
            "seq", "at", get_key_part("cache_key", 0).alias("entity")
        ).distinct()
        batch_metrics = [
            _select_hourly_metrics(messages, MESSAGE_METRICS),
            _select_hourly_metrics(settled_orders, ORDER_METRICS),
            _select_hourly_metrics(distinct_writes, CACHE_METRICS),
        ]
        existing_metrics = hourly_table.lookup(
            _select_hourly_metrics(batch_df, {}), version - 1
        )
        updated_metrics = (
            union_all([existing_metrics, *batch_metrics])
            .groupBy("hour_start")
            .agg(*metric_sums)
        )
        stock_changes = materialize(
            _get_latest_stock_changes(settled_orders, counts, ordering_keys)
        )
        run_concurrently(
            output.spark,
            lambda: hourly_table.upsert(updated_metrics, version),
            lambda: stock_table.table.upsert(stock_changes, version),
            lambda: ordering_keys_table.upsert(stock_changes, version),
            lambda: applied_writes_table.upsert(distinct_writes, version),
        )

    def read_hourly_metrics() -> DataFrame:
        return hourly_table.read().selectExpr(
            "*",
            "try_divide(approvals, approvals + declines) AS approval_rate",
            "try_divide(fulfilled_orders, fulfilled_orders + cancelled_orders) AS fill_rate",
        )

    validated_events = validate_messages(parse_messages(events)).drop("body")
    return StreamJob(
        for_each_version(validated_events, process_batch, output, interval),
        read_hourly_metrics,
    )
