"""Jobs that settle orders against stock and report on stock levels and stockouts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.functions.times import start_of_day, utc_day
from hopfare.operators.cache import extract_stock_counts
from hopfare.operators.messages import has_known_task, parse_messages
from hopfare.operators.reconciliation import reconcile_prices
from hopfare.operators.settlement import (
    check_stock,
    compute_closing_stock,
    has_valid_quantity,
    is_approved,
    settle,
    settle_with_stock_counts,
    settle_claims,
    settle_parsed_messages,
)
from hopfare.operators.sourcing import reroute_cancelled
from hopfare.operators.stock_reports import (
    CLAIM_COLUMNS,
    build_daily_ledger,
    find_late_claims,
    compute_queue_positions,
    compute_redelivery_impact,
    compute_restock_needs,
    summarize_stockouts,
)
from hopfare.plans.inputs import marketplace
from hopfare.runtime import run_concurrently, materialize, repartition_to_cores
from hopfare.schemas import SCHEMAS, STOCK_KEY
from hopfare.sources.stored import OutputFolder, StoredTable
from hopfare.sources.tables import Tables
from hopfare.states import SETTLE_TASK

LEDGER = (
    "id_product string, id_store string, day date, opening_quantity bigint,"
    " closing_quantity bigint, fulfilled_orders bigint, cancelled_orders bigint, last_seq bigint"
)


def _init_stock_table(tables: Tables, folder: OutputFolder) -> StoredTable:
    return folder.table("stock", SCHEMAS["stock"], keys=STOCK_KEY).create(
        tables["stock"]
    )


def settle_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Settle all decisions in arrival order and overwrite ``settled_orders`` with the outcomes."""
    tables = Tables(spark, source)
    order_columns = ["seq", "id", *STOCK_KEY, "quantity"]
    settled = settle(
        tables["order_decisions"].select(*order_columns, "state"), tables["stock"]
    )
    outcomes = settled.select(*order_columns, "outcome", "state", "stock_after")
    return OutputFolder(spark, output).publish("settled_orders", outcomes)


def settle_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    messages: str | None = None,
    stock: str | None = None,
) -> DataFrame:
    """Settle the queued decisions and overwrite ``outcomes``, ``stock`` and ``quarantine``.

    ``messages`` and ``stock`` override the default input paths under ``source``. The input stock is
    never modified, so a rerun starts from the same quantities.
    """
    tables = Tables(spark, source, queue_messages=messages, stock=stock)
    folder = OutputFolder(spark, output)
    opening_stock = tables["stock"]
    parsed = parse_messages(
        repartition_to_cores(
            tables["queue_messages"].where(F.col("task") == SETTLE_TASK)
        )
    )
    parsed = materialize(
        parsed.withColumn("body", F.when(F.col("malformed"), F.col("body")))
    )
    outcomes, _ = run_concurrently(
        spark,
        lambda: folder.publish(
            "outcomes", settle_parsed_messages(parsed, opening_stock)
        ),
        lambda: folder.publish(
            "quarantine", parsed.where("malformed").select("seq", "body")
        ),
    )
    folder.table("stock", opening_stock.schema).replace(
        compute_closing_stock(opening_stock, outcomes)
    )
    return outcomes.select("seq", "id", "outcome", "state", "stock_after")


def closing_stock(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Settle all decisions, merge the closing quantities into ``stock`` and return each row's movements.

    The merge sets absolute quantities rather than decrementing them, so reruns are idempotent.
    """
    tables = Tables(spark, source)
    opening_stock = tables["stock"]
    claims = tables["order_decisions"].select(*CLAIM_COLUMNS)
    stock_table, closing_balances = run_concurrently(
        spark,
        lambda: _init_stock_table(tables, OutputFolder(spark, output)),
        lambda: materialize(
            compute_closing_stock(opening_stock, settle_claims(claims, opening_stock))
        ),
    )
    stock_table.merge(closing_balances.select(*opening_stock.columns))
    return closing_balances.drop("quantity").join(stock_table.read(), STOCK_KEY)


def settle_days(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Incrementally settle unprocessed UTC days through ``last_day`` and return the full ledger.

    Each run makes one commit to ``ledger``, versioned by its last day, and ``stock`` gets the same
    version once the closing quantities are merged. If a run fails between the two commits, the next run
    completes it. Days after the latest decision stay open. A settled day is never reprocessed: its
    late-arriving approvals are written to ``late_decisions`` instead.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    ledger = folder.table("ledger", LEDGER, partition_by=["day"])
    stock = _init_stock_table(tables, folder)

    def sync_stock_from_ledger() -> None:
        closing_quantity = F.max_by("closing_quantity", "day").alias("quantity")
        for version in ledger.versions_after(stock.version):
            stock.upsert(
                ledger.added_in(version).groupBy(*STOCK_KEY).agg(closing_quantity),
                version,
            )

    sync_stock_from_ledger()
    pending = tables["order_decisions"]
    decided_at = F.col("decided_at")
    closed_day_decisions = pending.limit(0)
    if ledger.version is not None:
        is_open = decided_at >= start_of_day(date.fromordinal(ledger.version + 1))
        closed_day_decisions = pending.where(~is_open)
        pending = pending.where(is_open)
    folder.publish(
        "late_decisions",
        find_late_claims(closed_day_decisions, stock.read(), ledger.read()),
    )
    if last_day is not None:
        pending = pending.where(decided_at < start_of_day(last_day + timedelta(1)))
    latest_day = _get_latest_decision_day(pending)
    if latest_day is not None:
        entries = build_daily_ledger(pending, stock.read()).hint("rebalance", "day")
        ledger.append(entries, latest_day.toordinal())
        sync_stock_from_ledger()
    return ledger.read().drop("last_seq")


def _get_latest_decision_day(decisions: DataFrame) -> date | None:
    return decisions.agg(utc_day(F.max("decided_at"))).first()[0]


def incremental_daily_settlement(
    spark: SparkSession, source: str, output: str | None = None, recent_days: int = 7
) -> DataFrame:
    """Update the daily ledger in two runs: a backfill, then the last ``recent_days`` days."""
    folder = OutputFolder(spark, output).folder
    latest_day = _get_latest_decision_day(Tables(spark, source)["order_decisions"])
    if latest_day is not None:
        settle_days(spark, source, folder, latest_day - timedelta(recent_days))
    return settle_days(spark, source, folder, latest_day)


def settle_with_recounts(spark: SparkSession, source: str) -> DataFrame:
    """Settle approved orders in event-time order, resetting quantities at each cached stock count."""
    tables = Tables(spark, source)
    orders = tables["order_decisions"].where(is_approved() & has_valid_quantity())
    counts = extract_stock_counts(tables["cache_writes"])
    settled = settle_with_stock_counts(
        orders.select("id", *CLAIM_COLUMNS, "decided_at"), tables["stock"], counts
    )
    return settled.select("seq", "id", "outcome", "stock_after")


def stock_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each approved order against the stored stock, independently of all other orders."""
    tables = Tables(spark, source)
    return check_stock(
        tables["order_decisions"].where(is_approved()), tables["stock"]
    ).selectExpr(
        "seq",
        "id",
        "on_hand",
        "if(outcome = 'fulfilled', 'available', outcome) AS outcome",
        "if(outcome = 'fulfilled', stock_after, NULL) AS remainder",
        "state",
    )


def arrival_rank(spark: SparkSession, source: str) -> DataFrame:
    """Return each approved order's position in the queue for its product and store."""
    return compute_queue_positions(Tables(spark, source)["order_decisions"])


def stockout_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the first stockout time, lost sales and unit shortfall for each product and store."""
    tables = Tables(spark, source)
    return summarize_stockouts(
        tables["order_decisions"], tables["stock"], tables["products"]
    )


def restock_plan(spark: SparkSession, source: str, days: int = 14) -> DataFrame:
    """Compute the units each store must order to cover ``days`` days at its trailing demand."""
    tables = Tables(spark, source)
    decisions = tables["order_decisions"]
    window_start = start_of_day(
        (_get_latest_decision_day(decisions) or date.max) - timedelta(days - 1)
    )
    return compute_restock_needs(
        decisions, tables["stock"], F.col("decided_at") >= window_start
    )


def redelivery_stock_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report the stock consumed by duplicate approvals and the orders cancelled as a result."""
    tables = Tables(spark, source)
    return compute_redelivery_impact(tables["order_decisions"], tables["stock"])


def reroute_cancelled_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest alternative store with enough stock for each order cancelled by a stockout."""
    tables = Tables(spark, source)
    return reroute_cancelled(
        tables["order_decisions"], tables["stock"], marketplace(tables)
    )


def reconcile_settled_prices(
    spark: SparkSession, source: str, messages: str | None = None
) -> DataFrame:
    """Reconcile each fulfilled message's claimed price against its quoted price.

    ``messages`` overrides the queue path, which defaults to ``source`` alongside the master tables.
    """
    tables = Tables(spark, source, queue_messages=messages)
    parsed = parse_messages(
        repartition_to_cores(tables["queue_messages"].where(has_known_task()))
    )
    return reconcile_prices(parsed, tables["stock"], marketplace(tables)).select(
        "seq",
        "id",
        "id_store",
        "claimed_price",
        "quote_seq",
        "quoted_price",
        "difference",
        "verdict",
    )
