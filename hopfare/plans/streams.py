"""Streaming jobs. Each processes all available input, stops, and returns its result table.

With ``inbox``, a job streams the Parquet files that arrive in ``<inbox>/<table>``, and rerunning it
with the same ``output`` resumes from its checkpoint. If ``interval`` is also set, such as
``"30 seconds"``, it runs continuously. Without an inbox it replays the logs stored in ``source``, and
later runs process only the newly appended rows.

When ``inbox_format`` is ``lines``, queue messages are read as JSON Lines from
``<inbox>/queue_messages/<task>``. ``stored`` is an output folder of the merge jobs and of
``landmark_hops``; if set, quoting uses its tables instead of the source tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.plans.inputs import load_hop_table, make_marketplace_loader
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables
from hopfare.streaming.aggregates import (
    start_first_deliveries,
    start_order_status,
    start_store_demand,
)
from hopfare.streaming.cache import start_cache_upsert
from hopfare.streaming.client import (
    LINE_CODEC,
    ReceivedQuoteStore,
    stream_sent_messages,
    start_deciding,
    start_requesting,
)
from hopfare.streaming.dashboard import build_operations_log, start_dashboard
from hopfare.streaming.inputs import (
    ARRIVAL_TIMES,
    follow,
    stream_json_messages,
    replay_logs,
)
from hopfare.streaming.live_quoting import start_live_quoting
from hopfare.streaming.matching import start_decision_matching, start_timeout_watch
from hopfare.streaming.runner import StreamJob
from hopfare.streaming.settlement import start_settlement, start_stock_alerts
from hopfare.streaming.visits import start_visits
from hopfare.streaming.worker import (
    MESSAGE_CODEC,
    start_intake,
    start_quoting,
    start_worker,
)


class _StreamContext:
    """Input and output configuration for one run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        inbox: str | None,
        interval: str | None,
        inbox_format: str = "parquet",
    ):
        if inbox_format not in ("parquet", "lines"):
            raise ValueError(
                f"inbox_format must be parquet or lines, not {inbox_format}"
            )
        if interval and not inbox:
            raise ValueError("An interval needs an inbox to follow")
        self.tables = Tables(spark, source)
        self._output = OutputFolder(spark, output)
        self._inbox = inbox
        self._interval = interval
        self._as_lines = inbox_format == "lines"

    def run(
        self, start: Callable[..., StreamJob], *logs: str, by_seq: bool = False
    ) -> DataFrame:
        """Run the job on one stream per log. Replay in ``seq`` order if ``by_seq``, else by arrival time."""
        spark = self.tables.spark
        if self._inbox and self._as_lines:
            stream_groups = [
                [stream_json_messages(spark, f"{self._inbox}/{log}") for log in logs]
            ]
        elif self._inbox:
            stream_groups = [
                [follow(spark, f"{self._inbox}/{log}", log) for log in logs]
            ]
        else:
            stream_groups = replay_logs(
                {log: self.tables[log] for log in logs},
                {
                    log: F.col("seq") if by_seq else F.unix_micros(ARRIVAL_TIMES[log])
                    for log in logs
                },
                sum(map(self.tables.size, logs)),
                self._output.path("_replay/logs"),
            )
        for streams in stream_groups:
            job = start(*streams, output=self._output, interval=self._interval)
            job.query.awaitTermination()
        return job.read()


def stream_order_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    inbox_format: str = "parquet",
) -> DataFrame:
    """Ingest valid messages as typed rows, quarantine the rest, and return each message's verdict."""
    ctx = _StreamContext(spark, source, output, inbox, interval, inbox_format)
    return ctx.run(start_intake, "queue_messages").select(
        "seq", "id", "day", "verdict", "late"
    )


def stream_quotes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Quote requests as they arrive. The road graph is fixed per run; other master data is refreshed."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    start = partial(
        start_quoting, current_market=make_marketplace_loader(ctx.tables, stored)
    )
    return ctx.run(start, "order_requests").select(
        "seq", "id", "quote_status", "state", "price"
    )


def stream_order_worker(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    inbox_format: str = "parquet",
    stored: str | None = None,
) -> DataFrame:
    """Run the worker: route each queued message to quoting or to settlement."""
    ctx = _StreamContext(spark, source, output, inbox, interval, inbox_format)
    load_marketplace = make_marketplace_loader(ctx.tables, stored)
    start = partial(
        start_worker, current_market=load_marketplace, stock=ctx.tables["stock"]
    )
    outcomes = ctx.run(start, "queue_messages", by_seq=True)
    return outcomes.select(
        "seq", "task", "id", "outcome", "state", "price", "stock_after"
    )


def stream_live_quoting(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the cache log into stored customers, stores and products, and use them to quote requests.

    Each request uses the prices, fees and addresses as of its arrival time. The road graph is fixed,
    and hop counts from a neighborhood are computed lazily, when a quote first needs a store in it.
    """
    ctx = _StreamContext(spark, source, output, inbox, interval)
    initial_tables = {
        name: ctx.tables[name] for name in ("app_users", "stores", "products")
    }
    start = partial(
        start_live_quoting, opening=initial_tables, hops=load_hop_table(ctx.tables)
    )
    quotes = ctx.run(start, "queue_messages", "cache_writes")
    return quotes.select("seq", "id", "quote_status", "hops", "price")


def stream_order_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the client and worker end to end over JSON Lines: request, reply, decision and settlement.

    The two alternate batch by batch. All requests are processed first, because ``seq`` order may differ
    from time order, so a decision could refer to any of them. Returns the outcome of every message sent;
    a decision's price comes from the quote reply that it sends back.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    load_marketplace = make_marketplace_loader(tables)
    # Open decisions first so that, if the logs are growing, no decision is read without its earlier requests.
    logs = {name: tables[name] for name in ("order_decisions", "order_requests")}
    start_decision_client = partial(start_deciding, quotes=ReceivedQuoteStore(folder))
    clients = {
        "order_requests": start_requesting,
        "order_decisions": start_decision_client,
    }
    start_job = partial(start_worker, output=folder, reply_codec=LINE_CODEC)
    for name, start_client in clients.items():
        replay_path = folder.path(f"_replay/{name}")
        size = tables.size(name)
        for [stream] in replay_logs(
            {name: logs[name]}, {name: F.col("seq")}, size, replay_path, MESSAGE_CODEC
        ):
            start_client(stream, folder).awaitTermination()
            outcomes = start_job(
                stream_sent_messages(folder), load_marketplace, tables["stock"]
            ).finish()
    price = F.coalesce("price", "claimed_price").alias("price")
    return outcomes.select(
        "task", "seq", "id", "outcome", "state", price, "stock_after"
    )


def stream_settlement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Settle decisions as they arrive, persisting stock levels across batches and restarts."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    start = partial(start_settlement, stock=ctx.tables["stock"])
    outcomes = ctx.run(start, "order_decisions", by_seq=True)
    return outcomes.select("seq", "id", "outcome", "state", "stock_after")


def stream_low_stock_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert when a stock level drops below ten units, and another when it reaches zero."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    start = partial(start_stock_alerts, stock=ctx.tables["stock"])
    return ctx.run(start, "order_decisions", by_seq=True)


def stream_first_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate decisions so that a redelivered message can't decrement stock twice."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_first_deliveries, "order_decisions", by_seq=True)


def stream_decisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each quote to the decisions made within ten minutes after it."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_decision_matching, "quote_replies", "order_decisions")


def stream_quote_timeouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join requests to their replies, and flag those with no reply within 60 seconds."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_timeout_watch, "order_requests", "quote_replies")


def stream_order_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each order's current state from its requests, replies and decisions."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(
        start_order_status, "order_requests", "quote_replies", "order_decisions"
    )


def stream_store_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate hourly demand per store. A late-arriving request updates its event-time hour."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_store_demand, "order_requests", by_seq=True)


def stream_customer_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each customer's requests with a 30-minute inactivity gap."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_visits, "order_requests", by_seq=True)


def stream_cache_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert lookup records from partial writes that may be duplicated or out of order."""
    ctx = _StreamContext(spark, source, output, inbox, interval)
    return ctx.run(start_cache_upsert, "cache_writes").drop("field_seqs")


def live_dashboard_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly dashboard metrics for queue traffic, settlement, stock and cache writes."""
    ctx = _StreamContext(spark, source, output, inbox, interval)

    def start(messages: DataFrame, cache_writes: DataFrame, **options) -> StreamJob:
        return start_dashboard(
            build_operations_log(messages, cache_writes), ctx.tables["stock"], **options
        )

    return ctx.run(start, "queue_messages", "cache_writes")
