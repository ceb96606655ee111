"""Streaming jobs that consume the order queue: intake, quoting, and the worker that quotes and settles."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.operators.messages import (
    initialize_orders,
    has_known_task,
    parse_messages,
    validate_messages,
)
from hopfare.operators.quoting import Marketplace, answer_messages, quote
from hopfare.operators.settlement import settle_parsed_messages
from hopfare.operators.skew import rows_per_key_bound
from hopfare.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)
from hopfare.schemas import STOCK_KEY
from hopfare.sources.stored import OutputFolder
from hopfare.states import QUOTE_TASK, SETTLE_TASK
from hopfare.streaming.inputs import with_seq
from hopfare.streaming.runner import StreamJob, for_each_version
from hopfare.streaming.settlement import VersionedStockTable, batch_stats_exprs

ACCEPTED_MESSAGES_SCHEMA = (
    "seq bigint, received_at timestamp, task string, id string, date timestamp, id_user string,"
    " id_store string, id_product string, quantity int, state string, price decimal(38,2),"
    " late boolean, day date"
)
REJECTED_MESSAGES_SCHEMA = (
    "seq bigint, received_at timestamp, task string, body string, id string, verdict string,"
    " late boolean, day date"
)
QUOTES_SCHEMA = (
    "seq bigint, id string, quote_status string, state string, hops int,"
    " base_price decimal(38,2), delivery_fee decimal(38,2), price decimal(38,2)"
)
WORKER_OUTCOMES_SCHEMA = (
    "seq bigint, received_at timestamp, task string, id string, id_product string, id_store string,"
    " outcome string, state string, price decimal(38,2), claimed_price decimal(38,2),"
    " stock_after bigint, reply string"
)
QUARANTINE_SCHEMA = (
    "seq bigint, received_at timestamp, task string, body string, reason string"
)

# Full messages are mostly repetitive text, which this codec compresses far better than Parquet's default.
MESSAGE_CODEC = "zstd"


def start_intake(
    messages: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Write valid messages to ``orders`` as typed rows partitioned by day, and the rest to ``quarantine``."""
    orders = output.table("orders", ACCEPTED_MESSAGES_SCHEMA, partition_by=["day"])
    quarantine = output.table("quarantine", REJECTED_MESSAGES_SCHEMA)

    def write_batch(batch: DataFrame, version: int) -> None:
        validated = materialize(with_seq(batch, version))
        run_concurrently(
            output.spark,
            lambda: orders.append(validated.where("verdict = 'accepted'"), version),
            lambda: quarantine.append(
                validated.where("verdict <> 'accepted'"), version
            ),
        )

    def read_output() -> DataFrame:
        return union_all(
            [orders.read().withColumn("verdict", F.lit("accepted")), quarantine.read()]
        )

    stream = validate_messages(parse_messages(messages))
    return StreamJob(
        for_each_version(stream, write_batch, output, interval), read_output
    )


def start_quoting(
    requests: DataFrame,
    current_market: Callable[[], Marketplace],
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Append a quote for each request to ``quotes``.

    ``current_market`` is called for every micro-batch, so new prices, customers and stores take
    effect without a restart.
    """
    quotes = output.table("quotes", QUOTES_SCHEMA)

    def write_batch(batch: DataFrame, version: int) -> None:
        quotes.append(quote(initialize_orders(batch), current_market()), version)

    return StreamJob(
        for_each_version(requests, write_batch, output, interval), quotes.read
    )


def start_worker(
    messages: DataFrame,
    current_market: Callable[[], Marketplace],
    stock: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    reply_codec: str | None = None,
) -> StreamJob:
    """Process both quote and settle messages from the queue.

    Every message gets a row in ``outcomes``. Quotes are also written to ``replies`` as JSON, settlement
    updates ``stock``, and malformed messages and unknown tasks are routed to ``quarantine``.
    Only decisions have to arrive in ``seq`` order. ``reply_codec`` sets the compression of the reply files.
    """
    stock_table = VersionedStockTable(output, stock)
    replies = output.lines("replies", reply_codec)
    outcomes = output.table(
        "outcomes", WORKER_OUTCOMES_SCHEMA, compression=MESSAGE_CODEC
    )
    quarantine = output.table("quarantine", QUARANTINE_SCHEMA)
    task = F.col("task")
    is_known_task = has_known_task()
    reason = F.when(~is_known_task, "unknown_task").when(
        F.col("malformed"), "malformed"
    )
    retained_body = F.when((task == QUOTE_TASK) | reason.isNotNull(), F.col("body"))

    def quote_requests(parsed: DataFrame) -> DataFrame:
        quotes = answer_messages(parsed.where(task == QUOTE_TASK), current_market())
        return quotes.withColumnRenamed("quote_status", "outcome")

    def settle_decisions(parsed: DataFrame, version: int, count: int) -> DataFrame:
        decisions = parsed.where(task == SETTLE_TASK)
        passthrough_cols = ["received_at", F.col("price").alias("claimed_price")]
        return settle_parsed_messages(
            decisions, stock_table.before(version, decisions), count, passthrough_cols
        )

    def write_batch(batch: DataFrame, version: int) -> None:
        parsed, metrics = materialize_with_metrics(
            with_seq(batch, version)
            .withColumns({"body": retained_body, "reason": reason})
            .drop("date"),
            MESSAGE_CODEC,
            requests=F.count_if(task == QUOTE_TASK),
            refusals=F.count("reason"),
            longest_queue=rows_per_key_bound(STOCK_KEY),
            **batch_stats_exprs(F.when(task == SETTLE_TASK, F.col("seq"))),
        )
        request_count, rejected_count, max_rows_per_key = map(
            metrics.pop, ["requests", "refusals", "longest_queue"]
        )
        # Skip reading the master tables if the batch has no requests, and the stock table if it has no decisions.
        steps = [partial(quote_requests, parsed)] if request_count else []
        if decision_count := stock_table.admit(version, **metrics):
            steps.append(
                partial(
                    settle_decisions,
                    parsed,
                    version,
                    min(decision_count, max_rows_per_key),
                )
            )
        rejected = (
            parsed.where("reason IS NOT NULL") if rejected_count else parsed.limit(0)
        )
        unknown_tasks = rejected.where(~is_known_task).select(
            "seq", "received_at", task, "id", reason.alias("outcome")
        )
        batch_outcomes = union_all(
            [*run_concurrently(output.spark, *steps), unknown_tasks]
        )
        committed = outcomes.append(batch_outcomes, version).added_in(version)
        reply_lines = committed.where("reply IS NOT NULL").selectExpr("reply AS value")
        # The first batch creates both tables. Later batches skip a table if they have no rows for it.
        writes = [
            partial(table.append, df, version)
            for table, df, count in [
                (replies, reply_lines, request_count),
                (quarantine, rejected, rejected_count),
            ]
            if count or table.version is None
        ]
        if decision_count:
            writes.append(partial(stock_table.record, version, committed))
        run_concurrently(output.spark, *writes)

    stream = parse_messages(messages)
    return StreamJob(
        for_each_version(stream, write_batch, output, interval), outcomes.read
    )
