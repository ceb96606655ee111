"""Order queue client: send logged requests, then send decisions built from the worker's replies.

Messages are written as JSON Lines to the ``requests`` and ``decisions`` tables, which the worker consumes.
Each line is one queue message with its ``seq``, its ``task``, a ``sent_at`` timestamp in microseconds, and
the order in ``body``. The files are gzipped because the lines are highly repetitive.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopfare.functions.messages import amend_message, encode_order
from hopfare.functions.times import DAY, period_index
from hopfare.operators.lifecycle import is_valid_decision
from hopfare.operators.messages import initialize_orders
from hopfare.operators.skew import rows_per_key_bound
from hopfare.operators.timeline import as_of_join, running_max
from hopfare.runtime import run_concurrently, materialize, union_all
from hopfare.sources.stored import OutputFolder
from hopfare.states import QUOTE_TASK, SETTLE_TASK
from hopfare.streaming.inputs import stream_latest_commit
from hopfare.streaming.runner import for_each_version
from hopfare.streaming.worker import MESSAGE_CODEC, WORKER_OUTCOMES_SCHEMA

LINE_CODEC = "gzip"
QUEUE_LINE_SCHEMA = "seq bigint, task string, sent_at bigint, body string"
RECEIVED_QUOTES_SCHEMA = "id string, seq bigint, received_at timestamp, price decimal(38,2), reply string, day bigint"
UNSENT_DECISIONS_SCHEMA = (
    "seq bigint, id string, state string, decided_at timestamp, reason string"
)


def stream_sent_messages(output: OutputFolder) -> DataFrame:
    """Stream the client's latest batch for each task type as queue messages."""
    folders = map(output.path, ["requests", "decisions"])
    lines = union_all(stream_latest_commit(output.spark, folder) for folder in folders)
    messages = lines.select(
        F.inline(F.array(F.from_json("value", QUEUE_LINE_SCHEMA, {"mode": "FAILFAST"})))
    )
    return messages.select(
        "seq", F.timestamp_micros("sent_at").alias("received_at"), "task", "body"
    )


def start_requesting(requests: DataFrame, output: OutputFolder) -> StreamingQuery:
    """Send each request as a quote message for a new order."""
    lines = initialize_orders(requests).select(
        _to_json_line(QUOTE_TASK, "received_at", encode_order())
    )
    requests_table = output.lines("requests", LINE_CODEC)
    return for_each_version(
        lines, requests_table.append, _checkpoint_output(output, "requests"), None
    )


class ReceivedQuoteStore:
    """Stores the worker's replies in the ``received_quotes`` table for lookup by order ID.

    Replies are counted on write, so decision batches don't need to scan them for hot keys.
    """

    def __init__(self, output: OutputFolder):
        layout = {
            "keys": ["id", "seq"],
            "lookup_by": ["id"],
            "compression": MESSAGE_CODEC,
        }
        self._output = output
        self._table = output.table("received_quotes", RECEIVED_QUOTES_SCHEMA, **layout)
        # Rows from a previous run were not counted, so their upper bound is unknown.
        self._per_order = 0 if self._table.version is None else math.inf

    def catch_up(self) -> None:
        """Upsert the replies that the worker has produced since the last call."""
        outcomes_table = self._output.table("outcomes", WORKER_OUTCOMES_SCHEMA)
        for version in outcomes_table.versions_after(self._table.version):
            replies = outcomes_table.added_in(version).where(
                "id IS NOT NULL AND reply IS NOT NULL"
            )
            replies = replies.withColumn("day", period_index("received_at", DAY))
            observation = Observation()
            max_rows_per_order = rows_per_key_bound(["id"]).alias("per_order")
            self._table.upsert(
                replies.observe(observation, max_rows_per_order), version
            )
            self._per_order += observation.get["per_order"]

    def open_to(self, decisions: DataFrame) -> tuple[DataFrame, float]:
        """Return candidate quotes for ``decisions`` and an upper bound on their combined rows per order."""
        last_day, max_rows_per_order = decisions.agg(
            F.max(period_index("decided_at", DAY)), rows_per_key_bound(["id"])
        ).first()
        # Unlike a timestamp in Spark's default encoding, a day number supports predicate pushdown.
        day_filter = F.isnull("day") | (F.col("day") <= last_day)
        return (
            self._table.candidates(decisions).where(day_filter),
            self._per_order + max_rows_per_order,
        )


def build_decision_messages(
    decisions: DataFrame, quotes: DataFrame, max_rows_per_order: float = math.inf
) -> DataFrame:
    """Add each decision's message ``body``, or the ``reason`` it cannot be sent.

    Each decision is matched to its order's highest-``seq`` quote requested as of ``decided_at``.
    The body is that quote's reply with the decision's state, so settlement uses the quoted terms.
    ``max_rows_per_order`` is an upper bound on one order's quotes and decisions combined, if known.
    """
    offer = F.struct("seq", "price", "reply").alias("offer")
    offers = quotes.select("id", "seq", F.col("received_at").alias("decided_at"), offer)
    latest_offer = running_max("offer")
    joined_df = as_of_join(
        decisions,
        offers,
        ["id"],
        "decided_at",
        "seq",
        max_rows_per_order,
        quote=latest_offer,
    )
    body = amend_message(F.col("quote.reply"), F.col("quote.price"), F.col("state"))
    reason = F.when(~is_valid_decision(), "unreadable_state").when(
        F.isnull("quote"), "no_quote"
    )
    return joined_df.withColumns(
        {"body": F.when(is_valid_decision(), body), "reason": reason}
    ).drop("quote")


def start_deciding(
    decisions: DataFrame, output: OutputFolder, quotes: ReceivedQuoteStore | None = None
) -> StreamingQuery:
    """Send decisions for the quotes produced so far; see :func:`build_decision_messages`.

    The worker's replies are first loaded into ``quotes``, which all calls in a run should share.
    Decisions that cannot be sent are written to ``unsent_decisions``.
    """
    quotes = quotes or ReceivedQuoteStore(output)
    quotes.catch_up()
    sent_table = output.lines("decisions", LINE_CODEC)
    unsent_table = output.table("unsent_decisions", UNSENT_DECISIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        messages = build_decision_messages(batch_df, *quotes.open_to(batch_df))
        # Only unsent decisions need the id column; sent ones carry it in the body.
        unsent_id = F.when(F.isnotnull("reason"), F.col("id"))
        messages = materialize(messages.withColumn("id", unsent_id), MESSAGE_CODEC)
        lines = messages.where("reason IS NULL").select(
            _to_json_line(SETTLE_TASK, "decided_at", F.col("body"))
        )
        run_concurrently(
            output.spark,
            lambda: sent_table.append(lines, version),
            lambda: unsent_table.append(messages.where("reason IS NOT NULL"), version),
        )

    events = decisions.select("seq", "id", "state", "decided_at")
    return for_each_version(
        events, process_batch, _checkpoint_output(output, "decisions"), None
    )


def _to_json_line(task: str, sent_at_col: str, body: Column) -> Column:
    fields = [
        F.lit(task).alias("task"),
        F.unix_micros(sent_at_col).alias("sent_at"),
        body.alias("body"),
    ]
    return F.to_json(F.struct("seq", *fields)).alias("value")


def _checkpoint_output(output: OutputFolder, stream_name: str) -> OutputFolder:
    """Return the folder for a client stream's checkpoint, separate from the worker's."""
    return OutputFolder(output.spark, output.path(f"_client/{stream_name}"))
