"""Join an order's events across streams: requests to replies, and replies to decisions.

A watermarked stream-stream join drops late rows, and its outer variant delays the most recent ones.
Events are therefore persisted in a history table, and each micro-batch is joined to the stored events
that have the same ids and fall on days within its join window.
"""

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hopfare.functions.times import DAY, MINUTE, millis_between, period_index
from hopfare.operators.lifecycle import is_valid_decision
from hopfare.operators.skew import with_join_hint, rows_per_key_bound
from hopfare.operators.waiting import TIMEOUT_SECONDS, flag_timeouts
from hopfare.runtime import materialize, materialize_counted, union_all
from hopfare.sources.stored import OutputFolder
from hopfare.streaming.runner import StreamJob, for_each_version

# Maximum delay between a quote and a matching decision.
QUOTE_VALID_SECONDS = 10 * MINUTE

MATCHES_SCHEMA = "seq bigint, replied_at timestamp, id string, state string, decided_at timestamp, wait_ms bigint"
TIMEOUT_RESULTS_SCHEMA = (
    "seq bigint, id string, received_at timestamp, timed_out boolean, latency_ms bigint"
)


def _for_each_batch_with_history(
    streams: dict[str, DataFrame],
    window_seconds: int,
    write_batch: Callable[[list[DataFrame], int, int], object],
    output: OutputFolder,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each stream's new and prior events in the join window, flagged by ``is_new``.

    ``write_batch`` also receives an upper bound on the number of events per order, and the version.
    ``streams`` maps each event time column to its stream. All events are stored in ``history`` in
    arrival order, which enables data skipping by day and by stream.
    """
    event_time = F.coalesce(*streams)
    window = F.make_dt_interval(secs=F.lit(window_seconds))
    events = union_all(
        df.withColumn("stream", F.lit(time_col)) for time_col, df in streams.items()
    )
    events = events.withColumn("day", period_index(event_time, DAY))
    schema = StructType([*events.schema]).add("version", "long")
    history = output.table("history", schema, day_column="day")
    days_in_window = F.sequence(
        period_index(event_time - window, DAY), period_index(event_time + window, DAY)
    )
    max_day_offset = math.ceil(window_seconds / DAY)
    per_order_bound = rows_per_key_bound(["id"]).alias("per_order")

    def append_to_history(batch: DataFrame, version: int) -> dict[str, Any]:
        """Append a batch to the history, collecting the ``days`` in its join window in the same pass."""
        metric_exprs = [
            F.array_distinct(F.flatten(F.collect_set(days_in_window))).alias("days"),
            per_order_bound,
        ]
        is_replay = history.has(version)
        observation = Observation()
        history.append(
            batch.withColumn("version", F.lit(version)).observe(
                observation, *metric_exprs
            ),
            version,
        )
        return (
            batch.agg(*metric_exprs).first().asDict() if is_replay else observation.get
        )

    def get_prior_events(
        batch: DataFrame, candidates: DataFrame, days: list[int]
    ) -> DataFrame:
        """Filter ``candidates`` to the batch's orders. Only batch rows near the candidates' ``days`` can match."""
        if not days:
            return candidates.limit(0)
        nearby_days = {
            day + offset
            for day in days
            for offset in range(-max_day_offset, max_day_offset + 1)
        }
        join_keys = batch.where(F.col("day").isin(nearby_days)).withColumn(
            "day", F.explode(days_in_window)
        )
        join_keys = (
            join_keys.where(F.col("day").isin(days)).select("id", "day").distinct()
        )
        lookup = with_join_hint(*materialize_counted(join_keys))
        return materialize(candidates.join(lookup, ["id", "day"], "left_semi"))

    def get_stream_events(
        time_col: str, new_events: DataFrame, prior_events: DataFrame
    ) -> DataFrame:
        # Deduplicate prior events within each version. Replies are deduplicated later, during matching.
        prior_events = (
            prior_events if time_col == "replied_at" else prior_events.distinct()
        )
        flagged_dfs = [
            new_events.selectExpr("*", "true AS is_new"),
            prior_events.selectExpr("*", "false AS is_new"),
        ]
        # The time column identifies the stream but can't drive data skipping. Older histories have no stream name.
        in_stream = F.isnull("stream") | (F.col("stream") == time_col)
        return union_all(flagged_dfs).where(F.isnotnull(time_col) & in_stream)

    def process_batch(batch: DataFrame, version: int) -> None:
        metrics = append_to_history(batch, version)
        new_events = history.added_in(version)
        candidates = history.read_days(metrics["days"], version - 1)
        days, candidates_per_order = candidates.agg(
            F.collect_set("day"), per_order_bound
        ).first()
        prior_events = get_prior_events(new_events, candidates, days)
        max_per_order = metrics["per_order"] + candidates_per_order
        write_batch(
            [
                get_stream_events(time_col, new_events, prior_events)
                for time_col in streams
            ],
            max_per_order,
            version,
        )

    return for_each_version(events, process_batch, output, interval)


def match_decisions(quotes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join distinct quotes to the decisions made on the same order within the quote's validity window.

    The time bucket is part of the join key, which spreads a skewed id across many tasks.
    """
    time_bucket = period_index("replied_at", QUOTE_VALID_SECONDS)
    quotes = quotes.withColumnRenamed("id", "quoted_id")
    quotes = quotes.withColumn(
        "valid_slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    decisions = decisions.withColumn(
        "slot", period_index("decided_at", QUOTE_VALID_SECONDS)
    )
    join_condition = F.expr(
        "id = quoted_id AND slot = valid_slot AND decided_at >= replied_at"
        f" AND decided_at <= replied_at + INTERVAL {QUOTE_VALID_SECONDS} SECONDS"
    )
    wait_ms = millis_between("replied_at", "decided_at")
    return quotes.join(decisions, join_condition).withColumn("wait_ms", wait_ms)


def start_decision_matching(
    replies: DataFrame,
    decisions: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Append each matching quote and decision pair to ``matches`` exactly once, even if delivered late."""
    quotes = replies.select("id", "replied_at")
    valid_decisions = decisions.where(is_valid_decision()).select(
        "seq", "id", "state", "decided_at"
    )
    matches = output.table("matches", MATCHES_SCHEMA)

    def write_batch(events: list[DataFrame], _max_per_order: int, version: int) -> None:
        reply_events, decision_events = events
        grouped_quotes = reply_events.groupBy(*quotes.columns)
        batch_decisions = decision_events.select(*valid_decisions.columns, "is_new")
        pairs = match_decisions(
            grouped_quotes.agg(F.bool_and("is_new").alias("is_new_quote")),
            batch_decisions,
        )
        matches.append(pairs.where("is_new OR is_new_quote"), version)

    streams = {"replied_at": quotes, "decided_at": valid_decisions}
    return StreamJob(
        _for_each_batch_with_history(
            streams, QUOTE_VALID_SECONDS, write_batch, output, interval
        ),
        matches.read,
    )


def start_timeout_watch(
    requests: DataFrame,
    replies: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each request's status into ``verdicts``: answered in time, or timed out.

    A request with no known reply is immediately stored as timed out, then updated when the reply
    arrives. A status more recent than the timeout is therefore provisional.
    """
    timeout_results = output.table("verdicts", TIMEOUT_RESULTS_SCHEMA, keys=["seq"])

    def write_batch(events: list[DataFrame], max_per_order: int, version: int) -> None:
        request_events, reply_events = events
        flagged = flag_timeouts(
            request_events.select("seq", "id", "received_at", "is_new"),
            reply_events,
            max_per_order,
        )
        # A prior request's reply may be outside this batch's join window, so no match doesn't imply a timeout.
        timeout_results.upsert(flagged.where("is_new OR NOT timed_out"), version)

    streams = {
        "received_at": requests.select("seq", "id", "received_at"),
        "replied_at": replies.select("id", "replied_at"),
    }
    return StreamJob(
        _for_each_batch_with_history(
            streams, TIMEOUT_SECONDS, write_batch, output, interval
        ),
        timeout_results.read,
    )
