"""Quote latency, timeout and backlog metrics."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopfare.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    period_index,
    utc_hour,
)
from hopfare.operators.skew import can_broadcast
from hopfare.operators.timeline import as_of_join, running_min
from hopfare.runtime import materialize_with_metrics, union_all

# Client-side timeout for a quote request.
TIMEOUT_SECONDS = 60
_TIMEOUT_MICROS = TIMEOUT_SECONDS * MICROS_PER_SECOND


def compute_order_waits(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each order's first ``received_at`` and the first ``answered_at`` at or after it, if any.

    A single aggregation resolves every order whose earliest reply does not precede its request. Only
    the remaining orders are joined back to the replies.
    """
    replies = replies.selectExpr("id", "replied_at AS answered_at")
    first_times, metrics = materialize_with_metrics(
        union_all([requests.select("id", "received_at"), replies])
        .groupBy("id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("answered_at").alias("answered_at"),
        )
        .where("received_at IS NOT NULL")
        .selectExpr(
            "if(answered_at < received_at, id, NULL) AS open_id",
            "received_at",
            "answered_at",
        ),
        open_orders=F.count("open_id"),
    )
    unresolved = first_times.where("open_id IS NOT NULL").selectExpr(
        "open_id AS id", "received_at"
    )
    if can_broadcast(replies.sparkSession, metrics["open_orders"]):
        matched_replies = replies.join(F.broadcast(unresolved), "id")
    else:
        matched_replies = replies.distinct().join(unresolved, "id")
    valid_replies = matched_replies.where("answered_at >= received_at")
    resolved = (
        union_all([unresolved, valid_replies])
        .groupBy("id", "received_at")
        .agg(F.min("answered_at"))
    )
    return (
        first_times.where("open_id IS NULL").drop("open_id").union(resolved.drop("id"))
    )


def compute_hourly_backlog(waits: DataFrame) -> DataFrame:
    """Return hourly counts of started and timed-out waits, and the peak backlog at any wait's start.

    The backlog is a running sum of start and end events. Waits are capped at the timeout, so time is
    bucketed into slots of that length, and a wait that crosses a boundary restarts at the start of the
    next slot. Each slot is then an independent window partition, pre-aggregated to one row per timestamp.
    """
    start = F.unix_micros("received_at")
    slot = period_index("received_at", TIMEOUT_SECONDS)
    intervals = waits.select(
        start.alias("start"),
        F.least(F.unix_micros("answered_at"), start + _TIMEOUT_MICROS).alias("stop"),
        F.coalesce(
            micros_between("received_at", "answered_at") > _TIMEOUT_MICROS, F.lit(True)
        )
        .cast("int")
        .alias("missed"),
        (slot * _TIMEOUT_MICROS).alias("slot"),
        ((slot + 1) * _TIMEOUT_MICROS).alias("next_slot"),
    )
    events_expr = """stack(3,
        slot, start, 1, 1, missed,
        next_slot, next_slot, int(stop > next_slot), 0, 0,
        if(stop > next_slot, next_slot, slot), stop, -1, 0, 0
    ) AS (slot, instant, change, started, timed_out)"""
    sum_aggs = [F.sum(name).alias(name) for name in ("started", "timed_out")]
    return (
        intervals.selectExpr(events_expr)
        .where("change <> 0")
        .groupBy("slot", "instant")
        .agg(F.sum("change").alias("change"), *sum_aggs)
        .withColumn(
            "waiting",
            F.sum("change").over(Window.partitionBy("slot").orderBy("instant")),
        )
        .where("started > 0")
        .groupBy(utc_hour(F.timestamp_micros("instant")).alias("hour_start"))
        .agg(*sum_aggs, F.max("waiting").alias("peak_waiting"))
    )


def flag_timeouts(
    requests: DataFrame, replies: DataFrame, max_rows_per_order: float = math.inf
) -> DataFrame:
    """Add a ``timed_out`` flag to each request, and the ``latency_ms`` of its first reply if on time.

    ``max_rows_per_order`` is an optional upper bound on the combined requests and replies per order.
    """
    # Negate the timestamps so that the backward as-of join finds the first reply at or after a request.
    probes = requests.withColumn("age", -F.unix_micros("received_at"))
    events = replies.selectExpr(
        "id", "replied_at", "-unix_micros(replied_at) AS age"
    ).distinct()
    first_reply = running_min("replied_at")
    joined = as_of_join(
        probes,
        events,
        ["id"],
        "age",
        "seq",
        max_rows_per_order,
        answered_at=first_reply,
    )
    within_timeout = micros_between("received_at", "answered_at") <= _TIMEOUT_MICROS
    latency = F.when(within_timeout, millis_between("received_at", "answered_at"))
    result_cols = {"timed_out": latency.isNull(), "latency_ms": latency}
    return joined.withColumns(result_cols).drop("age", "answered_at")
