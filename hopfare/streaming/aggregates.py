"""Incrementally maintained tables that aggregate a stream by key.

The stored table is the only state. Each micro-batch looks up the existing rows for its keys, aggregates
them with its events and upserts the result. Partial aggregation runs before the shuffle, so a hot key
costs one row per task. There is no watermark, so late events are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.functions.times import HOUR, period_index, utc_hour
from hopfare.operators.lifecycle import ORDER_DETAIL_COLUMNS, is_valid_decision
from hopfare.operators.settlement import has_valid_quantity
from hopfare.operators.skew import first_per_key
from hopfare.runtime import union_all
from hopfare.sources.stored import OutputFolder
from hopfare.states import CREATED, PENDING
from hopfare.streaming.runner import StreamJob, for_each_version

ORDER_STATUS_SCHEMA = (
    "id string, state string, requested_at timestamp, quoted_at timestamp, decided_at timestamp,"
    " decision_seq bigint"
)


def start_first_deliveries(
    decisions: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Deduplicate decisions into the ``decisions`` table, keeping the row with the lowest ``seq``.

    The table is keyed by a hash of the deduplication columns, since any of them may be null.
    """
    dedup_cols = ["id", *ORDER_DETAIL_COLUMNS, "state"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*dedup_cols)), 256)).alias("digest")
    events = decisions.select("seq", *dedup_cols, "decided_at", digest)
    table = output.table("decisions", events.schema, keys=["digest"])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        deduped_df = first_per_key(batch_df, ["digest"], ["seq"])
        table.upsert(
            deduped_df.join(table.lookup(batch_df, version - 1), "digest", "left_anti"),
            version,
        )

    query = for_each_version(events, process_batch, output, interval)
    return StreamJob(query, lambda: table.read().drop("digest"))


def start_order_status(
    requests: DataFrame,
    replies: DataFrame,
    decisions: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each order's current state in the ``status`` table, tolerating out-of-order events."""
    table = output.table("status", ORDER_STATUS_SCHEMA, keys=["id"])
    event_streams = [
        requests.selectExpr("id", "received_at AS requested_at"),
        replies.selectExpr("id", "replied_at AS quoted_at"),
        decisions.selectExpr("id", "seq AS decision_seq", "state", "decided_at"),
    ]
    decision = F.when(
        is_valid_decision(), F.struct("decision_seq", "state", "decided_at")
    )
    min_timestamps = [F.min(name).alias(name) for name in ("requested_at", "quoted_at")]
    fallback_state = F.when(F.isnotnull("quoted_at"), PENDING).when(
        F.isnotnull("requested_at"), CREATED
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        combined_df = table.lookup(batch_df, version - 1).unionByName(batch_df)
        earliest_df = combined_df.groupBy("id").agg(
            *min_timestamps, F.min(decision).alias("decision")
        )
        status_df = earliest_df.select("*", "decision.*")
        table.upsert(
            status_df.withColumn("state", F.coalesce("state", fallback_state)), version
        )

    query = for_each_version(union_all(event_streams), process_batch, output, interval)
    return StreamJob(query, lambda: table.read().drop("decision_seq"))


def start_store_demand(
    requests: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Maintain per-store totals in the ``demand`` table, grouped by the hour each order was placed."""
    key_cols = ["id_store", "hour_start"]
    is_late = period_index("received_at", HOUR) > period_index("date", HOUR)
    metrics = {
        "requests": F.lit(1),
        "units": F.col("quantity"),
        "late_requests": is_late,
    }
    events = (
        requests.where(has_valid_quantity())
        .dropna(subset=["date", "id_store"])
        .withColumn("hour_start", utc_hour("date"))
        .select(
            *key_cols,
            *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
        )
    )
    table = output.table("demand", events.schema, keys=key_cols)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        combined_df = table.lookup(batch_df, version - 1).unionByName(batch_df)
        table.upsert(
            combined_df.groupBy(*key_cols).agg(
                *[F.sum(name).alias(name) for name in metrics]
            ),
            version,
        )

    return StreamJob(
        for_each_version(events, process_batch, output, interval), table.read
    )
