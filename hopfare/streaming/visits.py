"""Sessionize each customer's requests into visits that end after an idle timeout.

Spark's session windows emit a visit only after the watermark passes it, drop late rows, and don't support
distinct counts. Visits are therefore kept in a stored table. Each micro-batch merges its requests into
the affected visits, and only those visits are re-aggregated from the stored requests.

Requests are grouped into time buckets as long as the idle timeout. A customer's requests in one bucket
always belong to the same visit, so there is at most one row per bucket to sort, regardless of volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopfare.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
)
from hopfare.runtime import run_concurrently, materialize_with_metrics, union_all
from hopfare.sources.stored import OutputFolder
from hopfare.streaming.runner import StreamJob, for_each_version

IDLE_TIMEOUT_SECONDS = 30 * MINUTE

VISIT_KEY = ["id_user", "visit_start"]
VISITS_SCHEMA = (
    "id_user string, visit_start timestamp, visit_end timestamp,"
    " requests bigint, distinct_orders bigint, distinct_stores bigint"
)
ACTIVITY_SCHEMA = (
    "id_user string, received_at timestamp, id string, id_store string, day bigint"
)


def _time_bucket(time_col: str) -> Column:
    return period_index(time_col, IDLE_TIMEOUT_SECONDS)


def extend_visits(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the segments (stored visits and new time buckets) of every visit that has a new request.

    Each row has its own ``start``, an ``is_new`` flag, and the start and end of the merged visit.
    """
    new_segments = (
        requests.groupBy("id_user", _time_bucket("received_at"))
        .agg(F.min("received_at").alias("start"), F.max("received_at").alias("end"))
        .selectExpr("id_user", "start", "end", "true AS is_new")
    )
    stored_segments = visits.selectExpr(
        "id_user", "visit_start AS start", "visit_end AS end", "false AS is_new"
    )

    user_window = Window.partitionBy("id_user").orderBy("start", "is_new")
    last_active = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = (
        micros_between(last_active, "start") <= IDLE_TIMEOUT_SECONDS * MICROS_PER_SECOND
    )
    visit_window = Window.partitionBy(*VISIT_KEY)
    return (
        stored_segments.union(new_segments)
        .withColumn("opens_at", F.when(is_same_visit, None).otherwise(F.col("start")))
        .withColumn("visit_start", F.max("opens_at").over(user_window))
        .withColumn("visit_end", F.max("end").over(visit_window))
        .withColumn("touched", F.max("is_new").over(visit_window))
        .where("touched")
        .select(*VISIT_KEY, "visit_end", "start", "is_new")
    )


def add_visit_counts(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Add request, distinct order and distinct store counts to each visit."""
    visit_buckets = visits.withColumn(
        "slot",
        F.explode(F.sequence(_time_bucket("visit_start"), _time_bucket("visit_end"))),
    )
    return (
        requests.withColumn("slot", _time_bucket("received_at"))
        .join(visit_buckets, ["id_user", "slot"])
        .groupBy(*VISIT_KEY, "visit_end")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("id").alias("distinct_orders"),
            F.count_distinct("id_store").alias("distinct_stores"),
        )
    )


def start_visits(
    requests: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Upsert every customer's visits into ``visits``, including those still open."""
    activity = output.table("activity", ACTIVITY_SCHEMA, day_column="day")
    visits = output.table(
        "visits",
        VISITS_SCHEMA,
        keys=VISIT_KEY,
        lookup_by=["id_user"],
        deleted_if="requests IS NULL",
    )
    day_ranges = F.collect_set(
        F.array(period_index("visit_start", DAY), period_index("visit_end", DAY))
    )
    days = F.array_distinct(
        F.flatten(
            F.transform(day_ranges, lambda bounds: F.sequence(bounds[0], bounds[1]))
        )
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        merged = extend_visits(visits.lookup(batch, version - 1), batch)
        (segments, metrics), _ = run_concurrently(
            output.spark,
            lambda: materialize_with_metrics(merged, days=days),
            lambda: activity.append(batch, version),
        )
        stored_requests = activity.read_days(metrics["days"], version)
        updated_visits = add_visit_counts(
            segments.select(*VISIT_KEY, "visit_end").distinct(), stored_requests
        )
        superseded_keys = segments.where("NOT is_new AND start <> visit_start").select(
            "id_user", "start"
        )
        visits.upsert(
            union_all([updated_visits, superseded_keys.toDF(*VISIT_KEY)]), version
        )

    day = period_index("received_at", DAY).alias("day")
    user_requests = requests.dropna(subset="id_user").select(
        "id_user", "received_at", "id", "id_store", day
    )
    return StreamJob(
        for_each_version(user_requests, write_batch, output, interval), visits.read
    )
