"""Quote queued requests using customer, store and product tables updated from the cache write log.

A request is priced with the values as of its ``received_at``: for each field, the write with the highest
``seq`` up to that time, falling back to the initial snapshot. A customer, store or product that appears
only in the cache exists from the time its first value takes effect.

Stored rows and cache writes are both normalized to change records: an entity type (``party``), its ``id``,
``written_at``, and each quote input as a ``(seq, value)`` struct. The maximum struct wins, so duplicates and
merge order don't affect the result. Only quote inputs are merged; names keep their initial snapshot values.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopfare.functions.cache import ENTITIES, SEPARATOR, get_key_part
from hopfare.graph.distances import LandmarkHopsCache
from hopfare.operators.enrich import ORDER_ENTITIES
from hopfare.operators.messages import parse_messages
from hopfare.operators.quoting import is_priced, price_enriched_orders, with_replies
from hopfare.operators.tariffs import QUOTE_INPUTS, get_quote_inputs
from hopfare.operators.timeline import as_of_join, running_max
from hopfare.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)
from hopfare.sources.stored import OutputFolder, StoredTable
from hopfare.states import QUOTE_TASK
from hopfare.streaming.runner import StreamJob, for_each_version

LIVE_QUOTES_SCHEMA = (
    "seq bigint, received_at timestamp, id string, quote_status string, hops int,"
    " price decimal(38,2), reply string, body string"
)
UNANSWERED_REQUESTS_SCHEMA = (
    "seq bigint, received_at timestamp, body string, reason string"
)

_RECORD_KEY = ["party", "id"]


def extract_quote_input_changes(writes: DataFrame) -> DataFrame:
    """Return the cache writes that set a quote input. ``known`` flags those that may insert a new id."""
    value_cols = [field.written().alias(name) for name, field in QUOTE_INPUTS.items()]
    return (
        writes.select(
            "seq",
            "written_at",
            "cache_key",
            get_key_part("cache_key", 0).alias("party"),
            *value_cols,
        )
        .dropna(how="all", subset=list(QUOTE_INPUTS))
        .withColumns(
            {
                name: F.when(F.isnotnull(name), _versioned_value("seq", name))
                for name in QUOTE_INPUTS
            }
        )
        .withColumn("id", F.expr("substr(cache_key, length(party) + 2)"))
        .withColumn("known", (F.col("id") != "") & ~F.col("id").contains(SEPARATOR))
        .drop("cache_key")
    )


def join_quote_inputs_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each order's quote inputs, and whether its entities exist, as of its ``received_at``.

    Orders and changes are sorted together by record key, in blocks for hot keys, to avoid a many-to-many join.
    """
    entity_keys = [
        F.expr(f"struct('{entity}' AS party, id_{entity} AS id)")
        for entity in ORDER_ENTITIES
    ]
    probes = orders.select(
        "seq", "received_at", F.inline(F.array(*entity_keys))
    ).dropna(subset="id")
    events = changes.withColumnRenamed("written_at", "received_at")
    latest_exprs = {name: running_max(name) for name in [*QUOTE_INPUTS, "known"]}
    by_order = as_of_join(
        probes, events, _RECORD_KEY, "received_at", "seq", **latest_exprs
    ).groupBy("seq")
    value_aggs = [
        F.any_value(f"{name}.value", True).alias(name) for name in QUOTE_INPUTS
    ]
    known_aggs = [
        F.expr(f"bool_or(known AND party = '{entity}') AS {entity}_known")
        for entity in ORDER_ENTITIES
    ]
    joined = orders.join(by_order.agg(*value_aggs, *known_aggs), "seq", "left")
    return joined.fillna(False, [f"{entity}_known" for entity in ORDER_ENTITIES])


class LiveMasterTable:
    """A stored master table that also tracks ``written_at`` and a ``<field>_seq`` for each quote input."""

    def __init__(
        self, output: OutputFolder, name: str, opening: DataFrame, history: StoredTable
    ):
        self._party = ENTITIES[name]
        self._opening = opening
        self._history = history
        self._fields = {
            input_name: field.name
            for input_name, field in get_quote_inputs(self._party).items()
        }
        schema = StructType([*opening.schema]).add("written_at", "timestamp")
        for field in self._fields.values():
            schema.add(f"{field}_seq", "long")
        self._table = (
            output.table(name, schema, keys=["id"]).create(opening).in_buckets()
        )

    def advance(
        self,
        version: int,
        changes: DataFrame,
        orders: DataFrame,
        min_received_micros: int | None,
    ) -> DataFrame:
        """Upsert a micro-batch's ``changes`` and return the prior changes needed to price its ``orders``.

        A stored row reflects all of its prior changes. Its initial values and change history are read only
        if it was written after the batch's earliest order arrived, e.g. when the cache log is ahead of the queue.
        """
        changes = changes.where(F.col("party") == self._party)
        lookup_keys = changes.select("id").union(orders.select(f"id_{self._party}"))
        is_ahead = F.unix_micros("written_at") > F.lit(min_received_micros)
        stored_rows, metrics = materialize_with_metrics(
            self._table.lookup(lookup_keys, version - 1), ahead=F.count_if(is_ahead)
        )
        self._table.upsert(self._merged(stored_rows, changes), version)
        current = self._as_changes(stored_rows)
        if not metrics["ahead"]:
            return current
        ahead_keys = current.where(is_ahead).select(*_RECORD_KEY)
        initial_rows = self._opening.join(ahead_keys, "id", "left_semi").to(
            self._table.schema
        )
        return union_all(
            [
                current,
                self._as_changes(initial_rows),
                self._history.lookup(ahead_keys, version - 1),
            ]
        )

    def _as_changes(self, stored_rows: DataFrame) -> DataFrame:
        versioned_cols = [
            _versioned_value(f"{field}_seq", field).alias(name)
            for name, field in self._fields.items()
        ]
        literal_cols = {"party": F.lit(self._party), "known": F.lit(True)}
        return stored_rows.select("id", "written_at", *versioned_cols).withColumns(
            literal_cols
        )

    def _merged(self, stored_rows: DataFrame, changes: DataFrame) -> DataFrame:
        change_aggs = [
            F.max(name).alias(f"new_{name}")
            for name in ["known", "written_at", *self._fields]
        ]
        merged_cols = {"written_at": F.greatest("written_at", "new_written_at")}
        for name, field in self._fields.items():
            latest = F.greatest(
                _versioned_value(f"{field}_seq", field), F.col(f"new_{name}")
            )
            merged_cols |= {field: latest["value"], f"{field}_seq": latest["seq"]}
        return (
            changes.groupBy("id")
            .agg(*change_aggs)
            .join(stored_rows.withColumn("listed", F.lit(True)), "id", "left")
            .where("listed OR new_known")
            .withColumns(merged_cols)
        )


def start_live_quoting(
    messages: DataFrame,
    writes: DataFrame,
    opening: Mapping[str, DataFrame],
    hops: LandmarkHopsCache,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``app_users``, ``stores`` and ``products`` from their ``opening`` snapshots and quote from them.

    Every request gets a row in ``quotes``, plus either a JSON line in ``replies`` or a row with its body
    and rejection reason in ``quarantine``. Merged writes are stored in ``changes``. Quotes are final: a
    write delivered after a request was answered doesn't change its quote, regardless of its event time.
    """
    requests = parse_messages(messages.where(F.col("task") == QUOTE_TASK))
    changes = extract_quote_input_changes(writes)
    history = output.table(
        "changes", changes.schema, keys=[*_RECORD_KEY, "seq"], lookup_by=_RECORD_KEY
    )
    table_factories = [
        partial(LiveMasterTable, output, name, snapshot, history)
        for name, snapshot in opening.items()
    ]
    master_tables = run_concurrently(output.spark, *table_factories)
    quotes = output.table("quotes", LIVE_QUOTES_SCHEMA)
    quarantine = output.table("quarantine", UNANSWERED_REQUESTS_SCHEMA)
    replies = output.lines("replies")

    def write_batch(batch: DataFrame, version: int) -> None:
        events, metrics = materialize_with_metrics(
            batch, first=F.min(F.unix_micros("received_at"))
        )
        batch_requests = events.where("task IS NOT NULL").select(*requests.columns)
        batch_changes = events.where("party IS NOT NULL").select(*changes.columns)
        steps = [
            partial(
                table.advance, version, batch_changes, batch_requests, metrics["first"]
            )
            for table in master_tables
        ]
        prior_changes = run_concurrently(output.spark, *steps)
        enriched = materialize(
            join_quote_inputs_as_of(
                batch_requests, union_all([batch_changes, *prior_changes])
            )
        )
        store_hops = hops.covering(
            enriched.selectExpr("store_neighborhood_id AS neighborhood_id")
        )
        batch_quotes = with_replies(price_enriched_orders(enriched, store_hops))
        batch_quotes = batch_quotes.withColumn(
            "body", F.when(~is_priced(), F.col("body"))
        )
        committed = quotes.append(batch_quotes, version).added_in(version)
        rejected = committed.where(~is_priced()).withColumnRenamed(
            "quote_status", "reason"
        )
        run_concurrently(
            output.spark,
            lambda: replies.append(
                committed.selectExpr("reply AS value").dropna(), version
            ),
            lambda: quarantine.append(rejected, version),
            lambda: history.upsert(batch_changes.distinct(), version),
        )

    stream = union_all([requests, changes])
    return StreamJob(
        for_each_version(stream, write_batch, output, interval), quotes.read
    )


def _versioned_value(seq_col: str, value: str) -> Column:
    """Build a ``(seq, value)`` struct. A value never written has a null ``seq``, so any write supersedes it."""
    return F.struct(F.col(seq_col).alias("seq"), F.col(value).alias("value"))
