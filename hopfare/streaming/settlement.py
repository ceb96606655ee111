"""Settle orders as they arrive.

Balances are kept in a stored stock table rather than in operator state, so they can be queried directly.
Each micro-batch goes through the batch operator, which splits a hot stock key across tasks.
Micro-batches must arrive in ``seq`` order, as they do from a queue; an out-of-order batch fails the query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.settlement import (
    settle,
    settle_claims,
    compute_remaining_stock,
    is_fulfilled,
)
from hopfare.runtime import run_concurrently, materialize
from hopfare.schemas import SCHEMAS, STOCK_KEY
from hopfare.sources.commits import CommitLog
from hopfare.sources.folders import Folder
from hopfare.sources.stored import OutputFolder
from hopfare.streaming.runner import StreamJob, for_each_version

# Stock is considered low once it can't cover the largest typical order.
LOW_STOCK_THRESHOLD = 10

OUTCOMES_SCHEMA = (
    "seq bigint, id string, id_product string, id_store string, quantity int,"
    " outcome string, state string, stock_after bigint"
)
ALERTS_SCHEMA = (
    "id_product string, id_store string, alert string,"
    " seq bigint, decided_at timestamp, stock_after bigint"
)


def batch_stats_exprs(seq_col: Column | str = "seq") -> dict[str, Column]:
    """Return the aggregates for :meth:`VersionedStockTable.admit`, over rows where ``seq_col`` is not null."""
    return {
        "count": F.count(seq_col),
        "first_seq": F.min(seq_col),
        "last_seq": F.max(seq_col),
    }


class VersionedStockTable:
    """A stream's stock table. Version ``n`` holds the balances after the ``n``-th micro-batch."""

    def __init__(self, output: OutputFolder, opening: DataFrame):
        self.table = (
            output.table("stock", SCHEMAS["stock"], keys=STOCK_KEY)
            .create(opening)
            .in_buckets()
        )
        self._spark = output.spark
        self._admitted = CommitLog(output.spark, output.path("_queue/seq"))

    def admit(
        self, version: int, count: int, first_seq: int | None, last_seq: int | None
    ) -> int:
        """Validate that a micro-batch is in ``seq`` order, record its high-water mark and return its count."""
        prior_commits = self._admitted.live(version - 1)
        last_settled_seq = (
            int(Folder(self._spark, prior_commits[-1].path).read_text("last"))
            if prior_commits
            else None
        )
        if count and prior_commits and first_seq <= last_settled_seq:
            raise ValueError(
                f"seq {first_seq} arrived after {last_settled_seq}, so it can't be settled in order"
            )
        if count and self._admitted.version != version:
            with self._admitted.commit(full=True, version=version) as path:
                Folder(self._spark, path).write_text("last", str(last_seq))
        return count

    def before(self, version: int, orders: DataFrame) -> DataFrame:
        """Return the stock rows referenced by ``orders`` as of the previous version, even on a replay."""
        return self.table.lookup(orders, version - 1)

    def record(self, version: int, settled: DataFrame) -> None:
        self.table.upsert(compute_remaining_stock(settled), version)


def start_settlement(
    decisions: DataFrame,
    stock: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Append each decision's outcome to ``outcomes`` and update ``stock``."""
    stock_table = VersionedStockTable(output, stock)
    outcomes = output.table("outcomes", OUTCOMES_SCHEMA)

    def write_batch(batch: DataFrame, version: int) -> None:
        if not outcomes.has(version):
            count = stock_table.admit(
                version, *batch.agg(*batch_stats_exprs().values()).first()
            )
            outcomes.append(
                settle(batch, stock_table.before(version, batch), count=count), version
            )
        stock_table.record(version, outcomes.added_in(version))

    orders = decisions.select("seq", "id", *STOCK_KEY, "quantity", "state")
    return StreamJob(
        for_each_version(orders, write_batch, output, interval), outcomes.read
    )


def detect_stock_alerts(
    settled: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return one row per ``alert`` triggered by a fulfilled order. Stock only decreases, so alerts never repeat."""
    crosses_threshold = (F.col("on_hand") >= threshold) & (
        F.col("stock_after") < threshold
    )
    alert_types = F.array(
        F.when(crosses_threshold, "low"), F.when(F.col("stock_after") == 0, "empty")
    )
    alerts = settled.where(is_fulfilled()).withColumn("alert", F.explode(alert_types))
    return alerts.where("alert IS NOT NULL")


def start_stock_alerts(
    decisions: DataFrame,
    stock: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Append to ``alerts`` when a stock row becomes low or empty, and update ``stock``."""
    stock_table = VersionedStockTable(output, stock)
    alerts = output.table("alerts", ALERTS_SCHEMA)

    def write_batch(batch: DataFrame, version: int) -> None:
        count = stock_table.admit(
            version, *batch.agg(*batch_stats_exprs().values()).first()
        )
        settled = settle_claims(batch, stock_table.before(version, batch), count=count)
        fulfilled = materialize(settled.where(is_fulfilled()))
        run_concurrently(
            output.spark,
            lambda: alerts.append(detect_stock_alerts(fulfilled), version),
            lambda: stock_table.record(version, fulfilled),
        )

    orders = decisions.select("seq", *STOCK_KEY, "quantity", "state", "decided_at")
    return StreamJob(
        for_each_version(orders, write_batch, output, interval), alerts.read
    )
