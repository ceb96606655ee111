"""Allocate balances to ordered, all-or-nothing claims, with exact results for queues of any length.

Whether a claim is fulfilled depends on the earlier ones: a rejected claim consumes nothing, so a later,
smaller one can still succeed. A running sum can't express this; it requires a fold over each queue.

A queue that fits in one task is folded directly. Longer queues are split into blocks, each block's
opening balance is derived from per-block totals, and all blocks are then folded in parallel.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.timeline import BLOCK, Timeline, preceding_rows_window
from hopfare.runtime import materialize, materialize_with_metrics, union_all


def allocate_in_order(
    claims: DataFrame,
    balances: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_claims_per_key: float = math.inf,
) -> DataFrame:
    """Add ``on_hand`` to each claim: its key's remaining balance just before the claim is processed.

    ``claims`` has non-null ``keys`` and a ``quantity``. A non-positive quantity consumes nothing.
    ``balances`` has one row per key with the opening ``on_hand``. Keys without a balance get null.
    ``max_claims_per_key`` is an upper bound on the number of claims for any key, if known.
    """
    keys = list(keys)
    queues = Timeline.of(claims, keys, order, max_claims_per_key)
    light_allocations = _compute_running_balances(
        queues.light.join(balances, keys, "left"), keys, order
    )
    if queues.heavy is None:
        return light_allocations
    block_keys = [*keys, BLOCK]
    opening_balances = _compute_block_opening_balances(
        queues.heavy, balances, keys, order
    )
    heavy_allocations = _compute_running_balances(
        queues.heavy.join(opening_balances, block_keys, "left"), block_keys, order
    )
    return light_allocations.unionByName(heavy_allocations.drop(BLOCK))


def is_claim_fulfillable() -> Column:
    """Return whether a row's ``quantity`` is positive and does not exceed its ``on_hand``."""
    return F.col("quantity").between(1, F.col("on_hand"))


def balance_after_claim() -> Column:
    return F.col("on_hand") - F.when(
        is_claim_fulfillable(), F.col("quantity")
    ).otherwise(0)


def _compute_running_balances(
    claims: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace each queue's opening balance in ``on_hand`` with the running balance before each claim.

    Spark handles the sort and can spill. Each task holds only one Arrow batch and the carried-over balance.
    """

    def allocate_batch(
        queue_ids: np.ndarray, quantities: np.ndarray, balances: np.ndarray
    ) -> np.ndarray:
        """Return the units allocated to each claim in a batch, decrementing ``balances`` in place.

        A running sum resolves each queue up to its first rejected claim, and most queues have none. The
        next pass considers only the later claims that fit within the remaining balance.
        """
        allocated = np.zeros_like(quantities)
        pending = np.flatnonzero(quantities > 0)
        while len(
            pending := pending[quantities[pending] <= balances[queue_ids[pending]]]
        ):
            pending_queue_ids = queue_ids[pending]
            requested = quantities[pending]
            fits = (
                exclusive_cumsum_by_queue(pending_queue_ids, requested) + requested
                <= balances[pending_queue_ids]
            )
            allocated[pending[fits]] = requested[fits]
            np.subtract.at(balances, pending_queue_ids[fits], requested[fits])
            pending = pending[~fits]
        return allocated

    def exclusive_cumsum_by_queue(
        queue_ids: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.cumsum(units) - units
        return prefix_sums - np.maximum.accumulate(
            prefix_sums * (np.diff(queue_ids, prepend=-1) > 0)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, carried_balance = None, 0
        for batch in filter(len, batches):
            key_batch = batch.select(keys)
            is_queue_start = np.zeros(len(batch), bool)
            is_queue_start[0] = key_batch[:1].to_pylist() != last_key
            for key_column in key_batch.columns:
                is_queue_start[1:] |= pc.not_equal(
                    key_column[1:], key_column[:-1]
                ).to_numpy(zero_copy_only=False)
            last_key = key_batch[-1:].to_pylist()

            queue_ids = np.append(0, np.cumsum(is_queue_start[1:]))
            opening_balances = (
                batch["on_hand"]
                .fill_null(0)
                .to_numpy()[np.append(True, is_queue_start[1:])]
            )
            if not is_queue_start[0]:
                opening_balances[0] = carried_balance
            remaining = opening_balances.copy()
            allocated = allocate_batch(
                queue_ids,
                batch["quantity"].fill_null(0).to_numpy().astype(np.int64),
                remaining,
            )
            on_hand = opening_balances[queue_ids] - exclusive_cumsum_by_queue(
                queue_ids, allocated
            )
            carried_balance = remaining[-1]

            null_mask = batch["on_hand"].is_null().to_numpy(zero_copy_only=False)
            column_index = batch.schema.get_field_index("on_hand")
            yield batch.set_column(
                column_index, "on_hand", pa.array(on_hand, pa.int64(), mask=null_mask)
            )

    sorted_claims = claims.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_claims.mapInArrow(process_partition, claims.schema.toNullable())


def _compute_block_opening_balances(
    claims: DataFrame, balances: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame:
    """Compute the opening balance of each block of the long queues.

    A claim larger than the current balance can never be fulfilled. All others are, up to the first block
    where their running total exceeds the balance. Earlier blocks are resolved from their totals alone,
    so only that block must be folded before the next iteration. Its closing balance is smaller than
    a single rejected claim, so a queue of any length converges in a few iterations.
    """
    block_keys = [*keys, BLOCK]
    demand = materialize(
        claims.groupBy(*block_keys, "quantity").agg(F.sum("quantity").alias("units"))
    )
    block_demand = F.sum(
        F.when(is_claim_fulfillable(), F.col("units")).otherwise(0)
    ).alias("wanted")
    prior_demand = F.coalesce(
        F.sum("wanted").over(preceding_rows_window(keys, [BLOCK])), F.lit(0)
    )
    available = F.greatest("on_hand", F.lit(0))
    has_shortfall = F.col("wanted") > available

    opening_balances = []
    progress = balances.withColumn("last_block", F.lit(-1))
    while True:
        resolved_blocks, metrics = materialize_with_metrics(
            demand.join(progress, keys)
            .where(F.col(BLOCK) > F.col("last_block"))
            .groupBy(*block_keys, "on_hand")
            .agg(block_demand)
            .withColumn("taken", prior_demand)
            .where(F.col("taken") <= available)
            .withColumn("on_hand", F.col("on_hand") - F.col("taken")),
            short_blocks=F.collect_set(F.when(has_shortfall, F.col(BLOCK))),
        )
        opening_balances.append(resolved_blocks.select(*block_keys, "on_hand"))
        if not metrics["short_blocks"]:
            return union_all(opening_balances)
        # Each block is stored in its own file, so filtering on block ids lets the scan skip the other files.
        shortfall_claims = claims.where(F.col(BLOCK).isin(metrics["short_blocks"]))
        shortfall_claims = shortfall_claims.select(
            *block_keys, *order, "quantity"
        ).join(resolved_blocks.where(has_shortfall), block_keys)
        progress = (
            _compute_running_balances(shortfall_claims, block_keys, order)
            .groupBy(*keys)
            .agg(
                F.min(balance_after_claim()).alias("on_hand"),
                F.max(BLOCK).alias("last_block"),
            )
        )
