"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group, represented as a vector of its bytes, tokens and rows, each normalized by
shard capacity. Each group is assigned to the shard whose residual capacity has the highest dot product
with it, among the shards that can still fit its bytes. Bytes therefore take priority when all three
dimensions can't be balanced. See Panigrahy et al., "Heuristics for vector bin packing" (2011).

To parallelize this, groups are bucketed into tiers of similar weight and processed heaviest tier first.
Each tier is hash-partitioned into lanes of bounded size, each lane packs its share of the residual
capacity, and the next tier uses the capacity that remains. Only per-tier and per-shard totals are
collected to the driver.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.llm.columns import text_or_empty, row_struct, words
from hopfare.llm.tables import with_rank
from hopfare.operators.skew import with_join_hint
from hopfare.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    union_all,
)

LANE_GROUPS_PER_SHARD = 256
TIER_RATIO = 32

_DIMENSIONS = ["size", "tokens", "rows"]


def assign_shards(
    documents: DataFrame,
    shards: int = 8,
    tokens: Column | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, the ``carry`` columns, ``shard`` and ``slot`` for each input row.

    ``size`` is the full text's length in UTF-8 bytes plus one, and ``tokens`` defaults to its word count
    plus one. Null texts are treated as empty. ``slot`` is the row's zero-based index within its shard, in
    a deterministic pseudorandom order. Identical texts are co-located in one shard unless their combined
    size exceeds its capacity, in which case they are assigned row by row. Null ids and duplicate rows are
    assigned slots normally, other columns are ignored, and empty input returns no rows. The result doesn't
    depend on how the input is partitioned.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = text_or_empty()
    token_count = (
        F.size(words(text)) + 1 if tokens is None else F.greatest(tokens, F.lit(0))
    )
    rows, totals = materialize_with_metrics(
        documents.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            token_count.cast("long").alias("tokens"),
            F.xxhash64(text).alias("group"),
            *carry,
        ),
        size=F.sum("size"),
        tokens=F.sum("tokens"),
        count=F.count("*"),
    )
    capacity = [(totals[name] or 1) / shards for name in ("size", "tokens", "count")]
    groups, num_groups = _aggregate_groups(rows)
    # Safe to collect: fewer than ``shards`` groups can exceed the shard capacity.
    oversized_ids = [
        row.group for row in groups.where(F.col("size") > capacity[0]).collect()
    ]
    if oversized_ids:
        rows = _split_into_singletons(rows, oversized_ids)
        groups, num_groups = _aggregate_groups(rows)
    assigned_df = rows.join(
        with_join_hint(_assign_groups_to_shards(groups, shards, capacity), num_groups),
        "group",
    )
    ranked_df = with_rank(assigned_df, "shard", ["doc_id", "group"], "slot")
    return ranked_df.select(*rows.drop("group").columns, "shard", "slot")


def write_shards(
    documents: DataFrame, path: str, shards: int = 8, tokens: Column | None = None
) -> None:
    """Write all input columns plus ``slot`` as Parquet to a new ``path``, partitioned by ``shard``.

    Existing ``shard`` and ``slot`` columns are replaced.
    """
    assigned_df = assign_shards(documents, shards, tokens, carry=[row_struct()])
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [F.col("row")[name].alias(name) for name in passthrough_cols]
    assigned_df.select(*columns, "shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _aggregate_groups(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_counted(
        rows.withColumn("rows", F.lit(1)).groupBy("group").agg(*_dimension_sums())
    )


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DIMENSIONS]


def _split_into_singletons(rows: DataFrame, group_ids: list[int]) -> DataFrame:
    """Salt the key of the given groups so that each of their rows forms its own group."""
    should_split = F.col("group").isin(group_ids)
    ranked_df = with_rank(rows.where(should_split), "group", ["doc_id"], "_copy")
    salted_df = ranked_df.withColumn("group", F.xxhash64("group", "_copy")).drop(
        "_copy"
    )
    return rows.where(~should_split).unionByName(materialize(salted_df))


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, capacity: list[float]
) -> DataFrame:
    """Assign a ``shard`` to every ``group``, processing tiers from heaviest to lightest."""
    weight = (
        sum(F.col(name) / limit for name, limit in zip(_DIMENSIONS, capacity))
        * capacity[-1]
    )
    tiered_df = groups.withColumn("tier", F.floor(F.log(float(TIER_RATIO), weight)))
    tier_stats = (
        tiered_df.groupBy("tier").agg(F.count("*"), *_dimension_sums()).collect()
    )
    loads = np.zeros((shards, len(_DIMENSIONS)), np.int64)
    assignments = [groups.limit(0).withColumn("shard", F.lit(0))]
    for tier, num_groups, *totals in sorted(tier_stats, reverse=True):
        num_lanes = math.ceil(num_groups / (LANE_GROUPS_PER_SHARD * shards))
        pack_fn = _make_lane_packer(
            capacity,
            (1 - loads / capacity) / num_lanes,
            np.divide(totals, capacity) / num_lanes,
        )
        bucketed_df = tiered_df.where(F.col("tier") == tier).withColumn(
            "lane", F.pmod("group", F.lit(num_lanes))
        )
        packed_df = materialize(
            bucketed_df.groupBy("lane").applyInArrow(
                pack_fn, assignments[0].schema.toNullable()
            )
        )
        for shard, *added_load in (
            packed_df.groupBy("shard").agg(*_dimension_sums()).collect()
        ):
            loads[shard] += added_load
        assignments.append(packed_df)
    return union_all(assignments).select("group", "shard")


def _make_lane_packer(
    capacity: list[float], residual: np.ndarray, expected_load: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that assigns one lane's groups to shards.

    ``residual`` is the share of each shard's remaining capacity allocated to a lane with ``expected_load``.
    """

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        vectors = np.column_stack([lane[name] for name in _DIMENSIONS]) / capacity
        # Rotate the shard order per lane so that ties don't all favor the first shard.
        shard_ids = np.roll(
            np.arange(len(residual), dtype=np.int32), lane["lane"][0].as_py()
        )
        remaining = residual[shard_ids] + (vectors.sum(axis=0) - expected_load) / len(
            shard_ids
        )
        shard_indices = np.empty(len(lane), np.int64)
        # Interleave heavy and light groups so that some are always available to balance row counts.
        by_weight = np.argsort(-vectors.sum(axis=1), kind="stable")
        for row in np.column_stack([by_weight, by_weight[::-1]]).ravel()[: len(lane)]:
            vector = vectors[row]
            fits = remaining[:, 0] >= vector[0]
            scores = (
                np.where(fits, remaining @ vector, -np.inf)
                if fits.any()
                else remaining[:, 0]
            )
            shard_indices[row] = scores.argmax()
            remaining[shard_indices[row]] -= vector
        return lane.select(["group", *_DIMENSIONS]).append_column(
            "shard", pa.array(shard_ids[shard_indices])
        )

    return pack_lane
