"""Skew-resistant running aggregates and as-of joins that spread hot keys across tasks.

Non-skewed keys use a regular window. Hot keys are range-partitioned into consecutive blocks, each with
its own window. A second, small window over the per-block totals carries values across blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hopfare.operators.skew import find_hot_keys, most_rows_per_key
from hopfare.runtime import materialize, rows_per_task, union_all

BLOCK = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key.

    ``light`` holds the rows of keys that fit in one task. ``heavy`` holds the rows of hot keys, if any,
    with a block number that is non-decreasing in each key's sort order.
    """

    keys: list[str]
    order: list[str]
    light: DataFrame
    heavy: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: float = math.inf,
    ) -> "Timeline":
        """Build a timeline. Keys must be non-null, and ``order`` must be unique within each key.

        ``count`` is an upper bound on rows per key. If it fits in one task, hot key detection is skipped.
        """
        keys, order = list(keys), list(order)
        hot = (
            find_hot_keys(rows, keys)
            if count > rows_per_task(rows.sparkSession)
            else None
        )
        if hot is None:
            return cls(keys, order, rows, None)
        partitioned = rows.join(hot.keys, keys, "left_semi").repartitionByRange(
            hot.tasks, *keys, *order
        )
        # Range boundaries are non-deterministic across evaluations, so materialize the block numbers.
        heavy = materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))
        return cls(keys, order, rows.join(hot.keys, keys, "left_anti"), heavy)

    @property
    def rows(self) -> DataFrame:
        return (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.drop(BLOCK))
        )

    def where(self, condition: Column) -> "Timeline":
        heavy = None if self.heavy is None else self.heavy.where(condition)
        return replace(self, light=self.light.where(condition), heavy=heavy)

    def with_earlier(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add running aggregates over the preceding rows of each key (null for the key's first row)."""

        def build_window_columns(keys: Sequence[str]) -> dict[str, Column]:
            window = preceding_rows_window(keys, self.order)
            return {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }

        light = self.light.withColumns(build_window_columns(self.keys))
        if self.heavy is None:
            return replace(self, light=light)

        block_keys = [*self.keys, BLOCK]
        preceding_blocks = preceding_rows_window(self.keys, [BLOCK])
        block_totals = [
            agg.aggregate(agg.value).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        carry_cols = {
            f"_carried_{name}": agg.aggregate(f"_carried_{name}").over(preceding_blocks)
            for name, agg in aggregates.items()
        }
        combined_cols = {
            name: aggregates[name].combine(F.col(f"_carried_{name}"), within_block)
            for name, within_block in build_window_columns(block_keys).items()
        }
        carry_df = (
            self.heavy.groupBy(*block_keys).agg(*block_totals).withColumns(carry_cols)
        )
        heavy = (
            self.heavy.join(carry_df, block_keys)
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )
        return replace(self, light=light, heavy=heavy)

    def with_length(self, name: str) -> "Timeline":
        """Add the row count per key as column ``name``."""
        key_window = Window.partitionBy(*self.keys)
        light = self.light.withColumn(name, F.count("*").over(key_window))
        if self.heavy is None:
            return replace(self, light=light)
        block_keys = [*self.keys, BLOCK]
        block_counts = self.heavy.groupBy(*block_keys).agg(F.count("*").alias(name))
        key_counts = block_counts.withColumn(name, F.sum(name).over(key_window))
        return replace(self, light=light, heavy=self.heavy.join(key_counts, block_keys))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    tiebreak: str,
    max_rows_per_key: float = math.inf,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates to each probe row over the events with the same key at or before its ``at`` value.

    Both sides are unioned and sorted once, which avoids a pairwise join. ``tiebreak`` must distinguish
    rows on the same side that share a key and an ``at`` value. ``max_rows_per_key`` is an optional upper
    bound on the rows per key across both sides; providing it can save a pass over the data.
    """
    unioned = union_all(
        [
            events.withColumn("_probe", F.lit(False)),
            probes.withColumn("_probe", F.lit(True)),
        ]
    )
    max_count = most_rows_per_key(unioned, keys, max_rows_per_key)
    timeline = Timeline.of(unioned, keys, [at, "_probe", tiebreak], max_count)
    return (
        timeline.with_earlier(**aggregates)
        .rows.where("_probe")
        .select(*probes.columns, *aggregates)
    )
