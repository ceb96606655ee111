"""Skew handling splits hot keys across tasks and matches the results of plain joins and windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hopfare.operators.skew import find_hot_keys, salted_join
from hopfare.operators.timeline import (
    BLOCK,
    Timeline,
    as_of_join,
    preceding_rows_window,
    running_max,
    running_sum,
)
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark, task_size):
    """Return 3,000 rows, a third of them sharing one hot key, and set the task size to 100 rows."""
    task_size(100)
    return spark.range(3_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'hot', string(id % 50)) AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


def test_only_keys_exceeding_task_size_are_hot(skewed):
    assert_rows_equal(find_hot_keys(skewed, ["key"]).keys, [("hot", 10)])
    assert find_hot_keys(skewed, ["seq"]) is None


def test_hot_key_is_split_into_contiguous_blocks_near_task_size(skewed):
    hot_df = Timeline.of(skewed, ["key"], ["seq"]).heavy
    blocks = sorted(
        hot_df.groupBy(BLOCK).agg(F.min("seq"), F.max("seq"), F.count("*")).collect()
    )
    assert max(size for *_, size in blocks) <= 200
    assert all(
        previous[2] < current[1] for previous, current in zip(blocks, blocks[1:])
    )


def test_running_aggregates_match_plain_windows(skewed):
    timeline = Timeline.of(skewed, ["key"], ["seq"]).with_length("length")
    actual = timeline.with_earlier(
        total=running_sum("value"), peak=running_max("value")
    ).rows
    preceding_window = preceding_rows_window(["key"], ["seq"])
    expected = skewed.withColumns(
        {
            "length": F.count("*").over(Window.partitionBy("key")),
            "total": F.sum("value").over(preceding_window),
            "peak": F.max("value").over(preceding_window),
        }
    )
    assert_rows_equal(actual.select(*expected.columns), expected)


def test_as_of_join_includes_events_at_or_before_probe_time(skewed):
    timestamped = skewed.withColumn("time", F.expr("seq div 40"))
    probes = timestamped.where("seq % 7 > 0").drop("value")
    events = timestamped.where("seq % 7 = 0")
    event_rows, expected = events.collect(), []
    for probe in probes.collect():
        matching_seqs = [
            event.seq
            for event in event_rows
            if event.key == probe.key and event.time <= probe.time
        ]
        expected.append((probe.seq, max(matching_seqs, default=None)))
    events = events.withColumn("event", F.col("seq"))
    actual = as_of_join(
        probes, events, ["key"], "time", "seq", latest=running_max("event")
    )
    assert_rows_equal(actual.select("seq", "latest"), expected)


def test_salted_join_spreads_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_counts = skewed.where("key <> '1'").groupBy("key").count()
    joined = salted_join(skewed, key_counts, ["key"], find_hot_keys(skewed, ["key"]))
    assert_rows_equal(joined, skewed.join(key_counts, "key", "left"))
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) == 8
