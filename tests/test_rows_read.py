"""Streaming jobs reuse earlier results to avoid redundant scans. All rows and messages are synthetic."""

import json
import math
import re
from decimal import Decimal

import pytest

from hopfare.operators import skew, timeline
from hopfare.plans import streams
from hopfare.runtime import materialize_with_metrics
from hopfare.sources.stored import OutputFolder, StoredTable
from hopfare.streaming.client import ReceivedQuoteStore, build_decision_messages
from hopfare.streaming.inputs import follow
from hopfare.streaming.matching import start_timeout_watch
from hopfare.streaming.worker import WORKER_OUTCOMES_SCHEMA
from tests.examples import EXAMPLE_TABLES, decision, reply, request
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows_equal,
    at,
    write_to_inbox,
    write_tables,
)

QUOTE_SCHEMA = (
    "id string, seq bigint, received_at timestamp, price decimal(38,2), reply string"
)
DECISION_SCHEMA = "seq bigint, id string, state string, decided_at timestamp"


@pytest.fixture
def key_searches(monkeypatch) -> list[list[str]]:
    """Record the key columns of every timeline scan that runs only to detect hot keys."""
    scans = []
    original_count = timeline.most_rows_per_key
    original_find = timeline.find_hot_keys

    def spy_most_rows_per_key(df, keys, *known_bound):
        if not known_bound or known_bound[0] > skew.rows_per_task(df.sparkSession):
            scans.append(keys)
        return original_count(df, keys, *known_bound)

    def spy_find_hot_keys(df, keys):
        scans.append(keys)
        return original_find(df, keys)

    monkeypatch.setattr(timeline, "most_rows_per_key", spy_most_rows_per_key)
    monkeypatch.setattr(timeline, "find_hot_keys", spy_find_hot_keys)
    return scans


@pytest.mark.parametrize(
    "hot, rows", [("'hot'", 0), ("'hot'", 50_000), ("NULL", 50_000)]
)
def test_write_metrics_give_upper_bound_on_rows_per_key(spark, hot, rows):
    keys_df = spark.range(rows, numPartitions=4).selectExpr(
        f"if(id % 5 = 0, {hot}, string(id)) AS id"
    )
    _, metrics = materialize_with_metrics(keys_df, most=skew.rows_per_key_bound(["id"]))
    assert rows / 5 <= metrics["most"] <= rows / 5 * 1.01


def test_round_trip_skips_hot_key_detection(spark, tmp_path, task_size, key_searches):
    task_size(10)
    products = [(f"p{n}", *EXAMPLE_TABLES["products"][0][1:]) for n in range(60)]
    source = write_tables(
        tmp_path,
        **EXAMPLE_TABLES
        | {
            "products": products,
            "stock": [(f"p{n}", "shop", n % 2) for n in range(60)],
        },
        order_requests=[request(n, product=f"p{n}") for n in range(60)],
        order_decisions=[decision(n, 1) for n in range(60)],
    )
    outcomes = streams.stream_order_round_trip(spark, source)
    assert_matches_sql(outcomes, source, REFERENCE_SQL["stream_order_round_trip"])
    assert key_searches == []


def test_round_trip_detects_hot_order_across_batches(
    spark, tmp_path, task_size, key_searches
):
    task_size(10)
    requests = [request(n, n, "o", quantity=n + 1) for n in range(18)]
    decisions = [decision(1, 9, "o")]
    source = write_tables(
        tmp_path, **EXAMPLE_TABLES, order_requests=requests, order_decisions=decisions
    )
    outcomes = streams.stream_order_round_trip(spark, source)
    assert_matches_sql(outcomes, source, REFERENCE_SQL["stream_order_round_trip"])
    assert ["id"] in key_searches


def test_invalid_and_duplicate_decisions_are_processed_in_one_scan(spark, capsys):
    decision_rows = [(1, "o", "Aprovado")] * 2 + [
        (2, "o", None),
        (3, None, "Aprovado"),
        (4, None, ""),
    ]
    decisions = spark.createDataFrame(
        [(*row, at(1)) for row in decision_rows], DECISION_SCHEMA
    )
    quotes = spark.createDataFrame([("o", 1, at(), Decimal(10), "{}")], QUOTE_SCHEMA)
    messages = build_decision_messages(decisions, quotes)
    messages.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 2
    unsent = [
        (2, False, "unreadable_state"),
        (3, False, "no_quote"),
        (4, False, "unreadable_state"),
    ]
    assert_rows_equal(
        messages.selectExpr("seq", "body IS NOT NULL", "reason"),
        [(1, True, None)] * 2 + unsent,
    )


def test_quote_lookup_prunes_later_days_but_keeps_null_timestamps(spark, capsys):
    timestamps = [None, at(days=-9), at(hours=1), at(days=1)]
    quote_rows = [
        ("o", seq, timestamp, Decimal(10), "{}")
        for seq, timestamp in enumerate(timestamps)
    ]
    output = OutputFolder(spark)
    output.table("outcomes", WORKER_OUTCOMES_SCHEMA).append(
        spark.createDataFrame(quote_rows, QUOTE_SCHEMA), 1
    )
    quote_store = ReceivedQuoteStore(output)
    quote_store.catch_up()
    for decided_at, expected_seqs in [(None, [[0]]), (at(hours=1), [[0], [1], [2]])]:
        decisions = spark.createDataFrame(
            [(1, "o", "Aprovado", decided_at)], DECISION_SCHEMA
        )
        candidates, max_rows_per_order = quote_store.open_to(decisions)
        assert_rows_equal(candidates.select("seq"), expected_seqs)
        assert max_rows_per_order == 5
    candidates.explain("formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(day", capsys.readouterr().out)
    assert ReceivedQuoteStore(output).open_to(decisions.limit(0))[1] == math.inf


def test_worker_writes_only_tables_with_new_rows(spark, tmp_path):
    source = write_tables(tmp_path, **EXAMPLE_TABLES)
    inbox = tmp_path / "inbox"
    output = OutputFolder(spark, tmp_path / "output")
    body = json.dumps(
        {"id_user": "ana", "id_store": "shop", "id_product": "tea", "quantity": 1}
    )

    def run_batch(*messages: tuple) -> list[tuple[int, int]]:
        write_to_inbox(
            inbox,
            queue_messages=[(seq, at(), task, text) for seq, task, text in messages],
        )
        streams.stream_order_worker(spark, source, output.folder, str(inbox))
        tables = [
            StoredTable.open(spark, output.path(name))
            for name in ("replies", "quarantine")
        ]
        return [(table.version, table.read().count()) for table in tables]

    assert run_batch((1, "settle", body)) == [(1, 0), (1, 0)]
    assert run_batch((2, "quote", body)) == [(2, 1), (1, 0)]
    assert run_batch((3, None, body), (4, "settle", None)) == [(2, 1), (3, 2)]
    rejected = [(3, "unknown_task"), (4, "malformed")]
    assert_rows_equal(output.read("quarantine").select("seq", "reason"), rejected)
    assert_rows_equal(
        output.read("outcomes").where("seq > 2").select("seq", "outcome"), rejected
    )


def test_timeout_watch_reads_each_batch_once(spark, tmp_path, key_searches):
    logs = {
        "order_requests": [request(1), request(2)],
        "quote_replies": [reply("o1", 3)],
    }
    write_to_inbox(tmp_path, **logs)
    job = start_timeout_watch(
        *[follow(spark, str(tmp_path / log), log) for log in logs], OutputFolder(spark)
    )
    assert_rows_equal(job.finish().select("seq", "latency_ms"), [(1, 3_000), (2, None)])
    assert sum(progress.numInputRows for progress in job.query.recentProgress) == 3
    assert key_searches == []


def test_timeouts_handle_nulls_and_duplicates_across_day_and_batch_boundaries(
    spark, tmp_path, empty
):
    null_id_request = (3, None, *request(3, -5)[2:])
    null_time_request = (*request(4)[:-1], None)
    batches = [
        (
            [request(1, -5), request(1, -5), null_id_request, null_time_request],
            [reply("o2", 86_410)] * 2,
        ),
        ([], []),
        ([request(2, 86_395)], [reply("o1", 5), reply(None, 6), ("o4", None, None)]),
    ]
    for requests, replies in batches:
        write_to_inbox(
            tmp_path / "inbox", order_requests=requests, quote_replies=replies
        )
        actual = streams.stream_quote_timeouts(
            spark, empty, tmp_path / "output", str(tmp_path / "inbox")
        )
    assert_rows_equal(
        actual.select("seq", "latency_ms"), [(1, 10_000), (2, 15_000), (3, None)]
    )


def test_late_quote_matches_duplicate_decision_once_per_delivery(
    spark, tmp_path, empty
):
    decision_row = decision(1, 5)
    for replies, decisions in [
        ([], [decision_row, decision_row]),
        ([], [decision_row]),
        ([reply("o1", 0)], []),
    ]:
        write_to_inbox(
            tmp_path / "inbox", quote_replies=replies, order_decisions=decisions
        )
        actual = streams.stream_decisions(
            spark, empty, tmp_path / "output", str(tmp_path / "inbox")
        )
    assert_rows_equal(actual.select("seq", "wait_ms"), [(1, 5_000)] * 2)
