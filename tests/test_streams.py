"""Tests for streaming jobs that read files from an inbox directory and restart for each new input."""

import os
import time
from decimal import Decimal
from pathlib import Path

import pytest

from hopfare.graph.network import RoadNetwork
from hopfare.plans import orders, streams
from hopfare.runtime import submit_in_background
from hopfare.sources import stored
from hopfare.sources.folders import Folder
from hopfare.sources.stored import OutputFolder
from hopfare.streaming import inputs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    JOBS,
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows_equal,
    at,
    write_to_inbox,
    run_jobs_concurrently,
    fetch_sql_rows,
    write_rows,
    write_tables,
)

MASTER_TABLES = {
    "neighborhoods": [("north", None), ("south", None)],
    "neighbors": [("north", "south", 7)],
    "app_users": [("ana", None, None, None, "north")],
    "stores": [("shop", None, None, "north", Decimal(1))],
    "products": [("tea", None, Decimal(10), Decimal(3))],
}


@pytest.fixture
def feed(spark, tmp_path, empty):
    """Write rows to the inbox, run a job on all available input, and return its output."""

    def run_job(job, source=empty, **rows_by_table):
        write_to_inbox(tmp_path / "inbox", **rows_by_table)
        return job(spark, source, tmp_path / "output", str(tmp_path / "inbox"))

    return run_job


def request(seq: int, event_time, order="o1", store="shop") -> tuple:
    return seq, order, event_time, "ana", store, "tea", 2, event_time


def decision(seq: int, event_time, order="o1", state="Aprovado") -> tuple:
    return seq, order, event_time, "ana", "shop", "tea", 2, state, event_time


def test_replay_preserves_log_order_across_batches(spark, tmp_path):
    log_df = spark.range(5_000).selectExpr("id * 7919 % 5000 AS seq")
    batches = []
    for [stream_df] in inputs.replay_logs(
        {"log": log_df}, {"log": log_df["seq"]}, 120, str(tmp_path / "copy")
    ):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row.seq for row in batch_df.collect())
            )
        )
        writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) == 3 and sum(batches, []) == list(range(5_000))


def test_results_match_sql_after_compaction_into_buckets_and_day_partitions(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(inputs, "FEWEST_BATCHES", 5)
    monkeypatch.setattr(stored, "WRITES_BETWEEN_MERGES", 2)
    monkeypatch.setattr(stored, "BUCKET_BYTES", 1_500)
    jobs = [
        "order_intake",
        "order_worker",
        "quote_timeouts",
        "customer_sessions",
        "first_deliveries",
    ]

    def assert_job_matches_sql(job_name: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, awkward), awkward, REFERENCE_SQL[job_name]
        )

    for future in run_jobs_concurrently(
        [f"stream_{job}" for job in jobs], assert_job_matches_sql
    ).values():
        future.result()


def test_replay_accepts_appended_rows_and_rejects_other_changes(spark, tmp_path):
    def run_settlement(*seqs: int):
        decisions = [decision(seq, at()) for seq in seqs]
        source = write_tables(
            tmp_path, stock=[("tea", "shop", 5)], order_decisions=decisions
        )
        return streams.stream_settlement(spark, source, tmp_path / "output").select(
            "seq", "stock_after"
        )

    assert_rows_equal(run_settlement(), [])
    assert_rows_equal(run_settlement(2), [(2, 3)])
    assert_rows_equal(run_settlement(6, 2, 4), [(2, 3), (4, 1), (6, 1)])
    for changed_seqs in [(2, 3, 4, 6), (2, 6, 7), (1, 4, 6)]:
        with pytest.raises(ValueError, match="have changed"):
            run_settlement(*changed_seqs)


def test_settlement_rejects_out_of_order_batch(feed):
    feed(streams.stream_settlement, order_decisions=[decision(5, at())])
    with pytest.raises(Exception, match="seq 4 arrived after 5"):
        feed(
            streams.stream_settlement,
            order_decisions=[decision(4, at()), decision(6, at())],
        )


def test_worker_reads_encoded_orders_as_json_lines(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **MASTER_TABLES,
        stock=[("tea", "shop", 5)],
        order_requests=[request(1, at())],
    )
    quote_msg = orders.encode_new_orders(spark, source).first().message
    approval_msg = quote_msg.replace("Criado", "Aprovado")
    for task, lines in [
        ("quote", [quote_msg]),
        ("settle", [approval_msg, "", approval_msg, approval_msg]),
    ]:
        (tmp_path / "inbox/queue_messages" / task).mkdir(parents=True)
        (tmp_path / "inbox/queue_messages" / task / "sent.txt").write_text(
            "\n".join(lines)
        )
        outcomes_df = streams.stream_order_worker(
            spark,
            source,
            tmp_path / "output",
            str(tmp_path / "inbox"),
            inbox_format="lines",
        )
    assert [
        (row.outcome, row.price, row.stock_after)
        for row in sorted(outcomes_df.collect())
    ] == [
        ("ok", 20, None),
        ("fulfilled", None, 3),
        ("malformed", None, None),
        ("fulfilled", None, 1),
        ("insufficient_stock", None, 1),
    ]


def test_shortest_paths_are_computed_once_across_batches(spark, awkward, monkeypatch):
    calls, solve = [], RoadNetwork.solve
    monkeypatch.setattr(
        RoadNetwork,
        "solve",
        lambda *args, **kw: calls.append(args) or solve(*args, **kw),
    )
    streams.stream_quotes(spark, awkward)
    assert len(calls) == 1


def test_reads_file_with_old_modification_time(tmp_path, feed):
    feed(streams.stream_store_demand, order_requests=[request(1, at())])
    restored_path = tmp_path / "inbox" / "order_requests" / "restored.parquet"
    write_rows(restored_path, "order_requests", [request(2, at())])
    os.utime(restored_path, (at().timestamp(), at().timestamp()))
    assert_rows_equal(feed(streams.stream_store_demand).select("requests"), [[2]])


def test_worker_persists_stock_across_restarts(feed, awkward):
    messages = generate_edge_case_tables()["queue_messages"]
    for batch in (messages[:1], messages[1:250], messages[250:]):
        outcomes_df = feed(streams.stream_order_worker, awkward, queue_messages=batch)
    assert_matches_sql(outcomes_df, awkward, REFERENCE_SQL["stream_order_worker"])


def test_running_stream_picks_up_new_prices_and_stores(spark, tmp_path):
    source = Path(write_tables(tmp_path / "tables", **MASTER_TABLES))
    inbox = tmp_path / "inbox"
    write_to_inbox(
        inbox, order_requests=[request(1, at()), request(2, at(), store="kiosk")]
    )
    future = submit_in_background(
        spark,
        lambda: streams.stream_quotes(
            spark, source, tmp_path / "output", str(inbox), "1 second"
        ),
    )
    while not (spark.streams.active or future.done()):
        time.sleep(0.1)
    [query] = spark.streams.active
    try:
        query.processAllAvailable()
        write_rows(
            source / "products.parquet",
            "products",
            [("tea", None, Decimal(20), Decimal(3))],
        )
        write_rows(
            source / "stores.parquet",
            "stores",
            [("kiosk", None, None, "south", Decimal(1))],
        )
        write_to_inbox(inbox, order_requests=[request(3, at(), store="kiosk")])
        query.processAllAvailable()
    finally:
        query.stop()
    quotes_df = future.result().select("seq", "quote_status", "price")
    assert_rows_equal(
        quotes_df, [(1, "ok", 20), (2, "unknown_store", None), (3, "ok", 46)]
    )


def test_late_reply_corrects_timeout(feed):
    def run_quote_timeouts(requests, replies):
        result_df = feed(
            streams.stream_quote_timeouts,
            order_requests=requests,
            quote_replies=replies,
        )
        return result_df.select("seq", "timed_out", "latency_ms")

    early_reply = ("o2", at(60, days=30), None)
    assert_rows_equal(
        run_quote_timeouts([request(1, at())], [early_reply]), [(1, True, None)]
    )
    updated_df = run_quote_timeouts(
        [request(2, at(days=30), "o2")], [("o1", at(40), None)]
    )
    assert_rows_equal(updated_df, [(1, False, 40_000), (2, False, 60_000)])
    assert_rows_equal(
        run_quote_timeouts([], [("o1", at(0.0019), None)]),
        [(1, False, 1), (2, False, 60_000)],
    )


def test_late_event_preserves_reply_match_outside_its_window(feed):
    job = streams.stream_quote_timeouts
    feed(
        job, order_requests=[request(1, at(50))], quote_replies=[("o1", at(100), None)]
    )
    timeouts_df = feed(job, quote_replies=[("o1", at(), None)])
    assert_rows_equal(timeouts_df.select("timed_out", "latency_ms"), [(False, 50_000)])


def test_quote_joins_to_decision_regardless_of_lateness(feed):
    job = streams.stream_decisions
    decisions = [decision(1, at(minutes=5)), decision(2, at(days=30), "o2")]
    feed(job, quote_replies=[("o3", at(days=30), None)], order_decisions=decisions)
    result_df = feed(
        job,
        quote_replies=[("o1", at(minutes=-5), worker) for worker in ("first", "copy")],
    )
    assert_rows_equal(result_df.select("seq", "wait_ms"), [(1, 600_000)])


def test_late_request_merges_two_sessions(feed):
    job = streams.stream_customer_sessions
    assert (
        feed(
            job, order_requests=[request(1, at()), request(2, at(hours=1), "o2")]
        ).count()
        == 2
    )
    merged_df = feed(
        job, order_requests=[request(3, at(minutes=30), "o2", store="kiosk")]
    )
    assert_rows_equal(merged_df, [("ana", at(), at(hours=1), 3, 2, 2)])


def test_batch_replayed_after_commit_still_persists_state(feed, monkeypatch):
    job = streams.stream_first_deliveries
    original_touch = Folder.touch

    def commit_then_fail(folder, marker):
        original_touch(folder, marker)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", commit_then_fail)
        feed(job, order_decisions=[decision(2, at(5)), decision(1, at())])
    next_batch = [
        decision(3, at(days=400)),
        decision(4, at(days=400), state="Reprovado"),
    ]
    assert_rows_equal(feed(job, order_decisions=next_batch).select("seq"), [[1], [4]])


def approval(seq: int, event_time, quantity: int) -> tuple:
    """Build a queue message row with a synthetic order approval payload."""
    item_fields = f'"id_store": "shop", "id_product": "tea", "quantity": {quantity}'
    return (
        seq,
        event_time,
        "settle",
        f'{{"id": "o{seq}", "id_user": "ana", {item_fields}, "state": "Aprovado"}}',
    )


def test_redelivered_or_stale_recount_does_not_restock(spark, tmp_path, feed):
    def make_recount(seq: int, event_time) -> tuple:
        return seq, event_time, "stock:tea:shop", [{"name": "quantity", "value": b"10"}]

    job = streams.live_dashboard_feed
    feed(
        job,
        queue_messages=[approval(1, at(30), 10)],
        cache_writes=[make_recount(1, at(10))],
    )
    stale_recounts = [make_recount(1, at(10)), make_recount(2, at(20))]
    hourly_df = feed(
        job, queue_messages=[approval(2, at(40), 10)], cache_writes=stale_recounts
    )
    assert_rows_equal(
        hourly_df.select("units_sold", "cancelled_orders", "stock_writes"), [(10, 1, 2)]
    )
    assert_rows_equal(
        OutputFolder(spark, tmp_path / "output").read("stock"), [("tea", "shop", 0)]
    )


def test_dashboard_reflects_orders_and_recounts(spark, tmp_path, feed):
    job = streams.live_dashboard_feed
    source = write_tables(tmp_path, stock=[("tea", "shop", 12)])
    first_batch = [approval(1, at(1), 12), approval(2, at(2), 1)]
    feed(job, source, queue_messages=first_batch, cache_writes=[])
    recount = (1, at(hours=1), "stock:tea:shop", [{"name": "quantity", "value": b"30"}])
    second_batch = [(3, at(3), "quote", "ping"), approval(4, at(hours=1), 5)]
    hourly_df = feed(
        job, source, queue_messages=second_batch, cache_writes=[recount, recount]
    )

    metric_cols = [
        "messages",
        "faulty_messages",
        "units_sold",
        "stock_rows_emptied",
        "stock_writes",
    ]
    expected = [(at(), 3, 1, 12, 1, 0, 0.5), (at(hours=1), 1, 0, 5, 0, 1, 1.0)]
    assert_rows_equal(
        hourly_df.select("hour_start", *metric_cols, "fill_rate"), expected
    )
    stock_df = OutputFolder(spark, tmp_path / "output").read("stock")
    assert_rows_equal(stock_df, [("tea", "shop", 25)])


def test_dashboard_is_independent_of_batch_boundaries(spark, awkward, monkeypatch):
    batched_df = streams.live_dashboard_feed(spark, awkward)
    totals_sql = "SELECT count(*), (SELECT count(DISTINCT seq) FROM cache_writes) FROM queue_messages"
    assert_rows_equal(
        batched_df.groupBy().sum("messages", "cache_writes"),
        fetch_sql_rows(awkward, totals_sql),
    )
    monkeypatch.setattr(inputs, "FEWEST_BATCHES", 1)
    assert_rows_equal(streams.live_dashboard_feed(spark, awkward), batched_df)
