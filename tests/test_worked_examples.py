"""Check jobs against hand-computed results, covering ties, nulls and boundary cases.

These tests can catch a misinterpreted rule in both a job and its reference SQL. All data is synthetic.
"""

from decimal import Decimal

import pytest

from tests.examples import EXAMPLE_TABLES, decision, reply, request, write
from tests.support import JOBS, assert_rows_equal, at, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **EXAMPLE_TABLES | tables)
    )


def make_users_in_neighborhoods(*neighborhoods: str | None) -> list[tuple]:
    return [
        (f"u{i}", None, None, None, neighborhood)
        for i, neighborhood in enumerate(neighborhoods)
    ]


def test_restock_plan(run):
    stock = {"owed": -2, "exact": 6, "short": 5, "unknown": None, "dormant": -1}
    decisions = [
        decision(1, -1, product="short", quantity=1),
        decision(2, -1, product="dormant"),
        decision(3, 0, product="short", quantity=3),
        decision(4, 0, product="short", quantity=2),
        decision(5, 0, product="exact", quantity=3),
        decision(6, 0, product="unknown"),
        decision(7, 13 * 86_400, product="owed"),
    ]
    stock = [(product, "shop", units) for product, units in stock.items()]
    plan_df = run("restock_plan", stock=stock, order_decisions=decisions)
    assert_rows_equal(
        plan_df, [("owed", "shop", -2, 1, 1, 3), ("short", "shop", 1, 5, 2, 4)]
    )


def test_cache_drift_audit(run):
    writes = [
        write(1, 1, "product:tea", price=b"11", weight=b"3.04"),
        write(
            2,
            2,
            "product:tea",
            ("price", b"12"),
            price=b"010",
            name=b"Tea",
            color=b"green",
        ),
        write(3, 3, "stock:tea:shop", quantity=b"007"),
        write(4, 4, "session:tea", price=b"1"),
        write(5, 5, "store:shop", weight_fee=b"-1", neighborhood_id=None),
        write(6, 6, "user:new", neighborhood_id=b"a"),
    ]
    assert_rows_equal(
        run("cache_drift_audit", stock=[("tea", "shop", 7)], cache_writes=writes),
        [
            ("product:tea", "weight", "3.0", "3.04", at(1)),
            ("product:tea", "name", None, "Tea", at(2)),
            ("store:shop", "weight_fee", "1.0", "-1", at(5)),
            ("user:new", "neighborhood_id", None, "a", at(6)),
        ],
    )


def test_scan_entities(run):
    fees = {"shop": b"1.25", "zeros": b"-01.50", "largest": b"999.9", "beyond": b"1000"}
    writes = [
        write(seq, 0, f"store:{id_}", weight_fee=fee)
        for seq, (id_, fee) in enumerate(fees.items())
    ]
    assert_rows_equal(
        run("scan_entities", cache_writes=writes).select("id", "weight_fee"),
        [
            ("shop", None),
            ("zeros", Decimal("-1.5")),
            ("largest", Decimal("999.9")),
            ("beyond", None),
        ],
    )


def test_repair_order_ids(run):
    stores = [(id_, None, None, "a", None) for id_ in ("0042", "07", "007")]
    raw_store_ids = ["42", " 0042 ", "0042", "7", "420", None]
    requests = [request(seq, store=store) for seq, store in enumerate(raw_store_ids)]
    assert_rows_equal(
        run("repair_order_ids", stores=stores, order_requests=requests),
        [(0, "store", "o0", "42", "0042"), (1, "store", "o1", " 0042 ", "0042")],
    )


def test_merge_tariff_changes(run):
    writes = [
        write(2, 0, "product:tea", price=b"12.5", weight=b"3"),
        write(1, 9, "product:tea", price=b"99"),
        write(3, 0, "product:tea", price=b"12.555"),
        write(4, 0, "store:shop", weight_fee=None, neighborhood_id=b"b"),
        write(5, 0, "product:unlisted", price=b"1"),
        write(6, 0, "product:un:listed", price=b"1"),
        write(7, 0, "product:unpriced", price=b"-1"),
    ]
    assert_rows_equal(
        run("merge_tariff_changes", cache_writes=writes),
        [
            ("product", "tea", "price", "10.00", "12.50"),
            ("product", "unlisted", "price", None, "1.00"),
            ("store", "shop", "neighborhood_id", "a", "b"),
        ],
    )


def test_apply_decisions(run):
    requests = [
        request(1),
        request(9, order="o1", quantity=5),
        request(2),
        request(3, user=None),
    ]
    decisions = [
        decision(1, state=None),
        decision(2, order="o1", state="Reprovado"),
        decision(3, order="o1"),
        decision(4, order="o2", state="aprovado"),
        decision(5, order="o3"),
        decision(6),
    ]
    assert_rows_equal(
        run("apply_decisions", order_requests=requests, order_decisions=decisions),
        [
            ("o1", "ok", 16, "Reprovado"),
            ("o2", "ok", 16, "Pendente"),
            ("o3", "unknown_user", None, "Criado"),
        ],
    )


def test_quote_as_of_arrival(run):
    writes = [
        write(5, 10, "product:tea", price=b"20"),
        write(4, 20, "product:tea", price=b"99"),
        write(6, 20, "product:tea", ("price", b"98"), price=None),
        write(7, 30, "user:ana", neighborhood_id=b"z"),
        write(8, 30, "user:ana", neighborhood_id=b"b"),
        write(9, 40, "store:shop", neighborhood_id=b"z"),
        write(10, 0, "user:new", neighborhood_id=b"a"),
    ]
    requests = [
        request(seq, seconds) for seq, seconds in enumerate([9.999, 10, 20, 30, 40])
    ]
    requests.append(request(5, 5, user="new"))
    assert_rows_equal(
        run("quote_as_of_arrival", order_requests=requests, cache_writes=writes).drop(
            "id"
        ),
        [
            (0, "ok", 2, 16),
            (1, "ok", 2, 26),
            (2, "ok", 2, 26),
            (3, "ok", 1, 23),
            (4, "unreachable", None, None),
            (5, "unknown_user", None, None),
        ],
    )


def test_tariff_history(run):
    writes = [
        write(1, 1, "product:tea", price=b"10.000", weight=b"3.05"),
        write(2, 9, "product:tea", price=b"11"),
        write(2, 9, "product:tea", price=b"11"),
        write(3, 5, "product:tea", ("price", b"77"), price=b"10"),
        write(4, 6, "product:tea", price=b"-1"),
        write(5, 7, "store:shop", weight_fee=b"999.9"),
        write(6, 8, "store:shop", weight_fee=b"1000"),
    ]
    assert_rows_equal(
        run(
            "tariff_history",
            stores=[("shop", None, None, "a", None)],
            cache_writes=writes,
        ),
        [
            ("product", "tea", "price", 0, 10, None, at(9)),
            ("product", "tea", "price", 1, 11, at(9), at(5)),
            ("product", "tea", "price", 2, 10, at(5), None),
            ("product", "tea", "weight", 0, 3, None, None),
            ("store", "shop", "weight_fee", 0, None, None, at(7)),
            ("store", "shop", "weight_fee", 1, Decimal("999.9"), at(7), None),
        ],
    )


def test_settle_with_recounts(run):
    recounts = [
        (2, 10, b"5"),
        (2, 10, b"5"),
        (1, 10, b"9"),
        (3, 20, b"-4"),
        (4, 30, b"1"),
    ]
    orders = [(9, 5, 1), (2, 10, 3), (1, 10, 4), (3, 20, 1), (4, 30, 1), (5, 30, 0)]
    settled_df = run(
        "settle_with_recounts",
        stock=[("tea", "shop", None)],
        cache_writes=[
            write(seq, seconds, "stock:tea:shop", quantity=qty)
            for seq, seconds, qty in recounts
        ],
        order_decisions=[
            decision(seq, seconds, quantity=qty) for seq, seconds, qty in orders
        ],
    )
    assert_rows_equal(
        settled_df.drop("id"),
        [
            (9, "no_stock_row", None),
            (1, "fulfilled", 1),
            (2, "insufficient_stock", 1),
            (3, "fulfilled", 0),
            (4, "fulfilled", 0),
        ],
    )


def test_redelivery_stock_impact(run):
    decisions = [
        decision(1, order="x", quantity=4),
        decision(2, order="x", quantity=4),
        decision(3, order="y", quantity=None),
        decision(4, order="y", quantity=6),
        decision(5, order="x", product="jam", quantity=2),
        decision(6, order="z", product="oil"),
    ]
    stock = [("tea", "shop", 10), ("jam", "shop", 1), ("oil", "shop", 1)]
    assert_rows_equal(
        run("redelivery_stock_impact", stock=stock, order_decisions=decisions),
        [("tea", "shop", 1, 4, 2, 0, 1), ("jam", "shop", 1, 0, 1, 1, 0)],
    )


def test_quote_queue_backlog(run):
    requests = [request(1, 3590), request(2, 3600), request(3, 3600), request(4, 3650)]
    requests += [request(5, 3620, order="o1"), request(6, 7200)]
    replies = [
        reply("o1", 3589),
        reply("o2", 3600),
        reply("o3", 3660),
        reply("o4", 3710.001),
    ]
    assert_rows_equal(
        run(
            "quote_queue_backlog",
            order_requests=requests,
            quote_replies=[*replies, reply("o6", 7200)],
        ),
        [(at(), 1, 1, 1), (at(hours=1), 3, 1, 2), (at(hours=2), 1, 0, 0)],
    )


@pytest.mark.parametrize("rows_per_task", [1_000, 2])
def test_best_new_store_site(run, task_size, rows_per_task):
    task_size(rows_per_task)
    sites_df = run(
        "best_new_store_site",
        app_users=make_users_in_neighborhoods("b", "c", "z", None, "unlisted"),
    )
    assert_rows_equal(sites_df, [("a", 2, 3, "b", 1), ("z", 1, None, "z", 0)])


def test_store_catchment(run):
    stores = [
        (id_, None, None, site, None)
        for id_, site in [("west", "a"), ("east", "c"), ("?", None)]
    ]
    assert_rows_equal(
        run(
            "store_catchment",
            stores=stores,
            app_users=make_users_in_neighborhoods("a", "b", "b", "z", None),
        ),
        [
            ("west", 0, 1, 1, 1),
            ("west", 1, 2, 3, 2),
            ("east", 1, 2, 2, 2),
            ("east", 2, 1, 3, 0),
        ],
    )


def test_products_ordered_together(run):
    items = [
        (f"u{i}", product, 0) for i in range(5) for product in ("tea", "jam", "tea")
    ]
    items += [(f"u{i}", "oil", 86_399) for i in range(4)] + [("u4", "oil", 86_400)]
    items += [(None, "tea", 0), (None, "oil", 0), ("u9", "unlisted", 0)]
    pairs_df = run(
        "products_ordered_together",
        products=[(name, None, None, None) for name in ("tea", "jam", "oil")],
        order_requests=[
            request(seq, seconds, user=u, product=p)
            for seq, (u, p, seconds) in enumerate(items)
        ],
    )
    assert_rows_equal(pairs_df, [("jam", "tea", 5, 5, 5, 1.2)])


def test_decision_integrity_audit(run):
    audit_df = run(
        "decision_integrity_audit",
        order_requests=[
            request(1, user=None),
            request(9, order="o1", quantity=2),
            request(2),
        ],
        quote_replies=[reply("o1", 10), reply("o1", 10), reply("o2", 10.001)],
        order_decisions=[
            decision(1, 10, user=None),
            decision(2, 10),
            decision(3, 10, order="o1", user=None, quantity=2),
            decision(4, 10, order="o1", state=None),
            decision(5, 10),
        ],
    )
    flags_by_seq = {
        row.seq: {name for name in audit_df.columns[2:] if row[name]}
        for row in audit_df.collect()
    }
    assert flags_by_seq == {
        2: {"unquoted"},
        3: {"altered", "repeated"},
        4: {"altered", "bad_state", "repeated", "contradicts"},
        5: {"no_request", "unquoted"},
    }


def test_stream_low_stock_alerts(run):
    stock = {"tea": 12, "jam": 10, "oil": 9, "ink": None}
    orders = [
        ("tea", 2),
        ("tea", 11),
        ("tea", 1),
        ("jam", 10),
        ("oil", 1),
        ("oil", 8),
        ("ink", 1),
    ]
    alerts_df = run(
        "stream_low_stock_alerts",
        stock=[(product, "shop", units) for product, units in stock.items()],
        order_decisions=[
            decision(seq, product=p, quantity=qty)
            for seq, (p, qty) in enumerate(orders)
        ],
    )
    assert_rows_equal(
        alerts_df.select("id_product", "alert", "seq", "stock_after"),
        [
            ("tea", "low", 2, 9),
            ("jam", "low", 3, 0),
            ("jam", "empty", 3, 0),
            ("oil", "empty", 5, 0),
        ],
    )


def test_stream_order_status(run):
    status_df = run(
        "stream_order_status",
        order_requests=[
            request(1, 5),
            request(9, 1, order="o1"),
            request(2, 2),
            request(3, 3),
        ],
        quote_replies=[reply("o2", 60), reply("o2", 0), reply("o2", 0)],
        order_decisions=[
            decision(1, 2, state="Pendente"),
            decision(2, 90, order="o1", state="Reprovado"),
            decision(3, 0, order="o1"),
            decision(4, 4, state=None),
        ],
    )
    assert_rows_equal(
        status_df,
        [
            ("o1", "Reprovado", at(1), None, at(90)),
            ("o2", "Pendente", at(2), at(0), None),
            ("o3", "Criado", at(3), None, None),
            ("o4", None, None, None, None),
        ],
    )


def test_stream_cache_upsert(run):
    writes = [
        write(2, 0, "k", ("a", b"first"), a=b" last "),
        write(2, 0, "k", ("a", b"first"), a=b" last "),
        write(1, 50, "k", a=b"older", b=b""),
        write(3, 99, "k", (None, b"nameless"), a=None, b=b"\xff"),
        write(4, 99, "nothing counts", a=None),
    ]
    assert_rows_equal(
        run("stream_cache_upsert", cache_writes=writes),
        [("k", {"a": " last ", "b": ""}, 2, 2)],
    )
