"""End-to-end tests of multi-step jobs against hand-computed results. All rows and messages are synthetic."""

import json
from decimal import Decimal

from hopfare.graph.network import RoadNetwork
from hopfare.plans.quoting import quote_orders, refresh_and_requote
from hopfare.plans.settlement import reconcile_settled_prices
from hopfare.plans.streams import stream_live_quoting, stream_order_round_trip
from hopfare.sources.stored import OutputFolder
from tests.examples import EXAMPLE_TABLES, decision, request, write
from tests.support import assert_rows_equal, at, write_to_inbox, write_tables


def message(seq: int, seconds: float = 0, task: str = "quote", **fields) -> tuple:
    order = {
        "id": "o",
        "id_user": "ana",
        "id_store": "shop",
        "id_product": "tea",
        "quantity": 1,
    }
    return seq, at(seconds), task, json.dumps(order | fields)


def approval(seq: int, price: object, **fields) -> tuple:
    return message(seq, task="settle", **{"state": "Aprovado", "price": price} | fields)


def test_claimed_prices_are_reconciled_against_latest_prior_quote(spark, tmp_path):
    min_price = "-" + "9" * 36
    messages = [
        approval(1, 16),
        message(2),
        approval(3, "16.004"),
        approval(4, 15.99),
        message(5, quantity=2),
        message(6, id_user="unlisted"),
        approval(7, 16),
        approval(8, 33, quantity=2),
        approval(9, "", quantity=2),
        approval(10, min_price, quantity=2),
        message(11, id=None),
        approval(12, 16, id=None),
        approval(13, 16, state="Reprovado"),
        approval(14, 32, quantity=2),
    ]
    source = write_tables(
        tmp_path, **EXAMPLE_TABLES, stock=[("tea", "shop", 12)], queue_messages=messages
    )
    assert_rows_equal(
        reconcile_settled_prices(spark, source).drop("id", "id_store"),
        [
            (1, 16, None, None, None, "unquoted"),
            (3, 16, 2, 16, 0, "matches"),
            (4, Decimal("15.99"), 2, 16, Decimal("-0.01"), "under"),
            (7, 16, 5, 32, -16, "altered"),
            (8, 33, 5, 32, 1, "over"),
            (9, None, 5, 32, None, "no_price"),
            (10, Decimal(min_price), 5, 32, None, "under"),
            (12, 16, None, None, None, "unquoted"),
        ],
    )


def test_open_orders_are_requoted_from_stored_tables_without_rebuild(
    spark, tmp_path, monkeypatch
):
    source = write_tables(
        tmp_path,
        **EXAMPLE_TABLES
        | {
            "stores": [
                *EXAMPLE_TABLES["stores"],
                ("lost", None, None, "unlisted", Decimal(1)),
            ]
        },
        order_requests=[
            request(1),
            request(2, order="o1", quantity=5),
            request(3, user="bia", store="kiosk"),
            request(4),
            request(5, store="lost"),
        ],
        order_decisions=[decision(1, state="aprovado"), decision(4, state="Reprovado")],
        cache_writes=[
            write(1, 9, "neighbors:c:a", distance=b"far"),
            write(3, 0, "product:tea", price=b"11"),
            write(2, 9, "product:tea", price=b"99"),
            write(4, 0, "neighborhood:new", name=b""),
            write(5, 0, "neighbors:new:a", distance=b"1"),
            write(6, 0, "user:bia", neighborhood_id=b"b"),
            write(7, 0, "store:kiosk", neighborhood_id=b"new", weight_fee=b"2"),
        ],
    )
    expected = [
        ("o1", "ok", 2, 16, "ok", 1, 14, -2),
        ("o3", "unknown_user", None, None, "ok", 2, 23, None),
        ("o5", "unreachable", None, None, "unreachable", None, None, None),
    ]
    stored_path = str(tmp_path / "refreshed")
    assert_rows_equal(refresh_and_requote(spark, source, stored_path), expected)

    monkeypatch.delattr(RoadNetwork, "__init__")
    (tmp_path / "cache_writes.parquet").write_text("no longer readable")
    assert_rows_equal(refresh_and_requote(spark, source, stored=stored_path), expected)
    prices_df = quote_orders(spark, source, stored=stored_path).select("seq", "price")
    assert_rows_equal(prices_df, [(1, 14), (2, 70), (3, 23), (4, 14), (5, None)])


LIVE_WRITES = [
    write(1, 10, "user:bia", name=b"Bia"),
    write(2, 20, "user:bia", neighborhood_id=b"b"),
    write(4, 30, "product:tea", price=b"20"),
    write(3, 40, "product:tea", price=b"99", weight=b"5"),
    write(5, 50, "store:shop", neighborhood_id=b"b"),
    write(6, 0, "user:b:ia", neighborhood_id=b"b"),
]
LIVE_MESSAGES = [
    message(1, 19.999999, id_user="bia"),
    message(2, 20, id_user="bia"),
    message(3, 30),
    message(4, 40),
    message(5, 50),
    message(6, 50, id_user="b:ia"),
    (7, at(50), "quote", "ping"),
    approval(8, 16),
]
EXPECTED_LIVE_QUOTES = [
    (1, "o", "unknown_user", None, None),
    (2, "o", "ok", 1, 13),
    (3, "o", "ok", 2, 26),
    (4, "o", "ok", 2, 30),
    (5, "o", "ok", 1, 25),
    (6, "o", "unknown_user", None, None),
    (7, None, "malformed", None, None),
]


def test_live_quotes_reflect_user_product_and_store_updates(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **EXAMPLE_TABLES,
        queue_messages=LIVE_MESSAGES,
        cache_writes=LIVE_WRITES * 2,
    )
    output = OutputFolder(spark, tmp_path / "output")
    assert_rows_equal(
        stream_live_quoting(spark, source, output.folder), EXPECTED_LIVE_QUOTES
    )

    assert_rows_equal(
        output.read("app_users").select("id", "neighborhood_id"),
        [("ana", "c"), ("bia", "b")],
    )
    assert_rows_equal(
        output.read("products").select("id", "price", "weight"), [("tea", 20, 5)]
    )
    reply_prices = [
        json.loads(line.value)["price"] for line in output.read("replies").collect()
    ]
    assert sorted(reply_prices) == [13, 25, 26, 30]
    quarantined_df = output.read("quarantine").selectExpr(
        "seq", "reason", "body = 'ping'"
    )
    assert_rows_equal(
        quarantined_df,
        [(1, "unknown_user", 0), (6, "unknown_user", 0), (7, "malformed", 1)],
    )


def test_early_arriving_cache_writes_do_not_affect_older_requests(spark, tmp_path):
    source = write_tables(tmp_path, **EXAMPLE_TABLES)
    inbox = tmp_path / "inbox"
    for messages, writes in [([], LIVE_WRITES), (LIVE_MESSAGES, LIVE_WRITES[3:4])]:
        write_to_inbox(inbox, queue_messages=messages, cache_writes=writes)
        quotes_df = stream_live_quoting(spark, source, tmp_path / "output", str(inbox))
    assert_rows_equal(quotes_df, EXPECTED_LIVE_QUOTES)


def test_round_trip_settles_on_quoted_terms_and_processes_appended_rows(
    spark, tmp_path
):
    requests = [
        request(1, 0, "o"),
        request(2, 20, "o", quantity=3),
        request(3, 10, "o", quantity=2),
        request(4, 10, "o", quantity=0),
    ]
    decisions = [
        decision(1, -0.000001, "o"),
        decision(2, 9, "o", quantity=7),
        decision(3, 10, "o", state="aprovado"),
        decision(4, 10, "o", state="Reprovado"),
        decision(5, 30, "o"),
        decision(6, 30, "o"),
    ]
    output = OutputFolder(spark, tmp_path / "output")
    master_tables = EXAMPLE_TABLES | {"stock": [("tea", "shop", 4)]}
    for request_rows, decision_rows in [
        (requests[:1], decisions[:2]),
        (requests, decisions),
    ]:
        source = write_tables(
            tmp_path,
            **master_tables,
            order_requests=request_rows,
            order_decisions=decision_rows,
        )
        outcomes_df = stream_order_round_trip(spark, source, output.folder)

    assert_rows_equal(
        outcomes_df.drop("id"),
        [
            ("quote", 1, "ok", "Pendente", 16, None),
            ("quote", 2, "ok", "Pendente", 48, None),
            ("quote", 3, "ok", "Pendente", 32, None),
            ("quote", 4, "invalid_quantity", "Criado", None, None),
            ("settle", 2, "fulfilled", "Aprovado", 16, 3),
            ("settle", 4, "not_approved", "Reprovado", 32, None),
            ("settle", 5, "fulfilled", "Aprovado", 32, 1),
            ("settle", 6, "insufficient_stock", "Cancelado", 32, 1),
        ],
    )
    assert_rows_equal(output.read("stock"), [("tea", "shop", 1)])
    unsent_df = output.read("unsent_decisions").select("seq", "reason")
    assert_rows_equal(unsent_df, [(1, "no_quote"), (3, "unreadable_state")])

    def read_json_lines(table: str) -> list[dict]:
        return [json.loads(line.value) for line in output.read(table).collect()]

    [declined] = [
        json.loads(line["body"])
        for line in read_json_lines("decisions")
        if line["seq"] == 4
    ]
    assert declined["state"] == "Reprovado" and declined | {
        "state": "Pendente"
    } in read_json_lines("replies")
    assert [
        len(read_json_lines(table)) for table in ("requests", "replies", "decisions")
    ] == [4, 3, 4]
