import json
from decimal import Decimal

import pytest

from hopfare.graph.distances import HOPS, ROAD_LENGTH
from hopfare.operators.messages import initialize_orders
from hopfare.operators.quoting import quote
from hopfare.plans.inputs import marketplace
from hopfare.plans.quoting import quote_messages
from hopfare.plans.quoting_sql import MESSAGE_PRICES
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    fetch_sql_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "metric, prices",
    [
        (HOPS, ["200.00", "207.50", "215.00"]),
        (ROAD_LENGTH, ["200.00", "215.00", "245.00"]),
    ],
)
def test_prices_match_hand_calculated_values(spark, tmp_path, metric, prices):
    """Two units priced at 100 weigh 5 in total; with a fee of 1.5, each unit of distance costs 7.50."""
    user_neighborhoods = {
        "same place": "001",
        "long road": "003",
        "far end": "004",
        "island": "005",
    }
    folder = write_tables(
        tmp_path,
        neighborhoods=[(f"00{n}", None) for n in range(1, 6)],
        neighbors=[
            ("001", "002", 1),
            ("002", "003", 1),
            ("001", "003", 10),
            ("004", "003", 4),
        ],
        app_users=[
            (user, None, None, None, neighborhood)
            for user, neighborhood in user_neighborhoods.items()
        ],
        stores=[("shop", None, None, "001", Decimal("1.5"))],
        products=[("tea", None, Decimal(100), Decimal("2.5"))],
        order_requests=[
            (seq, f"o{seq}", at(), user, "shop", "tea", 2, at())
            for seq, user in enumerate([*user_neighborhoods, "stranger"])
        ],
    )
    tables = Tables(spark, folder)
    quotes = quote(
        initialize_orders(tables["order_requests"]), marketplace(tables), metric
    )
    expected = [
        (seq, "ok", "Pendente", Decimal(price)) for seq, price in enumerate(prices)
    ]
    expected += [
        (3, "unreachable", "Criado", None),
        (4, "unknown_user", "Criado", None),
    ]
    assert_rows_equal(quotes.select("seq", "quote_status", "state", "price"), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_each_message_gets_one_reply_or_is_quarantined(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    quote_messages(spark, source, tmp_path)
    quotes = quote_messages(spark, source, tmp_path)
    assert_matches_sql(quotes.drop("reply"), source, MESSAGE_PRICES)

    bodies = dict(fetch_sql_rows(source, "SELECT seq, body FROM queue_messages"))
    rows = quotes.collect()
    priced = [row for row in rows if row.quote_status == "ok"]
    for row in priced:
        original = json.loads(bodies[row.seq], parse_float=Decimal)
        updates = {"price": row.price, "state": "Pendente"}
        assert json.loads(row.reply, parse_float=Decimal) == original | updates

    output = OutputFolder(spark, tmp_path)
    assert_rows_equal(output.read("replies"), [[row.reply] for row in priced])
    rejected = [
        (row.seq, bodies[row.seq], row.quote_status)
        for row in rows
        if row.reply is None
    ]
    assert len(priced) + len(rejected) == len(rows)
    assert_rows_equal(output.read("quarantine"), rejected)
