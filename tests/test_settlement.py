import random

import pytest

from hopfare.operators.queues import allocate_in_order
from hopfare.operators.settlement import compute_closing_stock, settle
from tests.support import assert_rows_equal

ORDERS_SCHEMA = (
    "seq int, id_product string, id_store string, quantity int, state string"
)
STOCK_SCHEMA = "id_product string, id_store string, quantity bigint"


def test_cancelled_order_does_not_consume_stock(spark):
    orders = [
        (1, "tea", "shop", 6, "Aprovado"),
        (2, "tea", "shop", 7, "Aprovado"),
        (3, "tea", "shop", 3, "Reprovado"),
        (4, "tea", "shop", 4, "Aprovado"),
        (5, "tea", "shop", -2, "Aprovado"),
        (6, "tea", "shop", 1, "Aprovado"),
        (7, "jam", "shop", 1, "Aprovado"),
        (8, None, "shop", 0, "Aprovado"),
    ]
    stock = spark.createDataFrame(
        [("tea", "shop", 10), ("oil", "shop", None)], STOCK_SCHEMA
    )
    settled = settle(spark.createDataFrame(orders, ORDERS_SCHEMA), stock)
    assert_rows_equal(
        settled.select("seq", "outcome", "state", "stock_after"),
        [
            (1, "fulfilled", "Aprovado", 4),
            (2, "insufficient_stock", "Cancelado", 4),
            (3, "not_approved", "Reprovado", None),
            (4, "fulfilled", "Aprovado", 0),
            (5, "invalid_quantity", "Aprovado", None),
            (6, "insufficient_stock", "Cancelado", 0),
            (7, "no_stock_row", "Aprovado", None),
            (8, "no_stock_row", "Aprovado", None),
        ],
    )
    expected_closing_stock = [
        ("tea", "shop", 10, 10, 2, 2, 0),
        ("oil", "shop", None, 0, 0, 0, None),
    ]
    assert_rows_equal(compute_closing_stock(stock, settled), expected_closing_stock)


@pytest.mark.parametrize("rows_per_task", [10_000, 150])
def test_allocation_matches_sequential_processing(
    spark, configure, task_size, rows_per_task
):
    task_size(rows_per_task)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(11)
    queues = {
        "runs out halfway": (2_000, [rng.randint(1, 10) for _ in range(900)]),
        "never runs out": (2**63 - 1, [rng.randint(1, 2**31 - 1) for _ in range(500)]),
        "sizes of every magnitude": (
            10**9,
            [int(2 ** rng.uniform(0, 30)) for _ in range(900)],
        ),
        "always one too many": (
            1_000,
            [size for n in range(400) for size in (1, 1_000 - n)],
        ),
        "exact fit at the end": (503, [5] * 499 + [3]),
        "mostly invalid": (
            40,
            [rng.choice([None, 0, -3, 0, 0, 2]) for _ in range(400)],
        ),
        "overdrawn": (-(2**63), [1] * 300),
        "unknown": (None, [1] * 300),
        **{
            f"short {n}": (n, [rng.randint(1, 9) for _ in range(n % 6)])
            for n in range(40)
        },
    }
    expected = []
    for key, (balance, quantities) in queues.items():
        for position, quantity in enumerate(quantities):
            expected.append((key, position, quantity, balance))
            if balance is not None and 0 < (quantity or 0) <= balance:
                balance -= quantity
    rng.shuffle(expected)

    requests = spark.createDataFrame(
        [row[:3] for row in expected], "key string, turn int, quantity int"
    )
    opening_balances = [(key, balance) for key, (balance, _) in queues.items()]
    balances = spark.createDataFrame(opening_balances, "key string, on_hand bigint")
    assert_rows_equal(
        allocate_in_order(requests, balances, ["key"], ["turn"]), expected
    )
