"""A minimal synthetic marketplace dataset and row builders for its event logs."""

from decimal import Decimal

from tests.support import at

# A path graph a - b - c and an isolated neighborhood z. Tea costs 10 plus 3 per hop at a fee of 1.
EXAMPLE_TABLES = {
    "neighborhoods": [(name, None) for name in "abcz"],
    "neighbors": [("a", "b", 5), ("c", "b", None)],
    "app_users": [("ana", None, None, None, "c")],
    "stores": [("shop", None, None, "a", Decimal(1))],
    "products": [("tea", None, Decimal(10), Decimal(3))],
}


def request(
    seq, seconds=0, order=None, user="ana", store="shop", product="tea", quantity=1
) -> tuple:
    return seq, order or f"o{seq}", None, user, store, product, quantity, at(seconds)


def decision(seq, seconds=0, order=None, state="Aprovado", **order_fields) -> tuple:
    return *request(seq, seconds, order, **order_fields)[:-1], state, at(seconds)


def reply(order: str, seconds: float) -> tuple:
    return order, at(seconds), None


def write(seq: int, seconds: float, cache_key: str, *entries: tuple, **fields) -> tuple:
    field_structs = [
        {"name": name, "value": value} for name, value in (*entries, *fields.items())
    ]
    return seq, at(seconds), cache_key, field_structs
