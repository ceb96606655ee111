"""Generate a small marketplace dataset with a high rate of edge cases and invalid data.

All names, ids and corrupted messages are synthetic. A third of the orders hit one hot stock key, one
order id repeats throughout, timestamps tie and are out of order relative to ``seq``, and numbers reach
the limits of their types.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at

MAX_INT32 = 2**31 - 1


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.places = [f"{n:03d}" for n in range(34)] + [
            "",
            "a:b",
            " 001",
            "Z",
            "\uff5e",
            "😀",
        ]
        self.random.shuffle(self.places)
        self.users = [f"u{n}" for n in range(40)] + ["7", "u:1", ""]
        self.stores = [f"0{n}" for n in range(12)] + ["s:1", "é"]
        self.products = [f"p{n}" for n in range(14)] + ["p:1", ""]
        self.order_ids = [f"order-{n}" for n in range(260)]

    def pick(self, typical_values, *edge_cases, odds: float = 0.15):
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < odds else typical_values
        )

    def sequence(self, count: int) -> list[int]:
        return sorted(self.random.sample(range(-50, 20 * count), count - 1)) + [2**62]

    def time(self, order_id: str):
        """Return a timestamp near the order's other events, often exactly on a boundary."""
        day = random.Random(order_id).choice([0, 0, 1, 6, 7, 12, 13, 13, 20, 27])
        offsets = [
            -1e-6,
            0,
            0,
            0.0015,
            15,
            59.999999,
            60,
            60.000001,
            600,
            660,
            1800,
            3600.000001,
        ]
        return at(self.pick(offsets), days=day, hours=self.pick([0], 1, 15, 23))

    def place(self):
        return self.pick(self.places, None, "nowhere", odds=0.08)

    def tables(self) -> dict[str, list[tuple]]:
        terms_by_order = {order_id: self.terms() for order_id in self.order_ids}
        return {
            **self.master_tables(),
            "order_requests": [
                self.order(seq, terms_by_order) for seq in self.sequence(500)
            ],
            "order_decisions": [
                self.decision(seq, terms_by_order) for seq in self.sequence(600)
            ],
            "quote_replies": self.with_copies([self.reply() for _ in range(350)]),
            "queue_messages": [self.message(seq) for seq in self.sequence(400)],
            "cache_writes": self.with_copies(
                [self.write(seq) for seq in self.sequence(400)]
            ),
            "new_links": self.with_copies(
                [(self.place(), self.place(), self.distance()) for _ in range(8)]
                + [
                    (*self.random.choices(self.places[:3], k=2), self.distance())
                    for _ in range(12)
                ]
            ),
        }

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 6)
        )
        self.random.shuffle(rows)
        return rows

    def distance(self):
        return self.pick(range(1, 11), None, 0, -3, MAX_INT32, odds=0.25)

    def links(self) -> list[tuple]:
        edges = {
            (self.places[0], "nowhere"),
            ("nowhere", self.places[30]),
            (self.places[39],) * 2,
        }
        for component in (
            self.places[:22],
            self.places[22:31],
            self.places[31:36],
            self.places[36:38],
        ):
            edges |= {
                (component[n], self.pick(component[:n]))
                for n in range(1, len(component))
            }
            edges |= {
                (self.pick(component), self.pick(component))
                for _ in range(len(component) // 2)
            }
        edges |= {edge[::-1] for edge in self.random.sample(sorted(edges), 8)}
        return [(*edge, self.distance()) for edge in sorted(edges)]

    def amount(
        self, typical_values: list[str], *edge_cases: str | None
    ) -> Decimal | None:
        text = self.pick(typical_values, *edge_cases, odds=0.35)
        return text and Decimal(text)

    def master_tables(self) -> dict[str, list[tuple]]:
        names = [
            None,
            "",
            " Ana ",
            "ana",
            "Jos\u00e9",
            "Jose\u0301",
            'O "Bar"',
            "line\nbreak",
        ]
        birth_dates = [
            None,
            date(1990, 2, 28),
            date(1500, 1, 1),
            date(2031, 1, 1),
            date(1961, 7, 9),
        ]
        quantities = [0, 3, 9, 10, 12, 25, 60]
        stock = {
            (product, store): self.pick(quantities, None, -2, 10**17)
            for product in [*self.products, "unlisted"]
            for store in [*self.stores, "unlisted"]
            if self.random.random() < 0.7
        }
        stock["p0", "00"] = 150
        return {
            "neighborhoods": [(id_, self.pick(names)) for id_ in self.places],
            "neighbors": self.links(),
            "app_users": [
                (
                    id_,
                    self.pick(names),
                    self.pick(names),
                    self.pick(birth_dates),
                    self.place(),
                )
                for id_ in self.users
            ],
            "stores": [
                (
                    id_,
                    self.pick([None, "1-1", "11", id_]),
                    self.pick(names),
                    (
                        self.pick(self.places[:26], None, "nowhere")
                        if n
                        else self.places[1]
                    ),
                    (
                        self.amount(["0.5", "2.0"], None, "0.0", "-1.5", "999.9")
                        if n
                        else Decimal(1)
                    ),
                )
                for n, id_ in enumerate(self.stores)
            ],
            "products": [
                (
                    id_,
                    self.pick(names),
                    self.amount(
                        ["1.00", "12.50", "1000"], None, "0", "-5", "9999999999.99"
                    ),
                    self.amount(["0.5", "3.3", "50.0"], None, "0", "-2.5", "99999.9"),
                )
                for id_ in self.products[1:]
            ]
            + [("p0", "best seller", Decimal("9.00"), Decimal("1.0"))],
            "stock": [(*key, quantity) for key, quantity in stock.items()],
        }

    def terms(self) -> tuple:
        user = self.pick(self.users, "u0", "u0", "u1", None, "u0 ", odds=0.4)
        quantity = self.pick(range(1, 11), None, 0, -4, 40, MAX_INT32)
        if self.random.random() < 1 / 3:
            return user, "00", "p0", quantity
        store = self.pick(
            self.stores, None, "0", "unlisted", "00", "00", "00", odds=0.3
        )
        return (
            user,
            store,
            self.pick(self.products, None, "unlisted", "p1", "p1"),
            quantity,
        )

    def order_id(self) -> str:
        return self.pick(self.order_ids, self.order_ids[0], odds=0.2)

    def order(self, seq: int, terms_by_order: dict[str, tuple]) -> tuple:
        order_id = self.order_id()
        received_at = self.time(order_id)
        created_at = self.pick(
            [received_at],
            None,
            received_at - timedelta(days=3),
            received_at + timedelta(hours=3),
        )
        return (
            seq,
            order_id,
            created_at,
            *self.pick([terms_by_order[order_id]], self.terms(), odds=0.3),
            received_at,
        )

    def state(self):
        return self.pick(
            ["Aprovado"] * 3 + ["Reprovado"], None, "", "aprovado", "Aprovado "
        )

    def decision(self, seq: int, terms_by_order: dict[str, tuple]) -> tuple:
        *order, decided_at = self.order(seq, terms_by_order)
        return *order, self.state(), decided_at

    def reply(self) -> tuple:
        order_id = self.order_id()
        return order_id, self.time(order_id), self.pick([None, "worker-1", "worker-2"])

    def message(self, seq: int) -> tuple:
        order_id = self.order_id()
        user, store, product, quantity = self.terms()
        fields = {
            "id": self.pick([order_id], 12, True, 1.5),
            "date": self.pick(
                ["2024-03-25 00:00:00"], "2024-02-30 00:00:00", "2024-03-25", None
            ),
            "id_user": self.pick([user], 7, ["u1"]),
            "id_store": store,
            "id_product": product,
            "quantity": self.pick([quantity], "3", "03", 2.0, 2**31, " 3", True),
            "state": self.state(),
            "price": self.pick(["", 12.5], "0.125", "1e2", "12,50", float("inf"), None),
            "app": {"id": 6, "state": "beta", "price": [1, {"x": '}",'}]},
        }
        sampled_fields = self.random.sample(list(fields.items()), self.pick([9], 8, 0))
        body = json.dumps(dict(sampled_fields), indent=self.pick([None], 1))
        malformed_bodies = [
            None,
            "",
            "ping",
            body[:-1],
            f"[{body}]",
            json.dumps(body),
            body + body,
        ]
        task = self.pick(["quote", "settle", "settle"], None, "Quote", odds=0.06)
        return seq, self.time(order_id), task, self.pick([body], *malformed_bodies)

    def write(self, seq: int) -> tuple:
        decimal_strings = [
            "1",
            "1.0",
            "2.50",
            "0007.5",
            "1.255",
            "1000",
            "100000",
            "1.",
            ".5",
            "-1",
            "1e1",
        ]
        integer_strings = [
            "0",
            "5",
            "30",
            "007",
            "9" * 18,
            "9" * 19,
            "1234567890",
            "-1",
            "5\n",
            "５",
        ]
        values_by_field = {
            "name": ["Bia", " ana", ""],
            "last_name": ["Reis", ""],
            "birth_date": [
                "1990-02-28",
                "1990-02-30",
                "1990-2-8",
                "0000-01-01",
                "1990-02-28\n",
            ],
            "neighborhood_id": self.places,
            "price": decimal_strings,
            "weight": decimal_strings,
            "weight_fee": decimal_strings,
            "quantity": integer_strings,
            "distance": integer_strings,
        }
        neighborhood_ids = [*self.places[:4], "new", ""]
        user, store, product, _ = self.terms()
        cache_key, field_names = self.pick(
            [
                (
                    f"user:{user}",
                    ["name", "last_name", "birth_date", "neighborhood_id", "price"],
                ),
                (f"store:{store}", ["weight_fee", "neighborhood_id"]),
                (f"product:{product}", ["price", "weight"]),
                ("product:p0", ["price"]),
                (f"stock:{product}:{store}", ["quantity"]),
                (f"neighborhood:{self.pick(neighborhood_ids)}", ["name", "price"]),
                (
                    f"neighbors:{self.pick(neighborhood_ids)}:{self.pick(neighborhood_ids)}",
                    ["distance"],
                ),
            ],
            (f"stock:{store}:{product}", ["quantity"]),
            ("User:u1", ["name"]),
            ("stock", ["quantity"]),
            odds=0.06,
        )

        def generate_field():
            name = self.pick(field_names)
            value = self.pick(
                [self.pick(values_by_field[name]).encode()],
                None,
                b"\xff",
                b"\xed\xa0\x80",
            )
            return self.pick(
                [{"name": name, "value": value}], None, {"name": None, "value": b"1"}
            )

        fields = [generate_field() for _ in range(self.pick([1, 1, 2, 3], 0))]
        return (
            seq,
            self.time(self.order_id()),
            cache_key,
            self.pick([fields], None, odds=0.03),
        )
