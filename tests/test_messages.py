"""JSON message parsing and serialization match Python's json module. All bodies are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from hopfare.functions.messages import MESSAGE_FIELDS, amend_message, encode_order
from hopfare.operators.messages import parse_messages
from hopfare.sources.stored import OutputFolder
from tests.support import JOBS, assert_rows_equal, at, to_multiset, write_tables

INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"

SCALAR_LITERALS = r"""
    7 -0 007 2147483647 2147483648 -2147483648 123456789012345678901234567890 3.0 1e2 1E+2 1. .5 +1
    0.005 -0.005 0.00499999999999999999 1e35 1e36 1e400 1e-400 0e99 12345678901234567.895
    true false null NaN -NaN nan Infinity -Infinity +Infinity INF True
    "" "7" "007" "-3" "+3" "3.0" "1e2" "12,50" "Infinity" "true" "null" ":7" "7:" "7\n" "\u0037"
    "end" "{}" "a\"b" "a\\" "\x" "$1" "é😀" "\ud83d\ude00" '7'
    [] [3] [1,] {} {"id":1,"state":"beta","price":{"a":["}"]}} {"a":1,} {"a"}
""".split() + [
    '" 7"',
    '"tab\there"',
    '"2024-02-29 23:59:59"',
    '"2023-02-29 00:00:00"',
    '"2024-04-07 01:45:00"',
    '"2024-01-01 24:00:00"',
    '"2024-01-01 00:00:60"',
    '"0000-01-01 00:00:00"',
    '"2024-1-1 00:00:00"',
    '"2024-01-01T00:00:00"',
    '"2024-01-01 00:00:00\\n"',
]
RAW_BODY_CASES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{}",
        " { } \n",
        "{}{}",
        "{},{}",
        "{} x",
    ],
    *[
        "{}]",
        "{,}",
        "{",
        "}",
        "\ufeff{}",
        "{} // note",
        "{}\x00",
        "\x0c{}",
        '[{"id":1}',
        '{"id":1}}',
    ],
    *[
        '{"end":"end"} x',
        '{"id":x,"end":"end"} x',
        '{"id":[1}]}',
        '{"syntax_error":"no","id":1}',
    ],
    *[
        "{1: 2}",
        '{"id":"a", true: 1}',
        '{null:1,"end":"end"} junk',
        '{"state":"Aprovado",1:2}',
    ],
    '{"note": "' + '\\u00e3 \\"x\\" ' * 20_000 + '", "id": "after a long note"}',
    '{"deep": ' + "[" * 200 + "]" * 200 + ', "price": 1, "state": "old"}',
    '{"price": 1e-999999999, "pr\\u0069ce": 2.5}',
    '{"price": 1e-999999999}',
]


class RawNumber(str):
    """A JSON number preserved as its original text."""


def load(body: str | None) -> dict | None:
    try:
        message = json.loads(body, parse_int=RawNumber, parse_float=RawNumber)
    except (TypeError, ValueError):
        return None
    return message if isinstance(message, dict) else None


def expected_value(field: str, value):
    if not isinstance(value, str):
        return None
    if field == "quantity":
        return (
            int(value)
            if re.fullmatch(INTEGER_PATTERN, value) and -(2**31) <= int(value) < 2**31
            else None
        )
    if field == "price":
        number = Context(prec=200, traps=[]).create_decimal(value)
        rounded = number.quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=38, traps=[])
        )
        return (
            rounded
            if re.fullmatch(NUMBER_PATTERN, value) and rounded.is_finite()
            else None
        )
    if field == "date":
        try:
            format_match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value)
            return format_match and datetime.strptime(
                value, "%Y-%m-%d %H:%M:%S"
            ).replace(tzinfo=UTC)
        except ValueError:
            return None
    if isinstance(value, RawNumber) and not re.fullmatch(INTEGER_PATTERN, value):
        return None
    # UTF-8 cannot encode an unpaired surrogate, so the column contains "?" instead.
    return value.encode(errors="replace").decode()


@pytest.fixture(scope="module")
def bodies() -> list[str | None]:
    rng = random.Random(3)
    single_field = [
        f'{{"{field}": {scalar}}}'
        for field in MESSAGE_FIELDS
        for scalar in SCALAR_LITERALS
    ]
    valid_members = [body[1:-1] for body in single_field if load(body)] + [
        '"ID":"x"',
        '"":0',
        '"state"\n:\t1',
    ]
    multi_field = [
        "{" + ",\r\n".join(rng.choices(valid_members, k=6)) + "}" for _ in range(1500)
    ]
    key_templates = [
        "{%s: 1}",
        '{"id": "a", %s\n: 1}',
        '{"app": [{%s:1}]}',
        '{"id": %s: 1}',
    ]
    scalars_as_keys = [
        template % scalar for template in key_templates for scalar in SCALAR_LITERALS
    ]
    corrupted = []
    for body in multi_field:
        index = rng.randrange(len(body))
        corrupted.append(
            body[:index] + rng.choice(['"', *"{}[],:\\ 0e-", ""]) + body[index + 1 :]
        )
    return [*RAW_BODY_CASES, *single_field, *scalars_as_keys, *multi_field, *corrupted]


@pytest.mark.parametrize("ansi", [True, False])
def test_parsing_matches_python_json(spark, configure, bodies, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    messages = spark.createDataFrame(list(enumerate(bodies)), "seq int, body string")
    for row in parse_messages(messages).collect():
        message = load(row.body)
        expected = [
            expected_value(field, (message or {}).get(field))
            for field in MESSAGE_FIELDS
        ]
        actual = [row.malformed, *[row[field] for field in MESSAGE_FIELDS]]
        assert to_multiset([actual]) == to_multiset(
            [[message is None, *expected]]
        ), row.body


def test_reply_changes_only_price_and_state(spark, bodies):
    valid_df = spark.createDataFrame(
        [[body] for body in bodies if load(body) is not None], ["body"]
    )
    reply = amend_message(F.col("body"), F.lit(Decimal("-12.50")), "Pendente")
    for body, reply_body in valid_df.select("body", reply).collect():
        assert load(reply_body) == load(body) | {
            "price": "-12.50",
            "state": "Pendente",
        }, body
        assert isinstance(load(reply_body)["price"], RawNumber)
        assert "\n" not in reply_body and "\r" not in reply_body


def test_reply_deduplicates_price_and_state_keys(spark):
    body = '{"price": "", "app": {"state": "beta"}, "state": "Criado", "price": 3}'
    reply = amend_message(F.lit(body), F.lit(Decimal("1.00")), "Pendente")
    members = json.loads(
        spark.range(1).select(reply).first()[0], object_pairs_hook=list
    )
    assert members == [
        ("app", [("state", "beta")]),
        ("state", "Pendente"),
        ("price", 1.0),
    ]


def test_reply_deduplicates_price_and_state_with_nested_values_and_escaped_keys(spark):
    nested = '[{"price": "],", "a": ' * 100 + "0" + "}]" * 100
    body = f'{{"app": {nested}, "st\\u0061te": "Criado", "price": {nested}, "id": 1}}'
    reply = (
        spark.range(1)
        .select(amend_message(F.lit(body), F.lit(2), "Pendente"))
        .first()[0]
    )
    assert reply == f'{{"app": {nested}, "id": 1, "state": "Pendente", "price": 2}}'


def test_encode_parse_round_trip_is_lossless(spark):
    rows = [
        ("o1", at(5), "007", " padded ", 'line\nand "quote" 😀', 2, "Criado", None),
        (
            "o2",
            None,
            None,
            "",
            "\\",
            -(2**31),
            "Pendente",
            Decimal("123456789012345678901.05"),
        ),
    ]
    schema = (
        "id string, date timestamp, id_user string, id_store string, id_product string,"
        " quantity int, state string, price decimal(38,2)"
    )
    messages = spark.createDataFrame(rows, schema).select(encode_order().alias("body"))
    assert_rows_equal(parse_messages(messages).select(*MESSAGE_FIELDS), rows)
    first_message = json.loads(messages.first().body)
    assert list(first_message) == MESSAGE_FIELDS
    assert (first_message["date"], first_message["price"]) == (
        "2024-03-25 00:00:05",
        "",
    )


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.endswith(("messages", "intake", "worker"))]
)
def test_message_with_unquoted_key_is_quarantined(spark, tmp_path, job):
    body = '{"id_store": "shop", "id_product": "tea", "quantity": 3, "state": "Aprovado",1:2}'
    message = (1, at(), "quote" if job == "quote_messages" else "settle", body)
    source = write_tables(
        tmp_path, queue_messages=[message], stock=[("tea", "shop", 10)]
    )
    [row] = JOBS[job](spark, source, tmp_path / "output").collect()
    assert row.asDict().get("malformed") or "malformed" in tuple(row)
    assert_rows_equal(
        OutputFolder(spark, tmp_path / "output").read("quarantine").select("body"),
        [(body,)],
    )
