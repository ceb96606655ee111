"""Parse and serialize the queue's JSON order messages without leaving the JVM.

Clients send inconsistent types: ids as numbers, quantities as strings, prices as ``""``. Spark's JSON
reader either rejects such a message or, with an all-string schema, loses whether ``true`` or ``1.0``
was quoted and how a number was formatted. To preserve both, every scalar is first encoded as a tagged
string: the string ``"7"`` becomes ``":7"`` and the unquoted token ``7`` becomes ``"7:"``. Unquoted
field names are left unchanged so that the reader rejects them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hopfare.functions.times import format_time, parse_time
from hopfare.schemas import MONEY, TEXT

MESSAGE_FIELDS = [
    "id",
    "date",
    "id_user",
    "id_store",
    "id_product",
    "quantity",
    "state",
    "price",
]
MESSAGE_SCHEMA = StructType([StructField(name, TEXT) for name in MESSAGE_FIELDS])

# JSON tokens. Possessive quantifiers keep matching linear and avoid stack overflows on long bodies.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_SCALAR = (
    rf"\G((?:[ \t\r\n{{}}\[\],]++|{_STRING}{_WHITESPACE}:)*+)"
    rf'(?:"({_STRING_CONTENT})"|({_NUMBER}|-?Infinity|NaN|true|false|null))(?!{_WHITESPACE}:)'
)
_EMPTY_OBJECT = rf"^{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"

_PARSED_SCHEMA = (
    StructType([*MESSAGE_SCHEMA]).add("end", TEXT).add("syntax_error", TEXT)
)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "syntax_error",
}

_UP_TO_COMMA = rf'(?:[^",]++|{_STRING})*+,'

# Matches the field names that a reply overwrites, with each letter either literal or Unicode-escaped.
_AMENDED_FIELDS_PATTERN = "|".join(
    "".join(rf"(?:{letter}|\\u{ord(letter):04x})" for letter in name)
    for name in ("price", "state")
)


def parse_message(body: Column) -> Column:
    """Parse a body into the struct expected by :func:`is_malformed` and :func:`extract_order_fields`.

    Spark stops reading after the first JSON value. To detect trailing content, a sentinel field is
    inserted before the last closing brace. Input can't spoof it, as every tagged scalar contains a colon.
    """
    non_empty_body = F.when(body.rlike(_EMPTY_OBJECT), '{"": 0}').otherwise(body)
    tagged_body = F.regexp_replace(non_empty_body, _NEXT_SCALAR, '$1"$3:$2"')
    with_sentinel = F.regexp_replace(
        tagged_body, rf"\}}{_WHITESPACE}\z", ',"end":"end"}'
    )
    return F.from_json(with_sentinel, _PARSED_SCHEMA, _PARSER_OPTIONS)


def is_malformed(message: Column) -> Column:
    """Return true unless the body was exactly one valid JSON object."""
    return message["syntax_error"].isNotNull() | ~message["end"].eqNullSafe("end")


def extract_order_fields(message: Column) -> dict[str, Column]:
    """Return the typed fields of a well-formed message. An invalid value nulls only its own field."""
    parsers = {
        "date": _parse_timestamp,
        "quantity": _parse_quantity,
        "price": _parse_price,
    }
    return {
        name: parsers.get(name, _parse_label)(message[name]) for name in MESSAGE_FIELDS
    }


def _parse_string(scalar: Column) -> Column:
    return F.when(scalar.startswith(":"), F.substr(scalar, F.lit(2)))


def _extract_token(scalar: Column, pattern: str) -> Column:
    """Return the text of a quoted or unquoted scalar if it matches ``pattern``, otherwise null."""
    return F.when(
        scalar.rlike(rf"^(?::{pattern}|{pattern}:)\z"), F.btrim(scalar, F.lit(":"))
    )


def _parse_label(scalar: Column) -> Column:
    return F.coalesce(_parse_string(scalar), _extract_token(scalar, _INTEGER))


def _parse_timestamp(scalar: Column) -> Column:
    return parse_time(_parse_string(scalar))


def _parse_quantity(scalar: Column) -> Column:
    return _extract_token(scalar, _INTEGER).try_cast("int")


def _parse_price(scalar: Column) -> Column:
    number = _extract_token(scalar, _NUMBER)
    # Check the magnitude first: rounding 1e-999999999 to cents would allocate a billion-digit number.
    magnitude = F.abs(number.try_cast("double"))
    return F.when(magnitude < 1e-3, F.lit(0).cast(MONEY)).when(
        magnitude < 1e37, number.try_cast(MONEY)
    )


def encode_order() -> Column:
    """Serialize a row's order columns as single-line JSON. A null price is written as ``""``."""
    fields = [
        format_time(name).alias(name) if name == "date" else name
        for name in MESSAGE_FIELDS
    ]

    def serialize_with_price(price: Column) -> Column:
        order = F.struct(*fields[:-1], price.alias("price"))
        return F.to_json(order, {"ignoreNullFields": "false"})

    price = F.col("price")
    return F.when(price.isNull(), serialize_with_price(F.lit(""))).otherwise(
        serialize_with_price(price)
    )


def amend_message(body: Column, price: Column, state: Column | str) -> Column:
    """Set the price and state of a well-formed body and put it on one line, preserving all other text.

    The existing top-level price and state are removed and the new ones are appended. The body is scanned
    in comma-delimited segments while tracking bracket depth, so values may be nested to any depth.
    """

    def merge_segment(acc: Column, segment: Column) -> Column:
        should_drop = segment.rlike(rf'^ *+(?:,|"(?:{_AMENDED_FIELDS_PATTERN})")')
        skipping = F.when(acc["depth"] == 0, should_drop).otherwise(acc["skipping"])
        num_opening, num_closing = (
            F.length(F.regexp_replace(segment, rf'{_STRING}|[^"{brackets}]++', ""))
            for brackets in (r"{\[", r"}\]")
        )
        output = F.when(skipping, acc["kept"]).otherwise(F.concat(acc["kept"], segment))
        return build_acc(acc["depth"] + num_opening - num_closing, skipping, output)

    def build_acc(depth: Column, skipping: Column, output: Column) -> Column:
        return F.struct(
            depth.alias("depth"), skipping.alias("skipping"), output.alias("kept")
        )

    single_line = F.btrim(F.regexp_replace(body, r"[\t\r\n]", " "))
    members = F.regexp_replace(F.substr(single_line, F.lit(2)), r"\}\z", ",")
    segments = F.regexp_extract_all(members, F.lit(_UP_TO_COMMA), 0)
    other_members = F.aggregate(
        segments, build_acc(F.lit(0), F.lit(False), F.lit("")), merge_segment
    )["kept"]
    suffix = F.format_string(' "state": "%s", "price": ', F.lit(state))
    return F.concat(F.lit("{"), other_members, suffix, price.cast("string"), F.lit("}"))
