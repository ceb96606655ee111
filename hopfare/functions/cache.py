"""Build and parse the keys and values of the lookup cache.

Keys have the form ``entity:id`` or ``entity:id:id``. Each cache write holds its fields as
``(name, value)`` entries with binary values, which are expected to be UTF-8 text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from hopfare.functions.times import parse_date

# Cache key prefix for each master table.
ENTITIES = {
    "neighborhoods": "neighborhood",
    "app_users": "user",
    "stores": "store",
    "products": "product",
    "stock": "stock",
    "neighbors": "neighbors",
}

SEPARATOR = ":"


def build_key(entity: str, *ids: Column | str) -> Column:
    """Build a record's cache key, which is null if any id is null."""
    return F.concat(
        F.lit(entity), *[part for id_ in ids for part in (F.lit(SEPARATOR), id_)]
    )


def is_entity_key(
    key: Column, entity: str, num_ids: int = 1, allow_empty: bool = False
) -> Column:
    """Check whether the key is ``entity`` followed by exactly ``num_ids`` ids."""
    id_pattern = f"{SEPARATOR}[^{SEPARATOR}]{'*' if allow_empty else '+'}"
    # The regex makes the prefix check redundant, but only the prefix check is pushed down to the scan.
    return key.startswith(entity + SEPARATOR) & key.rlike(
        rf"^{entity}{id_pattern * num_ids}\z"
    )


def get_key_part(key: Column | str, position: int) -> Column:
    """Return a key's entity (position 0) or one of its ids (position 1 onwards)."""
    return F.split_part(key, F.lit(SEPARATOR), F.lit(position + 1))


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def get_last_field_value(fields: Column | str, name: Column | str) -> Column:
    """Decode the last entry with this name, returning null if it is missing or invalid UTF-8."""
    matches = F.filter(fields, lambda entry: entry["name"] == name)
    return decode_text(F.try_element_at(matches, F.lit(-1))["value"])


def get_last_valid_field_value(fields: Column | str, name: str) -> Column:
    """Decode the last entry with this name, skipping values that are null or invalid UTF-8."""
    return get_last_field_value(
        F.filter(fields, lambda entry: decode_text(entry["value"]).isNotNull()), name
    )


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` (at most 18) ASCII digits as a bigint; return null for other text."""
    return F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_exact_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse an unsigned plain decimal; return null unless it fits ``dtype`` without rounding."""
    int_pattern = rf"[0-9]{{1,{dtype.precision - dtype.scale}}}"
    decimal_pattern = (
        rf"^0*({int_pattern}\z|{int_pattern}\.[0-9]{{1,{dtype.scale}}}(?=0*\z))"
    )
    return F.nullif(F.regexp_extract(text, decimal_pattern, 1), F.lit("")).cast(dtype)


def parse_value(text: Column, dtype: DataType) -> Column:
    """Strictly parse text as a master table column type; return null if it is malformed or inexact."""
    if isinstance(dtype, DecimalType):
        negative = -parse_exact_decimal(F.substr(text, F.lit(2)), dtype)
        return F.when(text.startswith("-"), negative).otherwise(
            parse_exact_decimal(text, dtype)
        )
    if isinstance(dtype, IntegralType):
        return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(dtype))
    return parse_date(text) if isinstance(dtype, DateType) else text
