"""Explicit schemas and keys for the input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()

UNIT_PRICE = DecimalType(12, 2)
WEIGHT = DecimalType(6, 1)
WEIGHT_FEE = DecimalType(4, 1)
MONEY = DecimalType(38, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_FIELDS = {
    "seq": BIGINT,
    "id": TEXT,
    "date": TIMESTAMP,
    "id_user": TEXT,
    "id_store": TEXT,
    "id_product": TEXT,
    "quantity": INT,
}

SCHEMAS = {
    "neighborhoods": _build_schema(id=TEXT, name=TEXT),
    "neighbors": _build_schema(
        neighborhood1_id=TEXT, neighborhood2_id=TEXT, distance=INT
    ),
    "app_users": _build_schema(
        id=TEXT, name=TEXT, last_name=TEXT, birth_date=DateType(), neighborhood_id=TEXT
    ),
    "stores": _build_schema(
        id=TEXT, cnpj=TEXT, name=TEXT, neighborhood_id=TEXT, weight_fee=WEIGHT_FEE
    ),
    "products": _build_schema(id=TEXT, name=TEXT, price=UNIT_PRICE, weight=WEIGHT),
    "stock": _build_schema(id_product=TEXT, id_store=TEXT, quantity=BIGINT),
    "order_requests": _build_schema(**_ORDER_FIELDS, received_at=TIMESTAMP),
    "quote_replies": _build_schema(id=TEXT, replied_at=TIMESTAMP, worker=TEXT),
    "order_decisions": _build_schema(**_ORDER_FIELDS, state=TEXT, decided_at=TIMESTAMP),
    "queue_messages": _build_schema(
        seq=BIGINT, received_at=TIMESTAMP, task=TEXT, body=TEXT
    ),
    "cache_writes": _build_schema(
        seq=BIGINT,
        written_at=TIMESTAMP,
        cache_key=TEXT,
        fields=ArrayType(_build_schema(name=TEXT, value=BinaryType())),
    ),
    "new_links": _build_schema(
        neighborhood1_id=TEXT, neighborhood2_id=TEXT, distance=INT
    ),
}

STOCK_KEY = ["id_product", "id_store"]
LINK_KEY = ["neighborhood1_id", "neighborhood2_id"]

MASTER_KEYS = {
    "neighborhoods": ["id"],
    "app_users": ["id"],
    "stores": ["id"],
    "products": ["id"],
    "stock": STOCK_KEY,
    "neighbors": LINK_KEY,
}
