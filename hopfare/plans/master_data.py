"""Jobs that load, publish and validate the master tables."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.functions.cache import ENTITIES
from hopfare.operators.assortment import build_full_assortment
from hopfare.operators.audits import (
    profile_columns,
    describe_duplicates,
    find_master_data_violations,
)
from hopfare.operators.cache import FIELD_KEY, to_records
from hopfare.runtime import union_all
from hopfare.schemas import LINK_KEY, MASTER_KEYS
from hopfare.sources.snapshot import replace_snapshot
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables

# Columns expected to be unique in feeds that have no uniqueness constraint.
UNENFORCED_KEYS = {
    "order_requests": ["id"],
    "order_decisions": ["id"],
    "quote_replies": ["id"],
    "stores": ["cnpj"],
    "new_links": LINK_KEY,
}


def load_master_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the stored ``snapshot`` of the master tables, and profile its columns.

    A load with duplicate keys is rejected. ``file_format`` is the source format: ``parquet``,
    ``orc``, ``json`` or ``csv``.
    """
    snapshot_path = OutputFolder(spark, output).path("snapshot")
    snapshot = replace_snapshot(Tables(spark, source, file_format), snapshot_path)
    return union_all(
        profile_columns(snapshot[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in MASTER_KEYS
    )


def publish_lookup_cache(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``lookup_cache`` with the master tables as key-value string records.

    Rows are sorted by key within each partition, so a lookup can skip most of each file.
    """
    tables = Tables(spark, source)
    records = union_all(to_records(name, tables[name]) for name in MASTER_KEYS)
    cache = OutputFolder(spark, output).table(
        "lookup_cache", records.schema, keys=FIELD_KEY
    )
    return cache.replace(records.sortWithinPartitions("cache_key")).read()


def orderable_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the id of every customer, store and product that an order can reference."""
    tables = Tables(spark, source)
    return union_all(
        tables[name].selectExpr(f"'{ENTITIES[name]}' AS entity", "id")
        for name in ("app_users", "stores", "products")
    )


def opening_stock(
    spark: SparkSession, source: str, output: str | None = None, quantity: int = 200
) -> DataFrame:
    """Overwrite ``stock`` with ``quantity`` units of every product in every store."""
    tables = Tables(spark, source)
    stock = build_full_assortment(tables["stores"], tables["products"], quantity)
    return OutputFolder(spark, output).publish("stock", stock)


def validate_master_data(spark: SparkSession, source: str) -> DataFrame:
    """Return master data values that are missing, out of range or violate referential integrity."""
    tables = Tables(spark, source)
    return find_master_data_violations({name: tables[name] for name in MASTER_KEYS})


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicates of unenforced keys. One variant indicates a redelivery; several, a conflict."""
    tables = Tables(spark, source)
    return union_all(
        describe_duplicates(tables[name], keys).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, keys in UNENFORCED_KEYS.items()
    )
