"""Convert data between the typed master tables and the key-value lookup cache.

Writes are partial updates, resolved per field as last-write-wins by ``seq``. The latest values are
selected with aggregates, which combine map-side before the shuffle, so hot keys don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.cache import (
    ENTITIES,
    build_key,
    decode_text,
    is_entity_key,
    get_key_part,
    get_last_field_value,
    get_last_valid_field_value,
    parse_digits,
    parse_value,
)
from hopfare.functions.times import parse_date
from hopfare.operators.enrich import join_product, join_store
from hopfare.schemas import LINK_KEY, MASTER_KEYS, SCHEMAS, STOCK_KEY

FIELD_KEY = ["cache_key", "field"]
USER_FIELDS = ["name", "last_name", "birth_date", "neighborhood_id"]

# Maximum digit counts that can't overflow a stock quantity (64-bit) or a link distance (32-bit).
MAX_COUNT_DIGITS = 18
MAX_DISTANCE_DIGITS = 9


def to_records(table: str, df: DataFrame) -> DataFrame:
    """Unpivot a master table into ``cache_key, field, value``, one row per non-null value.

    Rows whose id is empty or contains a colon are dropped, because their key couldn't be parsed back.
    """
    entity = ENTITIES[table]
    key_cols = MASTER_KEYS[table]
    string_cols = [F.col(name).cast("string") for name in df.columns]
    return (
        df.select(build_key(entity, *key_cols).alias("cache_key"), *string_cols)
        .where(is_entity_key(F.col("cache_key"), entity, len(key_cols)))
        .unpivot("cache_key", df.columns, "field", "value")
        .where("value IS NOT NULL")
    )


def from_records(table: str, records: DataFrame) -> DataFrame:
    """Pivot cache records into typed master table rows; the inverse of :func:`to_records`.

    Ids are parsed from the cache key. Fields outside the table's schema are ignored, and values that
    don't parse exactly as their column's type become null.
    """
    entity = ENTITIES[table]
    key_cols = MASTER_KEYS[table]
    agg_exprs = [
        F.max(
            F.when(
                F.col("field") == column.name,
                parse_value(F.col("value"), column.dataType),
            )
        )
        for column in SCHEMAS[table]
        if column.name not in key_cols
    ]
    return (
        records.where(is_entity_key(F.col("cache_key"), entity, len(key_cols)))
        .groupBy(
            *[
                get_key_part("cache_key", position + 1)
                for position in range(len(key_cols))
            ]
        )
        .agg(*agg_exprs)
        .toDF(*SCHEMAS[table].names)
    )


def explode_write_entries(writes: DataFrame) -> DataFrame:
    """Return one row per entry with a non-null name and ``bytes``. ``value`` is null for invalid UTF-8."""
    write_cols = ["seq", "written_at", "cache_key"]
    return (
        writes.select(*write_cols, F.posexplode("fields").alias("position", "entry"))
        .selectExpr(
            *write_cols, "position", "entry.name AS field", "entry.value AS bytes"
        )
        .dropna(subset=["field", "bytes"])
        .withColumn("value", decode_text(F.col("bytes")))
    )


def extract_field_updates(writes: DataFrame) -> DataFrame:
    """Return one update per ``seq`` and field, in the same schema as :func:`get_latest_fields`."""
    return (
        explode_write_entries(writes)
        .where("value IS NOT NULL")
        .groupBy(*FIELD_KEY, "seq", "written_at")
        .agg(F.max_by("value", "position").alias("value"))
        .selectExpr(
            *FIELD_KEY, "value", "seq AS last_seq", "written_at", "1L AS writes"
        )
    )


def get_latest_fields(updates: DataFrame) -> DataFrame:
    """Return the latest value of each field. The output can be passed back in with new updates."""
    latest = F.max(F.struct("last_seq", "value", "written_at")).alias("winner")
    return (
        updates.groupBy(*FIELD_KEY)
        .agg(latest, F.sum("writes").alias("writes"))
        .select(
            *FIELD_KEY, "winner.value", "winner.last_seq", "winner.written_at", "writes"
        )
    )


def pivot_cached_fields(
    writes: DataFrame, table: str, fields: Sequence[str]
) -> DataFrame:
    """Return the ids of a table's cached records, with each field's latest text as ``cached_<field>``.

    Records that have none of the fields are dropped.
    """
    key_cols = MASTER_KEYS[table]
    cached_cols = {
        f"cached_{name}": get_last_valid_field_value("fields", name) for name in fields
    }
    agg_exprs = [
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, seq)) AS {name}")
        for name in cached_cols
    ]
    return (
        writes.where(is_entity_key(F.col("cache_key"), ENTITIES[table], len(key_cols)))
        .withColumns(cached_cols)
        .groupBy(
            *[
                get_key_part("cache_key", n).alias(name)
                for n, name in enumerate(key_cols, start=1)
            ]
        )
        .agg(*agg_exprs)
        .dropna(how="all", subset=list(cached_cols))
    )


def apply_user_writes(users: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the merged rows of customers that have cached fields, including new customers."""

    def merge_field(name: str) -> Column:
        raw_value = F.col(f"cached_{name}")
        parsed_value = parse_date(raw_value) if name == "birth_date" else raw_value
        return (
            F.when(raw_value.isNull(), F.col(name)).otherwise(parsed_value).alias(name)
        )

    cached = pivot_cached_fields(writes, "app_users", USER_FIELDS)
    return cached.join(users, "id", "left").select("id", *map(merge_field, USER_FIELDS))


def apply_neighborhood_writes(neighborhoods: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert cached names into ``neighborhoods`` and return the full table."""
    cached = pivot_cached_fields(writes, "neighborhoods", ["name"])
    return neighborhoods.join(cached, "id", "full").selectExpr(
        "id", "nvl(cached_name, name) AS name"
    )


def apply_link_writes(links: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert cached distances into ``links`` and return the full table."""
    from_cache = F.isnotnull("cached_distance")
    cached_distance = parse_digits(F.col("cached_distance"), MAX_DISTANCE_DIGITS).cast(
        "int"
    )
    return links.join(
        pivot_cached_fields(writes, "neighbors", ["distance"]), LINK_KEY, "full"
    ).select(
        *LINK_KEY,
        F.when(from_cache, cached_distance)
        .otherwise(F.col("distance"))
        .alias("distance"),
        from_cache.alias("from_cache"),
    )


def _parse_stock_writes(writes: DataFrame) -> DataFrame:
    key = F.col("cache_key")
    reason = F.when(
        ~is_entity_key(key, "stock", 2, allow_empty=True), "malformed_key"
    ).when(F.isnull("quantity"), "unreadable_quantity")
    return (
        writes.where(key.startswith("stock"))
        .withColumns(
            {name: get_key_part(key, n) for n, name in enumerate(STOCK_KEY, start=1)}
        )
        .withColumn(
            "quantity",
            parse_digits(get_last_field_value("fields", "quantity"), MAX_COUNT_DIGITS),
        )
        .withColumn("reason", reason)
    )


def extract_stock_counts(writes: DataFrame) -> DataFrame:
    """Return the parseable stock counts in the write log, deduplicated."""
    counts = _parse_stock_writes(writes).where("reason IS NULL")
    return counts.select("seq", "written_at", *STOCK_KEY, "quantity").distinct()


def validate_stock_writes(
    writes: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the writes to stock keys with a rejection ``reason``, which is null for valid writes."""
    parsed = _parse_stock_writes(writes)
    reference_error = F.when(~F.col("product_known"), "unknown_product").when(
        ~F.col("store_known"), "unknown_store"
    )
    joined = join_store(join_product(parsed, products), stores)
    return joined.withColumn("reason", F.coalesce("reason", reference_error)).select(
        *parsed.columns
    )


def get_latest_stock_counts(validated_writes: DataFrame) -> DataFrame:
    """Return the latest valid count for each product and store, as stock rows."""
    grouped = validated_writes.where("reason IS NULL").groupBy(*STOCK_KEY)
    return grouped.agg(F.max_by("quantity", "seq").alias("quantity"))


def compare_versions(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``previous_<name>`` for each non-key column and the ``change`` type relative to ``before``."""
    value_cols = [name for name in after.columns if name not in keys]
    previous_cols = [f"{name} AS previous_{name}" for name in value_cols]
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> previous_{name}" for name in value_cols)
    )
    change_type = (
        F.when(F.isnull("existed"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(
            before.selectExpr(*keys, *previous_cols, "true AS existed"),
            list(keys),
            "left",
        )
        .withColumn("change", change_type)
        .drop("existed")
    )


def apply_record_writes(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert the latest written field values into the published ``records``."""
    updates = get_latest_fields(extract_field_updates(writes)).select(*records.columns)
    return records.join(updates, FIELD_KEY, "left_anti").union(updates)


def detect_cache_drift(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the cached fields that differ from the master tables' ``records`` or can't be parsed.

    Values are compared in their column's type, so ``308`` equals ``308.00``. Keys and fields that don't
    map to any master table column are ignored.
    """
    key, field = F.col("cache_key"), F.col("field")
    normalized_values = [
        F.when(
            (field == column.name)
            & is_entity_key(key, entity, len(MASTER_KEYS[table])),
            F.array(parse_value(F.col("value"), column.dataType).cast("string")),
        )
        for table, entity in ENTITIES.items()
        for column in SCHEMAS[table]
    ]
    return (
        get_latest_fields(extract_field_updates(writes))
        .withColumn("as_stored", F.explode(F.coalesce(*normalized_values)))
        .join(records.withColumnRenamed("value", "stored_value"), FIELD_KEY, "left")
        .where("(as_stored = stored_value) IS NOT TRUE")
        .selectExpr(*FIELD_KEY, "stored_value", "value AS cached_value", "written_at")
    )


def diff_field_values(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return one row per changed ``id`` and ``field``, with the old and new values as strings."""
    field_structs = ", ".join(
        f"struct('{name}' AS field, string(previous_{name}) AS old_value, string({name}) AS new_value)"
        for name in after.columns
        if name != "id"
    )
    compared = compare_versions(after, before, ["id"]).selectExpr(
        "id", f"inline(array({field_structs}))"
    )
    return compared.where("NOT old_value <=> new_value")
