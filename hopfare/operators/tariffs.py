"""Change history and point-in-time lookups of prices, fees and addresses from the cache log."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hopfare.functions.cache import (
    SEPARATOR,
    is_entity_key,
    get_last_field_value,
    parse_exact_decimal,
)
from hopfare.operators.enrich import ORDER_ENTITIES
from hopfare.operators.quoting import Marketplace, price_enriched_orders
from hopfare.operators.timeline import Timeline, as_of_join, running_max, running_sum
from hopfare.runtime import run_concurrently, materialize, union_all
from hopfare.schemas import UNIT_PRICE, WEIGHT, WEIGHT_FEE


class CachedField(NamedTuple):
    """A field of a cached record, parsed as the decimal type ``number`` if set, otherwise a string."""

    entity: str
    name: str
    number: DecimalType | None = None

    def written(self) -> Column:
        """Return the value that a write assigns to this field, or null if it is missing or invalid."""
        raw_value = get_last_field_value("fields", self.name)
        value = (
            parse_exact_decimal(raw_value, self.number) if self.number else raw_value
        )
        return F.when(F.col("cache_key").startswith(self.entity + SEPARATOR), value)


# Quote inputs that can change over time, keyed by their column name on an enriched order.
QUOTE_INPUTS = {
    "unit_price": CachedField("product", "price", UNIT_PRICE),
    "weight": CachedField("product", "weight", WEIGHT),
    "weight_fee": CachedField("store", "weight_fee", WEIGHT_FEE),
    "store_neighborhood_id": CachedField("store", "neighborhood_id"),
    "user_neighborhood_id": CachedField("user", "neighborhood_id"),
}
RATE_FIELDS = [field for field in QUOTE_INPUTS.values() if field.number]


def get_quote_inputs(entity: str) -> dict[str, CachedField]:
    return {
        name: field for name, field in QUOTE_INPUTS.items() if field.entity == entity
    }


def build_rate_history(
    products: DataFrame, stores: DataFrame, writes: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each rate, with a validity interval per version.

    Version 0 is the master table value. A write that leaves the value unchanged creates no version.
    """
    key_cols = ["entity", "id", "field"]
    master_tables = {"product": products, "store": stores}

    def build_rate_columns(rate: CachedField, value: Column) -> list[Column]:
        labels = [F.lit(rate.entity).alias("entity"), F.lit(rate.name).alias("field")]
        return [*labels, value.cast(UNIT_PRICE).alias("value")]

    initial_rates = union_all(
        master_tables[r.entity].select("id", *build_rate_columns(r, F.col(r.name)))
        for r in RATE_FIELDS
    )
    unpivoted_rates = F.inline(
        F.array(*[F.struct(*build_rate_columns(r, r.written())) for r in RATE_FIELDS])
    )
    rate_updates = (
        writes.select("seq", "written_at", "cache_key", unpivoted_rates)
        .where("value IS NOT NULL")
        .withColumn("id", F.expr("substr(cache_key, length(entity) + 2)"))
        .select(*key_cols, "value", "seq", "written_at")
        .distinct()
        .join(initial_rates, key_cols, "left_semi")
    )
    versions = (
        Timeline.of(
            materialize(union_all([initial_rates, rate_updates])), key_cols, ["seq"]
        )
        .with_earlier(previous=running_max(F.struct("seq", "value")))
        .where(F.expr("seq IS NULL OR NOT value <=> previous.value"))
        .with_earlier(version=running_sum(F.lit(1)))
        .rows.withColumn("version", F.expr("int(ifnull(version, 0))"))
    )
    # Each change sets valid_from on its own version and valid_to on the previous version.
    validity_bounds = """inline(array(
        struct(version, value, written_at AS valid_from, NULL AS valid_to),
        struct(version - 1 AS version, NULL AS value, NULL AS valid_from, written_at AS valid_to)))"""
    return (
        versions.selectExpr(*key_cols, validity_bounds)
        .where("version >= 0")
        .groupBy(*key_cols, "version")
        .agg(*[F.max(name).alias(name) for name in ("value", "valid_from", "valid_to")])
    )


def apply_rate_writes(
    master_df: DataFrame, writes: DataFrame, entity: str
) -> DataFrame:
    """Return products or stores updated in the cache, with the latest valid value of each quote input.

    Entities that exist only in the cache are included, unless their id is empty or contains a colon.
    """
    fields = get_quote_inputs(entity).values()
    prefix = entity + SEPARATOR
    cache_key = F.col("cache_key")
    latest_exprs = [
        f"max_by({f.name}, if({f.name} IS NULL, NULL, seq)) AS new_{f.name}"
        for f in fields
    ]
    updates = (
        writes.where(cache_key.startswith(prefix))
        .withColumns({field.name: field.written() for field in fields})
        .groupBy(cache_key)
        .agg(*map(F.expr, latest_exprs))
        .dropna(how="all", subset=[f"new_{field.name}" for field in fields])
        .withColumn("id", F.substr(cache_key, F.lit(len(prefix) + 1)))
    )
    return (
        updates.join(master_df.withColumn("listed", F.lit(True)), "id", "left")
        .where(F.col("listed") | is_entity_key(cache_key, entity))
        .withColumns(
            {
                field.name: F.coalesce(f"new_{field.name}", field.name)
                for field in fields
            }
        )
        .select(*master_df.columns)
    )


def _get_cached_inputs_as_of(
    orders: DataFrame, writes: DataFrame, entity: str
) -> DataFrame:
    """Return the entity's quote inputs as of each order's arrival, as ``cached_<name>`` per ``seq``."""
    join_key = f"id_{entity}"
    prefix = entity + SEPARATOR
    fields = get_quote_inputs(entity)
    changes = materialize(
        writes.where(F.col("cache_key").startswith(prefix))
        .withColumns({name: field.written() for name, field in fields.items()})
        .selectExpr(
            f"substr(cache_key, {len(prefix) + 1}) AS {join_key}",
            "written_at",
            "seq",
            *fields,
        )
        .distinct()
    )
    versioned_exprs = [
        f"if({name} IS NULL, NULL, struct(seq, {name})) AS {name}" for name in fields
    ]
    changes = changes.dropna(how="all", subset=list(fields))
    changes = changes.selectExpr(
        join_key, "written_at AS received_at", "seq", *versioned_exprs
    )
    probes = orders.select(join_key, "received_at", "seq").dropna(subset=join_key)
    latest_aggs = {name: running_max(name) for name in fields}
    return (
        as_of_join(probes, changes, [join_key], "received_at", "seq", **latest_aggs)
        .selectExpr("seq", *[f"{name}.{name} AS cached_{name}" for name in fields])
        .dropna(how="all", subset=[f"cached_{name}" for name in fields])
    )


def price_as_of_arrival(
    orders: DataFrame, writes: DataFrame, market: Marketplace
) -> DataFrame:
    """Price each order with the values in effect at its ``received_at``.

    Each value comes from the write with the highest ``seq`` up to then, falling back to the master table.
    """
    lookups = [
        partial(_get_cached_inputs_as_of, orders, writes, entity)
        for entity in ORDER_ENTITIES
    ]
    enriched = market.join_to(orders)
    for cached_inputs in run_concurrently(orders.sparkSession, *lookups):
        enriched = enriched.join(cached_inputs, "seq", "left")
    effective_inputs = enriched.selectExpr(
        "seq",
        "id",
        "quantity",
        *[f"{entity}_known" for entity in ORDER_ENTITIES],
        *[f"coalesce(cached_{name}, {name}) AS {name}" for name in QUOTE_INPUTS],
    )
    return price_enriched_orders(materialize(effective_inputs), market.network)
