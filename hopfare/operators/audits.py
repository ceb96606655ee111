"""Data-quality checks on the master tables and the order logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.enrich import ORDER_ENTITIES, join_dimensions
from hopfare.operators.lifecycle import ORDER_DETAIL_COLUMNS, is_valid_decision
from hopfare.operators.skew import find_hot_keys, salted_join
from hopfare.runtime import materialize, union_all
from hopfare.schemas import MASTER_KEYS

# Inclusive (min, max) bounds that the marketplace is designed for. None means unbounded.
VALID_RANGES = {
    "stores": {"weight_fee": (0.5, 2)},
    "products": {"price": (1, 1000), "weight": (0.5, 50)},
    "neighbors": {"distance": (1, 10)},
    "stock": {"quantity": (0, None)},
}

# The table that each foreign-key column references.
FOREIGN_KEYS = {
    "app_users": {"neighborhood_id": "neighborhoods"},
    "stores": {"neighborhood_id": "neighborhoods"},
    "neighbors": {
        "neighborhood1_id": "neighborhoods",
        "neighborhood2_id": "neighborhoods",
    },
    "stock": {"id_product": "products", "id_store": "stores"},
}

# The queue sets these on every delivery, so they differ even between redeliveries of the same message.
ARRIVAL_COLUMNS = ("seq", "received_at", "decided_at")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their ``count``."""
    return df.groupBy(*keys).count().where("count > 1")


def describe_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct payloads (``variants``)."""
    payload_cols = [name for name in df.columns if name not in ARRIVAL_COLUMNS]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*payload_cols)
        .count()
        .groupBy(F.concat_ws(":", *keys).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .where("row_count > 1")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column."""
    profiles = [
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count)"
        for name in df.columns
    ]
    return df.selectExpr(f"inline(array({', '.join(profiles)}))")


def find_master_data_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per master data value that is null, out of range or an orphaned foreign key."""
    return union_all(
        _find_table_violations(name, tables)
        for name in sorted({*VALID_RANGES, *FOREIGN_KEYS})
    )


def _find_table_violations(table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    df, checks = tables[table], {}
    for name, (low, high) in VALID_RANGES.get(table, {}).items():
        checks[name] = F.when(
            (F.col(name) < low) | (F.col(name) > high), "out_of_range"
        )
    for name, parent_table in FOREIGN_KEYS.get(table, {}).items():
        parent_ids = tables[parent_table].selectExpr(
            f"id AS {name}", f"true AS {name}_listed"
        )
        df = df.join(parent_ids, name, "left")
        checks[name] = F.when(F.isnull(f"{name}_listed"), "unknown_reference")

    def build_violation(name: str, check: Column) -> Column:
        check = F.when(F.isnull(name), "missing").otherwise(check)
        return F.struct(F.lit(name).alias("column_name"), check.alias("problem"))

    first_id, second_id = [*MASTER_KEYS[table], F.lit("")][:2]
    violations = F.inline(
        F.array(*[build_violation(name, check) for name, check in checks.items()])
    )
    return (
        df.select(F.lit(table), first_id, second_id, violations)
        .toDF("table_name", "id1", "id2", "column_name", "problem")
        .where("problem IS NOT NULL")
    )


def find_unresolved_ids(
    orders: DataFrame, users: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row for each null or unknown customer, store or product reference in an order."""
    reference_structs = ", ".join(
        f"struct('{entity}' AS entity, id_{entity} AS referenced_id, {entity}_known AS known)"
        for entity in ORDER_ENTITIES
    )
    reason = "if(referenced_id IS NULL, 'missing', 'unknown') AS reason"
    return (
        join_dimensions(orders, users, stores, products)
        .where("NOT (user_known AND store_known AND product_known)")
        .selectExpr("seq", "id", f"inline(array({reference_structs}))")
        .where("NOT known")
        .selectExpr("seq", "entity", "id", "referenced_id", reason)
    )


def suggest_id_matches(unresolved: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add ``likely_id`` to unresolved ids that match once whitespace and leading zeros are trimmed.

    ``known_ids`` contains every valid ``entity`` and ``id``. Ambiguous matches are dropped.
    """

    def normalize_id(name: str) -> Column:
        return F.regexp_replace(name, r"^\s*0*|\s+\z", "").alias("core")

    matches = known_ids.groupBy("entity", normalize_id("id")).agg(
        F.min("id").alias("likely_id"), F.count("*").alias("ids")
    )
    unambiguous = materialize(matches.where("ids = 1 AND core <> ''"))
    joined = unresolved.select("*", normalize_id("referenced_id")).join(
        unambiguous, ["entity", "core"]
    )
    return joined.select("seq", "entity", "id", "referenced_id", "likely_id")


def find_inconsistent_decisions(
    decisions: DataFrame, requests: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return invalid, duplicate or request/quote-inconsistent decisions, with one flag per check."""
    events = [
        requests.select("id", F.struct("seq", *ORDER_DETAIL_COLUMNS).alias("request")),
        replies.select("id", "replied_at"),
        decisions.select("id", F.struct("seq", "state").alias("decision")),
    ]
    agg_exprs = [
        F.min(name).alias(f"first_{name}")
        for name in ("request", "replied_at", "decision")
    ]
    first_events = union_all(events).groupBy("id").agg(*agg_exprs)

    details_match = " AND ".join(
        f"{name} <=> first_request.{name}" for name in ORDER_DETAIL_COLUMNS
    )
    flags = {
        "no_request": F.isnull("first_request"),
        "altered": F.expr(f"first_request IS NOT NULL AND NOT ({details_match})"),
        "unquoted": F.expr("first_replied_at IS NULL OR first_replied_at > decided_at"),
        "bad_state": ~is_valid_decision(),
        "repeated": F.expr("seq > first_decision.seq"),
        "contradicts": F.expr("NOT state <=> first_decision.state"),
    }
    return (
        salted_join(decisions, first_events, ["id"], find_hot_keys(decisions, ["id"]))
        .withColumns(flags)
        .where(" OR ".join(flags))
        .select("seq", "id", *flags)
    )
