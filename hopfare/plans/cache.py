"""Jobs that apply the lookup cache's change log to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.functions.cache import ENTITIES
from hopfare.graph.links import (
    filter_edges_by_vertices,
    project_edges,
    symmetrize_edges,
)
from hopfare.operators.cache import (
    FIELD_KEY,
    apply_link_writes,
    apply_neighborhood_writes,
    apply_user_writes,
    diff_field_values,
    compare_versions,
    apply_record_writes,
    detect_cache_drift,
    extract_field_updates,
    from_records,
    get_latest_stock_counts,
    get_latest_fields,
    validate_stock_writes,
    to_records,
    explode_write_entries,
)
from hopfare.operators.tariffs import build_rate_history, apply_rate_writes
from hopfare.runtime import run_concurrently, union_all
from hopfare.schemas import STOCK_KEY
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables


def upsert_cache_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the cache log into ``records``, using last-write-wins for each field.

    New writes are appended to ``journal`` before being upserted, so replaying an overlapping log is
    idempotent. Values that aren't valid UTF-8 are quarantined in ``unreadable_values``.
    """
    writes = Tables(spark, source)["cache_writes"]
    folder = OutputFolder(spark, output)
    updates = extract_field_updates(writes)
    journal = folder.table("journal", updates.schema)
    records = folder.table("records", updates.schema, keys=FIELD_KEY)
    invalid_entries = explode_write_entries(writes).where("value IS NULL").drop("value")
    run_concurrently(
        spark,
        lambda: journal.append(
            updates.join(journal.read(), ["last_seq", "field"], "left_anti")
        ),
        lambda: folder.publish("unreadable_values", invalid_entries),
    )
    for version in journal.versions_after(records.version):
        new_updates = journal.added_in(version)
        records.upsert(
            get_latest_fields(records.lookup(new_updates).unionByName(new_updates)),
            version,
        )
    return records.read()


def scan_entities(spark: SparkSession, source: str, table: str = "stores") -> DataFrame:
    """Return the cache's current view of a master table: the snapshot with all writes applied.

    Writes are not validated, so the result includes unknown ids and invalid values that merge jobs skip.
    """
    tables = Tables(spark, source)
    return from_records(
        table,
        apply_record_writes(to_records(table, tables[table]), tables["cache_writes"]),
    )


def merge_user_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge cached user inserts and updates into ``app_users``, and return users with their change type."""
    tables = Tables(spark, source)
    original = tables["app_users"]
    users = (
        OutputFolder(spark, output)
        .table("app_users", original.schema, keys=["id"])
        .create(original)
    )
    users.merge(apply_user_writes(users.read(), tables["cache_writes"]))
    return compare_versions(users.read(), original, ["id"]).select(
        *original.columns, "change"
    )


def merge_stock_recounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the latest cached stock counts into ``stock``, and return rows with their previous quantity.

    Writes with an invalid key, quantity, product or store are quarantined in ``refused_stock_writes``.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    original = tables["stock"]
    stock = folder.table("stock", original.schema, keys=STOCK_KEY)
    writes = validate_stock_writes(
        tables["cache_writes"], tables["products"], tables["stores"]
    )
    run_concurrently(
        spark,
        lambda: stock.create(original).merge(get_latest_stock_counts(writes)),
        lambda: folder.publish(
            "refused_stock_writes", writes.where("reason IS NOT NULL")
        ),
    )
    return compare_versions(stock.read(), original, STOCK_KEY)


def rebuild_graph_from_cache(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``vertices`` and ``edges`` with the road graph after applying all cache writes."""
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    writes = tables["cache_writes"]
    vertices = folder.publish(
        "vertices", apply_neighborhood_writes(tables["neighborhoods"], writes)
    )
    edges = project_edges(apply_link_writes(tables["neighbors"], writes))
    return folder.publish(
        "edges", symmetrize_edges(filter_edges_by_vertices(edges, vertices))
    )


def tariff_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``tariff_history`` with every version of each price, weight and store fee."""
    tables = Tables(spark, source)
    history = build_rate_history(
        tables["products"], tables["stores"], tables["cache_writes"]
    )
    return OutputFolder(spark, output).publish("tariff_history", history)


def merge_tariff_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge cached prices, weights, fees and store locations into ``products`` and ``stores``.

    Entities that exist only in the cache are inserted, and invalid values are skipped. Returns each
    value that now differs from the source, as a string.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)

    def merge_table(table_name: str) -> DataFrame:
        original = tables[table_name]
        entity = ENTITIES[table_name]
        target = folder.table(table_name, original.schema, keys=["id"]).create(original)
        target.merge(apply_rate_writes(target.read(), tables["cache_writes"], entity))
        return diff_field_values(target.read(), original).selectExpr(
            f"'{entity}' AS entity", "*"
        )

    return union_all(
        run_concurrently(
            spark, lambda: merge_table("products"), lambda: merge_table("stores")
        )
    )


def cache_drift_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the fields that differ between the lookup cache and the master tables.

    Jobs that read the master tables don't see these changes until they are merged.
    """
    tables = Tables(spark, source)
    records = union_all(to_records(name, tables[name]) for name in ENTITIES)
    return detect_cache_drift(records, tables["cache_writes"])
