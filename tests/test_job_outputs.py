"""Tests for the side outputs of batch jobs and the incremental runs that reuse them."""

from datetime import date
from decimal import Decimal

import pytest

from hopfare.operators.cache import from_records
from hopfare.plans import (
    cache,
    master_data,
    orders,
    quoting,
    roads,
    routing,
    settlement,
)
from hopfare.schemas import MASTER_KEYS
from hopfare.sources.commits import CommitLog
from hopfare.sources.snapshot import DuplicateKeyError, read_latest_snapshot
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows_equal,
    at,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, tmp_path / "output")


def test_load_replaces_snapshot_unless_keys_are_duplicated(
    spark, tmp_path, sample, awkward, output
):
    for source in (sample, awkward):
        master_data.load_master_tables(spark, source, output.folder)
    duplicate_key_source = write_tables(
        tmp_path, stock=[("tea", "shop", 1), ("tea", "shop", 2)]
    )
    with pytest.raises(DuplicateKeyError, match="stock.*tea, shop"):
        master_data.load_master_tables(spark, duplicate_key_source, output.folder)
    snapshot = read_latest_snapshot(spark, output.path("snapshot"))
    for table in MASTER_KEYS:
        assert_matches_sql(snapshot[table], awkward, f"FROM {table}")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_products_accept_weight_fee_as_alias_for_weight(spark, tmp_path, file_format):
    rows = [
        ("007", 'green, "fine"\ntea', Decimal("12.50"), Decimal("0.5")),
        ("8", None, None, None),
    ]
    schema = "id string, name string, price decimal(12,2), weight_fee decimal(6,1)"
    writer = spark.createDataFrame(rows, schema).write.options(header=True, escape='"')
    writer.save(str(tmp_path / f"products.{file_format}"), file_format)
    products_df = Tables(spark, tmp_path, file_format)["products"]
    assert products_df.columns == ["id", "name", "price", "weight"]
    assert_rows_equal(products_df, rows)


def test_lookup_cache_round_trips_master_tables(spark, sample, output):
    master_data.publish_lookup_cache(spark, sample, output.folder)
    for table in MASTER_KEYS:
        assert_matches_sql(
            from_records(table, output.read("lookup_cache")), sample, f"FROM {table}"
        )
    for file in output.read("lookup_cache").inputFiles():
        keys = [row.cache_key for row in spark.read.parquet(file).collect()]
        assert keys == sorted(keys)


def test_every_proposed_link_is_appended_or_rejected(spark, tmp_path, output):
    proposed_links = [
        ("a", "b", 1),
        ("b", "a", 5),
        ("b", "a", 2),
        ("b", "a", 2),
        (None, "a", 1),
    ]
    source = write_tables(tmp_path, neighbors=[("a", "b", 9)], new_links=proposed_links)
    links_df = roads.append_new_links(spark, source, output.folder)
    assert_rows_equal(links_df, [("a", "b", 9, False), ("b", "a", 2, True)])
    assert_rows_equal(
        output.read("rejected_links"),
        [
            ("a", "b", 1, 1, "key_exists"),
            ("b", "a", 5, 1, "repeated_in_batch"),
            ("b", "a", 2, 1, "repeated_in_batch"),
            (None, "a", 1, 1, "missing_id"),
        ],
    )


def test_route_graph_keeps_isolated_vertices_and_quarantines_dangling_links(
    spark, awkward, output
):
    roads.build_route_graph(spark, awkward, output.folder)
    assert_matches_sql(output.read("vertices"), awkward, "FROM neighborhoods")
    dangling_sql = (
        "FROM neighbors WHERE 'nowhere' IN (neighborhood1_id, neighborhood2_id)"
    )
    assert_rows_equal(
        output.read("dangling_links"), fetch_sql_rows(awkward, dangling_sql)
    )


def test_incremental_distance_refresh_matches_full_recompute(
    spark, tmp_path, empty, awkward, output
):
    for source in (empty, awkward):
        routing.landmark_hops(spark, source, output.folder)
    changes_df = routing.refresh_hops_after_new_links(spark, awkward, output.folder)
    assert_matches_sql(
        changes_df, awkward, REFERENCE_SQL["refresh_hops_after_new_links"]
    )
    tables = generate_edge_case_tables()
    updated_source = write_tables(
        tmp_path, **tables | {"neighbors": tables["neighbors"] + tables["new_links"]}
    )
    hops_df = output.read("hops")
    assert_matches_sql(hops_df, updated_source, REFERENCE_SQL["landmark_hops"])


def test_cache_upsert_is_idempotent_for_overlapping_logs(
    spark, tmp_path, awkward, output
):
    writes = generate_edge_case_tables()["cache_writes"]
    for name, batch in {"newer": writes[200:], "older": writes[:300]}.items():
        source = write_tables(tmp_path / name, cache_writes=batch)
        records_df = cache.upsert_cache_records(spark, source, output.folder)
    assert_matches_sql(records_df, awkward, REFERENCE_SQL["upsert_cache_records"])
    undecodable_df = output.read("unreadable_values").select("bytes").distinct()
    assert_rows_equal(undecodable_df, [[b"\xff"], [b"\xed\xa0\x80"]])


def test_rejected_stock_writes_include_reason(spark, tmp_path, output):
    recounts = [("tea:shop", b"5"), ("shop:tea", b"5"), ("tea:inn", b"5")]
    recounts += [("tea:shop", b"many"), ("tea", b"5")]
    source = write_tables(
        tmp_path,
        products=[("tea", None, None, None)],
        stores=[("shop", None, None, None, None)],
        cache_writes=[
            (seq, at(), f"stock:{ids}", [{"name": "quantity", "value": value}])
            for seq, (ids, value) in enumerate(recounts)
        ],
    )
    merged_df = cache.merge_stock_recounts(spark, source, output.folder)
    assert_rows_equal(merged_df, [("tea", "shop", 5, None, "inserted")])
    reasons = [
        "unknown_product",
        "unknown_store",
        "unreadable_quantity",
        "malformed_key",
    ]
    rejected_df = output.read("refused_stock_writes").select("seq", "reason")
    assert_rows_equal(rejected_df, list(enumerate(reasons, start=1)))


def test_settle_messages_writes_stock_and_quarantine_tables(spark, awkward, output):
    settlement.settle_messages(spark, awkward, output.folder)
    outcomes_sql = f"({REFERENCE_SQL['settle_messages']})"
    remaining_stock_sql = f"""
        SELECT id_product, id_store, coalesce(min(stock_after), min(stock.quantity))
        FROM stock LEFT JOIN ({outcomes_sql} JOIN ({REFERENCE_SQL["parse_order_messages"]}) USING (seq))
        USING (id_product, id_store) GROUP BY ALL"""
    assert_rows_equal(
        output.read("stock"), fetch_sql_rows(awkward, remaining_stock_sql)
    )
    malformed_sql = f"""SELECT seq, body FROM queue_messages JOIN {outcomes_sql} USING (seq)
                     WHERE outcome = 'malformed'"""
    assert_matches_sql(output.read("quarantine"), awkward, malformed_sql)


def test_order_lifecycle_deducts_fulfilled_quantity_from_stock(spark, awkward, output):
    lifecycle_df = orders.order_lifecycle(spark, awkward, output.folder)
    [(fulfilled_quantity,)] = (
        lifecycle_df.where("outcome = 'fulfilled'")
        .selectExpr("sum(quantity)")
        .collect()
    )
    expected = fetch_sql_rows(
        awkward, f"SELECT count(*), sum(quantity) - {fulfilled_quantity} FROM stock"
    )
    assert_rows_equal(
        output.read("stock").selectExpr("count(*)", "sum(quantity)"), expected
    )


def test_daily_settlement_over_multiple_runs_matches_reference_sql(
    spark, awkward, output
):
    for last_day in [
        date(2024, 3, 1),
        date(2024, 3, 25),
        date(2024, 4, 6),
        date(2024, 3, 26),
        None,
    ]:
        ledger_df = settlement.settle_days(spark, awkward, output.folder, last_day)
    ledger_sql = REFERENCE_SQL["incremental_daily_settlement"]
    assert_matches_sql(ledger_df, awkward, ledger_sql)
    assert len(CommitLog(spark, output.path("ledger")).commits) == 3
    remaining_stock_sql = f"""SELECT id_product, id_store, coalesce(min(closing_quantity), min(quantity))
               FROM stock LEFT JOIN ({ledger_sql}) USING (id_product, id_store) GROUP BY ALL"""
    assert_rows_equal(
        output.read("stock"), fetch_sql_rows(awkward, remaining_stock_sql)
    )


def test_late_approval_for_settled_day_is_quarantined(spark, tmp_path, output):
    def make_approval(seq: int, timestamp) -> tuple:
        return seq, f"o{seq}", timestamp, "ana", "shop", "tea", 2, "Aprovado", timestamp

    first = make_approval(1, at())
    late = make_approval(2, at(hours=23))
    next_day = make_approval(3, at(days=1))
    for decisions in ([first], [first, late, next_day], [first, late, next_day]):
        source = write_tables(
            tmp_path, stock=[("tea", "shop", 10)], order_decisions=decisions
        )
        ledger_df = settlement.settle_days(spark, source, output.folder)
    assert_rows_equal(
        ledger_df.select("opening_quantity", "closing_quantity"), [(10, 8), (8, 6)]
    )
    assert_rows_equal(output.read("late_decisions"), [(*late, "day_already_settled")])


def test_hop_refresh_accumulates_links_across_batches(spark, tmp_path, output):
    path_graph_tables = {
        "neighborhoods": [(str(n), None) for n in range(7)],
        "neighbors": [(str(n), str(n + 1), 1) for n in range(6)],
        "stores": [("shop", None, None, "0", None)],
    }
    for link in [("0", "6", 1), ("4", "6", 1)]:
        source = write_tables(tmp_path, **path_graph_tables, new_links=[link])
        routing.refresh_hops_after_new_links(spark, source, output.folder)
    assert [row.hops for row in sorted(output.read("hops").collect())] == [
        0,
        1,
        2,
        3,
        2,
        2,
        1,
    ]


@pytest.mark.parametrize("rows_per_task", [1_000, 2])
def test_quotes_can_use_stored_hops_and_merged_tables(
    spark, tmp_path, output, task_size, rows_per_task
):
    tables = {
        "neighborhoods": [(name, None) for name in "abc"],
        "app_users": [("ana", None, None, None, "a")],
        "stores": [("shop", None, None, "a", Decimal(1))],
        "products": [("tea", None, Decimal(10), Decimal(3))],
        "order_requests": [(1, "o1", at(), "ana", "shop", "tea", 1, at())],
        "cache_writes": [
            (1, at(), "user:ana", [{"name": "neighborhood_id", "value": b"c"}]),
            (2, at(), "product:tea", [{"name": "price", "value": b"20"}]),
        ],
    }
    source = write_tables(tmp_path, **tables, neighbors=[("a", "b", 1), ("b", "c", 1)])
    for job in (
        routing.landmark_hops,
        cache.merge_user_changes,
        cache.merge_tariff_changes,
    ):
        job(spark, source, output.folder)
    task_size(rows_per_task)
    source_without_roads = write_tables(tmp_path, **tables)
    quotes_df = quoting.quote_orders(spark, source_without_roads, stored=output.folder)
    assert_rows_equal(quotes_df.select("hops", "price"), [(2, 26)])
