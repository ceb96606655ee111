"""Check physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from hopfare.graph.distances import compute_landmark_distances, compute_hop_updates
from hopfare.graph.network import RoadNetwork
from hopfare.operators import skew
from hopfare.operators.cache import extract_stock_counts
from hopfare.operators.enrich import join_store
from hopfare.operators.lifecycle import build_decided_orders, deduplicate_requests
from hopfare.operators.messages import parse_messages, validate_messages
from hopfare.operators.quoting import price_orders
from hopfare.plans import master_data, settlement
from hopfare.plans.inputs import marketplace
from hopfare.runtime import materialize, materialize_counted
from hopfare.schemas import SCHEMAS
from hopfare.sources import stored
from hopfare.sources.tables import Tables
from hopfare.streaming.matching import match_decisions
from tests.examples import EXAMPLE_TABLES, decision, request
from tests.support import assert_rows_equal, write_tables


@pytest.fixture
def tables(spark, sample) -> Tables:
    return Tables(spark, sample)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_pricing_uses_equi_joins_and_no_python_udfs(tables, plan_of):
    plan = plan_of(
        price_orders(tables["order_requests"], marketplace(tables)).select("price")
    )
    for forbidden in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "last_name",
    ):
        assert forbidden not in plan


def test_body_is_parsed_once_regardless_of_filters(tables, plan_of):
    validated = validate_messages(parse_messages(tables["queue_messages"]))
    plan = plan_of(validated.where("verdict = 'accepted' AND price > 5"))
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample, tables, plan_of
):
    assert (
        plan_of(master_data.orderable_ids(spark, sample)).count("struct<id:string>")
        == 3
    )
    assert "(state,Aprovado)" in plan_of(settlement.stock_check(spark, sample))
    assert "StringStartsWith(cache_key,stock" in plan_of(
        extract_stock_counts(tables["cache_writes"])
    )


def test_redeliveries_are_deduplicated_before_shuffle(tables, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        deduplicate_requests(tables["order_requests"])
    )


@pytest.fixture
def small_partitions(configure):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows trigger skew splits."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")


def test_hot_store_triggers_skew_join_when_stores_are_not_broadcast(
    tables, small_partitions, plan_of
):
    joined = join_store(
        materialize(tables["order_requests"].repartition(8)), tables["stores"]
    )
    joined.collect()
    assert "skew=true" in plan_of(joined)


@pytest.fixture
def decide_without_broadcasts(small_partitions, monkeypatch):
    """Return a function that builds decided orders with only the products table broadcast."""
    monkeypatch.setattr(skew, "MOST_BROADCAST_KEYS", 0)

    def build_orders(tables: Tables):
        market = marketplace(tables)._replace(products=F.broadcast(tables["products"]))
        return build_decided_orders(
            tables["order_requests"], tables["order_decisions"], market
        )

    return build_orders


def test_pricing_shuffles_orders_once_without_id_column(
    tables, decide_without_broadcasts, plan_of
):
    plan = plan_of(decide_without_broadcasts(tables).drop("id"))
    shuffle_inputs = [
        set(re.findall(r"(\w+)#", node))
        for node in re.findall(r"\) Exchange\nInput .*", plan)
    ]
    assert sorted(
        "id" in columns for columns in shuffle_inputs if "received_at" in columns
    ) == [False, True]


def test_hot_customer_store_pair_triggers_skew_join(
    spark, tmp_path, configure, decide_without_broadcasts, plan_of
):
    # AQE splits a skewed partition by map task, so this small input must not be coalesced into one.
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    source = write_tables(
        tmp_path,
        **EXAMPLE_TABLES,
        order_requests=[request(seq, seq) for seq in range(3_000)],
    )
    decided = decide_without_broadcasts(Tables(spark, source))
    assert [row.price for row in decided.collect()] == [16] * 3_000
    assert "skew=true" in plan_of(decided)


def test_invalid_and_duplicate_orders_keep_their_status(
    spark, tmp_path, decide_without_broadcasts
):
    invalid_fields = [
        {"user": None},
        {"store": None},
        {"store": ""},
        {"user": None, "store": None},
    ]
    requests = [
        request(seq, **fields)
        for seq, fields in enumerate([*invalid_fields, {"product": None}, {}, {}])
    ]
    requests += [
        requests[5],
        request(7, order="o5", user=None),
        (8, None, *request(8)[2:]),
    ]
    decisions = [
        decision(1),
        decision(5, state="Reprovado"),
        decision(6, state=None),
    ] * 2
    decisions += [decision(7, order="o5"), (8, None, *decision(8)[2:])]
    source = write_tables(
        tmp_path, **EXAMPLE_TABLES, order_requests=requests, order_decisions=decisions
    )
    decided = decide_without_broadcasts(Tables(spark, source))
    assert_rows_equal(
        decided.select("id", "quote_status", "price", "state", "decision_seq"),
        [
            ("o0", "unknown_user", None, "Criado", None),
            ("o1", "unknown_store", None, "Criado", 1),
            ("o2", "unknown_store", None, "Criado", None),
            ("o3", "unknown_user", None, "Criado", None),
            ("o4", "unknown_product", None, "Criado", None),
            ("o5", "ok", 16, "Reprovado", 5),
            ("o6", "ok", 16, "Pendente", None),
            (None, "ok", 16, "Pendente", None),
        ],
    )


def test_hot_order_in_one_time_bucket_triggers_skew_join(
    spark, small_partitions, plan_of
):
    events = spark.range(9_000, numPartitions=8).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'hot', string(id)) AS id",
        "timestamp_millis(id) AS decided_at",
    )
    quotes = events.selectExpr(
        "id", "timestamp_millis(seq % 2) AS replied_at"
    ).distinct()
    matched = match_decisions(quotes, events)
    matched.collect()
    assert "skew=true" in plan_of(matched)


def test_stored_distances_are_not_broadcast_regardless_of_file_size(
    spark, tmp_path, plan_of
):
    example_tables = Tables(spark, write_tables(tmp_path, **EXAMPLE_TABLES))
    new_edge = spark.createDataFrame([("a", "c", 1)], SCHEMAS["neighbors"])
    old_network = RoadNetwork(
        example_tables["neighborhoods"], example_tables["neighbors"]
    )
    new_network = RoadNetwork(
        example_tables["neighborhoods"], example_tables["neighbors"].union(new_edge)
    )
    hops = stored.OutputFolder(spark).publish(
        "hops", compute_landmark_distances(old_network, example_tables["stores"])
    )
    updates = compute_hop_updates(
        hops, old_network, new_network, example_tables["stores"]
    )
    assert_rows_equal(updates, [("c", "a", 2, 1)])
    plan = plan_of(updates)
    assert (
        "SortMergeJoin LeftOuter" in plan and "BroadcastHashJoin LeftOuter" not in plan
    )


def test_large_stored_table_is_merged_and_read_without_broadcast(
    spark, monkeypatch, task_size, plan_of
):
    task_size(100)
    plans = []

    def record_plan(df):
        plans.append(plan_of(df))
        return materialize_counted(df)

    monkeypatch.setattr(stored, "materialize_counted", record_plan)
    table = stored.OutputFolder(spark).table("hops", "id bigint, hops int", keys=["id"])
    table.create(spark.range(400).selectExpr("id", "2 AS hops"))
    merged = table.merge(spark.range(200).selectExpr("id", "1 AS hops")).read()
    assert_rows_equal(merged, [(n, 1 if n < 200 else 2) for n in range(400)])
    [merge_plan] = plans
    assert "Broadcast" not in merge_plan + plan_of(merged)
