"""Check that message payloads are rarely shuffled and are stored compactly. All rows and messages are synthetic."""

import gzip
import json
import re

from pyspark.sql import functions as F

from hopfare.operators import skew
from hopfare.operators.messages import parse_messages
from hopfare.operators.quoting import answer_messages
from hopfare.plans.inputs import marketplace
from hopfare.runtime import materialize
from hopfare.sources import stored
from hopfare.sources.tables import Tables
from hopfare.streaming.client import start_requesting
from hopfare.streaming.inputs import follow
from tests.examples import EXAMPLE_TABLES, request
from tests.support import assert_rows_equal, at, write_to_inbox, write_tables


def count_shuffles_with_column(column: str, df, capsys) -> int:
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def test_message_body_is_shuffled_once_across_customer_store_and_distance_lookups(
    spark, tmp_path, monkeypatch, configure, capsys
):
    user_store_pairs = [
        ("ana", "shop"),
        ("ana", "shop"),
        ("ana", None),
        (None, "shop"),
        ("ana", ""),
    ]
    orders = [
        {"id_user": u, "id_store": s, "id_product": "tea", "quantity": 1}
        for u, s in user_store_pairs
    ]
    messages = [
        (seq, at(), "quote", json.dumps(order)) for seq, order in enumerate(orders)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, **EXAMPLE_TABLES, queue_messages=messages)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MOST_BROADCAST_KEYS", 0)
    market = marketplace(tables)._replace(products=F.broadcast(tables["products"]))
    replies_df = answer_messages(
        materialize(parse_messages(tables["queue_messages"])), market
    )
    assert count_shuffles_with_column("body", replies_df, capsys) == 1
    rejected = [
        (2, "unknown_store", None),
        (3, "unknown_user", None),
        (4, "unknown_store", None),
    ]
    assert_rows_equal(
        replies_df.select("seq", "quote_status", "price"),
        [(0, "ok", 16), (1, "ok", 16), *rejected],
    )


def test_candidate_lookup_by_key_does_not_shuffle_table(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = stored.OutputFolder(spark).table(
        "quotes", "id bigint, reply string", keys=["id"]
    )
    table.create(spark.range(20_000).selectExpr("id", "string(id) AS reply"))
    candidates_df = table.candidates(spark.range(0, 20_000, 4).selectExpr("int(id)"))
    assert count_shuffles_with_column("reply", candidates_df, capsys) == 0
    ids = [row.id for row in candidates_df.collect()]
    assert set(ids) >= set(range(0, 20_000, 4)) and len(ids) < 5_050


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_BLOCKS", 2)
    filtered_df = skew.prefilter_by_keys(spark.range(3_000), spark.range(1_000))
    assert_rows_equal(filtered_df.where("id < 1000"), spark.range(1_000))


def test_requests_are_written_as_gzipped_json_lines_with_capped_file_length(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "LINES_PER_COMPRESSED_FILE", 40, raising=False)
    write_to_inbox(tmp_path, order_requests=[request(seq) for seq in range(100)])
    request_stream = follow(spark, str(tmp_path / "order_requests"), "order_requests")
    start_requesting(
        request_stream, stored.OutputFolder(spark, tmp_path)
    ).awaitTermination()
    lines_by_file = [
        gzip.decompress(f.read_bytes()).splitlines()
        for f in tmp_path.glob("requests/*/part-*")
    ]
    assert sorted(map(len, lines_by_file)) == [20, 40, 40]
    assert sorted(
        json.loads(line)["seq"] for lines in lines_by_file for line in lines
    ) == list(range(100))
