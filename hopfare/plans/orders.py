"""Jobs that parse, serialize, enrich, audit and settle orders."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.functions.messages import MESSAGE_FIELDS, encode_order
from hopfare.functions.times import format_time
from hopfare.operators.audits import (
    suggest_id_matches,
    find_inconsistent_decisions,
    find_unresolved_ids,
)
from hopfare.operators.enrich import join_neighborhood, join_dimensions
from hopfare.operators.lifecycle import ORDER_DETAIL_COLUMNS, build_decided_orders
from hopfare.operators.messages import initialize_orders, parse_messages
from hopfare.operators.settlement import compute_closing_stock
from hopfare.plans.inputs import build_final_orders, marketplace
from hopfare.plans.master_data import orderable_ids
from hopfare.runtime import materialize, repartition_to_cores
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables


def parse_order_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    messages: str | None = None,
) -> DataFrame:
    """Parse queue messages into typed rows. Malformed ones are flagged and copied to ``quarantine``."""
    queue = Tables(spark, source, queue_messages=messages)["queue_messages"]
    columns = ["seq", "task", "malformed", *MESSAGE_FIELDS]
    parsed = parse_messages(repartition_to_cores(queue)).selectExpr(
        *columns, "if(malformed, body, NULL) AS body"
    )
    parsed = materialize(parsed)
    malformed = parsed.where("malformed").select("seq", "task", "body")
    OutputFolder(spark, output).publish("quarantine", malformed)
    return parsed.select(*columns)


def encode_new_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert requests to new orders and overwrite ``messages`` with them in JSON Lines format."""
    orders = initialize_orders(
        repartition_to_cores(Tables(spark, source)["order_requests"])
    )
    date_text = format_time("date").alias("date_text")
    message = encode_order().alias("message")
    encoded = materialize(orders.select("seq", "id", date_text, "state", message))
    OutputFolder(spark, output).lines("messages").replace(
        encoded.selectExpr("message AS value")
    )
    return encoded


def enrich_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join each request to its customer, store, product, and customer and store neighborhoods."""
    tables = Tables(spark, source)
    dimensions = tables["app_users"], tables["stores"], tables["products"]
    orders = join_dimensions(tables["order_requests"], *dimensions)
    for role in ("user", "store"):
        orders = join_neighborhood(orders, tables["neighborhoods"], role)
    return orders.select(
        *["seq", "id", "quantity"],
        *[
            "user_name",
            "user_last_name",
            "user_neighborhood_id",
            "user_neighborhood_name",
        ],
        *[
            "store_name",
            "store_neighborhood_id",
            "store_neighborhood_name",
            "weight_fee",
        ],
        *["product_name", "unit_price", "weight"],
    )


def unresolved_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per missing or unknown customer, store or product reference in a request."""
    tables = Tables(spark, source)
    dimensions = tables["app_users"], tables["stores"], tables["products"]
    return find_unresolved_ids(tables["order_requests"], *dimensions)


def repair_order_ids(spark: SparkSession, source: str) -> DataFrame:
    """Suggest master data matches for unresolved ids, ignoring padding and leading zeros."""
    return suggest_id_matches(
        unresolved_orders(spark, source), orderable_ids(spark, source)
    )


def decision_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return decisions that are orphaned, altered, unquoted, invalid, duplicated or conflicting.

    Settlement does not validate decisions, so these need review.
    """
    tables = Tables(spark, source)
    requests = tables["order_requests"]
    replies = tables["quote_replies"]
    return find_inconsistent_decisions(tables["order_decisions"], requests, replies)


def apply_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with its quote and the customer's decision, before settlement against stock."""
    tables = Tables(spark, source)
    orders = build_decided_orders(
        tables["order_requests"], tables["order_decisions"], marketplace(tables)
    )
    return orders.select("id", "quote_status", "price", "state")


def order_lifecycle(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process each order through quote, decision and settlement; overwrite ``orders`` and ``stock``."""
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    columns = ["id", *ORDER_DETAIL_COLUMNS, "quote_status", "price", "outcome", "state"]
    final_orders = build_final_orders(tables, "id", "id_user", "quote_status", "price")
    orders = folder.publish("orders", final_orders.select(*columns))
    opening_stock = tables["stock"]
    folder.table("stock", opening_stock.schema).replace(
        compute_closing_stock(opening_stock, orders)
    )
    return orders
