"""Parse and validate queued JSON order messages, and initialize new orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.messages import is_malformed, extract_order_fields, parse_message
from hopfare.functions.times import MICROS_PER_SECOND, MINUTE, micros_between, utc_day
from hopfare.operators.settlement import has_valid_quantity
from hopfare.schemas import MONEY
from hopfare.states import CREATED, QUOTE_TASK, SETTLE_TASK

LATE_THRESHOLD_SECONDS = MINUTE


def parse_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the typed order fields and a ``malformed`` flag. All fields are null for malformed messages."""
    # Exploding a one-element array acts as an optimizer barrier. A plain projection would be inlined
    # into every pushed-down filter, and each body would be parsed several times.
    message = F.col("_message")
    return (
        messages.withColumn(
            "_message", F.explode(F.array(parse_message(F.col(body_col))))
        )
        .withColumn("malformed", is_malformed(message))
        .withColumn("_message", F.when(~F.col("malformed"), message))
        .withColumns(extract_order_fields(message))
        .drop("_message")
    )


def has_known_task() -> Column:
    return F.isnotnull("task") & F.col("task").isin(QUOTE_TASK, SETTLE_TASK)


def validate_messages(parsed: DataFrame) -> DataFrame:
    """Add the validation result (``verdict``), the UTC arrival ``day`` and a ``late`` flag."""
    required_columns = ["id", "id_user", "id_store", "id_product", "state"]
    verdict = (
        F.when(~has_known_task(), "unknown_task")
        .when(F.col("malformed"), "malformed")
        .when(F.isnull(F.concat(*required_columns)), "incomplete")
        .when(~has_valid_quantity(), "invalid_quantity")
        .otherwise("accepted")
    )
    is_late = (
        micros_between("date", "received_at")
        > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND
    )
    return parsed.withColumns(
        {
            "day": utc_day("received_at"),
            "verdict": verdict,
            "late": F.coalesce(is_late, F.lit(False)),
        }
    )


def initialize_orders(requests: DataFrame) -> DataFrame:
    """Initialize requests as new orders, with the created state and a null price."""
    return requests.withColumns(
        {"state": F.lit(CREATED), "price": F.lit(None).cast(MONEY)}
    )
