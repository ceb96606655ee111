"""Score customers for anomalous ordering behaviour.

Each signal counts a customer's suspicious events out of a number of trials, such as orders or approvals.
The score measures, in standard deviations, how unlikely that count is at the marketplace-wide rate. This
avoids flagging high-volume customers for volume alone, or low-volume customers for random noise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.lifecycle import is_valid_decision
from hopfare.operators.settlement import (
    has_valid_quantity,
    is_approved,
    sum_quantity_where,
)
from hopfare.runtime import materialize_with_metrics, union_all

# Approvals for more units than this count as bulk.
MAX_TYPICAL_ORDER_QUANTITY = 10

# Maps each signal to its (suspicious event count, trial count) columns.
SIGNALS = {
    "quote_harvesting": ("abandoned_orders", "orders"),
    "request_flooding": ("repeated_requests", "requests"),
    "bulk_approvals": ("bulk_approvals", "approvals"),
    "repeated_approvals": ("repeated_approvals", "approvals"),
    "unrequested_approvals": ("unrequested_approvals", "approvals"),
}

_COUNT_EXPRESSIONS = {
    "requests": "sum(requests)",
    "orders": "count_if(requests > 0)",
    "abandoned_orders": "count_if(requests > 0 AND answers = 0)",
    "repeated_requests": "sum(greatest(requests - 1, 0))",
    "approvals": "sum(approvals)",
    "bulk_approvals": "sum(bulk)",
    "approved_units": "sum(units)",
    "repeated_approvals": "sum(greatest(approvals - 1, 0))",
    "unrequested_approvals": "sum(if(requests = 0, approvals, 0))",
}


def aggregate_customer_activity(
    requests: DataFrame, decisions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the counts used by the signals for every customer in ``users``."""
    flags = {
        "answers": is_valid_decision(),
        "approvals": is_approved(),
        "bulk": is_approved() & (F.col("quantity") > MAX_TYPICAL_ORDER_QUANTITY),
    }
    events = [
        requests.selectExpr("id_user", "id", "true AS requests"),
        decisions.withColumns(flags).select("id_user", "id", "quantity", *flags),
    ]
    units = sum_quantity_where(F.col("approvals") & has_valid_quantity()).alias("units")
    activity = (
        union_all(events)
        .groupBy("id_user", "id")
        .agg(*[F.count_if(name).alias(name) for name in ("requests", *flags)], units)
        .groupBy("id_user")
        .agg(*[F.expr(expr).alias(name) for name, expr in _COUNT_EXPRESSIONS.items()])
    )
    return users.selectExpr("id AS id_user").join(activity, "id_user", "left").fillna(0)


def _binomial_deviance_score(events_col: str, trials_col: str, rate: float) -> Column:
    """Return the square root of the binomial deviance if the count is higher than expected, otherwise 0."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    events = F.col(events_col)
    trials = F.col(trials_col)
    deviance = 2 * (
        deviance_term(events, trials * rate)
        + deviance_term(trials - events, trials * (1 - rate))
    )
    return F.when(
        events > trials * rate, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)


def _exponential_deviance_score(expected_units: float) -> Column:
    """Return the square root of the exponential deviance if units per approval are higher than expected.

    The score is 0 otherwise. Scoring the quantity lets a single very large approval be detected too.
    """
    ratio = F.try_divide("approved_units", F.col("approvals") * expected_units)
    return F.when(
        ratio > 1, F.sqrt(2 * F.col("approvals") * (ratio - 1 - F.log(ratio)))
    ).otherwise(0.0)


def score_customers(activity: DataFrame, threshold: float) -> DataFrame:
    """Add an anomaly ``score``, a ``flagged`` column and, if flagged, the strongest signal as ``reason``."""
    activity, totals = materialize_with_metrics(
        activity, **{name: F.sum(name) for name in _COUNT_EXPRESSIONS}
    )
    scores = {}
    for signal, (events_col, trials_col) in SIGNALS.items():
        rate = ((totals[events_col] or 0) + 0.5) / ((totals[trials_col] or 0) + 1)
        scores[f"{signal}_score"] = _binomial_deviance_score(
            events_col, trials_col, rate
        )
    mean_units = ((totals["approved_units"] or 0) + 1) / (
        (totals["approvals"] or 0) + 1
    )
    quantity_score = _exponential_deviance_score(
        min(mean_units, MAX_TYPICAL_ORDER_QUANTITY)
    )
    scores["bulk_approvals_score"] = F.greatest(
        scores["bulk_approvals_score"], quantity_score
    )
    top_signal = F.greatest(
        *[F.expr(f"({s}_score AS score, '{s}' AS signal)") for s in SIGNALS]
    )
    return (
        activity.withColumns(scores)
        .withColumn("score", F.sqrt(sum(F.pow(name, 2) for name in scores)))
        .withColumn("flagged", F.col("score") >= threshold)
        .withColumn("reason", F.when(F.col("flagged"), top_signal["signal"]))
    )
