"""Jobs that train models on the order logs. The last two weeks are held out to evaluate predictions."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.models.anomalies import aggregate_customer_activity, score_customers
from hopfare.models.approval import EXAMPLE_COLUMNS, ApprovalModel, evaluate_predictions
from hopfare.models.demand import (
    count_daily_orders,
    forecast_error,
    forecast_orders,
    join_actuals,
)
from hopfare.models.holdout import Holdout
from hopfare.models.recommendations import hit_rate, recommend
from hopfare.models.segments import (
    assign_segments,
    build_customer_features,
    segment_centres,
)
from hopfare.operators.quoting import price_orders
from hopfare.operators.sales import get_decided_quotes
from hopfare.operators.settlement import is_approved
from hopfare.plans.inputs import marketplace
from hopfare.runtime import run_concurrently, materialize
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables


def predict_quote_approval(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a model of quote approval probability and score the holdout set.

    Saves the model to ``approval_model`` and its holdout metrics to ``approval_quality``.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    decisions = tables["order_decisions"]
    model_path = folder.path("approval_model")
    quotes = get_decided_quotes(decisions, marketplace(tables)).withColumn(
        "approved", is_approved()
    )
    quotes = materialize(
        quotes.select("id", "approved", "decided_at", *EXAMPLE_COLUMNS)
    )
    is_holdout = Holdout.of(decisions, "decided_at").contains("decided_at")

    ApprovalModel.fit(quotes.where(~is_holdout)).save(spark, model_path)
    predictions = ApprovalModel.load(spark, model_path).score(quotes.where(is_holdout))
    predictions = folder.publish(
        "approval_scores", predictions.select("id", "approved", "probability")
    )
    folder.publish("approval_quality", evaluate_predictions(predictions))
    return predictions


def forecast_store_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast each store's daily orders for the holdout period and join the actuals.

    Overwrites ``demand_forecast`` with the result and ``forecast_error`` with its error metrics.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    requests = tables["order_requests"]
    stores = tables["stores"]
    daily_orders, holdout = run_concurrently(
        spark,
        lambda: materialize(count_daily_orders(requests, stores)),
        lambda: Holdout.of(requests, "received_at"),
    )
    forecasts = forecast_orders(
        daily_orders, stores, holdout.log_start, holdout.start, holdout.end
    )
    forecast_vs_actual = folder.publish(
        "demand_forecast", join_actuals(forecasts, daily_orders)
    )
    folder.publish("forecast_error", forecast_error(forecast_vs_actual))
    return forecast_vs_actual


def recommend_products(
    spark: SparkSession, source: str, output: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend products that each customer had not requested before the holdout period.

    Overwrites ``recommendations`` with the result and ``recommendation_hit_rate`` with its hit rate.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    requests = tables["order_requests"]
    products = tables["products"]
    is_holdout = Holdout.of(requests, "received_at").contains("received_at")
    interactions = materialize(
        requests.select(
            "id_user", "id_store", "id_product", is_holdout.alias("held_out")
        )
        .distinct()
        .join(tables["app_users"].selectExpr("id AS id_user"), "id_user")
        .join(products.selectExpr("id AS id_product"), "id_product")
    )
    train_df = interactions.where("NOT held_out")
    holdout_df = interactions.where("held_out")
    recommendations = folder.publish(
        "recommendations", recommend(train_df, products, count)
    )
    folder.publish(
        "recommendation_hit_rate", hit_rate(recommendations, train_df, holdout_df)
    )
    return recommendations


def segment_customers(
    spark: SparkSession, source: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers by ordering behavior and overwrite ``segment_centres``."""
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    features = build_customer_features(
        price_orders(tables["order_requests"], marketplace(tables))
    )
    assignments = folder.publish(
        "customer_segments", assign_segments(materialize(features), segments)
    )
    folder.publish("segment_centres", segment_centres(assignments))
    return assignments.select(*features.columns, "segment")


def flag_unusual_ordering(
    spark: SparkSession, source: str, threshold: float = 4.0
) -> DataFrame:
    """Compute each customer's anomaly score for quote scraping and bulk or repeated stock depletion.

    Scores are in standard deviations. Customers at or above ``threshold`` are flagged with a reason.
    """
    tables = Tables(spark, source)
    requests = tables["order_requests"]
    decisions = tables["order_decisions"]
    return score_customers(
        aggregate_customer_activity(requests, decisions, tables["app_users"]), threshold
    )
