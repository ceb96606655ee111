"""Forecast each store's daily orders as a store level times a marketplace-wide weekly seasonality.

Most stores have too few orders to estimate their own seasonality, so the seven weekday factors are
pooled across stores. A store's level is its exponentially weighted, seasonally adjusted orders per day.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.times import utc_day
from hopfare.operators.lifecycle import deduplicate_requests

HALF_LIFE_DAYS = 14


def count_daily_orders(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Count deduplicated ``orders`` per known store and UTC ``day``, omitting days without orders."""
    return (
        deduplicate_requests(requests)
        .groupBy("id_store", utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("orders"))
        .join(stores.selectExpr("id AS id_store"), "id_store")
    )


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _compute_weekday_factors(history: DataFrame, days: list[date]) -> list[float]:
    """Return each weekday's volume relative to the daily mean, Monday first; 1 if there is no data."""
    orders_by_weekday = Counter(
        dict(history.groupBy(F.weekday("day")).sum("orders").collect())
    )
    weekday_counts = Counter(day.weekday() for day in days)
    daily_mean = orders_by_weekday.total() / max(len(days), 1)
    return [
        (orders_by_weekday[weekday] + 1) / (weekday_counts[weekday] * daily_mean + 1)
        for weekday in range(7)
    ]


def forecast_orders(
    daily_orders: DataFrame,
    stores: DataFrame,
    history_start: date,
    start: date,
    end: date,
) -> DataFrame:
    """Return a ``forecast`` per store and day from ``start`` to ``end``, using only earlier days."""
    history = daily_orders.where(F.col("day") < _date_literal(start))
    days = [history_start + timedelta(n) for n in range((start - history_start).days)]
    factors = _compute_weekday_factors(history, days)
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    exposure = (
        sum(decay ** (start - day).days * factors[day.weekday()] for day in days) or 1.0
    )

    weighted_orders = F.sum(
        F.col("orders") * F.pow(decay, F.datediff(_date_literal(start), "day"))
    )
    levels = history.groupBy("id_store").agg(
        (weighted_orders / exposure).alias("level")
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit((end - start).days)))
    forecast = F.coalesce("level", F.lit(0.0)) * F.lit(factors)[F.weekday("day")]
    return (
        stores.selectExpr("id AS id_store")
        .join(levels, "id_store", "left")
        .withColumn("ahead", day_offset)
        .withColumn("day", F.date_add(_date_literal(start), "ahead"))
        .select("id_store", "day", forecast.alias("forecast"))
    )


def join_actuals(forecasts: DataFrame, daily_orders: DataFrame) -> DataFrame:
    """Join the ``actual`` order count to each forecast, defaulting to 0."""
    joined = forecasts.join(daily_orders, ["id_store", "day"], "left")
    return joined.selectExpr(
        "id_store", "day", "ifnull(orders, 0) AS actual", "forecast"
    )


def forecast_error(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the store-day RMSE and the relative error of marketplace daily totals."""
    daily_errors = forecasts_with_actuals.groupBy("day").agg(
        F.count("*").alias("stores"),
        F.sum("actual").alias("orders"),
        F.expr("sum(pow(forecast - actual, 2)) AS squared_error"),
        F.expr("abs(sum(forecast - actual)) AS total_error"),
    )
    return daily_errors.selectExpr(
        "sum(orders) AS orders",
        "sqrt(sum(squared_error) / sum(stores)) AS root_mean_squared_error",
        "try_divide(sum(total_error), sum(orders)) AS daily_total_error_share",
    )
