"""Predict the probability that a customer approves a quote.

A logistic regression is fitted on quote-level features. Its residuals are used to estimate per-customer
and per-store log-odds offsets, which are shrunk towards zero for entities with few observations.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.functions.times import utc_day
from hopfare.runtime import run_concurrently
from hopfare.sources.commits import CommitLog

ENTITY_COLUMNS = ("id_user", "id_store")

# The priced-order columns that the model requires, in addition to the timestamp column.
EXAMPLE_COLUMNS = (
    *ENTITY_COLUMNS,
    "quantity",
    "hops",
    "delivery_fee",
    "price",
    "user_birth_date",
)

# Prior precision (inverse variance) of each entity's offset; larger values shrink the offsets more.
OFFSET_PRECISION = {"id_user": 4.0, "id_store": 20.0}
TYPICAL_AGE = 42.0
MOST_ITERATIONS = 1000


def features(time_col: str) -> dict[str, Column]:
    """Return the feature expressions for a priced order, with customer age as of ``time_col``."""
    price = F.col("price").cast("double")
    fee = F.col("delivery_fee").cast("double")
    age = F.datediff(utc_day(time_col), "user_birth_date") / 365.25
    return {
        "fee_share": F.least(
            F.greatest(F.try_divide(fee, price), F.lit(0.0)), F.lit(1.0)
        ),
        "free_delivery": (fee == 0).cast("double"),
        "log_price": F.log1p(F.greatest(price, F.lit(0.0))),
        "log_quantity": F.log("quantity"),
        "log_hops": F.log1p("hops"),
        "age_in_decades": F.when(
            age.between(14, 100), (age - TYPICAL_AGE) / 10
        ).otherwise(0.0),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(weights: dict[str, float], time_col: str) -> Column:
    terms = [
        weights.get(name, 0.0) * feature for name, feature in features(time_col).items()
    ]
    return sum(terms, F.lit(weights["intercept"]))


@dataclass(frozen=True)
class ApprovalModel:
    weights: dict[str, float]
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(cls, quotes: DataFrame, time_col: str = "decided_at") -> "ApprovalModel":
        """Train on priced orders with a boolean ``approved`` label. The input is scanned several times."""
        num_quotes, num_approved = quotes.agg(
            F.count("*"), F.count_if("approved")
        ).first()
        weights = {
            "intercept": math.log((num_approved + 1) / (num_quotes - num_approved + 1))
        }
        if 0 < num_approved < num_quotes:
            feature_cols = features(time_col)
            train_df = quotes.select(
                array_to_vector(F.array(*feature_cols.values())).alias("features"),
                F.col("approved").cast("double").alias("label"),
            )
            estimator = LogisticRegression(
                regParam=1 / num_quotes, tol=1e-4, maxIter=MOST_ITERATIONS
            )
            model = estimator.fit(train_df)
            if model.summary.totalIterations >= MOST_ITERATIONS:
                raise RuntimeError(
                    f"The approval model didn't converge in {MOST_ITERATIONS} iterations"
                )
            weights = dict(
                zip(feature_cols, map(float, model.coefficients)),
                intercept=model.intercept,
            )

        scored = quotes.withColumn("p", _sigmoid(_log_odds(weights, time_col)))
        residual_sum = F.expr("sum(int(approved) - p)")
        variance_sum = F.expr("sum(p * (1 - p))")
        offsets = {
            entity_col: scored.groupBy(entity_col).agg(
                (residual_sum / (variance_sum + precision)).alias("offset")
            )
            for entity_col, precision in OFFSET_PRECISION.items()
        }
        return cls(weights, offsets)

    def score(self, quotes: DataFrame, time_col: str = "decided_at") -> DataFrame:
        """Add the approval ``probability`` to a batch or streaming DataFrame of priced orders."""
        scored = quotes.withColumn("log_odds", _log_odds(self.weights, time_col))
        for entity_col, offsets in self.offsets.items():
            scored = scored.join(offsets, entity_col, "left")
            scored = scored.withColumn(
                "log_odds", F.expr("log_odds + ifnull(offset, 0)")
            ).drop("offset")
        return scored.withColumn("probability", _sigmoid(F.col("log_odds"))).drop(
            "log_odds"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        weights = spark.range(1, numPartitions=1).select(
            [F.lit(weight).alias(name) for name, weight in self.weights.items()]
        )
        with CommitLog(spark, path).commit(full=True) as version_path:
            tables = {"weights": weights, **self.offsets}
            writes = [
                partial(df.write.parquet, f"{version_path}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(spark, *writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ApprovalModel":
        """Load the latest model version saved under ``path``."""
        version_path = CommitLog(spark, path).latest_path()
        offsets = {
            entity_col: spark.read.schema(
                f"{entity_col} string, offset double"
            ).parquet(f"{version_path}/{entity_col}")
            for entity_col in ENTITY_COLUMNS
        }
        return cls(
            spark.read.parquet(f"{version_path}/weights").first().asDict(), offsets
        )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating ``probability`` against the ``approved`` label."""
    labelled = scored.selectExpr(
        "probability AS rawPrediction", "double(approved) AS label"
    )
    auc = (
        None
        if labelled.isEmpty()
        else BinaryClassificationEvaluator().evaluate(labelled)
    )
    return scored.agg(
        F.count("*").alias("quotes"),
        F.expr("avg(int(approved)) AS approved_share"),
        F.avg("probability").alias("mean_probability"),
        F.expr("avg(pow(probability - int(approved), 2)) AS brier_score"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
