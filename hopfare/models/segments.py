"""Cluster customers by order frequency, mean price and mean delivery hops."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.operators.quoting import is_priced

SEED = 20240304
MOST_ITERATIONS = 1000


def build_customer_features(quotes: DataFrame) -> DataFrame:
    """Aggregate priced orders per customer into a ``quotes`` count, ``mean_price`` and ``mean_hops``."""
    return (
        quotes.where(is_priced())
        .groupBy("id_user")
        .agg(
            F.count("*").alias("quotes"),
            (F.sum("price").cast("double") / F.count("*")).alias("mean_price"),
            F.avg("hops").alias("mean_hops"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Return the clustering features, log-scaling counts and prices so that outliers don't dominate."""
    return {
        "log_quotes": F.log("quotes"),
        "log_price": F.log1p(F.greatest("mean_price", F.lit(0.0))),
        "hops": F.col("mean_hops"),
    }


def assign_segments(customer_features: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based k-means ``segment`` and the standardized features as ``scaled_<name>``."""
    feature_cols = _feature_columns()
    stats = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
        for c in feature_cols.values()
    ]
    stats = customer_features.agg(*stats).first()
    scaled_cols = {
        f"scaled_{name}": (feature - mean) / stddev if has_variance else F.lit(0.0)
        for (name, feature), (mean, stddev, has_variance) in zip(
            feature_cols.items(), stats
        )
    }
    scaled_df = customer_features.withColumns(scaled_cols)
    if not any(has_variance for _, _, has_variance in stats):
        return scaled_df.withColumn("segment", F.lit(0))
    scaled_df = scaled_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=SEED, maxIter=MOST_ITERATIONS, tol=0.005).fit(
        scaled_df
    )
    if model.summary.numIter >= MOST_ITERATIONS:
        raise RuntimeError(
            f"The segments didn't converge in {MOST_ITERATIONS} iterations"
        )
    return model.setPredictionCol("segment").transform(scaled_df).drop("features")


def segment_centres(assignments: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in both original and standardized units."""
    columns = [
        "quotes",
        "mean_price",
        "mean_hops",
        *[f"scaled_{name}" for name in _feature_columns()],
    ]
    means = [F.avg(name).alias(name) for name in columns]
    return assignments.groupBy("segment").agg(F.count("*").alias("customers"), *means)
