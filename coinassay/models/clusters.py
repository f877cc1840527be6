"""Clustering of coins by market behaviour, as a data-driven counterpart to the tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.tiers import TIERS
from coinassay.functions.turnover import log_turnover
from coinassay.sources.scratch import materialize

FEATURES = ("log_cap", "log_turnover", "log_range")

# K-means has converged once the centroids move less than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 50
# A standard deviation this small is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def behaviour_features(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute log cap, turnover and price range for coins with enough positive-valued snapshots."""
    price = F.col("price_usd")
    cap = F.col("market_cap")
    volume = F.col("volume_24h")
    coins = (
        snapshots.filter((price > 0) & (cap > 0) & (volume > 0))
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.ln(cap)).alias("log_cap"),
            F.avg(log_turnover(volume, cap)).alias("log_turnover"),
            F.ln(F.max(price) / F.min(price)).alias("log_range"),
        )
    )
    return coins.filter(F.col("n") >= rules.low_history_snapshots).drop("n")


def behaviour_clusters(
    snapshots: DataFrame,
    k: int = len(TIERS),
    n_init: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each coin's features and its `cluster` from k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost of `n_init` runs is used.
    """
    coins = materialize(behaviour_features(snapshots, rules))
    moments = coins.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not standardized:
        return coins.withColumn("cluster", F.lit(0))

    points = coins.withColumn("features", array_to_vector(F.array(standardized)))
    kmeans = KMeans(
        k=k, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
