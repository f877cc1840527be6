"""Queries that fit a model to the stored history and return its scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinassay.functions.times import lookback_start
from coinassay.models import anomalies, clusters, dropout, stablecoins, volume
from coinassay.plans.context import STORE_AS_OF, open_tables

# Time-based train/test splits, in days before `as_of`: train on earlier days, test on later ones.
DEPEG_TEST_DAYS = 4
DROPOUT_TRAIN_DAYS = (12, 7)
DROPOUT_TEST_DAYS = (5, 2)


def stablecoin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each coin's stablecoin probability, to find those rule-based detection misses."""
    tables = open_tables(spark, data_dir)
    return stablecoins.stablecoin_classifier(tables.snapshots(), tables.labels())


def depeg_early_warning(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Predict the probability of a depeg within six hours of each stablecoin snapshot."""
    tables = open_tables(spark, data_dir)
    test_start = lookback_start(as_of, DEPEG_TEST_DAYS)
    return stablecoins.depeg_early_warning(
        tables.snapshots(), tables.labels(), test_start
    )


def depeg_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stablecoins with their status, live ones first, ranked by depeg probability."""
    tables = open_tables(spark, data_dir)
    return stablecoins.depeg_watchlist(tables.snapshots(), tables.labels())


def dropout_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Predict at each midnight the probability that a listed coin is absent the next two days."""
    train_range, test_range = (
        tuple(lookback_start(as_of, days).date() for days in day_offsets)
        for day_offsets in (DROPOUT_TRAIN_DAYS, DROPOUT_TEST_DAYS)
    )
    return dropout.dropout_risk(
        open_tables(spark, data_dir).snapshots(), train_range, test_range
    )


def expected_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each coin's volume exceeds the expected volume for its market cap."""
    return volume.expected_volume_model(open_tables(spark, data_dir).snapshots())


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into five clusters by size, turnover and price range."""
    return clusters.behaviour_clusters(open_tables(spark, data_dir).snapshots())


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain snapshot anomalies across price, market cap, volume, supply and rank."""
    return anomalies.snapshot_anomaly_scores(open_tables(spark, data_dir).snapshots())
