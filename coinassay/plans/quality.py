"""Data quality queries for the feed and the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from coinassay.operators import (
    baseline,
    feed_checks,
    lookalikes,
    mirrors,
    price_checks,
    sketches,
)
from coinassay.operators.analytics import listed_coins
from coinassay.operators.records import clean_records
from coinassay.plans.context import open_tables


def identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of name, ticker and logo changes, which coin table upserts overwrite."""
    return feed_checks.identity_history(
        clean_records(open_tables(spark, data_dir).records())
    )


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (coin, hour) keys with conflicting prices in the feed."""
    return feed_checks.conflicting_quotes(
        clean_records(open_tables(spark, data_dir).records())
    )


def feed_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming prices above double or below half the last known price at that time."""
    tables = open_tables(spark, data_dir)
    return feed_checks.price_jumps(clean_records(tables.records()), tables.snapshots())


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported 24-hour changes that are inconsistent with the stored prices."""
    return price_checks.reported_change_check(open_tables(spark, data_dir).snapshots())


def cap_supply_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins whose reported market cap does not match price times supply."""
    return price_checks.cap_supply_check(open_tables(spark, data_dir).snapshots())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a coin's price stopped updating."""
    tables = open_tables(spark, data_dir)
    return price_checks.frozen_prices(tables.snapshots(), tables.labels())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers relative to a coin's recent median, which skew its highs and lows."""
    return price_checks.price_spikes(open_tables(spark, data_dir).snapshots())


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins that are easily confused because they share a ticker, name or logo."""
    return lookalikes.lookalike_groups(open_tables(spark, data_dir).coins())


def mirrored_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated coin pairs, such as wrapped tokens double-counted in the totals."""
    return mirrors.mirrored_coins(open_tables(spark, data_dir).snapshots())


def double_counted_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the double-counted market cap for each group of mirrored coins."""
    tables = open_tables(spark, data_dir)
    listed = listed_coins(tables.coins(), tables.snapshots())
    return mirrors.double_counted_cap(mirrors.mirror_groups(tables.snapshots()), listed)


def turnover_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily baseline range of turnover, to validate the fixed flag thresholds."""
    return baseline.turnover_baseline(open_tables(spark, data_dir).snapshots())


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate turnover quantiles per risk tier."""
    tables = open_tables(spark, data_dir)
    return sketches.turnover_quantiles(tables.snapshots(), tables.labels())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and weekly distinct coin counts for the feed."""
    return sketches.feed_coverage(open_tables(spark, data_dir).records())


def approx_heavy_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (coins with at least 0.1% of feed rows) with approximate row counts."""
    return sketches.heavy_coins(open_tables(spark, data_dir).records())
