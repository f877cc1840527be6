"""Coin-level and market-level queries over the full snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from coinassay.operators import episodes, market, series
from coinassay.plans.context import open_tables


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC bars per coin for long-range charts."""
    return series.daily_price_bars(open_tables(spark, data_dir).snapshots())


def rolling_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's rolling seven-day high, low and mean at every snapshot."""
    return series.rolling_week_stats(open_tables(spark, data_dir).snapshots())


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility and maximum drawdown, and whether it has enough history."""
    return series.return_volatility(open_tables(spark, data_dir).snapshots())


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly series, forward-filling each snapshot for less than a day."""
    return series.hourly_series_filled(open_tables(spark, data_dir).snapshots())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each coin's history, distinguishing feed outages from coin-specific gaps."""
    return series.snapshot_gaps(open_tables(spark, data_dir).snapshots())


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions of unclassified coins between the large-, mid- and small-cap tiers."""
    tables = open_tables(spark, data_dir)
    return episodes.tier_transitions(tables.snapshots(), tables.labels())


def depeg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a stablecoin was depegged."""
    tables = open_tables(spark, data_dir)
    return episodes.depeg_episodes(tables.snapshots(), tables.labels())


def wash_trading_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each coin's suspicious turnover is persistent or a one-off spike."""
    tables = open_tables(spark, data_dir)
    return episodes.wash_trading_persistence(tables.snapshots(), tables.labels())


def stablecoin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest when each coin would have been detected as a stablecoin, and whether that held."""
    return episodes.stablecoin_backtest(open_tables(spark, data_dir).snapshots())


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals and dominance as of every stored hour."""
    tables = open_tables(spark, data_dir)
    return market.market_history(tables.coins(), tables.snapshots())


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins that enter, exit and re-enter the listing each day."""
    return market.listing_churn(open_tables(spark, data_dir).snapshots())


def suspect_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume share per day and tier of coins whose volume exceeds their market cap."""
    tables = open_tables(spark, data_dir)
    return market.suspect_volume_share(tables.snapshots(), tables.labels())
