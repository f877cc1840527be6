"""Queries for the analytics view and its variants."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.times import timestamp_literal, lookback_start
from coinassay.jobs.publish import build_analytics_view, publish_analytics
from coinassay.operators import analytics
from coinassay.plans.context import STORE_AS_OF, open_tables


def coin_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return each coin's latest values, history statistics, risk tier and flags.

    The result is also registered as the `v_coin_analytics` view.
    """
    return publish_analytics(open_tables(spark, data_dir), as_of)


def latest_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each coin, including coins missing from the coin table."""
    return analytics.get_latest_snapshots(open_tables(spark, data_dir).snapshots())


def coin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's snapshot count, time range and price statistics over its full history."""
    return analytics.coin_stats(open_tables(spark, data_dir).snapshots())


def custom_flags(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, Column | str] | None = None,
    as_of: datetime = STORE_AS_OF,
) -> DataFrame:
    """Evaluate custom flags on the view; the defaults flag stale, volatile and illiquid coins."""
    if conditions is None:
        conditions = {
            "flag_stale": F.col("latest_snapshot")
            < timestamp_literal(lookback_start(as_of, days=1)),
            "flag_big_move": F.abs("price_change_pct_24h") > 10,
            "flag_illiquid": F.col("turnover_ratio") < 0.01,
        }
    view = build_analytics_view(open_tables(spark, data_dir), as_of)
    flagged = analytics.with_custom_flags(view, conditions)
    return flagged.select("coin_id", *conditions, "total_flags")


def turnover_flags_all_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high and extreme turnover for all non-stablecoins, marking cases the view misses."""
    return analytics.turnover_outliers(
        build_analytics_view(open_tables(spark, data_dir))
    )


def snapshot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time tier and five flags for every snapshot."""
    tables = open_tables(spark, data_dir)
    return analytics.snapshot_flags(tables.coins(), tables.snapshots(), tables.labels())
