"""Queries for each dashboard dataset, and the job that writes them all."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinassay.jobs.dashboard import refresh_dashboard
from coinassay.jobs.publish import build_analytics_view
from coinassay.operators import reports
from coinassay.operators.analytics import listed_coins
from coinassay.plans.context import STORE_AS_OF, open_tables
from coinassay.sources.scratch import scratch_path

# A wildcard, an anchor with alternation, an accented word, and the empty pattern (matches all).
EXAMPLE_SEARCHES = ("b.c", "^wrapped|dollar", "ÉCLA", "")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Write every dashboard dataset and return the headline metrics with their display strings."""
    output_dir = scratch_path(spark, "dashboard")
    return refresh_dashboard(open_tables(spark, data_dir), output_dir, as_of)[
        "headline"
    ]


def market_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return total market cap and volume, data freshness and dominance, without writing output."""
    return reports.market_stats(
        build_analytics_view(open_tables(spark, data_dir), as_of)
    )


def headline_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the portion of headline market cap and volume from stale or suspect coins."""
    return reports.headline_breakdown(
        build_analytics_view(open_tables(spark, data_dir), as_of), as_of
    )


def symbol_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's share of total market cap and the number of coins that use it."""
    tables = open_tables(spark, data_dir)
    return reports.symbol_dominance(listed_coins(tables.coins(), tables.snapshots()))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coins per risk tier, with each tier's colour and badge."""
    return reports.tier_counts(build_analytics_view(open_tables(spark, data_dir)))


def flag_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Count coins per data quality flag."""
    return reports.flag_counts(
        build_analytics_view(open_tables(spark, data_dir), as_of)
    )


def top_by_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` coins by rank for the bar chart."""
    return reports.top_by_rank(build_analytics_view(open_tables(spark, data_dir)), k)


def peg_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled stablecoin's deviation from one dollar for the peg monitor."""
    return reports.peg_status(build_analytics_view(open_tables(spark, data_dir)))


def depeg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently depegged stablecoins, largest deviation first."""
    return reports.depeg_report(build_analytics_view(open_tables(spark, data_dir)))


def coin_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coins in rank order with their labels for the coin picker."""
    tables = open_tables(spark, data_dir)
    return reports.coin_options(listed_coins(tables.coins(), tables.snapshots()))


def search_coins(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Return the coins whose name or symbol matches each case-insensitive regex pattern."""
    matches = reports.search_many(
        build_analytics_view(open_tables(spark, data_dir)), patterns
    )
    return matches.select(
        "pattern", "coin_id", "symbol", "name", "market_cap_rank", "tier_display"
    )


def browse_by_tier(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "",
    tier_display: str | None = None,
    as_of: datetime = STORE_AS_OF,
) -> DataFrame:
    """List coins by tier and rank with their flags, optionally filtered by pattern or tier."""
    view = build_analytics_view(open_tables(spark, data_dir), as_of)
    return reports.browse_by_tier(view, pattern, tier_display)


def coin_history(
    spark: SparkSession,
    data_dir: str,
    coin_id: str | None = None,
    as_of: datetime = STORE_AS_OF,
) -> DataFrame:
    """Return the seven-day price series for all coins, or only for `coin_id`."""
    snapshots = reports.filter_by_coin(
        open_tables(spark, data_dir).snapshots(), coin_id
    )
    return reports.coin_history(snapshots, as_of)


def coin_inspector(
    spark: SparkSession,
    data_dir: str,
    coin_id: str | None = None,
    as_of: datetime = STORE_AS_OF,
) -> DataFrame:
    """Return inspector cards (price, change, tier, seven-day range) for all coins or `coin_id`."""
    tables = open_tables(spark, data_dir)
    cards = reports.coin_inspector(
        tables.coins(), tables.snapshots(), tables.labels(), as_of
    )
    return reports.filter_by_coin(cards, coin_id)


def format_amounts(
    spark: SparkSession,
    data_dir: str,
    coin_id: str | None = None,
    as_of: datetime = STORE_AS_OF,
) -> DataFrame:
    """Format the inspector cards as display strings that a front end can render as is."""
    return reports.format_inspector_cards(
        coin_inspector(spark, data_dir, coin_id, as_of)
    )
