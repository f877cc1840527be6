"""The analytics view: one row per coin with its latest values, history, tier and flags.

The fact table is scanned once. Latest values and history statistics come from a single hash
aggregation, so only one row per coin and task is shuffled, and the joins that follow are on a
unique key and reuse that partitioning.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions import tiers
from coinassay.functions.flags import FLAGS, as_flag, count_active_flags, quality_flags
from coinassay.functions.times import as_of_sql
from coinassay.functions.turnover import turnover_exceeds, turnover_ratio
from coinassay.functions.windows import cumulative_window
from coinassay.schemas import SNAPSHOT_VALUE_COLS

ANALYTICS_COLUMNS = (
    "coin_id",
    "symbol",
    "name",
    "image_url",
    "first_seen_at",
    "latest_snapshot",
    "price_usd",
    "market_cap",
    "volume_24h",
    "price_change_pct_24h",
    "market_cap_rank",
    "circulating_supply",
    "n_snapshots",
    "first_snapshot",
    "min_price_7d",
    "max_price_7d",
    "avg_price_7d",
    "tier",
    "classification_source",
    "classification_notes",
    "tier_display",
    "risk_color",
    "turnover_ratio",
    *FLAGS,
)
# The view's established names. Despite them, its price statistics cover all history.
_VIEW_COLUMN_ALIASES = {
    "min_price": "min_price_7d",
    "max_price": "max_price_7d",
    "avg_price": "avg_price_7d",
    "notes": "classification_notes",
}


def summarize_coins(snapshots: DataFrame, *more: Column) -> DataFrame:
    """Per coin, its newest values, statistics over all its history and any `more` aggregates.

    Works on a stream of snapshots too. Aggregates that a caller does not select are not computed.
    """
    time = F.col("snapshot_timestamp")
    return snapshots.groupBy("coin_id").agg(
        F.max(time).alias("latest_snapshot"),
        # One max_by per column keeps this a hash aggregation; a struct would force a sort.
        *(F.max_by(name, time).alias(name) for name in SNAPSHOT_VALUE_COLS),
        F.count("*").alias("n_snapshots"),
        F.min(time).alias("first_snapshot"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg("price_usd").alias("avg_price"),
        *more,
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each coin's own newest snapshot, however old, with its nulls."""
    return summarize_coins(snapshots).select(
        "coin_id", "latest_snapshot", *SNAPSHOT_VALUE_COLS
    )


def coin_stats(snapshots: DataFrame) -> DataFrame:
    """Each coin's number of snapshots, their time span and its price range and mean."""
    return summarize_coins(snapshots).select(
        "coin_id",
        "n_snapshots",
        "first_snapshot",
        F.col("latest_snapshot").alias("last_snapshot"),
        "min_price",
        "max_price",
        "avg_price",
    )


def join_coin_metadata(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Facts with their coin's columns. Those of unknown coins drop out."""
    return facts.join(coins, "coin_id")


def join_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows with their coin's label, or with nulls if it has none."""
    return rows.join(labels, "coin_id", "left")


def listed_coins(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The coins of the view with their latest values, for reports that need no tier or flag."""
    return join_coin_metadata(get_latest_snapshots(snapshots), coins)


def score_coins(
    coins: DataFrame,
    summaries: DataFrame,
    labels: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The analytics view from the output of `summarize_coins`."""
    known = join_labels(join_coin_metadata(summaries, coins), labels)
    scored = _add_tier_and_flags(known, F.expr(as_of_sql(as_of)), rules)
    return scored.withColumnsRenamed(_VIEW_COLUMN_ALIASES).select(*ANALYTICS_COLUMNS)


def coin_analytics(
    coins: DataFrame,
    snapshots: DataFrame,
    labels: DataFrame,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per known coin that has a snapshot.

    `as_of` is the clock, which hides no later row. None stands for the time of each reading.
    """
    return score_coins(coins, summarize_coins(snapshots), labels, as_of, rules)


def snapshot_flags(
    coins: DataFrame,
    snapshots: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Tier and flags of every snapshot as they stood in its hour, under today's labels."""
    counted = snapshots.withColumn(
        "n_snapshots", F.count("*").over(cumulative_window())
    )
    known = join_coin_metadata(counted, join_labels(coins, labels))
    return _add_tier_and_flags(known, F.col("snapshot_timestamp"), rules).select(
        "coin_id",
        "snapshot_timestamp",
        "tier_display",
        "turnover_ratio",
        "n_snapshots",
        *FLAGS,
    )


def with_custom_flags(
    view: DataFrame, conditions: Mapping[str, Column | str]
) -> DataFrame:
    """The view with one more flag per named condition, and `total_flags` over all flags.

    A condition is a column or a SQL expression over the view's columns.
    """
    taken = {name.lower() for name in (*view.columns, "total_flags")}
    if clashes := sorted(name for name in conditions if name.lower() in taken):
        raise ValueError(
            f"A custom flag may not replace a column: {', '.join(clashes)}"
        )
    added = {
        name: as_flag(F.expr(condition) if isinstance(condition, str) else condition)
        for name, condition in conditions.items()
    }
    return view.withColumns(added).withColumn(
        "total_flags", count_active_flags([*FLAGS, *added])
    )


def turnover_outliers(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every non-stablecoin with high or extreme turnover, also those that the view lets pass."""
    volume = F.col("volume_24h")
    cap = F.col("market_cap")
    is_extreme = turnover_exceeds(volume, cap, rules.extreme_turnover)
    raised_in_view = count_active_flags(["flag_high_turnover", "flag_extreme_turnover"])
    return view.filter(
        ~tiers.is_stablecoin(F.col("tier"))
        & turnover_exceeds(volume, cap, rules.high_turnover)
    ).select(
        "coin_id",
        "tier",
        "turnover_ratio",
        F.when(is_extreme, "extreme").otherwise("high").alias("severity"),
        (raised_in_view == 0).alias("missed_by_view"),
    )


def _add_tier_and_flags(rows: DataFrame, clock: Column, rules: Rules) -> DataFrame:
    return rows.withColumn("clock", clock).withColumns(_tier_and_flag_columns(rules))


@lru_cache(maxsize=8)
def _tier_and_flag_columns(rules: Rules) -> dict[str, Column]:
    """These take hundreds of calls to the JVM, and every report and micro-batch needs them."""
    tier = F.col("tier")
    rank = F.col("market_cap_rank")
    return {
        "tier": tiers.tier_or_default(tier),
        "tier_display": tiers.tier_display(tier, rank, rules),
        "risk_color": tiers.risk_color(tier, rank, rules),
        "turnover_ratio": turnover_ratio(F.col("volume_24h"), F.col("market_cap")),
        **quality_flags(F.col("clock"), rules),
    }
