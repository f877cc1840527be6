"""Tier transitions, peg stability and turnover streaks over each coin's full history.

Each operator shuffles the snapshots once, by coin; its windows and aggregations all reuse that
partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.peg import holds_peg, is_near_peg, is_off_peg, peg_distance
from coinassay.functions.tiers import REGULATED, STABLECOIN, market_cap_tier
from coinassay.functions.turnover import turnover_exceeds, turnover_ratio
from coinassay.functions.windows import (
    cumulative_window,
    coin_time_window,
    trailing_rows_window,
    full_history_window,
)
from coinassay.operators.classify import stablecoin_ids


def with_streak_ids(snapshots: DataFrame, value: Column) -> DataFrame:
    """Add a `streak` id shared by a coin's consecutive snapshots with the same `value`.

    Also adds `next_snapshot`, the timestamp of the coin's next snapshot. Missing hours do not end
    a streak.
    """
    changes_df = snapshots.withColumns(
        {
            "_changed": ~value.eqNullSafe(F.lag(value).over(coin_time_window())),
            "next_snapshot": F.lead("snapshot_timestamp").over(coin_time_window()),
        }
    )
    streak_id = F.count_if("_changed").over(cumulative_window())
    return changes_df.withColumn("streak", streak_id).drop("_changed")


def tier_transitions(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every market cap tier change, excluding coins labelled as regulated or stablecoin."""
    fixed_tier_labels = labels.filter(F.col("tier").isin(REGULATED, STABLECOIN))
    rank_pairs = snapshots.join(fixed_tier_labels, "coin_id", "left_anti").select(
        "coin_id",
        "snapshot_timestamp",
        F.lag("snapshot_timestamp").over(coin_time_window()).alias("previous_snapshot"),
        F.lag("market_cap_rank").over(coin_time_window()).alias("from_rank"),
        F.col("market_cap_rank").alias("to_rank"),
    )
    return rank_pairs.select(
        "coin_id",
        "snapshot_timestamp",
        "previous_snapshot",
        market_cap_tier(F.col("from_rank"), rules).alias("from_tier"),
        market_cap_tier(F.col("to_rank"), rules).alias("to_tier"),
        "from_rank",
        "to_rank",
    ).filter(
        F.col("previous_snapshot").isNotNull()
        & (F.col("from_tier") != F.col("to_tier"))
    )


def depeg_episodes(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each off-peg streak of a labelled stablecoin, with worst price and recovery time."""
    snapshot_ts = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    stablecoin_snapshots = snapshots.join(
        stablecoin_ids(labels), "coin_id", "left_semi"
    )
    furthest_then_earliest = F.struct(-peg_distance(price, rules), snapshot_ts)
    return (
        with_streak_ids(stablecoin_snapshots, is_off_peg(price, rules))
        .filter(is_off_peg(price, rules))
        .groupBy("coin_id", "streak")
        .agg(
            F.min(snapshot_ts).alias("started_at"),
            F.max(snapshot_ts).alias("last_off_peg_at"),
            F.max_by("next_snapshot", snapshot_ts).alias("recovered_at"),
            F.count("*").alias("n_snapshots"),
            F.min_by(price, furthest_then_earliest).alias("worst_price"),
        )
        .drop("streak")
    )


def wash_trading_persistence(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize high-turnover frequency, longest streak and peak per affected non-stablecoin."""
    volume = F.col("volume_24h")
    market_cap = F.col("market_cap")
    eligible_snapshots = snapshots.filter((market_cap > 0) & volume.isNotNull()).join(
        stablecoin_ids(labels), "coin_id", "left_anti"
    )
    is_flagged = turnover_exceeds(volume, market_cap, rules.high_turnover)
    streaks = (
        with_streak_ids(eligible_snapshots, is_flagged)
        .groupBy("coin_id", "streak")
        .agg(
            F.count("*").alias("rated"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(
                turnover_exceeds(volume, market_cap, rules.extreme_turnover)
            ).alias("extreme"),
            F.max(turnover_ratio(volume, market_cap)).alias("turnover"),
        )
    )
    turnover_stats = streaks.groupBy("coin_id").agg(
        F.sum("rated").alias("n_rated"),
        (F.sum("flagged") - F.sum("extreme")).alias("n_high"),
        F.sum("extreme").alias("n_extreme"),
        (F.sum("flagged") / F.sum("rated")).alias("flagged_share"),
        F.max("flagged").alias("longest_streak"),
        F.max("turnover").alias("max_turnover"),
    )
    return turnover_stats.filter(F.col("longest_streak") > 0)


def stablecoin_backtest(
    snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay stablecoin detection at every snapshot and summarize the coins that ever passed."""
    snapshot_ts = F.col("snapshot_timestamp")
    is_stable = F.col("passes")
    window = trailing_rows_window(rules.stable_window)
    rolling_stats = (
        agg_func("price_usd").over(window)
        for agg_func in (F.count, F.min, F.max, F.avg)
    )
    ever_near_peg = F.bool_or(is_near_peg(F.col("price_usd"), rules)).over(
        full_history_window()
    )
    return (
        # Most coins are never near the peg, so filter them out before the expensive sliding window.
        snapshots.withColumn("ever_near", ever_near_peg)
        .filter("ever_near")
        .withColumn("passes", holds_peg(*rolling_stats, rules))
        .withColumn("lapses", ~is_stable & F.lag(is_stable).over(coin_time_window()))
        .groupBy("coin_id")
        .agg(
            F.min(F.when(is_stable, snapshot_ts)).alias("first_detected_at"),
            F.max(F.when(is_stable, snapshot_ts)).alias("last_detected_at"),
            F.count_if(is_stable).alias("n_passed"),
            F.count_if("lapses").alias("n_lapses"),
            F.max_by(is_stable, snapshot_ts).alias("passes_now"),
        )
        .filter(F.col("n_passed") > 0)
    )
