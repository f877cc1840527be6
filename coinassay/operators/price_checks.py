"""Consistency checks on the provider's values in stored snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import (
    CAP_TOLERANCE,
    market_cap_relative_error,
    is_price_jump,
)
from coinassay.functions.times import HOURS_PER_DAY
from coinassay.functions.windows import coin_time_window, price_hours_ago
from coinassay.operators.classify import stablecoin_ids
from coinassay.operators.episodes import with_streak_ids


def reported_change_check(
    snapshots: DataFrame, tolerance_points: float = 1.0
) -> DataFrame:
    """Return snapshots whose reported 24-hour change contradicts the price stored a day earlier."""
    earlier_price = F.col("earlier_price")
    implied_pct = F.when(
        earlier_price > 0, (F.col("price_usd") / earlier_price - 1) * 100
    )
    return (
        snapshots.withColumn("earlier_price", price_hours_ago(HOURS_PER_DAY))
        .select(
            "coin_id",
            "snapshot_timestamp",
            F.col("price_change_pct_24h").alias("reported_pct"),
            implied_pct.alias("implied_pct"),
        )
        .filter(F.abs(F.col("reported_pct") - F.col("implied_pct")) > tolerance_points)
    )


def cap_supply_check(
    snapshots: DataFrame, tolerance: float = CAP_TOLERANCE
) -> DataFrame:
    """Return coins whose market cap ever differed from price * supply beyond a relative tolerance."""
    market_cap = F.col("market_cap")
    supply = F.col("circulating_supply")
    relative_error = market_cap_relative_error(F.col("price_usd"), supply, market_cap)
    is_mismatch = relative_error > tolerance
    return (
        snapshots.filter((market_cap > 0) & supply.isNotNull())
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(is_mismatch).alias("n_mismatched"),
            F.max(relative_error).alias("max_error"),
            F.max(F.when(is_mismatch, F.col("snapshot_timestamp"))).alias(
                "last_mismatch_at"
            ),
        )
        .filter(F.col("n_mismatched") > 0)
    )


def frozen_prices(
    snapshots: DataFrame, labels: DataFrame, min_snapshots: int = 3
) -> DataFrame:
    """Return streaks of snapshots with an unchanged price, excluding stablecoins."""
    timestamp = F.col("snapshot_timestamp")
    non_stablecoin_snapshots = snapshots.join(
        stablecoin_ids(labels), "coin_id", "left_anti"
    )
    return (
        with_streak_ids(non_stablecoin_snapshots, F.col("price_usd"))
        .groupBy("coin_id", "streak")
        .agg(
            F.min(timestamp).alias("frozen_from"),
            F.max(timestamp).alias("frozen_to"),
            F.count("*").alias("n_snapshots"),
            F.min("price_usd").alias("price_usd"),
            F.bool_or(F.col("next_snapshot").isNull()).alias("ongoing"),
        )
        .filter(F.col("n_snapshots") >= min_snapshots)
        .drop("streak")
    )


def price_spikes(
    snapshots: DataFrame,
    window_size: int = 24,
    min_snapshots: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Return prices over `factor` times above or below the median of the prior `window_size` ones."""
    price = F.col("price_usd")
    baseline = F.col("baseline_price")
    prior_prices = F.col("preceding")
    trailing_window = coin_time_window().rowsBetween(-window_size, -1)
    # The median lies between the min and max, so this prefilter drops most rows without sorting.
    is_candidate = (price > F.array_min(prior_prices) * factor) | (
        price < F.array_max(prior_prices) / factor
    )
    return (
        snapshots.withColumn("preceding", F.collect_list(price).over(trailing_window))
        .filter((F.size(prior_prices) >= min_snapshots) & is_candidate)
        .withColumn("baseline_price", _median(F.sort_array(prior_prices)))
        .filter(is_price_jump(price, baseline, factor))
        .select("coin_id", "snapshot_timestamp", price, baseline)
        .withColumn("price_ratio", price / baseline)
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    lower_index = ((size - 1) / 2).cast("int")
    upper_index = (size / 2).cast("int")
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
