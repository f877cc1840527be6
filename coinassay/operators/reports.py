"""Dashboard report datasets. Most take the analytics view as their input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions import display, peg, tiers
from coinassay.functions.flags import (
    FLAGS,
    get_flag_captions,
    format_active_flags,
    count_active_flags,
)
from coinassay.functions.numbers import (
    CAP_TOLERANCE,
    market_cap_relative_error,
    share_pct,
    total,
)
from coinassay.functions.text import matches
from coinassay.functions.times import timestamp_literal, lookback_start, timestamp_text
from coinassay.functions.turnover import turnover_exceeds
from coinassay.functions.windows import coin_time_window
from coinassay.operators.analytics import (
    join_coin_metadata,
    join_labels,
    summarize_coins,
)
from coinassay.operators.ordering import top_k_rows, with_global_row_number
from coinassay.operators.series import snapshots_since


def market_stats(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row of market totals, using last known values for coins no longer in the feed."""
    cap = F.col("market_cap")
    dominance_cap = total(F.when(F.col("symbol") == rules.dominance_symbol, cap))
    return view.agg(
        F.count("*").alias("coin_count"),
        total(cap).alias("total_market_cap"),
        total("volume_24h").alias("total_volume_24h"),
        F.max("latest_snapshot").alias("data_freshness"),
        share_pct(dominance_cap, total(cap)).alias("btc_dominance"),
        total(count_active_flags()).alias("total_flags"),
    )


def headline(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the market totals with formatted display strings for the dashboard."""
    return market_stats(view, rules).withColumns(
        {
            "market_cap_text": display.trillions_text(F.col("total_market_cap")),
            "volume_text": display.billions_text(F.col("total_volume_24h")),
            "dominance_text": display.percent_text(F.col("btc_dominance")),
            "freshness_text": F.coalesce(
                timestamp_text(F.col("data_freshness")), F.lit("")
            ),
        }
    )


def headline_breakdown(
    view: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down coin count, market cap and volume by each coin's most severe `concern`.

    The rows sum to the headline totals. The `none` row covers coins with no concern.
    """
    volume = F.col("volume_24h")
    cap = F.col("market_cap")
    cap_error = market_cap_relative_error(
        F.col("price_usd"), F.col("circulating_supply"), cap
    )
    has_suspect_volume = ~tiers.is_stablecoin(F.col("tier")) & turnover_exceeds(
        volume, cap, rules.high_turnover
    )
    concern = (
        F.when(
            F.col("latest_snapshot") < timestamp_literal(lookback_start(as_of, days=1)),
            "stale",
        )
        .when((cap <= 0) | (cap_error > CAP_TOLERANCE), "implausible_cap")
        .when(F.col("flag_stablecoin_depeg") == 1, "off_peg")
        .when(has_suspect_volume, "suspect_volume")
        .when(
            count_active_flags(["flag_recent_listing", "flag_low_history"]) > 0,
            "thin_history",
        )
        .otherwise("none")
    )
    return view.groupBy(concern.alias("concern")).agg(
        F.count("*").alias("n_coins"),
        total(cap).alias("market_cap"),
        total(volume).alias("volume_24h"),
    )


def symbol_dominance(listed: DataFrame) -> DataFrame:
    """Return each symbol's share of total market cap, summing coins that share a symbol."""
    symbol_totals = listed.groupBy("symbol").agg(
        F.count("*").alias("n_coins"), F.sum("market_cap").alias("market_cap")
    )
    total_market_cap = listed.agg(F.sum("market_cap")).scalar()
    return symbol_totals.withColumn(
        "dominance_pct", share_pct(F.col("market_cap"), total_market_cap)
    )


def tier_counts(view: DataFrame) -> DataFrame:
    """Count coins per tier, ranked by descending count, with each tier's colour and badge."""
    tier = F.col("tier_display")
    counts = view.groupBy(tier).agg(F.count("*").alias("n_coins"))
    return top_k_rows(counts, [F.desc("n_coins"), tier], len(tiers.TIERS)).select(
        tier,
        "position",
        "n_coins",
        tiers.tier_color(tier).alias("color"),
        tiers.tier_badge(tier).alias("badge"),
    )


def flag_counts(view: DataFrame) -> DataFrame:
    """Count flagged coins, one row per flag. `total_flags` counts flags, not coins."""
    totals = view.agg(*(total(flag).alias(flag) for flag in FLAGS))
    position = F.array_position(F.lit(list(FLAGS)), F.col("flag")).cast("int")
    return (
        totals.withColumn("total_flags", count_active_flags())
        .unpivot("total_flags", FLAGS, "flag", "n_coins")
        .select("flag", position.alias("position"), "n_coins", "total_flags")
    )


def flag_table(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return `flag_counts` with a human-readable `caption` for each flag."""
    caption = F.lit(get_flag_captions(rules))[F.col("position") - 1]
    return flag_counts(view).withColumn("caption", caption)


def top_by_rank(view: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` coins by market cap rank, with market cap in billions."""
    return top_k_rows(view, _rank_order(), k).select(
        "coin_id",
        "position",
        "market_cap_rank",
        "symbol",
        "name",
        "market_cap",
        (F.col("market_cap") / display.BILLION).alias("mcap_b"),
        "tier_display",
    )


def peg_status(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all labelled stablecoins in rank order, with their peg deviation and status."""
    output_cols = ["symbol", "name", "price_usd", "market_cap", "market_cap_rank"]
    stablecoins = view.filter(F.col("tier") == tiers.STABLECOIN)
    return _select_with_position(stablecoins, _rank_order(), output_cols).withColumns(
        {
            "deviation_pct": peg.peg_deviation_pct(F.col("price_usd"), rules),
            "status": peg.peg_health(F.col("price_usd"), rules),
        }
    )


def depeg_report(view: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return depegged stablecoins, ranked by descending distance from the peg."""
    price = F.col("price_usd")
    depegged = view.filter(F.col("flag_stablecoin_depeg") == 1)
    sort_order = [peg.peg_distance(price, rules).desc(), "coin_id"]
    ranked = _select_with_position(
        depegged, sort_order, ["symbol", "name", "price_usd"]
    )
    return ranked.withColumn("off_peg_pct", F.abs(peg.peg_deviation_pct(price, rules)))


def coin_options(listed: DataFrame) -> DataFrame:
    """Return the coin picker options: all coins in rank order with their display labels."""
    label = display.coin_label(F.col("market_cap_rank"), F.col("name"), F.col("symbol"))
    ranked = _select_with_position(
        listed, _rank_order(), ["symbol", "name", "market_cap_rank"]
    )
    return ranked.withColumn("label", label)


def filter_by_coin(df: DataFrame, coin_id: str | None) -> DataFrame:
    """Filter to one coin, or keep all rows if None. The filter is pushed down to Parquet scans."""
    return df if coin_id is None else df.filter(F.col("coin_id") == coin_id)


def filter_by_tier(view: DataFrame, tier_display: str | None) -> DataFrame:
    """Filter to one tier, or keep all coins if None."""
    return (
        view
        if tier_display is None
        else view.filter(F.col("tier_display") == tier_display)
    )


def search(view: DataFrame, pattern: str, literal: bool = False) -> DataFrame:
    """Filter coins by a case-insensitive name or symbol match. An empty pattern matches all."""
    return view.filter(_matches_name_or_symbol(pattern, literal))


def search_many(
    view: DataFrame, patterns: Sequence[str], literal: bool = False
) -> DataFrame:
    """Run multiple searches in one pass, returning one row per `pattern` and matching coin."""
    match_exprs = [
        F.when(_matches_name_or_symbol(pattern, literal), pattern)
        for pattern in dict.fromkeys(patterns)
    ]
    exploded = view.withColumn(
        "pattern", F.explode(F.array(match_exprs).cast("array<string>"))
    )
    return exploded.filter(F.col("pattern").isNotNull())


def browse_by_tier(
    view: DataFrame, pattern: str = "", tier_display: str | None = None
) -> DataFrame:
    """Return the browse list: coins ranked within each tier, with their active flags as text.

    `position` and `tier_size` are computed after the search filter is applied.
    """
    output_cols = [
        "market_cap_rank",
        "symbol",
        "name",
        "price_usd",
        "price_change_pct_24h",
        "market_cap",
        "volume_24h",
        "turnover_ratio",
        "flags",
    ]
    coins = search(filter_by_tier(view, tier_display), pattern).withColumns(
        {
            "tier_order": tiers.tier_sort_order(F.col("tier_display")),
            "flags": format_active_flags(),
        }
    )
    # Nearly all coins are small caps, so a per-tier window would be skewed. Number the rows
    # globally and subtract each tier's offset instead.
    ranked = _select_with_position(
        coins,
        ["tier_order", *_rank_order()],
        ["tier_display", "tier_order", *output_cols],
    )
    tier_offsets = ranked.groupBy("tier_order").agg(
        F.count("*").alias("tier_size"), F.min("position").alias("tier_start")
    )
    position = (F.col("position") - F.col("tier_start") + 1).alias("position")
    return ranked.join(F.broadcast(tier_offsets), "tier_order").select(
        "coin_id", "tier_display", "tier_order", "tier_size", position, *output_cols
    )


def coin_history(
    snapshots: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each coin's snapshots from a week before `as_of` onward, numbered oldest first."""
    start = timestamp_literal(lookback_start(as_of, rules.history_days))
    return snapshots_since(snapshots, start).select(
        "coin_id",
        "snapshot_timestamp",
        F.row_number().over(coin_time_window()).alias("position"),
        "price_usd",
        "volume_24h",
        "market_cap",
    )


def history_stats(as_of: datetime, rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return max, min, mean and count price aggregates over the `coin_history` period."""
    start = timestamp_literal(lookback_start(as_of, rules.history_days))
    price = F.when(F.col("snapshot_timestamp") >= start, F.col("price_usd"))
    return [
        F.max(price).alias("high_7d"),
        F.min(price).alias("low_7d"),
        F.avg(price).alias("avg_7d"),
        F.count(price).alias("snapshots_7d"),
    ]


def coin_inspector(
    coins: DataFrame,
    snapshots: DataFrame,
    labels: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each coin's latest price, 24h change, tier and 7-day statistics in a single scan."""
    summaries = summarize_coins(snapshots, *history_stats(as_of, rules))
    return join_labels(join_coin_metadata(summaries, coins), labels).select(
        "coin_id",
        "price_usd",
        "price_change_pct_24h",
        tiers.tier_display(F.col("tier"), F.col("market_cap_rank"), rules).alias(
            "tier_display"
        ),
        "high_7d",
        "low_7d",
        "avg_7d",
        "snapshots_7d",
    )


def format_inspector_cards(cards: DataFrame) -> DataFrame:
    """Format coin inspector cards for display on the dashboard."""
    tier = F.col("tier_display")
    return cards.select(
        "coin_id",
        display.price_text(F.col("price_usd")).alias("price_text"),
        display.percent_text(F.col("price_change_pct_24h"), decimals=2).alias(
            "change_text"
        ),
        F.concat_ws(" ", tiers.tier_badge(tier), tier).alias("tier_text"),
        display.price_text(F.col("high_7d")).alias("high_text"),
        display.price_text(F.col("low_7d")).alias("low_text"),
        display.price_text(F.col("avg_7d")).alias("avg_text"),
        "snapshots_7d",
    )


def _rank_order() -> list[Column]:
    return [F.asc_nulls_last("market_cap_rank"), F.asc("coin_id")]


def _select_with_position(
    coins: DataFrame, order: Sequence[Column | str], output_cols: Sequence[str]
) -> DataFrame:
    """Add a global `position`, pruning columns first because numbering materializes its input."""
    return with_global_row_number(coins.select("coin_id", *output_cols), order).select(
        "coin_id", "position", *output_cols
    )


def _matches_name_or_symbol(pattern: str, literal: bool) -> Column:
    if not pattern:
        return F.lit(True)
    return matches(F.col("name"), pattern, literal) | matches(
        F.col("symbol"), pattern, literal
    )
