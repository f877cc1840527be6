"""The five data quality flags. Each is 1 or 0, never null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.peg import is_off_peg
from coinassay.functions.tiers import is_stablecoin
from coinassay.functions.times import age_days
from coinassay.functions.turnover import turnover_exceeds

# Maps each flag column to its short display label, in display order.
FLAG_LABELS = {
    "flag_stablecoin_depeg": "Off-peg",
    "flag_extreme_turnover": "Extreme vol",
    "flag_high_turnover": "High vol",
    "flag_recent_listing": "New",
    "flag_low_history": "Low history",
}
FLAGS = tuple(FLAG_LABELS)


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def flag_stablecoin_depeg(
    tier: Column, price: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag labelled stablecoins that are off-peg."""
    return as_flag(is_stablecoin(tier) & is_off_peg(price, rules))


def flag_extreme_turnover(
    tier: Column, volume: Column, cap: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag coins whose volume is so far above their market cap that wash trading is likely."""
    is_extreme = turnover_exceeds(volume, cap, rules.extreme_turnover)
    return as_flag(_turnover_check_applies(tier, rules) & is_extreme)


def flag_high_turnover(
    tier: Column, volume: Column, cap: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag high but not extreme turnover, so the two turnover flags are mutually exclusive."""
    is_high = turnover_exceeds(volume, cap, rules.high_turnover)
    is_extreme = turnover_exceeds(volume, cap, rules.extreme_turnover)
    return as_flag(_turnover_check_applies(tier, rules) & is_high & ~is_extreme)


def flag_recent_listing(
    first_seen: Column, clock: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Flag coins first seen less than `recent_listing_days` before `clock`, or after it."""
    return as_flag(age_days(first_seen, clock) < rules.recent_listing_days)


def flag_low_history(n_snapshots: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Flag coins with too few snapshots for reliable statistics."""
    return as_flag(n_snapshots < rules.low_history_snapshots)


def quality_flags(clock: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return all flag expressions, keyed by column name.

    Requires the snapshot value columns, `tier`, `first_seen_at` and `n_snapshots`. `tier` must be
    the stored value, which is null for unlabelled coins.
    """
    tier = F.col("tier")
    volume = F.col("volume_24h")
    cap = F.col("market_cap")
    return {
        "flag_stablecoin_depeg": flag_stablecoin_depeg(tier, F.col("price_usd"), rules),
        "flag_extreme_turnover": flag_extreme_turnover(tier, volume, cap, rules),
        "flag_high_turnover": flag_high_turnover(tier, volume, cap, rules),
        "flag_recent_listing": flag_recent_listing(
            F.col("first_seen_at"), clock, rules
        ),
        "flag_low_history": flag_low_history(F.col("n_snapshots"), rules),
    }


def get_flag_captions(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the dashboard caption for each of `FLAGS`, including its threshold."""
    return [
        f"Stablecoin off-peg (>{rules.depeg_distance / rules.peg_price * 100:g}%)",
        f"Extreme turnover (>{rules.extreme_turnover:g}x mcap)",
        f"High turnover (>{rules.high_turnover:g}x mcap)",
        f"Recently listed (<{rules.recent_listing_days}d)",
        f"Low history (<{rules.low_history_snapshots} snapshots)",
    ]


def count_active_flags(flag_cols: Iterable[str] = FLAGS) -> Column:
    """Count how many of the given flag columns are set in each row."""
    return reduce(operator.add, map(F.col, flag_cols))


def format_active_flags() -> Column:
    """Return a row's active flag labels as a comma-separated string, empty if none are set."""
    active_labels = [
        F.when(F.col(flag) == 1, label) for flag, label in FLAG_LABELS.items()
    ]
    return F.concat_ws(", ", *active_labels)


def _turnover_check_applies(tier: Column, rules: Rules) -> Column:
    """Return whether the turnover flags apply to a coin.

    Stablecoins have high turnover by design, so they are always exempt.
    """
    if rules.flag_unlabelled_turnover:
        return ~is_stablecoin(tier)
    return tier.isNotNull() & ~is_stablecoin(tier)
