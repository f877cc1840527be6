"""The five risk tiers. The first two come from stored labels, the rest from market cap rank."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules

# Tier codes stored in the label table, plus the default for unlabelled coins.
REGULATED = "TIER_1_CFTC"
STABLECOIN = "TIER_S_STABLECOIN"
UNCLASSIFIED = "UNCLASSIFIED"


class Tier(NamedTuple):
    """Display attributes of a risk tier."""

    display: str
    risk_color: str
    chart_color: str
    badge: str


# Display name, risk colour, chart colour and badge of each tier, from lowest to highest risk.
TIERS = (
    Tier("Tier 1: CFTC-Classified", "green", "#10b981", "🟢"),
    Tier("Tier S: Stablecoin", "green", "#3b82f6", "🔵"),
    Tier("Tier 2: Large-cap Unclassified", "green", "#84cc16", "🟢"),
    Tier("Tier 3: Mid-cap", "yellow", "#eab308", "🟡"),
    Tier("Tier 4: Small-cap", "red", "#ef4444", "🔴"),
)
UNKNOWN_BADGE = "⚪"


def is_stablecoin(tier: Column) -> Column:
    """Return whether the stored tier is the stablecoin tier; false, not null, if unlabelled."""
    return tier.eqNullSafe(STABLECOIN)


def tier_or_default(tier: Column) -> Column:
    """Return the stored tier, or `UNCLASSIFIED` if it is null."""
    return F.coalesce(tier, F.lit(UNCLASSIFIED))


def market_cap_tier(rank: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return 2, 3 or 4 for large-, mid- or small-cap coins. A null rank counts as small-cap."""
    return (
        F.when(rank <= rules.large_cap_rank, 2)
        .when(rank <= rules.mid_cap_rank, 3)
        .otherwise(4)
    )


def tier_display(tier: Column, rank: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the display name of a coin's tier."""
    return _lookup_by_tier_rule([t.display for t in TIERS], tier, rank, rules)


def risk_color(tier: Column, rank: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the risk colour (green, yellow or red) of a coin's tier."""
    return _lookup_by_tier_rule([t.risk_color for t in TIERS], tier, rank, rules)


def tier_sort_order(display: Column) -> Column:
    """Return a tier's sort order, starting at 1 for the lowest risk."""
    return _lookup_by_display_name(range(1, len(TIERS) + 1), display)


def tier_color(display: Column) -> Column:
    """Return a tier's chart colour."""
    return _lookup_by_display_name([t.chart_color for t in TIERS], display)


def tier_badge(display: Column) -> Column:
    """Return a tier's badge, or `UNKNOWN_BADGE` for an unrecognized display name."""
    return F.coalesce(
        _lookup_by_display_name([t.badge for t in TIERS], display), F.lit(UNKNOWN_BADGE)
    )


def _lookup_by_tier_rule(
    values: list[str], tier: Column, rank: Column, rules: Rules
) -> Column:
    index = F.when(tier == REGULATED, 0).when(tier == STABLECOIN, 1)
    return F.lit(values)[index.otherwise(market_cap_tier(rank, rules))]


def _lookup_by_display_name(values: Sequence[str | int], display: Column) -> Column:
    display_names = F.lit([t.display for t in TIERS])
    return F.try_element_at(
        F.map_from_arrays(display_names, F.lit(list(values))), display
    )
