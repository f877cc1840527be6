"""Answering a user's request for some coins and their last week. It only reads the store."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.flags import format_active_flags
from coinassay.functions.times import utc_now
from coinassay.operators import reports
from coinassay.operators.analytics import coin_analytics
from coinassay.sources.scratch import stage_to_scratch
from coinassay.sources.tables import MarketData


@dataclass(frozen=True)
class DrilldownRequest:
    """Which coins to show: those that meet every given condition. The clock defaults to now."""

    pattern: str = ""
    tier_display: str | None = None
    coin_id: str | None = None
    as_of: datetime | None = None


def drill_down(
    data: MarketData, request: DrilldownRequest, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each selected coin with its tier, its flags and its snapshots from a week before the clock.

    A coin without such a snapshot has one row, at `position` 0.
    """
    as_of = request.as_of or utc_now()
    snapshots = reports.filter_by_coin(data.snapshots(), request.coin_id)
    coins = reports.search(data.coins(), request.pattern)
    view = coin_analytics(coins, snapshots, data.labels(), as_of, rules)
    shown = ["symbol", "name", "tier_display", "flags"]
    chosen = reports.filter_by_tier(view, request.tier_display).withColumn(
        "flags", format_active_flags()
    )
    # Written out, the selection has a known size, so a few coins filter the week without a shuffle.
    chosen = stage_to_scratch(chosen.select("coin_id", *shown), "selection")
    week = reports.coin_history(
        snapshots.join(chosen, "coin_id", "left_semi"), as_of, rules
    )
    values = week.drop("coin_id", "position").columns
    rows = chosen.join(week, "coin_id", "left").select(
        "coin_id", "position", *shown, *values
    )
    return rows.fillna({"position": 0})
