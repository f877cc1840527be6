"""Market-wide time series: totals, listing churn and the share of suspect volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.numbers import share_pct, total
from coinassay.functions.tiers import tier_display
from coinassay.functions.times import day_of, hour_number
from coinassay.functions.turnover import turnover_exceeds
from coinassay.functions.windows import coin_time_window
from coinassay.operators.analytics import join_coin_metadata, join_labels

# Blocks of 1, 2, 4, ... hours. The largest ends after the year 9999 and marks open-ended intervals.
_BLOCK_SIZES_HOURS = [2**power for power in range(28)]
_OPEN_END_HOUR = _BLOCK_SIZES_HOURS[-1]


def market_history(
    coins: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute market totals for every stored hour from each coin's latest snapshot as of that hour.

    A snapshot is valid from its hour until the coin's next snapshot. Snapshots are pre-aggregated
    by validity interval, each interval is split into a few aligned blocks, and each hour sums the
    blocks that contain it. This avoids exploding coins per hour. It also never subtracts, so a huge
    erroneous market cap leaves no floating-point error once it is superseded.
    """
    hour = hour_number(F.col("snapshot_timestamp"))
    market_cap = F.col("market_cap")
    snapshot_intervals = snapshots.withColumns(
        {"start": hour, "end": F.lead(hour, 1, _OPEN_END_HOUR).over(coin_time_window())}
    )
    interval_totals = (
        join_coin_metadata(snapshot_intervals, coins)
        .groupBy("start", "end")
        .agg(
            F.count("*").alias("coins"),
            F.sum(market_cap).alias("cap"),
            F.sum("volume_24h").alias("volume"),
            F.sum(F.when(F.col("symbol") == rules.dominance_symbol, market_cap)).alias(
                "leader_cap"
            ),
        )
    )
    block_start = F.col("block") * F.col("block_hours")
    block_totals = (
        _split_into_blocks(interval_totals)
        .withColumn("starting", F.when(F.col("start") == block_start, F.col("coins")))
        .groupBy("block_hours", "block")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("coins", "starting", "cap", "volume", "leader_cap")
            )
        )
    )
    return (
        snapshots.select("snapshot_timestamp")
        .distinct()
        .withColumn("block_hours", F.explode(F.lit(_BLOCK_SIZES_HOURS)))
        .withColumn("block", F.floor(hour / F.col("block_hours")))
        .join(block_totals, ["block_hours", "block"], "left")
        .groupBy("snapshot_timestamp")
        .agg(
            total("coins").alias("coin_count"),
            total(F.when(hour == block_start, F.col("starting"))).alias("fresh_coins"),
            total("cap").alias("total_market_cap"),
            total("volume").alias("total_volume_24h"),
            share_pct(total("leader_cap"), total("cap")).alias("btc_dominance"),
        )
    )


def listing_churn(snapshots: DataFrame) -> DataFrame:
    """Count present, new, returning and day-over-day delisted coins for each day with a snapshot."""
    day = F.col("day")
    previous_day = F.col("seen_before")
    coin_days = snapshots.select(
        "coin_id", day_of(F.col("snapshot_timestamp")).alias("day")
    )
    coin_window = Window.partitionBy("coin_id").orderBy(day)
    daily_presence = coin_days.distinct().select(
        day,
        F.lag(day).over(coin_window).alias("seen_before"),
        F.lead(day).over(coin_window).eqNullSafe(day + 1).alias("stays"),
    )
    entry_event = F.when(previous_day.isNull(), "new").when(
        previous_day < day - 1, "returned"
    )
    events = F.array(
        F.struct(day, entry_event.otherwise("stayed").alias("event")),
        F.struct(
            (day + 1).alias("day"), F.when(~F.col("stays"), "left").alias("event")
        ),
    )
    event = F.col("event")
    return (
        daily_presence.select(F.inline(events))
        .groupBy(day)
        .agg(
            F.count_if(event != "left").alias("n_present"),
            F.count_if(event == "new").alias("n_new"),
            F.count_if(event == "returned").alias("n_returned"),
            F.count_if(event == "left").alias("n_left"),
        )
        .filter(F.col("n_present") > 0)
    )


def suspect_volume_share(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute, per day and tier, the volume share of coins whose volume exceeds their market cap.

    Volume is already a 24-hour figure, so only each coin's last snapshot of the day is used.
    """
    timestamp = F.col("snapshot_timestamp")
    volume = F.col("volume_24h")
    daily_closes = snapshots.groupBy("coin_id", day_of(timestamp).alias("day")).agg(
        *(
            F.max_by(c, timestamp).alias(c)
            for c in ("market_cap", "volume_24h", "market_cap_rank")
        )
    )
    tier = tier_display(F.col("tier"), F.col("market_cap_rank"), rules)
    is_suspect = turnover_exceeds(volume, F.col("market_cap"))
    total_volume = F.col("total_volume")
    suspect_volume = F.col("suspect_volume")
    return (
        join_labels(daily_closes, labels)
        .groupBy("day", tier.alias("tier_display"))
        .agg(
            F.count("*").alias("n_coins"),
            F.count_if(is_suspect).alias("n_suspect"),
            total(volume).alias("total_volume"),
            total(F.when(is_suspect, volume)).alias("suspect_volume"),
        )
        .withColumn(
            "suspect_share", F.when(total_volume > 0, suspect_volume / total_volume)
        )
    )


def _split_into_blocks(intervals: DataFrame) -> DataFrame:
    """Explode each `[start, end)` interval into the fewest aligned blocks that exactly cover it.

    For each block size, only the first or last block inside the interval can be needed, and only if
    its sibling (the other half of the next larger block) extends outside the interval.
    """
    block_size = F.col("block_hours")
    first_block = F.ceil(F.col("start") / block_size)
    last_block = F.floor(F.col("end") / block_size) - 1

    def block_if_unpaired(block: Column, parity: int) -> Column:
        return F.when(
            (first_block <= last_block) & (F.pmod(block, F.lit(2)) == parity), block
        )

    return (
        intervals.withColumn("block_hours", F.explode(F.lit(_BLOCK_SIZES_HOURS)))
        .withColumn(
            "block",
            F.explode(
                F.array(
                    block_if_unpaired(first_block, 1), block_if_unpaired(last_block, 0)
                )
            ),
        )
        .filter(F.col("block").isNotNull())
    )
