"""Price time series: daily OHLC bars, rolling statistics, forward filling and gap detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.times import (
    HOURS_PER_DAY,
    add_hours,
    day_of,
    hour_number,
    hour_start,
)
from coinassay.functions.windows import (
    cumulative_window,
    coin_time_window,
    price_hours_ago,
)
from coinassay.operators.ordering import with_global_row_number
from coinassay.schemas import SNAPSHOT_DATE_COL


def snapshots_since(snapshots: DataFrame, start: Column) -> DataFrame:
    """Return the snapshots at or after `start`.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so the date column is also filtered
    to enable partition pruning.
    """
    if SNAPSHOT_DATE_COL in snapshots.columns:
        snapshots = snapshots.filter(F.col(SNAPSHOT_DATE_COL) >= day_of(start))
    return snapshots.filter(F.col("snapshot_timestamp") >= start)


def daily_price_bars(snapshots: DataFrame) -> DataFrame:
    """Return daily OHLC bars per coin. Volume already covers 24 hours, so it is not summed."""
    timestamp = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    return snapshots.groupBy("coin_id", day_of(timestamp).alias("day")).agg(
        F.min_by(price, timestamp).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, timestamp).alias("close_price"),
        F.avg(price).alias("avg_price"),
        F.count("*").alias("n_snapshots"),
        F.max_by("market_cap", timestamp).alias("close_market_cap"),
        F.max_by("volume_24h", timestamp).alias("close_volume_24h"),
    )


def rolling_week_stats(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the coin's trailing 7-day high, low and mean price at every snapshot.

    Spark would recompute a sliding frame from scratch for each row. Instead, time is split into
    blocks of the window's length. Any window is then the tail (suffix) of one block plus the head
    (prefix) of the next, and both are running aggregates (van Herk, 1992).
    """
    window_hours = rules.history_days * HOURS_PER_DAY + 1
    hour = hour_number(F.col("snapshot_timestamp"))
    is_tail = F.col("is_tail")
    # Each snapshot contributes to its own block and the next. Repartition before exploding so
    # that the copies are not shuffled.
    partitioned = snapshots.repartition("coin_id")
    replicated = partitioned.withColumn(
        "is_tail", F.explode(F.lit([False, True]))
    ).select(
        "coin_id",
        "price_usd",
        is_tail,
        (F.floor(hour / window_hours) + is_tail.cast("int")).alias("block"),
        F.pmod(hour, F.lit(window_hours)).alias("offset"),
    )
    agg_funcs = {"high": F.max, "low": F.min, "sum": F.sum, "count": F.count}

    def running_aggregates(
        prefix: str, price: Column, *order: Column | str
    ) -> dict[str, Column]:
        block_window = Window.partitionBy("coin_id", "block").orderBy(*order)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            f"{prefix}_{name}": f(price).over(running_window)
            for name, f in agg_funcs.items()
        }

    count = F.col("tail_count") + F.col("head_count")
    price = F.col("price_usd")
    return (
        replicated.withColumns(
            running_aggregates(
                "tail", F.when(is_tail, price), F.desc("offset"), is_tail
            )
        )
        .filter(~is_tail)
        .withColumns(running_aggregates("head", price, "offset"))
        .select(
            "coin_id",
            hour_start(F.col("block") * window_hours + F.col("offset")).alias(
                "snapshot_timestamp"
            ),
            F.greatest("tail_high", "head_high").alias("high_7d"),
            F.least("tail_low", "head_low").alias("low_7d"),
            ((F.zeroifnull("tail_sum") + F.col("head_sum")) / count).alias("avg_7d"),
            count.alias("snapshots_7d"),
        )
    )


def return_volatility(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each coin's standard deviation of hourly log returns and maximum drawdown."""
    price = F.col("price_usd")
    hourly_returns = snapshots.filter(price > 0).select(
        "coin_id",
        F.ln(price / price_hours_ago(1)).alias("log_return"),
        (1 - price / F.max(price).over(cumulative_window())).alias("drawdown"),
    )
    return hourly_returns.groupBy("coin_id").agg(
        F.count("log_return").alias("n_returns"),
        F.stddev_samp("log_return").alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
        (F.count("log_return") >= rules.low_history_snapshots).alias("reliable"),
    )


def hourly_series_filled(
    snapshots: DataFrame, max_age_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Resample each coin hourly, forward-filling from snapshots under `max_age_hours` old.

    Nothing is filled beyond a coin's last snapshot.
    """
    timestamp = F.col("snapshot_timestamp")
    hour = hour_number(timestamp)
    hours_to_next = F.coalesce(F.lead(hour).over(coin_time_window()) - hour, F.lit(1))
    return (
        snapshots.withColumn(
            "reach", F.least(hours_to_next, F.lit(max_age_hours)).cast("int")
        )
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .select(
            "coin_id",
            add_hours(timestamp, F.col("age_hours")).alias("series_hour"),
            "price_usd",
            "market_cap",
            "volume_24h",
            "age_hours",
        )
    )


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps between each coin's snapshots and count the gap hours with no data for any coin.

    The distinct stored hours are indexed, so two lookups give the number of stored hours inside a
    gap of any length. The index has one row per hour of history and is broadcast.
    """
    hour = hour_number(F.col("snapshot_timestamp"))
    hour_index = with_global_row_number(
        snapshots.select(hour.alias("hour")).distinct(), ["hour"]
    )

    def broadcast_hour_index(join_key: str) -> DataFrame:
        return F.broadcast(hour_index.toDF(join_key, f"{join_key}_place"))

    before, after = F.col("before"), F.col("after")
    missing_hours = after - before - 1
    stored_hours_in_gap = F.col("after_place") - F.col("before_place") - 1
    return (
        snapshots.select(
            "coin_id",
            hour.alias("before"),
            F.lead(hour).over(coin_time_window()).alias("after"),
        )
        .filter(missing_hours > 0)
        .join(broadcast_hour_index("before"), "before")
        .join(broadcast_hour_index("after"), "after")
        .select(
            "coin_id",
            hour_start(before + 1).alias("gap_start"),
            hour_start(after - 1).alias("gap_end"),
            missing_hours.alias("missing_hours"),
            (missing_hours - stored_hours_in_gap).alias("outage_hours"),
        )
    )
