"""Prediction of which coins are about to drop out of the listing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.functions.flags import as_flag
from coinassay.functions.times import day_of
from coinassay.functions.turnover import log_turnover
from coinassay.models.logistic import TEST, TRAIN, fit_and_score


def dropout_risk(
    snapshots: DataFrame,
    train_cutoffs: tuple[date, date],
    test_cutoffs: tuple[date, date],
    absent_days: int = 2,
) -> DataFrame:
    """Predict at each midnight whether a coin listed the day before is absent for `absent_days`.

    The cutoffs are the first and last midnight of each split. The features capture the decline in
    turnover and market cap that precedes a dropout, and use only the days before the cutoff.
    Snapshots are pre-aggregated to one row per coin and day before the shuffle.
    """
    coin_window = Window.partitionBy("coin_id").orderBy("day")
    expanding_window = coin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cutoff = F.col("day") + 1
    turnover = F.col("closing_turnover")
    cap = F.col("closing_cap")
    features = {
        "turnover": turnover,
        "turnover_unknown": as_flag(turnover.isNull()),
        "turnover_within_day": turnover - F.col("mean_turnover"),
        "turnover_since_yesterday": turnover - F.lag("mean_turnover").over(coin_window),
        "turnover_below_peak": turnover - F.max("mean_turnover").over(expanding_window),
        "cap_within_day": _clip_log_change(cap - F.col("mean_cap")),
        "cap_since_yesterday": _clip_log_change(cap - F.lag(cap).over(coin_window)),
        "cap_below_peak": _clip_log_change(
            cap - F.max("mean_cap").over(expanding_window)
        ),
        "last_hour_listed": F.col("last_hour"),
        "newness": 1 / F.count("*").over(expanding_window),
    }
    next_listed_day = F.lead("day").over(coin_window)
    split = F.when(cutoff.between(*train_cutoffs), TRAIN).when(
        cutoff.between(*test_cutoffs), TEST
    )
    examples = _aggregate_coin_days(snapshots).select(
        "coin_id",
        cutoff.cast("timestamp_ntz").alias("cutoff"),
        split.alias("split"),
        (1 - as_flag(next_listed_day < cutoff + absent_days)).alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    return fit_and_score(examples.filter(F.col("split").isNotNull()), list(features))


def _aggregate_coin_days(snapshots: DataFrame) -> DataFrame:
    """Compute the mean and last non-null log turnover and log market cap per coin and day."""
    timestamp = F.col("snapshot_timestamp")
    turnover = log_turnover(F.col("volume_24h"), F.col("market_cap"))
    cap = F.ln("market_cap")

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), timestamp))

    return snapshots.groupBy("coin_id", day_of(timestamp).alias("day")).agg(
        F.avg(turnover).alias("mean_turnover"),
        last_non_null(turnover).alias("closing_turnover"),
        F.avg(cap).alias("mean_cap"),
        last_non_null(cap).alias("closing_cap"),
        F.hour(F.max(timestamp)).alias("last_hour"),
    )


def _clip_log_change(log_change: Column) -> Column:
    """Soft-clip with tanh, preserving small changes so only bad caps lose influence on the fit."""
    return F.tanh(log_change)
