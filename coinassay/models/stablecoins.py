"""Stablecoin classification and depeg prediction."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.flags import as_flag
from coinassay.functions.peg import is_near_peg, is_off_peg, peg_distance
from coinassay.functions.tiers import is_stablecoin
from coinassay.functions.times import HOURS_PER_DAY, hour_number, timestamp_literal
from coinassay.functions.turnover import log_turnover
from coinassay.functions.windows import (
    cumulative_window,
    hour_range_window,
    coin_time_window,
    trailing_rows_window,
)
from coinassay.models.logistic import TEST, TRAIN, fit_and_score
from coinassay.operators.analytics import join_labels
from coinassay.operators.classify import stablecoin_ids
from coinassay.operators.ordering import with_global_row_number

# Deterministic 25% holdout: coins whose ID has an MD5 hash starting with one of these digits.
_HELD_OUT_DIGITS = ("0", "1", "2", "3")
# Peg distances, in dollars, below and above which differences no longer matter.
_LOG_EPSILON = 1e-4
_MAX_PEG_DISTANCE = 0.25


def stablecoin_classifier(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score how closely each coin with enough snapshots resembles the labelled stablecoins.

    Unlabelled coins with a high `score` may be false negatives of the fixed rule, for example
    because of a single bad price.
    """
    price = F.col("price_usd")
    distance = _clipped_peg_distance(rules)
    features = {
        "mean_log_distance": F.avg(_log_scale(distance)),
        "least_log_distance": F.min(_log_scale(distance)),
        "mean_distance": F.avg(distance),
        "distance_spread": F.stddev_pop(distance),
        "share_near_peg": F.avg(as_flag(is_near_peg(price, rules))),
        "share_off_peg": F.avg(as_flag(is_off_peg(price, rules))),
    }
    coin_features = (
        snapshots.groupBy("coin_id")
        .agg(
            F.count("*").alias("n"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(F.col("n") >= rules.stable_min_snapshots)
    )
    is_held_out = F.substring(F.md5("coin_id"), 1, 1).isin(*_HELD_OUT_DIGITS)
    examples = join_labels(coin_features, labels).select(
        "coin_id",
        F.when(is_held_out, TEST).otherwise(TRAIN).alias("split"),
        as_flag(is_stablecoin(F.col("tier"))).alias("label"),
        *features,
    )
    return fit_and_score(examples, list(features))


def depeg_early_warning(
    snapshots: DataFrame,
    labels: DataFrame,
    test_from: datetime,
    horizon_hours: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability of a depeg within the horizon for each on-peg stablecoin snapshot.

    Only snapshots with a later snapshot inside the horizon have a label and are returned. Training
    ends one horizon before `test_from` to prevent label leakage from the test period; the rows in
    between get the split `gap`. Features use no future data.
    """
    timestamp = F.col("snapshot_timestamp")
    train_until = test_from - timedelta(hours=horizon_hours)
    split = F.when(timestamp < timestamp_literal(train_until), TRAIN).when(
        timestamp >= timestamp_literal(test_from), TEST
    )
    examples, features = _build_depeg_examples(snapshots, labels, horizon_hours, rules)
    labelled = examples.filter(F.col("label").isNotNull())
    return fit_and_score(
        labelled.select(
            "coin_id",
            timestamp,
            split.otherwise("gap").alias("split"),
            "label",
            *features,
        ),
        features,
    )


def depeg_watchlist(
    snapshots: DataFrame,
    labels: DataFrame,
    horizon_hours: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest snapshot of each stablecoin that has one, with `age_hours` and `status`.

    `live` coins rank first, in descending order of depeg risk. They are followed by coins that are
    already `off_peg`, then by `stale` coins, whose horizon ended by the latest stored hour. Only
    live coins have a `score`. It comes from the model that `depeg_early_warning` evaluates, fitted
    on all labelled examples.
    """
    timestamp = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    examples, features = _build_depeg_examples(snapshots, labels, horizon_hours, rules)
    split = F.when(F.col("label").isNotNull(), TRAIN)
    scored = fit_and_score(examples.withColumn("split", split), features)
    age_hours = snapshots.agg(hour_number(F.max(timestamp))).scalar() - hour_number(
        timestamp
    )
    status_index = F.when(age_hours >= horizon_hours, 2).otherwise(
        as_flag(is_off_peg(price, rules))
    )
    latest = scored.filter("is_newest").select(
        "coin_id",
        timestamp,
        price,
        age_hours.alias("age_hours"),
        F.lit(["live", "off_peg", "stale"])[status_index].alias("status"),
        F.when(status_index == 0, F.col("score")).alias("score"),
    )
    return with_global_row_number(
        latest, ["status", F.desc("score"), "age_hours", "coin_id"]
    )


def _build_depeg_examples(
    snapshots: DataFrame, labels: DataFrame, horizon_hours: int, rules: Rules
) -> tuple[DataFrame, list[str]]:
    """Return stablecoin examples and feature names. Only on-peg rows with an outcome get labels."""
    timestamp = F.col("snapshot_timestamp")
    off_peg = as_flag(is_off_peg(F.col("price_usd"), rules))
    distance = F.col("distance")
    distance_change = F.col("step")
    turnover = F.col("turnover")
    recent_window = trailing_rows_window(horizon_hours)
    day_window = trailing_rows_window(HOURS_PER_DAY)
    features = {
        "distance_now": distance,
        "log_distance_now": _log_scale(distance),
        "log_distance_lately": _log_scale(F.avg(distance).over(recent_window)),
        "log_step_lately": F.avg(_log_scale(distance_change)).over(recent_window),
        "log_step_last_day": F.avg(_log_scale(distance_change)).over(day_window),
        "share_off_last_day": F.avg(off_peg).over(day_window),
        "share_off_ever": F.avg(off_peg).over(cumulative_window()),
        "turnover_rise": turnover - F.avg(turnover).over(cumulative_window()),
        "polls_lately": F.count("*").over(hour_range_window(-horizon_hours, 0)),
    }
    lookahead_columns = {
        "label": F.when(
            off_peg == 0, F.max(off_peg).over(hour_range_window(1, horizon_hours))
        ),
        "is_newest": F.lead(timestamp).over(coin_time_window()).isNull(),
    }
    examples = (
        snapshots.join(stablecoin_ids(labels), "coin_id", "left_semi")
        .withColumn("distance", _clipped_peg_distance(rules))
        .withColumns(
            {
                "step": F.abs(
                    distance - F.lag(distance, 1, 0.0).over(coin_time_window())
                ),
                "turnover": log_turnover(F.col("volume_24h"), F.col("market_cap")),
            }
        )
        .withColumns(features | lookahead_columns)
        .select("coin_id", timestamp, "price_usd", *lookahead_columns, *features)
    )
    return examples, list(features)


def _clipped_peg_distance(rules: Rules) -> Column:
    return F.least(peg_distance(F.col("price_usd"), rules), F.lit(_MAX_PEG_DISTANCE))


def _log_scale(distance: Column) -> Column:
    return F.ln(distance + _LOG_EPSILON)
