"""Unsupervised anomaly scores for snapshots, to surface data errors that no flag covers.

Each snapshot has seven signals. Five measure how far its price, market cap, volume, supply and rank
deviate from both adjacent snapshots, relative to the coin's typical change, so low-volatility coins
are scored more strictly than volatile ones. The other two are cross-field consistency checks. Each
signal's distribution is estimated as a histogram over all snapshots. A value scores high if it is
both far from the median and rare, so a one-off error outranks a recurring provider error.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.functions.windows import coin_time_window, full_history_window
from coinassay.schemas import SNAPSHOT_KEY
from coinassay.sources.scratch import stage_to_scratch

# Source column for each jump signal.
_JUMP_SIGNAL_COLUMNS = {
    "price_jump": "price_usd",
    "cap_jump": "market_cap",
    "volume_jump": "volume_24h",
    "supply_jump": "circulating_supply",
    "rank_jump": "market_cap_rank",
}
SIGNALS = (*_JUMP_SIGNAL_COLUMNS, "cap_mismatch", "turnover")

# Changes under about 1% are never anomalous, however low the coin's or market's volatility.
_MIN_CHANGE = 0.01
# Jump size, in typical changes, assigned to invalid values such as a zero price or negative cap.
_IMPOSSIBLE_JUMP = 30.0
# The middle 90% of a normal distribution spans 3.29 standard deviations.
_QUANTILES = [0.05, 0.5, 0.95]
_QUANTILE_RANGE_STDDEVS = 3.29
# Values within about this many standard deviations are noise and score low, however rare.
_NOISE_STDDEVS = 3.0
# Bins are log-spaced, so a signal has fewer than 600 of them regardless of the data.
_BINS_PER_UNIT = 16


class _SignalLookup(NamedTuple):
    """Expressions that map a signal's bin to its absolute robust z-score and its anomaly score."""

    deviations: Column
    score: Column


def snapshot_anomaly_scores(snapshots: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return each snapshot's `anomaly_score`, summed over the signals, and its most likely cause.

    `is_anomaly` flags snapshots with any signal more than `threshold` robust standard deviations
    from the median. A signal that is null because of a missing field contributes 0.
    """
    bins = {
        name: F.round(F.asinh(F.col(name) / _MIN_CHANGE) * _BINS_PER_UNIT).cast("int")
        for name in SIGNALS
    }
    binned = stage_to_scratch(
        anomaly_signals(snapshots).withColumns(bins), "anomaly-signals"
    )
    histograms = defaultdict(dict)
    non_null_bins = binned.unpivot([], SIGNALS, "signal", "bin").dropna()
    for signal, bin_id, count in (
        non_null_bins.groupBy("signal", "bin").count().collect()
    ):
        histograms[signal][bin_id] = count
    lookups = [_fit_signal_lookup(name, histograms[name] or {0: 1}) for name in SIGNALS]

    scores = F.col("scores")
    # A jump in one field also affects the cross-field signals, so report the jump as the cause.
    has_jump = (
        F.greatest(
            *(lookup.deviations for lookup in lookups[: len(_JUMP_SIGNAL_COLUMNS)])
        )
        > threshold
    )
    candidate_scores = F.when(
        has_jump, F.slice(scores, 1, len(_JUMP_SIGNAL_COLUMNS))
    ).otherwise(scores)
    top_position = F.array_position(
        candidate_scores, F.array_max(candidate_scores)
    ).cast("int")
    return binned.withColumn(
        "scores", F.array([lookup.score for lookup in lookups])
    ).select(
        *SNAPSHOT_KEY,
        sum(scores[index] for index in range(len(SIGNALS))).alias("anomaly_score"),
        F.element_at(F.lit(list(SIGNALS)), top_position).alias("main_signal"),
        (F.greatest(*(lookup.deviations for lookup in lookups)) > threshold).alias(
            "is_anomaly"
        ),
    )


def anomaly_signals(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's raw signals. All use logarithms, so they are scale-invariant."""
    # Add 1 before taking logs: zero is a valid volume, unlike a zero price, cap, supply or rank.
    adjusted = snapshots.withColumn("volume_24h", F.col("volume_24h") + 1)
    fields = list(_JUMP_SIGNAL_COLUMNS.values())
    log_value = {name: F.col(f"log_{name}") for name in fields}
    change = {name: F.col(f"step_{name}") for name in fields}
    with_changes = adjusted.withColumns(
        {f"log_{name}": F.ln(name) for name in fields}
    ).withColumns(
        {
            f"step_{n}": F.abs(
                log_value[n] - F.lag(log_value[n]).over(coin_time_window())
            )
            for n in fields
        }
    )

    def compute_jump(name: str) -> Column:
        min_adjacent_change = F.least(
            change[name], F.lead(change[name]).over(coin_time_window())
        )
        # Use the geometric mean, which is robust to the jumps themselves.
        typical_change = F.exp(
            F.avg(F.ln(change[name] + _MIN_CHANGE)).over(full_history_window())
        )
        return F.when(F.col(name) <= 0, _IMPOSSIBLE_JUMP).otherwise(
            min_adjacent_change / typical_change
        )

    log_implied_cap = log_value["price_usd"] + log_value["circulating_supply"]
    return with_changes.select(
        *SNAPSHOT_KEY,
        *(
            compute_jump(name).alias(signal)
            for signal, name in _JUMP_SIGNAL_COLUMNS.items()
        ),
        (log_value["market_cap"] - log_implied_cap).alias("cap_mismatch"),
        (log_value["volume_24h"] - log_value["market_cap"]).alias("turnover"),
    )


def _fit_signal_lookup(signal: str, histogram: dict[int, int]) -> _SignalLookup:
    """Build a signal's per-bin lookups, using quantiles for an outlier-robust centre and scale."""
    min_bin = min(histogram)
    bin_ids = np.arange(min_bin, max(histogram) + 1)
    probs = np.array([histogram.get(bin_id, 0) for bin_id in bin_ids]) / sum(
        histogram.values()
    )
    values = np.sinh(bin_ids / _BINS_PER_UNIT) * _MIN_CHANGE

    low, median, high = values[np.searchsorted(np.cumsum(probs), _QUANTILES)]
    min_stddev = 1.0 if signal in _JUMP_SIGNAL_COLUMNS else _MIN_CHANGE
    deviations = abs(values - median) / max(
        (high - low) / _QUANTILE_RANGE_STDDEVS, min_stddev
    )
    tail_probs = np.array(
        [probs[deviations >= deviation].sum() for deviation in deviations]
    )
    scores = abs(np.log(tail_probs)) * np.log1p((deviations / _NOISE_STDDEVS) ** 2)

    def lookup_by_bin(table: np.ndarray) -> Column:
        return F.zeroifnull(array_literal(table, "double")[F.col(signal) - min_bin])

    return _SignalLookup(lookup_by_bin(deviations), lookup_by_bin(scores))
