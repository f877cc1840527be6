"""Daily turnover baselines, computed by iterative sigma clipping.

Clipping often takes twenty or more iterations, and scanning the fact table for each would be slow.
It therefore runs on a daily histogram whose bins store their exact moments, min and max. The result
is exact unless a clipping threshold falls between a bin's min and max. Such bins are refined by
another scan until none remain; each scan makes them about a thousand times finer.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.times import day_of
from coinassay.functions.turnover import log_turnover
from coinassay.session import runs_in_tasks
from coinassay.sources.scratch import materialize, stage_to_scratch

# Gives a few thousand bins per day. The range of a double caps this regardless of row count.
BINS_PER_UNIT = 1024
# An inexact threshold shifts later ones slightly, so this many bins on each side are refined too.
_MARGIN_BINS = 4
# The shift is larger in a sparse tail, but tail bins with up to this many values are all cheap to
# refine.
_SPARSE_BIN_THRESHOLD = 32

_CLIPPED_STATS_SCHEMA = "day date, n_values long, n_kept long, mean double, spread double, doubtful array<double>"


def turnover_baseline(
    snapshots: DataFrame, deviations: float = 3.0, bins_per_unit: int = BINS_PER_UNIT
) -> DataFrame:
    """Compute each day's typical turnover and the upper bound of its normal range.

    Log turnovers more than `deviations` standard deviations from the day's mean are discarded
    iteratively, so that wash trading cannot widen the range used to detect it.
    """
    x = F.col("x")
    volume = F.col("volume_24h")
    market_cap = F.col("market_cap")
    log_turnovers = (
        snapshots.where((volume > 0) & (market_cap > 0))
        .select(day_of(F.col("snapshot_timestamp")), log_turnover(volume, market_cap))
        .toDF("day", "x")
        .withColumn("cell", F.floor(x * bins_per_unit))
    )
    bins = materialize(_build_histogram(log_turnovers))
    while True:
        daily_stats = materialize(
            bins.groupBy("day").applyInPandas(
                lambda day_bins: _sigma_clip_histogram(day_bins, deviations),
                _CLIPPED_STATS_SCHEMA,
            )
        )
        bins_to_refine = daily_stats.select("day", F.explode("doubtful").alias("low"))
        if bins_to_refine.isEmpty():
            break
        bins = materialize(
            _refine_bins(bins, bins_to_refine, log_turnovers, bins_per_unit)
        )
    return daily_stats.select(
        "day",
        "n_values",
        "n_kept",
        F.exp("mean").alias("typical_turnover"),
        F.exp(F.col("mean") + deviations * F.col("spread")).alias("upper_turnover"),
    )


def _build_histogram(values: DataFrame, *sub_bin_keys: Column) -> DataFrame:
    aggregates = {
        "n": F.count("x"),
        "mean": F.avg("x"),
        "variance": F.var_pop("x"),
        "low": F.min("x"),
        "high": F.max("x"),
    }
    bins = values.groupBy("day", "cell", *sub_bin_keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return bins.select("day", "cell", *aggregates)


def _refine_bins(
    bins: DataFrame, bins_to_refine: DataFrame, values: DataFrame, num_sub_bins: int
) -> DataFrame:
    """Return `bins` with each bin in `bins_to_refine` replaced by finer sub-bins."""
    x = F.col("x")
    start = F.col("start")
    end = F.col("end")
    selected_bins = bins.join(bins_to_refine, ["day", "low"], "left_semi").select(
        "day", "cell", "low", "high"
    )
    # Staging the table gives Spark its size, so it can use a broadcast join if the table is small.
    bin_ranges = stage_to_scratch(
        selected_bins.toDF("day", "cell", "start", "end"), "doubtful-bins"
    )
    values_in_range = values.join(bin_ranges, ["day", "cell"]).where(
        x.between(start, end)
    )
    sub_bins = _build_histogram(
        values_in_range, start, F.floor((x - start) / (end - start) * num_sub_bins)
    )
    return bins.join(bins_to_refine, ["day", "low"], "left_anti").unionByName(sub_bins)


@runs_in_tasks
def _sigma_clip_histogram(bins: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Sigma-clip one day's histogram.

    The `doubtful` output column lists the lower bounds of the bins that need refinement because
    they straddle a clipping threshold or lie near one.
    """
    sorted_bins = bins.sort_values("low")
    counts, means, variances, lows, highs = (
        sorted_bins[name].to_numpy()
        for name in ("n", "mean", "variance", "low", "high")
    )
    is_inlier = np.ones(len(counts), dtype=bool)
    straddles_threshold = np.zeros(len(counts), dtype=bool)
    while True:
        mean = np.average(means, weights=counts * is_inlier)
        stddev = np.sqrt(
            np.average(variances + (means - mean) ** 2, weights=counts * is_inlier)
        )
        if lows[is_inlier][0] == highs[is_inlier][-1]:
            mean, stddev = lows[is_inlier][0], 0.0
            break
        threshold = deviations * stddev
        is_outlier = is_inlier & (
            (lows - mean > threshold) | (mean - highs > threshold)
        )
        straddles_threshold |= (
            is_inlier
            & ~is_outlier
            & ((highs - mean > threshold) | (mean - lows > threshold))
        )
        if not is_outlier.any():
            break
        is_inlier &= ~is_outlier

    near_threshold = (
        np.convolve(straddles_threshold, np.ones(2 * _MARGIN_BINS + 1))[
            _MARGIN_BINS:-_MARGIN_BINS
        ]
        > 0
    )
    in_sparse_tail = (counts <= _SPARSE_BIN_THRESHOLD) & (
        abs(means - mean) > (deviations - 1) * stddev
    )
    needs_refinement = (
        straddles_threshold.any() & (near_threshold | in_sparse_tail) & (lows < highs)
    )
    row = (
        bins["day"].iloc[0],
        counts.sum(),
        counts[is_inlier].sum(),
        mean,
        stddev,
        lows[needs_refinement],
    )
    return pd.DataFrame([row])
