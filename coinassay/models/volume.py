"""Regression of volume on market cap, to find coins that trade far above their expected volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.sources.scratch import materialize


def expected_volume_model(snapshots: DataFrame) -> DataFrame:
    """Regress log volume on log market cap and return each coin's `excess_factor` over the fit.

    A single scan computes per-coin means and central moments. The exact least-squares fit is
    derived from these by summing within-coin and between-coin variation. Each coin's mean residual
    follows from the same aggregates.
    """
    cap = F.col("market_cap")
    volume = F.col("volume_24h")
    coin_stats = materialize(
        snapshots.filter((cap > 0) & (volume > 0))
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.avg(F.ln(cap)).alias("x"),
            F.avg(F.ln(volume)).alias("y"),
            F.var_pop(F.ln(cap)).alias("variance"),
            F.covar_pop(F.ln(cap), F.ln(volume)).alias("covariance"),
            F.min(cap).alias("least_cap"),
            F.max(cap).alias("greatest_cap"),
        )
    )
    intercept, slope = (F.lit(value).cast("double") for value in _fit_line(coin_stats))
    return coin_stats.select(
        "coin_id",
        "n_snapshots",
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.exp(F.col("y") - intercept - slope * F.col("x")).alias("excess_factor"),
    )


def _fit_line(coin_stats: DataFrame) -> tuple[float | None, float | None]:
    """Return (intercept, slope), or (None, None) with fewer than two distinct market caps."""
    n = F.col("n_snapshots")
    x = F.col("x")
    y = F.col("y")
    has_distinct_caps, mean_x, mean_y = coin_stats.agg(
        F.min("least_cap") < F.max("greatest_cap"),
        F.sum(n * x) / F.sum(n),
        F.sum(n * y) / F.sum(n),
    ).first()
    if not has_distinct_caps:
        return None, None
    ss_xy = F.sum(n * (F.col("covariance") + (x - mean_x) * (y - mean_y)))
    ss_xx = F.sum(n * (F.col("variance") + (x - mean_x) ** 2))
    (slope,) = coin_stats.agg(F.try_divide(ss_xy, ss_xx)).first()
    return (None, None) if slope is None else (mean_y - slope * mean_x, slope)
