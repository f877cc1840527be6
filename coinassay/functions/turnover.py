"""Column expressions for turnover, the ratio of daily trading volume to market cap."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def turnover_ratio(volume: Column, cap: Column) -> Column:
    """Return volume / market cap, or null unless the market cap is positive."""
    return F.when(cap > 0, volume / cap)


def audit_turnover(volume: Column, cap: Column) -> Column:
    """Return turnover for audit reports: 0 for a null or zero cap, negative for a negative cap."""
    return F.when(cap != 0, volume / cap).otherwise(0.0)


def log_turnover(volume: Column, cap: Column) -> Column:
    """Return the natural log of turnover, or null unless volume and market cap are positive."""
    log_ratio = F.ln(turnover_ratio(volume, cap))
    # Fall back to the less precise difference of logarithms when the ratio overflows.
    return F.when(log_ratio < math.inf, log_ratio).otherwise(F.ln(volume) - F.ln(cap))


def turnover_exceeds(volume: Column, cap: Column, threshold: float = 1.0) -> Column:
    """Return whether the market cap is positive and volume exceeds `threshold` times the cap."""
    return (cap > 0) & (volume > cap * threshold)
