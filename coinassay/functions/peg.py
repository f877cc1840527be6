"""Column expressions for deviation from the dollar peg.

Thresholds are compared in double precision. Due to floating-point rounding, 0.97 and 1.03 are both
slightly more than 0.03 from 1.0 and therefore count as off-peg.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules


def peg_distance(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the absolute distance from the peg, in dollars."""
    return F.abs(price - rules.peg_price)


def peg_deviation_pct(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the signed deviation from the peg, as a percentage of the peg price."""
    return (price - rules.peg_price) / rules.peg_price * 100


def is_off_peg(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a price is more than `depeg_distance` from the peg."""
    return peg_distance(price, rules) > rules.depeg_distance


def is_near_peg(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a price is within the stablecoin price band."""
    return price.between(*rules.stable_price_band)


def peg_health(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a price as `Healthy`, `Drift` or `Off-peg`."""
    abs_deviation_pct = F.abs(peg_deviation_pct(price, rules))
    return (
        F.when(abs_deviation_pct > rules.off_peg_pct, "Off-peg")
        .when(abs_deviation_pct > rules.drift_pct, "Drift")
        .otherwise("Healthy")
    )


def holds_peg(
    count: Column,
    min_price: Column,
    max_price: Column,
    mean_price: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Return whether a price window's count, min, max and mean meet the stablecoin criteria."""
    return (
        (count >= rules.stable_min_snapshots)
        & is_near_peg(min_price, rules)
        & is_near_peg(max_price, rules)
        & mean_price.between(*rules.stable_mean_band)
    )
