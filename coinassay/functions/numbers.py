"""Numeric helpers shared by reports and data quality checks."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum relative error allowed between the reported market cap and price * supply.
CAP_TOLERANCE = 0.05


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a large array literal from JSON, since `F.lit` makes one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def share_pct(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if the denominator is 0."""
    return F.when(denominator != 0, numerator / denominator * 100).otherwise(0.0)


def market_cap_relative_error(
    price: Column, supply: Column, market_cap: Column
) -> Column:
    """Return the relative error of price * supply against `market_cap`; null unless that is > 0."""
    return F.when(market_cap > 0, F.abs(price * supply - market_cap) / market_cap)


def is_price_jump(price: Column, level: Column, factor: float) -> Column:
    """Return whether a price is more than `factor` times above or below a positive `level`."""
    return (level > 0) & ((price > level * factor) | (price < level / factor))
