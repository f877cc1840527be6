"""Display formatting for labels, notes and amounts. Null amounts return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9
TRILLION = 1e12


def coin_label(rank: Column, name: Column, symbol: Column) -> Column:
    """Format a coin label such as `#1 Bitcoin (BTC)`. Returns null if any input is null."""
    return F.concat(
        F.lit("#"),
        rank.cast("string"),
        F.lit(" "),
        name,
        F.lit(" ("),
        symbol,
        F.lit(")"),
    )


def stability_note(mean: Column, low: Column, high: Column, count: Column) -> Column:
    """Format the price statistics stored as evidence for a stablecoin label."""
    return F.format_string(
        "Avg $%.4f, range [%.4f, %.4f], %d snapshots", mean, low, high, count
    )


def trillions_text(dollars: Column) -> Column:
    """Format a dollar amount in trillions, e.g. `$2.41T`."""
    return _format_or_null("$%.2fT", dollars / TRILLION)


def billions_text(dollars: Column) -> Column:
    """Format a dollar amount in billions, e.g. `$98.3B`."""
    return _format_or_null("$%.1fB", dollars / BILLION)


def price_text(price: Column, separators: bool = False) -> Column:
    """`$51791.2000`, or `$51,791.2000` with `separators`."""
    return _format_or_null("$%,.4f" if separators else "$%.4f", price)


def percent_text(percent: Column, decimals: int = 1) -> Column:
    """Format a percentage, e.g. `54.2%`."""
    return _format_or_null(f"%.{decimals}f%%", percent)


def _format_or_null(pattern: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string(pattern, value))
