"""Window specs over snapshots, partitioned by coin.

The store holds at most one snapshot per coin and hour, so each window partition has at most 8,784
rows per year of history, regardless of table size or polling frequency.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from coinassay.functions.times import add_hours, hour_number


def coin_time_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by ascending snapshot time."""
    return Window.partitionBy("coin_id").orderBy("snapshot_timestamp")


def full_history_window() -> WindowSpec:
    """Return an unbounded window per coin. It is ordered to reuse the other windows' sort."""
    return coin_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cumulative_window() -> WindowSpec:
    """Return a window from the coin's first snapshot through the current row."""
    return coin_time_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_rows_window(n_rows: int) -> WindowSpec:
    """Return a window of `n_rows` snapshots ending at the current row, regardless of their age."""
    return coin_time_window().rowsBetween(1 - n_rows, Window.currentRow)


def hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window from `start` to `end` hours after the current row, inclusive."""
    epoch_hour = hour_number(F.col("snapshot_timestamp"))
    return Window.partitionBy("coin_id").orderBy(epoch_hour).rangeBetween(start, end)


def price_hours_ago(hours: int) -> Column:
    """Return the coin's price exactly `hours` hours earlier, or null if that hour is missing."""
    if hours > 1:
        return F.max("price_usd").over(hour_range_window(-hours, -hours))
    # A one-hour offset can only match the previous row, so use lag to reuse the other windows' sort.
    snapshot_ts = F.col("snapshot_timestamp")
    is_adjacent = F.lag(snapshot_ts).over(coin_time_window()) == add_hours(
        snapshot_ts, -1
    )
    return F.when(is_adjacent, F.lag("price_usd").over(coin_time_window()))
