"""Date and time helpers for timezone-naive UTC timestamps.

`date_trunc`, `timestamp_diff` and `date_format` convert through the session time zone, which
shifts hours around daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400
HOURS_PER_WORD = 64


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def as_of_sql(as_of: datetime | None) -> str:
    """Return a SQL expression for `as_of`, defaulting to the UTC time at query execution."""
    if as_of:
        return f"TIMESTAMP_NTZ '{to_naive_utc(as_of)}'"
    return f"timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '{EPOCH}')"


def lookback_start(as_of: datetime, days: int) -> datetime:
    """Return the time `days` days before `as_of`."""
    return as_of - timedelta(days=days)


def day_of(time: Column) -> Column:
    """Return the date of a timestamp."""
    return time.cast("date")


def hour_number(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for range frames and gap calculations."""
    return F.unix_date(day_of(time)).cast("long") * HOURS_PER_DAY + F.hour(time)


def hour_bitmap_index(time: Column) -> Column:
    """Return the index of the 64-bit word that holds a timestamp's hour in an hour bitmap."""
    return F.floor(hour_number(time) / HOURS_PER_WORD)


def hour_bitmask(time: Column) -> Column:
    """Return the bitmask for a timestamp's hour within the word at `hour_bitmap_index`."""
    bit_offset = F.pmod(hour_number(time), F.lit(HOURS_PER_WORD)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def day_bitmask(day: Column) -> Column:
    """Return the bitmask for a date in an approximate day bitmap. Dates collide every 64 days."""
    return F.call_function("shiftleft", F.expr("1L"), F.unix_date(day))


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), time)


def hour_start(number: Column) -> Column:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return add_hours(timestamp_literal(EPOCH), number)


def snapshot_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(day_of(time).cast("timestamp_ntz"), F.hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double")


def age_days(time: Column, clock: Column) -> Column:
    """Return fractional days from `time` to `clock`; negative if `time` is later."""
    return seconds_between(time, clock) / SECONDS_PER_DAY


def timestamp_text(time: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`."""
    return F.substring_index(time.cast("string"), ".", 1)
