"""Live feed monitoring: the invalid record rate, and listing sessions that show coin dropouts.

Neither stream uses a watermark, so late records are never dropped. State stays small without one:
four windows per day, and one row per listing session of each coin.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinassay.functions.times import hour_number
from coinassay.operators.records import clean_records, is_valid
from coinassay.streaming.sinks import StreamRunner

PAUSE_HOURS = 25


def feed_quality(
    records: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Count fetched, dropped and missing-volume records over sliding windows of fetch time."""
    return (
        records.groupBy(F.window("fetched_at", duration, slide))
        .agg(
            F.count("*").alias("fetched"),
            F.count_if(~is_valid()).alias("dropped"),
            F.count_if(is_valid() & F.col("total_volume").isNull()).alias(
                "missing_volume"
            ),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "fetched",
            "dropped",
            "missing_volume",
            (F.col("dropped") / F.col("fetched")).alias("dropped_share"),
        )
    )


def start_feed_quality(
    records: DataFrame, folder: str, run: StreamRunner
) -> StreamingQuery:
    """Start a query that keeps the `feed_quality` table in `folder` up to date."""
    return run.rewrite(feed_quality(records), folder)


def sightings(records: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Pre-aggregate valid records into partial sessions to shrink hot keys before the shuffle.

    Each time bucket is `pause_hours` long, too short to contain a session gap.
    """
    time_bucket = F.floor(hour_number(F.col("fetched_at")) / pause_hours).alias(
        "stretch"
    )
    return (
        clean_records(records)
        .groupBy("coin_id", time_bucket)
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("n_records"),
        )
        .drop("stretch")
    )


def join_spells(
    known: DataFrame, new: DataFrame, pause_hours: int = PAUSE_HOURS
) -> DataFrame:
    """Merge each coin's existing and new sessions that are at most `pause_hours` apart."""
    coin_window = Window.partitionBy("coin_id").orderBy("first_fetched_at")
    max_prev_end = F.max("last_fetched_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_fetched_at") > max_prev_end + timedelta(
        hours=pause_hours
    )
    return (
        known.unionByName(new)
        .withColumn("after_pause", is_new_session)
        .withColumn("spell", F.count_if("after_pause").over(coin_window))
        .groupBy("coin_id", "spell")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("n_records").alias("n_records"),
        )
        .drop("spell")
    )


def start_listing_sessions(
    records: DataFrame, folder: str, run: StreamRunner
) -> StreamingQuery:
    """Start a query that maintains a table of each coin's listing sessions in `folder`.

    The table also serves as the stream's state. A late record may merge two existing sessions.
    """
    return run.merge_into(records, folder, join_spells, reduce=sightings)
