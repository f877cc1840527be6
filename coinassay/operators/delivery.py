"""Provider delivery metrics, used to choose a retry budget and a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.times import hour_number, seconds_between
from coinassay.operators.payloads import ACCEPTED
from coinassay.operators.timelines import HOT_KEY_ROWS, Timeline, apply_timeline_windows
from coinassay.schemas import SNAPSHOT_KEY
from coinassay.sources.scratch import materialize

# Candidate watermark delays: 1 hour, 6 hours, 1 day, 3 days and 1 week.
LATENESS_HOURS = (1, 6, 24, 72, 168)


def retry_outcomes(validated_payloads: DataFrame) -> DataFrame:
    """Count, per attempt number, the runs that first succeeded or gave up on that attempt.

    `wait_seconds` is the mean time from the first attempt to this one, over the successful runs.
    """
    attempt = F.col("attempt")
    fetched_at = F.col("fetched_at")
    runs = validated_payloads.groupBy("run_id").agg(
        F.min(
            F.when(F.col("verdict") == ACCEPTED, F.struct(attempt, fetched_at))
        ).alias("rescue"),
        F.max(attempt).alias("last_attempt"),
        F.min(fetched_at).alias("started_at"),
    )
    wait_seconds = seconds_between(F.col("started_at"), F.col("rescue.fetched_at"))
    return runs.groupBy(
        F.coalesce("rescue.attempt", "last_attempt").alias("attempt")
    ).agg(
        F.count("rescue").alias("runs_rescued"),
        F.count_if(F.col("rescue").isNull()).alias("runs_given_up"),
        F.avg(wait_seconds).alias("wait_seconds"),
    )


def feed_lateness(
    clean_records: DataFrame,
    watermark_hours: Sequence[int] = LATENESS_HOURS,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Count the snapshots that a stream could drop as late under each of `watermark_hours`.

    A snapshot's lateness is the number of hours it lags the maximum event time seen when its first
    record arrived. Only first records can advance that maximum, so the input is deduplicated first.
    """
    first_arrivals = materialize(
        clean_records.groupBy(*SNAPSHOT_KEY)
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .select("ingest_seq", hour_number(F.col("snapshot_timestamp")).alias("hour"))
    ).withColumn("feed", F.lit("whole"))

    def count_by_delay(timeline: Timeline, arrivals: DataFrame) -> DataFrame:
        running_max_df = timeline.with_running_max(arrivals, "frontier", F.col("hour"))
        return running_max_df.groupBy(
            (F.col("frontier") - F.col("hour")).alias("delay")
        ).count()

    delay_counts = apply_timeline_windows(
        first_arrivals, "feed", ["ingest_seq"], count_by_delay, busy_rows
    )
    late_count = F.sum(
        F.when(F.col("delay") >= F.col("lateness_hours"), F.col("count")).otherwise(0)
    )
    return (
        delay_counts.withColumn(
            "lateness_hours", F.explode(F.lit(sorted(set(watermark_hours))))
        )
        .groupBy("lateness_hours")
        .agg(
            late_count.alias("late_snapshots"),
            (late_count / F.sum("count")).alias("late_share"),
        )
    )
