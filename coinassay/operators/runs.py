"""Reports on the ingest run log. Any status other than `success` counts as a failure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.functions.numbers import total
from coinassay.functions.times import day_of, hour_number, hour_start, snapshot_hour
from coinassay.schemas import SUCCESS


def run_health(runs: DataFrame) -> DataFrame:
    """Return daily run, failure and row counts, exact p50/p95 durations and the top error type.

    Runs are pre-aggregated by duration. Durations have two decimal places, so the exact
    percentiles' memory use per day is bounded by the longest run, not by the number of runs.
    """
    day = day_of(F.col("run_at")).alias("day")
    duration_counts = runs.groupBy(day, "duration_seconds").agg(
        F.count("*").alias("n_runs"),
        F.count_if(~_is_successful_run()).alias("n_failed"),
        F.sum("rows_inserted").alias("rows_inserted"),
    )
    daily_stats = duration_counts.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("n_runs", "n_failed", "rows_inserted")),
        F.percentile("duration_seconds", 0.5, F.col("n_runs")).alias("median_seconds"),
        F.percentile("duration_seconds", 0.95, F.col("n_runs")).alias("p95_seconds"),
    )
    error_sort_key = F.struct(-F.col("count"), "error_type")
    top_errors = (
        runs.filter(~_is_successful_run() & F.col("error_message").isNotNull())
        .groupBy(day, F.substring_index("error_message", ":", 1).alias("error_type"))
        .count()
        .groupBy("day")
        .agg(F.min_by("error_type", error_sort_key).alias("top_error_type"))
    )
    return daily_stats.join(top_errors, "day", "left")


def run_reconciliation(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile hourly row counts logged by successful runs against the stored snapshots."""
    logged_counts = runs.groupBy(
        snapshot_hour(F.col("run_at")).alias("snapshot_timestamp")
    ).agg(
        F.count("*").alias("n_runs"),
        F.sum(F.when(_is_successful_run(), F.col("rows_inserted"))).alias(
            "logged_rows"
        ),
    )
    stored_counts = snapshots.groupBy("snapshot_timestamp").agg(
        F.count("*").alias("stored_rows")
    )
    return (
        logged_counts.join(stored_counts, "snapshot_timestamp", "full")
        .fillna(0)
        .withColumn("difference", F.col("stored_rows") - F.col("logged_rows"))
    )


def ingest_outages(runs: DataFrame) -> DataFrame:
    """Find ranges of hours with no successful run, between the first and last logged runs.

    The first aggregation leaves one row per logged hour. Outages are derived from the gaps
    between those hours, so an outlier timestamp adds no extra cost.
    """
    hour, is_up = F.col("hour"), F.col("is_up")
    hourly_runs = runs.groupBy(hour_number(F.col("run_at")).alias("hour")).agg(
        F.count("*").alias("n_runs"), F.bool_or(_is_successful_run()).alias("is_up")
    )
    hour_window = Window.orderBy(hour)
    # Gaps and islands: each `stretch` spans a successful hour and all hours before the next one.
    intervals = hourly_runs.select(
        F.count_if(is_up).over(hour_window).alias("stretch"),
        F.when(is_up, hour + 1).otherwise(hour).alias("first"),
        F.coalesce(F.lead(hour).over(hour_window) - 1, hour).alias("last"),
        F.when(~is_up, F.col("n_runs")).alias("n_failed"),
    )
    n_hours = F.max("last") - F.min("first") + 1
    outages = intervals.groupBy("stretch").agg(
        hour_start(F.min("first")).alias("first_hour"),
        hour_start(F.max("last")).alias("last_hour"),
        n_hours.alias("n_hours"),
        total("n_failed").alias("failed_runs"),
        (n_hours - F.count("n_failed")).alias("silent_hours"),
    )
    return outages.filter(F.col("n_hours") > 0).drop("stretch")


def _is_successful_run() -> Column:
    return F.col("status") == SUCCESS
