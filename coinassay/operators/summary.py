"""A per-coin summary of the full history that is updated incrementally, without rescanning it.

Each coin's row holds mergeable statistics and a bitmap of the hours already counted. New
snapshots are checked against the bitmap, so applying a batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from coinassay.functions.times import hour_bitmask, hour_bitmap_index
from coinassay.schemas import LONG, DOUBLE, STRING, TIMESTAMP_NTZ, build_schema

SUMMARY_SCHEMA = build_schema(
    coin_id=STRING,
    n_snapshots=LONG,
    n_added=LONG,
    first_snapshot=TIMESTAMP_NTZ,
    last_snapshot=TIMESTAMP_NTZ,
    min_price=DOUBLE,
    max_price=DOUBLE,
    price_sum=DOUBLE,
    latest_price=DOUBLE,
    hours=MapType(LONG, LONG),
)


def summarize_history(snapshots: DataFrame) -> DataFrame:
    """Build the initial summary, with `n_added` set to 0."""
    return _summarize(snapshots).withColumn("n_added", F.lit(0))


def update_summary(summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge uncounted snapshots into `summary`. `snapshots` must be unique per coin and hour."""
    timestamp = F.col("snapshot_timestamp")
    counted_bits = F.coalesce(
        F.try_element_at("hours", hour_bitmap_index(timestamp)), F.lit(0)
    )
    new_snapshots = snapshots.join(
        summary.select("coin_id", "hours"), "coin_id", "left"
    ).filter(counted_bits.bitwiseAND(hour_bitmask(timestamp)) == 0)
    batch_summary = _summarize(new_snapshots).withColumn(
        "n_added", F.col("n_snapshots")
    )
    # Each coin has at most two rows here, so `first` and `last` cover all of its bitmaps.
    bitmap = F.map_zip_with(
        F.first("hours"),
        F.last("hours"),
        lambda _, a, b: F.coalesce(a.bitwiseOR(b), a, b),
    )
    grouped = summary.unionByName(batch_summary).groupBy("coin_id")
    return grouped.agg(
        *_merged_statistics(), F.sum("n_added").alias("n_added"), bitmap.alias("hours")
    )


def summary_statistics(summary: DataFrame) -> DataFrame:
    """Return the user-facing statistics. `n_added` counts snapshots since the initial summary."""
    return summary.select(
        "coin_id",
        "n_snapshots",
        "n_added",
        "first_snapshot",
        "last_snapshot",
        "min_price",
        "max_price",
        (F.col("price_sum") / F.col("n_snapshots")).alias("avg_price"),
        "latest_price",
    )


def _summarize(snapshots: DataFrame) -> DataFrame:
    """Aggregate by coin and 64-hour bitmap word, then roll up to one row per coin."""
    timestamp = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    word_stats = snapshots.groupBy(
        "coin_id", hour_bitmap_index(timestamp).alias("word")
    ).agg(
        F.count("*").alias("n_snapshots"),
        F.min(timestamp).alias("first_snapshot"),
        F.max(timestamp).alias("last_snapshot"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).alias("price_sum"),
        F.max_by(price, timestamp).alias("latest_price"),
        F.bit_or(hour_bitmask(timestamp)).alias("bits"),
    )
    bitmap = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return word_stats.groupBy("coin_id").agg(
        *_merged_statistics(), bitmap.alias("hours")
    )


def _merged_statistics() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("n_snapshots", "price_sum")),
        *(F.min(name).alias(name) for name in ("first_snapshot", "min_price")),
        *(F.max(name).alias(name) for name in ("last_snapshot", "max_price")),
        F.max_by("latest_price", "last_snapshot").alias("latest_price"),
    ]
