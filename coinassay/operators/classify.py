"""Coin classification: Tier 1 from a regulator's list, and Tier S from price stability.

Labels are upserted into the stored ones and never deleted, so a stablecoin whose price has
collapsed raises the depeg flag instead of silently losing its tier.
"""

from collections.abc import Sequence
from datetime import datetime
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_REGULATED_COINS, DEFAULT_RULES, Rules
from coinassay.functions.display import stability_note
from coinassay.functions.peg import holds_peg, is_near_peg
from coinassay.functions.tiers import REGULATED, STABLECOIN, tier_or_default
from coinassay.functions.times import timestamp_literal
from coinassay.operators.merge import upsert

# The classification source and note stored with each kind of label.
REGULATED_SOURCE = "SEC/CFTC Release 33-11412"
REGULATED_NOTE = "Classified as digital commodity, March 17 2026"
DETECTED_SOURCE = "Auto-detected: price stability over 24h"


def build_regulated_df(
    spark: SparkSession, ids: Sequence[str] = DEFAULT_REGULATED_COINS
) -> DataFrame:
    """Build a DataFrame of regulated coin ids, for callers that do not maintain such a table."""
    distinct_ids = F.array_distinct(F.lit(list(ids)).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(
        F.explode(distinct_ids).alias("coin_id")
    )


def recent_snapshots(
    snapshots: DataFrame, n: int = DEFAULT_RULES.stable_window
) -> DataFrame:
    """Return each coin's `n` most recent prices, regardless of age; `rn` is 1 for the latest.

    Spark also applies the limit before the shuffle, so older history is scanned but not shuffled.
    If a stream delivers a snapshot twice, both duplicates get the same `rn`.
    """
    recency_window = Window.partitionBy("coin_id").orderBy(F.desc("snapshot_timestamp"))
    ranked_df = snapshots.select(
        "coin_id",
        "snapshot_timestamp",
        "price_usd",
        F.dense_rank().over(recency_window).alias("rn"),
    )
    return ranked_df.filter(F.col("rn") <= n)


def price_stability(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute price statistics and an `is_stable` flag over each coin's most recent snapshots."""
    return (
        recent_snapshots(snapshots, rules.stable_window)
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.avg("price_usd").alias("avg_price"),
            F.min_by("price_usd", "rn").alias("latest_price"),
        )
        .withColumn("is_stable", _is_stable(rules))
    )


def detect_stablecoins(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the coins whose most recent prices hold the peg, with their price statistics.

    A single out-of-band price in the window disqualifies a coin, so only its latest such price
    matters. The others, which are most of the table, are dropped by aggregating before the sort.
    """
    snapshot_ts = F.col("snapshot_timestamp")
    price = F.col("price_usd")
    pruned_df = snapshots.groupBy(
        "coin_id", F.when(is_near_peg(price, rules), snapshot_ts)
    ).agg(
        F.max(snapshot_ts).alias("snapshot_timestamp"),
        F.max_by(price, snapshot_ts).alias("price_usd"),
    )
    return (
        price_stability(pruned_df, rules)
        .filter("is_stable")
        .drop("is_stable", "latest_price")
    )


def price_windows(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Collect each coin's recent snapshots into a `prices` array, for incremental detection."""
    price_point = F.struct("snapshot_timestamp", "price_usd")
    recent_df = recent_snapshots(snapshots, rules.stable_window)
    return recent_df.groupBy("coin_id").agg(F.collect_set(price_point).alias("prices"))


def merge_price_windows(
    windows: DataFrame, incoming: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge two `price_windows` results, keeping the most recent prices for each coin."""

    def merge_latest_prices(existing_row: Column, incoming_row: Column) -> Column:
        merged_prices = F.sort_array(
            F.array_union(existing_row["prices"], incoming_row["prices"]), asc=False
        )
        return F.struct(F.slice(merged_prices, 1, rules.stable_window).alias("prices"))

    return upsert(windows, incoming, ["coin_id"], merge_latest_prices)


def evaluate_price_windows(
    windows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add price statistics and an `is_stable` flag to the output of `price_windows`."""
    prices = F.col("prices.price_usd")
    window_stats = {
        "n_snapshots": F.size(prices).cast("long"),
        "latest_snapshot": F.array_max("prices.snapshot_timestamp"),
        "min_price": F.array_min(prices),
        "max_price": F.array_max(prices),
        "avg_price": F.reduce(prices, F.lit(0.0), add) / F.size(prices),
    }
    return windows.withColumns(window_stats).withColumn("is_stable", _is_stable(rules))


def seed_regulated(
    labels: DataFrame, regulated: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert a Tier 1 label for every regulated coin, overwriting any existing label."""
    regulated_labels = _to_label_rows(
        regulated, REGULATED, REGULATED_SOURCE, F.lit(REGULATED_NOTE), as_of
    )
    return upsert(labels, regulated_labels, ["coin_id"])


def merge_stablecoins(
    labels: DataFrame, detected: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert a Tier S label for every detected coin, unless it is already Tier 1."""
    note = stability_note(
        *map(F.col, ("avg_price", "min_price", "max_price", "n_snapshots"))
    )
    stablecoin_labels = _to_label_rows(
        detected, STABLECOIN, DETECTED_SOURCE, note, as_of
    )

    def preserve_regulated(existing_row: Column, incoming_row: Column) -> Column:
        return F.when(existing_row["tier"] == REGULATED, existing_row).otherwise(
            incoming_row
        )

    return upsert(labels, stablecoin_labels, ["coin_id"], preserve_regulated)


def stablecoin_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of the coins labelled as stablecoins."""
    return labels.filter(F.col("tier") == STABLECOIN).select("coin_id")


def label_disagreements(
    snapshots: DataFrame,
    labels: DataFrame,
    regulated: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the coins whose stored tier differs from the tier recomputed from scratch."""
    recomputed_tier = F.when(F.col("is_regulated"), REGULATED).when(
        F.col("is_stable"), STABLECOIN
    )
    return (
        labels.join(
            regulated.withColumn("is_regulated", F.lit(True)), "coin_id", "full"
        )
        .join(price_stability(snapshots, rules), "coin_id", "full")
        .select(
            "coin_id",
            tier_or_default(F.col("tier")).alias("stored_tier"),
            tier_or_default(recomputed_tier).alias("fresh_tier"),
            "latest_price",
        )
        .filter(F.col("stored_tier") != F.col("fresh_tier"))
    )


def _is_stable(rules: Rules) -> Column:
    return holds_peg(
        *map(F.col, ("n_snapshots", "min_price", "max_price", "avg_price")), rules
    )


def _to_label_rows(
    coins: DataFrame, tier: str, source: str, note: Column, as_of: datetime
) -> DataFrame:
    return coins.select(
        "coin_id",
        F.lit(tier).alias("tier"),
        F.lit(source).alias("classification_source"),
        timestamp_literal(as_of).alias("classified_at"),
        note.alias("notes"),
    )
