"""Raw feed checks for what the store does not retain: renames, conflicting quotes and price jumps.

The feed can be heavily skewed by coin, so no operator here sends a whole hot key to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.functions.numbers import is_price_jump
from coinassay.operators.records import FEED_ORDER, select_coin_columns
from coinassay.operators.timelines import HOT_KEY_ROWS, Timeline, apply_timeline_windows
from coinassay.schemas import IDENTITY_COLS, SNAPSHOT_KEY


def identity_history(
    clean_records: DataFrame, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol, name and image."""
    records = select_coin_columns(clean_records, *FEED_ORDER)
    return apply_timeline_windows(
        records, "coin_id", FEED_ORDER, _identity_versions, busy_rows
    )


def conflicting_quotes(clean_records: DataFrame) -> DataFrame:
    """Find (coin, hour) keys with conflicting prices in the feed. The store keeps the first."""
    price = F.col("price_usd")
    arrival_order = F.struct(*FEED_ORDER)
    min_price = F.col("min_price")
    max_price = F.col("max_price")
    first_price = F.col("first_price")
    return (
        clean_records.select(*SNAPSHOT_KEY, *FEED_ORDER, price)
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_quotes"),
            F.min_by(price, arrival_order).alias("first_price"),
            F.max_by(price, arrival_order).alias("last_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
        .filter(min_price < max_price)
        .withColumn(
            "spread_pct",
            F.when(first_price > 0, (max_price - min_price) / first_price * 100),
        )
    )


def price_jumps(
    clean_records: DataFrame,
    snapshots: DataFrame,
    factor: float = 2.0,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Find records whose price differs from the previous price by a ratio of more than `factor`.

    The previous price may come from a stored snapshot or another record. Snapshots have a null
    `ingest_seq`, so they sort before records with the same timestamp.
    """
    stored_prices = snapshots.select(
        "coin_id", F.col("snapshot_timestamp").alias("fetched_at"), "price_usd"
    )
    prices = clean_records.select("coin_id", *FEED_ORDER, "price_usd").unionByName(
        stored_prices, allowMissingColumns=True
    )
    price = F.col("price_usd")
    previous_price = F.col("previous.price_usd")

    def detect_jumps(timeline: Timeline, df: DataFrame) -> DataFrame:
        return (
            timeline.with_neighbours(df, F.struct("fetched_at", price), price)
            .filter(
                F.col("ingest_seq").isNotNull()
                & is_price_jump(price, previous_price, factor)
            )
            .select(
                "ingest_seq",
                "coin_id",
                "fetched_at",
                price.alias("current_price"),
                F.col("previous.fetched_at").alias("previous_at"),
                previous_price.alias("previous_price"),
                (price / previous_price).alias("price_ratio"),
            )
        )

    return apply_timeline_windows(
        prices, "coin_id", FEED_ORDER, detect_jumps, busy_rows
    )


def _identity_versions(timeline: Timeline, records: DataFrame) -> DataFrame:
    identity = F.struct(*IDENTITY_COLS)
    changes_df = (
        timeline.with_neighbours(records, identity, F.col("fetched_at"))
        .withColumn("is_new", ~identity.eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    versions = timeline.per_group(
        timeline.with_running_count(changes_df, "version", F.col("is_new")),
        ["version", *IDENTITY_COLS],
        valid_from=(F.min, F.col("fetched_at")),
        valid_to=(F.max, F.col("following")),
        n_records=(F.sum, F.lit(1)),
        is_replaced=(F.min, F.col("following").isNotNull()),
    )
    valid_to = F.when(F.col("is_replaced"), F.col("valid_to"))
    return versions.withColumn("valid_to", valid_to).drop("is_replaced")
