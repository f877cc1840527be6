"""Validate listing records and map them to the storage schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay import schemas
from coinassay.functions.text import normalize_symbol
from coinassay.functions.times import snapshot_hour

# Sort key that defines the processing order of parsed feed records.
FEED_ORDER = ("fetched_at", "ingest_seq")

_STORE_COLUMN_MAPPING = {
    "id": "coin_id",
    "image": "image_url",
    "current_price": "price_usd",
    "total_volume": "volume_24h",
    "price_change_percentage_24h": "price_change_pct_24h",
}


def has_id(coin_id: Column) -> Column:
    """Check that an id is neither null nor empty. Ids are not trimmed, so whitespace is valid."""
    return coin_id.isNotNull() & (coin_id != "")


def is_valid(record: Column | None = None) -> Column:
    """Check that the row, or the `record` struct, has an id, price and market cap. Never null."""
    get_field = F.col if record is None else record.getField
    price = get_field("current_price")
    market_cap = get_field("market_cap")
    return has_id(get_field("id")) & price.isNotNull() & market_cap.isNotNull()


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Return valid records with storage column names, normalized symbols and their fetch hour.

    Other columns, such as those that define arrival order, pass through unchanged.
    """
    return (
        raw_df.filter(is_valid())
        .withColumnsRenamed(_STORE_COLUMN_MAPPING)
        .withColumns(
            {
                "symbol": normalize_symbol(F.col("symbol")),
                "snapshot_timestamp": snapshot_hour(F.col("fetched_at")),
            }
        )
    )


def dropped_records(raw_df: DataFrame) -> DataFrame:
    """Return invalid records with all columns, plus a `reason` naming the first missing field."""
    reason = (
        F.when(~has_id(F.col("id")), "missing_id")
        .when(F.col("current_price").isNull(), "missing_price")
        .otherwise("missing_cap")
    )
    return raw_df.filter(~is_valid()).withColumn("reason", reason)


def select_coin_columns(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the coin id, identity columns and `extra_cols` from clean records."""
    return clean_df.select("coin_id", *schemas.IDENTITY_COLS, *extra_cols)


def select_snapshot_columns(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the snapshot columns and `extra_cols` from clean records."""
    return clean_df.select(*schemas.SNAPSHOTS.names, *extra_cols)


def batch_counts(raw_df: DataFrame) -> DataFrame:
    """Count fetched, cleaned and dropped records and distinct coins for each hour of the feed."""
    valid_id = F.when(is_valid(), F.col("id")).alias("coin_id")
    hour = snapshot_hour(F.col("fetched_at")).alias("snapshot_timestamp")
    coin_counts = raw_df.groupBy(hour, valid_id).count()
    n_cleaned = F.sum(F.when(F.col("coin_id").isNotNull(), F.col("count")).otherwise(0))
    return coin_counts.groupBy("snapshot_timestamp").agg(
        F.sum("count").alias("fetched"),
        n_cleaned.alias("cleaned"),
        (F.sum("count") - n_cleaned).alias("dropped"),
        F.count("coin_id").alias("distinct_coins"),
    )
